"""Incrementally update the stored NAV history and yearly performance from new responses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedupe import upsert_rows, detect_changes
from tidemark.operators.returns import with_returns
from tidemark.operators.windows import lag
from tidemark.plans.funds.nav import NAV, NAV_SCHEMA, clean_quotes, latest_nav
from tidemark.plans.funds.performance import (
    METRICS_SCHEMA,
    SCHEME_YEAR,
    yearly_performance,
)
from tidemark.plans.funds.responses import (
    flatten_responses,
    load_all_responses,
    parse_responses,
    filter_requested_responses,
    response_store,
)
from tidemark.plans.funds.schemes import fund_directory
from tidemark.sources.keyed_table import KeyedTable
from tidemark.sources.outputs import Outputs
from tidemark.sources.schemas import NAV_PAYLOADS, NAV_QUOTES
from tidemark.sources.tables import read_table, table_paths
from tidemark.workspace import sized_for, estimate_partitions, write_table

log = logging.getLogger(__name__)


def nav_store(outputs: Outputs) -> KeyedTable:
    """Return the NAV history table, keyed by scheme and date."""
    path = outputs.path("nav_store")
    return KeyedTable(outputs.spark, path, NAV_SCHEMA, NAV.row_key)


def detect_nav_changes(payloads: DataFrame, store: KeyedTable) -> DataFrame:
    """Return the NAVs in ``payloads`` that are new or supersede stored ones, with ``change``."""
    incoming = write_table(latest_nav(flatten_responses(parse_responses(payloads))))
    stored = store.read(incoming.select(*NAV.row_key))
    return detect_changes(incoming, stored, NAV.row_key, "nav", "fetched_at")


def _apply_changes(
    stored: DataFrame, changes: DataFrame, min_tasks: int = 1
) -> DataFrame:
    return upsert_rows(
        stored.withColumn("change", F.lit("unchanged")), changes, NAV.row_key, min_tasks
    )


def _performance_with_refresh_flag(history: DataFrame) -> DataFrame:
    """Compute yearly performance and flag the scheme-years affected by new NAVs.

    ``is_refreshed`` is true if any return in the year starts or ends on an ``is_new`` row.
    """
    returns = with_returns(history, NAV, "nav").withColumn(
        "is_new", F.col("is_new") | lag(NAV, "is_new")
    )
    return yearly_performance(
        returns.filter(F.col("simple_return").isNotNull()),
        F.bool_or("is_new").alias("is_refreshed"),
    )


def recompute_affected_performance(store: KeyedTable, changes: DataFrame) -> DataFrame:
    """Recompute the scheme-years affected by saved ``changes`` from those schemes' histories."""
    new_values = changes.filter(F.col("change") != "unchanged")
    history = _apply_changes(
        store.read(new_values.select("scheme_code").distinct()), new_values
    )
    flagged_history = history.withColumn("is_new", F.col("change") != "unchanged")
    return _performance_with_refresh_flag(flagged_history).filter("is_refreshed")


def _merge_input_paths(outputs: Outputs, data_dir: str) -> list[str]:
    stores = nav_store(outputs), response_store(outputs)
    return [
        *table_paths(data_dir, NAV_QUOTES, NAV_PAYLOADS),
        *[store.path for store in stores],
    ]


def _pending_changes(outputs: Outputs, data_dir: str) -> DataFrame:
    """Initialize the store from ``nav_quotes`` if needed, then detect changes in the responses."""
    spark, store = outputs.spark, nav_store(outputs)
    if not store.exists():
        store.replace(clean_quotes(read_table(spark, data_dir, NAV_QUOTES)))
    payloads = load_all_responses(outputs, data_dir)
    return detect_nav_changes(
        filter_requested_responses(fund_directory(spark, data_dir), payloads), store
    )


def _commit_changes(store: KeyedTable, changes: DataFrame) -> DataFrame:
    saved = store.upsert(changes, notes=["change"])
    counts = saved.agg(
        *[F.count_if(F.col("change") == kind) for kind in ("inserted", "updated")]
    )
    log.info("Merged %d inserted and %d updated NAV values", *counts.first())
    return saved


def nav_store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert fetched responses into the stored history. Stale responses never overwrite a value.

    The first run initializes the store from ``nav_quotes``. Returns the merged history, with the
    ``change`` that this run made to each row.
    """
    outputs = Outputs(spark, output_dir)
    with sized_for(spark, *_merge_input_paths(outputs, data_dir)):
        changes = _pending_changes(outputs, data_dir)
        store = nav_store(outputs)
        previous_history = store.read()
        saved_changes = _commit_changes(store, changes)
    return _apply_changes(
        previous_history, saved_changes, estimate_partitions(spark, store.path)
    )


def annual_performance_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert fetched responses and refresh performance for the affected scheme-years only.

    ``is_refreshed`` marks the rows that were updated or inserted since the table was first built.
    """
    outputs = Outputs(spark, output_dir)
    schema = f"scheme_code bigint, year int, {METRICS_SCHEMA}, is_refreshed boolean"
    performance_store = KeyedTable(
        spark, outputs.path("performance_store"), schema, SCHEME_YEAR
    )
    with sized_for(spark, *_merge_input_paths(outputs, data_dir)):
        changes = write_table(_pending_changes(outputs, data_dir))
        store = nav_store(outputs)
        if not performance_store.exists():
            performance_store.replace(
                _performance_with_refresh_flag(
                    store.read().withColumn("is_new", F.lit(False))
                )
            )
        # Commit the NAVs last so that a rerun after an interruption detects the same changes.
        performance_store.upsert(recompute_affected_performance(store, changes))
        _commit_changes(store, changes)
    return performance_store.read()
