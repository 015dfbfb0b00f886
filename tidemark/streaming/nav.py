"""Streaming ingestion of fund NAVs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedupe import keep_max_by
from tidemark.operators.windows import lag, pct_change
from tidemark.plans.funds.nav import NAV, NAV_SCHEMA, clean_quotes, latest_nav
from tidemark.plans.funds.responses import (
    flatten_responses,
    parse_responses,
    unusable_responses,
)
from tidemark.plans.funds.updates import nav_store
from tidemark.sources.keyed_table import KeyedTable
from tidemark.sources.outputs import Outputs
from tidemark.sources.schemas import NAV_PAYLOADS, NAV_QUOTES
from tidemark.streaming.feed import StreamOptions, run_stream, upsert_latest
from tidemark.workspace import materialize, run_concurrently

_LATEST_SCHEMA = (
    f"{NAV_SCHEMA}, previous_date date, previous_nav double, previous_fetched_at timestamp, "
    "simple_return double"
)
_PREVIOUS_COLUMNS = {
    "nav_date": "previous_date",
    "nav": "previous_nav",
    "fetched_at": "previous_fetched_at",
}


def update_latest_nav_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into ``state``, keeping the NAVs of each scheme's two latest dates.

    An older date can never re-enter the latest two, so one state row per scheme is enough.
    """
    previous_cols = [
        F.col(prev_name).alias(name) for name, prev_name in _PREVIOUS_COLUMNS.items()
    ]
    existing = state.select(
        "scheme_code",
        F.inline(F.array(F.struct(*_PREVIOUS_COLUMNS), F.struct(*previous_cols))),
    )
    with_previous = latest_nav(updates.unionByName(existing)).withColumns(
        {
            **{
                prev_name: lag(NAV, name)
                for name, prev_name in _PREVIOUS_COLUMNS.items()
            },
            "simple_return": pct_change(NAV, "nav"),
            "is_newest": F.lead("nav_date").over(NAV.ordered).isNull(),
        }
    )
    return with_previous.filter("is_newest")


def stream_nav_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert incoming NAVs by scheme and date, and quarantine invalid responses."""
    outputs = Outputs(spark, output_dir)
    nav_table = nav_store(outputs)
    schema = f"{NAV_PAYLOADS.schema}, problem string"
    quarantine_table = KeyedTable(
        spark, outputs.path("response_quarantine"), schema, ["fetch_id"]
    )

    def process_batch(payloads: DataFrame) -> None:
        records = materialize(flatten_responses(parse_responses(payloads)))
        rejected = keep_max_by(
            unusable_responses(records), ["fetch_id"], ["fetched_at"]
        )
        run_concurrently(
            spark,
            lambda: upsert_latest(
                nav_table, materialize(latest_nav(records)), "nav", "fetched_at"
            ),
            lambda: quarantine_table.upsert(rejected),
        )

    run_stream(data_dir, NAV_PAYLOADS, outputs, "nav_ingest", process_batch, pace)
    return nav_table.read()


def stream_latest_nav(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain each scheme's latest NAV, previous NAV and the return between them."""
    outputs = Outputs(spark, output_dir)
    table = KeyedTable(spark, outputs.path("latest_nav"), _LATEST_SCHEMA, NAV.keys)

    def process_batch(quotes: DataFrame) -> None:
        updates = materialize(clean_quotes(quotes))
        table.upsert(
            update_latest_nav_state(
                table.read(updates.select("scheme_code").distinct()), updates
            )
        )

    run_stream(data_dir, NAV_QUOTES, outputs, "latest_nav", process_batch, pace)
    return table.read().drop("fetched_at", "previous_fetched_at")
