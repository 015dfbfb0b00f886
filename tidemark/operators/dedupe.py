"""Deduplicate and upsert records to get one row per key.

Deduplication uses aggregates rather than windows: partial aggregation runs before the shuffle, so
a heavily skewed key shuffles only one row per task.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.workspace import ensure_min_partitions


def latest_value(value_col: str, ts_col: str) -> Column:
    """Aggregate to the latest non-null value by ``ts_col``, breaking ties by the larger value."""
    return F.max(F.when(F.col(value_col).isNotNull(), F.struct(ts_col, value_col)))[
        value_col
    ]


def keep_latest(
    df: DataFrame, keys: Sequence[str], value_col: str, ts_col: str
) -> DataFrame:
    """Return the latest value and its timestamp per key, breaking ties by the larger value.

    Rows with a null key or value are ignored, so an invalid record never supersedes a valid one.
    """
    # Validate inside the aggregate: a filter would make Spark parse the inputs a second time.
    is_valid = reduce(and_, map(F.isnotnull, (*keys, value_col)))
    latest = F.max(F.when(is_valid, F.struct(ts_col, value_col))).alias("_winner")
    latest_df = df.groupBy(*keys).agg(latest).filter("_winner is not null")
    return latest_df.select(*keys, f"_winner.{value_col}", f"_winner.{ts_col}")


def keep_max_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the full row with the maximum ``order_by`` value per key; nulls sort lowest."""
    non_key_cols = [name for name in df.columns if name not in keys]
    max_row = F.max_by(F.struct(*non_key_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(max_row.alias("_winner")).select(*keys, "_winner.*")


def detect_changes(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ts_col: str,
) -> DataFrame:
    """Return source rows that are new or supersede a target row, as in :func:`keep_latest`.

    ``change`` is 'inserted' for a new key, 'updated' for a changed value, and 'unchanged' if only
    the timestamp is newer. Both inputs must have one row per key.
    """
    existing = F.col("_stored")
    joined_df = source_df.join(
        target_df.select(*keys, F.struct(ts_col, value_col).alias("_stored")),
        list(keys),
        "left",
    )
    change_type = (
        F.when(existing.isNull(), "inserted")
        .when(existing[value_col] != F.col(value_col), "updated")
        .otherwise("unchanged")
    )
    changes_df = joined_df.filter(
        existing.isNull() | (F.struct(ts_col, value_col) > existing)
    )
    return changes_df.select(*keys, value_col, ts_col, change_type.alias("change"))


def upsert_rows(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    min_partitions: int = 1,
) -> DataFrame:
    """Upsert ``changes_df`` into ``target_df``, replacing rows that match on ``keys``."""
    changed_keys_df = ensure_min_partitions(
        changes_df.select(*keys), keys, min_partitions
    )
    return target_df.join(changed_keys_df, list(keys), "left_anti").unionByName(
        changes_df
    )
