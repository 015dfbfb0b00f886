"""Calendar operations on series: gap filling, future months, request ranges and as-of joins."""

import datetime
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.panel import Panel


def fill_missing_months(df: DataFrame, panel: Panel) -> DataFrame:
    """Add a row of nulls for every missing month between a series' first and last dates.

    Rows not dated the first of a month are dropped. Each row is exploded into the months up to the
    next row, which avoids building and joining a calendar table.
    """
    date = F.col(panel.time)
    n_months = F.coalesce(
        F.months_between(F.lead(date).over(panel.ordered), date), F.lit(1)
    )
    spans = df.filter(F.dayofmonth(date) == 1).withColumn(
        "_months", n_months.cast("int")
    )
    months = spans.withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), F.col("_months") - 1))
    )
    value_cols = [name for name in df.columns if name not in panel.row_key]
    return months.select(
        *panel.keys,
        F.add_months(date, "_offset").alias(panel.time),
        *[
            F.when(F.col("_offset") == 0, F.col(name)).alias(name)
            for name in value_cols
        ],
    )


def resample_monthly(df: DataFrame, panel: Panel, *aggregates: Column) -> DataFrame:
    """Aggregate each series by calendar month, labelled by ``month_start``."""
    month_start = F.trunc(panel.time, "month").alias("month_start")
    return df.groupBy(*panel.keys, month_start).agg(*aggregates)


def last_observation(df: DataFrame, panel: Panel, *columns: str) -> DataFrame:
    """Return each series' latest date and the ``columns`` of that row."""
    latest = [F.max_by(name, panel.time).alias(name) for name in columns]
    return df.groupBy(*panel.keys).agg(F.max(panel.time).alias(panel.time), *latest)


def future_months(df: DataFrame, panel: Panel, horizon: int) -> DataFrame:
    """Explode each row into the ``horizon`` months after its date, numbered by ``step``."""
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one month, not {horizon}")
    steps = df.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return steps.withColumn(panel.time, F.add_months(panel.time, "step"))


def stack_paths(paths: Mapping[str, DataFrame]) -> DataFrame:
    """Union history and forecast DataFrames, labelling each in a ``path`` column."""
    labelled = [df.withColumn("path", F.lit(name)) for name, df in paths.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)


def split_by_date(time_col: str, cutoff: datetime.date) -> Column:
    """Label rows 'train' up to and including ``cutoff``, and 'test' after it."""
    return F.when(F.col(time_col) <= cutoff, "train").otherwise("test")


def align_series(
    dfs: Sequence[DataFrame], panel: Panel, how: str = "inner"
) -> DataFrame:
    """Join series on the row key, keeping common dates or, with 'left', the first input's dates."""
    return reduce(lambda left, right: left.join(right, panel.row_key, how), dfs)


def date_ranges(
    df: DataFrame, start: datetime.date, end: datetime.date, years: int
) -> DataFrame:
    """Explode each row into ranges of ``years`` years, given by ``from_date`` and ``to_date``.

    Adjacent ranges share their boundary date, and the last one stops at ``end``.
    """
    if start >= end or years < 1:
        raise ValueError(f"Cannot cut {start} to {end} into ranges of {years} years")
    step = F.make_ym_interval(F.lit(years))
    start_dates = F.sequence(F.lit(start), F.date_sub(F.lit(end), 1), step)
    ranges = df.withColumn("from_date", F.explode(start_dates))
    return ranges.withColumn(
        "to_date", F.least(F.add_months("from_date", 12 * years), F.lit(end))
    )


def _filter_valid_dates(df: DataFrame, time_col: str) -> DataFrame:
    return df.filter(f"`{time_col}` BETWEEN DATE '0001-01-01' AND DATE '9999-12-31'")


def broadcast_calendar(df: DataFrame, time_col: str) -> DataFrame:
    """Broadcast a table that has a fixed number of rows per date, such as one shared rate.

    Dates are limited to the years 1 to 9999, which bounds the broadcast regardless of input size.
    """
    return F.broadcast(_filter_valid_dates(df, time_col))


def join_as_of(
    df: DataFrame, time_col: str, lookup_df: DataFrame, panel: Panel
) -> DataFrame:
    """Join each row to the latest row of ``lookup_df`` on or before its ``time_col``.

    ``lookup_df`` must hold a single series. It is forward-filled to daily rows and broadcast, so
    ``df`` is neither shuffled nor sorted. Rows dated before the series starts get nulls.
    """
    lookup_df = _filter_valid_dates(lookup_df, panel.time)
    valid_from = F.col(panel.time)
    valid_to = F.coalesce(
        F.date_sub(F.lead(valid_from).over(panel.ordered), 1), valid_from
    )
    daily_df = (
        lookup_df.withColumn("_until", valid_to)
        .withColumn(
            "_day",
            F.explode(F.sequence(F.unix_date(valid_from), F.unix_date("_until"))),
        )
        .withColumn("_day", F.date_from_unix_date("_day"))
        .drop("_until", *panel.keys)
    )
    max_date = lookup_df.agg(F.max(valid_from)).scalar()
    keyed_df = df.withColumn(
        "_day", F.when(F.col(time_col).isNotNull(), F.least(time_col, max_date))
    )
    return keyed_df.join(broadcast_calendar(daily_df, "_day"), "_day", "left").drop(
        "_day"
    )
