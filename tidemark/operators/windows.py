"""Window functions over time series.

Frames are row-based, not time-based. All functions share the panel's partitioning and ordering, so
combining them costs one shuffle and one sort. ``shift`` lags the result by that many rows, which
prevents the current value from leaking into a forecasting feature.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.panel import Panel


def lag(panel: Panel, column: str, rows: int = 1) -> Column:
    """Return the value ``rows`` rows earlier."""
    return F.lag(column, rows).over(panel.ordered) if rows else F.col(column)


def difference(panel: Panel, column: str, rows: int = 1, shift: int = 0) -> Column:
    """Return the difference from the value ``rows`` rows earlier."""
    return lag(panel, column, shift) - lag(panel, column, shift + rows)


def pct_change(panel: Panel, column: str, shift: int = 0) -> Column:
    """Return the fractional change from the previous value, or null if that is zero or null."""
    return F.try_divide(lag(panel, column, shift), lag(panel, column, shift + 1)) - 1


def expanding_mean(panel: Panel, column: str, shift: int = 0) -> Column:
    """Return the cumulative mean from the start of the series."""
    return F.avg(column).over(
        panel.ordered.rowsBetween(Window.unboundedPreceding, -shift)
    )


def rolling_mean(panel: Panel, column: str, rows: int, shift: int = 0) -> Column:
    """Return the mean of the last ``rows`` values; null if any is missing."""
    return _rolling(F.avg, panel, column, rows, shift)


def rolling_std(panel: Panel, column: str, rows: int, shift: int = 0) -> Column:
    """Return the sample standard deviation of the last ``rows`` values; null if any is missing."""
    return _rolling(F.stddev_samp, panel, column, rows, shift)


def _rolling(
    agg_func: Callable[[str], Column], panel: Panel, column: str, rows: int, shift: int
) -> Column:
    window = panel.ordered.rowsBetween(1 - rows - shift, -shift)
    return F.when(F.count(column).over(window) == rows, agg_func(column).over(window))


def interpolate(panel: Panel, column: str) -> Column:
    """Fill nulls by linear interpolation over elapsed days.

    Leading nulls stay null, and trailing nulls are forward-filled.
    """
    value, date = F.col(column), F.col(panel.time)
    obs = F.when(value.isNotNull(), F.struct(date.alias("date"), value.alias("value")))
    prev_obs = F.last(obs, ignorenulls=True).over(panel.so_far)
    # SQL's lead supports IGNORE NULLS and runs in one pass, whereas an unbounded-following frame
    # is quadratic and a descending window needs a second sort.
    ignore_nulls = F.lit(True)
    next_obs = F.call_function("lead", obs, F.lit(1), F.lit(None), ignore_nulls).over(
        panel.ordered
    )
    weight = F.try_divide(
        F.datediff(date, prev_obs.date), F.datediff(next_obs.date, prev_obs.date)
    )
    return F.coalesce(
        value,
        prev_obs.value + (next_obs.value - prev_obs.value) * weight,
        prev_obs.value,
    )


def series_row_number(panel: Panel) -> Column:
    """Return the one-based row number within the series."""
    return F.row_number().over(panel.ordered)


def series_length(panel: Panel) -> Column:
    """Return the number of rows in the series."""
    return F.count("*").over(panel.all_rows)


def in_earliest(panel: Panel, fraction: float) -> Column:
    """Flag the earliest ``fraction`` of each series, rounding the row count half to even."""
    return series_row_number(panel) <= F.bround(
        series_length(panel) * F.lit(Decimal(str(fraction)))
    )


def in_latest(panel: Panel, fraction: float) -> Column:
    """Flag the latest ``fraction`` of each series, rounding the row count up."""
    n = series_length(panel)
    return series_row_number(panel) > n - F.ceil(n * F.lit(Decimal(str(fraction))))


def series_head_tail(
    df: DataFrame, panel: Panel, head: int = 0, tail: int = 0
) -> DataFrame:
    """Return the first ``head`` and last ``tail`` rows per series.

    Adds the row number as ``serial_no`` and the series length as ``n_rows``.
    """
    numbered_df = df.withColumns(
        {
            "serial_no": series_row_number(panel).cast("bigint"),
            "n_rows": series_length(panel),
        }
    )
    row_number = F.col("serial_no")
    return numbered_df.filter(
        (row_number <= head) | (row_number > F.col("n_rows") - tail)
    )
