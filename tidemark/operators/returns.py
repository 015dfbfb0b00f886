"""Compute returns and performance metrics from price series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import finance
from tidemark.functions.numeric import finite_or_null
from tidemark.functions.statistics import correlation
from tidemark.operators.panel import Panel
from tidemark.operators.windows import lag

# Daily returns with a standard deviation below this threshold are treated as constant.
_MIN_DEVIATION = 1e-12


def with_returns(prices: DataFrame, panel: Panel, price_col: str) -> DataFrame:
    """Add ``simple_return`` and ``log_return`` since the series' previous row, across any gap."""
    # The ratio of extreme prices can overflow or underflow a double even when its log is finite.
    log_ratio = F.log(price_col) - F.log("_previous")
    log_return = F.coalesce(
        finite_or_null(finance.log_return("simple_return")), log_ratio
    )
    return (
        prices.withColumn("_previous", lag(panel, price_col))
        .withColumn("simple_return", F.try_divide(price_col, "_previous") - 1)
        .withColumn("log_return", log_return)
        .drop("_previous")
    )


def daily_returns(prices: DataFrame, panel: Panel, price_col: str) -> DataFrame:
    """Apply :func:`with_returns` and drop null returns, such as the first row of each series."""
    return with_returns(prices, panel, price_col).filter(
        F.col("simple_return").isNotNull()
    )


def performance(
    returns: DataFrame, group_by: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate daily returns into count, annualized return and volatility, plus ``extra_aggs``."""
    return returns.groupBy(*group_by).agg(
        F.count("*").alias("n_obs"),
        finance.annualized_return("log_return").alias("annualized_return"),
        finance.annualized_volatility("simple_return").alias("annualized_volatility"),
        *extra_aggs,
    )


def _has_variance(column: str, other_col: str) -> Column:
    """Return an aggregate testing whether ``column`` varies where both columns are non-null."""
    return (
        F.stddev_samp(F.when(F.col(other_col).isNotNull(), F.col(column)))
        >= _MIN_DEVIATION
    )


def return_correlation(asset: str, benchmark: str) -> Column:
    """Aggregate two daily return columns to their correlation, or null if either is constant."""
    return F.when(
        _has_variance(asset, benchmark) & _has_variance(benchmark, asset),
        correlation(asset, benchmark),
    )


def benchmark_stats(
    returns: DataFrame,
    group_by: Sequence[Column | str],
    asset: str,
    benchmark: str,
    *extra_aggs: Column
) -> DataFrame:
    """Compare ``asset`` and ``benchmark`` daily returns in groups with at least two observations.

    Returns the count, any ``extra_aggs``, annualized excess return and tracking error, beta
    and correlation.
    """
    active_return = F.col(asset) - F.col(benchmark)
    stats = returns.groupBy(*group_by).agg(
        F.count("*").alias("n_obs"),
        *extra_aggs,
        (finance.TRADING_DAYS * F.avg(active_return)).alias("excess_return"),
        finance.annualized_volatility(active_return).alias("tracking_error"),
        F.when(_has_variance(benchmark, asset), F.regr_slope(asset, benchmark)).alias(
            "beta"
        ),
        return_correlation(asset, benchmark).alias("correlation"),
    )
    return stats.filter(F.col("n_obs") >= 2)
