"""Classify market regimes as calm or stressed by the rolling volatility of the equity index."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.finance import TRADING_DAYS
from tidemark.operators.calendars import join_as_of
from tidemark.operators.panel import Panel
from tidemark.operators.returns import performance
from tidemark.operators.tables import drop_missing
from tidemark.operators.windows import rolling_std
from tidemark.plans.funds.nav import nav_daily_returns
from tidemark.plans.prices.benchmarks import BENCHMARK_DAYS, index_returns
from tidemark.sources.schemas import WIDE_QUOTES
from tidemark.sources.tables import read_table

# The market is stressed while the last 20 returns have an annualized volatility above 20%.
_REGIME_DAYS = 20
_STRESS_VOLATILITY = 0.20


def with_regime(df: DataFrame, date_col: str, wide_quotes: DataFrame) -> DataFrame:
    """Add the market ``regime`` ('calm' or 'stress') as of each row's date."""
    daily_volatility = rolling_std(BENCHMARK_DAYS, "simple_return", _REGIME_DAYS)
    is_stressed = daily_volatility * math.sqrt(TRADING_DAYS) > _STRESS_VOLATILITY
    regimes = index_returns(wide_quotes, ["equity"]).select(
        "benchmark",
        F.col("trade_date").alias("regime_date"),
        F.when(is_stressed, "stress").when(~is_stressed, "calm").alias("regime"),
    )
    return join_as_of(df, date_col, regimes, Panel(("benchmark",), "regime_date")).drop(
        "regime_date"
    )


def regime_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's return, volatility and worst daily return per market regime."""
    quotes = read_table(spark, data_dir, WIDE_QUOTES)
    returns = with_regime(nav_daily_returns(spark, data_dir), "nav_date", quotes)
    worst_return = F.min("simple_return").alias("worst_return")
    return performance(
        drop_missing(returns, ["regime"]), ["scheme_code", "regime"], worst_return
    )
