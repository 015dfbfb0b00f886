"""Index and gold returns from the wide quote table."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import positive_or_null
from tidemark.operators.calendars import broadcast_calendar
from tidemark.operators.panel import Panel
from tidemark.operators.returns import daily_returns
from tidemark.operators.tables import (
    between_dates,
    drop_missing,
    unpivot_quote_field,
    tag,
)
from tidemark.plans.prices.candles import HISTORY_END, HISTORY_START
from tidemark.sources.outputs import Outputs
from tidemark.sources.schemas import BENCHMARKS, WIDE_QUOTES
from tidemark.sources.tables import read_table

BENCHMARK_DAYS = Panel(("benchmark",), "trade_date")

# Exchange and symbol labels for the gold future in the saved returns.
GOLD_EXCHANGE = "COMEX GOLD FUTURES (CME GROUP)"
GOLD_SYMBOL = "GC=F"


def index_returns(
    wide_quotes: DataFrame, benchmarks: Sequence[str] = BENCHMARKS
) -> DataFrame:
    """Compute daily benchmark returns in long format, skipping days without a valid close."""
    closes = unpivot_quote_field(wide_quotes, "quote_date", "close", benchmarks).select(
        F.col("ticker").alias("benchmark"),
        F.col("quote_date").alias("trade_date"),
        positive_or_null("close").alias("closing_value"),
    )
    return daily_returns(drop_missing(closes), BENCHMARK_DAYS, "closing_value")


def join_benchmark_returns(
    df: DataFrame, date_col: str, wide_quotes: DataFrame, benchmarks: Sequence[str]
) -> DataFrame:
    """Inner join ``benchmark_return`` on date, giving one row per input row and ``benchmark``."""
    returns = index_returns(wide_quotes, benchmarks).select(
        "benchmark",
        F.col("trade_date").alias(date_col),
        F.col("simple_return").alias("benchmark_return"),
    )
    return df.join(broadcast_calendar(returns, date_col), date_col)


def with_benchmark_columns(
    df: DataFrame, date_col: str, wide_quotes: DataFrame, benchmarks: Sequence[str]
) -> DataFrame:
    """Add one column per benchmark with its simple return on the row's date, or null if missing."""
    returns = (
        index_returns(wide_quotes, benchmarks)
        .groupBy(F.col("trade_date").alias(date_col))
        .pivot("benchmark", list(benchmarks))
        .max("simple_return")
    )
    return df.join(broadcast_calendar(returns, date_col), date_col, "left")


def benchmark_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns for the bank, debt, equity and gold benchmarks."""
    return index_returns(read_table(spark, data_dir, WIDE_QUOTES))


def load_gold_returns(
    spark: SparkSession,
    data_dir: str,
    start: datetime.date = HISTORY_START,
    end: datetime.date = HISTORY_END,
) -> DataFrame:
    """Load daily gold futures returns in ``[start, end)``, with exchange and symbol columns."""
    quotes = read_table(spark, data_dir, WIDE_QUOTES)
    in_range = between_dates(
        quotes, "quote_date", start, end - datetime.timedelta(days=1)
    )
    returns = index_returns(in_range, ["gold"]).drop("benchmark")
    return tag(returns, exchange_name=GOLD_EXCHANGE, tradingsymbol=GOLD_SYMBOL)


def gold_daily_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime.date = HISTORY_START,
    end: datetime.date = HISTORY_END,
) -> DataFrame:
    """Save daily gold futures returns from ``start`` (inclusive) to ``end`` (exclusive)."""
    returns = load_gold_returns(spark, data_dir, start, end)
    return Outputs(spark, output_dir).save_csv(returns, "gold_returns")
