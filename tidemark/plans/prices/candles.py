"""Daily closes and returns from the broker's candles."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import local_date, local_midnight
from tidemark.functions.numeric import positive_or_null
from tidemark.operators.dedupe import keep_latest
from tidemark.operators.panel import Panel
from tidemark.operators.returns import daily_returns
from tidemark.operators.tables import between_dates
from tidemark.operators.windows import series_head_tail
from tidemark.plans.prices.instruments import primary_tokens, report_unknown_symbols
from tidemark.sources.outputs import Outputs
from tidemark.sources.schemas import CANDLES, INSTRUMENTS
from tidemark.sources.tables import read_table

CLOSES = Panel(("instrument_token",), "trade_date")
RETURN_COLUMNS = ("closing_value", "simple_return", "log_return")

MARKET_UTC_OFFSET = datetime.timedelta(hours=5, minutes=30)
# Default date range for the price jobs.
HISTORY_START = datetime.date(2001, 1, 1)
HISTORY_END = datetime.date(2026, 1, 1)


def latest_closes(closes: DataFrame) -> DataFrame:
    """Keep the last fetched valid close per instrument and date, breaking ties by highest close."""
    return keep_latest(closes, CLOSES.row_key, "closing_value", "fetched_at")


def candle_closes(
    candles: DataFrame, utc_offset: datetime.timedelta = MARKET_UTC_OFFSET
) -> DataFrame:
    """Deduplicate raw candles to one close per instrument and market-local date."""
    closes = candles.withColumns(
        {
            "trade_date": local_date("candle_ts", utc_offset),
            "closing_value": positive_or_null("close_price"),
        }
    )
    return latest_closes(closes)


def candles_between(
    candles: DataFrame, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Filter candles to market-local dates in ``[start, end]``, allowing predicate pushdown."""
    since = F.col("candle_ts") >= local_midnight(start, MARKET_UTC_OFFSET)
    return candles.filter(
        since & (F.col("candle_ts") < local_midnight(end, MARKET_UTC_OFFSET, 1))
    )


def symbol_returns(
    closes: DataFrame,
    tokens: DataFrame,
    start: datetime.date = HISTORY_START,
    end: datetime.date = HISTORY_END,
) -> DataFrame:
    """Compute returns from daily closes for the instruments in ``tokens`` and add their symbols.

    The join runs after deduplication, which removes token skew. It shares its shuffle with the
    window, so the window only processes the requested tokens.
    """
    in_range = between_dates(closes, "trade_date", start, end)
    returns = daily_returns(
        in_range.join(tokens, "instrument_token"), CLOSES, "closing_value"
    )
    return returns.select(*CLOSES.row_key, "tradingsymbol", *RETURN_COLUMNS)


def load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`symbol_returns` for every symbol in ``data_dir`` without saving the result."""
    tokens = primary_tokens(read_table(spark, data_dir, INSTRUMENTS))
    return symbol_returns(daily_closes(spark, data_dir), tokens)


def daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping candle batches to one close per instrument and local trading date."""
    return candle_closes(read_table(spark, data_dir, CANDLES)).drop("fetched_at")


def instrument_daily_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    symbols: Sequence[str] | None = None,
    start: datetime.date = HISTORY_START,
    end: datetime.date = HISTORY_END,
) -> DataFrame:
    """Save daily returns for ``symbols`` (default: all) from ``start`` to ``end`` inclusive."""
    instruments = read_table(spark, data_dir, INSTRUMENTS)
    candles = candles_between(read_table(spark, data_dir, CANDLES), start, end)
    tokens = primary_tokens(instruments, symbols)
    if symbols is not None:
        report_unknown_symbols(instruments, symbols)
        # Safe to broadcast: there is at most one token per requested symbol.
        candles = candles.join(F.broadcast(tokens), "instrument_token", "left_semi")
    returns = symbol_returns(candle_closes(candles), tokens, start, end)
    return Outputs(spark, output_dir).save_csv(returns, "instrument_returns")


def price_history_preview(
    spark: SparkSession, data_dir: str, rows: int = 5
) -> DataFrame:
    """Preview data coverage with the first and last ``rows`` returns of each instrument."""
    preview = series_head_tail(
        load_returns(spark, data_dir), CLOSES, head=rows, tail=rows
    )
    return preview.select(
        "instrument_token",
        "serial_no",
        "tradingsymbol",
        "trade_date",
        "closing_value",
        "simple_return",
        "n_rows",
    )
