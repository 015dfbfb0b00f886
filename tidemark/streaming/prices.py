"""Streaming daily returns and monthly summaries from price candles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.calendars import resample_monthly
from tidemark.operators.dedupe import upsert_rows, detect_changes
from tidemark.operators.returns import with_returns
from tidemark.operators.tables import drop_missing
from tidemark.plans.prices.candles import CLOSES, RETURN_COLUMNS, candle_closes
from tidemark.sources.keyed_table import KeyedTable
from tidemark.sources.outputs import Outputs
from tidemark.sources.schemas import CANDLES
from tidemark.streaming.feed import StreamOptions, run_stream, upsert_latest
from tidemark.workspace import materialize

_CLOSES_SCHEMA = "instrument_token bigint, trade_date date, closing_value double, fetched_at timestamp"
# ``next_date`` lets a filter find the close preceding any date, regardless of the gap.
_RETURNS_SCHEMA = (
    f"{_CLOSES_SCHEMA}, simple_return double, log_return double, next_date date"
)
_MONTHLY_SCHEMA = (
    "instrument_token bigint, month_start date, n_days int, first_close double, "
    "last_close double, low_close double, high_close double, mean_close double"
)
_TOKEN_MONTH = ["instrument_token", "month_start"]


def recompute_affected_returns(existing: DataFrame, closes: DataFrame) -> DataFrame:
    """Return the rows to upsert into the returns table for a materialized batch of ``closes``.

    These are the new and corrected closes and their adjacent rows. Each instrument's history is
    used only from the close preceding its earliest date in the batch.
    """
    start_dates = closes.groupBy("instrument_token").agg(
        F.min("trade_date").alias("since")
    )
    is_last = F.col("next_date").isNull()
    next_date = F.col("next_date")
    history = (
        existing.join(start_dates, "instrument_token")
        .filter(is_last | (next_date >= F.col("since")))
        .select(
            *closes.columns, F.struct("simple_return", "log_return").alias("stored")
        )
    )
    changes = detect_changes(
        closes, history, CLOSES.row_key, "closing_value", "fetched_at"
    )
    merged = upsert_rows(
        history,
        changes.drop("change").withColumn("stored", F.lit(None)),
        CLOSES.row_key,
    )
    is_affected = F.bool_or(F.col("stored").isNull()).over(
        CLOSES.ordered.rowsBetween(-1, 1)
    )
    recomputed = with_returns(merged, CLOSES, "closing_value").withColumns(
        {
            "next_date": F.lead("trade_date").over(CLOSES.ordered),
            "is_affected": is_affected,
        }
    )
    # The first row in the range has no predecessor, so fall back to its stored returns.
    return_cols = {
        c: F.coalesce(c, f"stored.{c}") for c in ("simple_return", "log_return")
    }
    return recomputed.filter("is_affected").withColumns(return_cols)


def monthly_summaries(closes: DataFrame) -> DataFrame:
    """Compute trading days and first, last, min, max and mean close per instrument and month."""
    return resample_monthly(
        closes,
        CLOSES,
        F.count("*").cast("int").alias("n_days"),
        F.min_by("closing_value", "trade_date").alias("first_close"),
        F.max_by("closing_value", "trade_date").alias("last_close"),
        F.min("closing_value").alias("low_close"),
        F.max("closing_value").alias("high_close"),
        F.avg("closing_value").alias("mean_close"),
    )


def stream_price_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain daily returns, also recomputing the next day when a candle is late or corrected."""
    outputs = Outputs(spark, output_dir)
    path = outputs.path("price_returns")
    table = KeyedTable(spark, path, _RETURNS_SCHEMA, CLOSES.row_key)

    def process_batch(candles: DataFrame) -> None:
        closes = materialize(candle_closes(candles))
        history = table.read(closes.select("instrument_token").distinct())
        table.upsert(recompute_affected_returns(history, closes))

    run_stream(data_dir, CANDLES, outputs, "price_returns", process_batch, pace)
    return drop_missing(table.read(), ["simple_return"]).select(
        *CLOSES.row_key, *RETURN_COLUMNS
    )


def stream_monthly_closes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain monthly price summaries, recomputing only the months present in each batch."""
    outputs = Outputs(spark, output_dir)
    path = outputs.path("daily_closes")
    daily_table = KeyedTable(spark, path, _CLOSES_SCHEMA, CLOSES.row_key)
    monthly_table = KeyedTable(
        spark, outputs.path("monthly_closes"), _MONTHLY_SCHEMA, _TOKEN_MONTH
    )

    def process_batch(candles: DataFrame) -> None:
        closes = materialize(candle_closes(candles))
        month = F.trunc("trade_date", "month")
        upsert_latest(daily_table, closes, "closing_value", "fetched_at")
        # Recompute every month in the batch, even unchanged ones: if the job stops between the two
        # upserts, the replayed batch changes no closes but must still update the summaries.
        affected = closes.select(
            "instrument_token", month.alias("month_start")
        ).distinct()
        history = daily_table.read(closes.select("instrument_token").distinct())
        daily = history.withColumn("month_start", month).join(
            affected, _TOKEN_MONTH, "left_semi"
        )
        monthly_table.upsert(monthly_summaries(daily))

    run_stream(data_dir, CANDLES, outputs, "monthly_closes", process_batch, pace)
    return monthly_table.read()
