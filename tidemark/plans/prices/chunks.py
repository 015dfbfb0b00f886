"""Fetch and parse price histories delivered as multi-year JSON chunks."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.documents import (
    json_number,
    json_raw_string,
    parse_parallel_arrays,
)
from tidemark.functions.numeric import positive_or_null
from tidemark.functions.text import ISO, parse_date, resource_url
from tidemark.operators.calendars import date_ranges
from tidemark.operators.returns import daily_returns
from tidemark.plans.prices.candles import (
    CLOSES,
    HISTORY_END,
    HISTORY_START,
    latest_closes,
    symbol_returns,
)
from tidemark.plans.prices.instruments import primary_tokens
from tidemark.sources.fetch import (
    REQUESTS_PER_SAVE,
    ResponseLog,
    Service,
    recorded_service,
)
from tidemark.sources.outputs import Outputs
from tidemark.sources.schemas import INSTRUMENTS, PRICE_CHUNKS, PRICE_PAYLOADS
from tidemark.sources.tables import read_table
from tidemark.workspace import materialize, run_concurrently, write_table

PRICE_SERVICE_URL = "https://prices.example/history"

_REQUEST_KEYS = ["instrument_token", "from_date", "to_date"]


def _parse_chunk_rows() -> Column:
    return parse_parallel_arrays(
        "body", {"date": "variant", "closing_value": "variant"}
    )


def flatten_chunks(chunks: DataFrame) -> DataFrame:
    """Explode each chunk into one row per (date, close) pair. Invalid values become null.

    A chunk with no pairs still produces one row. If its body is not a JSON object with two
    equal-length arrays, that row retains the raw body and ``is_usable`` is false.
    """
    is_usable = F.isnotnull("pairs")
    parsed = chunks.withColumn("pairs", _parse_chunk_rows()).withColumns(
        {"is_usable": is_usable, "body": F.when(~is_usable, F.col("body"))}
    )
    pairs = parsed.select(
        *_REQUEST_KEYS, "fetched_at", "body", "is_usable", F.inline_outer("pairs")
    )
    typed_cols = {
        "trade_date": parse_date("date", ISO),
        "closing_value": positive_or_null(json_number(F.col("closing_value"))),
    }
    return (
        pairs.withColumn("date", json_raw_string(F.col("date")))
        .withColumns(typed_cols)
        .drop("date")
    )


def _with_problem(responses: DataFrame) -> DataFrame:
    failed = ~F.col("http_status").eqNullSafe(200)
    problem = F.when(failed, "request_failed").when(
        _parse_chunk_rows().isNull(), "bad_body"
    )
    return responses.withColumn("problem", problem)


def _with_usable_flag(chunks: DataFrame) -> DataFrame:
    return chunks.withColumn("is_usable", _parse_chunk_rows().isNotNull())


def _with_request_status(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``n_attempts`` and ``is_done`` (true if any response was usable) to each request."""
    attempts = responses.groupBy(*_REQUEST_KEYS).agg(
        F.count("*").alias("n_attempts"), F.bool_or("is_usable").alias("is_done")
    )
    return requests.join(attempts, _REQUEST_KEYS, "left").fillna(
        {"n_attempts": 0, "is_done": False}
    )


def _save_pending(outputs: Outputs, progress: DataFrame) -> None:
    outputs.save_csv(
        progress.filter(~F.col("is_done")).drop("is_done"), "pending_ranges"
    )


def history_request_ranges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime.date = HISTORY_START,
    end: datetime.date = HISTORY_END,
    years: int = 5,
) -> DataFrame:
    """Split each symbol's history into date-range requests and save the pending ones."""
    tokens = primary_tokens(read_table(spark, data_dir, INSTRUMENTS))
    requests = date_ranges(tokens, start, end, years)
    responses = _with_usable_flag(read_table(spark, data_dir, PRICE_CHUNKS))
    progress = materialize(_with_request_status(requests, responses))
    _save_pending(Outputs(spark, output_dir), progress)
    return progress


def price_fetch_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    symbols: Sequence[str] | None = None,
    start: datetime.date = HISTORY_START,
    end: datetime.date = HISTORY_END,
    years: int = 5,
    base_url: str = PRICE_SERVICE_URL,
    service: Service | None = None,
    requests_per_save: int = REQUESTS_PER_SAVE,
) -> DataFrame:
    """Fetch the ranges that have no usable chunk saved yet, then save the symbols' daily returns.

    Requests go to ``<base_url>/<token>?from=<date>&to=<date>``. A response is usable if it has
    status 200 and a well-formed chunk. Pass ``live_service()`` to use the network; responses are
    then saved in batches of about ``requests_per_save``. Without a service, responses are replayed
    from the ``price_payloads`` table. Failed ranges are saved as pending and retried next run.
    """
    outputs = Outputs(spark, output_dir)
    fetch = service or recorded_service(
        read_table(spark, data_dir, PRICE_PAYLOADS), _REQUEST_KEYS
    )
    schema = f"{PRICE_PAYLOADS.schema}, problem string"
    response_log = ResponseLog(
        spark, outputs.path("price_responses"), schema, _REQUEST_KEYS
    )
    tokens = primary_tokens(read_table(spark, data_dir, INSTRUMENTS), symbols)
    query = F.expr("instrument_token || '?from=' || from_date || '&to=' || to_date")
    ranges = date_ranges(tokens, start, end, years)
    requests = ranges.withColumn("url", resource_url(base_url, query))

    batch_size = requests_per_save if service else None
    response_log.fetch_missing(
        requests, lambda batch: _with_problem(fetch(batch)), batch_size
    )
    responses = response_log.read().withColumn("is_usable", F.isnull("problem"))
    _save_pending(outputs, _with_request_status(requests, responses))

    closes = latest_closes(flatten_chunks(responses.filter("is_usable")))
    return outputs.save_csv(
        symbol_returns(closes, tokens, start, end), "fetched_returns"
    )


def chunk_daily_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each instrument's chunks into one price history and save its daily returns."""
    outputs = Outputs(spark, output_dir)
    pairs = write_table(flatten_chunks(read_table(spark, data_dir, PRICE_CHUNKS)))
    returns = daily_returns(
        latest_closes(pairs).drop("fetched_at"), CLOSES, "closing_value"
    )
    unusable = pairs.filter("NOT is_usable").select(
        *_REQUEST_KEYS, "fetched_at", "body"
    )
    saved_returns, _ = run_concurrently(
        spark,
        lambda: outputs.save_csv(returns, "chunk_returns"),
        lambda: outputs.save_parquet(unusable, "unusable_chunks"),
    )
    return saved_returns
