"""HTTP requests to a remote service, issued from the executors."""

import math
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import files
from tidemark.workspace import write_table

# Takes a URL and a timeout in seconds; returns the status code and the body.
Fetch = Callable[[str, float], tuple[int, str]]
# Maps a DataFrame of requests with a ``url`` column to one row per response.
Service = Callable[[DataFrame], DataFrame]

_RESPONSE_SCHEMA = pa.schema(
    [
        ("fetched_at", pa.timestamp("us", "UTC")),
        ("http_status", pa.int32()),
        ("body", pa.string()),
        ("error", pa.string()),
    ]
)
_RESPONSE_DDL = "fetched_at timestamp, http_status int, body string, error string"
_MAX_BUFFERED_RESPONSES = 64

# Approximate batch size, which limits how many responses are lost if the job is interrupted.
REQUESTS_PER_SAVE = 200


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request to an HTTP or HTTPS URL and return the status code and body."""
    if not url.startswith(("http://", "https://")):
        raise ValueError(f"Not an HTTP address: {url}")
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode(errors="replace")


def fetch_payloads(
    requests: DataFrame,
    url: str = "url",
    fetch: Fetch = http_get,
    timeout: float = 30.0,
    concurrency: int = 8,
) -> DataFrame:
    """Make one request per row and add ``fetched_at``, ``http_status``, ``body`` and ``error``.

    A request that raises gets a null status and an ``error`` message without failing the task. At
    most ``concurrency`` requests are in flight at once. Spark repeats the requests whenever it
    evaluates the result, so save it before using it.
    """

    def fetch_url(request_url: str) -> dict:
        try:
            status, body = fetch(request_url, timeout)
            result = {"http_status": status, "body": body}
        except Exception as exc:
            result = {"error": f"{type(exc).__name__}: {exc}"}
        return {"fetched_at": datetime.now(UTC), **result}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _MAX_BUFFERED_RESPONSES):
                chunk = batch.slice(start, _MAX_BUFFERED_RESPONSES)
                rows = [
                    fetch_url(request_url) for request_url in chunk[url].to_pylist()
                ]
                responses = pa.RecordBatch.from_pylist(rows, _RESPONSE_SCHEMA)
                yield pa.RecordBatch.from_arrays(
                    chunk.columns + responses.columns,
                    chunk.column_names + _RESPONSE_SCHEMA.names,
                )

    schema = f"{requests.schema.toDDL()}, {_RESPONSE_DDL}"
    return requests.repartition(concurrency, url).mapInArrow(fetch_partition, schema)


def live_service(
    fetch: Fetch = http_get, timeout: float = 30.0, concurrency: int = 8
) -> Service:
    """Return a service that calls ``fetch``, adds a ``fetch_id`` and uses any error as the body."""

    def send_requests(requests: DataFrame) -> DataFrame:
        responses = fetch_payloads(requests, "url", fetch, timeout, concurrency)
        return responses.withColumns(
            {
                "fetch_id": F.xxhash64("url", "fetched_at"),
                "body": F.coalesce("body", "error"),
            }
        )

    return send_requests


def recorded_service(responses: DataFrame, keys: Sequence[str]) -> Service:
    """Return an offline service that replays recorded ``responses``, matched on ``keys``."""
    return lambda requests: responses.join(requests, list(keys), "left_semi")


class ResponseLog:
    """An append-only Parquet log of all responses received.

    Each row has a ``fetch_id``, the request ``keys`` and a ``problem`` column that is null for
    valid responses, so a restart does not have to parse the bodies again.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)

    def exists(self) -> bool:
        """Return whether the log directory exists, meaning that a fetch has been started."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Return a snapshot of the log. Later appends do not affect the returned DataFrame."""
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(self.path) if self.exists() else reader.parquet().limit(0)

    def fetch_missing(
        self, requests: DataFrame, service: Service, batch_size: int | None
    ) -> None:
        """Send requests with no valid response yet to ``service`` and append the responses.

        Responses are written in batches of about ``batch_size`` requests, or in a single batch if
        it is None. Responses that are already logged are skipped.
        """
        logged = self.read()
        missing = requests.join(
            logged.filter(F.isnull("problem")), self.keys, "left_anti"
        )
        failed_ids = logged.filter(F.isnotnull("problem")).select("fetch_id")
        batches = [missing]
        if batch_size:
            n_batches = math.ceil(missing.count() / batch_size)
            batched = missing.withColumn(
                "_batch", F.pmod(F.xxhash64("url"), max(n_batches, 1))
            )
            staged = write_table(batched.sortWithinPartitions("_batch"))
            batches = (
                staged.filter(F.col("_batch") == n).drop("_batch")
                for n in range(n_batches)
            )
        for batch in batches:
            new_responses = service(batch).join(failed_ids, "fetch_id", "left_anti")
            new_responses.select(*logged.columns).write.parquet(
                self.path, mode="append"
            )
