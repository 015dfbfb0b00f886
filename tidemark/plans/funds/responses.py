"""Fetch each scheme's history from the NAV service and parse the JSON responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.documents import (
    json_integer,
    json_number,
    json_raw_string,
    parse_document,
)
from tidemark.functions.numeric import positive_or_null
from tidemark.functions.text import parse_decimal, resource_url
from tidemark.operators.dedupe import upsert_rows
from tidemark.plans.funds.nav import parse_nav_date
from tidemark.plans.funds.schemes import (
    ATTRIBUTES,
    ATTRIBUTES_SCHEMA,
    NAV_SERVICE_URL,
    fund_directory,
    with_attributes,
)
from tidemark.sources.fetch import (
    REQUESTS_PER_SAVE,
    ResponseLog,
    Service,
    recorded_service,
)
from tidemark.sources.outputs import Outputs
from tidemark.sources.schemas import NAV_PAYLOADS
from tidemark.sources.tables import has_table, read_table
from tidemark.workspace import run_concurrently

HISTORY_SCHEMA = (
    f"fetch_id bigint, fetched_at timestamp, scheme_code bigint, {ATTRIBUTES_SCHEMA}, "
    "nav_date date, nav double"
)
# Parsed responses, saved as Parquet alongside the history for stages that read few columns.
ITEMS_NAME = "nav_items"

_REQUEST_KEYS = ["requested_code"]
_RESPONSE_COLUMNS = [
    "fetch_id",
    *_REQUEST_KEYS,
    "url",
    "fetched_at",
    "http_status",
    "body",
]
_BODY_SCHEMA = "struct<meta: struct<scheme_code: variant>, data: variant>"
_ITEMS_SCHEMA = "array<struct<date: variant, nav: variant>>"


def _n_items(data: Column) -> Column:
    """Return the length of a variant holding a JSON array, or null for any other value."""
    return F.array_size(F.try_variant_get(data, "$", "array<boolean>"))


def parse_responses(payloads: DataFrame) -> DataFrame:
    """Parse ``scheme_code`` and ``items`` from each response, setting ``problem`` if invalid.

    The items remain a single variant, which is much smaller to shuffle than an array of structs.
    """
    document = F.col("document")
    scheme_code = json_integer(document.meta.scheme_code)
    problem = (
        F.when(~F.col("http_status").eqNullSafe(200), "request_failed")
        .when(document.isNull(), "not_a_json_object")
        .when(scheme_code.isNull(), "no_scheme_code")
        .when(_n_items(document.data).isNull(), "no_data_array")
    )
    return payloads.withColumn("document", parse_document("body", _BODY_SCHEMA)).select(
        *payloads.columns,
        scheme_code.alias("scheme_code"),
        F.when(problem.isNull(), document.data).alias("items"),
        problem.alias("problem"),
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Explode the output of :func:`parse_responses` into one row per item.

    An invalid ``nav_date`` or ``nav`` becomes null. A response without items yields a placeholder
    row with ``is_item`` false, which retains the body if ``problem`` is set. This lets the history
    and :func:`unusable_responses` share a single parse.
    """
    item = F.col("item")
    nav = F.coalesce(parse_decimal("nav"), json_number(item.nav))
    return (
        responses.withColumn("body", F.when(F.isnotnull("problem"), F.col("body")))
        .withColumn(
            "item", F.explode_outer(F.try_variant_get("items", "$", _ITEMS_SCHEMA))
        )
        .withColumns(
            {"nav_date": json_raw_string(item.date), "nav": json_raw_string(item.nav)}
        )
        .withColumns(
            {"nav_date": parse_nav_date("nav_date"), "nav": positive_or_null(nav)}
        )
        .withColumn("is_item", item.isNotNull())
        .drop("items", "item")
    )


def unusable_responses(flattened: DataFrame) -> DataFrame:
    """Return the responses with a ``problem`` from saved :func:`flatten_responses` output."""
    return flattened.filter(F.isnotnull("problem")).select(
        *_RESPONSE_COLUMNS, "problem"
    )


def filter_requested_responses(directory: DataFrame, payloads: DataFrame) -> DataFrame:
    """Keep the responses whose requested scheme is in the directory."""
    scheme_codes = directory.select(F.col("scheme_code").alias("requested_code"))
    return payloads.join(scheme_codes, "requested_code", "left_semi")


def nav_items(payloads: DataFrame, directory: DataFrame) -> DataFrame:
    """Flatten the responses for the directory's schemes and add scheme attributes.

    Duplicates are retained. Attributes are joined before each response is exploded into hundreds
    of rows.
    """
    responses = parse_responses(filter_requested_responses(directory, payloads))
    return flatten_responses(with_attributes(responses, directory))


def save_history(
    outputs: Outputs, payloads: DataFrame, directory: DataFrame
) -> DataFrame:
    """Parse the responses once, then save the NAV history and the unusable responses.

    The history repeats the scheme attributes on every row, so its CSV files are gzipped.
    """
    items = outputs.save_parquet(nav_items(payloads, directory), ITEMS_NAME)
    columns = "fetch_id", "fetched_at", "scheme_code", *ATTRIBUTES, "nav_date", "nav"
    history = items.filter("is_item").select(*columns)
    saved_history, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.save_csv(history, "nav_history", compression="gzip"),
        lambda: outputs.save_parquet(unusable_responses(items), "unusable_responses"),
    )
    return saved_history


def response_store(outputs: Outputs) -> ResponseLog:
    """Return the log of fetched NAV responses stored in ``outputs``."""
    schema = f"{NAV_PAYLOADS.schema}, problem string, n_items int"
    return ResponseLog(
        outputs.spark, outputs.path("nav_responses"), schema, _REQUEST_KEYS
    )


def load_saved_responses(outputs: Outputs) -> DataFrame:
    """Load the fetched responses with the schema of the ``nav_payloads`` table."""
    return response_store(outputs).read().select(*_RESPONSE_COLUMNS)


def load_all_responses(outputs: Outputs, data_dir: str) -> DataFrame:
    """Load and merge the responses in ``outputs`` and the ``nav_payloads`` table."""
    spark = outputs.spark
    if not response_store(outputs).exists():
        return read_table(spark, data_dir, NAV_PAYLOADS)
    if not has_table(spark, data_dir, NAV_PAYLOADS):
        return load_saved_responses(outputs)
    input_payloads = read_table(spark, data_dir, NAV_PAYLOADS)
    return upsert_rows(input_payloads, load_saved_responses(outputs), ["fetch_id"])


def build_nav_requests(
    directory: DataFrame, base_url: str = NAV_SERVICE_URL
) -> DataFrame:
    """Build one request per scheme in the directory."""
    code = F.col("scheme_code")
    return directory.select(
        code.alias("requested_code"), resource_url(base_url, code).alias("url")
    )


def fetch_histories(
    outputs: Outputs,
    requests: DataFrame,
    service: Service,
    requests_per_save: int | None = REQUESTS_PER_SAVE,
) -> None:
    """Send the requests that have no usable saved response, and save every response."""

    def fetch_batch(batch: DataFrame) -> DataFrame:
        return parse_responses(service(batch)).withColumn(
            "n_items", _n_items(F.col("items"))
        )

    response_store(outputs).fetch_missing(requests, fetch_batch, requests_per_save)


def fetch_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Report each request's latest usable attempt, falling back to its latest attempt."""
    usable = F.col("problem").isNull().alias("usable")
    attempts = responses.groupBy("requested_code").agg(
        F.count("*").alias("n_attempts"),
        F.max(
            F.struct(usable, "fetched_at", "fetch_id", "http_status", "n_items")
        ).alias("chosen"),
    )
    selected_attempt = F.col("chosen")
    outcome = (
        F.when(selected_attempt.isNull(), "unanswered")
        .when(selected_attempt.usable, "ok")
        .when(selected_attempt.http_status == 200, "bad_body")
        .otherwise("request_failed")
    )
    return requests.join(attempts, "requested_code", "left").select(
        F.col("requested_code").alias("scheme_code"),
        "url",
        F.coalesce("n_attempts", F.lit(0)).alias("n_attempts"),
        "chosen.fetch_id",
        outcome.alias("outcome"),
        "chosen.n_items",
    )


def nav_fetch_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_url: str = NAV_SERVICE_URL,
    service: Service | None = None,
    requests_per_save: int = REQUESTS_PER_SAVE,
) -> DataFrame:
    """Fetch the missing NAV histories and return the fetch outcome for every scheme.

    Pass ``live_service()`` to use the network. Responses are checkpointed about every
    ``requests_per_save`` requests, so an interruption loses at most one batch. Without a service,
    all responses are replayed from the ``nav_payloads`` table in a single batch.
    """
    outputs = Outputs(spark, output_dir)
    requests = build_nav_requests(fund_directory(spark, data_dir), base_url)
    source = service or recorded_service(
        read_table(spark, data_dir, NAV_PAYLOADS), _REQUEST_KEYS
    )
    fetch_histories(outputs, requests, source, requests_per_save if service else None)
    return fetch_outcomes(requests, response_store(outputs).read())


def nav_history_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the NAV responses into a daily table with scheme attributes, and save it.

    Responses come from the ``nav_payloads`` table and from any fetch into the same ``output_dir``.
    """
    outputs = Outputs(spark, output_dir)
    payloads = load_all_responses(outputs, data_dir)
    return save_history(outputs, payloads, fund_directory(spark, data_dir))
