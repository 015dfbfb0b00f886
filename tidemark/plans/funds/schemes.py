"""Load fund schemes and match them to a broker's fund listings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.documents import (
    json_integer,
    filter_json_objects,
    parse_document,
)
from tidemark.functions.text import ISO_WITH_TIME, parse_date, resource_url
from tidemark.operators.dedupe import keep_max_by
from tidemark.operators.joins import salted_join, salted_lookup
from tidemark.operators.tables import drop_missing, stage_counts
from tidemark.sources.keyed_table import KeyedTable
from tidemark.sources.outputs import Outputs
from tidemark.sources.schemas import BROKER_FUNDS, SCHEME_PAGES, SCHEMES
from tidemark.sources.tables import check_tables, read_table
from tidemark.workspace import materialize, run_concurrently, write_table

log = logging.getLogger(__name__)

NAV_SERVICE_URL = "https://funds.example/mf"

# Scheme attribute columns shared by the scheme master and all downstream tables.
ATTRIBUTES = (
    "tradingsymbol",
    "isin_growth",
    "isin_div_reinvestment",
    "amc",
    "fund_name",
    "scheme_name",
    "dividend_type",
    "scheme_type",
    "plan_type",
)
ATTRIBUTES_SCHEMA = ", ".join(f"{name} string" for name in ATTRIBUTES)

_SCHEME_COLUMNS = ("scheme_name", "isin_growth", "isin_div_reinvestment")
_LISTING_COLUMNS = ("amc", "fund_name", "dividend_type", "scheme_type", "plan_type")
_PAGE_SCHEMA = (
    "array<struct<schemeCode: variant, schemeName: string, "
    "isinGrowth: string, isinDivReinvestment: string>>"
)


def parse_scheme_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into one typed row per JSON object, retaining duplicates.

    A page without objects yields a placeholder row with ``is_item`` false, which retains the body
    if it is not a JSON array.
    """
    items = F.col("items")
    is_readable = F.col("items").isNotNull()
    parsed = pages.withColumn(
        "items", filter_json_objects(parse_document("body", _PAGE_SCHEMA))
    ).select(
        "page_id",
        "fetched_at",
        is_readable.alias("is_readable"),
        F.when(~is_readable, F.col("body")).alias("body"),
        items,
    )
    return parsed.withColumn("item", F.explode_outer(items)).select(
        *parsed.drop("items").columns,
        F.isnotnull("item").alias("is_item"),
        json_integer(F.col("item.schemeCode")).alias("scheme_code"),
        F.col("item.schemeName").alias("scheme_name"),
        F.col("item.isinGrowth").alias("isin_growth"),
        F.col("item.isinDivReinvestment").alias("isin_div_reinvestment"),
    )


def deduplicate_schemes(schemes: DataFrame) -> DataFrame:
    """Keep the most recently fetched row per scheme code, breaking ties by highest page ID."""
    valid = schemes.filter(F.col("scheme_code").isNotNull())
    latest = keep_max_by(
        valid, ["scheme_code"], ["fetched_at", "page_id", *_SCHEME_COLUMNS]
    )
    return latest.select("scheme_code", *_SCHEME_COLUMNS)


def _last_price_date() -> Column:
    return parse_date(F.trim(F.col("last_price_date").cast("string")), ISO_WITH_TIME)


def _has_isin() -> Column:
    return F.coalesce("isin_growth", "isin_div_reinvestment").isNotNull()


def _has_name() -> Column:
    return F.coalesce("amc", "fund_name").isNotNull()


def _isin_join_condition() -> Column:
    return F.col("isin_growth") == F.col("tradingsymbol")


def build_master(
    schemes: DataFrame, broker_funds: DataFrame, base_url: str = NAV_SERVICE_URL
) -> DataFrame:
    """Join schemes to named broker listings on growth ISIN and add the NAV URL to each match."""
    named_funds = broker_funds.filter(_has_name())
    joined = salted_join(
        schemes, named_funds, "isin_growth", "tradingsymbol", "scheme_code"
    )
    return joined.select(
        "scheme_code", *ATTRIBUTES, resource_url(base_url, "scheme_code").alias("url")
    )


def build_directory(schemes: DataFrame, broker_funds: DataFrame) -> DataFrame:
    """Build the scheme master with one row per scheme, using its most recently priced listing.

    Listings are deduplicated by symbol first to avoid a many-to-many join. The join is salted so
    that schemes sharing a skewed key are spread across tasks.
    """
    sort_columns = [-F.unix_date(_last_price_date()), *map(F.col, _LISTING_COLUMNS)]
    nulls_last_key = F.struct(
        *[field for col in sort_columns for field in (col.isNull(), col)]
    )
    latest_listing = F.min_by(
        F.struct("tradingsymbol", *_LISTING_COLUMNS), nulls_last_key
    )
    listings = (
        broker_funds.filter(_has_name())
        .groupBy(F.col("tradingsymbol").alias("isin_growth"))
        .agg(latest_listing.alias("listing"), F.count("*").alias("n_listings"))
        .select("isin_growth", "listing.*", "n_listings")
    )
    joined = salted_lookup(schemes, listings, ["isin_growth"], "scheme_code", "inner")
    return joined.select("scheme_code", *ATTRIBUTES, "n_listings")


def with_attributes(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the scheme attributes, which are null for schemes missing from the directory."""
    return df.join(directory.select("scheme_code", *ATTRIBUTES), "scheme_code", "left")


def with_category(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add each scheme's category as ``scheme_type``, dropping schemes without one."""
    return df.join(
        drop_missing(directory.select("scheme_code", "scheme_type")), "scheme_code"
    )


def master_stage_counts(schemes: DataFrame, broker_funds: DataFrame) -> DataFrame:
    """Count the rows after each step of :func:`build_master` without the row-level join."""
    listings = broker_funds.groupBy("tradingsymbol").agg(
        F.count("*").alias("n_listings"), F.count_if(_has_name()).alias("n_named")
    )
    isins = schemes.groupBy("isin_growth").agg(
        F.count("*").alias("n_schemes"), F.count_if(_has_isin()).alias("n_with_isin")
    )
    count_exprs = {
        "listed": F.col("n_schemes"),
        "with_isin": F.col("n_with_isin"),
        "joined": F.col("n_with_isin") * F.coalesce("n_listings", F.lit(1)),
        "master": F.col("n_with_isin") * F.col("n_named"),
    }
    counts = stage_counts(
        isins.join(listings, _isin_join_condition(), "left"), count_exprs
    )
    return counts.withColumnRenamed("pct_of_first", "pct_of_listed")


def merge_schemes(store: KeyedTable, incoming: DataFrame) -> DataFrame:
    """Upsert new and changed schemes into ``store``; return each incoming scheme's ``change``."""
    stored = store.read().select(
        "scheme_code", F.struct(*_SCHEME_COLUMNS).alias("stored")
    )
    change = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("stored") == F.struct(*_SCHEME_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    changes = materialize(
        incoming.join(stored, "scheme_code", "left")
        .withColumn("change", change)
        .drop("stored")
    )
    store.upsert(changes.filter(F.col("change") != "unchanged"))
    return changes.select("scheme_code", "change")


def scheme_list_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the downloaded scheme pages, save the typed rows and quarantine malformed pages."""
    outputs = Outputs(spark, output_dir)
    parsed = write_table(parse_scheme_pages(read_table(spark, data_dir, SCHEME_PAGES)))
    schemes = parsed.filter("is_item").select(
        "page_id", "fetched_at", "scheme_code", *_SCHEME_COLUMNS
    )
    unreadable_pages = parsed.filter("NOT is_readable").select(
        "page_id", "fetched_at", "body"
    )
    saved_schemes, _ = run_concurrently(
        spark,
        lambda: outputs.save_csv(schemes, "scheme_list"),
        lambda: outputs.save_parquet(unreadable_pages, "unreadable_pages"),
    )
    return saved_schemes


def broker_fund_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the broker's fund list with ``last_price_date`` parsed as a date."""
    check_tables(spark, data_dir, BROKER_FUNDS)
    funds = read_table(spark, data_dir, BROKER_FUNDS)
    parsed = funds.withColumn("last_price_date", _last_price_date())
    return Outputs(spark, output_dir).save_csv(parsed, "broker_funds")


def scheme_master(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_url: str = NAV_SERVICE_URL,
    schemes_csv: str | None = None,
    broker_funds_csv: str | None = None,
) -> DataFrame:
    """Join schemes to the broker's funds, add NAV URLs and save the scheme master.

    Either input table can be overridden with a CSV, such as the output of its load job.
    """
    schemes = read_table(spark, data_dir, SCHEMES, schemes_csv)
    funds = read_table(spark, data_dir, BROKER_FUNDS, broker_funds_csv)
    outputs = Outputs(spark, output_dir)
    saved_master, step_counts = run_concurrently(
        spark,
        lambda: outputs.save_csv(
            build_master(schemes, funds, base_url), "scheme_master"
        ),
        lambda: master_stage_counts(schemes, funds).collect(),
    )
    for row in step_counts:
        log.info("%d rows left after step %d (%s)", row.n_rows, row.step, row.stage)
    return saved_master


def fund_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributes of broker-listed schemes, with ``scheme_code`` as a unique join key."""
    return build_directory(
        read_table(spark, data_dir, SCHEMES), read_table(spark, data_dir, BROKER_FUNDS)
    )


def scheme_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each step of building the scheme master."""
    return master_stage_counts(
        read_table(spark, data_dir, SCHEMES), read_table(spark, data_dir, BROKER_FUNDS)
    )


def scheme_list_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest download into the stored scheme list without deleting any schemes.

    The first run initializes the store from the ``schemes`` table. Returns the merged list, with
    ``change`` set to 'inserted', 'updated', 'unchanged' or 'absent' (missing from the download).
    """
    path = Outputs(spark, output_dir).path("scheme_store")
    store = KeyedTable(spark, path, SCHEMES.schema, ["scheme_code"])
    if not store.exists():
        store.replace(read_table(spark, data_dir, SCHEMES))
    incoming = deduplicate_schemes(
        parse_scheme_pages(read_table(spark, data_dir, SCHEME_PAGES))
    )
    changes = merge_schemes(store, incoming)
    return (
        store.read().join(changes, "scheme_code", "left").fillna({"change": "absent"})
    )
