"""Read and write NAV history CSV files in the source feed layout or this library's extract layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import positive_or_null
from tidemark.functions.text import format_date
from tidemark.operators.tables import conform_to_schema, drop_missing
from tidemark.plans.funds.nav import NAV_SCHEMA
from tidemark.sources.csv_files import read_csv_header, read_csv
from tidemark.sources.outputs import Outputs
from tidemark.sources.schemas import InputError, require_columns

# Maps feed column names to internal names, in the feed's column order.
FEED_COLUMNS = {
    "schemeCode_NAV": "scheme_code",
    "tradingsymbol": "tradingsymbol",
    "isinGrowth": "isin_growth",
    "isinDivReinvestment": "isin_div_reinvestment",
    "amc": "amc",
    "name": "fund_name",
    "schemeName": "scheme_name",
    "dividend_type": "dividend_type",
    "scheme_type": "scheme_type",
    "plan": "plan_type",
    "date": "nav_date",
    "nav": "nav",
}
_FEED_HISTORY = "feed_history"


def _read_feed_layout(spark: SparkSession, path: str) -> DataFrame:
    feed_df = read_csv(spark, path, "schemeCode_NAV bigint, date date, nav double")
    return conform_to_schema(
        feed_df.withColumn("fetched_at", F.lit(None)), NAV_SCHEMA, FEED_COLUMNS
    )


def save_feed_history(outputs: Outputs, nav_df: DataFrame) -> DataFrame:
    """Write NAV rows and their attributes in the feed layout, then read back the typed NAVs."""
    formatted_df = nav_df.withColumn("nav_date", format_date("nav_date", "dd-MM-yyyy"))
    outputs.save_csv(
        formatted_df.select(*FEED_COLUMNS.values()).toDF(*FEED_COLUMNS), _FEED_HISTORY
    )
    return _read_feed_layout(outputs.spark, outputs.path(f"{_FEED_HISTORY}.csv"))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a NAV history in either layout into typed columns, setting invalid values to null.

    The file is rejected if a required column is missing, or if it has rows but none is valid.
    """
    if "fetched_at" in (header := read_csv_header(spark, path)):
        history = read_csv(spark, path, NAV_SCHEMA)
    else:
        require_columns(header, FEED_COLUMNS, path)
        history = _read_feed_layout(spark, path)
    history = history.withColumn("nav", positive_or_null("nav"))
    if drop_missing(history.drop("fetched_at")).isEmpty() and not history.isEmpty():
        raise InputError(f"No row of {path} has a valid scheme code, date and NAV")
    return history
