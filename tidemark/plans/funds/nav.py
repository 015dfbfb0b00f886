"""Validation, deduplication, returns and coverage for the daily NAV feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import positive_or_null
from tidemark.functions.text import DAY_FIRST, format_date, parse_date, parse_decimal
from tidemark.operators.calendars import fill_missing_months, resample_monthly
from tidemark.operators.dedupe import keep_latest
from tidemark.operators.panel import Panel
from tidemark.operators.returns import daily_returns
from tidemark.operators.tables import drop_missing, with_column_no_inline
from tidemark.sources.outputs import Outputs
from tidemark.sources.schemas import NAV_QUOTES
from tidemark.sources.tables import read_table
from tidemark.workspace import run_concurrently

NAV = Panel(("scheme_code",), "nav_date")
NAV_SCHEMA = "scheme_code bigint, nav_date date, nav double, fetched_at timestamp"

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_SIZE = 14


def parse_nav_date(column: Column | str) -> Column:
    """Parse the feed's day-month-year string as a date, returning null if it is invalid."""
    return parse_date(F.trim(column), DAY_FIRST)


def parse_quotes(quotes: DataFrame) -> DataFrame:
    """Parse the date and NAV of raw quotes. Invalid values and non-positive NAVs become null."""
    parsed_cols = {"nav_date": parse_nav_date("nav_date"), "nav": parse_decimal("nav")}
    return quotes.withColumns(parsed_cols).withColumn("nav", positive_or_null("nav"))


def latest_nav(parsed_df: DataFrame) -> DataFrame:
    """Return the last fetched valid NAV per scheme and date, breaking ties by the larger NAV."""
    return keep_latest(parsed_df, NAV.row_key, "nav", "fetched_at")


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Parse raw quotes and deduplicate them to one NAV per scheme and date."""
    return latest_nav(parse_quotes(quotes))


def invalid_quotes(quotes: DataFrame) -> DataFrame:
    """Return the raw quotes that :func:`clean_quotes` rejects, with a ``reason`` column."""
    parsed_df = parse_quotes(quotes.withColumn("raw", F.struct(*quotes.columns)))
    reason = F.when(F.isnull("nav_date"), "bad_date").when(F.isnull("nav"), "bad_nav")
    rejected_df = drop_missing(
        with_column_no_inline(parsed_df, "reason", reason), ["reason"]
    )
    return rejected_df.select("raw.*", "reason")


def nav_returns(quotes: DataFrame) -> DataFrame:
    """Clean raw quotes and compute the returns between each scheme's consecutive NAVs."""
    return daily_returns(clean_quotes(quotes).drop("fetched_at"), NAV, "nav")


def quote_quality(quotes: DataFrame) -> DataFrame:
    """Compute data quality metrics per scheme: row counts by outcome, conflicts and date gaps."""
    daily_stats = (
        parse_quotes(quotes)
        .groupBy(*NAV.row_key)
        .agg(
            F.count("*").alias("n_rows"),
            F.count("nav").alias("n_values"),
            (F.min("nav") < F.max("nav")).alias("has_conflict"),
        )
    )
    has_date = F.col("nav_date").isNotNull()
    valid_nav_date = F.when(has_date & (F.col("n_values") > 0), F.col("nav_date"))
    gap_days = F.datediff(
        "kept_date", F.lag("kept_date").over(NAV.whole.orderBy("kept_date"))
    )

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    return (
        daily_stats.withColumn("kept_date", valid_nav_date)
        .withColumn("gap", gap_days)
        .groupBy("scheme_code")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            sum_if(~has_date, F.col("n_rows")).alias("n_bad_date"),
            sum_if(has_date, F.col("n_rows") - F.col("n_values")).alias("n_bad_nav"),
            sum_if(valid_nav_date.isNotNull(), F.col("n_values") - 1).alias(
                "n_superseded"
            ),
            F.count("kept_date").alias("n_kept"),
            F.count_if(has_date & F.col("has_conflict")).alias("n_conflict_dates"),
            F.min("kept_date").alias("first_date"),
            F.max("kept_date").alias("last_date"),
            F.max("gap").alias("longest_gap_days"),
        )
    )


def monthly_nav(nav_df: DataFrame) -> DataFrame:
    """Resample clean daily NAVs to gap-free months: day count, mean and forward-filled last NAV."""
    monthly_panel = Panel(NAV.keys, "month_start")
    monthly_df = resample_monthly(
        nav_df.repartition(*NAV.keys),
        NAV,
        F.count("*").cast("int").alias("n_days"),
        F.avg("nav").alias("mean_nav"),
        F.max_by("nav", "nav_date").alias("last_nav"),
    )
    filled_nav = F.last("last_nav", ignorenulls=True).over(monthly_panel.so_far)
    return (
        fill_missing_months(monthly_df, monthly_panel)
        .fillna({"n_days": 0})
        .withColumn("last_nav", filled_nav)
    )


def quote_coverage(quotes: DataFrame) -> DataFrame:
    """Count valid rows and estimate distinct schemes and scheme-days by month, year and overall.

    Only two HyperLogLog sketches are shuffled per task and month; rollups merge monthly sketches.
    """
    parsed_df = parse_quotes(quotes)
    month = F.when(F.col("nav").isNotNull(), F.trunc("nav_date", "month"))
    monthly_sketches = parsed_df.groupBy(month.alias("month")).agg(
        F.count(month).alias("n_rows"),
        F.hll_sketch_agg("scheme_code", _SKETCH_SIZE).alias("schemes"),
        F.hll_sketch_agg(F.xxhash64(*NAV.row_key), _SKETCH_SIZE).alias("scheme_days"),
    )
    periods = F.array(
        format_date("month", "yyyy-MM"), format_date("month", "yyyy"), F.lit("all")
    )

    def estimate_distinct(sketch_col: str) -> Column:
        # An unmerged sketch's estimate depends on insertion order. Union the sketch with itself
        # to make the estimate order-independent.
        merged = F.hll_union_agg(sketch_col)
        return F.hll_sketch_estimate(F.hll_union(merged, merged)).alias(
            f"approx_{sketch_col}"
        )

    return (
        monthly_sketches.filter(F.col("n_rows") > 0)
        .withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            estimate_distinct("schemes"),
            estimate_distinct("scheme_days"),
        )
    )


def nav_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one typed NAV per scheme and date, and quarantine invalid feed rows."""
    outputs = Outputs(spark, output_dir)
    quotes = read_table(spark, data_dir, NAV_QUOTES)
    clean_df, _ = run_concurrently(
        spark,
        lambda: outputs.save_parquet(clean_quotes(quotes), "nav_clean"),
        lambda: outputs.save_parquet(invalid_quotes(quotes), "nav_quarantine"),
    )
    return clean_df


def nav_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many raw NAV rows per scheme are invalid, superseded or retained."""
    return quote_quality(read_table(spark, data_dir, NAV_QUOTES))


def nav_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily simple and log returns for each scheme."""
    return nav_returns(read_table(spark, data_dir, NAV_QUOTES))


def nav_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each scheme's NAV to a regular monthly series."""
    return monthly_nav(clean_quotes(read_table(spark, data_dir, NAV_QUOTES)))


def approx_nav_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many schemes and scheme-days the raw feed covers in each period."""
    return quote_coverage(read_table(spark, data_dir, NAV_QUOTES))
