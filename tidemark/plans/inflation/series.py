"""Convert published inflation figures into regular, gap-filled monthly time series."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import finite_or_null
from tidemark.functions.text import MONTH_FIRST, parse_date
from tidemark.models.decomposition import impute_seasonal
from tidemark.operators.calendars import fill_missing_months
from tidemark.operators.dedupe import latest_value
from tidemark.operators.panel import Panel
from tidemark.operators.tables import with_column_no_inline
from tidemark.operators.windows import interpolate
from tidemark.sources.outputs import Outputs
from tidemark.sources.schemas import INFLATION
from tidemark.sources.tables import read_table
from tidemark.workspace import run_concurrently

SERIES = Panel(("series_id",), "month_start")


def _published_date() -> Column:
    return parse_date(F.trim("obs_date"), MONTH_FIRST)


def cpi_figures(inflation: DataFrame) -> DataFrame:
    """Add typed ``month_start`` and ``figure`` columns to every CPI inflation release."""
    with_month = with_column_no_inline(inflation, "month_start", _published_date())
    return with_month.withColumn("figure", finite_or_null("cpi_yoy"))


def food_figures(food_inflation: DataFrame) -> DataFrame:
    """Add typed ``month_start`` and ``figure`` columns to every food inflation release."""
    return food_inflation.withColumns(
        {"month_start": F.col("obs_date"), "figure": finite_or_null("food_yoy")}
    )


def misdated_figures(inflation: DataFrame) -> DataFrame:
    """Return the raw rows whose date is unparseable or not a month start, with the ``reason``."""
    day = F.dayofmonth(_published_date())
    reason = F.when(day.isNull(), "unreadable_date").otherwise("mid_month_date")
    return inflation.filter(~day.eqNullSafe(1)).withColumn("reason", reason)


def build_monthly_grid(**measures: DataFrame) -> DataFrame:
    """Align measures on one monthly calendar per series, keeping each month's latest value.

    ``has_<measure>`` marks the months that have a release, even if its value is invalid.
    The measures are unioned rather than joined, so they all share the same two shuffles.
    """
    releases = [
        df.select(
            *SERIES.row_key, "released_at", F.col("figure").alias(name)
        ).withColumn(f"has_{name}", F.lit(True))
        for name, df in measures.items()
    ]
    all_releases = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), releases
    )
    monthly = all_releases.groupBy(*SERIES.row_key).agg(
        *[latest_value(name, "released_at").alias(name) for name in measures],
        *[F.max(f"has_{name}").alias(f"has_{name}") for name in measures],
    )
    return fill_missing_months(SERIES.distribute(monthly), SERIES)


def interpolated_cpi(inflation: DataFrame) -> DataFrame:
    """Linearly interpolate missing CPI values and flag them with ``is_filled``.

    Months before a series' first observation are dropped.
    """
    interpolated = build_monthly_grid(cpi=cpi_figures(inflation)).select(
        *SERIES.row_key,
        interpolate(SERIES, "cpi").alias("cpi"),
        F.col("cpi").isNull().alias("is_filled"),
    )
    return interpolated.filter(F.col("cpi").isNotNull())


def imputed_cpi(interpolated: DataFrame) -> DataFrame:
    """Re-impute interpolated CPI values from trend and seasonality, preserving other columns."""
    return impute_seasonal(interpolated, SERIES, "cpi", "is_filled")


def inflation_monthly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series on a regular monthly calendar, with revisions resolved and null gaps."""
    figures = cpi_figures(read_table(spark, data_dir, INFLATION))
    return build_monthly_grid(cpi=figures).select(*SERIES.row_key, "cpi")


def inflation_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series with missing values linearly interpolated over time."""
    return interpolated_cpi(read_table(spark, data_dir, INFLATION))


def inflation_imputed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    figures_csv: str | None = None,
) -> DataFrame:
    """Impute gaps from trend and seasonality, save the series and quarantine misdated rows.

    Reads the ``inflation`` table, or ``figures_csv`` if given. Observed values are unchanged.
    """
    inflation = read_table(spark, data_dir, INFLATION, figures_csv)
    outputs = Outputs(spark, output_dir)
    saved_cpi, _ = run_concurrently(
        spark,
        lambda: outputs.save_parquet(
            imputed_cpi(interpolated_cpi(inflation)), "imputed_cpi"
        ),
        lambda: outputs.save_parquet(misdated_figures(inflation), "misdated_figures"),
    )
    return saved_cpi
