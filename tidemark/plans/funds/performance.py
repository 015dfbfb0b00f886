"""Annualized return and volatility per scheme and year, with summary statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ranking import exact_medians
from tidemark.operators.returns import daily_returns, performance
from tidemark.operators.tables import profile
from tidemark.plans.funds.history_files import read_history
from tidemark.plans.funds.nav import NAV, latest_nav, nav_daily_returns
from tidemark.plans.funds.schemes import (
    ATTRIBUTES,
    ATTRIBUTES_SCHEMA,
    fund_directory,
    with_attributes,
)
from tidemark.sources.outputs import Outputs
from tidemark.workspace import materialize

SCHEME_YEAR = ("scheme_code", "year")
METRICS = ("n_obs", "annualized_return", "annualized_volatility")
METRICS_SCHEMA = "n_obs bigint, annualized_return double, annualized_volatility double"
PERFORMANCE_SCHEMA = (
    f"scheme_code bigint, year int, {ATTRIBUTES_SCHEMA}, {METRICS_SCHEMA}"
)

# Minimum number of daily returns for a fund-year to be included in cross-fund comparisons.
MIN_OBS_PER_YEAR = 200


def yearly_performance(returns: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate daily NAV returns into metrics per scheme and calendar year, plus ``extra_aggs``."""
    return performance(
        returns, ["scheme_code", F.year("nav_date").alias("year")], *extra_aggs
    )


def performance_with_attributes(
    returns: DataFrame, directory_df: DataFrame
) -> DataFrame:
    """Compute :func:`yearly_performance`, joining scheme attributes after the aggregation."""
    yearly_df = with_attributes(yearly_performance(returns), directory_df)
    return yearly_df.select(*SCHEME_YEAR, *ATTRIBUTES, *METRICS)


def history_returns(history: DataFrame) -> DataFrame:
    """Compute daily returns from a NAV history extract that may have duplicate or invalid rows."""
    return daily_returns(latest_nav(history), NAV, "nav")


def save_performance(
    outputs: Outputs, returns: DataFrame, directory_df: DataFrame
) -> DataFrame:
    """Write :func:`performance_with_attributes` as CSV, ordered by scheme and year."""
    # Materialize first: a global sort scans its input twice, once to sample the range bounds.
    performance_df = materialize(performance_with_attributes(returns, directory_df))
    return outputs.save_csv(performance_df.orderBy(*SCHEME_YEAR), "annual_performance")


def summarize_categories(performance_df: DataFrame) -> DataFrame:
    """Aggregate funds with enough observations per year: by category, by fund house and overall."""
    eligible_df = performance_df.filter(
        (F.col("n_obs") >= MIN_OBS_PER_YEAR) & F.col("annualized_return").isNotNull()
    )
    dimensions = {
        "scheme_type": F.col("scheme_type"),
        "amc": F.col("amc"),
        "all": F.lit("all"),
    }
    dimension_structs = [
        F.struct(
            F.lit(name).alias("dimension"),
            F.coalesce(member, F.lit("unknown")).alias("member"),
        )
        for name, member in dimensions.items()
    ]
    group_by = ["year", "dimension", "member"]
    measures = ["annualized_return", "annualized_volatility"]
    exploded_df = materialize(
        eligible_df.select(
            *SCHEME_YEAR, *measures, F.inline(F.array(*dimension_structs))
        )
    )
    means = exploded_df.groupBy(*group_by).agg(
        F.count("*").alias("n_funds"), F.avg("annualized_return").alias("mean_return")
    )
    medians = exact_medians(exploded_df, group_by, "scheme_code", measures)
    return means.join(medians, group_by).withColumnsRenamed(
        {
            "annualized_return": "median_return",
            "annualized_volatility": "median_volatility",
        }
    )


def load_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`performance_with_attributes` from the raw tables, without writing output."""
    return performance_with_attributes(
        nav_daily_returns(spark, data_dir), fund_directory(spark, data_dir)
    )


def annual_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_csv: str | None = None,
) -> DataFrame:
    """Write each scheme's annualized return and volatility per year, with its attributes.

    NAVs are read from ``history_csv`` if given (a saved extract or a file in the feed layout),
    otherwise from the ``nav_quotes`` table.
    """
    if history_csv:
        returns = history_returns(read_history(spark, history_csv))
    else:
        returns = nav_daily_returns(spark, data_dir)
    return save_performance(
        Outputs(spark, output_dir), returns, fund_directory(spark, data_dir)
    )


def performance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the annual performance table: types, null counts, distinct counts and ranges."""
    return profile(load_performance(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly mean and median fund performance by category, by fund house and overall."""
    return summarize_categories(load_performance(spark, data_dir))
