"""Join inflation to its four economic drivers and build the modelling panel."""

import datetime
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.calendars import broadcast_calendar, split_by_date
from tidemark.operators.tables import drop_missing, tag
from tidemark.operators.windows import interpolate
from tidemark.plans.inflation.series import (
    SERIES,
    cpi_figures,
    food_figures,
    imputed_cpi,
    build_monthly_grid,
)
from tidemark.plans.prices.rates import clean_rates, with_rate_in_force
from tidemark.sources.schemas import FOOD_INFLATION, INFLATION, MARKET_RATES, InputError
from tidemark.sources.tables import read_table

# Food inflation, the crude oil price, the exchange rate and the central bank's policy rate.
DRIVERS = ("food", "crude", "fx", "policy")
INPUT_TABLES = (INFLATION, FOOD_INFLATION, MARKET_RATES)

# Models train on FIRST_MONTH through CUTOFF (inclusive) and forecast HORIZON months ahead.
FIRST_MONTH = datetime.date(2014, 1, 1)
CUTOFF = datetime.date(2024, 8, 1)
HORIZON = 60
MIN_TRAINING_MONTHS = 36


def _is_published(measure: str) -> Column:
    """Check whether the month is between the first and last published months of ``measure``."""
    published_month = F.when(F.col(f"has_{measure}"), F.col("month_start"))
    first, last = (
        agg_func(published_month).over(SERIES.all_rows) for agg_func in (F.min, F.max)
    )
    return F.col("month_start").between(first, last)


def with_drivers(
    inflation: DataFrame, food_inflation: DataFrame, market_rates: DataFrame
) -> DataFrame:
    """Build each series' monthly calendar with interpolated ``cpi``, ``is_filled`` and all drivers.

    Daily rates are averaged by month, and the policy rate is taken as of the start of the month.
    """
    grid = build_monthly_grid(
        cpi=cpi_figures(inflation), food=food_figures(food_inflation)
    )
    interpolated = grid.select(
        *SERIES.row_key,
        interpolate(SERIES, "cpi").alias("cpi"),
        F.col("cpi").isNull().alias("is_filled"),
        F.when(_is_published("food"), interpolate(SERIES, "food")).alias("food"),
        _is_published("cpi").alias("on_calendar"),
    )
    rate_names = ("crude", "fx")
    monthly_means = (
        clean_rates(market_rates, *rate_names)
        .groupBy(F.trunc("obs_date", "month").alias("month_start"))
        .agg(
            *[
                F.avg(F.when(F.col("rate_name") == r, F.col("rate"))).alias(r)
                for r in rate_names
            ]
        )
    )
    monthly = interpolated.filter("on_calendar").join(
        broadcast_calendar(monthly_means, "month_start"), "month_start", "left"
    )
    with_policy = with_rate_in_force(monthly, "month_start", market_rates, "policy")
    return with_policy.select(*SERIES.row_key, "cpi", "is_filled", *DRIVERS)


def with_split(monthly: DataFrame, cutoff: datetime.date = CUTOFF) -> DataFrame:
    """Add the train/test ``split`` and, for excluded series, the exclusion reason as ``obstacle``.

    The split is null for excluded series, months missing a driver and months before FIRST_MONTH.
    """
    if cutoff.day != 1:
        raise InputError(f"The cut-off must be the first of a month, not {cutoff}")
    month = F.col("month_start")
    is_usable = reduce(and_, map(F.isnotnull, DRIVERS), month >= FIRST_MONTH)
    is_training = is_usable & (month <= cutoff)

    def agg_training(agg_func: Callable[[Column], Column], column: str) -> Column:
        return agg_func(F.when(is_training, F.col(column))).over(SERIES.all_rows)

    reason = (
        F.when(
            agg_training(F.count, "cpi") < MIN_TRAINING_MONTHS,
            "too_few_training_months",
        )
        .when(agg_training(F.max, "month_start") < cutoff, "ends_before_cutoff")
        .when(agg_training(F.min, "cpi") == agg_training(F.max, "cpi"), "constant_cpi")
        .when(
            agg_training(F.min, "food") == agg_training(F.max, "food"), "constant_food"
        )
    )
    split = F.when(
        is_usable & F.isnull("obstacle"), split_by_date("month_start", cutoff)
    )
    return (
        SERIES.distribute(monthly)
        .withColumn("obstacle", reason)
        .withColumn("split", split)
    )


def modelling_panel(monthly: DataFrame, cutoff: datetime.date = CUTOFF) -> DataFrame:
    """Return the rows assigned to a ``split``: complete months of series eligible for modelling."""
    eligible_months = drop_missing(with_split(monthly, cutoff), ["split"])
    return eligible_months.select(*SERIES.row_key, "cpi", *DRIVERS, "split")


def excluded_series(
    inflation: DataFrame, monthly: DataFrame, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Return the raw series excluded from :func:`modelling_panel`, with the ``reason``."""
    reasons = (
        with_split(monthly, cutoff)
        .selectExpr("series_id", "obstacle AS reason")
        .distinct()
    )
    unmatched = (
        inflation.select("series_id").distinct().join(reasons, "series_id", "left_anti")
    )
    return drop_missing(reasons).unionByName(tag(unmatched, reason="no_figures"))


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the 'train' split."""
    return df.filter(F.col("split") == "train").drop("split")


def holdout_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the 'test' split."""
    return df.filter(F.col("split") == "test").drop("split")


def load_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :func:`with_drivers` to the raw tables, starting each series at its first CPI value."""
    monthly = with_drivers(
        *[read_table(spark, data_dir, table) for table in INPUT_TABLES]
    )
    return monthly.filter(F.col("cpi").isNotNull())


def load_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`load_interpolated`, but impute missing ``cpi`` from trend and seasonality."""
    return imputed_cpi(load_interpolated(spark, data_dir))


def monthly_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return food inflation, crude price, exchange rate and policy rate per series and month."""
    monthly = with_drivers(
        *[read_table(spark, data_dir, table) for table in INPUT_TABLES]
    )
    return monthly.select(*SERIES.row_key, *DRIVERS)


def model_panel(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Return interpolated inflation and its drivers for complete months, split at ``cutoff``."""
    return modelling_panel(load_interpolated(spark, data_dir), cutoff)


def unmodelled_series(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Return the inflation series excluded from modelling, with the reason for each."""
    inflation = read_table(spark, data_dir, INFLATION)
    return excluded_series(inflation, load_interpolated(spark, data_dir), cutoff)
