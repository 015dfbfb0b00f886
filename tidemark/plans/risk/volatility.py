"""Time-varying volatility: clustering tests, models and forecasts."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.distributions import chi_squared_upper_tail
from tidemark.functions.finance import annualized_volatility
from tidemark.functions.numeric import finite_or_null
from tidemark.functions.series import autocorrelations, ljung_box
from tidemark.functions.statistics import SIGNIFICANCE
from tidemark.models.garch import fit_garch
from tidemark.models.regression import regress
from tidemark.operators.calendars import resample_monthly
from tidemark.operators.packing import pack_series
from tidemark.operators.panel import Panel
from tidemark.operators.tables import drop_missing
from tidemark.operators.windows import lag, rolling_mean
from tidemark.plans.prices.candles import CLOSES, load_returns
from tidemark.workspace import materialize

MONTHS = Panel(CLOSES.keys, "month_start")
FIRST_TEST_MONTH = datetime.date(2024, 1, 1)

_MIN_RETURNS_PER_MONTH = 10
_MIN_HISTORY_MONTHS = 3
_PREDICTORS = ("previous", "quarter_mean")
# Added before the log transform to avoid log(0) in months with zero volatility.
_LOG_OFFSET = 0.01


def _log(volatility_col: str) -> Column:
    return finite_or_null(F.log(F.col(volatility_col) + _LOG_OFFSET))


def volatility_outlook(returns: DataFrame, panel: Panel = CLOSES) -> DataFrame:
    """Build start-of-month features for months with volatility data for the previous three months.

    The features are the ``previous`` month's volatility, the three-month mean (``quarter_mean``),
    and the geometric mean (``typical``) and root mean square (``long_run``) over all prior months.
    ``actual`` is the month's realized volatility, or null if it has too few returns.
    """
    months = Panel(panel.keys, "month_start")
    monthly = resample_monthly(
        returns,
        panel,
        F.count("*").alias("n_obs"),
        annualized_volatility("simple_return").alias("volatility"),
    ).filter(F.col("n_obs") >= _MIN_RETURNS_PER_MONTH)
    next_month = F.add_months("month_start", 1)
    next_row = F.lead(F.struct("month_start", "volatility")).over(months.ordered)
    offset = _MIN_HISTORY_MONTHS - 1
    outlook = monthly.select(
        *panel.keys,
        next_month.alias("next_month"),
        F.when(next_row.month_start == next_month, next_row.volatility).alias("actual"),
        F.col("volatility").alias("previous"),
        rolling_mean(months, "volatility", _MIN_HISTORY_MONTHS).alias("quarter_mean"),
        (F.exp(F.avg(_log("volatility")).over(months.so_far)) - _LOG_OFFSET).alias(
            "typical"
        ),
        F.sqrt(F.avg(F.col("volatility") ** 2).over(months.so_far)).alias("long_run"),
        (
            lag(months, "month_start", offset) == F.add_months("month_start", -offset)
        ).alias("unbroken"),
    )
    return (
        outlook.filter("unbroken")
        .drop("unbroken")
        .withColumnRenamed("next_month", "month_start")
    )


def with_learned_volatility(
    outlook: DataFrame, train_before: datetime.date, train_filter: Column | str = "true"
) -> DataFrame:
    """Add ``predicted`` from a pooled log-volatility regression across all instruments.

    The model combines short- and medium-term predictors, as in the HAR model of Corsi (2009).
    Values are normalized by each instrument's typical volatility, so the model generalizes to
    unseen volatility levels. It is trained on rows before ``train_before`` that match
    ``train_filter``. If the regression has no solution, it falls back to the previous volatility.
    """

    def log_ratio(volatility_col: str) -> Column:
        return _log(volatility_col) - _log("typical")

    outlook = materialize(outlook)
    train_df = (
        outlook.filter(train_filter)
        .filter(F.col("month_start") < train_before)
        .select(*[log_ratio(name).alias(name) for name in ("actual", *_PREDICTORS)])
    )
    model = regress(train_df, [], "actual", _PREDICTORS).first()
    if model.intercept is None:
        return outlook.withColumn("predicted", F.col("previous"))
    # Round the coefficients for determinism: their last digits depend on task completion order.
    terms = (round(model[f"beta_{name}"], 8) * log_ratio(name) for name in _PREDICTORS)
    forecast = finite_or_null(
        F.exp(sum(terms, _log("typical") + round(model.intercept, 8))) - _LOG_OFFSET
    )
    return outlook.withColumn(
        "predicted", F.greatest(F.coalesce(forecast, "previous"), F.lit(0.0))
    )


def volatility_clustering(
    spark: SparkSession, data_dir: str, lags: int = 10, min_obs: int = 30
) -> DataFrame:
    """Run a Ljung-Box test on each instrument's squared returns to detect volatility clustering."""
    squared_returns = load_returns(spark, data_dir).withColumn(
        "square", F.col("log_return") ** 2
    )
    n_obs, acf = F.col("n_obs"), F.col("acf")
    return (
        pack_series(squared_returns, CLOSES, ["square"], F.count("*").alias("n_obs"))
        .filter(n_obs >= min_obs)
        .select(
            "instrument_token",
            n_obs,
            autocorrelations(F.col("square"), lags).alias("acf"),
        )
        .withColumns({"acf_1": acf[0], "ljung_box": ljung_box(acf, n_obs)})
        .withColumn("p_value", chi_squared_upper_tail(F.col("ljung_box"), lags))
        .withColumn("is_clustered", F.col("p_value") < SIGNIFICANCE)
        .drop("acf")
    )


def garch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1, 1) model per instrument and forecast next-day volatility."""
    return fit_garch(load_returns(spark, data_dir), CLOSES, "log_return")


def volatility_forecast_model(
    spark: SparkSession,
    data_dir: str,
    first_test_month: datetime.date = FIRST_TEST_MONTH,
) -> DataFrame:
    """Return out-of-sample, one-month-ahead volatility forecasts."""
    outlook = drop_missing(
        volatility_outlook(load_returns(spark, data_dir)), ["actual"]
    )
    forecasts = with_learned_volatility(outlook, first_test_month)
    test_df = forecasts.filter(F.col("month_start") >= first_test_month)
    return test_df.select(*MONTHS.row_key, "actual", "previous", "predicted")
