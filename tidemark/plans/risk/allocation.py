"""Backtest portfolios built from learned and parametric risk forecasts.

Both use the same monthly volatility-targeting rule. Each instrument gets an equal share of capital,
and its position is scaled down to keep that share's forecast volatility within the target. The
remainder is held in treasury bills. The parametric model assumes constant variance, estimated from
all prior months. The learned model comes from ``volatility`` and is trained on pre-study data.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.finance import TRADING_DAYS, log_return, sharpe_ratio
from tidemark.operators.calendars import broadcast_calendar
from tidemark.operators.panel import Panel
from tidemark.operators.returns import performance
from tidemark.operators.risk import tail_risk
from tidemark.plans.portfolio.measures import with_daily_risk_free
from tidemark.plans.prices.candles import CLOSES, load_returns
from tidemark.plans.risk.regimes import with_regime
from tidemark.plans.risk.volatility import (
    MONTHS,
    volatility_outlook,
    with_learned_volatility,
)
from tidemark.sources.schemas import MARKET_RATES, WIDE_QUOTES
from tidemark.sources.tables import read_table
from tidemark.workspace import materialize

STUDY_START = datetime.date(2019, 1, 1)
TARGET_VOLATILITY = 0.15

# Maps each risk model to its forecast column.
_RISK_MODELS = {"parametric": "long_run", "learned": "predicted"}
_MODEL_MONTH = ["risk_model", "month_start"]


def compute_weights(forecasts: DataFrame, target: float) -> DataFrame:
    """Compute each instrument's ``weight`` per month and ``risk_model``."""
    counts = forecasts.groupBy("month_start").agg(F.count("*").alias("n_slots"))
    weights = [
        F.struct(
            F.lit(model).alias("risk_model"),
            (target / F.greatest(forecast_col, F.lit(target)) / F.col("n_slots")).alias(
                "weight"
            ),
        )
        for model, forecast_col in _RISK_MODELS.items()
    ]
    with_counts = forecasts.join(
        broadcast_calendar(counts, "month_start"), "month_start"
    )
    return with_counts.select(*MONTHS.row_key, F.inline(F.array(*weights)))


def monthly_allocation(weights: DataFrame) -> DataFrame:
    """Compute invested ``exposure`` and rebalancing ``turnover`` per model and month."""
    is_current = F.col("age") == 0
    positions = (
        weights.withColumn("age", F.explode(F.lit([0, 1])))
        .withColumn("month_start", F.add_months("month_start", "age"))
        .groupBy(*_MODEL_MONTH, "instrument_token")
        .agg(
            F.sum(F.when(is_current, F.col("weight")).otherwise(0.0)).alias("new"),
            F.sum(F.when(~is_current, F.col("weight")).otherwise(0.0)).alias("old"),
        )
    )
    traded_weight = F.sum(F.abs(F.col("new") - F.col("old"))) + F.abs(
        F.sum("new") - F.sum("old")
    )
    return positions.groupBy(*_MODEL_MONTH).agg(
        F.sum("new").alias("exposure"),
        F.when(F.sum("old") > 0, traded_weight / 2).alias("turnover"),
    )


def compute_portfolio_returns(
    weights: DataFrame, returns: DataFrame, market_rates: DataFrame
) -> DataFrame:
    """Compute daily portfolio returns per model. T-bills earn zero before the first known yield."""
    invested = (
        returns.withColumn("month_start", F.trunc("trade_date", "month"))
        .join(weights, MONTHS.row_key)
        .groupBy(*_MODEL_MONTH, "trade_date")
        .agg(F.sum(F.col("weight") * F.col("simple_return")).alias("invested_return"))
        .join(
            broadcast_calendar(monthly_allocation(weights), "month_start"), _MODEL_MONTH
        )
    )
    with_rate = with_daily_risk_free(invested, "trade_date", market_rates).fillna(
        {"risk_free": 0.0}
    )
    total = F.col("invested_return") + (1 - F.col("exposure")) * F.col("risk_free")
    return with_rate.withColumns(
        {"simple_return": total, "log_return": log_return(total)}
    )


def summarize_by_regime(returns: DataFrame, wide_quotes: DataFrame) -> DataFrame:
    """Summarize each model's return, risk, exposure and turnover for calm, stress and all days."""
    panel = Panel(("risk_model", "regime"), "trade_date")
    regime_returns = materialize(
        with_regime(returns, "trade_date", wide_quotes)
    ).withColumn("regime", F.explode(F.array_compact(F.array("regime", F.lit("all")))))
    peak = F.greatest(F.max("growth").over(panel.so_far), F.lit(1.0))
    with_drawdown = regime_returns.withColumn(
        "growth", F.product(1 + F.col("simple_return")).over(panel.so_far)
    ).withColumn("drawdown", 1 - F.col("growth") / peak)
    metrics = performance(
        with_drawdown,
        panel.keys,
        (TRADING_DAYS * F.avg("risk_free")).alias("risk_free"),
        F.max("drawdown").alias("max_drawdown"),
        F.avg("exposure").alias("mean_exposure"),
        F.avg("turnover").alias("mean_turnover"),
    )
    tail_metrics = tail_risk(regime_returns, panel, "simple_return").drop("n_obs")
    sharpe = sharpe_ratio("annualized_return", "risk_free", "annualized_volatility")
    return metrics.withColumn("sharpe", sharpe).join(tail_metrics, list(panel.keys))


def risk_model_allocation_study(
    spark: SparkSession,
    data_dir: str,
    start: datetime.date = STUDY_START,
    target_volatility: float = TARGET_VOLATILITY,
) -> DataFrame:
    """Backtest both risk models' portfolios from ``start`` and compare them by market regime.

    Each regime's drawdown compounds only the days in that regime. Turnover is the fraction of the
    portfolio traded at the start of a month, averaged over the regime's days.
    """
    returns = materialize(
        load_returns(spark, data_dir).select(*CLOSES.row_key, "simple_return")
    )
    forecasts = with_learned_volatility(volatility_outlook(returns), start)
    weights = compute_weights(
        forecasts.filter(F.col("month_start") >= start), target_volatility
    )
    portfolio_returns = compute_portfolio_returns(
        weights, returns, read_table(spark, data_dir, MARKET_RATES)
    )
    return summarize_by_regime(
        portfolio_returns, read_table(spark, data_dir, WIDE_QUOTES)
    )
