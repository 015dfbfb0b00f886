"""Monthly inverse-volatility portfolios of all instruments and gold, and their tail risk."""

import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.finance import annualized_volatility
from tidemark.models.monte_carlo import simulated_tail_risk
from tidemark.operators.calendars import broadcast_calendar
from tidemark.operators.panel import Panel
from tidemark.operators.tables import tag
from tidemark.plans.prices.benchmarks import load_gold_returns
from tidemark.plans.prices.candles import load_returns
from tidemark.plans.risk.volatility import (
    FIRST_TEST_MONTH,
    volatility_outlook,
    with_learned_volatility,
)
from tidemark.workspace import materialize, write_table

ASSETS = Panel(("asset_class", "tradingsymbol"), "trade_date")
WINDOW_DAYS = 250
HOLDING_DAYS = 21
# Parametric risk below this threshold indicates a stale price. Also the floor for forecasts.
MIN_RISK = 0.01

_HOLDING_KEYS = ["month_start", *ASSETS.keys]
_RISK_MODELS = ("parametric", "learned")


def _month_start() -> Column:
    return F.trunc("trade_date", "month").alias("month_start")


def _join_on_month(df: DataFrame, monthly: DataFrame, how: str = "inner") -> DataFrame:
    return df.join(broadcast_calendar(monthly, "month_start"), "month_start", how)


def _trailing_windows(returns: DataFrame, start: datetime.date) -> DataFrame:
    """Collect :func:`trailing_returns` into a ``latest`` array per asset and ``month_start``."""
    value_cols = [name for name in returns.columns if name not in ASSETS.row_key]
    rows = F.sort_array(F.collect_list(F.struct("trade_date", *value_cols)))
    packed = returns.groupBy(*ASSETS.keys).agg(rows.alias("rows"))

    def next_month_start(pos: Column) -> Column:
        return F.add_months(F.trunc(F.get("rows", pos - 1)["trade_date"], "month"), 1)

    def is_window_end(pos: Column) -> Column:
        is_last = F.coalesce(
            F.get("rows", pos)["trade_date"] >= next_month_start(pos), F.lit(True)
        )
        return is_last & (next_month_start(pos) >= start)

    def build_window(pos: Column) -> Column:
        length = F.least(pos, F.lit(WINDOW_DAYS))
        window_rows = F.slice("rows", pos - length + 1, length)
        return F.struct(
            next_month_start(pos).alias("month_start"), window_rows.alias("latest")
        )

    end_positions = F.filter(F.sequence(F.lit(1), F.size("rows")), is_window_end)
    return packed.select(
        *ASSETS.keys, F.inline(F.transform(end_positions, build_window))
    )


def trailing_returns(returns: DataFrame, start: datetime.date) -> DataFrame:
    """Get trailing returns for each ``month_start`` from ``start`` that follows a traded month."""
    rows = _trailing_windows(returns, start).select(*_HOLDING_KEYS, F.inline("latest"))
    return rows.select(*returns.columns, "month_start")


def _count_later_dates(dates: pa.Array, calendars: pa.Array) -> pa.Array:
    """For each date, count the later dates in its row's sorted calendar.

    Dates before the start of the calendar are dropped.
    """
    offsets = []
    for row_dates, calendar in zip(dates, calendars):
        row_dates, calendar = (
            array.values.view(pa.int32()).to_numpy() for array in (row_dates, calendar)
        )
        offsets.append(
            len(calendar)
            - calendar.searchsorted(row_dates[row_dates >= calendar[0]], "right")
        )
    return pa.array(offsets, pa.list_(pa.int64())).cast(pa.list_(pa.int32()))


def _eligible_holdings(
    returns: DataFrame, outlook: DataFrame, start: datetime.date
) -> DataFrame:
    """Keep ``outlook`` rows that meet the history and risk minimums, in months with any trading."""
    risks = (
        trailing_returns(returns, start)
        .groupBy(*_HOLDING_KEYS)
        .agg(
            F.count("*").alias("n_obs"),
            annualized_volatility("simple_return").alias("parametric_risk"),
        )
    )
    eligible = risks.filter(
        (F.col("n_obs") == WINDOW_DAYS) & (F.col("parametric_risk") >= MIN_RISK)
    )
    traded_months = returns.select(_month_start()).distinct()
    return materialize(
        _join_on_month(
            outlook.join(eligible, _HOLDING_KEYS), traded_months, "left_semi"
        )
    )


def _with_weights(holdings: DataFrame, *models: str) -> DataFrame:
    """Add ``n_assets`` and each model's inverse-risk weight, normalized to sum to 1 per month."""
    inverse_risk = {
        m: 1 / F.greatest(F.col(f"{m}_risk"), F.lit(MIN_RISK)) for m in models
    }
    totals = holdings.groupBy("month_start").agg(
        F.count("*").alias("n_assets"),
        *(F.sum(inverse_risk[m]).alias(m) for m in models),
    )
    weights = {f"{m}_weight": inverse_risk[m] / F.col(m) for m in models}
    return _join_on_month(holdings, totals).withColumns(weights).drop(*models)


def inverse_risk_weights(returns: DataFrame, start: datetime.date) -> DataFrame:
    """Compute both models' monthly asset risks and weights from ``start``, without look-ahead."""
    train_filter = F.col("asset_class") == "instrument"
    outlook = with_learned_volatility(
        volatility_outlook(returns, ASSETS), start, train_filter
    )
    holdings = _eligible_holdings(
        returns, outlook.withColumnRenamed("predicted", "learned_risk"), start
    )
    metric_cols = [
        f"{model}_{metric}" for metric in ("risk", "weight") for model in _RISK_MODELS
    ]
    return _with_weights(holdings, *_RISK_MODELS).select(*_HOLDING_KEYS, *metric_cols)


def simulated_and_actual_losses(returns: DataFrame, start: datetime.date) -> DataFrame:
    """Compute the parametric portfolio's monthly tail risk and realized loss from ``start``."""
    eligible = _eligible_holdings(
        returns, volatility_outlook(returns, ASSETS).select(*_HOLDING_KEYS), start
    )
    weights = _with_weights(eligible, "parametric").withColumnRenamed(
        "parametric_weight", "weight"
    )

    # Every holding has a full window, so their union covers the portfolio's lookback calendar.
    windows = _trailing_windows(returns.drop("simple_return"), start)
    arrays = windows.select(*_HOLDING_KEYS, "latest.trade_date", "latest.log_return")
    history = materialize(arrays.join(eligible, _HOLDING_KEYS, "left_semi"))
    dates = history.select(
        "month_start", F.explode("trade_date").alias("trade_date")
    ).distinct()
    latest_dates = F.slice(
        F.sort_array(F.collect_list("trade_date"), asc=False), 1, WINDOW_DAYS
    )
    calendars = dates.groupBy("month_start").agg(
        F.reverse(latest_dates).alias("calendar")
    )
    day_offsets = F.arrow_udf(_count_later_dates, "array<int>")(
        "trade_date", "calendar"
    )
    values = F.slice(
        "log_return", F.size("log_return") - F.size("days") + 1, F.size("days")
    )
    aligned = _join_on_month(history, calendars).withColumn("days", day_offsets)
    packed = aligned.select(*_HOLDING_KEYS, "days", values.alias("values"))
    metadata_cols = {
        "holding_id": F.xxhash64(*ASSETS.keys),
        "n_days": F.lit(WINDOW_DAYS),
    }
    holdings = packed.join(weights, _HOLDING_KEYS).withColumns(metadata_cols)
    risks = simulated_tail_risk(holdings, "month_start", HOLDING_DAYS)

    monthly_returns = returns.groupBy(_month_start(), *ASSETS.keys).agg(
        F.sum("log_return").alias("earned")
    )
    end_value = F.sum(F.col("weight") * F.exp(F.coalesce("earned", F.lit(0.0))))
    realized = weights.join(
        monthly_returns.filter(F.col("month_start") >= start), _HOLDING_KEYS, "left"
    )
    losses = realized.groupBy("month_start", "n_assets").agg(
        (1 - end_value).alias("actual_loss")
    )
    is_breach = (F.col("actual_loss") > F.col("var_99")).alias("is_breach")
    backtest = losses.join(risks, "month_start")
    return backtest.select(
        "month_start", "n_assets", *risks.columns[1:], "actual_loss", is_breach
    )


def load_asset_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily returns for all symbols and gold, materialized for reuse."""
    columns = *ASSETS.row_key, "simple_return", "log_return"
    instruments = tag(load_returns(spark, data_dir), asset_class="instrument").select(
        *columns
    )
    gold = tag(load_gold_returns(spark, data_dir), asset_class="gold").select(*columns)
    return write_table(instruments.union(gold))


def risk_model_weights(
    spark: SparkSession, data_dir: str, start: datetime.date = FIRST_TEST_MONTH
) -> DataFrame:
    """Compute monthly inverse-risk weights for all instruments and gold under both risk models.

    Parametric risk is the volatility of an asset's trailing 250 returns. Learned risk comes from
    the volatility model, trained on instrument data before ``start``. An asset is eligible if it
    has all 250 returns, parametric risk of at least 1%, and at least ten returns in each of the
    previous three months.
    """
    return inverse_risk_weights(load_asset_returns(spark, data_dir), start)


def portfolio_monte_carlo_var(
    spark: SparkSession, data_dir: str, start: datetime.date = FIRST_TEST_MONTH
) -> DataFrame:
    """Backtest the parametric portfolio's monthly Monte Carlo VaR and Expected Shortfall.

    The holdings' 21-day log returns are modelled as jointly normal, with means and covariances
    estimated from the 250 trading dates before the month. ``is_breach`` flags a realized loss
    above the 99% VaR.
    """
    return simulated_and_actual_losses(load_asset_returns(spark, data_dir), start)
