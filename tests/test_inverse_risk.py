"""Test inverse-risk weights and simulated losses against pandas and closed-form results."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_close,
    assert_results_equal,
    run_duckdb_query,
    day,
    to_sorted_pandas,
)
from tidemark.models.monte_carlo import simulated_tail_risk
from tidemark.plans.risk import inverse_risk
from tidemark.plans.risk.volatility import FIRST_TEST_MONTH, volatility_forecast_model

ASSET_KEY = ["asset_class", "tradingsymbol"]


@pytest.fixture(scope="module")
def returns(data_dir):
    jobs = {"instrument": "instrument_daily_returns", "gold": "gold_daily_returns"}
    df = pd.concat(
        to_sorted_pandas(run_duckdb_query(data_dir, job)).assign(asset_class=c)
        for c, job in jobs.items()
    )
    return df.assign(month=pd.to_datetime(df.trade_date).dt.to_period("M"))


@pytest.fixture(scope="module")
def weights(spark, data_dir):
    return to_sorted_pandas(inverse_risk.risk_model_weights(spark, data_dir))


def test_holdings_and_weights_match_pandas(returns, weights):
    expected = []
    assets = list(returns.groupby(ASSET_KEY))
    for month in sorted(set(returns.month[returns.month >= "2024-01"])):
        for asset, group in assets:
            window = group.simple_return[group.month < month].tail(250)
            min_trading_days = min(
                (group.month == month - lag).sum() for lag in (1, 2, 3)
            )
            if (
                len(window) == 250
                and min_trading_days >= 10
                and window.std() * 252**0.5 >= 0.01
            ):
                expected.append(
                    [month.start_time.date(), *asset, window.std() * 252**0.5]
                )
    assert weights[["month_start", *ASSET_KEY]].to_numpy().tolist() == [
        row[:3] for row in expected
    ]
    assert_close(weights.parametric_risk, [row[3] for row in expected])
    for model in ("parametric", "learned"):
        inverse = 1 / weights[f"{model}_risk"].clip(lower=0.01)
        expected_weights = inverse / inverse.groupby(weights.month_start).transform(
            "sum"
        )
        assert_close(weights[f"{model}_weight"], expected_weights)


def test_learned_risk_matches_volatility_forecast(spark, data_dir, returns, weights):
    symbols = returns[["instrument_token", *ASSET_KEY]].drop_duplicates().dropna()
    joined = (
        to_sorted_pandas(volatility_forecast_model(spark, data_dir))
        .merge(symbols)
        .merge(weights)
    )
    assert len(joined) > len(weights) / 2 and "gold" in set(weights.asset_class)
    assert_close(joined.learned_risk, joined.predicted)


def test_weights_have_no_lookahead_bias(spark, small_data_dir):
    returns = inverse_risk.load_asset_returns(spark, small_data_dir)
    scale = F.when(F.col("trade_date") >= day("2024-06-01"), 3).otherwise(1)
    baseline, scaled = (
        inverse_risk.inverse_risk_weights(df, FIRST_TEST_MONTH).where(
            "month_start <= '2024-06-01'"
        )
        for df in (
            returns,
            returns.withColumn("simple_return", F.col("simple_return") * scale),
        )
    )
    assert_results_equal(scaled, baseline)


def test_losses_match_full_covariance_simulation(spark, data_dir, returns, weights):
    result = to_sorted_pandas(inverse_risk.portfolio_monte_carlo_var(spark, data_dir))
    assert list(result.n_assets) == list(weights.groupby("month_start").size())
    assert list(result.is_breach) == list(result.actual_loss > result.var_99)
    wide = returns.pivot(
        index=["month", "trade_date"], columns=ASSET_KEY, values="log_return"
    )
    for row in result.iloc[::6].itertuples():
        asset_weights = (
            weights[weights.month_start == row.month_start]
            .set_index(ASSET_KEY)
            .parametric_weight
        )
        month = pd.Period(row.month_start, "M")
        asset_returns = wide[asset_weights.index].sort_index()
        window = asset_returns.loc[: month - 1].dropna(how="all").tail(250).fillna(0)
        sample = np.random.default_rng(0).multivariate_normal
        losses = (
            1
            - np.exp(sample(21 * window.mean(), 21 * window.cov(), 200_000))
            @ asset_weights.to_numpy()
        )
        quantiles = np.quantile(losses, [0.95, 0.99])
        expected = [
            value for var in quantiles for value in (var, losses[losses >= var].mean())
        ]
        assert_close(
            [row.var_95, row.es_95, row.var_99, row.es_99], expected, 0.1 * losses.std()
        )
        assert_close(
            row.actual_loss, 1 - np.exp(asset_returns.loc[month].sum()) @ asset_weights
        )


def test_identical_holdings_are_perfectly_correlated_across_blocks(spark):
    holdings = spark.range(2500).selectExpr(
        "1 AS portfolio",
        "id AS holding_id",
        "1D / 2500 AS weight",
        "2500 AS n_assets",
        "3 AS n_days",
        "array(0, 2) AS days",
        "array(0.05D, -0.05D) AS `values`",
    )
    result = simulated_tail_risk(holdings, "portfolio", horizon=4).first()
    normal, sigma = NormalDist(), 0.1
    z = normal.inv_cdf(0.01)
    shortfall = 1 - np.exp(sigma**2 / 2) * normal.cdf(z - sigma) / 0.01
    assert_close(
        [result.var_99, result.es_99], [1 - np.exp(sigma * z), shortfall], 0.05 * sigma
    )


def test_materializes_one_row_per_holding_and_month(spark, monkeypatch):
    row_counts = []
    materialize = inverse_risk.materialize

    def materialize_and_count(df):
        materialized = materialize(df)
        row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(inverse_risk, "materialize", materialize_and_count)
    returns = spark.range(2 * 365).selectExpr(
        "'instrument' AS asset_class",
        "string(id % 2) AS tradingsymbol",
        "DATE '2023-01-01' + int(id DIV 2) AS trade_date",
        "sin(id) / 100 AS simple_return",
        "sin(id) / 100 AS log_return",
    )
    inverse_risk.simulated_and_actual_losses(returns, day("2023-11-01"))
    assert max(row_counts) == 2 * 2
