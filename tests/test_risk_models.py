"""Test estimates, optimizations and learned models against reference results on the sample tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.support import (
    assert_close,
    assert_results_equal,
    run_duckdb_query,
    day,
    to_sorted_pandas,
    arrival_time,
    collect_sorted_rows,
)
from tidemark.plans.funds.nav import approx_nav_coverage
from tidemark.plans.prices.candles import load_returns
from tidemark.plans.risk import allocation, factors, volatility
from tidemark.sources.schemas import MARKET_RATES


def with_year(df, date_col):
    return df.assign(year=pd.to_datetime(df[date_col]).dt.year)


@pytest.fixture(scope="module")
def fund_returns(data_dir):
    return with_year(
        to_sorted_pandas(run_duckdb_query(data_dir, "nav_daily_returns")), "nav_date"
    )


@pytest.fixture(scope="module")
def returns(data_dir):
    return with_year(
        to_sorted_pandas(run_duckdb_query(data_dir, "instrument_daily_returns")),
        "trade_date",
    )


@pytest.fixture(scope="module")
def full_years(data_dir):
    yearly = to_sorted_pandas(run_duckdb_query(data_dir, "annual_performance"))
    return yearly[(yearly.n_obs >= 200) & (yearly.annualized_volatility >= 1e-9)]


def centred_vectors(df, key_col, date_col):
    wide = df.pivot(index=date_col, columns=key_col, values="simple_return")
    return (wide - wide.mean()).fillna(0)


def test_factor_exposures_match_reference_ols(spark, data_dir, returns):
    benchmarks = to_sorted_pandas(run_duckdb_query(data_dir, "benchmark_returns"))
    wide = benchmarks.pivot(
        index="trade_date", columns="benchmark", values="simple_return"
    )
    joined = returns.merge(wide[list(factors.FACTORS)].dropna(), on="trade_date")
    expected = []
    for key, group in joined.groupby(["instrument_token", "year"]):
        y, n = group.simple_return.to_numpy(), len(group)
        if n >= 60:
            beta, _, residuals = by_hand.ols(
                [np.ones(n), group[list(factors.FACTORS)]], y
            )
            r_squared = (
                None if by_hand.is_constant(y) else 1 - residuals.var() / y.var()
            )
            expected.append(
                (
                    *key,
                    n,
                    252 * beta[0],
                    *beta[1:],
                    r_squared,
                    np.sqrt(252 * residuals @ residuals / (n - 4)),
                )
            )
    assert_close(
        to_sorted_pandas(factors.factor_exposures(spark, data_dir)), expected, atol=1e-8
    )


def test_principal_factors_match_correlation_matrix_eigenvalues(
    spark, data_dir, returns
):
    eligible_returns = returns.groupby(["instrument_token", "year"]).filter(
        lambda group: len(group) >= 200 and group.simple_return.nunique() > 1
    )
    expected = []
    for year, group in eligible_returns.groupby("year"):
        z = centred_vectors(group, "instrument_token", "trade_date").to_numpy()
        normalized, n = z / np.linalg.norm(z, axis=0), z.shape[1]
        top_eigenvalues = np.linalg.eigvalsh(normalized.T @ normalized)[::-1][:3]
        expected += [
            (year, rank, n, value, value / n)
            for rank, value in enumerate(top_eigenvalues, 1)
        ]
    assert_close(
        to_sorted_pandas(factors.principal_risk_factors(spark, data_dir)), expected
    )


def test_garch_likelihood_matches_reference_and_is_no_worse_than_grid_search(
    spark, data_dir, returns
):
    result = to_sorted_pandas(volatility.garch_fit(spark, data_dir))
    series = [
        group.log_return.to_numpy() for _, group in returns.groupby("instrument_token")
    ]
    series = [y for y in series if len(y) >= 250 and not by_hand.is_constant(y)]
    persistence, alpha_share = np.meshgrid(
        1 - np.geomspace(0.001, 1, 40), np.linspace(0, 1, 40) ** 2
    )
    for row, y in zip(result.itertuples(), series, strict=True):
        log_likelihood, next_variance = by_hand.garch_log_likelihood(
            y, row.alpha, row.beta
        )
        assert min(row.alpha, row.beta) >= 0 and row.alpha + row.beta <= 0.999
        assert_close(
            [
                row.n_obs,
                row.log_likelihood,
                row.long_run_volatility,
                row.next_volatility,
            ],
            [
                len(y),
                log_likelihood,
                np.sqrt(252 * y.var()),
                np.sqrt(252 * next_variance),
            ],
        )
        grid_log_likelihoods = by_hand.garch_log_likelihood(
            y, persistence * alpha_share, persistence * (1 - alpha_share)
        )[0]
        assert log_likelihood >= grid_log_likelihoods.max() - 0.1


def test_volatility_forecast_outperforms_naive_baseline(spark, data_dir, returns):
    result = to_sorted_pandas(volatility.volatility_forecast_model(spark, data_dir))
    months = pd.to_datetime(returns.trade_date).dt.to_period("M")
    monthly = returns.groupby(["instrument_token", months]).simple_return.agg(
        ["std", "size"]
    )
    realized_vol = (monthly[monthly["size"] >= 10]["std"] * np.sqrt(252)).to_dict()
    expected = [
        (token, value, realized_vol[token, month - 1])
        for (token, month), value in realized_vol.items()
        if month.year >= 2024
        and all((token, month - lag) in realized_vol for lag in (1, 2, 3))
    ]
    assert_close(result[["instrument_token", "actual", "previous"]], expected)
    assert (
        result.month_start.min() == day("2024-01-01") and (result.predicted >= 0).all()
    )
    mae = result[["predicted", "previous"]].sub(result.actual, axis=0).abs().mean()
    assert mae.predicted < mae.previous


def test_volatility_forecast_has_no_lookahead_bias(spark, small_data_dir):
    def compute_forecasts(future_scale):
        scale = F.when(
            F.col("trade_date") >= day("2024-06-01"), future_scale
        ).otherwise(1)
        returns = load_returns(spark, small_data_dir)
        scaled = returns.withColumn("simple_return", F.col("simple_return") * scale)
        features = volatility.volatility_outlook(scaled)
        forecasts = volatility.with_learned_volatility(
            features, volatility.FIRST_TEST_MONTH
        )
        return forecasts.where(F.col("month_start") <= day("2024-06-01")).drop("actual")

    assert_results_equal(
        compute_forecasts(future_scale=3), compute_forecasts(future_scale=1)
    )


@pytest.mark.parametrize("n_examples", [0, 5, 29, 30])
def test_volatility_model_is_used_whenever_it_can_be_fitted(spark, n_examples):
    values = np.random.default_rng(0).uniform(0.1, 0.4, (n_examples + 1, 2))
    features = pd.DataFrame(values, columns=["previous", "quarter_mean"]).assign(
        month_start=[day("2020-01-01")] * n_examples + [day("2024-01-01")],
        actual=values[:, 1],
        typical=0.2,
    )
    forecasts = volatility.with_learned_volatility(
        spark.createDataFrame(features), day("2024-01-01")
    )
    assert_close(
        to_sorted_pandas(forecasts).predicted.iloc[-1], values[-1, min(n_examples, 1)]
    )


def test_allocation_rule_matches_known_values(spark):
    january = day("2024-01-01")
    february = day("2024-02-01")
    forecasts = spark.createDataFrame(
        [(1, january, 0.0, 0.2), (2, january, 0.1, 0.4), (1, february, 0.1, 0.5)],
        ["instrument_token", "month_start", "long_run", "predicted"],
    )
    returns = spark.createDataFrame(
        [
            (1, day("2024-01-05"), 0.04),
            (2, day("2024-01-05"), -0.08),
            (1, day("2024-02-05"), 0.1),
        ],
        ["instrument_token", "trade_date", "simple_return"],
    )
    rates = spark.createDataFrame(
        [("tbill", february, 25.2, arrival_time(0))], MARKET_RATES.schema
    )
    daily_returns = allocation.compute_portfolio_returns(
        allocation.compute_weights(forecasts, target=0.1), returns, rates
    )
    result = collect_sorted_rows(
        daily_returns,
        "risk_model",
        "trade_date",
        "exposure",
        "turnover",
        "simple_return",
    )
    expected = [(0.375, None, 0), (0.2, 0.175, 0.0208), (1, None, -0.02), (1, 0.5, 0.1)]
    assert_close([row[2:] for row in result], expected)


def test_allocation_study_compares_both_models_in_every_regime(spark, data_dir):
    result = to_sorted_pandas(allocation.risk_model_allocation_study(spark, data_dir))
    assert list(result.risk_model) == ["learned"] * 3 + ["parametric"] * 3
    assert result.notna().all(axis=None)
    for _, group in result.set_index("regime").groupby("risk_model"):
        assert group.n_obs["all"] == group.n_obs["calm"] + group.n_obs["stress"]
        assert (
            group.annualized_volatility["stress"] > group.annualized_volatility["calm"]
        )
        assert (group.es_99 >= group.var_99).all() and group.mean_exposure.between(
            0, 1
        ).all()


def test_approx_coverage_is_within_tolerance(spark, data_dir):
    result = to_sorted_pandas(approx_nav_coverage(spark, data_dir)).set_index("period")
    valid_quotes = to_sorted_pandas(
        run_duckdb_query(data_dir, "typed_nav_quotes")
    ).dropna()
    dates = valid_quotes.nav_date.astype(str)
    period_quotes = pd.concat(
        [valid_quotes.assign(period=p) for p in (dates.str[:7], dates.str[:4], "all")]
    )
    scheme_days = period_quotes.drop_duplicates(
        ["period", "scheme_code", "nav_date"]
    ).groupby("period")
    assert result.n_rows.to_dict() == period_quotes.groupby("period").size().to_dict()
    np.testing.assert_allclose(
        result.approx_schemes, scheme_days.scheme_code.nunique(), rtol=0.04
    )
    np.testing.assert_allclose(result.approx_scheme_days, scheme_days.size(), rtol=0.04)
