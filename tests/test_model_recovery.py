"""Test that models recover known properties of simulated series and return null for degenerate input."""

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_close, to_sorted_pandas, month
from tidemark.models.regression import regress
from tidemark.models.stationarity import canova_hansen, with_stationarity
from tidemark.operators.packing import pack_series
from tidemark.operators.panel import Panel

PANEL = Panel(("key",), "date")
SEASON = 2 * np.sin(2 * np.pi * np.arange(240) / 12)


@pytest.fixture
def noise():
    rng = np.random.default_rng(5)
    return lambda n_series=60: rng.normal(size=(n_series, 240))


def make_panel_df(spark, **matrices):
    n_series, n_obs = np.shape(next(iter(matrices.values())))
    keys = {
        "key": np.repeat(range(n_series), n_obs),
        "date": list(map(month, range(n_obs))) * n_series,
    }
    values = {name: np.ravel(matrix).astype(float) for name, matrix in matrices.items()}
    return spark.createDataFrame(pd.DataFrame(keys | values))


def simulate_ar_process(shocks, phi):
    values = shocks.copy()
    for t in range(1, values.shape[1]):
        values[:, t] += phi * values[:, t - 1]
    return values


def test_stationarity_distinguishes_white_noise_from_random_walk(spark, noise):
    y = np.vstack(
        [noise(), noise().cumsum(1), np.full(240, 0.1), np.arange(240), SEASON]
    )
    result = to_sorted_pandas(
        with_stationarity(
            pack_series(make_panel_df(spark, y=y), PANEL, ["y"]), "y"
        ).drop("date", "y")
    )
    assert np.mean(result.verdict[:60] == "stationary") > 0.85
    assert np.mean(result.verdict[60:120] == "non_stationary") > 0.75
    assert list(result.verdict[120:]) == ["untested"] * 3


def test_canova_hansen_distinguishes_deterministic_from_stochastic_seasonality(
    spark, noise
):
    # The statistic is bounded by about n / (6 * lags), so rejecting the null requires a long series.
    seasonal = np.tile(SEASON, 3)
    shocks = noise(180).reshape(60, 720)
    seasonal_walks = shocks.reshape(60, 60, 12).cumsum(1).reshape(60, 720)
    packed = pack_series(
        make_panel_df(
            spark, y=np.vstack([seasonal + shocks, seasonal_walks, seasonal])
        ),
        PANEL,
        ["y"],
    )
    result = to_sorted_pandas(
        packed.withColumn("test", canova_hansen("y")).select("key", "test.*")
    )
    assert result.seasonal_d[:60].sum() <= 3 and result.seasonal_d[60:120].mean() > 0.5
    assert np.isnan(result.statistic[120]) and result.seasonal_d[120] == 0


def test_regression_returns_null_for_collinear_regressors(spark, noise):
    a = noise(3)
    b = np.vstack([noise(1), 0.3 * a[1] + 70, np.full(240, 6.15)])
    result = to_sorted_pandas(
        regress(
            make_panel_df(spark, a=a, b=b, y=1 + 2 * a - b), ["key"], "y", ["a", "b"]
        )
    )
    expected = [[1, 2, -1, 1], [None] * 4, [None] * 4]
    assert_close(result[["intercept", "beta_a", "beta_b", "r_squared"]], expected)
