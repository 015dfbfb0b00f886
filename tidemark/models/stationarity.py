"""Stationarity tests that decide whether a series needs regular or seasonal differencing."""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.series import classify_stationarity
from tidemark.models.regression import sweep
from tidemark.operators.packing import series_udf

# Shorter series are not tested for stationarity.
MIN_TEST_LENGTH = 24

# A residual norm below this fraction of the column's norm is treated as rounding error.
_ZERO_TOLERANCE = 1e-10
# KPSS critical values for level stationarity and their p-values (Kwiatkowski et al. 1992).
_KPSS_TABLE = {0.347: 0.10, 0.463: 0.05, 0.574: 0.025, 0.739: 0.01}
# The 5% critical values of the Canova-Hansen statistic for quarterly and monthly series.
_SEASONAL_CRITICAL_VALUES = {4: 1.01, 12: 2.74}


def _build_adf_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Stack a constant, the lagged level, ``lags`` lagged differences and the current difference."""
    diffs_by_lag = sliding_window_view(np.diff(values), lags + 1, 1)[..., ::-1]
    level = values[:, lags:-1, None]
    return np.dstack(
        [np.ones_like(level), level, diffs_by_lag[..., 1:], diffs_by_lag[..., :1]]
    )


def _dickey_fuller_p_value(s: float) -> float:
    """Return the approximate MacKinnon (1994) p-value for a regression with a constant."""
    if s < -18.83 or s > 2.74:
        return float(s > 0)
    if s <= -1.61:
        z = 2.1659 + 1.4412 * s + 0.038269 * s**2
    else:
        z = 1.7339 + 0.93202 * s - 0.12745 * s**2 - 0.010368 * s**3
    return math.erfc(-z / math.sqrt(2)) / 2


@series_udf(
    "statistic double, p_value double, lags_used int, n_obs int", MIN_TEST_LENGTH
)
def adf(values: np.ndarray, lags: int | None = None):
    """Run the augmented Dickey-Fuller test with a constant; null for a singular or perfect fit.

    If ``lags`` is None, the lag order is chosen by minimizing AIC on a common sample.
    """
    n_series, n = values.shape
    max_lags = min(
        math.ceil(12 * (n / 100) ** 0.25) if lags is None else lags, n // 2 - 2
    )
    matrix = _build_adf_matrix(values, max_lags)
    r_factor = np.linalg.qr(matrix, mode="r")
    residual_norms = np.abs(np.diagonal(r_factor, axis1=1, axis2=2))
    is_full_rank = (
        residual_norms > _ZERO_TOLERANCE * np.linalg.norm(matrix, axis=1)
    ).all(1)
    # The models are nested, so one QR factorization gives every residual sum of squares.
    rss = np.cumsum(r_factor[:, :1:-1, -1] ** 2, axis=1)[:, ::-1]
    aic = matrix.shape[1] * np.log(rss) + 2 * np.arange(max_lags + 1)
    lags_used = np.where(
        is_full_rank, aic.argmin(1) if lags is None else max_lags, np.nan
    )

    statistic = np.full(n_series, np.nan)
    for k in np.unique(lags_used[is_full_rank]).astype(int):
        column_order = [0, *range(2, k + 2), 1, k + 2]
        refit = np.linalg.qr(
            _build_adf_matrix(values[lags_used == k], k)[..., column_order], "r"
        )
        residual_std = np.abs(refit[:, -1, -1]) / math.sqrt(n - 1 - k - (k + 2))
        statistic[lags_used == k] = (
            np.sign(refit[:, -2, -2]) * refit[:, -2, -1] / residual_std
        )
    return {
        "statistic": statistic,
        "p_value": np.array([_dickey_fuller_p_value(s) for s in statistic]),
        "lags_used": lags_used,
        "n_obs": n - 1 - lags_used,
    }


def kpss_of_stack(values: np.ndarray, lags: int | None = None):
    """Run the KPSS test for level stationarity; null for a constant series.

    If ``lags`` is None, the lag order follows Hobijn, Franses and Ooms (1998), and series shorter
    than ``MIN_TEST_LENGTH`` are not tested.
    """
    n = values.shape[1]
    residuals = values - values.mean(1, keepdims=True)

    def autocovariance(j: int) -> np.ndarray:
        return np.vecdot(residuals[:, j:], residuals[:, : n - j]) / n

    pilot_lags = range(1, int(n ** (2 / 9)) + 1)
    s0 = autocovariance(0) + 2 * sum(autocovariance(j) for j in pilot_lags)
    s1 = 2 * sum(j * autocovariance(j) for j in pilot_lags)
    auto_lags = np.floor(1.1447 * (n * (s1 / s0) ** 2) ** (1 / 3))
    requested_lags = (
        np.where(n >= MIN_TEST_LENGTH, auto_lags, np.nan) if lags is None else lags
    )
    is_testable = (np.ptp(values, axis=1) > 0) & np.isfinite(requested_lags)
    lags_used = np.where(is_testable, np.minimum(requested_lags, n - 1), np.nan)
    long_run_variance = np.where(is_testable, autocovariance(0), np.nan)
    for j in range(1, int(np.nan_to_num(lags_used).max()) + 1):
        long_run_variance += (
            2 * np.maximum(1 - j / (lags_used + 1), 0) * autocovariance(j)
        )
    statistic = (residuals.cumsum(1) ** 2).sum(1) / n**2 / long_run_variance
    p_value = np.interp(statistic, list(_KPSS_TABLE), list(_KPSS_TABLE.values()))
    return {"statistic": statistic, "p_value": p_value, "lags_used": lags_used}


kpss = series_udf("statistic double, p_value double, lags_used int")(kpss_of_stack)


@series_udf("statistic double, lags_used int, seasonal_d int")
def canova_hansen(values: np.ndarray, period: int = 12):
    """Run the Canova-Hansen (1995) test, whose null hypothesis is a stable seasonal pattern.

    ``seasonal_d`` is 1 if the hypothesis is rejected. It is 0, with a null statistic, for a series
    that is too short or has no residual variation.
    """
    n_series, n = values.shape
    lags = round(period * (n / 100) ** 0.25)
    statistic = np.full(n_series, np.nan)
    if n >= 2 * period + 5:
        angles = (
            2
            * np.pi
            * np.outer(np.arange(1, n + 1), np.arange(1, period // 2 + 1))
            / period
        )
        harmonics = np.hstack([np.cos(angles), np.sin(angles)])[:, : period - 1]
        # Regressing on a constant and all harmonics is equivalent to subtracting seasonal means.
        residuals = values.copy()
        for season in range(period):
            residuals[:, season::period] -= values[:, season::period].mean(
                1, keepdims=True
            )
        scores = np.pad(
            residuals[..., None] * harmonics, ((0, 0), (lags + 1, lags), (0, 0))
        )
        cum_scores = np.cumsum(scores, axis=1)
        # The Bartlett-weighted sum of autocovariances reduces to cross-products of moving sums.
        moving_sums = cum_scores[:, lags + 1 :] - cum_scores[:, : -lags - 1]
        swept, is_independent = sweep(
            moving_sums.mT @ moving_sums / (n * (lags + 1)), period - 1
        )
        partial_sums = cum_scores[:, lags + 1 : n + lags + 1]
        has_residuals = np.linalg.norm(
            residuals, axis=1
        ) > _ZERO_TOLERANCE * np.linalg.norm(values, axis=1)
        quadratic_form = -(swept * (partial_sums.mT @ partial_sums)).sum((1, 2))
        statistic = np.where(
            has_residuals & is_independent.all(1), quadratic_form / n**2, np.nan
        )
    return {
        "statistic": statistic,
        "lags_used": np.where(np.isfinite(statistic), lags, np.nan),
        "seasonal_d": (statistic > _SEASONAL_CRITICAL_VALUES[period]).astype(int),
    }


def with_stationarity(packed: DataFrame, column: str) -> DataFrame:
    """Add ``adf_p``, ``kpss_p``, ``verdict``, ``d`` and ``with_trend`` for a packed series."""
    results = packed.withColumns(
        {"adf_p": adf(column).p_value, "kpss_p": kpss(column).p_value}
    )
    return results.withColumns(classify_stationarity(F.col("adf_p"), F.col("kpss_p")))
