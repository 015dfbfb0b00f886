"""GARCH(1, 1) with variance targeting, fitted by Gaussian maximum likelihood (Bollerslev 1986).

Relative to the long-run variance, a day's conditional variance is ``1 + alpha * weighted_sum``,
where ``weighted_sum`` is the exponentially weighted sum of past excess squared returns with decay
beta. The sum is therefore computed once per beta and reused for every alpha.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.arrays import is_non_constant
from tidemark.functions.finance import TRADING_DAYS
from tidemark.operators.packing import pack_series, series_udf
from tidemark.operators.panel import Panel

_MAX_PERSISTENCE = 0.999
# The search coordinates are -ln(1 - beta) and logit(alpha / (_MAX_PERSISTENCE - beta)).
_LOWER = np.array([0.0, -20.0])
_UPPER = np.array([6.9, 20.0])
_GRID_SPACING = np.array([0.5, 1.25])
_GRID = np.arange(0, 7, _GRID_SPACING[0]), np.arange(-7.5, 8, _GRID_SPACING[1])
_MAX_ITERATIONS = 200


def _exponentially_weighted_sums(
    squared_returns: np.ndarray, betas: np.ndarray
) -> np.ndarray:
    """Compute each beta's weighted sums for every day and one day ahead, using a prefix scan."""
    weighted_sums = np.tile(np.append(0, squared_returns - 1), (len(betas), 1))
    for power in range(len(squared_returns).bit_length()):
        shift = 2**power
        weighted_sums[:, shift:] += betas[:, None] ** shift * weighted_sums[:, :-shift]
    return weighted_sums


def _grid_search(
    squared_returns: np.ndarray, beta_coords: np.ndarray, alpha_coords: np.ndarray
):
    """Return the deviance, coordinates and (alpha, beta, next variance) of the best grid point."""
    betas = -np.expm1(-beta_coords)
    alphas = (_MAX_PERSISTENCE - betas[:, None]) / (1 + np.exp(-alpha_coords))
    variances = (
        1
        + alphas[..., None]
        * _exponentially_weighted_sums(squared_returns, betas)[:, None]
    )
    deviances = (
        np.log(variances[..., :-1]) + squared_returns / variances[..., :-1]
    ).sum(-1)
    i, j = np.unravel_index(deviances.argmin(), deviances.shape)
    parameters = alphas[i, j], betas[i], variances[i, j, -1]
    return deviances[i, j], np.array([beta_coords[i], alpha_coords[j]]), parameters


def _maximize_likelihood(squared_returns: np.ndarray) -> tuple[float, ...]:
    """Run a pattern search starting from the best point of the coarse grid."""
    deviance, centre, parameters = _grid_search(squared_returns, *_GRID)
    step_size = _GRID_SPACING / 2
    for _ in range(_MAX_ITERATIONS):
        local_grid = np.clip(centre + np.outer([-1, 0, 1], step_size), _LOWER, _UPPER)
        candidate = _grid_search(squared_returns, *local_grid.T)
        if candidate[0] < deviance - 1e-4:
            deviance, centre, parameters = candidate
        elif step_size[0] > 0.01:
            step_size = step_size / 2
        else:
            break
    return deviance, *parameters


@series_udf(
    "alpha double, beta double, log_likelihood double, variance double, next_variance double"
)
def _garch(returns: np.ndarray):
    squared_returns = (returns - returns.mean(1, keepdims=True)) ** 2
    variance = squared_returns.mean(1)
    fits = [
        _maximize_likelihood(series) for series in squared_returns / variance[:, None]
    ]
    deviance, alpha, beta, next_ratio = np.transpose(fits)
    return {
        "alpha": alpha,
        "beta": beta,
        "log_likelihood": -(
            deviance + returns.shape[1] * np.log(2 * math.pi * variance)
        )
        / 2,
        "variance": variance,
        "next_variance": variance * next_ratio,
    }


def fit_garch(
    returns: DataFrame, panel: Panel, column: str, min_obs: int = 250
) -> DataFrame:
    """Fit a model per non-constant series, with annualized long-run and next-day volatility."""
    series = F.col(column)
    packed = pack_series(returns, panel, [column]).filter(
        (F.size(series) >= min_obs) & is_non_constant(series)
    )
    return packed.withColumn("fit", _garch(series)).select(
        *panel.keys,
        F.size(series).cast("bigint").alias("n_obs"),
        "fit.alpha",
        "fit.beta",
        "fit.log_likelihood",
        F.sqrt(TRADING_DAYS * F.col("fit.variance")).alias("long_run_volatility"),
        F.sqrt(TRADING_DAYS * F.col("fit.next_variance")).alias("next_volatility"),
    )
