"""Ordinary least squares from cross-products.

Spark aggregates the means and covariances, so a group may have any number of rows. The normal
equations are then solved with the sweep operator (Goodnight 1979): as column expressions for one
regression per group, and in NumPy for models that fit many regressions per series.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.packing import pack_series, series_udf, unpack_series
from tidemark.operators.panel import Panel
from tidemark.operators.tables import drop_missing

# A regressor is collinear if earlier ones leave less than this share of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-12


def sweep(products: np.ndarray, k: int, scale: np.ndarray | None = None):
    """Apply the sweep operator to the first ``k`` variables of a batch of cross-product matrices.

    In the result, the top left block is the negative inverse of the regressor block, the top right
    holds the coefficients and the bottom right the residual cross-products. Collinear regressors,
    detected relative to ``scale`` or their own sum of squares, are zeroed out. Also returns a mask
    of the linearly independent regressors.
    """
    swept = np.moveaxis(products, (-2, -1), (0, 1)).copy()
    scale = np.diagonal(products, axis1=-2, axis2=-1) if scale is None else scale
    is_independent = np.empty((*products.shape[:-2], k), bool)
    for j in range(k):
        is_independent[..., j] = swept[j, j] > _COLLINEARITY_TOLERANCE * scale[..., j]
        reciprocal = np.where(is_independent[..., j], 1 / swept[j, j], 0)
        pivot_row = swept[j] * reciprocal
        swept -= swept[:, j, None] * pivot_row
        swept[j] = swept[:, j] = pivot_row
        swept[j, j] = -reciprocal
    return np.moveaxis(swept, (0, 1), (-2, -1)).copy(), is_independent


def regress(
    df: DataFrame,
    by: Sequence[Column | str],
    y: str,
    xs: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Regress ``y`` on a constant and ``xs`` per group, skipping rows where any of them is null.

    Returns ``n_obs``, ``intercept``, ``beta_<x>``, their classical standard errors
    ``se_intercept`` and ``se_<x>``, ``residual_variance``, ``r_squared`` and any ``extra_aggs``.
    The estimates are null where the regressors are collinear.
    """
    variables = [*xs, y]
    pairs = combinations_with_replacement(range(len(variables)), 2)
    moments = [
        F.count("*").alias("n_obs"),
        *[F.avg(name).alias(f"_mean_{i}") for i, name in enumerate(variables)],
        *[
            F.covar_pop(variables[i], variables[j]).alias(_cov_column_name(i, j))
            for i, j in pairs
        ],
    ]
    return _solve(
        drop_missing(df, variables).groupBy(*by).agg(*moments, *extra_aggs), xs
    )


def regress_rolling(
    df: DataFrame, panel: Panel, y: str, xs: Sequence[str], window_size: int
) -> DataFrame:
    """Fit ``intercept`` and ``beta_<x>`` over each full trailing window of ``window_size`` rows.

    Uses NumPy on each series because Spark would re-aggregate the window frame for every row.
    """
    terms = ["intercept", *[f"beta_{x}" for x in xs]]

    @series_udf(
        ", ".join(f"`{term}` array<double>" for term in terms), min_length=window_size
    )
    def fit_windows(*series: np.ndarray):
        windows = sliding_window_view(np.dstack(series), window_size, 1)
        means = windows.mean(-1)
        centred = windows - means[..., None]
        covariances = centred @ centred.mT / window_size
        scale = (
            np.diagonal(covariances, axis1=-2, axis2=-1)
            + _COLLINEARITY_TOLERANCE * means**2
        )
        swept, is_independent = sweep(covariances, len(xs), scale)
        slopes = np.where(
            is_independent.all(-1, keepdims=True), swept[..., :-1, -1], np.nan
        )
        intercept = means[..., -1] - np.vecdot(slopes, means[..., :-1])
        return dict(zip(terms, [intercept, *np.moveaxis(slopes, -1, 0)]))

    packed = pack_series(drop_missing(df, [*xs, y]), panel, [*xs, y])
    return unpack_series(
        packed.withColumn("_fits", fit_windows(*xs, y)),
        panel.keys,
        **{panel.time: F.slice(panel.time, window_size, F.size(panel.time))},
        **{term: F.col("_fits")[term] for term in terms},
    )


def _cov_column_name(i: int, j: int) -> str:
    return f"_cov_{min(i, j)}_{max(i, j)}"


def _sweep_expr(i: int, j: int, pivot: int) -> str:
    if i == j == pivot:
        return "-_reciprocal"
    if pivot in (i, j):
        return f"{_cov_column_name(i, j)} * _reciprocal"
    return f"{_cov_column_name(i, j)} - {_cov_column_name(i, pivot)} * _reciprocal * {_cov_column_name(j, pivot)}"


def _solve(moments: DataFrame, xs: Sequence[str]) -> DataFrame:
    k = len(xs)
    passthrough_cols = [
        name for name in moments.columns if not name.startswith(("_cov_", "_mean_"))
    ]
    # The second term treats a regressor as constant if it varies only by rounding error.
    thresholds = [
        f"{_COLLINEARITY_TOLERANCE} * ({_cov_column_name(j, j)} + {_COLLINEARITY_TOLERANCE} * pow(_mean_{j}, 2)) AS _floor_{j}"
        for j in range(k)
    ]
    swept = moments.selectExpr(
        "*", f"{_cov_column_name(k, k)} AS _variance", *thresholds
    )
    for pivot in range(k):
        diagonal = _cov_column_name(pivot, pivot)
        reciprocal = F.expr(
            f"CASE WHEN {diagonal} > _floor_{pivot} THEN 1 / {diagonal} END"
        )
        pairs = combinations_with_replacement(range(k + 1), 2)
        swept = swept.withColumn("_reciprocal", reciprocal).withColumns(
            {_cov_column_name(i, j): F.expr(_sweep_expr(i, j, pivot)) for i, j in pairs}
        )
    mse = f"IF({_cov_column_name(k, k)} < 0, 0, {_cov_column_name(k, k)})"
    cov_scale = f"try_divide({mse}, n_obs - {k + 1})"
    fitted_mean = " + ".join(f"{_cov_column_name(j, k)} * _mean_{j}" for j in range(k))
    leverage = " - ".join(
        f"{_cov_column_name(i, j)} * _mean_{i} * _mean_{j}"
        for i in range(k)
        for j in range(k)
    )
    return swept.selectExpr(
        *[f"`{name}`" for name in passthrough_cols],
        f"_mean_{k} - ({fitted_mean}) AS intercept",
        *[f"{_cov_column_name(j, k)} AS `beta_{x}`" for j, x in enumerate(xs)],
        f"sqrt({cov_scale} * (1 - {leverage})) AS se_intercept",
        *[
            f"sqrt(-{cov_scale} * {_cov_column_name(j, j)}) AS `se_{x}`"
            for j, x in enumerate(xs)
        ],
        f"n_obs * {cov_scale} AS residual_variance",
        f"1 - try_divide({mse}, _variance) AS r_squared",
    )
