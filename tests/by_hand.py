"""Naive single-series reference implementations of the statistics, used to verify the jobs."""

import math
from itertools import product

import numpy as np


def normal_cdf(z):
    return math.erfc(-z / math.sqrt(2)) / 2


def chi_squared_tail(x, even_dof):
    return math.exp(-x / 2) * sum(
        (x / 2) ** k / math.factorial(k) for k in range(even_dof // 2)
    )


def is_constant(values):
    return np.ptp(values) == 0


def ols(columns, y):
    """Return OLS coefficients, standard errors and residuals, or None if rank deficient."""
    x = np.column_stack(columns)
    if np.linalg.matrix_rank(x) < x.shape[1]:
        return None
    pseudo_inverse = np.linalg.pinv(x)
    residuals = y - x @ (pseudo_inverse @ y)
    variance = residuals @ residuals / (len(y) - x.shape[1])
    return pseudo_inverse @ y, np.sqrt(variance * (pseudo_inverse**2).sum(1)), residuals


def pearson(x, y):
    """Return Pearson's r and its p-value, computed by integrating the null density of r."""
    if len(x) < 3 or is_constant(x) or is_constant(y):
        return None, None
    r = np.corrcoef(x, y)[0, 1]
    nodes, weights = np.polynomial.legendre.leggauss(120)

    def tail_mass(angle):
        half_width = (math.pi / 2 - angle) / 2
        return (
            half_width
            * weights
            @ np.cos(angle + half_width * (nodes + 1)) ** (len(x) - 3)
        )

    return r, tail_mass(math.asin(abs(r))) / tail_mass(0)


def acf(y, lag):
    e = y - y.mean()
    return e[lag:] @ e[:-lag] / (e @ e)


def adf(y):
    """Return the augmented Dickey-Fuller statistic, p-value, lag order and observation count."""
    n, dy = len(y), np.diff(y)
    max_lag = math.ceil(12 * (n / 100) ** 0.25)

    def fit(k, start):
        t = np.arange(start, n - 1)
        return ols(
            [np.ones(len(t)), y[t], *[dy[t - j] for j in range(1, k + 1)]], dy[t]
        )

    fits = [fit(k, max_lag) for k in range(max_lag + 1)] if n >= 24 else [None]
    if any(result is None or result[2] @ result[2] < 1e-20 for result in fits):
        return None, None, None, None
    k = int(np.argmin([len(e) * math.log(e @ e) + 2 * len(b) for b, _, e in fits]))
    coefficients, std_errors, residuals = fit(k, k)
    s = coefficients[1] / std_errors[1]
    small_p = s <= -1.61
    polynomial = (
        (0.038269, 1.4412, 2.1659)
        if small_p
        else (-0.010368, -0.12745, 0.93202, 1.7339)
    )
    p = (
        0.0
        if s < -18.83
        else 1.0 if s > 2.74 else normal_cdf(np.polyval(polynomial, s))
    )
    return s, p, k, len(residuals)


def kpss_p(y):
    n, e = len(y), y - np.sum(y) / max(len(y), 1)
    if n < 24 or is_constant(y):
        return None
    g = [e[j:] @ e[: n - j] / n for j in range(n)]
    pilot_lags = range(1, int(n ** (2 / 9)) + 1)
    a = g[0] + 2 * sum(g[j] for j in pilot_lags)
    b = 2 * sum(j * g[j] for j in pilot_lags)
    lags = min(int(1.1447 * (n * (b / a) ** 2) ** (1 / 3)), n - 1)
    variance = g[0] + 2 * sum((1 - j / (lags + 1)) * g[j] for j in range(1, lags + 1))
    statistic = np.sum(np.cumsum(e) ** 2) / n**2 / variance
    return np.interp(statistic, (0.347, 0.463, 0.574, 0.739), (0.10, 0.05, 0.025, 0.01))


def verdict(y):
    """Return the ADF and KPSS p-values, stationarity verdict, differencing order and trend flag."""
    adf_p, level_p = adf(y)[1], kpss_p(y)
    if adf_p is None or level_p is None:
        return adf_p, level_p, "untested", None, None
    outcomes = {
        (True, True): ("stationary", 0, False),
        (False, False): ("non_stationary", 1, False),
        (True, False): ("difference_stationary", 1, False),
        (False, True): ("trend_stationary", 0, True),
    }
    return adf_p, level_p, *outcomes[adf_p <= 0.05, level_p > 0.05]


def canova_hansen(y):
    """Return the Canova-Hansen statistic, lag count and seasonal differencing order."""
    n, t = len(y), np.arange(1, len(y) + 1)
    if n < 29:
        return None, None, 0
    harmonics = [np.cos(2 * np.pi * j * t / 12) for j in range(1, 7)]
    harmonics += [np.sin(2 * np.pi * j * t / 12) for j in range(1, 6)]
    residuals = ols([np.ones(n), *harmonics], y)[2]
    z = np.column_stack(harmonics) * residuals[:, None]
    lags = round(12 * (n / 100) ** 0.25)
    w = z.T @ np.maximum(1 - np.abs(t[:, None] - t) / (lags + 1), 0) @ z / n
    if residuals @ residuals < 1e-20 or np.linalg.matrix_rank(w) < 11:
        return None, None, 0
    statistic = sum(s @ np.linalg.solve(w, s) for s in np.cumsum(z, axis=0)) / n**2
    return statistic, lags, int(statistic > 2.74)


def _local_linear_fit(y, weights, span, positions):
    """Evaluate a weighted linear fit over all points at each position; NaN if all weights are 0."""
    n, x = len(y), np.arange(len(y))
    distance = np.abs(x - positions[:, None])
    radius = np.sort(distance)[:, [min(span, n) - 1]] + max(span - n, 0) // 2
    scaled_distance = np.minimum(distance / radius, 1)
    tricube_base = 1 - scaled_distance * scaled_distance * scaled_distance
    w = weights * tricube_base * tricube_base * tricube_base
    with np.errstate(all="ignore"):
        w /= w.sum(1, keepdims=True)
        dx = x - (w @ x)[:, None]
        variance = (w * dx * dx).sum(1)
        slope = np.where(
            np.sqrt(variance) > 0.001 * (n - 1), (w * dx) @ y / variance, 0
        )
    return w @ y + slope * (positions - w @ x)


def _loess_smooth(y, weights, span):
    """Return LOESS fitted values at every point, extrapolated one step beyond each end."""
    fits = _local_linear_fit(y, weights, span, np.arange(-1, len(y) + 1))
    inner = np.where(np.isnan(fits[1:-1]), y, fits[1:-1])
    return np.where(
        np.isnan(fits), np.concatenate([inner[:1], inner, inner[-1:]]), fits
    )


def stl(y):
    """Return the trend and seasonal components of a monthly series using robust STL."""
    n = len(y)
    trend, weights = np.zeros(n), np.ones(n)
    for _ in range(16):
        for _ in range(2):
            cycle = np.empty(n + 24)
            for phase in range(12):
                cycle[phase::12] = _loess_smooth(
                    (y - trend)[phase::12], weights[phase::12], 7
                )
            low_pass = cycle
            for width in (12, 12, 3):
                low_pass = np.convolve(low_pass, np.ones(width) / width, "valid")
            seasonal = cycle[12:-12] - _loess_smooth(low_pass, np.ones(n), 13)[1:-1]
            trend = _loess_smooth(y - seasonal, weights, 23)[1:-1]
        abs_residuals = np.abs(y - trend - seasonal)
        cutoff = 6 * np.median(abs_residuals)
        weights = (
            np.maximum(1 - (abs_residuals / cutoff) ** 2, 0) ** 2
            if cutoff
            else np.ones(n)
        )
    return trend, seasonal


def fit_best_ar_errors(y, x, candidates, with_trend, start):
    """Return the index, solution and residuals for the AR coefficient row with the lowest SSE."""
    t = np.arange(start, len(y))
    data = np.column_stack([y, x])
    filtered = np.tile(data[t], (len(candidates), 1, 1))
    for lag, coefficients in enumerate(candidates.T, 1):
        filtered -= coefficients[:, None, None] * data[t - lag]
    target = filtered[..., :1]
    design = np.dstack(
        [filtered[..., 1:], np.tile(t * with_trend, (len(candidates), 1))]
    )
    solutions = np.linalg.pinv(design) @ target
    residuals = (target - design @ solutions)[..., 0]
    best = (residuals**2).sum(1).argmin()
    return best, solutions[best, :, 0], residuals[best]


def min_ar_errors_sse(y, x, order, with_trend, start):
    """Return the minimum SSE from a grid search over phi1 + phi2 and phi2."""

    def find_best(points):
        coefficients = np.column_stack([points[:, 0] - points[:, 1], points[:, 1]])[
            :, :order
        ]
        index, _, e = fit_best_ar_errors(y, x, coefficients, with_trend, start)
        return index, points[index], e @ e

    sum_grid = (
        np.append(np.arange(-2, 0.9, 0.1), np.arange(0.9, 1.06, 0.008))
        if order
        else [0]
    )
    phi2_grid = np.arange(-0.9, 0.91, 0.1) if order == 2 else [0]
    directions = np.array(list(product((0, -1, 1), (0, -1, 1) if order == 2 else (0,))))
    (_, centre, min_sse), step = (
        find_best(np.array(list(product(sum_grid, phi2_grid)))),
        0.1,
    )
    while order and step > 1e-5:
        direction_index, centre, min_sse = find_best(centre + step * directions)
        step = step if direction_index else step / 2
    return min_sse


def arimax(y, x, d, with_trend):
    """Return beta, phi, delta and residuals from a coarse-to-fine grid search over phi."""
    y, x = np.diff(y, d), np.diff(x, d, axis=0)
    candidates = np.arange(-1.5, 1.5, 0.004)
    for _ in range(7):
        best, solution, residuals = fit_best_ar_errors(
            y, x, candidates[:, None], with_trend, 1
        )
        phi = candidates[best]
        spacing = candidates[1] - candidates[0]
        candidates = np.linspace(phi - spacing, phi + spacing, 17)
    return solution[:-1], phi, solution[-1], residuals


def arimax_forecast(y, x, future_x, d, with_trend):
    """Return the recursive forecast mean and standard error for each step of the horizon."""
    beta, phi, delta, residuals = arimax(y, x, d, with_trend)
    u = np.diff(y, d)[-1] - np.diff(x, d, axis=0)[-1] @ beta
    level, previous, means = y[-1], x[-1], []
    for step, row in enumerate(future_x, 1):
        u = phi * u + delta * (len(residuals) + step)
        level = level + u + (row - previous) @ beta if d else u + row @ beta
        previous = row
        means.append(level)
    psi = phi ** np.arange(len(future_x))
    psi = psi.cumsum() if d else psi
    return np.array(means), np.sqrt(np.mean(residuals**2) * np.cumsum(psi**2))


def garch_log_likelihood(returns, alpha, beta):
    """Return the log-likelihood and one-step-ahead variance.

    ``alpha`` and ``beta`` may be arrays of candidate values.
    """
    e = returns - returns.mean()
    v = np.mean(e**2)
    h, log_likelihood = v, 0.0
    for residual in e:
        log_likelihood = log_likelihood - (np.log(2 * np.pi * h) + residual**2 / h) / 2
        h = (1 - alpha - beta) * v + alpha * residual**2 + beta * h
    return log_likelihood, h
