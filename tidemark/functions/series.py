"""Statistics on time series stored as time-ordered arrays (see ``operators.packing``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.arrays import (
    bind,
    demean,
    lagged_product_sum,
    sequence_from_one,
    array_sum,
    is_non_constant,
)
from tidemark.functions.distributions import chi_squared_upper_tail
from tidemark.functions.statistics import SIGNIFICANCE

_Z_95 = 1.96


def _sum_of_squares(values: Column) -> Column:
    return array_sum(values, lambda x: x * x)


def autocorrelations(values: Column, max_lag: int) -> Column:
    """Compute autocorrelations about the overall mean, from lag 1; null for a constant series."""
    lags = sequence_from_one(F.least(F.lit(max_lag), F.size(values) - 1))

    def compute_acf(deviations: Column) -> Column:
        return bind(
            _sum_of_squares(deviations),
            lambda sum_squares: F.transform(
                lags,
                lambda k: F.try_divide(lagged_product_sum(deviations, k), sum_squares),
            ),
        )

    return F.when(is_non_constant(values), bind(demean(values), compute_acf))


def correlogram(values: Column, max_lag: int) -> Column:
    """Compute the autocorrelation per lag with 95% white-noise and Bartlett confidence bands."""
    n = F.size(values)

    def add_confidence_bands(acf: Column) -> Column:
        def build_lag_struct(r: Column, index: Column) -> Column:
            bartlett_band = _Z_95 * F.sqrt(
                (1 + 2 * _sum_of_squares(F.slice(acf, 1, index))) / n
            )
            return F.struct(
                (index + 1).alias("lag"),
                r.alias("acf"),
                (_Z_95 / F.sqrt(n)).alias("white_noise_band"),
                bartlett_band.alias("bartlett_band"),
                (F.abs(r) > bartlett_band).alias("is_significant"),
            )

        return F.transform(acf, build_lag_struct)

    return bind(autocorrelations(values, max_lag), add_confidence_bands)


def ljung_box(acf: Column, n: Column) -> Column:
    """Compute the Ljung-Box statistic from the :func:`autocorrelations` of ``n`` observations."""
    return (
        array_sum(F.transform(acf, lambda r, index: r * r / (n - index - 1)))
        * n
        * (n + 2)
    )


def residual_tests(residuals: Column, lags: int = 12) -> Column:
    """Test model residuals for autocorrelation, normality and heteroskedasticity."""
    n = F.size(residuals)
    segment_size = F.round(n / 3).cast("int")
    variance_ratio = F.try_divide(
        _sum_of_squares(F.slice(residuals, n - segment_size + 1, segment_size)),
        _sum_of_squares(F.slice(residuals, 1, segment_size)),
    )

    def compute_stats(deviations: Column) -> Column:
        def central_moment(order: int) -> Column:
            return F.try_divide(array_sum(deviations, lambda x: x**order), n)

        acf = autocorrelations(residuals, lags)
        return F.struct(
            ljung_box(F.slice(acf, 1, 1), n).alias("first_lag"),
            ljung_box(acf, n).alias("all_lags"),
            F.try_divide(central_moment(3), central_moment(2) ** 1.5).alias("skewness"),
            (F.try_divide(central_moment(4), central_moment(2) ** 2) - 3).alias(
                "kurtosis"
            ),
        )

    def build_diagnostics(stats: Column) -> Column:
        jarque_bera = n / 6 * (stats.skewness**2 + stats.kurtosis**2 / 4)
        return F.struct(
            stats.first_lag.alias("ljung_box_1"),
            stats.all_lags.alias(f"ljung_box_{lags}"),
            chi_squared_upper_tail(stats.all_lags, lags).alias(f"ljung_box_{lags}_p"),
            stats.skewness.alias("skewness"),
            stats.kurtosis.alias("excess_kurtosis"),
            jarque_bera.alias("jarque_bera"),
            chi_squared_upper_tail(jarque_bera, 2).alias("jarque_bera_p"),
            variance_ratio.alias("variance_ratio"),
        )

    return bind(bind(demean(residuals), compute_stats), build_diagnostics)


def classify_stationarity(adf_p: Column, kpss_p: Column) -> dict[str, Column]:
    """Combine ADF and KPSS p-values into a ``verdict``, differencing order ``d`` and trend flag."""
    adf_stationary = adf_p <= SIGNIFICANCE
    kpss_stationary = kpss_p > SIGNIFICANCE
    has_p_values = adf_p.isNotNull() & kpss_p.isNotNull()
    verdict = (
        F.when(~has_p_values, "untested")
        .when(adf_stationary & kpss_stationary, "stationary")
        .when(adf_stationary, "difference_stationary")
        .when(kpss_stationary, "trend_stationary")
        .otherwise("non_stationary")
    )
    return {
        "verdict": verdict,
        "d": F.when(has_p_values, (~kpss_stationary).cast("int")),
        "with_trend": F.when(has_p_values, kpss_stationary & ~adf_stationary),
    }


def seasonal_strength(seasonal: Column, remainder: Column) -> Column:
    """Compute the fraction of detrended variance explained by seasonality.

    Returns null if the detrended variance is effectively zero.
    """

    def sample_variance(values: Column) -> Column:
        return bind(
            values, lambda v: F.try_divide(_sum_of_squares(demean(v)), F.size(v) - 1)
        )

    def compute_strength(detrended_variance: Column) -> Column:
        strength = F.greatest(
            1 - sample_variance(remainder) / detrended_variance, F.lit(0.0)
        )
        return F.when(detrended_variance >= 1e-12, strength)

    return bind(
        sample_variance(F.zip_with(seasonal, remainder, lambda s, r: s + r)),
        compute_strength,
    )


def seasonality_label(strength: Column) -> Column:
    """Label seasonal strength as 'low' (at most 0.3) or 'high' (above 0.3)."""
    return F.when(strength <= 0.3, "low").when(strength > 0.3, "high")
