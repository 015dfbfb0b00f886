"""Aggregate functions for correlation and forecast accuracy, plus correlation strength labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.numeric import as_column

SIGNIFICANCE = 0.05


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate non-null pairs into Pearson's r; null, not an error, if a column is constant."""
    r = F.try_divide(
        F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x)) * F.sqrt(F.regr_syy(y, x))
    )
    return F.when(
        ~F.isnan(r) & r.isNotNull(), F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))
    )


def correlation_strength_label(r: Column, p_value: Column) -> Column:
    """Label the strength of a correlation; null if it is not statistically significant."""
    label = (
        F.when(r >= 0.7, "strong_positive")
        .when(r >= 0.1, "medium_to_weak_positive")
        .when(r > -0.1, "negligible")
        .when(r > -0.7, "medium_to_weak_negative")
        .otherwise("strong_negative")
    )
    return F.when(p_value < SIGNIFICANCE, label)


def rmse(actual: Column | str, predicted: Column | str) -> Column:
    """Aggregate to the root mean squared error, floored at :func:`mae` to guard against rounding."""
    error = as_column(actual) - as_column(predicted)
    return F.greatest(F.sqrt(F.avg(error * error)), mae(actual, predicted))


def mae(actual: Column | str, predicted: Column | str) -> Column:
    """Aggregate to the mean absolute error."""
    return F.avg(F.abs(as_column(actual) - as_column(predicted)))
