"""Arithmetic on ``array<double>`` columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression used inside a higher-order function for each element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def array_sum(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Sum the array elements after applying ``func`` to each."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + func(x))


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two arrays of equal length."""
    return array_sum(F.zip_with(left, right, lambda a, b: a * b))


def sequence_from_one(n: Column) -> Column:
    """Return the integers from 1 to ``n``, or an empty array if ``n`` is less than 1."""
    return F.when(n >= 1, F.sequence(F.lit(1), n)).when(n < 1, F.array())


def is_non_constant(values: Column) -> Column:
    """Return whether the array contains at least two distinct values."""
    return F.array_min(values) < F.array_max(values)


def demean(values: Column) -> Column:
    """Subtract the array mean from each element."""
    return bind(
        array_sum(values) / F.size(values),
        lambda mean: F.transform(values, lambda x: x - mean),
    )


def first_differences(values: Column) -> Column:
    """Compute ``x(t) - x(t - 1)``. The result is one element shorter than ``values``."""
    n = F.greatest(F.size(values) - 1, F.lit(0))
    return F.zip_with(F.slice(values, 2, n), F.slice(values, 1, n), lambda a, b: a - b)


def lagged_product_sum(values: Column, lag: Column) -> Column:
    """Sum ``x(t) * x(t - lag)`` over all available pairs."""
    n = F.greatest(F.size(values) - lag, F.lit(0))
    return dot(F.slice(values, lag + 1, n), F.slice(values, 1, n))
