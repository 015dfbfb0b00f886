"""Guards that convert invalid numbers to null, the library's only missing-value representation."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Return ``value``, or null if it is NaN or infinite. Spark orders NaN above infinity."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def positive_or_null(value: Column | str) -> Column:
    """Return ``value`` if it is finite and positive, as required for prices; otherwise null."""
    value = as_column(value)
    return F.when((value > 0) & (value < math.inf), value)
