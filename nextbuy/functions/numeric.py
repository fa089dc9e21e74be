"""Numeric expressions for handling division by zero, NaN and infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, staying exact beyond the 53-bit precision of a double."""
    return call_function("div", dividend, lit(divisor))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))


def is_infinite(value: Column) -> Column:
    """Return true for positive or negative infinity."""
    return F.abs(value.cast("double")) == math.inf


def finite_or_null(value: Column) -> Column:
    """Cast the value to double, replacing NaN and infinity with null."""
    double_value = value.cast("double")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(double_value) < math.inf, double_value)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate two non-null columns to their Pearson correlation; null if either is constant."""
    # Rounding error can give a constant column a tiny variance, so compare min and max instead.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
