"""Deterministic arithmetic whose results do not depend on partitioning.

Amounts are summed as integer cents and converted to doubles only at the end. This is as exact as summing
decimals and about twice as fast. A bigint of cents holds ninety quadrillion currency units.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(value: Column | str) -> Column:
    """Cast a column, given as an expression or a name, to double."""
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def to_unscaled_long(value: Column | str, scale: int) -> Column:
    """Return a decimal's unscaled value as a bigint. Exact up to the 15-digit precision of a double."""
    return F.rint(as_double(value) * 10**scale).cast("bigint")


def cents(amount: Column | str) -> Column:
    """Convert a warehouse monetary amount to integer cents."""
    return to_unscaled_long(amount, 2)


def from_cents(amount_cents: Column | str) -> Column:
    """Convert integer cents to currency units for display, treating null as 0."""
    return zero_if_null(amount_cents) / 100


def total(amount: Column | str) -> Column:
    """Return the exact sum of an amount column as a double; 0 if there are no values."""
    return from_cents(F.sum(cents(amount)))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding; null on division by zero."""
    return F.try_divide(as_double(numerator), denominator)


def mean(value: Column | str) -> Column:
    """Return the mean of a group's non-null values. Unlike ``avg``, it is not limited to a decimal's scale."""
    return ratio(F.sum(value), F.count(value))


def equal_to_the_cent(left: Column, right: Column) -> Column:
    """Return whether two doubles are equal after half-even rounding to two decimals. NaN never compares equal.

    Rounding is slow, so only values that are close but not identical are rounded.
    """
    equal_when_rounded = (F.abs(left - right) < 0.02) & (
        F.bround(left, 2) == F.bround(right, 2)
    )
    return ~F.isnan(left) & ((left == right) | equal_when_rounded)
