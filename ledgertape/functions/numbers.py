"""Percentages and numeric clean-up.

Every percentage is null when an operand is null or the divisor is zero, and the divisor keeps its sign.
Rounded percentages have two decimal places, with ties rounded away from zero (HALF_UP).
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnan,
    lit,
    try_divide,
    try_multiply,
    try_subtract,
    when,
)

_LONG_LIMIT = float(2**63)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number, so missing prices must be null before comparison."""
    return when(~isnan(value), value)


def truncate_to_long(value: Column) -> Column:
    """Truncate a double toward zero, returning null for NaN or 64-bit overflow."""
    return when(
        (value >= -_LONG_LIMIT) & (value < _LONG_LIMIT), value.try_cast("bigint")
    )


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``whole``."""
    return try_divide(part.cast("double") * 100, whole.cast("double"))


def percent_change(new: Column, old: Column) -> Column:
    """Return the unrounded percentage change from ``old`` to ``new``."""
    return percent(new.cast("double") - old.cast("double"), old)


def price_change_pct(new: Column, old: Column) -> Column:
    """Return the rounded percentage change between two prices."""
    return F.round(percent_change(new, old), 2)


def amount_share_pct(part: Column, whole: Column) -> Column:
    """Return one decimal amount as a rounded percentage of another."""
    return coalesce(_decimal_pct(part, whole), F.round(percent(part, whole), 2))


def amount_change_pct(new: Column, old: Column) -> Column:
    """Return the rounded percentage change between two decimal amounts."""
    return coalesce(
        _decimal_pct(try_subtract(new, old), old), F.round(percent_change(new, old), 2)
    )


def _decimal_pct(part: Column, whole: Column) -> Column:
    """Compute a rounded percentage in decimal arithmetic. Returns null on overflow; callers fall back to doubles.

    Spark rounds the quotient of two high-precision decimals to six places. Scaling so that the sixth place is the
    last one we keep avoids double rounding; otherwise 0.0049996 would become 0.005 and then 0.01.
    """
    scaled_ratio = F.round(try_divide(part * lit(Decimal("0.01")), whole), 6)
    return try_multiply(scaled_ratio, lit(10_000)).cast("double")
