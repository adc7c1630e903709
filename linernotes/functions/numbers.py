"""Exact integer and fixed-point arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIXED_POINT_SCALE = 1_000_000


def floor_div(dividend: Column, divisor: int) -> Column:
    """Compute floor division, exact for all 64-bit integers."""
    truncated = F.call_function("div", dividend, F.lit(divisor))
    return truncated - (dividend % divisor < 0).cast("long")


def to_millionths(value: Column) -> Column:
    """Convert a value to fixed-point millionths, rounding to the nearest integer."""
    return F.rint(value * _FIXED_POINT_SCALE).cast("long")


def from_millionths(millionths: Column) -> Column:
    """Convert fixed-point millionths back to a floating-point value."""
    return millionths / _FIXED_POINT_SCALE


def stable_sum(value: Column) -> Column:
    """Sum values to six decimal places, deterministically regardless of row order.

    Floating-point sums differ in their low-order bits between runs, which can change tie-breaking.
    """
    return from_millionths(F.sum(to_millionths(value)))
