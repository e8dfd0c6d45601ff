"""Numeric expressions with the null handling and rounding that reports rely on."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIE_TOLERANCE = 1e-12


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def round_half_even(value: Column, digits: int = 4) -> Column:
    """Apply banker's rounding, treating values within 1e-12 of a midpoint as ties.

    The floating-point error of a distributed sum depends on summation order. Without the tolerance,
    that error would decide how ties are rounded, and two runs could report different results.
    """
    scale = 10.0**digits
    scaled = value * scale
    midpoint = F.floor(scaled) + 0.5
    return (
        F.rint(
            F.when(
                F.abs(scaled - midpoint) <= _TIE_TOLERANCE * scale, midpoint
            ).otherwise(scaled)
        )
        / scale
    )
