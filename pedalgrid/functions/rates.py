"""Availability rate, ratio and display percent of bike counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalgrid.functions.rounding import whole_quotient


def availability_rate(bikes: Column, racks: Column) -> Column:
    """Stored rate: bikes / racks x 100 as decimal(7,2), half away from zero.

    0.00 unless racks are above zero; no cap, so it may exceed 100 or be negative.
    The quotient is exact to 11 places before the single rounding.
    """
    q = bikes.cast("decimal(10,0)") * F.lit(100) / racks.cast("decimal(10,0)")
    return F.when(racks > 0, F.round(q, 2)).otherwise(F.lit(0)).cast("decimal(7,2)")


def rate_hundredths(bikes: Column, racks: Column) -> Column:
    """:func:`availability_rate` in hundredths, as a long: the same number, cheaper to work out and to sum."""
    whole = whole_quotient(bikes.cast("long") * 10_000, racks.cast("long"))
    large = (availability_rate(bikes, racks) * 100).cast("long")  # beyond what a stored rate can hold
    return F.when(racks > 0, F.when(F.abs(whole) < 10**7, whole).otherwise(large)).otherwise(F.lit(0))


def safe_ratio(bikes: Column, racks: Column) -> Column:
    """bikes / racks as an unrounded double; 0.0 when racks are zero, negative or null."""
    return F.when(racks > 0, bikes.cast("double") / racks.cast("double")).otherwise(F.lit(0.0))


def display_percent(ratio: Column) -> Column:
    """Whole percent for display: floor(ratio x 100 + 0.5) in double arithmetic."""
    return F.floor(ratio * F.lit(100.0) + F.lit(0.5)).cast("int")


def advice_percent(rounded_ratio: Column) -> Column:
    """Percent quoted in advice: the 3-place ratio x 100, truncated (0.29 gives 28)."""
    return (rounded_ratio * F.lit(100.0)).cast("int")
