"""Column expressions shared by the operators; all are built-in Spark expressions."""

from pedalgrid.functions.bands import band_colour, band_emoji, band_label, classify, classify_percent
from pedalgrid.functions.geo import great_circle_km
from pedalgrid.functions.rates import advice_percent, availability_rate, display_percent, rate_hundredths, safe_ratio
from pedalgrid.functions.rounding import hundredths, printf_round, whole_quotient
from pedalgrid.functions.text import is_blank, like_contains, remove_spaces, strip_unicode
from pedalgrid.functions.timeparts import floor_minutes, ntz, weekday

__all__ = [
    "advice_percent", "availability_rate", "band_colour", "band_emoji", "band_label",
    "classify", "classify_percent", "display_percent", "floor_minutes", "great_circle_km",
    "hundredths", "is_blank", "like_contains", "ntz", "printf_round", "rate_hundredths",
    "remove_spaces", "safe_ratio", "strip_unicode", "weekday", "whole_quotient",
]
