"""Availability bands: status, label, emoji and colour of a ratio."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalgrid.settings import BANDS, DEFAULT_SETTINGS, UNKNOWN_BAND, Settings


def classify(ratio: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Band of an unrounded ratio: high, medium, low, else critical."""
    return (
        F.when(ratio >= F.lit(settings.high_threshold), F.lit("high"))
        .when(ratio >= F.lit(settings.medium_threshold), F.lit("medium"))
        .when(ratio >= F.lit(settings.low_threshold), F.lit("low"))
        .otherwise(F.lit("critical"))
    )


def classify_percent(percent: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Band of a stored percentage, compared exactly (59.99 is medium)."""
    def cut(v: float) -> Column:
        return F.lit(round(v * 100, 2)).cast("decimal(7,2)")

    return (
        F.when(percent >= cut(settings.high_threshold), F.lit("high"))
        .when(percent >= cut(settings.medium_threshold), F.lit("medium"))
        .when(percent >= cut(settings.low_threshold), F.lit("low"))
        .otherwise(F.lit("critical"))
    )


def _lookup(status: Column, index: int, default: str | None) -> Column:
    pairs = [(b[0], b[index]) for b in BANDS + (UNKNOWN_BAND,) if b[index] is not None]
    table = F.create_map(*[F.lit(v) for v in chain.from_iterable(pairs)])
    value = F.try_element_at(table, status)
    return value if default is None else F.coalesce(value, F.lit(default))


def band_label(status: Column) -> Column:
    """Korean label of a band; an unrecognised band reads 알 수 없음 ("unknown")."""
    return _lookup(status, 1, "알 수 없음")


def band_emoji(status: Column) -> Column:
    return _lookup(status, 2, "⬜")


def band_colour(status: Column) -> Column:
    """Map colour of a band; null for bands without one."""
    return _lookup(status, 3, None)
