"""Great-circle distance on a sphere (spherical law of cosines)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalgrid.settings import DEFAULT_SETTINGS


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                    radius_km: float = DEFAULT_SETTINGS.earth_radius_km) -> Column:
    """Distance in km between two points given in degrees.

    The cosine is clamped to [-1, 1]: at a station's own position rounding can push it
    past 1, where acos is undefined.  It can also stay just below 1, so equal positions are
    0 apart by rule.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    c = F.cos(p1) * F.cos(p2) * F.cos(F.radians(lng2) - F.radians(lng1)) + F.sin(p1) * F.sin(p2)
    c = F.when(c > 1.0, F.lit(1.0)).when(c < -1.0, F.lit(-1.0)).otherwise(c)
    return F.when((lat1 == lat2) & (lng1 == lng2), 0.0).otherwise(F.lit(radius_km) * F.acos(c))
