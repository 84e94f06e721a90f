"""Radius search: stations within a great-circle distance of a point.

For one point the stations are pre-filtered by a latitude/longitude box that contains
the radius, then filtered exactly.  For a whole table of points the stations are put
in grid cells and each point is joined only with the cells it can reach (an equi-join on
the cell key with an ``explode`` of the reachable cells).  The search starts close to each
point, where about as many stations are expected as are wanted, and widens only for points
that have not found enough, so the work is proportional to the stations wanted, however
many lie within the radius.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.functions import great_circle_km, printf_round
from pedalgrid.operators.stations import CURRENT_COLUMNS, STATION_CURRENT_SQL, newest_report, station_current
from pedalgrid.settings import DEFAULT_SETTINGS
from pedalgrid.sources.workdir import checkpoint_root

KM_PER_DEGREE = 2 * math.pi * DEFAULT_SETTINGS.earth_radius_km / 360.0
# How much wider each further search around a point is.
WIDER = 3.0
# No two places are farther apart (km).
FARTHEST = math.pi * DEFAULT_SETTINGS.earth_radius_km * 1.001
# Half-width of a box that takes in every longitude.
ALL_LONGITUDES = 360.0
# Circles that reach this far north or south may hold a pole, around which all longitudes meet.
POLAR_LAT = 89.9


def _lat_pad(radius_km: Column | float):
    return radius_km / KM_PER_DEGREE * 1.0001 + 1e-9


def _lng_pad(lat: Column, lng: Column, radius_km: Column) -> Column:
    """Longitude half-width (degrees) of a box containing the radius around ``lat``, ``lng``.

    A circle around a pole or across longitude 180 gets all longitudes.
    """
    edge = F.abs(lat) + _lat_pad(radius_km)
    pad = _lat_pad(radius_km) / F.cos(F.radians(edge))
    return F.when((edge >= POLAR_LAT) | (F.abs(lng) + pad > 180), ALL_LONGITUDES).otherwise(pad)


def nearby_stations(stations: DataFrame, history: DataFrame, lat: float, lng: float, radius_km: float = 1.0,
                    limit: int = 20) -> DataFrame:
    """Stations within ``radius_km`` of a point, nearest first, with distances."""
    if not 0.1 <= radius_km <= 5.0 or not 1 <= limit <= 50:
        raise ValueError("radius must be 0.1-5.0 km and limit 1-50")
    dlat = radius_km / KM_PER_DEGREE * 1.0001 + 1e-9
    edge = abs(lat) + dlat
    dlng = dlat / math.cos(math.radians(edge)) if edge < POLAR_LAT else ALL_LONGITUDES
    if abs(lng) + dlng > 180:
        dlng = ALL_LONGITUDES
    located = stations.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("latitude").cast("double").between(lat - dlat, lat + dlat)
        & F.col("longitude").cast("double").between(lng - dlng, lng + dlng)
    )
    d = great_circle_km(F.lit(lat), F.lit(lng), F.col("lat"), F.col("lng"))
    return (
        station_current(located, history)
        .withColumn("d", d)
        .where(F.col("d") <= radius_km)
        .orderBy("d", "station_id", "current_bikes")
        .limit(limit)
        .select(
            *CURRENT_COLUMNS,
            printf_round(F.col("d"), 2).alias("distance_km"),
            F.rint(F.col("d") * 1000.0).cast("long").alias("distance_m"),
        )
    )


def _first_reach(located: DataFrame, wanted: int) -> float:
    """A distance (km) within which ``wanted`` stations lie if they are spread evenly."""
    e = located.agg(F.count("*").alias("n"), *[f(c).alias(f"{f.__name__}_{c}") for c in ("s_lat", "s_lng") for f in (F.min, F.max)]).first()
    if not e.n:
        return FARTHEST
    height, width = (KM_PER_DEGREE * (e[f"max_{c}"] - e[f"min_{c}"]) for c in ("s_lat", "s_lng"))
    width *= math.cos(math.radians((e.min_s_lat + e.max_s_lat) / 2))
    return max(0.01, math.sqrt(wanted * height * width / (math.pi * e.n)))


def _within(points: DataFrame, located: DataFrame, reach: float, most: int) -> DataFrame:
    """The nearest ``k`` (up to ``most``) stations of each point within its radius and ``reach`` (km), ranked.

    The fixed bound ``most`` lets tasks drop farther stations before the shuffle."""
    edge = max(reach / KM_PER_DEGREE, 1e-4)

    def cell(col: Column) -> Column:
        return F.floor(col / edge).cast("long")

    cells = located.withColumn("cy", cell(F.col("s_lat"))).withColumn("cx", cell(F.col("s_lng")))
    radius = F.least("radius_km", F.lit(reach))
    dlat, dlng = _lat_pad(radius), _lng_pad(F.col("lat"), F.col("lng"), radius)
    # Stations have no longitudes beyond 180 degrees, so wider boxes end there.
    west, east = F.greatest(F.col("lng") - dlng, F.lit(-180.0)), F.least(F.col("lng") + dlng, F.lit(180.0))
    around = points.withColumn("cy", F.explode(F.sequence(cell(F.col("lat") - dlat), cell(F.col("lat") + dlat)))).withColumn(
        "cx", F.explode(F.sequence(cell(west), cell(east))))
    d = great_circle_km(F.col("lat"), F.col("lng"), F.col("s_lat"), F.col("s_lng"))
    hits = around.join(cells, ["cy", "cx"]).withColumn("d", d).where(F.col("d") <= radius)
    nearest = Window.partitionBy("request_id").orderBy("d", "station_id")
    return hits.withColumn("rank", F.row_number().over(nearest)).where((F.col("rank") <= most) & (F.col("rank") <= F.col("k"))).select("request_id", "k", "rank", "station_id", "d")


def nearby_join(points: DataFrame, stations: DataFrame, history: DataFrame) -> DataFrame:
    """For every point ``(request_id, lat, lng, radius_km, k)``: the nearest ``k``
    stations within its radius, ranked 1 onward by distance then station_id.

    Returns ``request_id, rank, station_id, distance_m, current_bikes``.
    """
    checkpoint_root(points.sparkSession)
    located = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "station_id",
        F.col("latitude").cast("double").alias("s_lat"),
        F.col("longitude").cast("double").alias("s_lng"),
    )
    left = points.where(F.col("lat").isNotNull() & F.col("lng").isNotNull() & (F.col("radius_km") >= 0) & (F.col("k") > 0))
    most = left.agg(F.max("k").alias("k"), F.max("radius_km").alias("radius")).first()
    widest = min(most.radius or 0.0, FARTHEST)
    reach = min(_first_reach(located, most.k or 1), widest)
    ranked = _within(left, located, reach, most.k or 1).checkpoint()
    found = ranked
    while reach < widest:
        # Points with k stations this close need no wider search.
        enough = ranked.where(F.col("rank") == F.col("k")).select("request_id")
        left = left.where(F.col("radius_km") > reach).join(enough, "request_id", "left_anti").checkpoint()
        if left.isEmpty():
            break
        reach = min(reach * WIDER, widest)
        ranked = _within(left, located, reach, most.k).checkpoint()
        found = found.join(left.select("request_id"), "request_id", "left_anti").union(ranked)
    bikes = newest_report(history).select("station_id", "parking_bike_count")
    return found.join(bikes, "station_id", "left").select(
        "request_id", F.col("rank").cast("int").alias("rank"), "station_id",
        F.rint(F.col("d") * 1000.0).cast("long").alias("distance_m"),
        F.coalesce("parking_bike_count", F.lit(0)).alias("current_bikes"),
    )


# Reference SQL (DuckDB) of the radius search around the city centre.
NEARBY_STATIONS_SQL = f"""
WITH c AS ({STATION_CURRENT_SQL}),
d AS (SELECT c.*, 6371 * acos(GREATEST(-1, LEAST(1, cos(radians(37.5665))*cos(radians(lat))
        *cos(radians(lng) - radians(126.9780)) + sin(radians(37.5665))*sin(radians(lat))))) AS d
      FROM c WHERE lat IS NOT NULL AND lng IS NOT NULL)
SELECT station_id, station_name, lat, lng, capacity, current_bikes, last_updated,
       printf('%.2f', d)::DOUBLE AS distance_km, round_even(d * 1000, 0)::BIGINT AS distance_m
FROM d WHERE d <= 1.0 ORDER BY d, station_id, current_bikes LIMIT 20
"""
