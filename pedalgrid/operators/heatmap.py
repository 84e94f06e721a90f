"""Usual availability by hour: dense per-station heatmaps and city-wide views.

A *cell* is one station in one hour (of one weekday, or of all weekdays).  Statistics
are sparse, so the dense grids are built by exploding the 24 hours (and 7 weekdays)
per station and left-joining the cells; the statistics are filtered or aggregated
*before* the join, so their slot predicate is pushed to the scan and nothing but the
needed cells is shuffled.

Two rules for missing data are kept on purpose: a gap in a per-station grid is
``unknown``, while a station without a cell in a city-wide view shows as ``critical``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.functions import band_emoji, band_label, classify, printf_round
from pedalgrid.schemas import CELL_FIELDS
from pedalgrid.settings import DAY_NAMES, DEFAULT_SETTINGS, Settings
from pedalgrid.sql.fragments import band as _b, emoji as _e, fmt as _f, label as _l

CELL_COLUMNS = ["avg_available", "avg_ratio", "status", "status_label", "status_emoji", "sample_count"]


def classify_cells(df: DataFrame, missing_status: str, settings: Settings) -> DataFrame:
    """Round and classify joined cells; rows whose ``ratio`` is null have no cell."""
    present = F.col("ratio").isNotNull()
    status = F.when(present, classify(F.col("ratio"), settings)).otherwise(F.lit(missing_status))
    return (
        df.withColumn("status", status)
        .withColumn("avg_available", F.when(present, printf_round(F.col("available"), 1)).otherwise(F.lit(0.0)))
        .withColumn("avg_ratio", F.when(present, printf_round(F.col("ratio"), 3)).otherwise(F.lit(0.0)))
        .withColumn("status_label", band_label(F.col("status")))
        .withColumn("status_emoji", band_emoji(F.col("status")))
        .withColumn("sample_count", F.coalesce(F.col("sample_count"), F.lit(0)).cast("long"))
    )


def day_cells(stats: DataFrame) -> DataFrame:
    """Stored cells as unrounded ratio and bikes."""
    return stats.select(
        "station_id", "hour_of_day", "day_of_week",
        (F.col("avg_availability").cast("double") / 100.0).alias("ratio"),
        F.col("avg_parking_count").cast("double").alias("available"),
        "sample_count", "last_updated",
    )


def all_weekday_cells(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Cells averaged over weekdays, each weekday weighted equally.

    ``avg`` of a decimal(7,2) is a decimal(11,6) rounded once, half away from zero;
    samples add up and the newest update time wins.
    """
    return stats.groupBy(*keys).agg(
        (F.avg("avg_availability").cast("double") / 100.0).alias("ratio"),
        F.avg("avg_parking_count").cast("double").alias("available"),
        F.sum("sample_count").alias("sample_count"),
        F.max("last_updated").alias("last_updated"),
    )


def _hour_grid(stations: DataFrame) -> DataFrame:
    return stations.select("station_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))


GRID_COLUMNS = ["station_id", "hour", *CELL_COLUMNS, "last_updated"]


def hourly_heatmap_day(stations: DataFrame, stats: DataFrame, day_of_week: int,
                       settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """24 cells per station for one weekday (Monday 0); gaps are ``unknown``."""
    if not 0 <= day_of_week <= 6:
        raise ValueError("day_of_week must be 0-6")
    cells = day_cells(stats.where(F.col("day_of_week") == day_of_week)).withColumnRenamed("hour_of_day", "hour")
    grid = _hour_grid(stations).join(cells.drop("day_of_week"), ["station_id", "hour"], "left")
    return classify_cells(grid, "unknown", settings).select(*GRID_COLUMNS)


def hourly_heatmap(stations: DataFrame, stats: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """24 cells per station averaged over all weekdays; gaps are ``unknown``."""
    cells = all_weekday_cells(stats, ["station_id", "hour_of_day"]).withColumnRenamed("hour_of_day", "hour")
    grid = _hour_grid(stations).join(cells, ["station_id", "hour"], "left")
    return classify_cells(grid, "unknown", settings).select(*GRID_COLUMNS)


def weekly_heatmap(stations: DataFrame, stats: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """A dense 7 x 24 grid per station, Monday first, with Korean day names."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    grid = stations.select(
        "station_id",
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day_of_week"),
    ).select("station_id", "day_of_week", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    cells = day_cells(stats).withColumnRenamed("hour_of_day", "hour")
    joined = grid.join(cells, ["station_id", "day_of_week", "hour"], "left")
    return classify_cells(joined, "unknown", settings).select(
        "station_id", "day_of_week",
        F.element_at(names, F.col("day_of_week") + 1).alias("day_name"),
        "hour", *CELL_COLUMNS, "last_updated",
    )


def _top_located(stations: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` stations with coordinates by name (binary), then id: a top-k."""
    if not 1 <= limit <= 1000:
        raise ValueError("limit must be 1-1000")
    return (
        stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .orderBy("station_name", "station_id")
        .limit(limit)
        .select(
            "station_id", "station_name",
            F.col("latitude").cast("double").alias("lat"),
            F.col("longitude").cast("double").alias("lng"),
            F.col("rack_total_count").alias("capacity"),
        )
    )


CITY_COLUMNS = ["station_id", "station_name", "lat", "lng", "capacity", *CELL_COLUMNS]


def city_heatmap_day(stations: DataFrame, stats: DataFrame, hour: int, day_of_week: int, limit: int = 100,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One slot for the first ``limit`` located stations by name; no cell shows ``critical``."""
    if not 0 <= hour <= 23 or not 0 <= day_of_week <= 6:
        raise ValueError("hour must be 0-23 and day_of_week 0-6")
    cells = day_cells(stats.where((F.col("hour_of_day") == hour) & (F.col("day_of_week") == day_of_week)))
    joined = _top_located(stations, limit).join(
        cells.select("station_id", "ratio", "available", "sample_count"), "station_id", "left")
    return classify_cells(joined, "critical", settings).select(*CITY_COLUMNS).orderBy("station_name", "station_id")


def city_heatmap(stations: DataFrame, stats: DataFrame, hour: int, limit: int = 100,
                 settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One hour across all weekdays for the first ``limit`` located stations by name."""
    if not 0 <= hour <= 23:
        raise ValueError("hour must be 0-23")
    cells = all_weekday_cells(stats.where(F.col("hour_of_day") == hour), ["station_id"])
    joined = _top_located(stations, limit).join(
        cells.select("station_id", "ratio", "available", "sample_count"), "station_id", "left")
    return classify_cells(joined, "critical", settings).select(*CITY_COLUMNS).orderBy("station_name", "station_id")


def cell_struct() -> Column:
    return F.struct(*[F.col(c) for c in CELL_FIELDS])


def nest_hours(cells: DataFrame) -> DataFrame:
    """One row per station: its 24 cells in hour order and their newest update time."""
    return cells.groupBy("station_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("hour"), cell_struct().alias("c")))).alias("cells"),
        F.max("last_updated").alias("last_updated"),
    ).select(
        "station_id",
        F.transform("cells", lambda x: x["c"]).alias("hourly_availability"),
        "last_updated",
    )


def heatmap_document(stations: DataFrame, stats: DataFrame, day_of_week: int | None = None,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One document row per station with its 24 cells (one weekday, or all weekdays)."""
    cells = (hourly_heatmap(stations, stats, settings) if day_of_week is None
             else hourly_heatmap_day(stations, stats, day_of_week, settings))
    return stations.select(
        "station_id", "station_name", F.col("rack_total_count").alias("capacity")
    ).join(nest_hours(cells), "station_id", "left").select(
        "station_id", "station_name", "capacity", "hourly_availability", "last_updated"
    )


def weekly_document(stations: DataFrame, stats: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per station: weekday (Monday 0) -> its 24 cells in hour order."""
    cells = weekly_heatmap(stations, stats, settings)
    nested = cells.groupBy("station_id").agg(
        F.sort_array(F.collect_list(F.struct("day_of_week", "hour", cell_struct().alias("c")))).alias("all")
    )
    days = F.sequence(F.lit(0), F.lit(6))
    weekly = F.map_from_arrays(
        days,
        F.transform(days, lambda d: F.transform(F.filter("all", lambda x: x["day_of_week"] == d), lambda x: x["c"])),
    )
    return stations.select(
        "station_id", "station_name", F.col("rack_total_count").alias("capacity")
    ).join(nested, "station_id", "left").select(
        "station_id", "station_name", "capacity",
        F.array(*[F.lit(n) for n in DAY_NAMES]).alias("day_names"),
        weekly.alias("weekly_data"),
    )


# Reference SQL (DuckDB) of the heatmap queries with their standard parameters.

_CELL_SELECT = f"""
  CASE WHEN c.ratio IS NULL THEN 0.0 ELSE {_f('c.available', 1)} END AS avg_available,
  CASE WHEN c.ratio IS NULL THEN 0.0 ELSE {_f('c.ratio', 3)} END AS avg_ratio,
  {_b('c.ratio', 'unknown')} AS status,
  {_l(_b('c.ratio', 'unknown'))} AS status_label,
  {_e(_b('c.ratio', 'unknown'))} AS status_emoji,
  COALESCE(c.sample_count, 0)::BIGINT AS sample_count"""

ALL_WEEKDAY_CELLS_SQL = """
  SELECT station_id, hour_of_day,
    ((2 * SUM((avg_availability * 100)::BIGINT) * 10000 + COUNT(*)) // (2 * COUNT(*)))::DOUBLE / 1e6 / 100
      AS ratio,
    ((2 * SUM((avg_parking_count * 100)::BIGINT) * 10000 + COUNT(*)) // (2 * COUNT(*)))::DOUBLE / 1e6
      AS available,
    SUM(sample_count)::BIGINT AS sample_count, MAX(last_updated) AS last_updated
  FROM availability_stats GROUP BY station_id, hour_of_day"""

HOURLY_HEATMAP_DAY_SQL = f"""
WITH c AS (
  SELECT station_id, hour_of_day AS hour, avg_availability::DOUBLE / 100 AS ratio,
         avg_parking_count::DOUBLE AS available, sample_count, last_updated
  FROM availability_stats WHERE day_of_week = 2)
SELECT s.station_id, h.hour::INT AS hour, {_CELL_SELECT}, c.last_updated
FROM bike_stations s CROSS JOIN range(24) h(hour)
LEFT JOIN c ON c.station_id = s.station_id AND c.hour = h.hour
"""

HOURLY_HEATMAP_SQL = f"""
WITH c AS ({ALL_WEEKDAY_CELLS_SQL})
SELECT s.station_id, h.hour::INT AS hour, {_CELL_SELECT}, c.last_updated
FROM bike_stations s CROSS JOIN range(24) h(hour)
LEFT JOIN c ON c.station_id = s.station_id AND c.hour_of_day = h.hour
"""

WEEKLY_HEATMAP_SQL = f"""
WITH c AS (
  SELECT station_id, day_of_week, hour_of_day AS hour, avg_availability::DOUBLE / 100 AS ratio,
         avg_parking_count::DOUBLE AS available, sample_count, last_updated
  FROM availability_stats)
SELECT s.station_id, d.dow::INT AS day_of_week,
  ['월요일','화요일','수요일','목요일','금요일','토요일','일요일'][d.dow + 1] AS day_name,
  h.hour::INT AS hour, {_CELL_SELECT}, c.last_updated
FROM bike_stations s CROSS JOIN range(7) d(dow) CROSS JOIN range(24) h(hour)
LEFT JOIN c ON c.station_id = s.station_id AND c.day_of_week = d.dow AND c.hour = h.hour
"""

_CITY_CELL = f"""
  CASE WHEN c.ratio IS NULL THEN 0.0 ELSE {_f('c.available', 1)} END AS avg_available,
  CASE WHEN c.ratio IS NULL THEN 0.0 ELSE {_f('c.ratio', 3)} END AS avg_ratio,
  {_b('c.ratio', 'critical')} AS status,
  {_l(_b('c.ratio', 'critical'))} AS status_label,
  {_e(_b('c.ratio', 'critical'))} AS status_emoji,
  COALESCE(c.sample_count, 0)::BIGINT AS sample_count"""

_TOP_STATIONS = """
  SELECT station_id, station_name, latitude::DOUBLE AS lat, longitude::DOUBLE AS lng,
         rack_total_count AS capacity
  FROM bike_stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  ORDER BY station_name COLLATE "binary", station_id LIMIT 100"""

CITY_HEATMAP_DAY_SQL = f"""
WITH t AS ({_TOP_STATIONS}),
c AS (SELECT station_id, avg_availability::DOUBLE / 100 AS ratio, avg_parking_count::DOUBLE AS available,
             sample_count
      FROM availability_stats WHERE hour_of_day = 8 AND day_of_week = 2)
SELECT t.station_id, t.station_name, t.lat, t.lng, t.capacity, {_CITY_CELL}
FROM t LEFT JOIN c ON c.station_id = t.station_id
"""

CITY_HEATMAP_SQL = f"""
WITH t AS ({_TOP_STATIONS}),
c AS (SELECT * FROM ({ALL_WEEKDAY_CELLS_SQL}) WHERE hour_of_day = 8)
SELECT t.station_id, t.station_name, t.lat, t.lng, t.capacity, {_CITY_CELL}
FROM t LEFT JOIN c ON c.station_id = t.station_id
"""
