"""Integrity audit of the three stored tables.

Parquet enforces no keys, references, lengths or ranges, so they are counted instead:
one row per (table_name, rule), zero counts included.  Each table is scanned once
with all of its rules as conditional counts; the reference checks are anti-joins on
the station key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RULES = [
    ("bike_stations", "key_duplicate"), ("bike_stations", "name_null"), ("bike_stations", "name_too_long"),
    ("bike_stations", "position_null"), ("bike_stations", "racks_null"),
    ("status_history", "key_duplicate"), ("status_history", "station_unknown"),
    ("status_history", "recorded_at_null"),
    ("availability_stats", "key_duplicate"), ("availability_stats", "station_unknown"),
    ("availability_stats", "hour_range"), ("availability_stats", "weekday_range"),
    ("availability_stats", "availability_negative"),
]


def _dup(n_rows, n_keys):
    return (n_rows - n_keys).cast("long")


def constraint_audit(stations: DataFrame, history: DataFrame, stats: DataFrame,
                     max_name_length: int = 200) -> DataFrame:
    """Violations of declared keys, references, lengths and ranges, per table and rule."""
    known = stations.select("station_id").where(F.col("station_id").isNotNull()).distinct()
    s = stations.agg(
        _dup(F.count(F.lit(1)), F.count_distinct("station_id")).alias("key_duplicate"),
        F.count_if(F.col("station_name").isNull()).alias("name_null"),
        F.count_if(F.char_length("station_name") > max_name_length).alias("name_too_long"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("position_null"),
        F.count_if(F.col("rack_total_count").isNull()).alias("racks_null"),
    )
    h = history.agg(
        _dup(F.count(F.lit(1)), F.count_distinct("id")).alias("key_duplicate"),
        F.count_if(F.col("recorded_at").isNull()).alias("recorded_at_null"),
    )
    # Counted per station first, so the reference check joins one row per station.
    per_station = history.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"))
    h_unknown = per_station.join(known, "station_id", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("station_unknown"))
    t = stats.agg(
        _dup(F.count(F.lit(1)), F.count_distinct("station_id", "hour_of_day", "day_of_week")).alias("key_duplicate"),
        F.count_if(~F.col("hour_of_day").between(0, 23)).alias("hour_range"),
        F.count_if(~F.col("day_of_week").between(0, 6)).alias("weekday_range"),
        F.count_if(F.col("avg_availability") < 0).alias("availability_negative"),
    )
    t_per_station = stats.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"))
    t_unknown = t_per_station.join(known, "station_id", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("station_unknown"))

    def melt(df: DataFrame, table: str) -> DataFrame:
        cols = df.columns
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("rule"), F.col(c).cast("long").alias("violations"))
            for c in cols
        ])).alias("r")).select("r.*")

    parts = [melt(s, "bike_stations"), melt(h, "status_history"), melt(h_unknown, "status_history"),
             melt(t, "availability_stats"), melt(t_unknown, "availability_stats")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", F.coalesce("violations", F.lit(0)).alias("violations"))


# Reference SQL (DuckDB) of the audit.
CONSTRAINT_AUDIT_SQL = """
SELECT 'bike_stations' AS table_name, 'key_duplicate' AS rule,
       (COUNT(*) - COUNT(DISTINCT station_id))::BIGINT AS violations FROM bike_stations
UNION ALL SELECT 'bike_stations', 'name_null', COUNT(*) FILTER (WHERE station_name IS NULL) FROM bike_stations
UNION ALL SELECT 'bike_stations', 'name_too_long', COUNT(*) FILTER (WHERE length(station_name) > 200)
  FROM bike_stations
UNION ALL SELECT 'bike_stations', 'position_null', COUNT(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL)
  FROM bike_stations
UNION ALL SELECT 'bike_stations', 'racks_null', COUNT(*) FILTER (WHERE rack_total_count IS NULL) FROM bike_stations
UNION ALL SELECT 'status_history', 'key_duplicate', COUNT(*) - COUNT(DISTINCT id) FROM status_history
UNION ALL SELECT 'status_history', 'station_unknown', COUNT(*) FROM status_history h
  WHERE NOT EXISTS (SELECT 1 FROM bike_stations s WHERE s.station_id = h.station_id)
UNION ALL SELECT 'status_history', 'recorded_at_null', COUNT(*) FILTER (WHERE recorded_at IS NULL)
  FROM status_history
UNION ALL SELECT 'availability_stats', 'key_duplicate',
  COUNT(*) - COUNT(DISTINCT (station_id, hour_of_day, day_of_week)) FROM availability_stats
UNION ALL SELECT 'availability_stats', 'station_unknown', COUNT(*) FROM availability_stats a
  WHERE NOT EXISTS (SELECT 1 FROM bike_stations s WHERE s.station_id = a.station_id)
UNION ALL SELECT 'availability_stats', 'hour_range', COUNT(*) FILTER (WHERE hour_of_day NOT BETWEEN 0 AND 23)
  FROM availability_stats
UNION ALL SELECT 'availability_stats', 'weekday_range', COUNT(*) FILTER (WHERE day_of_week NOT BETWEEN 0 AND 6)
  FROM availability_stats
UNION ALL SELECT 'availability_stats', 'availability_negative', COUNT(*) FILTER (WHERE avg_availability < 0)
  FROM availability_stats
"""


def slot_coverage(stations: DataFrame, stats: DataFrame) -> DataFrame:
    """Per known station: how much of its 168-cell weekly grid has statistics.

    Columns: ``station_id``, ``cells`` (distinct hour-weekday cells with a row),
    ``sampled_cells`` (of those, with samples), ``coverage`` (sampled_cells / 168),
    ``total_samples``, ``oldest_update`` and ``newest_update``.  Stations without any
    cell show zeros and null times.  Statistics are aggregated per station before the
    join, so the join sees one row per station.
    """
    key = F.struct("hour_of_day", "day_of_week")
    per_station = stats.groupBy("station_id").agg(
        F.count_distinct(key).alias("cells"),
        F.count_distinct(F.when(F.col("sample_count") > 0, key)).alias("sampled_cells"),
        F.sum("sample_count").alias("total_samples"),
        F.min("last_updated").alias("oldest_update"),
        F.max("last_updated").alias("newest_update"),
    )
    return stations.select("station_id").join(per_station, "station_id", "left").select(
        "station_id",
        F.coalesce("cells", F.lit(0)).cast("long").alias("cells"),
        F.coalesce("sampled_cells", F.lit(0)).cast("long").alias("sampled_cells"),
        (F.coalesce("sampled_cells", F.lit(0)) / F.lit(168.0)).alias("coverage"),
        F.coalesce("total_samples", F.lit(0)).cast("long").alias("total_samples"),
        "oldest_update", "newest_update",
    )


# Reference SQL (DuckDB) of the coverage report.
SLOT_COVERAGE_SQL = """
WITH c AS (SELECT station_id, COUNT(DISTINCT (hour_of_day, day_of_week)) AS cells,
                  COUNT(DISTINCT (hour_of_day, day_of_week)) FILTER (WHERE sample_count > 0) AS sampled_cells,
                  SUM(sample_count) AS total_samples, MIN(last_updated) AS oldest_update,
                  MAX(last_updated) AS newest_update
           FROM availability_stats GROUP BY station_id)
SELECT s.station_id, COALESCE(c.cells, 0)::BIGINT AS cells, COALESCE(c.sampled_cells, 0)::BIGINT AS sampled_cells,
       COALESCE(c.sampled_cells, 0) / 168.0 AS coverage, COALESCE(c.total_samples, 0)::BIGINT AS total_samples,
       c.oldest_update, c.newest_update
FROM bike_stations s LEFT JOIN c ON c.station_id = s.station_id
"""


def station_presence(stations: DataFrame, clean: DataFrame) -> DataFrame:
    """Every station id of the dimension or of the accepted feed records, with where it
    appears: ``in_dimension``, ``polls_seen`` (distinct polls with an accepted record of
    it), ``polls_total`` (polls with any accepted record), ``first_seen`` and
    ``last_seen`` (poll times), and ``missing_polls`` (polls between its first and last
    appearance without it).  Retired stations show ``polls_seen`` 0; new ones are not in
    the dimension.  ``clean`` is feed_clean output carrying ``polled_at``.
    """
    polls = clean.select("poll_id", "polled_at").distinct()
    seen = clean.groupBy("station_id").agg(
        F.count_distinct("poll_id").alias("polls_seen"),
        F.min("polled_at").alias("first_seen"),
        F.max("polled_at").alias("last_seen"),
    )
    # Polls inside each station's span, from running poll counts per poll time: the
    # count up to its last time minus the count before its first time (two equi-joins on
    # a table with one row per poll time).
    per_time = polls.groupBy("polled_at").agg(F.count(F.lit(1)).alias("n"))
    running = Window.orderBy("polled_at").rowsBetween(Window.unboundedPreceding, 0)
    counts = per_time.withColumn("upto", F.sum("n").over(running)).withColumn("before", F.col("upto") - F.col("n"))
    span = (
        seen.join(counts.select(F.col("polled_at").alias("first_seen"), "before"), "first_seen")
        .join(counts.select(F.col("polled_at").alias("last_seen"), "upto"), "last_seen")
        .select("station_id", (F.col("upto") - F.col("before")).alias("polls_in_span"))
    )
    total = polls.agg(F.count(F.lit(1)).alias("polls_total"))
    ids = stations.select("station_id", F.lit(True).alias("in_dimension")).join(
        seen, "station_id", "full_outer")
    return ids.join(span, "station_id", "left").crossJoin(F.broadcast(total)).select(
        "station_id",
        F.coalesce("in_dimension", F.lit(False)).alias("in_dimension"),
        F.coalesce("polls_seen", F.lit(0)).cast("long").alias("polls_seen"),
        F.col("polls_total").cast("long"),
        "first_seen", "last_seen",
        (F.coalesce("polls_in_span", F.lit(0)) - F.coalesce("polls_seen", F.lit(0))).cast("long")
        .alias("missing_polls"),
    )
