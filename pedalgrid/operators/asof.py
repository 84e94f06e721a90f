"""As-of lookups: each probe's newest report at or before its own time.

Spark has no as-of join.  A window over probes and reports per station would put all
reports of a hot station into one task, and a range join would pair each probe with
all of its station's reports.  Instead time is cut into hour buckets:

* the newest report at or before ``t`` is either in ``t``'s own hour (at or before
  ``t``), found by an equi-join on (station, hour) plus a time filter, or
* the newest report of an earlier hour.  Reports are first reduced to the newest of each
  station and hour; a running last value over these hours says what came before each,
  and a probe looks up the one row of its own hour.

Both candidates are structs ordered by (recorded_at, id); the greater one wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.functions.timeparts import floor_hour


def _hour(ts):
    return floor_hour(ts)


def latest_at_or_before(probes: DataFrame, history: DataFrame, key: str = "request_id",
                        time_col: str = "requested_at") -> DataFrame:
    """For each probe ``(key, station_id, time_col)``: the newest report at or before
    its time, as ``key, recorded_at, history_id, parking_bike_count`` (nulls if none)."""
    payload = F.struct("recorded_at", "id", "parking_bike_count")
    reports = history.select("station_id", "recorded_at", "id", "parking_bike_count").withColumn(
        "bucket", _hour(F.col("recorded_at")))
    p = probes.select(key, "station_id", F.col(time_col).alias("t")).withColumn("bucket", _hour(F.col("t")))

    same_hour = (
        p.join(reports, ["station_id", "bucket"])
        .where(F.col("recorded_at") <= F.col("t"))
        .groupBy(key).agg(F.max(payload).alias("c"))
    )
    hours = reports.groupBy("station_id", "bucket").agg(F.max(payload).alias("newest"))
    hours = hours.unionByName(p.select("station_id", "bucket").distinct(), allowMissingColumns=True)  # hours without reports too
    before = Window.partitionBy("station_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.groupBy("station_id", "bucket").agg(F.max("newest").alias("newest"))
    carried = carried.withColumn("c", F.last("newest", ignorenulls=True).over(before))
    earlier = p.join(carried.where("c is not null"), ["station_id", "bucket"]).select(key, "c")
    best = same_hour.unionByName(earlier).groupBy(key).agg(F.max("c").alias("c"))
    return probes.select(key).join(best, key, "left").select(
        key,
        F.col("c.recorded_at").alias("recorded_at"),
        F.col("c.id").alias("history_id"),
        F.col("c.parking_bike_count").alias("parking_bike_count"),
    )
