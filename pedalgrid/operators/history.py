"""Operators over the report history: per-row measures, recent reports, retention,
appends, repeated reports and station id changes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.functions import availability_rate as rate_expr
from pedalgrid.functions import display_percent as percent_expr
from pedalgrid.functions import ntz, safe_ratio
from pedalgrid.functions.timeparts import since_filter
from pedalgrid.schemas import HISTORY
from pedalgrid.sql.fragments import rate as _rate, ratio as _ratio

HISTORY_COLUMNS = HISTORY.fieldNames()


def availability_rate(history: DataFrame) -> DataFrame:
    """Stored rate (percent, 2 places) and unscaled ratio of every report."""
    return history.select(
        "id", "station_id",
        rate_expr(F.col("parking_bike_count"), F.col("rack_total_count")).alias("availability_rate"),
        safe_ratio(F.col("parking_bike_count"), F.col("rack_total_count")).alias("ratio"),
    )


def display_percent(history: DataFrame) -> DataFrame:
    """Display percent, bar percent capped at 100 and over-capacity flag of every report."""
    pct = percent_expr(safe_ratio(F.col("parking_bike_count"), F.col("rack_total_count")))
    return history.select("id", pct.alias("percent")).select(
        "id", "percent", F.least("percent", F.lit(100)).alias("bar_percent"),
        (F.col("percent") > 100).alias("over_capacity"),
    )


def report_columns(df: DataFrame) -> list:
    return [
        "id", "station_id",
        F.col("parking_bike_count").alias("bikes_available"),
        F.col("rack_total_count").alias("capacity"),
        "recorded_at",
        safe_ratio(F.col("parking_bike_count"), F.col("rack_total_count")).alias("ratio"),
    ]


def station_history(history: DataFrame, as_of: datetime, hours: int = 24, limit: int = 500) -> DataFrame:
    """Each station's reports at or after ``as_of - hours``, newest ``limit`` per station.

    ``row_number() <= limit`` plans as a WindowGroupLimit: every map task keeps at
    most ``limit`` rows per station before the shuffle, so a station that reports far
    more often than the rest still sends only ``limit`` rows per task.
    """
    if not 1 <= hours <= 168:
        raise ValueError("hours must be 1-168")
    since = as_of - timedelta(hours=hours)
    recent = history.where(since_filter(history, since))
    w = Window.partitionBy("station_id").orderBy(F.col("recorded_at").desc(), F.col("id").desc())
    return (
        recent.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= limit)
        .select(*report_columns(recent))
    )


def history_retention(history: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Reports at or after ``as_of - days``; a report exactly that old stays."""
    cutoff = as_of - timedelta(days=days)
    return history.where(F.col("recorded_at") >= ntz(cutoff)).select(*HISTORY_COLUMNS)


def history_repeat_audit(history: DataFrame) -> DataFrame:
    """(station, time) pairs stored more than once, as left by polls saved twice."""
    return (
        history.groupBy("station_id", "recorded_at")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count_distinct(F.struct("parking_bike_count", "rack_total_count")).alias("variants"),
        )
        .where(F.col("copies") >= 2)
    )


def numbered_facts(facts: DataFrame, first_id, order_keys: list[str], group_key: str) -> DataFrame:
    """Give new facts consecutive ids from ``first_id``, increasing in ``order_keys``.

    The ordinal within a group (a poll: at most one row per station and record) comes
    from a window partitioned by that group; each group's offset is a running sum over
    the small per-group count table.  No window ever spans all rows.
    """
    group_order = order_keys[: order_keys.index(group_key) + 1]
    within = [k for k in order_keys if k not in group_order]
    counts = facts.groupBy(*group_order).agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.withColumn(
        "offset",
        F.coalesce(F.sum("n").over(Window.orderBy(*group_order).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select(group_key, "offset")
    w = Window.partitionBy(group_key).orderBy(*within)
    return (
        facts.join(F.broadcast(offsets), group_key)
        .withColumn("id", F.lit(first_id).cast("long") + F.col("offset") + F.row_number().over(w) - 1)
        .drop("offset")
    )


def history_append(history: DataFrame, facts: DataFrame, created_at: datetime) -> DataFrame:
    """The history plus one new row per fact, with fresh ids above every existing id.

    ``facts`` carries poll_id, polled_at (as recorded_at), page_no, record_no,
    station_id and the two counts.  Rows repeating an existing (station, time) are
    still appended.
    """
    max_id = history.agg(F.max("id")).first()[0] or 0
    new = numbered_facts(facts, max_id + 1, ["recorded_at", "poll_id", "page_no", "record_no"], "poll_id")
    new_rows = new.select(
        "id", "station_id", "parking_bike_count", "rack_total_count", "recorded_at",
        ntz(created_at).alias("created_at"),
    )
    return new_rows


def resolve_changes(changes: DataFrame) -> DataFrame:
    """Final fate of every id touched by the change log, applying changes in order.

    Changes apply in (changed_at, change_id) order, each to the result of the earlier
    ones, so an id moves along a chain until a deletion or the end of the log.  Every
    change points at the next one that concerns its new id; following the pointers'
    pointers doubles the distance each round, so a chain of any length takes as many
    rounds as its length has binary digits.  Returns
    ``(station_id, new_station_id, deleted)`` for every id named as an old id.
    """
    from pedalgrid.sources.workdir import checkpoint_root

    checkpoint_root(changes.sparkSession)
    log = changes.select(F.struct("changed_at", "change_id").alias("pos"), "station_id", F.col("new_station_id").alias("to"))
    later = log.select(F.col("station_id").alias("to"), F.col("pos").alias("next"))
    ends = (
        log.join(later, "to", "left")
        .groupBy("pos").agg(F.min(F.when(F.col("next") > F.col("pos"), F.col("next"))).alias("next"))
        .select("pos", F.coalesce("next", "pos").alias("end"))
    ).checkpoint(eager=True)
    while True:
        further = ends.select(F.col("pos").alias("end"), F.col("end").alias("beyond"))
        jumped = ends.join(further, "end").select("pos", F.col("beyond").alias("end"), (F.col("beyond") != F.col("end")).alias("moved"))
        jumped = jumped.checkpoint(eager=True)
        ends = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            break
    first = log.groupBy("station_id").agg(F.min("pos").alias("pos"))
    last = log.select(F.col("pos").alias("end"), F.col("to").alias("new_station_id"))
    return first.join(ends, "pos").join(last, "end").select(
        "station_id", "new_station_id", F.col("new_station_id").isNull().alias("deleted"))


def apply_changes(table: DataFrame, fates: DataFrame) -> DataFrame:
    """Drop rows of deleted ids and rename moved ids; other columns are unchanged."""
    cols = table.columns
    joined = table.join(fates.withColumnRenamed("new_station_id", "_to"), "station_id", "left")
    return joined.where(~F.coalesce(F.col("deleted"), F.lit(False))).select(
        *[F.coalesce(F.col("_to"), F.col("station_id")).alias("station_id") if c == "station_id" else F.col(c)
          for c in cols]
    )


# Reference SQL (DuckDB) of the history queries with their standard parameters.
AVAILABILITY_RATE_SQL = f"""
SELECT id, station_id, {_rate('parking_bike_count', 'rack_total_count')} AS availability_rate,
       {_ratio('parking_bike_count', 'rack_total_count')} AS ratio
FROM status_history
"""

DISPLAY_PERCENT_SQL = f"""
SELECT id, p AS percent, LEAST(p, 100) AS bar_percent, p > 100 AS over_capacity
FROM (SELECT id, floor({_ratio('parking_bike_count', 'rack_total_count')} * 100 + 0.5)::INT AS p
      FROM status_history)
"""

STATION_HISTORY_SQL = f"""
SELECT id, station_id, parking_bike_count AS bikes_available, rack_total_count AS capacity, recorded_at,
       {_ratio('parking_bike_count', 'rack_total_count')} AS ratio
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY recorded_at DESC, id DESC) AS rn
      FROM status_history WHERE recorded_at >= TIMESTAMP '2026-03-11 00:00:00')
WHERE rn <= 500
"""

HISTORY_RETENTION_SQL = """
SELECT * FROM status_history WHERE recorded_at >= TIMESTAMP '2026-03-05 00:00:00'
"""

HISTORY_REPEAT_AUDIT_SQL = """
SELECT station_id, recorded_at, COUNT(*) AS copies, MIN(id) AS first_id, MAX(id) AS last_id,
       COUNT(DISTINCT (parking_bike_count, rack_total_count)) AS variants
FROM status_history GROUP BY station_id, recorded_at HAVING COUNT(*) >= 2
"""
