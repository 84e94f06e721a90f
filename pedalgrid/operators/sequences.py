"""What happens between a station's successive reports: spells without bikes, bikes taken and returned.

A station's reports are put in order day by day, so that no task holds all reports of a
busy station.  What goes on to a second ordering, which joins the days at their seams, is at
most two rows a station and day for spells, and one row an hour for flows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pedalgrid.functions import safe_ratio, weekday
from pedalgrid.settings import DEFAULT_SETTINGS, Settings


def _day() -> WindowSpec:
    return Window.partitionBy("station_id", "day").orderBy("recorded_at", "id")


def successive_reports(history: DataFrame) -> DataFrame:
    """One report per station and time, the one stored last, with its ``day`` and the time
    ``next_at`` of the next report on that day (null for the day's last)."""
    reports = history.select(
        "id", "station_id", "recorded_at", "parking_bike_count", "rack_total_count", F.to_date("recorded_at").alias("day"))
    following = reports.withColumn("next_at", F.lead("recorded_at").over(_day()))
    return following.where(F.col("next_at").isNull() | (F.col("next_at") != F.col("recorded_at")))


def state_runs(history: DataFrame, state: Column) -> DataFrame:
    """Longest unbroken runs of successive reports with an equal ``state`` (a boolean, never null).

    One row per run: station_id, state, started_at, last_at, ended_at (time of the station's
    next report, null when there is none) and reports.
    """
    marked = successive_reports(history).withColumn("state", state)
    turns = marked.withColumn("turn", F.when(F.lag("state").over(_day()) == F.col("state"), 0).otherwise(1))
    in_day = turns.withColumn("run", F.sum("turn").over(_day())).groupBy("station_id", "day", "run").agg(
        F.any_value("state").alias("state"), F.min("recorded_at").alias("started_at"), F.max("recorded_at").alias("last_at"),
        F.max("next_at").alias("ended_at"), F.bool_or(F.col("next_at").isNull()).alias("day_end"), F.count("*").alias("reports"))

    # Runs inside a day are complete.  Each is left alone, under a piece of its own.
    inside = (F.col("run") > 1) & ~F.col("day_end")
    pieces = in_day.withColumn("piece", F.when(inside, F.col("started_at")))
    seams = Window.partitionBy("station_id", "piece").orderBy("started_at")
    goes_on = F.lag("day_end").over(seams) & (F.lag("state").over(seams) == F.col("state"))
    joined = pieces.select(
        "*", F.when(goes_on, 0).otherwise(1).alias("begins"),
        F.when(F.col("day_end"), F.lead("started_at").over(seams)).otherwise(F.col("ended_at")).alias("next_at"))
    return joined.withColumn("spell", F.sum("begins").over(seams)).groupBy("station_id", "piece", "spell").agg(
        F.any_value("state").alias("state"), F.min("started_at").alias("started_at"), F.max("last_at").alias("last_at"),
        F.max_by("next_at", "started_at").alias("ended_at"), F.sum("reports").alias("reports"),
    ).drop("piece", "spell")


def shortage_spells(history: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every spell in which a station had almost no bikes: its first and last report, the
    report that ended it and how many reports it spans."""
    short = safe_ratio(F.col("parking_bike_count"), F.col("rack_total_count")) < settings.low_threshold
    return state_runs(history, short).where("state").select(
        "station_id", "started_at", F.col("last_at").alias("last_short_at"), "ended_at", "reports")


def station_flows(history: DataFrame) -> DataFrame:
    """Bikes taken from and returned to each station per weekday and hour, as the sums of the
    falls and rises between successive reports; a change counts where its later report lies."""
    count = F.col("parking_bike_count").cast("long")
    change = count - F.lag(count).over(_day())
    reports = successive_reports(history).select(
        "station_id", "day", "recorded_at", F.hour("recorded_at").alias("hour_of_day"), change.alias("change"),
        F.when(F.col("next_at").isNull(), count).alias("closing"), F.when(F.lag("id").over(_day()).isNull(), count).alias("opening"))
    hours = reports.groupBy("station_id", "day", "hour_of_day").agg(
        F.count("change").alias("changes"), F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("taken"),
        F.sum(F.greatest("change", F.lit(0))).alias("returned"), F.max("opening").alias("opening"), F.max("closing").alias("closing"))

    # A day's first report changes the count that the station's day before it closed with.  However busy a
    # station is, it has at most 24 rows a day here, so they stay together up to the sums by weekday and hour.
    seams = Window.partitionBy("station_id").orderBy("day", "hour_of_day")
    before = F.last("closing", ignorenulls=True).over(seams.rowsBetween(Window.unboundedPreceding, -1))
    carried = hours.withColumn("carried", F.col("opening") - before)
    cells = carried.groupBy("station_id", weekday(F.col("day")).alias("day_of_week"), "hour_of_day").agg(
        F.sum(F.col("changes") + F.col("carried").isNotNull().cast("long")).alias("changes"),
        F.sum(F.coalesce("taken", F.lit(0)) + F.greatest(-F.coalesce("carried", F.lit(0)), F.lit(0))).alias("taken"),
        F.sum(F.coalesce("returned", F.lit(0)) + F.greatest(F.coalesce("carried", F.lit(0)), F.lit(0))).alias("returned"))
    return cells.where("changes > 0")


SHORTAGE_SPELLS_SQL = """
WITH once AS (
  SELECT *, COALESCE(CASE WHEN rack_total_count > 0 THEN parking_bike_count / rack_total_count::DOUBLE END, 0) < 0.1 AS short
  FROM status_history
  QUALIFY ROW_NUMBER() OVER (PARTITION BY station_id, recorded_at ORDER BY id DESC) = 1
), numbered AS (
  SELECT *, LEAD(recorded_at) OVER w AS next_at, ROW_NUMBER() OVER w
    - ROW_NUMBER() OVER (PARTITION BY station_id, short ORDER BY recorded_at) AS run
  FROM once WINDOW w AS (PARTITION BY station_id ORDER BY recorded_at)
)
SELECT station_id, MIN(recorded_at) AS started_at, MAX(recorded_at) AS last_short_at, ARG_MAX_NULL(next_at, recorded_at) AS ended_at,
  COUNT(*) AS reports
FROM numbered WHERE short GROUP BY station_id, run
"""

STATION_FLOWS_SQL = """
WITH once AS (
  SELECT * FROM status_history
  QUALIFY ROW_NUMBER() OVER (PARTITION BY station_id, recorded_at ORDER BY id DESC) = 1
), changed AS (
  SELECT *, parking_bike_count - LAG(parking_bike_count) OVER (PARTITION BY station_id ORDER BY recorded_at) AS change FROM once
)
SELECT station_id, ISODOW(recorded_at) - 1 AS day_of_week, HOUR(recorded_at) AS hour_of_day, COUNT(*) AS changes,
  SUM(GREATEST(-change, 0))::BIGINT AS taken, SUM(GREATEST(change, 0))::BIGINT AS returned
FROM changed WHERE change IS NOT NULL GROUP BY ALL
"""
