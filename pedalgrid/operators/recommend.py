"""Advice on when to rent, from usual (heatmap) and current (realtime) bands.

All list logic runs on each station's nested 24-cell array with Spark's higher-order
functions (``filter``, ``transform``, ``slice``), so advice for every station is one
projection over the heatmap documents: no per-station loop and no extra shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.functions import (
    advice_percent, band_emoji, band_label, classify, ntz, printf_round, safe_ratio,
)
from pedalgrid.operators.heatmap import heatmap_document
from pedalgrid.settings import DEFAULT_SETTINGS, Settings
from pedalgrid.operators.heatmap import HOURLY_HEATMAP_SQL
from pedalgrid.operators.stations import REALTIME_AVAILABILITY_SQL
from pedalgrid.sql.fragments import label as _sql_label


def _hours_where(cells: Column, statuses: tuple[str, ...]) -> Column:
    keep = F.filter(cells, lambda c: (c["sample_count"] > 0) & c["status"].isin(*statuses))
    return F.transform(keep, lambda c: c["hour"])


def _daytime(hours: Column, settings: Settings) -> Column:
    return F.filter(hours, lambda h: (h >= settings.day_start_hour) & (h <= settings.day_end_hour))


def hour_lists(cells: Column, settings: Settings = DEFAULT_SETTINGS) -> dict[str, Column]:
    """recommended, avoid and suggested hours and night_only of a 24-cell array (hour order)."""
    recommended = _hours_where(cells, ("high",))
    daytime = _daytime(recommended, settings)
    return {
        "recommended_hours": recommended,
        "avoid_hours": _hours_where(cells, ("low", "critical")),
        "suggested_hours": F.slice(daytime, 1, settings.suggested_hours),
        "night_only": (F.size(recommended) > 0) & (F.size(daytime) == 0),
    }


def usual_status(cells: Column, hour: Column) -> Column:
    """Status of the cell at ``hour`` when it has samples, else null."""
    cell = F.try_element_at(cells, hour + 1)
    return F.when(cell["sample_count"] > 0, cell["status"])


def best_avoid_hours(stations: DataFrame, stats: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per station: hours to rent, hours to avoid, up to three daytime suggestions."""
    docs = heatmap_document(stations, stats, settings=settings)
    lists = hour_lists(F.col("hourly_availability"), settings)
    return docs.select("station_id", *[v.alias(k) for k, v in lists.items()])


def live_advice(current: Column, usual: Column, lists: dict[str, Column]) -> tuple[Column, Column]:
    """(advice code, hours) comparing the current band with the usual band."""
    good_now = current.isin("high", "medium")
    usual_good = usual.isin("high", "medium")
    usual_bad = usual.isin("low", "critical")
    suggested = lists["suggested_hours"]
    advice = (
        F.when(good_now & F.coalesce(usual_bad, F.lit(False)), F.lit("hurry"))
        .when(good_now, F.lit("rent_now"))
        .when(lists["night_only"], F.lit("no_daytime_supply"))
        .when(F.coalesce(usual_good, F.lit(False)), F.lit("check_again_soon"))
        .when(F.coalesce(usual_bad, F.lit(False)) & (F.size(suggested) > 0), F.lit("short_try_hours"))
        .when(F.coalesce(usual_bad, F.lit(False)), F.lit("short_try_elsewhere"))
        .when(current == "low", F.lit("low_now"))
        .otherwise(F.lit("empty_now"))
    )
    hours = F.when(advice.isin("short_try_hours", "low_now", "empty_now"), suggested).otherwise(
        F.array().cast("array<int>"))
    return advice, hours


def station_state(stations: DataFrame, history: DataFrame, stats: DataFrame, as_of: datetime,
                  settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per station with everything the live views need, from one scan of each
    table: station columns, the newest report, the realtime band and the 24-cell
    all-weekday heatmap (``cells``, ``heat_updated``).  Views built on it are plain
    projections, so history and statistics are read once however many parts they show.
    """
    from pedalgrid.operators.stations import newest_report

    docs = heatmap_document(stations, stats, settings=settings).select(
        "station_id", F.col("hourly_availability").alias("cells"), F.col("last_updated").alias("heat_updated"))
    unrounded = safe_ratio(F.col("bikes_available"), F.col("capacity"))
    return (
        stations.join(newest_report(history), "station_id", "left")
        .join(docs, "station_id", "left")
        .select(
            "station_id", "station_name",
            F.col("latitude").cast("double").alias("lat"),
            F.col("longitude").cast("double").alias("lng"),
            F.col("rack_total_count").alias("capacity"),
            F.coalesce("parking_bike_count", F.lit(0)).alias("bikes_available"),
            F.col("recorded_at").alias("last_report"),
            "cells", "heat_updated",
        )
        .withColumn("unrounded", unrounded)
        .withColumn("current_status", classify(F.col("unrounded"), settings))
        .withColumn("rt_ratio", printf_round(F.col("unrounded"), 3))
        .withColumn("usual_status", usual_status(F.col("cells"), F.lit(as_of.hour)))
    )


def recommend_live(stations: DataFrame, history: DataFrame, stats: DataFrame, as_of: datetime,
                   settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Advice for every station at ``as_of``: rent now, hurry, try later, and when."""
    state = station_state(stations, history, stats, as_of, settings)
    lists = hour_lists(F.col("cells"), settings)
    advice, hours = live_advice(F.col("current_status"), F.col("usual_status"), lists)
    return state.select(
        "station_id", "station_name", "current_status",
        band_label(F.col("current_status")).alias("current_status_label"),
        "usual_status",
        advice.alias("advice"),
        advice_percent(F.col("rt_ratio")).alias("percent"),
        hours.alias("hours"),
        lists["recommended_hours"].alias("recommended_hours"),
        lists["avoid_hours"].alias("avoid_hours"),
    )


def typical_advice(usual: Column, lists: dict[str, Column], settings: Settings = DEFAULT_SETTINGS
                   ) -> tuple[Column, Column]:
    """(advice code, suggested hours) from the usual band alone."""
    advice = (
        F.when(usual.isNull(), F.lit("no_data_this_hour"))
        .when(usual.isin("low", "critical") & lists["night_only"], F.lit("no_daytime_supply"))
        .when(usual == "high", F.lit("usually_plenty"))
        .when(usual == "medium", F.lit("usually_fair"))
        .when(usual == "low", F.lit("usually_low"))
        .otherwise(F.lit("usually_empty"))
    )
    recommended = lists["recommended_hours"]
    daytime = _daytime(recommended, settings)
    pick = F.when(F.size(daytime) > 0, F.slice(daytime, 1, settings.suggested_hours)).otherwise(
        F.slice(recommended, 1, settings.suggested_hours))
    hours = F.when(advice.isin("usually_fair", "usually_low", "usually_empty"), pick).otherwise(
        F.array().cast("array<int>"))
    return advice, hours


def recommend_typical(stations: DataFrame, stats: DataFrame, as_of: datetime,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Advice from the usual band at ``as_of``'s hour, without the current count."""
    docs = heatmap_document(stations, stats, settings=settings)
    lists = hour_lists(F.col("hourly_availability"), settings)
    usual = usual_status(F.col("hourly_availability"), F.lit(as_of.hour))
    advice, hours = typical_advice(usual, lists, settings)
    return docs.select("station_id", advice.alias("advice"), hours.alias("suggested_hours"))


def station_full(stations: DataFrame, history: DataFrame, stats: DataFrame, as_of: datetime,
                 settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One nested document per station: details, realtime state, heatmap and advice.

    Every part is a projection of :func:`station_state`, so the document costs one scan
    of each table and no self-joins.
    """
    state = station_state(stations, history, stats, as_of, settings)
    lists = hour_lists(F.col("cells"), settings)
    advice, _hours = live_advice(F.col("current_status"), F.col("usual_status"), lists)
    return state.select(
        "station_id",
        F.struct(
            "station_id", "station_name", "lat", "lng", "capacity",
            F.col("bikes_available").alias("current_bikes"), F.col("last_report").alias("last_updated"),
        ).alias("station_info"),
        F.struct(
            "bikes_available", "capacity", F.col("rt_ratio").alias("ratio"), F.col("current_status").alias("status"),
            band_label(F.col("current_status")).alias("status_label"),
            band_emoji(F.col("current_status")).alias("status_emoji"),
            F.coalesce("last_report", ntz(as_of)).alias("timestamp"),
        ).alias("realtime"),
        F.struct(F.col("cells").alias("hourly_availability"), F.col("heat_updated").alias("last_updated"))
        .alias("heatmap"),
        advice.alias("recommendation"),
    )


# Reference SQL (DuckDB) of the advice queries at the standard report time (hour 23).
_LISTS = f"""
  SELECT station_id,
    COALESCE(list(hour ORDER BY hour) FILTER (WHERE sample_count > 0 AND status = 'high'), [])
      AS recommended_hours,
    COALESCE(list(hour ORDER BY hour) FILTER (WHERE sample_count > 0 AND status IN ('low', 'critical')), [])
      AS avoid_hours,
    MAX(CASE WHEN hour = 23 AND sample_count > 0 THEN status END) AS usual_status
  FROM ({HOURLY_HEATMAP_SQL}) GROUP BY station_id"""

BEST_AVOID_HOURS_SQL = f"""
SELECT station_id, recommended_hours, avoid_hours,
       list_slice(list_filter(recommended_hours, lambda h: h BETWEEN 7 AND 22), 1, 3) AS suggested_hours,
       len(recommended_hours) > 0 AND len(list_filter(recommended_hours, lambda h: h BETWEEN 7 AND 22)) = 0
         AS night_only
FROM ({_LISTS})
"""

RECOMMEND_TYPICAL_SQL = f"""
WITH l AS ({_LISTS}),
a AS (SELECT station_id, recommended_hours,
        list_filter(recommended_hours, lambda h: h BETWEEN 7 AND 22) AS day_hours,
        CASE WHEN usual_status IS NULL THEN 'no_data_this_hour'
             WHEN usual_status IN ('low', 'critical') AND len(recommended_hours) > 0
                  AND len(list_filter(recommended_hours, lambda h: h BETWEEN 7 AND 22)) = 0 THEN 'no_daytime_supply'
             WHEN usual_status = 'high' THEN 'usually_plenty'
             WHEN usual_status = 'medium' THEN 'usually_fair'
             WHEN usual_status = 'low' THEN 'usually_low'
             ELSE 'usually_empty' END AS advice
      FROM l)
SELECT station_id, advice,
  CASE WHEN advice IN ('usually_fair', 'usually_low', 'usually_empty') THEN
    CASE WHEN len(day_hours) > 0 THEN list_slice(day_hours, 1, 3) ELSE list_slice(recommended_hours, 1, 3) END
  ELSE []::INT[] END AS suggested_hours
FROM a
"""

RECOMMEND_LIVE_SQL = f"""
WITH l AS ({_LISTS}),
rt AS (SELECT station_id, station_name, status AS current_status, ratio FROM ({REALTIME_AVAILABILITY_SQL})),
j AS (SELECT rt.*, l.usual_status, l.recommended_hours, l.avoid_hours,
        list_slice(list_filter(l.recommended_hours, lambda h: h BETWEEN 7 AND 22), 1, 3) AS suggested,
        len(l.recommended_hours) > 0 AND len(list_filter(l.recommended_hours, lambda h: h BETWEEN 7 AND 22)) = 0
          AS night_only
      FROM rt JOIN l ON l.station_id = rt.station_id),
a AS (SELECT *, CASE
        WHEN current_status IN ('high', 'medium') AND usual_status IN ('low', 'critical') THEN 'hurry'
        WHEN current_status IN ('high', 'medium') THEN 'rent_now'
        WHEN night_only THEN 'no_daytime_supply'
        WHEN usual_status IN ('high', 'medium') THEN 'check_again_soon'
        WHEN usual_status IN ('low', 'critical') AND len(suggested) > 0 THEN 'short_try_hours'
        WHEN usual_status IN ('low', 'critical') THEN 'short_try_elsewhere'
        WHEN current_status = 'low' THEN 'low_now'
        ELSE 'empty_now' END AS advice FROM j)
SELECT station_id, station_name, current_status, {_sql_label('current_status')} AS current_status_label,
       usual_status, advice, trunc(ratio * 100)::INT AS percent,
       CASE WHEN advice IN ('short_try_hours', 'low_now', 'empty_now') THEN suggested ELSE []::INT[] END AS hours,
       recommended_hours, avoid_hours
FROM a
"""
