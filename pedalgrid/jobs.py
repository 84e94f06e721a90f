"""Ready-to-run jobs: each takes a session and the folder of exported tables.

Every job reads ``{tables_dir}/{table}.parquet`` with the declared schema and returns
a lazy DataFrame; the caller decides whether to collect, write or stream it.  Report
parameters default to the service's standard views: the report time is the end of the
stored history (2026-03-12 00:00) and the last refreshed slot starts half an hour
earlier.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import band_colour, band_emoji, band_label, classify_percent, ntz
from pedalgrid.operators import cleaning, forecast, geo, heatmap, history, quality, recommend, search, sequences, stations, stats
from pedalgrid.plans import ingest, publish
from pedalgrid.plans import requests as replay
from pedalgrid.sources import feed, messages
from pedalgrid.sources.store import TableStore
from pedalgrid.sources.tables import read_table
from pedalgrid.sources.workdir import new_run_dir
from pedalgrid.streaming.ingest_stream import IngestStream
from pedalgrid.streaming.message_stream import MessageHistoryStream, RealtimeStatusStream
from pedalgrid.streaming.processed_topic import ProcessedTopicStream

REPORT_TIME = datetime(2026, 3, 12, 0, 0, 0)
LAST_SLOT = datetime(2026, 3, 11, 23, 30, 0)
HISTORY_START = datetime(2026, 3, 2, 0, 0, 0)
LAST_DAY = date(2026, 3, 11)
WEEK_END = datetime(2026, 3, 9, 0, 0, 0)
CITY_CENTRE = (37.5665, 126.9780)


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


# -- per-row measures ------------------------------------------------------------

def availability_rate(spark: SparkSession, d: str) -> DataFrame:
    """Stored availability rate (percent, 2 places) and unscaled ratio of every report."""
    return history.availability_rate(_t(spark, d, "status_history"))


def display_percent(spark: SparkSession, d: str) -> DataFrame:
    """Display percent, bar percent capped at 100 and over-capacity flag of every report."""
    return history.display_percent(_t(spark, d, "status_history"))


def status_classify(spark: SparkSession, d: str) -> DataFrame:
    """Band of every statistics cell, decided on the exact stored percentage."""
    s = _t(spark, d, "availability_stats")
    status = classify_percent(F.col("avg_availability"))
    return s.select(
        "station_id", "hour_of_day", "day_of_week",
        (F.col("avg_availability").cast("double") / 100.0).alias("ratio"),
        status.alias("status"),
    ).select("*", band_label(F.col("status")).alias("status_label"),
             band_emoji(F.col("status")).alias("status_emoji"),
             band_colour(F.col("status")).alias("colour"))


def table_scan(spark: SparkSession, d: str) -> DataFrame:
    """The stored history table read with its declared types, unchanged."""
    return read_table(spark, d, "status_history")


# -- stations --------------------------------------------------------------------

def station_current(spark: SparkSession, d: str) -> DataFrame:
    """Every station with its newest report; reports tied at the newest time all stay."""
    return stations.station_current(_t(spark, d, "bike_stations"), _t(spark, d, "status_history"))


def station_map(spark: SparkSession, d: str) -> DataFrame:
    """Every located station with capacity and newest bike count, for the map."""
    return stations.station_map(_t(spark, d, "bike_stations"), _t(spark, d, "status_history"))


def map_markers(spark: SparkSession, d: str) -> DataFrame:
    """Map stations coloured by their current band, with display percent."""
    return stations.map_markers(_t(spark, d, "bike_stations"), _t(spark, d, "status_history"))


def latest_status(spark: SparkSession, d: str) -> DataFrame:
    """Exactly one newest report per station (nulls without history), ordered by name."""
    return stations.latest_status(_t(spark, d, "bike_stations"), _t(spark, d, "status_history"))


def station_page(spark: SparkSession, d: str, limit: int = 100, offset: int = 0) -> DataFrame:
    """One page of the station list by name, with the total station count."""
    return stations.station_page(_t(spark, d, "bike_stations"), _t(spark, d, "status_history"), limit, offset)


def realtime_availability(spark: SparkSession, d: str, as_of: datetime = REPORT_TIME) -> DataFrame:
    """Current bikes, ratio to capacity and band of every station at ``as_of``."""
    return stations.realtime_availability(_t(spark, d, "bike_stations"), _t(spark, d, "status_history"), as_of)


def station_history(spark: SparkSession, d: str, as_of: datetime = REPORT_TIME, hours: int = 24,
                    limit: int = 500) -> DataFrame:
    """Each station's reports of the last ``hours``, newest ``limit`` per station."""
    return history.station_history(_t(spark, d, "status_history"), as_of, hours, limit)


def station_search(spark: SparkSession, d: str, text: str = "역1번", limit: int = 50) -> DataFrame:
    """Stations whose name contains ``text`` (spaces and case ignored), by name."""
    return search.station_search(_t(spark, d, "bike_stations"), _t(spark, d, "status_history"), text, limit)


def nearby_stations(spark: SparkSession, d: str, lat: float = CITY_CENTRE[0], lng: float = CITY_CENTRE[1],
                    radius_km: float = 1.0, limit: int = 20) -> DataFrame:
    """Stations within ``radius_km`` of a point, nearest first, with distances."""
    return geo.nearby_stations(_t(spark, d, "bike_stations"), _t(spark, d, "status_history"), lat, lng,
                               radius_km, limit)


# -- heatmaps ----------------------------------------------------------------------

def hourly_heatmap_day(spark: SparkSession, d: str, day_of_week: int = 2) -> DataFrame:
    """24 hourly cells per station for one weekday; gaps are unknown."""
    return heatmap.hourly_heatmap_day(_t(spark, d, "bike_stations"), _t(spark, d, "availability_stats"),
                                      day_of_week)


def hourly_heatmap(spark: SparkSession, d: str) -> DataFrame:
    """24 hourly cells per station averaged over all weekdays; gaps are unknown."""
    return heatmap.hourly_heatmap(_t(spark, d, "bike_stations"), _t(spark, d, "availability_stats"))


def weekly_heatmap(spark: SparkSession, d: str) -> DataFrame:
    """A dense 7 x 24 grid of cells per station, Monday first."""
    return heatmap.weekly_heatmap(_t(spark, d, "bike_stations"), _t(spark, d, "availability_stats"))


def city_heatmap_day(spark: SparkSession, d: str, hour: int = 8, day_of_week: int = 2,
                     limit: int = 100) -> DataFrame:
    """One hour of one weekday for the first ``limit`` located stations by name."""
    return heatmap.city_heatmap_day(_t(spark, d, "bike_stations"), _t(spark, d, "availability_stats"), hour,
                                    day_of_week, limit)


def city_heatmap(spark: SparkSession, d: str, hour: int = 8, limit: int = 100) -> DataFrame:
    """One hour across all weekdays for the first ``limit`` located stations by name."""
    return heatmap.city_heatmap(_t(spark, d, "bike_stations"), _t(spark, d, "availability_stats"), hour, limit)


def heatmap_document(spark: SparkSession, d: str) -> DataFrame:
    """One document per station nesting its 24 all-weekday cells."""
    return heatmap.heatmap_document(_t(spark, d, "bike_stations"), _t(spark, d, "availability_stats"))


def weekly_document(spark: SparkSession, d: str) -> DataFrame:
    """One document per station: weekday to its 24 hourly cells."""
    return heatmap.weekly_document(_t(spark, d, "bike_stations"), _t(spark, d, "availability_stats"))


def network_profile(spark: SparkSession, d: str) -> DataFrame:
    """Per slot: mean availability over stations, station count and samples."""
    return stats.network_profile(_t(spark, d, "availability_stats"))


def network_profile_approx(spark: SparkSession, d: str) -> DataFrame:
    """network_profile with a HyperLogLog station count, for very large networks."""
    return stats.network_profile_approx(_t(spark, d, "availability_stats"))


# -- advice ------------------------------------------------------------------------

def best_avoid_hours(spark: SparkSession, d: str) -> DataFrame:
    """Per station: hours to rent, hours to avoid and up to three daytime suggestions."""
    return recommend.best_avoid_hours(_t(spark, d, "bike_stations"), _t(spark, d, "availability_stats"))


def recommend_live(spark: SparkSession, d: str, as_of: datetime = LAST_SLOT) -> DataFrame:
    """Live advice per station comparing the current band with the usual one."""
    return recommend.recommend_live(_t(spark, d, "bike_stations"), _t(spark, d, "status_history"),
                                    _t(spark, d, "availability_stats"), as_of)


def recommend_typical(spark: SparkSession, d: str, as_of: datetime = LAST_SLOT) -> DataFrame:
    """Advice per station from its usual band at ``as_of``'s hour alone."""
    return recommend.recommend_typical(_t(spark, d, "bike_stations"), _t(spark, d, "availability_stats"), as_of)


def station_full(spark: SparkSession, d: str, as_of: datetime = LAST_SLOT) -> DataFrame:
    """One nested document per station: details, realtime state, heatmap and advice."""
    return recommend.station_full(_t(spark, d, "bike_stations"), _t(spark, d, "status_history"),
                                  _t(spark, d, "availability_stats"), as_of)


# -- statistics --------------------------------------------------------------------

def slot_stats(spark: SparkSession, d: str, as_of: datetime = LAST_SLOT) -> DataFrame:
    """Statistics cells of the slot containing ``as_of`` from the last week of history."""
    return stats.slot_stats(_t(spark, d, "status_history"), as_of)


def stats_rebuild(spark: SparkSession, d: str, as_of: datetime = REPORT_TIME) -> DataFrame:
    """Statistics cells of every known station from all history."""
    return stats.stats_rebuild(_t(spark, d, "status_history"), _t(spark, d, "bike_stations"), as_of)


# -- what follows from successive reports ------------------------------------------

def shortage_spells(spark: SparkSession, d: str) -> DataFrame:
    """Every spell in which a station had almost no bikes, with the report that ended it."""
    return sequences.shortage_spells(_t(spark, d, "status_history"))


def station_flows(spark: SparkSession, d: str) -> DataFrame:
    """Bikes taken from and returned to each station per weekday and hour."""
    return sequences.station_flows(_t(spark, d, "status_history"))


def availability_backtest(spark: SparkSession, d: str, cut: datetime = WEEK_END) -> DataFrame:
    """How well the usual availability before ``cut`` predicted each station's reports since."""
    return forecast.availability_backtest(_t(spark, d, "status_history"), _t(spark, d, "bike_stations"), cut)


def availability_forecast(spark: SparkSession, d: str, day: date = LAST_DAY) -> DataFrame:
    """How full each station will be at each hour of ``day``, learned from the days before.

    Once that day's reports are in, the job also writes how far the forecast and the usual
    values were off (table ``quality`` beside the forecast) and logs both."""
    reports = _t(spark, d, "status_history")
    run = new_run_dir(spark, "forecast")
    expected = forecast.availability_forecast(reports, _t(spark, d, "bike_stations"), day)
    expected.write.parquet(f"{run}/forecast")
    expected = spark.read.schema(expected.schema).parquet(f"{run}/forecast")
    forecast.forecast_errors(expected, reports, day).write.parquet(f"{run}/quality")
    errors = spark.read.parquet(f"{run}/quality").first()
    logging.getLogger(__name__).info("forecast of %s: mean error %s, usual values %s, over %s reports", day, errors["forecast_error"],
                                     errors["usual_error"], errors["reports"])
    return expected


# -- quality -----------------------------------------------------------------------

def station_validate(spark: SparkSession, d: str) -> DataFrame:
    """Strict validity of each stored station, with the first failing rule."""
    return cleaning.station_validate(_t(spark, d, "bike_stations"))


def constraint_audit(spark: SparkSession, d: str) -> DataFrame:
    """Violations of the declared keys, references, lengths and ranges of the tables."""
    return quality.constraint_audit(_t(spark, d, "bike_stations"), _t(spark, d, "status_history"),
                                    _t(spark, d, "availability_stats"))


def history_repeat_audit(spark: SparkSession, d: str) -> DataFrame:
    """Station reports stored more than once for the same time."""
    return history.history_repeat_audit(_t(spark, d, "status_history"))


# -- feed --------------------------------------------------------------------------

def feed_page_audit(spark: SparkSession, d: str) -> DataFrame:
    """Outcome and acceptance of every landed feed page."""
    return feed.feed_page_audit(_t(spark, d, "feed_pages"))


def feed_flatten(spark: SparkSession, d: str) -> DataFrame:
    """One raw record per row element of every landed page, values as sent."""
    return feed.feed_flatten(_t(spark, d, "feed_pages"))


def feed_clean(spark: SparkSession, d: str) -> DataFrame:
    """Typed, cleaned records of accepted pages."""
    return cleaning.feed_clean(feed.accepted_records(_t(spark, d, "feed_pages")))


def bbox_filter(spark: SparkSession, d: str) -> DataFrame:
    """Records of accepted pages whose position lies inside the service-area box."""
    return cleaning.bbox_filter(feed.accepted_records(_t(spark, d, "feed_pages")))


def snapshot_split(spark: SparkSession, d: str) -> DataFrame:
    """History facts of accepted records, stamped with their poll time."""
    clean = cleaning.feed_clean(feed.accepted_records(_t(spark, d, "feed_pages")), keep=["polled_at"])
    facts, _updates = cleaning.snapshot_split(clean)
    return facts


def snapshot_updates(spark: SparkSession, d: str) -> DataFrame:
    """The station-update half of the snapshot split: one row per accepted record."""
    clean = cleaning.feed_clean(feed.accepted_records(_t(spark, d, "feed_pages")), keep=["polled_at"])
    _facts, updates = cleaning.snapshot_split(clean)
    return updates


def message_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Typed rows of landed topic messages, once per message position."""
    return messages.message_ingest(_t(spark, d, "feed_messages"))


# -- request replays ---------------------------------------------------------------

def station_lookup(spark: SparkSession, d: str) -> DataFrame:
    """Each logged single-station request with the station and its newest report."""
    return replay.station_lookup_batch(_t(spark, d, "route_requests"), _t(spark, d, "bike_stations"),
                                       _t(spark, d, "status_history"))


def realtime_requests_asof(spark: SparkSession, d: str) -> DataFrame:
    """Each logged current-status request answered at its own time."""
    return replay.realtime_requests_asof(_t(spark, d, "route_requests"), _t(spark, d, "bike_stations"),
                                         _t(spark, d, "status_history"))


def history_requests_batch(spark: SparkSession, d: str) -> DataFrame:
    """The reports each logged history request would have listed."""
    return replay.history_requests_batch(_t(spark, d, "route_requests"), _t(spark, d, "status_history"))


def search_requests_batch(spark: SparkSession, d: str) -> DataFrame:
    """Ranked name matches of every logged search."""
    return replay.search_requests_batch(_t(spark, d, "route_requests"), _t(spark, d, "bike_stations"),
                                        _t(spark, d, "status_history"))


def nearby_join(spark: SparkSession, d: str) -> DataFrame:
    """Nearest stations within the radius of every logged radius search."""
    return replay.nearby_requests_batch(_t(spark, d, "route_requests"), _t(spark, d, "bike_stations"),
                                        _t(spark, d, "status_history"))


def heatmap_requests_batch(spark: SparkSession, d: str) -> DataFrame:
    """Ranked station cells of every logged city-wide heatmap request."""
    return replay.heatmap_requests_batch(_t(spark, d, "route_requests"), _t(spark, d, "bike_stations"),
                                         _t(spark, d, "availability_stats"))


def recommend_requests_batch(spark: SparkSession, d: str) -> DataFrame:
    """The advice each logged request would have received at its time."""
    return replay.recommend_requests_batch(_t(spark, d, "route_requests"), _t(spark, d, "bike_stations"),
                                           _t(spark, d, "status_history"), _t(spark, d, "availability_stats"))


def full_requests_batch(spark: SparkSession, d: str) -> DataFrame:
    """One full station document per logged request, as of its time."""
    return replay.full_requests_batch(_t(spark, d, "route_requests"), _t(spark, d, "bike_stations"),
                                      _t(spark, d, "status_history"), _t(spark, d, "availability_stats"))


def weekly_requests_batch(spark: SparkSession, d: str) -> DataFrame:
    """The weekly document of the station of every logged weekly request."""
    return replay.weekly_requests_batch(_t(spark, d, "route_requests"), _t(spark, d, "bike_stations"),
                                        _t(spark, d, "availability_stats"))


# -- jobs that write tables ------------------------------------------------------
# Each run has a store of its own below the session's checkpoint folder.  It reads the
# exported tables where they are and holds only what the job writes.

def _store(spark: SparkSession, d: str, label: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, label), base=d)


def _clean_with_time(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.feed_clean(feed.accepted_records(_t(spark, d, "feed_pages")), keep=["polled_at"])


def _batch(as_of: datetime) -> Column:
    return F.lit(as_of.strftime("%Y%m%dT%H%M%S")).alias("batch")


def station_upsert(spark: SparkSession, d: str, as_of: datetime = REPORT_TIME) -> DataFrame:
    """Merge the stations of every landed poll into the station table."""
    store = _store(spark, d, "station-upsert")
    updates = _clean_with_time(spark, d).select(
        F.struct("polled_at", "poll_id", "page_no", "record_no").alias("seq"), "station_id", "station_name",
        "latitude", "longitude", "rack_total_count", ntz(as_of).alias("t"))
    store.put("bike_stations", ingest.station_updates(updates).select("*", _batch(as_of)))
    return store.read("bike_stations")


def history_append(spark: SparkSession, d: str, as_of: datetime = REPORT_TIME) -> DataFrame:
    """Append one history row per accepted record of every poll to the stored history."""
    store = _store(spark, d, "history-append")
    facts = _clean_with_time(spark, d).select(
        "poll_id", "page_no", "record_no", "station_id", "parking_bike_count", "rack_total_count",
        F.col("polled_at").alias("recorded_at"))
    store.put("status_history", history.history_append(store.read("status_history"), facts, as_of).select("*", _batch(as_of)))
    return store.read("status_history")


def stats_upsert(spark: SparkSession, d: str, as_of: datetime = LAST_SLOT) -> DataFrame:
    """Refresh the slot of ``as_of`` in the stored statistics, writing only that slot."""
    store = _store(spark, d, "stats-upsert")
    store.put("availability_stats", stats.slot_stats(_t(spark, d, "status_history"), as_of).select("*", _batch(as_of)))
    return store.read("availability_stats")


def stats_backfill(spark: SparkSession, d: str, as_of: datetime = REPORT_TIME) -> DataFrame:
    """Rebuild cells from all history and merge them into the stored statistics."""
    store = _store(spark, d, "stats-backfill")
    fresh = stats.stats_rebuild(_t(spark, d, "status_history"), _t(spark, d, "bike_stations"), as_of)
    store.put("availability_stats", fresh.select("*", _batch(as_of)))
    return store.read("availability_stats")


def stats_replay(spark: SparkSession, d: str, start: datetime = HISTORY_START,
                 end: datetime = REPORT_TIME) -> DataFrame:
    """Back-fill every half-hourly slot refresh from start to end; written once at the end."""
    store = _store(spark, d, "stats-replay")
    store.put("availability_stats", stats.stats_replay(_t(spark, d, "status_history"), start, end).select("*", _batch(end)))
    return store.read("availability_stats")


def history_retention(spark: SparkSession, d: str, as_of: datetime = REPORT_TIME, days: int = 7) -> DataFrame:
    """Expire stored history older than ``days`` before ``as_of`` and record the counts."""
    store = _store(spark, d, "history-retention")
    limit = as_of - timedelta(days=days)
    expired = F.count_if(F.col("recorded_at") < ntz(limit))
    store.put("retention_runs", store.read("status_history").agg(expired.alias("removed"), (F.count("*") - expired).alias("remaining")).select("*", _batch(as_of)))
    store.expire(limit, as_of.strftime("%Y%m%dT%H%M%S"))
    return store.read("status_history")


def station_cascade(spark: SparkSession, d: str) -> DataFrame:
    """Carry station deletions and id changes into history, statistics and stations.

    Where a change merges an id into one that already has a statistics cell or a
    station row, the existing row of the target id is kept.
    """
    run = new_run_dir(spark, "station-cascade")
    fates = history.resolve_changes(_t(spark, d, "station_changes")).checkpoint()

    def moved(name: str, key: list[str]) -> DataFrame:
        rows = history.apply_changes(_t(spark, d, name).withColumn("_orig", F.col("station_id")), fates)
        values = [c for c in rows.columns if c not in (*key, "_orig")]
        kept = rows.groupBy(*key).agg(F.max_by(F.struct(*values), F.struct(F.col("_orig") == F.col("station_id"), "_orig")).alias("x"))
        return kept.select(*key, "x.*")

    history.apply_changes(_t(spark, d, "status_history"), fates).write.parquet(f"{run}/status_history.parquet")
    moved("availability_stats", stats.CELL_KEY).write.parquet(f"{run}/availability_stats.parquet")
    moved("bike_stations", ["station_id"]).write.parquet(f"{run}/bike_stations.parquet")
    return _t(spark, run, "status_history")


def feed_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Rejected records of accepted pages, written to the quarantine table."""
    store = _store(spark, d, "feed-rejects")
    rejects = cleaning.feed_rejects(feed.accepted_records(_t(spark, d, "feed_pages")))
    store.put(ingest.QUARANTINE, rejects.withColumn("batch", F.lit("all")))
    return store.added(ingest.QUARANTINE, rejects.schema).drop("batch")


def message_publish(spark: SparkSession, d: str) -> DataFrame:
    """Keyed messages of every raw record of accepted pages, also written to a folder.

    They are stored once; the topic's folder and the result are both read from there."""
    run = new_run_dir(spark, "topic")
    msgs = publish.message_publish(feed.accepted_records(_t(spark, d, "feed_pages")))
    msgs.write.parquet(f"{run}/messages.parquet")
    stored = spark.read.schema(msgs.schema).parquet(f"{run}/messages.parquet")
    publish.write_messages(stored, f"{run}/raw-bike-data")
    return stored


def ingest_cycle(spark: SparkSession, d: str) -> DataFrame:
    """Apply every landed poll to the tables; one summary row per poll."""
    store = _store(spark, d, "ingest")
    ingest.apply_polls(store, _t(spark, d, "feed_pages"))
    return ingest.poll_summary(store)


def ingest_cycle_stream(spark: SparkSession, d: str) -> DataFrame:
    """The ingestion cycle run as a stream over the landed pages until idle."""
    store = _store(spark, d, "ingest-stream")
    job = IngestStream(spark, f"{d.rstrip('/')}/feed_pages.parquet", store, f"{store.root}/_checkpoint")
    job.run_until_idle()
    return job.summary()


def message_stream_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Topic messages consumed as a stream into history rows, once per message."""
    store = _store(spark, d, "message-stream")
    job = MessageHistoryStream(spark, f"{d.rstrip('/')}/feed_messages.parquet", store, f"{store.root}/_checkpoint")
    job.run_until_idle()
    return job.history_rows()


def realtime_status_stream(spark: SparkSession, d: str) -> DataFrame:
    """Each station's latest reported state, maintained by a stream over the topic."""
    store = _store(spark, d, "realtime-stream")
    job = RealtimeStatusStream(spark, f"{d.rstrip('/')}/feed_messages.parquet", store, f"{store.root}/_checkpoint")
    job.run_until_idle()
    return job.current()


def processed_topic_stream(spark: SparkSession, d: str) -> DataFrame:
    """The raw topic turned into the processed one: classified availability, once per message."""
    run = new_run_dir(spark, "processed-topic")
    job = ProcessedTopicStream(spark, f"{d.rstrip('/')}/feed_messages.parquet", f"{run}/processed-bike-data", f"{run}/checkpoint")
    job.run_until_idle()
    return job.messages()


def run_summary(spark: SparkSession, d: str) -> DataFrame:
    """What applying only the latest landed poll to the tables does, in one row."""
    return ingest.run_summary(_t(spark, d, "feed_pages"), _t(spark, d, "status_history"), _t(spark, d, "availability_stats"))


# -- monitoring --------------------------------------------------------------------

def feed_lateness(spark: SparkSession, d: str) -> DataFrame:
    """How each poll's pages landed: copies, re-fetches and the worst landing delay."""
    return feed.feed_lateness(_t(spark, d, "feed_pages"))


def slot_coverage(spark: SparkSession, d: str) -> DataFrame:
    """How much of each station's weekly grid has statistics, and how fresh they are."""
    return quality.slot_coverage(_t(spark, d, "bike_stations"), _t(spark, d, "availability_stats"))


def station_presence(spark: SparkSession, d: str) -> DataFrame:
    """Which stations the feed and the dimension know, and how steadily the feed reports them."""
    return quality.station_presence(_t(spark, d, "bike_stations"), _clean_with_time(spark, d))
