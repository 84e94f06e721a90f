"""Physical-plan properties the jobs are designed for."""

import re

import pytest

from conftest import data_root
from pedalgrid import jobs
from pedalgrid.operators import geo
from pedalgrid.sources.tables import read_table

READ_ONLY_JOBS = [
    "availability_rate", "status_classify", "display_percent", "station_current", "station_lookup", "station_map",
    "realtime_availability", "latest_status", "station_page", "station_history", "map_markers", "city_heatmap_day",
    "hourly_heatmap_day", "weekly_heatmap", "hourly_heatmap", "city_heatmap", "network_profile",
    "network_profile_approx", "heatmap_document", "weekly_document", "best_avoid_hours", "recommend_live",
    "recommend_typical", "station_full", "feed_page_audit", "feed_flatten", "feed_clean", "bbox_filter",
    "snapshot_split", "station_validate", "recommend_requests_batch", "full_requests_batch",
    "weekly_requests_batch", "station_search", "search_requests_batch", "nearby_stations", "nearby_join",
    "realtime_requests_asof", "history_requests_batch", "heatmap_requests_batch", "message_ingest", "table_scan",
    "constraint_audit", "slot_stats", "stats_rebuild", "history_repeat_audit",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, name):
    p = plan(getattr(jobs, name)(spark, f"{data_root()}/sf0.01"))
    assert "EvalPython" not in p and "PythonUDF" not in p and "MapInPandas" not in p


@pytest.mark.parametrize("name", ["nearby_join", "history_requests_batch", "realtime_requests_asof", "station_search"])
def test_no_cartesian_product(spark, name):
    p = plan(getattr(jobs, name)(spark, f"{data_root()}/sf0.01"))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


@pytest.mark.parametrize("name", ["feed_flatten", "feed_clean"])
def test_page_bodies_are_parsed_once(spark, name):
    p = plan(getattr(jobs, name)(spark, f"{data_root()}/sf0.01"))
    assert p.count("regexp_replace(body") == 1


@pytest.mark.parametrize("name", ["feed_page_audit", "snapshot_split"])
def test_pages_are_shuffled_once(spark, name):
    assert plan(getattr(jobs, name)(spark, f"{data_root()}/sf0.01")).count("Exchange hashpartitioning") == 1


def test_published_messages_are_read_from_where_they_are_stored(spark):
    files = jobs.message_publish(spark, f"{data_root()}/sf0.001").inputFiles()
    assert files and all("/messages.parquet/" in f for f in files)


def test_flows_take_one_shuffle_of_reports_and_one_of_hours(spark):
    p = plan(jobs.station_flows(spark, f"{data_root()}/sf0.01"))
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\d+, (?:(day)#)?", p) == [("station_id", ""), ("station_id", "day")]


def test_search_keyed_path_is_an_equi_join(spark):
    p = plan(jobs.search_requests_batch(spark, f"{data_root()}/sf0.01"))
    # Only the wildcard-only texts (a small broadcast table) use a non-equi join.
    assert p.count("BroadcastNestedLoopJoin") <= 1


def test_per_station_top_k_limits_before_the_shuffle(spark):
    p = plan(jobs.station_history(spark, f"{data_root()}/sf0.01"))
    assert "WindowGroupLimit" in p


@pytest.mark.parametrize("name", ["station_current", "latest_status"])
def test_newest_times_pick_reports_where_history_is_read(spark, name):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        p = plan(getattr(jobs, name)(spark, f"{data_root()}/sf0.01"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert re.search(r"BroadcastHashJoin \[station_id#\d+, recorded_at#\d+\]", p)


def test_history_requests_drop_reports_outside_their_time_where_they_are_read(spark):
    p = plan(jobs.history_requests_batch(spark, f"{data_root()}/sf0.01"))
    joins = [line for line in p.splitlines() if "BroadcastHashJoin [station_id" in line and "first#" in line]
    assert joins and all("recorded_at" in line and "last#" in line for line in joins)


def test_radius_search_drops_farther_stations_before_the_shuffle(spark):
    stations = read_table(spark, f"{data_root()}/sf0.001", "bike_stations").selectExpr(
        "station_id", "double(latitude) s_lat", "double(longitude) s_lng")
    points = spark.createDataFrame([(1, 37.5, 127.0, 5.0, 3)], "request_id long, lat double, lng double, radius_km double, k int")
    assert plan(geo._within(points, stations, 5.0, 3)).count("WindowGroupLimit") == 2


def test_scans_are_pruned_and_filtered(spark):
    df = jobs.slot_stats(spark, f"{data_root()}/sf0.01")
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(recorded_at" in p
    assert "created_at" not in p.split("ReadSchema")[1].split("\n")[0]


def test_newest_report_is_a_partial_aggregate(spark):
    p = plan(jobs.latest_status(spark, f"{data_root()}/sf0.01"))
    assert p.count("HashAggregate") + p.count("ObjectHashAggregate") + p.count("SortAggregate") >= 2
    assert "Window" not in p
