"""Nested documents and replays must agree with the flat queries they are built from."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from pedalgrid import jobs
from pedalgrid.operators import heatmap, recommend
from pedalgrid.sources.tables import read_table

CELL = ["hour", "avg_available", "avg_ratio", "status", "status_label", "status_emoji", "sample_count"]


@pytest.fixture(scope="module")
def d():
    return f"{data_root()}/odd"


def _cells(df, key="station_id"):
    out = {}
    for r in df.collect():
        out.setdefault(r[key], []).append(tuple(r[c] for c in CELL))
    return {k: sorted(v) for k, v in out.items()}


def test_heatmap_document_nests_hourly_cells(spark, d):
    flat = _cells(jobs.hourly_heatmap(spark, d))
    docs = jobs.heatmap_document(spark, d).collect()
    assert len(docs) == len(flat)
    for doc in docs:
        assert [tuple(c) for c in doc["hourly_availability"]] == flat[doc["station_id"]]


def test_weekly_document_nests_weekly_cells(spark, d):
    flat = {}
    for r in jobs.weekly_heatmap(spark, d).collect():
        flat.setdefault((r["station_id"], r["day_of_week"]), []).append(tuple(r[c] for c in CELL))
    for doc in jobs.weekly_document(spark, d).collect():
        assert sorted(doc["weekly_data"]) == list(range(7))
        for dow, cells in doc["weekly_data"].items():
            assert [tuple(c) for c in cells] == sorted(flat[(doc["station_id"], dow)])
        assert doc["day_names"][0] == "월요일"


def test_station_full_parts_equal_their_queries(spark, d):
    full = {r["station_id"]: r for r in jobs.station_full(spark, d).collect()}
    rt = {r["station_id"]: r for r in jobs.realtime_availability(spark, d, datetime(2026, 3, 11, 23, 30)).collect()}
    live = {r["station_id"]: r["advice"] for r in jobs.recommend_live(spark, d).collect()}
    docs = {r["station_id"]: r for r in jobs.heatmap_document(spark, d).collect()}
    assert full.keys() == rt.keys() == live.keys()
    for sid, row in full.items():
        assert row["recommendation"] == live[sid]
        assert row["realtime"]["status"] == rt[sid]["status"]
        assert row["realtime"]["ratio"] == rt[sid]["ratio"]
        assert row["heatmap"]["hourly_availability"] == docs[sid]["hourly_availability"]
        assert row["station_info"]["station_id"] == sid


def test_weekly_requests_carry_the_station_document(spark, d):
    docs = {r["station_id"]: r for r in jobs.weekly_document(spark, d).collect()}
    req = read_table(spark, d, "route_requests").where("route = 'weekly'").collect()
    known = [r for r in req if r["station_id"] in docs]
    got = jobs.weekly_requests_batch(spark, d).collect()
    assert sorted(r["request_id"] for r in got) == sorted(r["request_id"] for r in known)
    for r in got:
        assert r["weekly_data"] == docs[r["station_id"]]["weekly_data"]


def test_recommend_requests_match_single_station_advice(spark, d):
    """Each replayed request equals recommend_live computed for that station alone at its
    time, with the history cut at the request time."""
    stations = read_table(spark, d, "bike_stations")
    history = read_table(spark, d, "status_history")
    stats = read_table(spark, d, "availability_stats")
    batch = {r["request_id"]: r for r in jobs.recommend_requests_batch(spark, d).collect()}
    req = (read_table(spark, d, "route_requests").where("route = 'recommend'")
           .join(stations.select("station_id"), "station_id", "left_semi").orderBy("request_id").limit(12).collect())
    assert req
    for r in req:
        one = stations.where(F.col("station_id") == r["station_id"])
        past = history.where((F.col("station_id") == r["station_id"]) & (F.col("recorded_at") <= r["requested_at"]))
        if r["day_of_week"] is not None:
            # With a weekday the usual band comes from that weekday's cells.
            cells = heatmap.heatmap_document(one, stats, r["day_of_week"]).first()["hourly_availability"]
            usual_cell = cells[r["requested_at"].hour]
            usual = usual_cell["status"] if usual_cell["sample_count"] > 0 else None
            assert batch[r["request_id"]]["usual_status"] == usual
            continue
        live = recommend.recommend_live(one, past, stats, r["requested_at"]).first()
        got = batch[r["request_id"]]
        assert (got["current_status"], got["usual_status"], got["advice"], got["percent"], list(got["hours"])) == (
            live["current_status"], live["usual_status"], live["advice"], live["percent"], list(live["hours"]))
