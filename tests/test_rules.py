"""Rules of the service on small hand-built rows (all rows here are made up for the tests)."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings as hsettings, strategies as st
from pyspark.sql import functions as F

from pedalgrid.functions import (
    advice_percent, availability_rate, classify, display_percent, printf_round, safe_ratio,
)
from pedalgrid.operators import geo, heatmap, history, recommend
from pedalgrid.schemas import HISTORY, STATIONS, STATS

T0 = datetime(2024, 1, 8, 8, 30)


def _stations(spark, rows):
    full = [(r[0], r[1], Decimal(str(r[2])), Decimal(str(r[3])), r[4], None, None) for r in rows]
    return spark.createDataFrame(full, STATIONS)


def _history(spark, rows):
    return spark.createDataFrame([(*r, None) for r in rows], HISTORY)


def _stats(spark, rows):
    full = [(r[0], r[1], r[2], Decimal(str(r[3])), Decimal(str(r[4])), r[5], r[6]) for r in rows]
    return spark.createDataFrame(full, STATS)


@hsettings(max_examples=40, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=400),
       st.integers(min_value=0, max_value=4))
def test_printf_round_matches_printf(spark, xs, places):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(printf_round(F.col("x"), places)).collect()]
    assert got == [float(f"{x:.{places}f}") for x in xs]


def test_printf_round_ties_on_binary_value(spark):
    xs = [0.15, 0.25, 0.35, 2.675, 0.0005, 1.0005, 0.125, -0.125, 59.995]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    for places in (1, 2, 3):
        got = [r[0] for r in df.select(printf_round(F.col("x"), places)).collect()]
        assert got == [float(f"{x:.{places}f}") for x in xs]


def test_rate_ratio_and_percent(spark):
    df = spark.createDataFrame([(5, 0), (30, 20), (1, 32), (-2, 10), (29, 100)], "b int, r int")
    out = df.select(availability_rate(F.col("b"), F.col("r")).cast("string").alias("rate"),
                    display_percent(safe_ratio(F.col("b"), F.col("r"))).alias("p"),
                    advice_percent(F.lit(0.29)).alias("adv")).collect()
    assert [r["rate"] for r in out] == ["0.00", "150.00", "3.13", "-20.00", "29.00"]
    assert out[4]["p"] == 29 and out[4]["adv"] == 28


def test_bands(spark):
    df = spark.createDataFrame([(0.6,), (0.5996,), (0.3,), (0.1,), (0.0999,)], "r double")
    assert [r[0] for r in df.select(classify(F.col("r"))).collect()] == [
        "high", "medium", "medium", "low", "critical"]


def test_retention_keeps_boundary(spark):
    rows = [(1, "A", 1, 1, T0 - timedelta(days=7)), (2, "A", 1, 1, T0 - timedelta(days=7, seconds=1))]
    assert [r["id"] for r in history.history_retention(_history(spark, rows), T0, 7).collect()] == [1]


def test_all_weekday_mean_is_unweighted_and_gaps(spark):
    st_ = _stations(spark, [("A", "1. A", 37.5, 127.0, 10), ("B", "2. B", 37.5, 127.0, 10)])
    cells = _stats(spark, [("A", 8, 0, 100, 10, 1, T0), ("A", 8, 1, 0, 0, 3, T0)])
    hourly = {(r["station_id"], r["hour"]): r for r in heatmap.hourly_heatmap(st_, cells).collect()}
    assert hourly[("A", 8)]["avg_ratio"] == 0.5 and hourly[("A", 8)]["sample_count"] == 4
    assert hourly[("B", 8)]["status"] == "unknown" and len([k for k in hourly if k[0] == "B"]) == 24
    city = {r["station_id"]: r for r in heatmap.city_heatmap_day(st_, cells, 8, 2).collect()}
    assert city["B"]["status"] == "critical" and city["B"]["avg_ratio"] == 0.0


def test_nearby_point_on_station_first(spark):
    st_ = _stations(spark, [("A", "a", 37.5665, 126.978, 10), ("B", "b", 37.57129, 126.97657, 10),
                            ("C", "c", 37.55466, 126.97059, 10)])
    h = _history(spark, [])
    out = geo.nearby_stations(st_, h, 37.5665, 126.978, 1.0).collect()
    assert out[0]["station_id"] == "A" and out[0]["distance_m"] == 0
    assert [r["station_id"] for r in out] == ["A", "B"]
    pts = spark.createDataFrame([(1, 37.5665, 126.978, 5.0, 20), (2, 10.0, 10.0, 1.0, 20)],
                                "request_id long, lat double, lng double, radius_km double, k int")
    got = [(r["request_id"], r["rank"], r["station_id"]) for r in geo.nearby_join(pts, st_, h).orderBy("rank").collect()]
    assert got == [(1, 1, "A"), (1, 2, "B"), (1, 3, "C")]
    # A very large radius meets every station without exploding into empty cells.
    far = spark.createDataFrame([(3, 0.0, 0.0, 20000.0, 2)], "request_id long, lat double, lng double, radius_km double, k int")
    assert geo.nearby_join(far, st_, h).count() == 2


def test_hour_lists_and_advice(spark):
    st_ = _stations(spark, [("A", "a", 37.5, 127.0, 10), ("N", "n", 37.5, 127.0, 10)])
    cells = [("A", h, 0, 80, 8, 1, T0) for h in (3, 7, 9, 12, 22, 23)]
    cells += [("N", h, 0, 80, 8, 1, T0) for h in (6, 23)] + [("N", 10, 0, 5, 1, 1, T0)]
    s = _stats(spark, cells)
    best = {r["station_id"]: r for r in recommend.best_avoid_hours(st_, s).collect()}
    assert best["A"]["recommended_hours"] == [3, 7, 9, 12, 22, 23] and best["A"]["suggested_hours"] == [7, 9, 12]
    assert best["N"]["night_only"] and best["N"]["avoid_hours"] == [10]
    h = _history(spark, [(1, "N", 2, 10, T0)])
    live = {r["station_id"]: r for r in recommend.recommend_live(st_, h, s, datetime(2024, 1, 8, 10, 0)).collect()}
    assert live["N"]["current_status"] == "low" and live["N"]["advice"] == "no_daytime_supply"


def _page(poll, page, body, landed=None):
    return (poll, datetime(2026, 3, 12, 0, 0, 30), page, landed or datetime(2026, 3, 12, 0, 1), body)


def _body(records):
    return json.dumps({"rentBikeStatus": {"RESULT": {"CODE": "INFO-000"}, "row": records}})


REC = {"stationId": "ST-1", "stationName": "1. A", "stationLatitude": "37.5", "stationLongitude": "127.0",
       "rackTotCnt": "10", "parkingBikeTotCnt": "3"}
