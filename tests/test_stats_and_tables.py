"""Statistics replay, table upserts, appends, id changes and the approximate profile,
each against a direct reference."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import duckdb
from pyspark.sql import functions as F
import pytest

from conftest import _norm, data_root, duck, rows_of
from feed_reference import records, verdict
from pedalgrid import functions, jobs


def _clean_rows(spark, d):
    pages = [r.asDict() for r in spark.read.parquet(f"{d}/feed_pages.parquet").collect()]
    out = []
    for p, t, g, i, m in records(pages):
        reason, vals = verdict(m)
        if reason is None:
            out.append(((t, p, g, i), vals))
    return sorted(out)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_station_upsert(spark, dataset):
    d = f"{data_root()}/{dataset}"
    as_of = datetime(2026, 3, 12)
    table = {r["station_id"]: r.asDict() for r in spark.read.parquet(f"{d}/bike_stations.parquet").collect()}
    q = Decimal("1e-7")
    for _, v in _clean_rows(spark, d):
        sid = v[0]
        old = table.get(sid)
        table[sid] = {
            "station_id": sid, "station_name": v[1],
            "latitude": Decimal(repr(v[2])).quantize(q, ROUND_HALF_UP),
            "longitude": Decimal(repr(v[3])).quantize(q, ROUND_HALF_UP),
            "rack_total_count": v[4], "created_at": old["created_at"] if old else as_of, "updated_at": as_of,
        }
    cols = ["station_id", "station_name", "latitude", "longitude", "rack_total_count", "created_at", "updated_at"]
    want = sorted([tuple(_norm(r[c]) for c in cols) for r in table.values()], key=repr)
    got = sorted(rows_of(jobs.station_upsert(spark, d), cols), key=repr)
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_history_append(spark, dataset):
    d = f"{data_root()}/{dataset}"
    old = spark.read.parquet(f"{d}/status_history.parquet")
    max_id = old.agg({"id": "max"}).first()[0]
    got = jobs.history_append(spark, d)
    new = got.where(f"id > {max_id}").orderBy("id").collect()
    clean = _clean_rows(spark, d)
    assert got.count() == old.count() + len(clean)
    assert [(r["station_id"], r["parking_bike_count"], r["rack_total_count"], r["recorded_at"]) for r in new] == [
        (v[0], v[5], v[4], k[0]) for k, v in clean]
    assert all(r["created_at"] == datetime(2026, 3, 12) for r in new)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_station_cascade(spark, dataset):
    d = f"{data_root()}/{dataset}"
    changes = sorted(spark.read.parquet(f"{d}/station_changes.parquet").collect(),
                     key=lambda c: (c["changed_at"], c["change_id"]))
    rows = [r.asDict() for r in spark.read.parquet(f"{d}/status_history.parquet").collect()]
    for c in changes:
        if c["new_station_id"] is None:
            rows = [r for r in rows if r["station_id"] != c["station_id"]]
        else:
            for r in rows:
                if r["station_id"] == c["station_id"]:
                    r["station_id"] = c["new_station_id"]
    cols = ["id", "station_id", "parking_bike_count", "rack_total_count", "recorded_at", "created_at"]
    want = sorted(tuple(r[c] for c in cols) for r in rows)
    got = sorted(tuple(r) for r in jobs.station_cascade(spark, d).select(*cols).collect())
    assert got == want


def test_network_profile_approx_is_close(spark):
    d = f"{data_root()}/sf0.01"
    exact = {(r[0], r[1]): r for r in rows_of(jobs.network_profile(spark, d))}
    approx = {(r[0], r[1]): r for r in rows_of(jobs.network_profile_approx(spark, d))}
    assert exact.keys() == approx.keys()
    close = sum(abs(approx[k][3] - exact[k][3]) <= 0.05 * exact[k][3] for k in exact)
    assert close >= 0.95 * len(exact)
    assert all(approx[k][2] == exact[k][2] and approx[k][4] == exact[k][4] and approx[k][3] >= 1 for k in exact)


STATUS_CLASSIFY_SQL = """
SELECT station_id, hour_of_day, day_of_week, avg_availability::DOUBLE / 100 AS ratio,
  CASE WHEN avg_availability >= 60 THEN 'high' WHEN avg_availability >= 30 THEN 'medium'
       WHEN avg_availability >= 10 THEN 'low' ELSE 'critical' END AS status
FROM availability_stats
"""


def test_status_classify(spark):
    d = f"{data_root()}/odd"
    cols, want = duck(d, STATUS_CLASSIFY_SQL)
    got = rows_of(jobs.status_classify(spark, d), cols)
    assert sorted(got, key=repr) == sorted([tuple(_norm(v) for v in r) for r in want], key=repr)


def test_whole_quotients_round_half_away_from_zero(spark):
    pairs = [(1, 2), (-1, 2), (5, 10), (0, 7), (2, 3), (-7, 3), (10**14 * 9 + 5, 10), (10**17 + 5, 10), (4_999_999, 10**7), (None, 3), (3, 0)]
    got = spark.createDataFrame(pairs[:-1], "t long, n long").select(functions.whole_quotient(F.col("t"), F.col("n"))).collect()
    want = [None if t is None else int((Decimal(t) / n).quantize(Decimal(1), ROUND_HALF_UP)) for t, n in pairs[:-1]]
    assert [r[0] for r in got] == want


def test_rates_in_hundredths_equal_stored_rates(spark):
    counts = [(b, r) for b in (*range(-3, 40), 999, 12_345) for r in (-1, 0, 3, 7, 16, 32, 800, None)]
    bikes, racks = F.col("b"), F.col("r")
    rows = spark.createDataFrame(counts, "b int, r int").where("r is null or r <= 0 or b / r < 999")
    assert rows.where(functions.rate_hundredths(bikes, racks) != functions.availability_rate(bikes, racks) * 100).isEmpty()
    assert rows.where(functions.rate_hundredths(bikes, racks).isNull()).isEmpty()
