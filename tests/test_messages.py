"""Topic messages: parsing, publishing and the two streams, against plain Python."""

import glob
import json
import math
import re
import shutil
import tempfile
from datetime import datetime

import pytest

from conftest import data_root, rows_of
from feed_reference import FLOAT_TEXT, INT_TEXT, records
from pedalgrid import jobs

DATASETS = ["sf0.01", "odd"]


def _parse(value):
    try:
        doc = json.loads(value)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def _ts(s):
    if s is None:
        return None
    return datetime.fromisoformat(s)


def reference_messages(spark, d):
    once = {}
    for r in spark.read.parquet(f"{d}/feed_messages.parquet").collect():
        once[(r["kafka_partition"], r["msg_offset"])] = r
    out = {}
    for k, r in once.items():
        doc = _parse(r["value"])
        if doc is None:
            out[k] = (r["msg_key"], None, None, None, None, None, None, None, False, r)
            continue
        g = doc.get
        out[k] = (r["msg_key"], g("station_id"), g("station_name"), g("bikes_available"), g("capacity"),
                  None if g("lat") is None else float(g("lat")), None if g("lng") is None else float(g("lng")),
                  _ts(g("timestamp")), True, r)
    return out


@pytest.mark.parametrize("dataset", DATASETS)
def test_message_ingest(spark, dataset):
    d = f"{data_root()}/{dataset}"
    ref = reference_messages(spark, d)
    want = sorted([(k[0], k[1], *v[:9]) for k, v in ref.items()], key=repr)
    got = sorted(rows_of(jobs.message_ingest(spark, d)), key=repr)
    assert got == want


def _accepted(ref):
    out = {}
    for k, v in ref.items():
        _, sid, _, bikes, cap, lat, lng, ts, valid, _ = v
        if not valid or sid is None or sid.strip() == "" or None in (bikes, cap, lat, lng, ts):
            continue
        if math.isnan(lat) or math.isnan(lng) or not (37.0 <= lat <= 38.0 and 126.0 <= lng <= 127.5):
            continue
        out[k] = (sid.strip(), bikes, cap, ts, v[9]["msg_timestamp"])
    return out


def _landing(spark, d, parts):
    staged = tempfile.mkdtemp(prefix="pedalgrid-msgs-")
    spark.read.parquet(f"{d}/feed_messages.parquet").repartition(parts).write.mode("overwrite").parquet(staged)
    return sorted(glob.glob(f"{staged}/part-*.parquet"))


def _count(m, key):
    if key not in m:
        return 0, True
    v = m[key]
    if v is None or not INT_TEXT.fullmatch(v.strip()):
        return None, False
    return int(v.strip()), True


def _coord(m, key):
    v = m.get(key)
    if v is None or v == "":
        return None, True
    if not FLOAT_TEXT.fullmatch(v.strip()):
        return None, False
    return float(v.strip()), True


@pytest.mark.parametrize("dataset", DATASETS)
def test_message_publish(spark, dataset):
    d = f"{data_root()}/{dataset}"
    pages = [r.asDict() for r in spark.read.parquet(f"{d}/feed_pages.parquet").collect()]
    want = []
    for p, t, g, i, m in records(pages):
        m = m or {}
        bikes, ok1 = _count(m, "parkingBikeTotCnt")
        racks, ok2 = _count(m, "rackTotCnt")
        lat, ok3 = _coord(m, "stationLatitude")
        lng, ok4 = _coord(m, "stationLongitude")
        if not (ok1 and ok2 and ok3 and ok4):
            continue
        sid = m.get("stationId")
        want.append((p, g, i, sid if sid else None, sid, m.get("stationName"), bikes, racks,
                     "nan" if lat is not None and math.isnan(lat) else lat,
                     "nan" if lng is not None and math.isnan(lng) else lng, t))
    got = rows_of(jobs.message_publish(spark, d))
    assert sorted(got, key=repr) == sorted([tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                                            for r in want], key=repr)


def test_published_values_keep_nulls_and_microseconds(spark):
    from pedalgrid.plans.publish import message_records

    df = spark.createDataFrame(
        [("ST-1", None, None, 0, 0, None, 1.5, datetime(2026, 3, 12, 0, 0, 31))],
        "msg_key string, station_id string, station_name string, bikes_available int, capacity int, "
        "lat double, lng double, timestamp timestamp_ntz")
    value = json.loads(message_records(df).first()["value"])
    assert value["station_id"] is None and value["lat"] is None and value["lng"] == 1.5
    assert re.fullmatch(r"2026-03-12T00:00:31\.000000", value["timestamp"])
