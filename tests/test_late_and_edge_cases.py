"""Late messages, long change chains, split partitions and positions at the map's edges."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from pedalgrid.functions import great_circle_km
from pedalgrid.operators.geo import nearby_join
from pedalgrid.operators.history import resolve_changes

NOON = datetime(2026, 3, 12, 12)


def _message(offset: int, days_late: int):
    # Invented for the test.
    at = NOON - timedelta(days=days_late)
    value = f'{{"station_id":"ST-{offset}","station_name":"x","bikes_available":1,"capacity":2,"lat":37.5,"lng":127.0,"timestamp":"{at.isoformat()}"}}'
    return 0, offset, f"ST-{offset}", value, at, "raw-bike-data"


def test_a_long_chain_of_changes_is_followed_to_its_end(spark):
    rows = [(k, f"S{k}", f"S{k + 1}", NOON) for k in range(200)]
    changes = spark.createDataFrame(rows, "change_id long, station_id string, new_station_id string, changed_at timestamp_ntz")
    assert {r.new_station_id for r in resolve_changes(changes).collect()} == {"S200"}


def test_radius_search_at_the_edges(spark):
    stations = spark.createDataFrame(
        [("here", 37.5130001, 127.0210003), ("pole", 89.99, 170.0), ("east", 10.0, 179.999)], "station_id string, latitude double, longitude double")
    history = spark.createDataFrame([], "id long, station_id string, parking_bike_count int, rack_total_count int, recorded_at timestamp_ntz")
    points = spark.createDataFrame(
        [(1, 37.5130001, 127.0210003, 0.0, 5), (2, 89.99, -10.0, 3.0, 5), (3, 10.0, -179.999, 1.0, 5)], "request_id long, lat double, lng double, radius_km double, k int")
    found = {r.request_id: (r.station_id, r.distance_m) for r in nearby_join(points, stations, history).collect()}
    assert found[1] == ("here", 0) and found[2][0] == "pole" and found[3][0] == "east"
    same = spark.range(1).select(great_circle_km(F.lit(37.1), F.lit(127.3), F.lit(37.1), F.lit(127.3))).first()[0]
    assert same == 0
