"""Times are wall-clock (timestamp_ntz): results must not depend on the session time zone,
not even across a daylight-saving change (the US clocks moved on 2026-03-08, inside the
history span)."""

import pytest

from conftest import data_root, rows_of
from pedalgrid import jobs


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_stats_replay_in_a_daylight_saving_zone(spark, new_york):
    d = f"{data_root()}/sf0.001"
    ny = sorted(rows_of(jobs.stats_replay(new_york, d)), key=repr)
    new_york.conf.set("spark.sql.session.timeZone", "UTC")
    utc = sorted(rows_of(jobs.stats_replay(new_york, d)), key=repr)
    assert ny == utc
