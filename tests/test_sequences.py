"""Spells, flows and forecasts against plain loops, on reports made up for these tests."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from conftest import data_root
from pedalgrid.operators.forecast import OTHER_KIND, availability_forecast, forecast_errors, hour_sums, known_before
from pedalgrid.operators.sequences import shortage_spells, station_flows
from pedalgrid.schemas import HISTORY
from pedalgrid.sources.tables import read_table

START = datetime(2026, 3, 2)


def _reports():
    """Stations with reports on some days only, ties, late rows, days without bikes and a busy station."""
    dice = random.Random(7)
    rows = []
    for station in range(25):
        level = dice.choice([0.2, 0.7, 1.0])
        for day in dice.sample(range(8), dice.randint(1, 8)):
            for _ in range(dice.choice([1, 2, 6, 60 if station == 3 else 12])):
                at = START + timedelta(days=day, minutes=dice.choice([0, 1, 1439, dice.randrange(1440)]))
                rows.append((f"S{station}", 0 if dice.random() < level else dice.randint(-1, 9), dice.choice([0, 10, 10, 10]), at))
    dice.shuffle(rows)
    return [(k, *row, row[3]) for k, row in enumerate(rows)]


def _by_station(rows):
    last = {}
    for row in sorted(rows):
        last[row[1], row[4]] = row
    stations = defaultdict(list)
    for row in sorted(last.values(), key=lambda r: r[4]):
        stations[row[1]].append(row)
    return stations


@pytest.fixture(scope="module")
def reports(spark):
    rows = _reports()
    return rows, spark.createDataFrame(rows, HISTORY).repartition(5)


def test_spells_equal_a_loop(reports):
    rows, table = reports
    want = []
    for station, seen in _by_station(rows).items():
        spell = None
        for _, _, bikes, racks, at, _ in seen:
            if racks <= 0 or bikes / racks < 0.1:
                spell = spell or [station, at, at, None, 0]
                spell[2], spell[4] = at, spell[4] + 1
            elif spell:
                want.append((*spell[:3], at, spell[4]))
                spell = None
        if spell:
            want.append(tuple(spell))
    got = [tuple(r) for r in shortage_spells(table).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert any((w[2].date() - w[1].date()).days > 1 for w in want)


def test_flows_equal_a_loop_and_add_up(reports):
    rows, table = reports
    want, net = defaultdict(lambda: [0, 0, 0]), {}
    for station, seen in _by_station(rows).items():
        for before, now in zip(seen, seen[1:]):
            cell, change = want[station, now[4].weekday(), now[4].hour], now[2] - before[2]
            cell[0] += 1
            cell[1] += max(-change, 0)
            cell[2] += max(change, 0)
        net[station] = seen[-1][2] - seen[0][2]
    got = station_flows(table).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == dict(want)
    total = Counter()
    for r in got:
        total[r.station_id] += r.returned - r.taken
    assert all(total[s] == n for s, n in net.items())


def test_no_reports_give_no_spells_or_flows(reports):
    empty = reports[1].limit(0)
    assert shortage_spells(empty).count() == station_flows(empty).count() == 0


def test_flows_with_missing_values(spark):
    """Reports without a count, a time or a station, and days that begin or end with such a report."""
    def at(day, hour):
        return datetime(2026, 3, day, hour)

    seen = [("A", 5, at(2, 8)), ("A", None, at(2, 9)), ("A", 2, at(3, 8)), ("A", 4, at(3, 8)), ("A", None, at(4, 8)), ("A", 9, at(5, 8)),
            ("A", 1, None), (None, 3, at(2, 8)), (None, 1, at(9, 8)), (None, 2, at(9, 8)), ("B", 7, at(2, 8))]
    rows = [(k, station, bikes, 10, t, t) for k, (station, bikes, t) in enumerate(seen)]
    got = [tuple(r) for r in station_flows(spark.createDataFrame(rows, HISTORY)).collect()]
    assert sorted(got, key=str) == [("A", 0, 8, 1, 0, 4), ("A", 1, 8, 1, 0, 3), ("A", 3, 8, 1, 0, 5), (None, 0, 8, 1, 1, 0)]


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_forecast_beats_the_usual_values(spark, tables):
    history, stations = (read_table(spark, f"{data_root()}/{tables}", n) for n in ("status_history", "bike_stations"))
    day = date(2026, 3, 11)
    forecast = availability_forecast(history, stations, day).checkpoint()
    errors = forecast_errors(forecast, history, day).first()
    assert errors["reports"] > 500 and errors["forecast_error"] < errors["usual_error"]
    assert forecast.count() == forecast.dropDuplicates(["station_id", "hour"]).count() == 24 * stations.count()
    known = {r[0] for r in history.where("recorded_at < '2026-03-11'").select("station_id").distinct().collect()}
    assert all((r.expected_ratio is not None) == (r.station_id in known) == (r.status is not None) for r in forecast.collect())
    # Reports of the day itself and later ones have no influence.
    without = availability_forecast(history.where("recorded_at < '2026-03-11'"), stations, day)
    assert without.exceptAll(forecast).isEmpty()


def test_forecast_from_a_single_day(spark, reports):
    """With nothing to learn from, each station's own mean is the forecast."""
    rows, table = reports
    stations = table.select("station_id").distinct()
    first = table.where("recorded_at < '2026-03-03'")
    got = availability_forecast(first, stations, date(2026, 3, 3)).where("expected_ratio is not null")
    assert got.count() == 24 * first.select("station_id").distinct().count() > 0


def test_what_is_known_before_each_day_equals_a_loop(reports):
    """All days side by side in one row per station and hour."""
    rows, table = reports
    first, days = date(2026, 3, 4), 3
    sums = hour_sums(table.where("recorded_at < '2026-03-07'"), first, days)
    assert sums.count() == sums.select("station_id", "hour").distinct().count()
    got = {(r.station_id, r.hour): r.days for r in known_before(sums, first, days).collect()}
    assert len(got) == 24 * len({s for s, _ in got})
    for k in range(days + 1):
        day = first + timedelta(days=k)
        total, n = Counter(), Counter()
        for r in rows:
            if r[4].date() < min(day, date(2026, 3, 7)):
                weight = 1 if (r[4].weekday() >= 5) == (day.weekday() >= 5) else OTHER_KIND
                total[r[1]] += weight * (r[2] / r[3] if r[3] > 0 else 0)
                n[r[1]] += weight
        for (station, _), known in got.items():
            assert (known[k].all_hours is None) == (station not in n)
            assert station not in n or known[k].all_hours == pytest.approx(total[station] / n[station])
