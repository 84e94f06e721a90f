"""How well the usual availability predicts, and a forecast that learns from past days.

Everything works on sums per station and hour, for all days side by side.  They are combined before
the first shuffle, so a station with very many reports weighs no more than any other afterwards.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.functions import availability_rate, classify, classify_percent, ntz, safe_ratio, weekday
from pedalgrid.functions.timeparts import since_filter
from pedalgrid.operators.stats import CELL_KEY, cells_sql, stats_rebuild, with_slot
from pedalgrid.settings import DEFAULT_SETTINGS, Settings
from pedalgrid.sources.workdir import checkpoint_root
from pedalgrid.sql.fragments import rate, weekday as sql_weekday

#: What a forecast knows of a station: its mean at that hour, around it, and over the whole day.
FEATURES = ["same_hour", "near_hours", "all_hours"]
#: A day of the other kind (weekend or not) counts so much, and thus only where a station has no better ones.
OTHER_KIND = 0.001


def availability_backtest(history: DataFrame, stations: DataFrame, cut: datetime) -> DataFrame:
    """Per known station, how the usual availability learned before ``cut`` met the reports since.

    ``reports`` counts all reports since the cut and ``predicted`` those whose hour and weekday had
    a usual value; over these, ``mean_abs_error`` is in percentage points, ``band_hits`` fell in
    the predicted band, and ``let_downs`` were predicted high or medium but were low or critical.
    """
    usual = stats_rebuild(history.where(F.col("recorded_at") < ntz(cut)), stations, cut).select(*CELL_KEY, "avg_availability")
    measured = with_slot(history.where(since_filter(history, cut))).withColumn(
        "rate", availability_rate(F.col("parking_bike_count"), F.col("rack_total_count")))
    # Equal rates in a cell are one row from here on: a busy station has no more of them than others.
    measured = measured.groupBy(*CELL_KEY, "rate").agg(F.count("*").alias("n"))
    known = measured.join(stations.select("station_id").distinct(), "station_id", "left_semi")
    guess, n = F.col("avg_availability"), F.col("n")
    band, expected = classify_percent(F.col("rate")), classify_percent(guess)

    def reports(condition: Column) -> Column:
        return F.sum(F.when(condition, n).otherwise(0))

    return known.join(usual, CELL_KEY, "left").groupBy("station_id").agg(
        F.sum("n").alias("reports"), reports(guess.isNotNull()).alias("predicted"),
        (F.sum(F.abs(F.col("rate") - guess) * n).cast("double") / F.nullif(reports(guess.isNotNull()), F.lit(0))).alias("mean_abs_error"),
        reports(guess.isNotNull() & (band == expected)).alias("band_hits"),
        reports(expected.isin("high", "medium") & band.isin("low", "critical") & guess.isNotNull()).alias("let_downs"))


def hour_sums(history: DataFrame, first: date, days: int) -> DataFrame:
    """One row per station and hour with sums (``total_k``) and numbers (``n_k``) of the ratios of bikes
    to racks: k = 0 for workdays before ``first``, 1 for weekends before it, 2 and on for each of ``days`` days from it."""
    day = F.to_date("recorded_at")
    part = F.when(day < F.lit(first), F.when(weekday(day) >= 5, 1).otherwise(0)).otherwise(F.date_diff(day, F.lit(first)) + 2)
    rows = history.select("station_id", F.hour("recorded_at").alias("hour"), part.alias("part"), safe_ratio(F.col("parking_bike_count"), F.col("rack_total_count")).alias("ratio"))
    sums = [(F.coalesce(F.sum(F.when(F.col("part") == k, F.col("ratio"))), F.lit(0.0)).alias(f"total_{k}"), F.count_if(F.col("part") == k).alias(f"n_{k}")) for k in range(days + 2)]
    return rows.groupBy("station_id", "hour").agg(*[c for pair in sums for c in pair])


def known_before(sums: DataFrame, first: date, days: int) -> DataFrame:
    """What was known of each station before each of ``days`` + 1 days from ``first``: station_id, hour and
    ``days``, an array with the features, the number of earlier reports, and the day's own ``total`` and ``n``.

    All days go side by side through one window over the 24 hours of a station.
    """
    def weight(k: int, part: int) -> float:
        """How much a part of the sums counts for the k-th day."""
        weekend = part == 1 if part < 2 else (first + timedelta(days=part - 2)).weekday() >= 5
        return 1.0 if weekend == ((first + timedelta(days=k)).weekday() >= 5) else OTHER_KIND

    def earlier(name: str, k: int) -> Column:
        return reduce(Column.__add__, [F.col(f"{name}_{part}") * weight(k, part) for part in range(k + 2)])

    every_hour = sums.select("station_id").distinct().select("station_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    own = [F.col(f"{name}_{k + 2}").alias(f"own_{name}_{k}") for k in range(days) for name in ("total", "n")]
    before = [earlier(name, k).alias(f"{name}_before_{k}") for k in range(days + 1) for name in ("total", "n")]
    rows = every_hour.join(sums, ["station_id", "hour"], "left").select("station_id", "hour", *own, *before)
    station = Window.partitionBy("station_id").orderBy("hour")
    near, whole = station.rangeBetween(-1, 1), station.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def features(k: int) -> Column:
        def mean(over=None) -> Column:
            total, n = (F.col(f"{name}_before_{k}") for name in ("total", "n"))
            return total / F.nullif(n, F.lit(0.0)) if over is None else F.sum(total).over(over) / F.nullif(F.sum(n).over(over), F.lit(0.0))

        near_hours = F.coalesce(mean(near), mean(whole))
        seen = [F.col(f"own_{name}_{k}") if k < days else F.lit(None).cast(kind) for name, kind in (("total", "double"), ("n", "long"))]
        return F.struct(F.coalesce(mean(), near_hours).alias("same_hour"), near_hours.alias("near_hours"), mean(whole).alias("all_hours"),
                        seen[0].alias("total"), seen[1].alias("n"))

    return rows.select("station_id", "hour", F.array(*[features(k) for k in range(days + 1)]).alias("days"))


def fit_forecast(known: DataFrame, days: int) -> LinearRegressionModel | None:
    """How much each feature counts, learned from what happened on the first ``days`` days of ``known``;
    None without any reports on them."""
    seen = known.select(F.explode(F.slice("days", 1, days)).alias("day")).select("day.*").where("n > 0 and all_hours is not null")
    rows = seen.select((F.col("total") / F.col("n")).alias("ratio"), "n", *FEATURES).checkpoint()  # read several times
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    if rows.isEmpty():
        return None
    return LinearRegression(labelCol="ratio", weightCol="n", solver="normal", regParam=1e-6).fit(rows)


def availability_forecast(history: DataFrame, stations: DataFrame, day: date, learn_days: int = 7, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How full each known station will be at each hour of ``day``: station_id, hour,
    expected_ratio (bikes to racks; null for a station without earlier reports) and status.

    Only reports before that day count.  The ``learn_days`` days before it are forecast in
    turn from what was known before them, which teaches a linear model how far to trust a
    station's mean at the hour, around it, and over the day.  Without earlier days to learn
    from, the mean around the hour is the forecast.
    """
    start = datetime(day.year, day.month, day.day)
    checkpoint_root(history.sparkSession)
    first = day - timedelta(days=learn_days)
    sums = hour_sums(history.where(F.col("recorded_at") < ntz(start)), first, learn_days).checkpoint()
    days = known_before(sums, first, learn_days).checkpoint()
    model = fit_forecast(days, learn_days)
    known = days.select("station_id", "hour", F.get("days", F.lit(learn_days)).alias("day")).select("station_id", "hour", "day.*")
    guess = F.col("near_hours")
    if model is not None:
        guess = sum((F.lit(float(w)) * F.col(f) for w, f in zip(model.coefficients, FEATURES, strict=True)), F.lit(float(model.intercept)))
    expected = known.select("station_id", "hour", F.greatest(guess, F.lit(0.0)).alias("expected_ratio"))
    every_hour = stations.select("station_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return every_hour.join(expected, ["station_id", "hour"], "left").select(
        "*", F.when(F.col("expected_ratio").isNotNull(), classify(F.col("expected_ratio"), settings)).alias("status"))


def forecast_errors(forecast: DataFrame, history: DataFrame, day: date) -> DataFrame:
    """One row: the mean difference between the reports of ``day`` and the forecast, and that between
    them and the usual values (the mean over weekdays of a station's means at the hour)."""
    hours = ["station_id", "hour"]
    start = datetime(day.year, day.month, day.day)
    ratio = safe_ratio(F.col("parking_bike_count"), F.col("rack_total_count"))
    earlier = history.where(F.col("recorded_at") < ntz(start)).select("station_id", F.hour("recorded_at").alias("hour"), weekday(F.col("recorded_at")).alias("weekday"), ratio.alias("ratio"))
    means = earlier.groupBy(*hours).agg(*[F.avg(F.when(F.col("weekday") == k, F.col("ratio"))).alias(f"mean_{k}") for k in range(7)])
    found = [F.col(f"mean_{k}") for k in range(7)]
    usual = means.select(*hours, (reduce(Column.__add__, [F.coalesce(m, F.lit(0.0)) for m in found]) / reduce(
        Column.__add__, [m.isNotNull().cast("int") for m in found])).alias("usual"))
    on_day = history.where(since_filter(history, start) & (F.col("recorded_at") < ntz(start + timedelta(days=1))))
    # Equal ratios at one hour are one row, so a busy station is no larger than others.
    seen = on_day.groupBy("station_id", F.hour("recorded_at").alias("hour"), ratio.alias("ratio")).agg(F.count("*").alias("n"))
    both = seen.join(usual, hours).join(forecast, hours)
    return both.agg(
        F.sum("n").alias("reports"), (F.sum(F.abs(F.col("ratio") - F.col("expected_ratio")) * F.col("n")) / F.sum("n")).alias("forecast_error"),
        (F.sum(F.abs(F.col("ratio") - F.col("usual")) * F.col("n")) / F.sum("n")).alias("usual_error"))


def _band(percent: str) -> str:
    return f"CASE WHEN {percent} >= 60 THEN 'high' WHEN {percent} >= 30 THEN 'medium' WHEN {percent} >= 10 THEN 'low' ELSE 'critical' END"


_USUAL_SQL = cells_sql("recorded_at < TIMESTAMP '2026-03-09'", "station_id, hour_of_day, day_of_week", False, "NULL")

AVAILABILITY_BACKTEST_SQL = f"""
WITH cells AS ({_USUAL_SQL}),
scored AS (
  SELECT h.station_id, c.avg_availability AS guess, {rate("parking_bike_count", "rack_total_count")} AS rate
  FROM status_history h LEFT JOIN cells c ON c.station_id = h.station_id AND c.hour_of_day = HOUR(recorded_at) AND c.day_of_week = {sql_weekday("recorded_at")}
  WHERE recorded_at >= TIMESTAMP '2026-03-09' AND h.station_id IN (SELECT station_id FROM bike_stations)
), banded AS (SELECT *, {_band("rate")} AS band, {_band("guess")} AS expected FROM scored)
SELECT station_id, COUNT(*) AS reports, COUNT(guess) AS predicted, AVG(ABS(rate - guess)::DOUBLE) AS mean_abs_error,
  COUNT(*) FILTER (guess IS NOT NULL AND band = expected) AS band_hits,
  COUNT(*) FILTER (guess IS NOT NULL AND expected IN ('high', 'medium') AND band IN ('low', 'critical')) AS let_downs
FROM banded GROUP BY station_id
"""
