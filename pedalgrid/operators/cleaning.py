"""Cleaning of raw feed records into typed station snapshots.

Every raw record of an accepted page is either accepted or rejected with the first
rule it fails, in this order:

1. ``missing_id``    – stationId absent, or blank after stripping Unicode white space;
2. ``null_field``    – one of the six fields is JSON null;
3. ``bad_number``    – a present count is not an optionally signed run of ASCII digits
   (white space around allowed; absent counts are 0), or a present coordinate is not
   a decimal number;
4. ``out_of_bounds`` – a coordinate absent, NaN, or outside the service-area box.

All rules are column expressions over the record map, so cleaning is one narrow
projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.functions.text import strip_unicode
from pedalgrid.settings import DEFAULT_SETTINGS, Settings

ID, NAME, LAT, LNG, RACKS, BIKES = (
    "stationId", "stationName", "stationLatitude", "stationLongitude", "rackTotCnt", "parkingBikeTotCnt",
)
FIELDS = (ID, NAME, LAT, LNG, RACKS, BIKES)

INT_TEXT = r"^[+-]?[0-9]+$"
FLOAT_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|(?i)^[+-]?(nan|inf|infinity)$"


def _has(key: str) -> Column:
    return F.coalesce(F.map_contains_key("record", F.lit(key)), F.lit(False))


def _val(key: str) -> Column:
    return F.try_element_at("record", F.lit(key))


def _parsed(records: DataFrame) -> DataFrame:
    """First projection: per field its presence, raw text, stripped text and parsed value.

    Rules then refer to these columns, so each text is stripped and parsed once.
    """
    cols = [F.col(c) for c in records.columns]
    for key, short in ((ID, "id"), (NAME, "name"), (LAT, "lat"), (LNG, "lng"), (RACKS, "racks"), (BIKES, "bikes")):
        cols += [_has(key).alias(f"has_{short}"), _val(key).alias(f"raw_{short}"),
                 strip_unicode(_val(key)).alias(f"txt_{short}")]
    return records.select(*cols).select(
        "*",
        F.col("txt_racks").try_cast("int").alias("int_racks"),
        F.col("txt_bikes").try_cast("int").alias("int_bikes"),
        F.col("txt_lat").try_cast("double").alias("num_lat"),
        F.col("txt_lng").try_cast("double").alias("num_lng"),
    )


def _count_bad(short: str) -> Column:
    return F.col(f"has_{short}") & (~F.col(f"txt_{short}").rlike(INT_TEXT) | F.col(f"int_{short}").isNull())


def _coord_bad(short: str) -> Column:
    return (F.col(f"has_{short}") & F.col(f"raw_{short}").isNotNull()
            & (~F.col(f"txt_{short}").rlike(FLOAT_TEXT) | F.col(f"num_{short}").isNull()))


def in_box(lat: Column, lng: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Inside the service-area box, ends included; NaN and null fail."""
    return F.coalesce(
        ~F.isnan(lat) & ~F.isnan(lng)
        & lat.between(settings.lat_min, settings.lat_max)
        & lng.between(settings.lng_min, settings.lng_max),
        F.lit(False),
    )


def with_verdict(records: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Adds typed columns and ``reason`` (null when the record is accepted)."""
    p = _parsed(records)
    missing_id = ~F.col("has_id") | (F.col("raw_id").isNotNull() & (F.length("txt_id") == 0))
    null_field = F.lit(False)
    for short in ("id", "name", "lat", "lng", "racks", "bikes"):
        null_field = null_field | (F.col(f"has_{short}") & F.col(f"raw_{short}").isNull())
    bad = _count_bad("racks") | _count_bad("bikes") | _coord_bad("lat") | _coord_bad("lng")
    reason = (
        F.when(missing_id, F.lit("missing_id"))
        .when(null_field, F.lit("null_field"))
        .when(bad, F.lit("bad_number"))
        .when(~in_box(F.col("num_lat"), F.col("num_lng"), settings), F.lit("out_of_bounds"))
    )
    return p.select(
        *records.columns,
        F.col("txt_id").alias("station_id"),
        F.coalesce(F.col("txt_name"), F.lit("")).alias("station_name"),
        F.col("num_lat").alias("latitude"),
        F.col("num_lng").alias("longitude"),
        F.when(F.col("has_racks"), F.col("int_racks")).otherwise(F.lit(0)).alias("rack_total_count"),
        F.when(F.col("has_bikes"), F.col("int_bikes")).otherwise(F.lit(0)).alias("parking_bike_count"),
        reason.alias("reason"),
    )


CLEAN_COLUMNS = [
    "poll_id", "page_no", "record_no", "station_id", "station_name",
    "latitude", "longitude", "rack_total_count", "parking_bike_count",
]


def feed_clean(records: DataFrame, settings: Settings = DEFAULT_SETTINGS, keep=()) -> DataFrame:
    """Accepted records, typed: ids and names stripped, absent counts 0."""
    return with_verdict(records, settings).where(F.col("reason").isNull()).select(*keep, *CLEAN_COLUMNS)


def feed_rejects(records: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rejected records with the raw id text and the first rule they fail."""
    return with_verdict(records, settings).where(F.col("reason").isNotNull()).select(
        "poll_id", "page_no", "record_no", _val(ID).alias("station_id"), "reason"
    )


def bbox_filter(records: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Records whose two coordinates are decimal numbers inside the box; no other rule."""
    p = _parsed(records)
    numeric = (F.col("raw_lat").isNotNull() & F.col("raw_lng").isNotNull()
               & ~_coord_bad("lat") & ~_coord_bad("lng"))
    return p.where(numeric & in_box(F.col("num_lat"), F.col("num_lng"), settings)).select(
        "poll_id", "page_no", "record_no", F.col("num_lat").alias("latitude"), F.col("num_lng").alias("longitude"))


def snapshot_split(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(history facts, station updates) of accepted records; facts carry the poll time."""
    facts = clean.select(
        "poll_id", "page_no", "record_no", "station_id", "parking_bike_count", "rack_total_count",
        F.col("polled_at").alias("recorded_at"),
    )
    updates = clean.select(
        "poll_id", "page_no", "record_no", "station_id", "station_name", "latitude", "longitude",
        "rack_total_count",
    )
    return facts, updates


def station_validate(stations: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Strict validity of stored stations: fields present, inside the box, racks above 0."""
    missing = F.lit(False)
    for c in ("station_id", "station_name", "latitude", "longitude", "rack_total_count"):
        missing = missing | F.col(c).isNull()
    lat, lng = F.col("latitude"), F.col("longitude")
    outside = ~(lat.between(settings.lat_min, settings.lat_max) & lng.between(settings.lng_min, settings.lng_max))
    reason = (
        F.when(missing, F.lit("missing"))
        .when(outside, F.lit("out_of_bounds"))
        .when(F.col("rack_total_count") <= 0, F.lit("no_racks"))
    )
    return stations.select("station_id", reason.isNull().alias("is_valid"), reason.alias("reason"))


# Reference SQL (DuckDB) of the strict station check.
STATION_VALIDATE_SQL = """
SELECT station_id, reason IS NULL AS is_valid, reason FROM (
  SELECT station_id, CASE
    WHEN station_id IS NULL OR station_name IS NULL OR latitude IS NULL OR longitude IS NULL
         OR rack_total_count IS NULL THEN 'missing'
    WHEN NOT (latitude BETWEEN 37.0 AND 38.0 AND longitude BETWEEN 126.0 AND 127.5) THEN 'out_of_bounds'
    WHEN rack_total_count <= 0 THEN 'no_racks' END AS reason
  FROM bike_stations)
"""
