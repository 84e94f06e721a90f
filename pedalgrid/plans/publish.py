"""Publishing raw feed records as keyed topic messages.

One message per raw record of an accepted page, uncleaned: the key is the station id
as sent, the value a JSON object carrying every field (nulls included) and the poll
time to the microsecond.  A record whose count or coordinate text is not a number is
skipped, not allowed to stop the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalgrid.functions.text import strip_unicode
from pedalgrid.operators.cleaning import BIKES, FLOAT_TEXT, ID, INT_TEXT, LAT, LNG, NAME, RACKS

MESSAGE_COLUMNS = ["poll_id", "page_no", "record_no", "msg_key", "station_id", "station_name",
                   "bikes_available", "capacity", "lat", "lng", "timestamp"]
VALUE_FIELDS = ["station_id", "station_name", "bikes_available", "capacity", "lat", "lng", "timestamp"]
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _has(key):
    return F.coalesce(F.map_contains_key("record", F.lit(key)), F.lit(False))


def _val(key):
    return F.try_element_at("record", F.lit(key))


def _count(key):
    text = strip_unicode(_val(key))
    parsed = text.try_cast("int")
    ok = ~_has(key) | (text.rlike(INT_TEXT) & parsed.isNotNull())
    return F.when(_has(key), parsed).otherwise(F.lit(0)), ok


def _coordinate(key):
    raw = _val(key)
    text = strip_unicode(raw)
    empty = raw.isNull() | (raw == "")
    parsed = text.try_cast("double")
    ok = empty | (text.rlike(FLOAT_TEXT) & parsed.isNotNull())
    return F.when(empty, F.lit(None).cast("double")).otherwise(parsed), ok


def message_publish(records: DataFrame) -> DataFrame:
    """Messages of raw records ``(poll_id, polled_at, page_no, record_no, record)``."""
    bikes, bikes_ok = _count(BIKES)
    racks, racks_ok = _count(RACKS)
    lat, lat_ok = _coordinate(LAT)
    lng, lng_ok = _coordinate(LNG)
    sid = _val(ID)
    return records.where(bikes_ok & racks_ok & lat_ok & lng_ok).select(
        "poll_id", "page_no", "record_no",
        F.when(sid.isNull() | (sid == ""), F.lit(None).cast("string")).otherwise(sid).alias("msg_key"),
        sid.alias("station_id"),
        _val(NAME).alias("station_name"),
        bikes.alias("bikes_available"),
        racks.alias("capacity"),
        lat.alias("lat"), lng.alias("lng"),
        F.col("polled_at").alias("timestamp"),
    )


def message_records(messages: DataFrame) -> DataFrame:
    """The ``key``/``value`` pair written to the topic (or a folder) for each message."""
    value = F.to_json(F.struct(*[F.col(c) for c in VALUE_FIELDS]), JSON_OPTIONS)
    return messages.select(F.col("msg_key").alias("key"), value.alias("value"))


def write_messages(messages: DataFrame, path: str) -> None:
    """Write keyed JSON messages to a folder (one JSON-lines record per message)."""
    message_records(messages).write.mode("overwrite").json(path)
