"""Explicit schemas of every stored table, landed input and nested result.

Nothing is inferred: each read passes one of these, so a drifted file fails loudly
instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

STATIONS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("latitude", T.DecimalType(10, 7)),
    T.StructField("longitude", T.DecimalType(10, 7)),
    T.StructField("rack_total_count", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("parking_bike_count", T.IntegerType()),
    T.StructField("rack_total_count", T.IntegerType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

STATS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("avg_availability", T.DecimalType(7, 2)),
    T.StructField("avg_parking_count", T.DecimalType(12, 2)),
    T.StructField("sample_count", T.LongType()),
    T.StructField("last_updated", T.TimestampNTZType()),
])

FEED_PAGES = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

FEED_MESSAGES = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("msg_timestamp", T.TimestampNTZType()),
    T.StructField("topic", T.StringType()),
])

ROUTE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("route", T.StringType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("radius_km", T.DoubleType()),
    T.StructField("result_limit", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("hours", T.IntegerType()),
])

STATION_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("new_station_id", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
])

TABLES = {
    "bike_stations": STATIONS,
    "status_history": HISTORY,
    "availability_stats": STATS,
    "feed_pages": FEED_PAGES,
    "feed_messages": FEED_MESSAGES,
    "route_requests": ROUTE_REQUESTS,
    "station_changes": STATION_CHANGES,
}

# The envelope of a feed page.  Records stay raw JSON text here and are parsed one by
# one, so that a malformed element spoils only itself, not its page.
PAGE_BODY = T.StructType([
    T.StructField("RESULT", T.StructType([T.StructField("CODE", T.StringType())])),
    T.StructField("rentBikeStatus", T.StructType([
        T.StructField("row", T.ArrayType(T.StringType())),
    ])),
])

RAW_RECORD = T.MapType(T.StringType(), T.StringType())

# The JSON value of a topic message.
MESSAGE_VALUE = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("bikes_available", T.IntegerType()),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

# One hourly heatmap cell as nested in documents.
CELL = T.StructType([
    T.StructField("hour", T.IntegerType()),
    T.StructField("avg_available", T.DoubleType()),
    T.StructField("avg_ratio", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("status_label", T.StringType()),
    T.StructField("status_emoji", T.StringType()),
    T.StructField("sample_count", T.LongType()),
])
CELL_FIELDS = [f.name for f in CELL.fields]
