"""Time slots: weekday with Monday 0, hour, and flooring to the poll grid."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday(ts: Column) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(ts)


def floor_minutes(ts: Column, minutes: int) -> Column:
    """Floor a timestamp_ntz to a multiple of ``minutes`` within its hour.

    Built from the wall-clock fields, so no session time zone is involved (truncating
    through a zoned timestamp would move times that fall in a daylight-saving gap).
    """
    m = F.minute(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                m - F.pmod(m, F.lit(minutes)), F.lit(0))


def floor_hour(ts: Column) -> Column:
    """The start of a timestamp_ntz's hour (wall clock, no time zone)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def ntz(t: datetime) -> Column:
    """A timestamp_ntz literal (never shifted by the session time zone)."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def since_filter(history, since: datetime):
    """``recorded_at >= since``, plus the same bound on ``recorded_date`` when the frame
    carries that partition column, so a partitioned table skips whole days."""
    cond = F.col("recorded_at") >= ntz(since)
    if "recorded_date" in history.columns:
        cond = cond & (F.col("recorded_date") >= F.lit(since.date()))
    return cond


def weekday_filter(history, weekdays):
    """Rows on the given weekdays (Monday 0); prunes date partitions when present."""
    days = sorted(set(weekdays))
    cond = weekday(F.col("recorded_at")).isin(days)
    if "recorded_date" in history.columns:
        cond = cond & weekday(F.col("recorded_date")).isin(days)
    return cond
