"""Tunable constants of the service, gathered in one frozen object.

The defaults are the bike-share service's own: availability band cut points, the
service-area box, daytime hours used for advice, look-back and retention periods.
"""

from __future__ import annotations

from dataclasses import dataclass


# Band names, Korean labels, emoji and map colours, highest band first.
BANDS = (
    ("high", "여유", "🟩", "#28a745"),
    ("medium", "보통", "🟨", "#ffc107"),
    ("low", "부족", "🟧", "#fd7e14"),
    ("critical", "거의 불가능", "🟥", "#dc3545"),
)
# The band shown for a heatmap cell with no samples.
UNKNOWN_BAND = ("unknown", "데이터 없음", "⬜", None)
# Korean weekday names, Monday first (weekday 0 is Monday).
DAY_NAMES = ("월요일", "화요일", "수요일", "목요일", "금요일", "토요일", "일요일")


@dataclass(frozen=True)
class Settings:
    """Parameters shared by the operators."""

    # Lower bounds of the high, medium and low bands, as a fraction of capacity.
    high_threshold: float = 0.6
    medium_threshold: float = 0.3
    low_threshold: float = 0.1
    # Service-area box, ends included.
    lat_min: float = 37.0
    lat_max: float = 38.0
    lng_min: float = 126.0
    lng_max: float = 127.5
    # Daytime hours considered when suggesting rental hours (inclusive).
    day_start_hour: int = 7
    day_end_hour: int = 22
    suggested_hours: int = 3
    # Statistics look-back and history retention, in days.
    lookback_days: int = 7
    retention_days: int = 7
    # Polls are scheduled every this many minutes.
    poll_minutes: int = 30
    # Feed page size: a page with fewer records ends the poll.
    page_size: int = 1000
    # Mean earth radius used for distances, in km.
    earth_radius_km: float = 6371.0


DEFAULT_SETTINGS = Settings()
