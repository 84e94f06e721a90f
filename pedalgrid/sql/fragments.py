"""Shared SQL fragments for the reference queries."""

from __future__ import annotations


def band(ratio: str, missing: str | None = None) -> str:
    """CASE expression of the availability band of a ratio expression."""
    head = f"WHEN ({ratio}) IS NULL THEN '{missing}' " if missing else ""
    return (f"CASE {head}WHEN ({ratio}) >= 0.6 THEN 'high' WHEN ({ratio}) >= 0.3 THEN 'medium' "
            f"WHEN ({ratio}) >= 0.1 THEN 'low' ELSE 'critical' END")


def label(status: str) -> str:
    return (f"CASE {status} WHEN 'high' THEN '여유' WHEN 'medium' THEN '보통' WHEN 'low' THEN '부족' "
            f"WHEN 'critical' THEN '거의 불가능' WHEN 'unknown' THEN '데이터 없음' ELSE '알 수 없음' END")


def emoji(status: str) -> str:
    return (f"CASE {status} WHEN 'high' THEN '🟩' WHEN 'medium' THEN '🟨' WHEN 'low' THEN '🟧' "
            f"WHEN 'critical' THEN '🟥' ELSE '⬜' END")


def colour(status: str) -> str:
    return (f"CASE {status} WHEN 'high' THEN '#28a745' WHEN 'medium' THEN '#ffc107' "
            f"WHEN 'low' THEN '#fd7e14' WHEN 'critical' THEN '#dc3545' END")


def fmt(x: str, places: int) -> str:
    """printf-style rounding of a double, read back as a double."""
    return f"printf('%.{places}f', ({x}))::DOUBLE"


def ratio(bikes: str, racks: str) -> str:
    return f"CASE WHEN {racks} > 0 THEN ({bikes})::DOUBLE / ({racks}) ELSE 0.0 END"


def rate(bikes: str, racks: str) -> str:
    """Stored rate, exactly: integer hundredths rounded half away from zero."""
    b, r = bikes, racks
    hundredths = (f"(CASE WHEN {b} >= 0 THEN (2 * ({b})::BIGINT * 10000 + {r}) // (2 * {r}) "
                  f"ELSE -((2 * (-({b}))::BIGINT * 10000 + {r}) // (2 * {r})) END)")
    return f"CASE WHEN {r} > 0 THEN CAST({hundredths} AS DECIMAL(18,0)) / 100 ELSE 0 END::DECIMAL(7,2)"


def weekday(ts: str) -> str:
    return f"(isodow({ts}) - 1)"


def half_away_div(num: str, den: str) -> str:
    """Integer num / den rounded half away from zero (den > 0)."""
    return f"(CASE WHEN {num} >= 0 THEN (2 * {num} + {den}) // (2 * {den}) ELSE -((2 * (-{num}) + {den}) // (2 * {den})) END)"


def rate_hundredths(bikes: str, racks: str) -> str:
    """Stored rate in integer hundredths of a percent (0 unless racks are above 0)."""
    return f"(CASE WHEN {racks} > 0 THEN {half_away_div(f'({bikes})::BIGINT * 10000', racks)} ELSE 0 END)"


def hundredths_to_decimal(x: str, ddl: str) -> str:
    return f"(CAST({x} AS DECIMAL(18,0)) / 100)::{ddl}"
