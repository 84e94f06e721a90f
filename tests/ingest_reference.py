"""Poll-by-poll reference of the ingestion cycle in DuckDB.

Applies each poll exactly as the service did, one statement at a time, so the
set-based Spark job can be compared with the literal sequential process.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import duckdb

from feed_reference import audit, records, verdict


def _dec7(x: float) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal("1e-7"), rounding=ROUND_HALF_UP)


def run(tables_dir: str, page_rows: list[dict]):
    con = duckdb.connect()
    for t in ("bike_stations", "status_history", "availability_stats"):
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    pages = audit(page_rows)
    fetched, polled = {}, {}
    for (p, _), e in pages.items():
        polled[p] = e["row"]["polled_at"]
        fetched[p] = fetched.get(p, 0) + (len(e["recs"]) if e["accepted"] else 0)
    clean = {}
    for p, _, g, i, m in records(page_rows):
        reason, vals = verdict(m)
        if reason is None:
            clean.setdefault(p, []).append((g, i, vals))
    next_id = con.execute("SELECT COALESCE(MAX(id), 0) + 1 FROM status_history").fetchone()[0]
    summary = []
    for p in sorted(polled, key=lambda q: (polled[q], q)):
        t = polled[p]
        acc = sorted(clean.get(p, []))
        if not acc:
            remaining = con.execute("SELECT COUNT(*) FROM status_history").fetchone()[0]
            summary.append((p, t, fetched[p], 0, 0, 0, 0, remaining, True))
            continue
        a = t.replace(minute=t.minute - t.minute % 30, second=0, microsecond=0)
        last = {}
        for _, _, v in acc:
            last[v[0]] = v
        for sid, v in last.items():
            row = (v[1], _dec7(v[2]), _dec7(v[3]), v[4], t, sid)
            if con.execute("SELECT COUNT(*) FROM bike_stations WHERE station_id = ?", [sid]).fetchone()[0]:
                con.execute("UPDATE bike_stations SET station_name = ?, latitude = ?, longitude = ?, "
                            "rack_total_count = ?, updated_at = ? WHERE station_id = ?", list(row))
            else:
                con.execute("INSERT INTO bike_stations VALUES (?, ?, ?, ?, ?, ?, ?)",
                            [sid, v[1], _dec7(v[2]), _dec7(v[3]), v[4], t, t])
        for _, _, v in acc:
            con.execute("INSERT INTO status_history VALUES (?, ?, ?, ?, ?, ?)", [next_id, v[0], v[5], v[4], t, t])
            next_id += 1
        since = a - timedelta(days=7)
        con.execute(f"""
            CREATE OR REPLACE TEMP TABLE fresh AS
            SELECT station_id, {a.hour} AS hour_of_day, {a.weekday()} AS day_of_week,
              (CAST(GREATEST(CASE WHEN s >= 0 THEN (2*s + n) // (2*n) ELSE -((2*(-s) + n) // (2*n)) END, 0)
                    AS DECIMAL(18,0)) / 100)::DECIMAL(7,2) AS avg_availability,
              (CAST(CASE WHEN bs >= 0 THEN (2*bs*100 + n) // (2*n) ELSE -((2*(-bs)*100 + n) // (2*n)) END
                    AS DECIMAL(18,0)) / 100)::DECIMAL(12,2) AS avg_parking_count,
              n::BIGINT AS sample_count, ?::TIMESTAMP AS last_updated
            FROM (SELECT station_id, COUNT(*) AS n, SUM(parking_bike_count)::BIGINT AS bs,
                    SUM(CASE WHEN rack_total_count > 0 THEN
                          CASE WHEN parking_bike_count >= 0
                               THEN (2 * parking_bike_count::BIGINT * 10000 + rack_total_count) // (2 * rack_total_count)
                               ELSE -((2 * (-parking_bike_count)::BIGINT * 10000 + rack_total_count)
                                      // (2 * rack_total_count)) END
                        ELSE 0 END) AS s
                  FROM status_history
                  WHERE recorded_at >= ? AND hour(recorded_at) = {a.hour} AND isodow(recorded_at) - 1 = {a.weekday()}
                  GROUP BY station_id)
        """, [a, since])
        written = con.execute("SELECT COUNT(*) FROM fresh").fetchone()[0]
        con.execute("""DELETE FROM availability_stats a USING fresh f WHERE a.station_id = f.station_id
                       AND a.hour_of_day = f.hour_of_day AND a.day_of_week = f.day_of_week""")
        con.execute("INSERT INTO availability_stats SELECT * FROM fresh")
        expired = con.execute("SELECT COUNT(*) FROM status_history WHERE recorded_at < ?", [since]).fetchone()[0]
        con.execute("DELETE FROM status_history WHERE recorded_at < ?", [since])
        remaining = con.execute("SELECT COUNT(*) FROM status_history").fetchone()[0]
        summary.append((p, t, fetched[p], len(acc), len(acc), written, expired, remaining, False))
    tables = {t: con.execute(f"SELECT * FROM {t}").fetchall()
              for t in ("bike_stations", "status_history", "availability_stats")}
    return summary, tables
