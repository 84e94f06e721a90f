"""A plain-Python statement of the feed rules, used as a brute-force check.

It walks the landed pages row by row with the standard json module; the Spark jobs
must give exactly the same rows.
"""

from __future__ import annotations

import json
import re

PAGE_SIZE = 1000
INT_TEXT = re.compile(r"[+-]?[0-9]+")
FLOAT_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(nan|inf|infinity)", re.I)
FIELDS = ("stationId", "stationName", "stationLatitude", "stationLongitude", "rackTotCnt", "parkingBikeTotCnt")


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def latest_pages(rows):
    best = {}
    for r in rows:
        k = (r["poll_id"], r["page_no"])
        if k not in best or r["landed_at"] > best[k]["landed_at"]:
            best[k] = r
    return best


def parse(body):
    try:
        doc = json.loads(body, parse_int=str, parse_float=str)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def audit(rows):
    out = {}
    by_poll = {}
    for (poll, page), r in latest_pages(rows).items():
        doc = parse(r["body"])
        recs = None
        if doc is None:
            outcome = "bad_json"
        else:
            env = doc.get("rentBikeStatus")
            recs = env.get("row") if isinstance(env, dict) else None
            recs = recs if isinstance(recs, list) else None
            res = doc.get("RESULT")
            code = res.get("CODE") if isinstance(res, dict) else None
            if code is not None and code != "INFO-000":
                outcome = "error"
            elif recs is None:
                outcome = "no_envelope"
            elif len(recs) == 0:
                outcome = "empty"
            elif len(recs) < PAGE_SIZE:
                outcome = "short"
            else:
                outcome = "full"
        out[(poll, page)] = {"row": r, "outcome": outcome, "recs": recs}
        by_poll.setdefault(poll, []).append(page)
    for poll, pages in by_poll.items():
        ok = True
        for i, page in enumerate(sorted(pages)):
            e = out[(poll, page)]
            e["accepted"] = ok and page == i + 1 and e["outcome"] in ("full", "short")
            ok = ok and page == i + 1 and e["outcome"] == "full"
    return out


def records(rows, accepted_only=True):
    for (poll, page), e in sorted(audit(rows).items()):
        if accepted_only and not e["accepted"]:
            continue
        for i, rec in enumerate(e["recs"] or []):
            m = {k: _text(v) for k, v in rec.items()} if isinstance(rec, dict) else None
            yield poll, e["row"]["polled_at"], page, i, m


def _strip(s):
    return s.strip()


def verdict(m):
    """(reason or None, typed values) of one raw record map."""
    m = m or {}
    if "stationId" not in m or (m["stationId"] is not None and _strip(m["stationId"]) == ""):
        return "missing_id", None
    if any(k in m and m[k] is None for k in FIELDS):
        return "null_field", None
    vals = {}
    for k in ("rackTotCnt", "parkingBikeTotCnt"):
        if k in m:
            t = _strip(m[k])
            if not INT_TEXT.fullmatch(t) or not -2**31 <= int(t) < 2**31:
                return "bad_number", None
            vals[k] = int(t)
        else:
            vals[k] = 0
    for k in ("stationLatitude", "stationLongitude"):
        if k in m:
            t = _strip(m[k])
            if not FLOAT_TEXT.fullmatch(t):
                return "bad_number", None
            vals[k] = float(t)
        else:
            vals[k] = None
    lat, lng = vals["stationLatitude"], vals["stationLongitude"]
    if lat is None or lng is None or lat != lat or lng != lng or not (37.0 <= lat <= 38.0) \
            or not (126.0 <= lng <= 127.5):
        return "out_of_bounds", None
    return None, (_strip(m["stationId"]), _strip(m["stationName"]) if "stationName" in m else "", lat, lng,
                  vals["rackTotCnt"], vals["parkingBikeTotCnt"])
