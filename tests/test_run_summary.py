"""run_summary against the poll-by-poll reference applied to the latest poll alone."""

from conftest import data_root
from ingest_reference import run
from pedalgrid import jobs


def test_run_summary_matches_reference(spark):
    d = f"{data_root()}/sf0.01"
    pages = [r.asDict() for r in spark.read.parquet(f"{d}/feed_pages.parquet").collect()]
    latest = max(pages, key=lambda r: (r["polled_at"], r["poll_id"]))
    mine = [r for r in pages if r["poll_id"] == latest["poll_id"]]
    summary, tables = run(d, mine)
    (poll, t, fetched, accepted, saved, _written, expired, remaining, _failed), = summary
    a = t.replace(minute=t.minute - t.minute % 30, second=0, microsecond=0)
    in_slot = sum(1 for r in tables["availability_stats"] if r[1] == a.hour and r[2] == a.weekday())
    got = jobs.run_summary(spark, d).collect()
    assert len(got) == 1
    assert tuple(got[0]) == (poll, fetched, accepted, saved, in_slot, len(tables["availability_stats"]),
                             expired, remaining)
