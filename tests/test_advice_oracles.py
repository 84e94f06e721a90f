"""Advice jobs against their reference SQL."""

import pytest

from conftest import assert_same_rows, data_root, duck, rows_of
from pedalgrid import jobs
from pedalgrid.operators import recommend

CASES = [
    ("best_avoid_hours", jobs.best_avoid_hours, recommend.BEST_AVOID_HOURS_SQL),
    ("recommend_typical", jobs.recommend_typical, recommend.RECOMMEND_TYPICAL_SQL),
    ("recommend_live", jobs.recommend_live, recommend.RECOMMEND_LIVE_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, sql, dataset):
    tables = f"{data_root()}/{dataset}"
    cols, expected = duck(tables, sql)
    got = rows_of(job(spark, tables), cols)
    assert_same_rows(got, expected, name)
