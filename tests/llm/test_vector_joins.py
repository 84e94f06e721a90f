"""Hard negatives and vector duplicates against brute force, on vectors made up for these tests."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalgrid.llm.hard_negatives import hard_negatives, pairs_above
from pedalgrid.llm.vector_duplicates import vector_duplicates
from pedalgrid.llm.vectors import products

#: Columns beside the needed ones carry names that the operators use inside.
SCHEMA = "vec_id long, embedding array<double>, label int, vector string, kind string, score string"


def _rows(seed: int, n: int, size: int = 12) -> list[tuple]:
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, size))
    x[n // 2 :] = x[: n - n // 2] + rng.normal(size=(n - n // 2, size)) * 0.05  # near copies
    x[n // 4 : n // 3] = x[0]  # and exact ones
    odd = [None, [], [0.0] * size, [None, *[1.0] * (size - 1)], [float("nan")] * size, [1.0, 2.0], [2.0, 4.0],
           [1e8] * size, [-1e8] * size, [1e200] * size, [1e-200] * size, [1e308] * size]
    rows = [(k, [float(v) for v in row], k % 3 if k % 11 else None) for k, row in enumerate(x)]
    rows += [(n + k, v, k % 2) for k, v in enumerate(odd)]
    rows += [rows[5], rows[6], (None, rows[7][1], 1), (n + 40, rows[2][1], 2), (n + 41, None, None)]
    return [(*row, "v", "k", "s") for row in rows]


def _whole(vector):
    if vector is None or any(v is None or not np.isfinite(v) or not np.isfinite(256 * v) for v in vector):
        return None
    return [int(np.floor(256 * v)) for v in vector]


def _product(a, b):
    return min(max(sum(x * y for x, y in zip(a, b, strict=True)), -(2**63)), 2**63 - 1)


@pytest.mark.parametrize("block", [2048, 3])
def test_hard_negatives_equal_brute_force(spark, block):
    rows = _rows(1, 120)
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0, 3, 4, block=block).collect()
    known = [(i, _whole(v), label) for i, v, label, *_ in rows if i is not None and label is not None and _whole(v) is not None]
    want = []
    for a, x, label in {(i, tuple(v), y) for i, v, y in known if i % 10 == 0}:
        others = sorted((-_product(x, v), i, y) for i, v, y in known if i != a and len(v) == len(x))
        for s, p, _ in [o for o in others if o[2] == label][:3]:
            window = [o for o in others if o[2] != label and 30 * -s <= 100 * -o[0] <= 90 * -s][:4]
            want += [(a, p, rank, i, -s, -score) for rank, (score, i, _) in enumerate(window, 1)]
    assert sorted(map(tuple, got)) == sorted(want) and want


def test_no_pair_above_its_threshold_is_pruned():
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=(40, 50)) * rng.uniform(0, 3, (40, 1)), rng.normal(size=(300, 50)) * rng.uniform(0, 3, (300, 1))
    for least in (0.0, 5.0, 20.0, 60.0):
        i, j = pairs_above(a, np.full(40, least), b)
        assert set(zip(*np.nonzero(a @ b.T >= least), strict=True)) <= set(zip(i, j, strict=True))
        assert len(i) == len(set(zip(i, j, strict=True)))
    assert len(i) < 1200


def test_products_stay_exact_beyond_doubles():
    a, b = np.array([[2.0**40 + 1, 3.0], [1e150, 0.0]]), np.array([[2.0**20 + 1, 1.0], [-1e150, 1.0]])
    got = products(a, b, np.array([0, 1, 1]), np.array([0, 0, 1]))
    assert list(got) == [(2**40 + 1) * (2**20 + 1) + 3, 2**63 - 1, -(2**63)]


def _groups(rows, least):
    """n_links and component of each usable row, by plain loops."""
    known = [(i, np.array(v, float) / max(map(abs, v)), y) for i, v, y, *_ in rows
             if i is not None and y is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links, around = [0] * len(known), defaultdict(set)
    for p, (i, a, y) in enumerate(known):
        for q, (j, b, z) in enumerate(known):
            if p != q and y == z and len(a) == len(b) and a @ b >= least * np.linalg.norm(a) * np.linalg.norm(b):
                links[p] += 1
                around[i].add(j)
    found = []
    for (i, *_), n in zip(known, links, strict=True):
        seen, todo = {i}, [i]
        while todo:
            new = around[todo.pop()] - seen
            seen |= new
            todo += new
        found.append((i, n, min(seen)))
    return found


def test_vector_duplicates_equal_brute_force(spark):
    rows = _rows(3, 240)
    got = vector_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    want = _groups(rows, 0.98)
    want += [(r[0], 0, r[0]) for r in rows if r[0] is None or r[0] not in {w[0] for w in want}]
    def order(row):
        return tuple((v is None, v) for v in row)

    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in got), key=order) == sorted(want, key=order)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert max(n for _, n, _ in want) > 5


def test_a_bucket_of_many_blocks_keeps_all_links(spark, monkeypatch):
    """Near copies that all share their buckets, compared in blocks of about eight."""
    monkeypatch.setattr("pedalgrid.llm.vector_duplicates.BLOCK", 8)
    rng = np.random.default_rng(5)
    centre = rng.normal(size=32)
    rows = [(k, [float(v) for v in centre + rng.normal(size=32) * 0.12], 1, "", "", "") for k in range(150)]
    got = vector_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == sorted(_groups(rows, 0.98))


def test_empty_vector_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    assert vector_duplicates(empty).count() == 0
