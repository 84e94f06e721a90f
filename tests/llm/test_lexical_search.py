"""Ranked search against a plain loop over documents and terms made up for these tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from pedalgrid.llm import lexical_search
from pedalgrid.llm.lexical_search import rank_documents, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    words = np.array([f"w{k}" for k in range(300)] + ["É", "straße", "你好", "A-B", "x_y", "Ω"])
    odds = 1 / np.arange(1, len(words) + 1)
    made = [" ".join(rng.choice(words, int(n), p=odds / odds.sum())) for n in rng.integers(1, 120, 400)]
    return [None, "", " \n--", *made, *made[:20], " ".join(rng.choice(words, 20_000)), "w1 " * 5000]


def _expected(docs, items, k):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n, total = len(counts), sum(size for *_, size in counts)
    holders = Counter(t for _, c, _ in counts for t in c)
    for item, text in set(items):
        found = []
        for i, c, size in counts:
            m = 100 - 90 + 90 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(_terms(text)) if c[t])
            if score > 0 and i is not None:
                found.append((-score, i))
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1))


@pytest.mark.parametrize("block", [1000, 7])
def test_ranks_equal_a_plain_loop(spark, texts, block, monkeypatch):
    monkeypatch.setattr(lexical_search, "BUCKET", 32)
    monkeypatch.setattr(lexical_search, "FIRST", 16)
    docs = [*enumerate(texts), (None, "w1 w2 w3"), (9, texts[9])]
    items = [(k, t) for k, t in enumerate([*texts[3:30], None, "", "nowhere", "w5", "w1 w1 W1 É é"])]
    items += [items[4], (77, "w200 w201")]
    tables = (spark.createDataFrame([(i, t, 1, 2, 3) for i, t in docs], "doc_id long, text string, size int, terms int, length int").repartition(3),
              spark.createDataFrame([(i, t, 0) for i, t in [*items, (None, "w1")]], "item_id int, text string, rank int"))
    got = rank_documents(*tables, k=10, block=block).collect()
    assert sorted(map(tuple, got)) == sorted(_expected(docs, items, 10))


def test_terms_keep_characters_beyond_ascii():
    for text in ("Ab-1 é_É\x00z y", "  ", "İI İ", "a b,c"):
        assert [t.decode() for t in terms(text.encode())] == _terms(text)


def test_empty_search_tables(spark):
    docs, items = spark.createDataFrame([(1, "w")], "doc_id long, text string"), spark.createDataFrame([(1, "w")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert rank_documents(docs, items.withColumn("text", items.text.substr(5, 1))).count() == 0
