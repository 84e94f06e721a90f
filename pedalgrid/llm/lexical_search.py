"""Ranked search of documents for the words of whole questions, exact to the last digit.

A document is a vector of impacts, one for each asked term that it holds; a question is a
vector of term weights; a score is their inner product.  Documents are ordered by the
length of their vectors and handled in buckets of similar length.  By Cauchy-Schwarz a
bucket can be passed over for a question whose k-th best score is already out of its reach.
Inside, the question's heaviest terms are added up first, and the greatest impact that the
bucket has of each other term bounds the rest.  What survives is scored in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.llm.common import saved, slices, utf8
from pedalgrid.llm.vectors import best_of

#: Documents in a bucket, and those that the first thresholds are taken from.
BUCKET, FIRST = 2048, 512

#: ASCII letters in lower case and digits; every other ASCII character ends a term.
TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: longest runs of ASCII letters, digits and other characters
    beyond ASCII, with A-Z in lower case."""
    return text.translate(TERM_BYTES).split()


@dataclass
class Questions:
    """Numbers and weights of the terms of each question of a block, heaviest first."""

    numbers: list[np.ndarray]
    weights: list[np.ndarray]

    def search(self, buckets: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], k: int, least: np.ndarray) -> np.ndarray:
        """The ``k`` best documents of each question that score ``least`` or more: question, score, doc_id.

        A bucket is the doc_ids and, for each impact, document's place, term and impact.
        """
        least, best = least.copy(), np.zeros((3, 0), np.int64)
        length = np.array([np.linalg.norm(w) for w in self.weights])
        for ids, place, term, value in buckets:
            order = np.argsort(term, kind="stable")
            place, term, value = place[order], term[order], value[order]
            longest = math.sqrt(np.bincount(place, value.astype(float) ** 2).max(initial=0))
            new = [best]
            for q in np.flatnonzero(length * longest * (1 + 1e-9) >= least):
                found = self._bucket(q, len(ids), place, term, value, least[q])
                new.append(np.stack([np.full(len(found[0]), q), found[1], ids[found[0]]]))
            best = best_of(np.concatenate(new, 1), k)
            last = best[:, np.arange(best.shape[1]) - np.searchsorted(best[0], best[0]) == k - 1]
            least[last[0]] = np.maximum(least[last[0]], last[1])
        return best

    def _bucket(self, q: int, n: int, place: np.ndarray, term: np.ndarray, value: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of a bucket's documents that score ``least`` or more for question ``q``."""
        numbers, weights = self.numbers[q], self.weights[q]
        start, end = np.searchsorted(term, numbers), np.searchsorted(term, numbers, "right")
        most = np.array([w * value[a:b].max(initial=0) for w, a, b in zip(weights, start, end)], np.int64)
        after = most[::-1].cumsum()[::-1]  # the most that a term and those behind it can add
        score, open_ = np.zeros(n, np.int64), None
        for at, (w, a, b) in enumerate(zip(weights, start, end)):
            if open_ is None and after[at] < least:  # documents without any of the terms so far can't reach the threshold
                open_ = score + after[at] >= least
            docs, add = place[a:b], w * value[a:b]
            if open_ is not None:
                docs, add = docs[open_[docs]], add[open_[docs]]
            score[docs] += add  # a term has one impact in a document
        good = np.flatnonzero(score >= least)
        return good, score[good]


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, size in terms, and which terms of ``vocabulary`` each document holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in slices(batches):
            sizes, held, times = [], [], []
            for text in utf8(batch.column("text")):
                words = terms(text)
                found, n = np.unique(np.array([k for k in map(number, words) if k is not None], "<i4"), return_counts=True)
                sizes.append(len(words))
                held.append(found.tobytes())
                times.append(n.astype("<i8").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(held, pa.binary()), pa.array(times, pa.binary())],
                                             ["doc_id", "size", "terms", "times"])

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, size long, terms binary, times binary")
    return saved(counted.filter("size > 0"), "term-counts")


def _holders(counted: DataFrame, n: int) -> np.ndarray:
    """In how many documents each of ``n`` terms occurs."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), "<i4"), minlength=n)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n)), pa.array(total)], ["term", "n"])

    holders = np.zeros(n, np.int64)
    for r in counted.select("terms").mapInArrow(add, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        holders[r.term] = r.n
    return holders


def _impacts(counted: DataFrame, docs: int, total: int) -> DataFrame:
    """doc_id, terms, their impacts, and the length of each document's vector of impacts."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, impacts = [], []
            for size, times in zip(batch.column("size").to_pylist(), batch.column("times").to_pylist(), strict=True):
                times = np.frombuffer(times, "<i8")
                value = 1_000_000_000 * times // (1000 * times + 8 * (10 + 90 * size * docs // total))
                length.append(float(np.linalg.norm(value)))
                impacts.append(value.astype("<i4").tobytes())  # below a million each
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("terms"), pa.array(impacts, pa.binary()), pa.array(length, pa.float64())],
                                             ["doc_id", "terms", "impacts", "length"])

    named = counted.filter("doc_id is not null and length(terms) > 0")
    return saved(named.mapInArrow(weigh, "doc_id long, terms binary, impacts binary, length double"), "impacts")


def _best(impacts: DataFrame, questions: Questions, k: int, least: np.ndarray) -> DataFrame:
    """question, rank, doc_id and score of the ``k`` best documents that score ``least`` or more."""
    shared = impacts.sparkSession.sparkContext.broadcast((questions, least))

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in slices(batches, BUCKET):
            held, value = batch.column("terms").to_pylist(), batch.column("impacts").to_pylist()
            place = np.repeat(np.arange(len(held)), [len(t) // 4 for t in held])
            yield batch.column("doc_id").to_numpy(), place, np.frombuffer(b"".join(held), "<i4"), np.frombuffer(b"".join(value), "<i4").astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        questions, least = shared.value
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in questions.search(buckets(batches), k, least)], ["question", "score", "doc_id"])

    rank = F.row_number().over(Window.partitionBy("question").orderBy(F.desc("score"), "doc_id"))
    found = impacts.select("doc_id", "terms", "impacts").mapInArrow(search, "question long, score long, doc_id long")
    result = saved(found.withColumn("rank", rank).filter(F.col("rank") <= k), "ranked")
    shared.destroy()
    return result


def _ranked(docs: DataFrame, rows: list, k: int) -> DataFrame | None:
    """item_id, rank, doc_id and score for one block of items."""
    words = [sorted(set(terms((r.text or "").encode()))) for r in rows]
    vocabulary = {w: n for n, w in enumerate(sorted({w for item in words for w in item}))}
    counted = _counted(docs, vocabulary)
    n, total = counted.agg(F.count("*"), F.sum("size")).first()
    if not n or not vocabulary:
        return None
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in _holders(counted, len(vocabulary))], np.int64)
    numbers = [np.array([vocabulary[w] for w in item], int) for item in words]
    numbers = [item[np.argsort(-weight[item], kind="stable")] for item in numbers]
    questions = Questions(numbers, [weight[item] for item in numbers])
    impacts = _impacts(counted, n, total)

    # The longest vectors give each question a first threshold; vectors out of reach of all go no further.
    least = np.ones(len(rows), np.int64)
    longest = impacts.select("length").orderBy(F.desc("length")).limit(FIRST).agg(F.min("length")).first()[0]
    if longest is None:
        return None
    for r in _best(impacts.filter(F.col("length") >= longest), questions, k, least).filter(F.col("rank") == k).collect():  # one for each item of the block
        least[r.question] = r.score
    reach = [np.linalg.norm(w) for w in questions.weights]
    needed = min((s / r for s, r in zip(least, reach) if r), default=math.inf) * (1 - 1e-9)
    near = impacts.filter(F.col("length") >= float(needed)).repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length"))
    names = docs.sparkSession.createDataFrame([(k, r.item_id) for k, r in enumerate(rows)], "question long, item_id long")
    return _best(near, questions, k, least).join(F.broadcast(names), "question").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block: int = 1000) -> DataFrame:
    """The ``k`` documents that fit each item best: item_id, rank, doc_id and score, all above 0.

    ``docs`` has doc_id and text, ``items`` item_id and text; ids are whole numbers and other
    columns don't matter.  Equal scores go by doc_id.  A term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))``
    for N documents with terms, df of them with this one.  It counts, once for each item,
    ``10**9 * tf div (1000 * tf + 8 * m)`` times, where a document with tf occurrences among n
    terms has m = 10 + 90 n N div L, and L is the number of all terms.

    Null and empty texts hold no terms: such an item has no rows.  Repeated documents each
    count and rank; those without id count only.  Of equal items one is ranked, items
    without id are not.  Empty tables give no rows.  Items are handled about ``block`` at a
    time, each block against all documents.
    """
    items = items.select(F.col("item_id").cast("long"), "text").filter("item_id is not null").distinct()
    blocks = -(-items.count() // block)
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == part).orderBy("item_id", "text").collect()
        ranked = _ranked(docs, rows, k) if rows else None
        result = result if ranked is None else result.union(ranked)
    return result
