"""Exact search for the greatest inner products.

Candidates are dealt to tasks by length and processed from the longest down.  All vectors
are turned so that their first coordinates hold most of their length; the product over
those, plus the product of the remaining lengths (Cauchy-Schwarz), bounds a pair's score.
Only pairs whose bound reaches a query's k-th best so far are multiplied out, in whole
numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.llm.common import saved
from pedalgrid.llm.vectors import best_of, by_size, matrix, packed_vectors, products

#: Coordinates multiplied before the bound is tried, and candidates handled together.
FIRST, ROWS = 24, 1024


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, vector: ``floor(scale * x)`` of each component, and its length.  Rows without id
    and vectors that are null or hold null or non-finite components are left out."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.zeros(batch.num_rows)
            for at, x in by_size(batch.column("vector")):
                length[at] = _lengths(x)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(length)], ["vec_id", "vector", "length"])

    packed = packed_vectors(vectors.filter("vec_id is not null"), change=lambda x: np.floor(scale * x))
    return packed.mapInArrow(measured, "vec_id long, vector binary, length double")


def _lengths(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.linalg.norm(x, axis=1)


def _turn(vectors: DataFrame, size: int) -> np.ndarray:
    """The axes of all vectors, those with most of their length first."""
    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = matrix(batch.column(0).to_pylist(), size)
            x = x[_lengths(x) < 1e100]  # any axes give right results; squares of longer ones overflow
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], ["at", "value"])

    sums = vectors.filter(F.length("vector") == 8 * size).select("vector").mapInArrow(squares, "at int, value double")
    rows = sums.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()  # size x size numbers
    _, axes = np.linalg.eigh(np.array([r.value for r in rows] or [0.0] * size * size).reshape(size, size))
    return axes[:, ::-1]


class Best:
    """The k best candidates of each query so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.turned = self.vectors @ axes
        self.length, self.rest = _lengths(self.turned), _lengths(self.turned[:, FIRST:])
        self.least = np.full(len(ids), -np.inf)  # just below a query's k-th best score
        self.found = np.zeros((3, 0), np.int64)  # query's number, score, candidate

    def add(self, ids: np.ndarray, x: np.ndarray, axes: np.ndarray) -> None:
        length = _lengths(x)
        with np.errstate(over="ignore", invalid="ignore"):  # a bound that can't be computed rules nothing out
            slack = 1e-6 * (1 + self.length.max(initial=0) * length.max(initial=0))
            open_ = np.flatnonzero(~(self.length * length.max(initial=0) + slack < self.least))
            turned = x @ axes
            bound = self.turned[open_, :FIRST] @ turned[:, :FIRST].T + np.outer(self.rest[open_], _lengths(turned[:, FIRST:])) + slack
            q, c = np.nonzero(~(bound < self.least[open_, None]))
        q = open_[q]
        score = products(self.vectors, x, q, c)
        good = (score >= self.least[q]) & (self.ids[q] != ids[c])
        self.found = best_of(np.concatenate([self.found, np.stack([q[good], score[good], ids[c[good]]])], 1), self.k)
        rank = np.arange(self.found.shape[1]) - np.searchsorted(self.found[0], self.found[0])
        last = self.found[:, rank == self.k - 1]
        self.least[last[0]] = np.nextafter(last[1].astype(float), -np.inf)


def greatest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, block: int = 8192) -> DataFrame:
    """query_id, rank, vec_id and score: for each query its ``k`` greatest inner products with
    other rows, ties to the smaller vec_id.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on vec_id.  A query
    meets vectors of its own size only, and never its own id.  Queries are handled about
    ``block`` at a time, each block against all rows, so a task holds one block however
    many there are.

    Null vectors and those with null or non-finite components take no part.  An empty vector
    has the product 0 with other empty ones, and a product beyond 64 bits is put at the
    nearer end of their range.  Repeated rows count each; an empty table gives no rows, and
    other columns don't matter.
    """
    every = saved(whole_vectors(vectors, scale), "vectors")
    result = every.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    queries = every.filter(is_query)
    for r in queries.groupBy(F.length("vector").alias("bytes")).count().collect():
        size, blocks = r.bytes // 8, -(-r["count"] // block)
        axes = _turn(every, size)
        same = every.filter(F.length("vector") == r.bytes).repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"))
        same = saved(same, "by_length")
        for part in range(blocks):
            rows = queries.filter((F.length("vector") == r.bytes) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == part)).select("vec_id", "vector").collect()
            asked = every.sparkSession.sparkContext.broadcast((np.array([q.vec_id for q in rows]), matrix([bytes(q.vector) for q in rows], size)))

            def search(batches: Iterator[pa.RecordBatch], asked=asked, axes=axes, size=size) -> Iterator[pa.RecordBatch]:
                best = Best(*asked.value, axes, k)
                for batch in batches:
                    ids, x = batch.column(0).to_numpy(), matrix(batch.column(1).to_pylist(), size)
                    for first in range(0, len(ids), ROWS):
                        best.add(ids[first : first + ROWS], x[first : first + ROWS], axes)
                q, score, vec_id = best.found
                yield pa.RecordBatch.from_arrays([pa.array(best.ids[q], pa.int64()), pa.array(vec_id), pa.array(score)], ["query_id", "vec_id", "score"])

            if rows:
                result = result.union(saved(same.select("vec_id", "vector").mapInArrow(search, result.schema), "greatest"))
            asked.destroy()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return result.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
