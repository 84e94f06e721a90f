"""Hard negatives for contrastive training, by threshold joins.

For an anchor and one of its positives, the useful negatives are rows with another label
that score high, but clearly below the positive: those in a window of scores.  Windows
are filled from the top.  A join finds all rows that reach a threshold; anchors whose
windows aren't full yet come again with a lower one, down to the end of their windows.

Inside a join, a row is indexed only up to the component from which on the length of what
is left can't lift any product over the lowest threshold.  Products grow part by part
over the rows that a part's list holds; a pair is dropped once the lengths of what remains
of both vectors can't close the gap, and the survivors are multiplied out in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.llm.common import saved
from pedalgrid.llm.vectors import best_of, matrix, packed_vectors, products

#: Components added to the products at a time, and rows handled together.
PART, ROWS = 8, 1024


def _left(x: np.ndarray) -> np.ndarray:
    """The length of each vector from every part on, ending with 0."""
    squares = np.pad(np.square(x), ((0, 0), (0, -x.shape[1] % PART))).reshape(len(x), -1, PART).sum(2)
    return np.sqrt(np.pad(squares[:, ::-1].cumsum(1)[:, ::-1], ((0, 0), (0, 1))))


def pairs_above(asked: np.ndarray, least: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all pairs of an asked vector and a row whose product can reach ``least``
    of the asked one; few others are among them."""
    with np.errstate(over="ignore", invalid="ignore"):
        left, row_left = _left(asked), _left(rows)
        slack = 1e-9 * (1 + left[:, 0].max(initial=0) * row_left[:, 0].max(initial=0))
        least = least - slack
        depth = (~(row_left[:, :-1] * left[:, 0].max(initial=0) < least.min(initial=np.inf))).sum(1)  # parts indexed
        order = np.argsort(-depth, kind="stable")
        depth, row_left = depth[order], row_left[order]
        total = np.zeros((len(asked), len(rows)))
        reach = left[:, depth] * row_left[np.arange(len(depth)), depth]  # what the rest of both vectors can add
        for part in range(depth.max(initial=0)):
            listed = int((depth > part).sum())
            at = slice(part * PART, (part + 1) * PART)
            total[:, :listed] += asked[:, at] @ rows[order[:listed], at].T
            reach[:, :listed] = left[:, part + 1, None] * row_left[:listed, part + 1]
            if part % 4 == 3:  # rows that no asked vector can reach any more leave the lists
                open_ = (~(total + reach < least[:, None])).any(0)
                order, depth, row_left, total, reach = order[open_], depth[open_], row_left[open_], total[:, open_], reach[:, open_]
        i, j = np.nonzero(~(total + reach < least[:, None]))
    return i, order[j]


@dataclass
class Asked:
    """Anchors and, for each, windows of scores to fill, numbered over all anchors."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    window: np.ndarray  # anchors x windows of an anchor: the window's number, -1 for none
    low: np.ndarray  # by number, both ends included
    high: np.ndarray

    def thresholds(self, at: np.ndarray) -> np.ndarray:
        """The lowest of the scores ``at`` (by window) of each anchor's windows."""
        return np.where(self.window >= 0, at[self.window].astype(float), np.inf).min(1, initial=np.inf)


def _join(rows: DataFrame, asked: Asked, at: np.ndarray, same: bool, k: int) -> DataFrame:
    """window, score, vec_id and n: the ``k`` best rows of each window that score ``at`` or more,
    and their number; rows with the anchor's label, or with ``same`` false those with another."""
    shared = rows.sparkSession.sparkContext.broadcast((asked, at))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, at = shared.value
        least, low = asked.thresholds(at), np.maximum(asked.low, at)
        best = np.zeros((3, 0), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                ids, labels, packed = batch.slice(start, ROWS).columns
                ids, labels, x = ids.to_numpy(), labels.to_numpy(), matrix(packed.to_pylist(), asked.vectors.shape[1])
                i, j = pairs_above(asked.vectors, least, x)
                fit = ((asked.labels[i] == labels[j]) == same) & (asked.ids[i] != ids[j])
                i, j = i[fit], j[fit]
                score = products(asked.vectors, x, i, j)
                new = [best]
                for window in asked.window[i].T:
                    inside = (window >= 0) & (low[window] <= score) & (score <= asked.high[window])
                    new.append(np.stack([window[inside], score[inside], ids[j[inside]]]))
                best = best_of(np.concatenate(new, 1), k)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], ["window", "score", "vec_id"])

    by_window = Window.partitionBy("window")
    found = rows.mapInArrow(search, "window long, score long, vec_id long").withColumn(
        "rank", F.row_number().over(by_window.orderBy(F.desc("score"), "vec_id"))).filter(F.col("rank") <= k)
    result = saved(found.withColumn("n", F.count("*").over(by_window)), "negatives")
    shared.destroy()
    return result


def _fill(rows: DataFrame, asked: Asked, levels: list[np.ndarray], same: bool, k: int) -> list[DataFrame]:
    """The first ``k`` rows of every window; ``levels`` are falling thresholds by window, the last the windows' low ends."""
    done, open_ = [], asked.low <= asked.high
    for level in levels:
        last = level is levels[-1]
        now = Asked(asked.ids, asked.labels, asked.vectors, np.where(open_[asked.window], asked.window, -1), asked.low, asked.high)
        found = _join(rows, now, level, same, k)
        done.append(found if last else found.filter(F.col("n") == k))
        if not last:
            open_[[r.window for r in done[-1].select("window").distinct().collect()]] = False  # at most a block's windows
            if not open_.any():
                break
    return done


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   scale: int = 256, block: int = 2048) -> DataFrame:
    """For each anchor and each of its positives, the best rows with another label that
    score from ``low`` to ``high`` percent of the positive: anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, embedding and label, a whole number; ``is_anchor`` is a condition
    on vec_id.  Vectors become whole numbers, ``floor(scale * x)``, and a score is their exact
    inner product, held at the ends of 64 bits.  An anchor's positives are the ``positives``
    highest-scoring other rows with its label.  Higher scores come first, ties by vec_id;
    there are fewer rows where fewer exist.

    Rows without id, label or usable vector take no part.  A vector meets those of its own
    size only.  Repeated rows count each, but never for an anchor with their id; of anchors
    with one id, one counts.  An empty table gives no rows.  Other columns don't matter.
    Anchors are handled about ``block`` at a time, each block against all rows.
    """
    known = vectors.filter("vec_id is not null and label is not null").select("vec_id", "embedding", F.col("label").cast("long").alias("label"))
    every = saved(packed_vectors(known, "label", change=lambda x: np.floor(scale * x)), "vectors")
    anchors = saved(every.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a")), "anchors").select("vec_id", "a.*")
    spark, bytes_ = vectors.sparkSession, F.length("vector")
    result = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for r in anchors.groupBy(bytes_.alias("bytes")).count().collect():
        blocks = -(-r["count"] // block)
        same_size = every.filter(bytes_ == r.bytes).select("vec_id", "label", "vector")
        for part in range(blocks):
            rows = anchors.filter((bytes_ == r.bytes) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == part)).orderBy("vec_id").collect()
            if rows:
                result = result.union(_mine(same_size, rows, r.bytes // 8, positives, negatives, low, high))
    return result


def _mine(rows: DataFrame, anchors: list, size: int, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """The negatives of one block of anchors."""
    ids, labels = np.array([a.vec_id for a in anchors]), np.array([a.label for a in anchors])
    x, n, ends = matrix([bytes(a.vector) for a in anchors], size), len(anchors), np.iinfo(np.int64)
    asked = Asked(ids, labels, x, np.arange(n)[:, None], np.full(n, ends.min), np.full(n, ends.max))
    own = products(x, x, np.arange(n), np.arange(n))
    found = [r for df in _fill(rows, asked, [own // 4, np.zeros(n, np.int64), asked.low], True, positives) for r in df.collect()]

    pairs = sorted((r.window, r.rank, r.vec_id, r.score) for r in found)  # at most ``positives`` for each anchor of the block
    # low * positive <= 100 * score <= high * positive, in Python's whole numbers of any size
    bounds = [(-(-low * s // 100), high * s // 100) for *_, s in pairs]
    window = np.full((n, positives), -1)
    for number, (anchor, rank, *_) in enumerate(pairs):
        window[anchor, rank - 1] = number
    bottom, top = (np.array([b[k] for b in bounds], np.int64) for k in (0, 1))
    asked = Asked(ids, labels, x, window, bottom, top)
    span = np.maximum(top // 3 - bottom // 3, 0)
    spark = rows.sparkSession
    names = spark.createDataFrame([(number, int(ids[a]), p, s) for number, (a, _, p, s) in enumerate(pairs)],
                                  "window long, anchor_id long, positive_id long, positive_score long")
    parts = _fill(rows, asked, [bottom + 2 * span, bottom + span, bottom], False, negatives) if pairs else []
    result = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for part in parts:
        result = result.union(part.join(F.broadcast(names), "window").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return result
