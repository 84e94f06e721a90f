"""Labelled samples to learn from, and scores of whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalgrid.llm.common import held_out, slices, utf8


class TextModel(Protocol):
    def scores(self, texts: list[bytes]) -> list[float]: ...


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int, by_label: bool = False) -> DataFrame:
    """doc_id, label and text of at most ``limit`` labelled documents, the same ones each time;
    with ``by_label``, of at most half as many for each of the labels 0 and 1.

    ``labels`` has doc_id and label.  Rows without either don't count, nor do held-out ids;
    of several labels of one document the highest holds.
    """
    known = labels.filter(~held_out()).dropna(subset=["doc_id", "label"]).groupBy("doc_id").agg(F.max("label").alias("label"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    if by_label:
        clear, marked = (known.filter(F.col("label") == y).orderBy(*order).limit(limit // 2) for y in (0, 1))
        chosen = clear.union(marked)
    else:
        chosen = known.orderBy(*order).limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")  # ``limit`` rows


def text_features(sample: DataFrame, features: Callable[[bytes], tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Label, feature numbers and values of each sampled text, found by the executors."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text) for text in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label").cast(pa.int32()), pa.array([i.astype("<i4").tobytes() for i, _ in found], pa.binary()),
                 pa.array([x.astype("<f4").tobytes() for _, x in found], pa.binary())], schema.names)

    schema = T.StructType([sample.schema["doc_id"], T.StructField("label", T.IntegerType()), T.StructField("i", T.BinaryType()), T.StructField("x", T.BinaryType())])
    got = sorted(sample.mapInArrow(rows, schema).collect(), key=lambda r: (r.doc_id, bytes(r.i)))
    return [(r.label, np.frombuffer(r.i, "<i4"), np.frombuffer(r.x, "<f4")) for r in got]


def scored(docs: DataFrame, model: TextModel) -> DataFrame:
    """doc_id and score of every row; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = shared.value.scores
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores(utf8(batch.column("text"))), pa.float64())], schema.names)

    schema = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType(), False)])
    return docs.select("doc_id", "text").mapInArrow(rows, schema)


def filtered(docs: DataFrame, model: TextModel, keep: Callable[[float], bool]) -> DataFrame:
    """The rows of ``docs`` whose score ``keep`` accepts, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = shared.value.scores
        for batch in slices(batches, 100):  # what a model makes of a text can take many times its size
            yield batch.filter(pa.array([keep(s) for s in scores(utf8(batch.column(at)))], pa.bool_()))

    return docs.mapInArrow(rows, docs.schema)
