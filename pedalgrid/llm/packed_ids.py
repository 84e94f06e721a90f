"""Token ids of packed documents as binary matrices, ready for a training loader.

Documents are cut and placed as in ``packing``.  A row of the result is one matrix of
sequences: its ids in row-major order, the cumulative lengths of its segments, where
positions start again, and which part of which document each segment is, so that the
documents can be restored to the last id.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalgrid.llm.best_fit import best_fit_decreasing
from pedalgrid.llm.packing import PER_TASK
from pedalgrid.llm.tokens import document_ids, tokenizer_dir

_SEGMENTS = ["cu_seqlens", "position_resets"]


def pack_ids(docs: DataFrame, folder: str | None = None, size: int = 1024, height: int = 256,
             block: int = 20_000, pad_id: int = 0) -> DataFrame:
    """All documents as matrices of at most ``height`` sequences of ``size`` ids.

    Columns: matrix_id; n_sequences; ids, little-endian unsigned 16-bit integers;
    cu_seqlens, the cumulative lengths of the segments in the matrix read as one run,
    from 0 to its end, padding being a segment of its own; position_resets, where in that
    run a document's part begins and positions count from 0 again; doc_ids and doc_starts,
    the document of each such part and how many of its ids came before.

    Null and empty texts give their closing id alone; repeated rows are packed each on its
    own; columns other than doc_id and text are ignored; an empty table gives no rows.
    ``block`` bounds the leftovers held by a task.
    """
    folder = folder or tokenizer_dir()
    key = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("matrix_id", T.LongType(), False), T.StructField("n_sequences", T.IntegerType(), False),
        T.StructField("ids", T.BinaryType(), False), *(T.StructField(n, T.ArrayType(T.IntegerType(), False), False) for n in _SEGMENTS),
        T.StructField("doc_ids", T.ArrayType(key), False), T.StructField("doc_starts", T.ArrayType(T.LongType(), False), False),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix_id = TaskContext.get().partitionId() * PER_TASK
        kind = None

        def matrices(sequences: list[list[tuple]]) -> Iterator[pa.RecordBatch]:
            nonlocal matrix_id
            for first in range(0, len(sequences), height):
                part = sequences[first : first + height]
                ids = np.full((len(part), size), pad_id, "<u2")
                ends, resets, doc_ids, starts = [0], [], [], []
                for row, pieces in enumerate(part):
                    at = 0
                    for doc_id, start, piece in pieces:
                        ids[row, at : at + len(piece)] = piece
                        resets.append(row * size + at)
                        doc_ids.append(doc_id)
                        starts.append(start)
                        at += len(piece)
                        ends.append(row * size + at)
                    if at < size:
                        ends.append((row + 1) * size)
                yield pa.RecordBatch.from_arrays([
                    pa.array([matrix_id], pa.int64()), pa.array([len(part)], pa.int32()), pa.array([ids.tobytes()], pa.binary()),
                    pa.array([ends], pa.list_(pa.int32())), pa.array([resets], pa.list_(pa.int32())),
                    pa.array([doc_ids], pa.list_(kind)), pa.array([starts], pa.list_(pa.int64()))], schema.names)
                matrix_id += 1

        def placed(rest: list[tuple]) -> list[list[tuple]]:
            at, _, opened = best_fit_decreasing([len(piece[2]) for piece in rest], size)
            sequences: list[list[tuple]] = [[] for _ in range(opened)]
            for piece, window in zip(rest, at, strict=True):
                sequences[window].append(piece)
            return sequences

        full: list[list[tuple]] = []
        rest: list[tuple] = []
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.frombuffer(array("H", document_ids(text.as_py(), folder)), "u2")
                for start in range(0, len(ids), size):
                    piece = doc_id, start, ids[start : start + size]
                    if len(piece[2]) == size:
                        full.append([piece])
                    else:
                        rest.append(piece)
                if len(full) >= height:
                    yield from matrices(full)
                    full = []
                if len(rest) >= block:
                    yield from matrices(placed(rest))
                    rest = []
        yield from matrices(full + placed(rest))

    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def segments(packed: DataFrame) -> DataFrame:
    """The documents' parts again, one row each: doc_id, start, ids (16-bit integers as binary)."""
    part = F.explode(F.arrays_zip("position_resets", "doc_ids", "doc_starts")).alias("part")
    ends = F.array_min(F.filter("cu_seqlens", lambda end: end > F.col("part.position_resets")))
    return packed.select("ids", "cu_seqlens", part).select(
        F.col("part.doc_ids").alias("doc_id"), F.col("part.doc_starts").alias("start"),
        F.substring("ids", 2 * F.col("part.position_resets") + 1, 2 * (ends - F.col("part.position_resets"))).alias("ids"))
