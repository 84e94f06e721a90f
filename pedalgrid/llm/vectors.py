"""Vectors as byte strings, which tasks read as matrices, and exact products of whole numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def packed_vectors(vectors: DataFrame, *others: str, change: Callable[[np.ndarray], np.ndarray] | None = None, every_row: bool = False) -> DataFrame:
    """vec_id (long), the columns ``others`` and vector: the components of embedding as
    little-endian doubles, after ``change`` where given.

    A vector that is null, holds a null or non-finite component or is changed into one that
    does can't be used: its row is left out, or with ``every_row`` has a null vector.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed: list[bytes | None] = [None] * batch.num_rows
            for at, vector in enumerate(batch.column("embedding")):
                if vector.is_valid and not vector.values.null_count:
                    x = vector.values.to_numpy(zero_copy_only=False).astype("<f8")
                    if np.isfinite(x).all():
                        with np.errstate(over="ignore"):
                            x = change(x) if change else x
                        packed[at] = x.tobytes() if np.isfinite(x).all() else None
            out = pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(packed, pa.binary())], schema.names)
            yield out if every_row else out.filter(out.column("vector").is_valid())

    source = vectors.select(F.col("vec_id").cast("long"), *others, "embedding")
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("vector", T.BinaryType())])
    return source.mapInArrow(rows, schema)


def matrix(packed: list[bytes], size: int) -> np.ndarray:
    """Packed vectors of ``size`` components as the rows of a matrix."""
    return np.frombuffer(b"".join(packed), "<f8").reshape(len(packed), size)


def by_size(packed: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size of vector in a column: the places of its vectors, and these as a matrix."""
    values = packed.to_pylist()
    sizes = np.array([len(v) // 8 for v in values], int)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, matrix([values[k] for k in at], int(size))


def products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact inner products of ``a[i]`` and ``b[j]``, whole-number vectors; one that 64 bits
    can't hold is put at the nearer end of their range."""
    with np.errstate(over="ignore", invalid="ignore"):
        most = np.linalg.norm(a, axis=1)[i] * np.linalg.norm(b, axis=1)[j]  # bounds every partial sum
        if len(i) * 20 > len(a) * len(b):
            found = (a @ b.T)[i, j]
        else:
            found = np.einsum("nd,nd->n", a[i], b[j])
    exact = most < 2**53
    score = np.where(exact, found, 0).astype(np.int64)
    for k in np.flatnonzero(~exact):
        whole = sum(int(x) * int(y) for x, y in zip(a[i[k]], b[j[k]], strict=True))
        score[k] = min(max(whole, -(2**63)), 2**63 - 1)
    return score


def best_of(found: np.ndarray, k: int) -> np.ndarray:
    """Of columns (key, score, id), the ``k`` of each key with the highest score, ties to the smaller id."""
    found = found[:, np.lexsort((found[2], ~found[1], found[0]))]  # ~ turns the order round, also at the ends of 64 bits
    return found[:, np.arange(found.shape[1]) - np.searchsorted(found[0], found[0]) < k]
