"""Packing documents into training sequences of one length, best fit decreasing.

A document longer than a sequence is first cut into full sequences; what is left over, and
every shorter document, is placed by best fit decreasing.  Each task packs the documents of
its own input split, so no token leaves the task and no key gathers rows: a source or a
group of copies of any size spreads like all other rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pedalgrid.llm.best_fit import best_fit_decreasing
from pedalgrid.llm.tokens import document_ids, tokenizer_dir

#: Sequence numbers of one task start at its number times this.
PER_TASK = 1 << 36
_COLUMNS = {"start": T.LongType(), "length": T.LongType(), "ids_crc32": T.LongType(), "doc_tokens": T.LongType(),
            "sequence_id": T.LongType(), "offset": T.LongType()}


def pack_documents(docs: DataFrame, folder: str | None = None, size: int = 1024, block: int = 200_000) -> DataFrame:
    """Pieces of all documents and where each lies: one row per piece.

    ``docs`` needs doc_id and text; other columns are ignored, whatever their names.  A
    null text counts as empty and still gives its closing id.  Repeated rows are packed
    each on its own; null ids stay null.  An empty table gives no rows.

    ``block`` bounds the leftovers that a task holds before it packs them.
    """
    folder = folder or tokenizer_dir()
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, t, False) for n, t in _COLUMNS.items())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() * PER_TASK
        full: list[tuple] = []
        rest: list[tuple] = []
        kind = None

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            at, offset, opened = best_fit_decreasing([piece[2] for piece in rest], size)
            rows = full + [(*piece, sequence + w, o) for piece, w, o in zip(rest, at, offset, strict=True)]
            sequence += opened
            columns = list(zip(*rows, strict=True))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:])], schema.names)

        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = document_ids(text.as_py(), folder)
                n, data = len(ids), memoryview(ids.tobytes())
                for start in range(0, n, size):
                    length = min(size, n - start)
                    piece = doc_id, start, length, zlib.crc32(data[4 * start : 4 * (start + length)]), n
                    if length == size:
                        full.append((*piece, sequence, 0))
                        sequence += 1
                    else:
                        rest.append(piece)
            if len(rest) + len(full) >= block:
                yield packed()
                full, rest = [], []
        if full or rest:
            yield packed()

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
