"""Quality rules for whole texts: counts, and bands of how well a text compresses.

Repetitive text compresses far better than prose, random or encoded text far worse.  Short
texts carry more overhead, so every length has limits of its own.  A text is judged as a
whole and in fixed chunks: a long text can hide much junk from its overall ratio.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pedalgrid.llm.common import utf8

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Limits:
    """``bands``: from so many bytes on, the least and the greatest ratio of compressed to plain size."""

    bands: tuple[tuple[int, float, float], ...] = (
        (0, 0.0, 9.9), (128, 0.33, 1.05), (512, 0.32, 0.90), (1024, 0.30, 0.80), (4096, 0.26, 0.74), (16384, 0.22, 0.70),
    )
    chunk: int = 8192
    bad_chunks: float = 0.25
    level: int = 3
    min_words: int = 50
    repeat_percent: int = 50

    def within(self, size: int, ratio: float) -> bool:
        _, least, most = self.bands[bisect_right(self.bands, (size, 9.9, 9.9)) - 1]
        return least <= ratio <= most


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a 3-word window that the text holds twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    _, pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)
    _, window, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    twice = times[window] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : len(words) - 2 + k] |= twice
    return int(covered.sum())


def measures(text: bytes) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text.translate(None, SPACE).decode("utf-8", "replace")), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def compression_quality(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row per row of ``docs`` with its counts, whole-text ratio, share of bad chunks and verdict.

    Null and empty texts have no words, a null ratio, and fail the base rules.  Only doc_id
    and text are read, so other columns may have any names.  ``base_failed``: too few
    words, or too many of them in repeated 3-word windows; ``kept``: neither that nor
    outside the compression bands.
    """
    long, real, flag = T.LongType(), T.DoubleType(), T.BooleanType()
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, t) for n, t in {
        "n_words": long, "word_chars": long, "n_symbols": long, "n_dup_lines": long, "n_repeat_words": long,
        "base_failed": flag, "kept": flag, "ratio": real, "bad_chunk_share": real}.items())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        press = zstandard.ZstdCompressor(level=limits.level).compress

        def row(text: bytes) -> tuple:
            counts = measures(text)
            failed = counts[0] < limits.min_words or 100 * counts[4] > limits.repeat_percent * counts[0]
            if not text:
                return *counts, failed, False, None, 0.0
            ratio = len(press(text)) / len(text)
            # The last chunk takes the remainder along, so that none is short.
            starts = range(0, max(1, len(text) // limits.chunk) * limits.chunk, limits.chunk)
            chunks = [text[s : None if s == starts[-1] else s + limits.chunk] for s in starts]
            if len(chunks) > 1:
                bad = sum(not limits.within(len(c), len(press(c)) / len(c)) for c in chunks) / len(chunks)
            else:
                bad = float(not limits.within(len(text), ratio))
            return *counts, failed, not failed and limits.within(len(text), ratio) and bad <= limits.bad_chunks, ratio, bad

        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2
        for batch in batches:
            if batch.num_rows:
                columns = zip(*map(row, utf8(batch.column("text"))), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(judge, schema)
