"""A quality classifier: logistic regression over hashed word n-grams."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from pedalgrid.llm.labelled import labelled_sample, text_features
from pedalgrid.llm.linear import sigmoid, train_ftrl

#: Runs of letters and digits, and runs of other signs, are words of their own.
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")
FEATURES = 1 << 20
_BIAS, _REPEAT, _FIRST = 0, 1, 2


class WordHashes(dict):
    """Checksums of words, remembered while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = zlib.crc32(word)
        return value


_hashes = WordHashes()


def ngram_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text's words and word pairs; a pair of equal words
    counts as a repeat, whichever word it is.  Values are the shares' square roots, so
    that long texts weigh alike and a few words decide little.  An empty text has the constant alone."""
    words = np.array([_hashes[w] for w in TOKEN.findall(text)], np.uint64)
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) >> np.uint64(20)
    room = np.uint64(FEATURES - _FIRST)
    pairs = np.where(words[:-1] == words[1:], _REPEAT, pairs % room + np.uint64(_FIRST))
    found, times = np.unique(np.concatenate([words % room + np.uint64(_FIRST), pairs]), return_counts=True)
    values = np.sqrt(times / (len(words) + 10))
    return np.append(found, _BIAS).astype(np.int32), np.append(values, 1.0).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray

    def scores(self, texts: list[bytes]) -> list[float]:
        sums = [self.weights[found] @ values for found, values in map(ngram_features, texts)]
        return sigmoid(np.array(sums, float)).tolist()


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> QualityModel:
    """Learn ``label`` (0 or 1) of ``labels`` from at most ``sample`` labelled documents.

    Without any labelled document every text scores 0.5.
    """
    rows = text_features(labelled_sample(docs, labels, sample), ngram_features)
    return QualityModel(train_ftrl([r[1:] for r in rows], [r[0] for r in rows], FEATURES))
