"""A toxicity classifier: a support vector machine with a subsequence string kernel.

Two words are alike in as far as they share subsequences of four characters, gaps
included; a gap makes a subsequence count less.  An insult with other endings, or with
characters put in between, thus stays close to the plain one.  A text is as toxic as its
worst sentence, and a sentence as its worst word.

Labels say which texts are toxic, not where.  So training alternates: it picks the worst
word of each toxic text as its witness, then fits the machine to tell witnesses from the
words of clean texts.  The kernel is approximated from landmark words (Nyström).  As it is
an inner product of subsequence counts, the fitted machine reduces to one weight for each
subsequence, and a word costs a few look-ups whatever the number of landmarks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pedalgrid.llm.common import utf8
from pedalgrid.llm.labelled import labelled_sample
from pedalgrid.llm.linear import sigmoid

#: Which characters of a window of six make a subsequence, and how much a gap takes off.
PATTERNS = [(0, *rest) for rest in combinations(range(1, 6), 3)]
DECAY = 0.75
BITS = 18
#: Characters of a word looked at together; longer ones are cut into pieces that overlap.
WIDTH, STEP = 24, 18
_NOT_LETTERS = re.compile(r"[^\w]+|_+")
_SPELT = re.compile(r"(?<!\w)(?:\w[\W_]{1,3}){3,}\w(?!\w)")
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def words(text: str) -> set[str]:
    """The distinct words of a text in lower case, without signs; letters set apart
    (``a b c d``, ``a-b-c-d``) make one word."""
    text = text.lower()
    found = set(text.split())
    odd = {w for w in found if not w.isalnum()}
    found -= odd
    found.update(_NOT_LETTERS.sub("", w) for w in odd)
    found.update(part for w in odd for part in _NOT_LETTERS.split(w))
    for run in _SPELT.findall(text):
        run = _NOT_LETTERS.sub("", run)
        found.update((run, run[1:]))  # an article may come before
    found.discard("")
    return found


def _characters(some: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' characters behind a mark for the start, one piece a row, and each piece's word."""
    pieces, of = [], []
    for k, word in enumerate(some):
        word = "^" + word
        for start in range(0, max(1, len(word) - WIDTH + STEP), STEP) if len(word) > WIDTH else (0,):
            pieces.append(word[start : start + WIDTH].ljust(WIDTH, "\0"))
            of.append(k)
    codes = np.frombuffer("".join(pieces).encode("utf-32-le", "replace"), np.uint32)
    return codes.reshape(len(pieces), WIDTH), np.array(of)


def _subsequences(codes: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    """For each pattern: its weight, the numbers of the subsequences, and which are real."""
    longest = max(4, int((codes != 0).sum(1).max(initial=0)))
    mixed = [codes[:, :longest] * m for m in _MIX]
    for pattern in PATTERNS:
        n = longest - pattern[-1]
        if n > 0:
            number = sum(m[:, at : at + n] for m, at in zip(mixed, pattern, strict=True))
            yield DECAY ** (pattern[-1] - 3), number >> np.uint32(32 - BITS), codes[:, pattern[-1] : longest] != 0


def word_scores(some: Sequence[str], weights: np.ndarray, row: np.ndarray | None = None) -> np.ndarray:
    """Each word's normalised inner product with ``weights``, a value for each subsequence.

    For several products at once, ``weights`` has rows of values, and ``row`` says which of
    them a subsequence has."""
    scores = np.full((len(some), *weights.shape[1:]), -np.inf)
    step = 4096 if weights.ndim == 1 else 512
    for first in range(0, len(some), step):
        codes, of = _characters(some[first : first + step])
        total, norm = np.zeros((len(codes), *weights.shape[1:])), np.zeros(len(codes))
        for weight, number, real in _subsequences(codes):
            number = number if row is None else row[number]
            total += weight * np.einsum("wn,wn...->w...", real.astype(np.float32), weights[number])
            norm += weight * weight * real.sum(1)
        np.maximum.at(scores, first + of, (total.T / np.sqrt(np.maximum(norm, 1))).T)
    return scores


def _profile(word: str) -> np.ndarray:
    """A landmark's weighted subsequence counts, scaled like a word's score."""
    codes, _ = _characters([word[: WIDTH - 1]])
    out, norm = np.zeros(1 << BITS, np.float32), 0.0
    for weight, number, real in _subsequences(codes):
        np.add.at(out, number[real], weight)
        norm += weight * weight * real.sum()
    return out / np.sqrt(max(norm, 1))


def _landmarks(some: Sequence[str], often: np.ndarray, count: int) -> list[str]:
    """Up to ``count`` words, each the one that those before it explain least, times the
    root of how often it occurs (pivots of an incomplete Cholesky factor)."""
    left, factor, chosen = np.ones(len(some)), np.zeros((len(some), count)), []
    for k in range(min(count, len(some))):
        pivot = int(np.argmax(left * np.sqrt(often)))
        if left[pivot] < 0.05:
            break
        chosen.append(some[pivot])
        column = word_scores(some, _profile(some[pivot])) - factor[:, :k] @ factor[pivot, :k]
        factor[:, k] = column / np.sqrt(max(column[pivot], 1e-6))
        left = np.maximum(left - factor[:, k] ** 2, 0)
        left[pivot] = 0
    return chosen


def _support_vector_machine(x: np.ndarray, y: np.ndarray, often: np.ndarray, ridge: float) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton's method; y is 1 or -1,
    and each side weighs the same."""
    w = np.zeros(x.shape[1])
    share = often / np.where(y > 0, often[y > 0].sum(), often[y < 0].sum())
    for _ in range(30):
        active = y * (x @ w) < 1
        a = x[active] * share[active, None]
        new = np.linalg.solve(ridge * np.eye(len(w)) + a.T @ x[active], a.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


@dataclass
class ToxicityModel:
    """``weights`` by subsequence; a text's worst word, ``slope`` and ``bias`` give its score."""

    weights: np.ndarray
    slope: float
    bias: float

    def __post_init__(self) -> None:
        self.known: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def scores(self, texts: Iterable[bytes]) -> list[float]:
        """From 0 to 1; a text without words scores as one without any likeness to an insult."""
        found = [words(text.decode("utf-8", "replace")) for text in texts]
        if len(self.known) > 400_000:
            self.known.clear()
        known = self.known
        new = list({w for ws in found for w in ws if w not in known})
        known.update(zip(new, word_scores(new, self.weights).tolist(), strict=True))
        worst = np.array([max(map(known.__getitem__, ws), default=0.0) for ws in found])
        return sigmoid(self.slope * worst + self.bias).tolist()


def train(texts: Iterable[Iterable[str]], toxic: Sequence[int], landmarks: int = 96, rounds: int = 3, ridge: float = 1e-5, seed: int = 0) -> ToxicityModel:
    """Fit a model to texts given as their words.  Without toxic and clean texts all score 0."""
    number: dict[str, int] = {}
    members, marked = [], []
    for some, y in zip(texts, toxic, strict=True):
        if ids := [number.setdefault(w, len(number)) for w in sorted(some)]:
            members.append(np.array(ids))
            marked.append(y)
    label = np.array(marked, bool)
    if not label.any() or label.all():
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0, -20.0)
    vocabulary = list(number)
    del number
    start = np.cumsum([0] + [len(m) for m in members[:-1]])
    flat = np.concatenate(members)

    # First guess: how much more often toxic texts have a subsequence than clean ones.
    times = np.zeros((2, 1 << BITS))
    for m, y in zip(members, label, strict=True):
        codes, _ = _characters([vocabulary[k] for k in m])
        seen = np.unique(np.concatenate([n[real] for weight, n, real in _subsequences(codes) if weight == 1]))
        times[int(y), seen] += 1
    odds = np.log((times[1] + 0.1) / (label.sum() + 1)) - np.log((times[0] + 0.1) / ((~label).sum() + 1))
    weights = np.where(times[1] >= 3, np.maximum(odds, 0), 0).astype(np.float32)

    draw = np.random.default_rng(seed)
    clean = np.unique(np.concatenate([m for m, y in zip(members, label, strict=True) if not y]))
    broken: list[str] = []
    harmless = np.zeros(len(vocabulary), bool)
    harmless[clean] = True
    for _ in range(rounds):
        value = word_scores(vocabulary, weights)
        # A word that clean texts have too is no witness.
        suspect = np.where(harmless, -np.inf, value)
        worst = np.array([m[np.argmax(suspect[m])] for m, y in zip(members, label, strict=True) if y])
        witnesses = worst[~harmless[worst]]
        if not len(witnesses):
            break
        hard = clean[np.argsort(-value[clean])[: 4 * len(witnesses) + 200]]
        others = np.union1d(hard, draw.choice(clean, min(len(clean), 4000), replace=False))
        distinct, often = np.unique(witnesses, return_counts=True)
        marks = (_landmarks([vocabulary[k] for k in distinct], often, landmarks * 3 // 4)
                 + _landmarks([vocabulary[k] for k in hard], np.ones(len(hard)), landmarks // 4))
        used = np.unique(np.concatenate([np.flatnonzero(_profile(w)) for w in marks]))
        row = np.zeros(1 << BITS, np.int32)  # subsequences that no landmark has share an empty row
        row[used] = np.arange(1, len(used) + 1)
        profiles = np.stack([np.append(np.float32(0), _profile(w)[used]) for w in marks])
        # Witnesses also count with a character put in, as writers do to get past filters.
        plain = [vocabulary[k] for k in distinct]
        cut = draw.integers(1, [max(2, len(w)) for w in plain])
        broken = [w[:at] + "xjqwk"[at % 5] + w[at:] for w, at in zip(plain, cut, strict=True)]
        rows = plain + broken + [vocabulary[k] for k in others]
        often = np.concatenate([often, often / 5, np.ones(len(others))])
        alike = word_scores(rows, np.ascontiguousarray(profiles.T), row)
        size, axes = np.linalg.eigh(profiles @ profiles.T)
        root = axes[:, size > 1e-5] / np.sqrt(size[size > 1e-5])
        x = np.hstack([alike @ root, np.ones((len(rows), 1))])
        machine = _support_vector_machine(x, np.repeat([1.0, -1.0], [2 * len(plain), len(others)]), often, ridge)
        weights = (root @ machine[:-1] @ profiles).astype(np.float32)[row]
    top = np.maximum.reduceat(word_scores(vocabulary, weights)[flat], start)
    hidden = word_scores(broken, weights)[: len(top) // 10]
    slope, bias = _calibrated(np.append(top, hidden), np.append(label, np.ones(len(hidden), bool)))
    return ToxicityModel(weights, slope, bias)


def _calibrated(value: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and bias of a logistic curve over ``value``, a little short of certainty."""
    goal = np.where(label, 1 - 1 / (label.sum() + 2), 1 / ((~label).sum() + 2))
    x, w = np.stack([value, np.ones(len(value))], 1), np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ w)
        h = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 1e-6])
        step = np.linalg.solve(h, x.T @ (p - goal) + np.array([1e-3, 1e-6]) * w)
        w -= np.clip(step, -5, 5)
    return float(w[0]), float(w[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> ToxicityModel:
    """Learn ``label`` of ``labels`` from at most ``sample`` texts, half of them toxic if there are so many."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [" ".join(sorted(words(t.decode("utf-8", "replace")))) for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(found, pa.string())], names)

    names = ["doc_id", "label", "text"]
    got = labelled_sample(docs, labels, sample, by_label=True)
    got = sorted(got.mapInArrow(rows, got.schema).collect(), key=lambda r: (r.doc_id, r.text))
    return train((r.text.split() for r in got), [r.label for r in got])
