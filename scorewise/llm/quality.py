"""Quality scores from a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one per feature, and one per chosen pair of
features. Training visits the features in turn and fits a small regression tree to what
the tables so far leave unexplained; the tree's leaves are added to the feature's table.
Scoring bins the features of a batch of texts and adds up table entries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewise.llm.tokens import release_encoders

FEATURES = (
    "log_bytes", "word_length", "upper_share", "digit_share", "mark_share", "space_share", "high_byte_share",
    "line_length", "distinct_words", "repeated_neighbours", "top_word_share", "repeated_lines", "marked_words", "lone_marks",
)
_KINDS = np.zeros((256, 5))
_KINDS[ord("A"):ord("Z") + 1, 0] = 1
_KINDS[ord("0"):ord("9") + 1, 1] = 1
_KINDS[[c for c in range(33, 127) if not chr(c).isalnum()], 2] = 1
_KINDS[[9, 10, 13, 32], 3] = 1
_KINDS[128:, 4] = 1


def text_features(text: str | None) -> list[float]:
    """Features of one whole text; null and empty texts have zeros throughout."""
    if not text:
        return [0.0] * len(FEATURES)
    data = text.encode("utf-8", "surrogatepass")
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _KINDS / len(data)
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    counts = Counter(words)
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    marked = sum(k for w, k in counts.items() if not w[-1].isalnum() and w[-1] not in ".,;:")
    lone = sum(k for w, k in counts.items() if len(w) == 1 and not w.isalnum())
    return [
        np.log1p(len(data)), len(text) / n, *shares, np.log1p(len(text) / len(lines)), len(counts) / n, repeated / n,
        max(counts.values(), default=0) / n, 1 - len(set(lines)) / len(lines), marked / n, lone / n,
    ]


def _leaves(g: np.ndarray, h: np.ndarray, cut: np.ndarray | int) -> np.ndarray:
    """Gain of splitting ordered bins before ``cut``; works on cumulated sums along axis 0."""
    left, right = (g[cut], h[cut]), (g[-1] - g[cut], h[-1] - h[cut])
    return left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values of a small regression tree over ordered bins."""
    if depth and len(g) > 1:
        cg, ch = np.cumsum(g), np.cumsum(h)
        gain = _leaves(cg, ch, np.arange(len(g) - 1)) - cg[-1] ** 2 / (ch[-1] + 1)
        at = int(gain.argmax()) + 1
        if gain[at - 1] > 1e-9:
            return np.concatenate([_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + 1))


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Best split of one feature with a split of the other on either side; gain and leaf values."""
    best, out = 0.0, np.zeros_like(g)
    for flip in (False, True):
        gg, hh = (g.T, h.T) if flip else (g, h)
        for at in range(1, len(gg)):
            sides = [(gg[:at].sum(0), hh[:at].sum(0)), (gg[at:].sum(0), hh[at:].sum(0))]
            gains = [_leaves(np.cumsum(a), np.cumsum(b), np.arange(len(a) - 1)) for a, b in sides]
            if (gain := sum(x.max() for x in gains)) > best:
                best = gain
                rows = [_tree_at(a, b, int(x.argmax()) + 1) for (a, b), x in zip(sides, gains)]
                table = np.vstack([np.tile(rows[0], (at, 1)), np.tile(rows[1], (len(gg) - at, 1))])
                out = table.T if flip else table
    return best - g.sum() ** 2 / (h.sum() + 1), out


def _tree_at(g: np.ndarray, h: np.ndarray, at: int) -> np.ndarray:
    parts = [np.full(len(a), a.sum() / (b.sum() + 1)) for a, b in ((g[:at], h[:at]), (g[at:], h[at:]))]
    return np.concatenate(parts)


class AdditiveModel:
    """Lookup tables per feature and per pair of features; ``score`` gives probabilities."""

    def __init__(self, bins: int = 32, pair_bins: int = 8, pairs: int = 6, rounds: int = 150, rate: float = 0.1):
        self.bins, self.pair_bins, self.n_pairs, self.rounds, self.rate = bins, pair_bins, pairs, rounds, rate

    @staticmethod
    def _edges(x: np.ndarray, bins: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(c, np.arange(1, bins) / bins)) for c in x.T]

    @staticmethod
    def _binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, c, "right") for e, c in zip(edges, x.T)])

    def fit(self, x: np.ndarray, y: np.ndarray) -> "AdditiveModel":
        """``x``: rows of features; ``y``: 0 or 1. Without rows of both kinds the score is constant."""
        share = (y.sum() + 1) / (len(y) + 2)
        self.base, self.pairs = float(np.log(share / (1 - share))), []
        self.edges, self.coarse = ([np.zeros(0)] * x.shape[1],) * 2
        self.tables = [np.zeros(1) for _ in self.edges]
        if len(np.unique(y)) < 2:
            return self
        self.edges, self.coarse = self._edges(x, self.bins), self._edges(x, self.pair_bins)
        fine, coarse = self._binned(x, self.edges), self._binned(x, self.coarse)
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        total = np.full(len(y), self.base)

        def left_over() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return y - p, p * (1 - p)

        for _ in range(self.rounds):
            for f, table in enumerate(self.tables):
                g, h = (np.bincount(fine[:, f], w, len(table)) for w in left_over())
                step = self.rate * _tree(g, h)
                table += step
                total += step[fine[:, f]]

        def sums(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            shape = len(self.coarse[i]) + 1, len(self.coarse[j]) + 1
            cell = coarse[:, i] * shape[1] + coarse[:, j]
            return cell, *(np.bincount(cell, w, shape[0] * shape[1]).reshape(shape) for w in left_over())

        splits = [(i, j) for i, j in combinations(range(x.shape[1]), 2) if len(self.coarse[i]) and len(self.coarse[j])]
        chosen = sorted(splits, key=lambda p: -_pair_tree(*sums(*p)[1:])[0])[: self.n_pairs]
        self.pairs = [(i, j, np.zeros((len(self.coarse[i]) + 1, len(self.coarse[j]) + 1))) for i, j in chosen]
        for _ in range(self.rounds // 3):
            for i, j, table in self.pairs:
                cell, g, h = sums(i, j)
                step = self.rate * _pair_tree(g, h)[1]
                table += step
                total += step.ravel()[cell]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        fine, coarse = self._binned(x, self.edges), self._binned(x, self.coarse)
        total = self.base + sum(t[fine[:, f]] for f, t in enumerate(self.tables))
        for i, j, table in self.pairs:
            total = total + table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-total))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 30_000) -> AdditiveModel:
    """Learn ``labels.quality`` (``doc_id``, 0 or 1) from the texts of ``docs``.

    Where more than ``max_rows`` documents are labelled, those with the smallest hashes of
    their ``doc_id`` are taken; only they are read into the features, so the sample and
    its broadcast are bounded. Null or other labels are ignored.
    """
    sample = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(max_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = [text_features(t.as_py()) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("quality"), pa.array(x, pa.list_(pa.float64()))], ["y", "x"])

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")
    found = rows.mapInArrow(run, "y int, x array<double>").toArrow()
    x = np.array(found.column("x").to_pylist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(x.T)  # the same model however Spark orders the rows
    return AdditiveModel().fit(x[order], found.column("y").to_numpy().astype(float)[order])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, null and empty texts included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = np.array([text_features(t.as_py()) for t in b.column("text")]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def keep_quality(docs: DataFrame, model: AdditiveModel, threshold: float) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        for b in batches:
            x = np.array([text_features(t.as_py()) for t in b.column(at)]).reshape(-1, len(FEATURES))
            yield b.filter(pa.array(model.score(x) >= threshold))

    return docs.mapInArrow(run, docs.schema)
