"""Quality scores from an additive model with pairwise interactions.

A document is described by a few measures of its whole text.  Each measure is cut into
bins, and the model is a table of contributions per measure plus a table per chosen
pair of measures.  Boosting goes round the measures in turn: each gets a shallow tree
on what the others leave unexplained, added to its table at a small rate.  The pairs
follow in the same way.  A score is then a sum of looked-up numbers, and each table
can be read as the effect of its measure.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.corpus import id_and_text, read_corpus
from panelspark.llm.labels import is_held_out, training_labels

#: Labelled documents to fit on at most.
TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, SMOOTHING = 150, 0.1, 2.0

#: Byte classes whose shares describe a text.
CLASSES = {
    "other": b"", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789", "space": b" \t\r", "line": b"\n", "stop": b".,;:?'\"-()",
    "exclaim": b"!", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_CLASS_OF = np.zeros(256, "u1")
for _i, _chars in enumerate(CLASSES.values()):
    _CLASS_OF[list(_chars)] = _i

MEASURES = [*CLASSES, "bytes", "words", "word_bytes", "distinct_words", "distinct_lines"]


def measures(text: str) -> list[float]:
    """The numbers that describe a text, in the order of MEASURES; all 0 if it is empty."""
    data = text.encode()
    words, lines = text.split(), text.split("\n")
    if not words:
        return [0.0] * len(MEASURES)
    shares = np.bincount(_CLASS_OF[np.frombuffer(data, "u1")], minlength=len(CLASSES)) / len(data)
    return [
        *shares.tolist(), float(len(data)), float(len(words)), len(data) / len(words),
        len(set(words)) / len(words) ** 0.9, len(set(lines)) / len(lines),
    ]


def _step(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of depth two on ordered bins: the leaf value of each bin."""

    def split(lo: int, hi: int) -> int:
        g, w = np.cumsum(gradient[lo:hi]), np.cumsum(weight[lo:hi]) + SMOOTHING
        rest, rest_w = g[-1] - g, w[-1] - w + 2 * SMOOTHING
        return lo + 1 + int(np.argmax((g**2 / w + rest**2 / rest_w)[:-1])) if hi - lo > 1 else hi

    middle = split(0, len(gradient))
    edges = sorted({0, split(0, middle), middle, split(middle, len(gradient)) if middle < len(gradient) else middle,
                    len(gradient)})
    values = np.zeros(len(gradient))
    for lo, hi in zip(edges, edges[1:]):
        values[lo:hi] = gradient[lo:hi].sum() / (weight[lo:hi].sum() + SMOOTHING)
    return values


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that splits both measures of a pair once: its gain and its table."""
    g = np.pad(gradient.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    w = np.pad(weight.cumsum(0).cumsum(1), ((1, 0), (1, 0)))

    def corners(s: np.ndarray) -> np.ndarray:
        a = s[1:-1, 1:-1]
        b, c = s[1:-1, -1:] - a, s[-1:, 1:-1] - a
        return np.stack([a, b, c, s[-1, -1] - a - b - c])

    sums, weights = corners(g), corners(w) + SMOOTHING
    gain = (sums**2 / weights).sum(0)
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    a, b, c, d = (sums / weights)[:, i, j]
    table = np.empty(gradient.shape)
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :], table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = a, b, c, d
    return float(gain[i, j]), table


@dataclass
class AdditiveModel:
    """Edges of the bins, a table per measure, and a table per pair of measures."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def _bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, i], "right") for i, e in enumerate(self.edges)], 1)

    def _coarse(self, bins: np.ndarray, i: int) -> np.ndarray:
        return bins[:, i] * PAIR_BINS // (len(self.edges[i]) + 1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        bins = self._bins(rows)
        total = np.full(len(rows), self.start)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[self._coarse(bins, i), self._coarse(bins, j)]
        return 1 / (1 + np.exp(-total))

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit to labels of 0 and 1; without rows every score is one half."""
        positive = (labels.sum() + 1) / (len(labels) + 2)
        quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
        edges = [np.unique(np.quantile(column, quantiles)) if len(rows) else np.zeros(0) for column in rows.T]
        model = cls(float(np.log(positive / (1 - positive))), edges, [np.zeros(len(e) + 1) for e in edges], {})
        if len(rows) == 0 or labels.min() == labels.max():
            return model
        bins = model._bins(rows)
        total = np.full(len(rows), model.start)

        def residual() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return labels - p, p * (1 - p)

        for _ in range(ROUNDS):
            for i, table in enumerate(model.tables):
                g, w = (np.bincount(bins[:, i], x, len(table)) for x in residual())
                step = RATE * _step(g, w)
                table += step
                total += step[bins[:, i]]

        def best(i: int, j: int) -> tuple[float, np.ndarray, np.ndarray]:
            cell = model._coarse(bins, i) * PAIR_BINS + model._coarse(bins, j)
            shape = PAIR_BINS, PAIR_BINS
            g, w = (np.bincount(cell, x, PAIR_BINS**2).reshape(shape) for x in residual())
            return *_quadrants(g, w), cell

        ranked = sorted(combinations(range(len(edges)), 2), key=lambda pair: -best(*pair)[0])
        model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in ranked[:PAIRS]}
        for _ in range(ROUNDS // 3):
            for pair, table in model.pairs.items():
                _, step, cell = best(*pair)
                table += RATE * step
                total += RATE * step.ravel()[cell]
        return model


def _measured(docs: DataFrame, extra: str = "") -> DataFrame:
    """`doc_id` and the measures of every text, with further columns kept."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(measures)

    return docs.select("doc_id", *filter(None, [extra]), measure("text").alias("measures"))


def fit_quality_model(docs: DataFrame, labels: DataFrame, column: str = "quality",
                      most: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on at most `most` labelled documents; `docs` has `doc_id` and `text`."""
    chosen = F.broadcast(training_labels(labels, column, most))  # `most` pairs of numbers
    rows = _measured(docs.join(chosen, "doc_id"), "label").toPandas().sort_values("doc_id")
    table = np.array(rows["measures"].tolist(), float).reshape(-1, len(MEASURES))
    return AdditiveModel.fit(table, rows["label"].to_numpy(float))


def scorer(model: AdditiveModel) -> Callable[[str], Column]:
    """A column function from texts to the probability of label 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([measures(text or "") for text in texts]).reshape(-1, len(MEASURES))
        return pd.Series(model.score(rows))

    return score


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score the quality of every text: `doc_id` and `score`, the probability of label 1.

    Null and empty texts get the score of a text without words.  Rows that repeat an id
    are scored each.  Labels with nulls are left out; without labels every score is one half.
    """
    rows = id_and_text(docs, id_col, text_col)
    return rows.select("doc_id", scorer(fit_quality_model(rows, labels))("text").alias("score"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows, as they are, whose text reaches the threshold."""
    model = fit_quality_model(id_and_text(docs, id_col, text_col), labels)
    return docs.where(scorer(model)(text_col) >= threshold)


def document_quality(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Quality scores of all documents, and which documents pass the threshold."""
    scored = score_quality(read_corpus(spark, root), read_corpus(spark, root, "labels"))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
