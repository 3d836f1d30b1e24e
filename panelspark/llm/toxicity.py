"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Unlabelled texts are mostly harmless but hold toxic ones too, so treating them as
negatives would teach the model to miss those.  The risk is corrected by the share of
toxic texts instead: from the loss of the unlabelled texts as negatives, that of the
toxic ones in their share is taken off.  A flexible model can push this difference
below zero, which is a sign of overfitting; steps then go the other way.

The features are the words of a text and their beginnings, chosen by how much more
often they occur in toxic texts.  Each counts by its presence and by its rate.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.corpus import id_and_text, join_listed, read_corpus, stored
from panelspark.llm.labels import is_held_out, permitted_labels, training_labels

#: Most documents to fit the weights on: labelled ones, toxic ones among them, and unlabelled ones.
LABELLED_ROWS, TOXIC_ROWS, UNLABELLED_ROWS = 20_000, 2_000, 6_000
#: A feature is in so many different toxic texts at least, and so many times as common there as in all texts.
FEATURES, LEAST_TEXTS, LIFT = 300, 3, 3
STEPS, RATE, DECAY = 400, 0.05, 1e-4
BEGINNINGS = (4, 5, 6, 7)
MEMO_WORDS = 400_000
#: Bits of the maps that tell which texts are toxic, and which features are in enough of them.
MARKS = 1 << 23

_MARKS = re.compile(r"[\W\d_]+")


def word_features(word: str) -> set[int]:
    """Hashes of a word in lower case without marks, and of its beginnings."""
    word = _MARKS.sub("", word).lower()
    parts = {word[:n] for n in BEGINNINGS if len(word) > n} | ({word + "."} if word else set())
    return {zlib.crc32(part.encode()) for part in parts}


def describer(features: list[int]) -> Callable[[str], np.ndarray]:
    """A function from texts to the presence and the rate of the given features.

    The rate is near 0 for one word in thousands and near 1 for one word in ten.
    """
    place = {feature: i for i, feature in enumerate(features)}

    class Known(dict):
        def __missing__(self, word: str) -> tuple[int, ...]:
            if len(self) >= MEMO_WORDS:
                self.clear()
            found = self[word] = tuple(place[f] for f in word_features(word) if f in place)
            return found

    known = Known()

    def describe(text: str) -> np.ndarray:
        words = text.split()
        counts = np.zeros(len(features), "f4")
        for found, times in Counter(map(known.__getitem__, words)).items():
            if found:
                counts[list(found)] += times
        return np.concatenate([counts > 0, counts / (counts + len(words) / 100 + 1e-9)])

    return describe


@dataclass
class ToxicityModel:
    """The chosen features, a weight for the presence and the rate of each, and a start."""

    features: list[int]
    weights: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.start - rows @ self.weights))


def fit_from_positive(toxic: np.ndarray, others: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and start of a logistic model of least corrected risk, no part of it below zero.

    `toxic` and `others` hold a row of features per text; `prior` is the share of toxic texts.
    """
    width = toxic.shape[1]
    p, u = (np.hstack([x, np.ones((len(x), 1))]).astype("f4") for x in (toxic, others))
    weights = np.zeros(width + 1, "f4")
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, (STEPS if width and len(p) and len(u) else 0) + 1):
        zp, zu = p @ weights, u @ weights
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        as_negatives = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        up = -prior * (1 - sp) @ p / len(p)
        down = su @ u / len(u) - prior * sp @ p / len(p)
        slope = (up + down if as_negatives >= 0 else -down) + DECAY * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        move = RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights = weights - move.astype("f4")
    return weights[:-1], float(weights[-1])


def _feature_counter(marked: np.ndarray | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that counts in how many texts each feature is, and in how many toxic ones.

    It sums for a task as far as memory allows, and leaves out features that are not marked.
    """

    def wanted(word: str) -> set[int]:
        found = word_features(word)
        return found if marked is None else {f for f in found if marked[f % MARKS >> 3] >> (f & 7) & 1}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, set[int]] = {}
        texts, toxic = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            columns = [list(texts), list(texts.values()), [toxic[feature] for feature in texts]]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["feature", "texts", "toxic"])

        for batch in batches:
            for text, is_toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                found = set()
                for word in set(text.as_py().split()):
                    if word not in known:
                        known[word] = wanted(word)
                    found |= known[word]
                texts.update(found)
                if is_toxic:
                    toxic.update(found)
                if len(known) >= MEMO_WORDS:
                    known.clear()
                if len(texts) >= MEMO_WORDS:
                    yield counted()
                    texts.clear()
                    toxic.clear()
        yield counted()

    return count


def _marked(values: DataFrame, value: Column) -> np.ndarray:
    """Bytes with a bit for every value: a map of MARKS bits, whatever number of values there is.

    Values share the bits by their remainder, so some others seem to be marked too.
    """
    bits = (
        values.select(F.pmod(value, F.lit(MARKS)).alias("bit")).groupBy(F.expr("bit div 8").alias("byte"))
        .agg(F.bit_or(F.expr("shiftleft(1, cast(bit % 8 as int))")).alias("bits")).toPandas()
    )
    marked = np.zeros(MARKS // 8, "u1")
    marked[bits["byte"].to_numpy("i8")] = bits["bits"].to_numpy("u1")
    return marked


def _mark_toxic_features(docs: DataFrame, toxic_ids: DataFrame) -> np.ndarray:
    """The features that are in enough toxic texts to be chosen, as a map of bits.

    Both the toxic texts and their features are told by such a map, so no text is shuffled.
    What is marked by chance is counted like the others and then not chosen.
    """
    doc = F.xxhash64(F.col("doc_id").cast("string"))
    toxic, count = _marked(toxic_ids, doc), _feature_counter()

    def count_toxic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def is_toxic(batch: pa.RecordBatch) -> pa.Array:
            place = batch["place"].to_numpy()
            return pa.array(toxic[place >> 3] >> (place & 7) & 1 == 1)

        yield from count(batch.filter(is_toxic(batch)) for batch in batches)

    frequent = (
        docs.select("text", F.lit(1).alias("toxic"), F.pmod(doc, F.lit(MARKS)).alias("place"))
        .mapInArrow(count_toxic, "feature long, texts long, toxic long")
        .groupBy("feature").agg(F.sum("toxic").alias("toxic")).where(F.col("toxic") >= LEAST_TEXTS)
    )
    return _marked(frequent, F.col("feature"))


def _choose_features(docs: DataFrame, toxic_ids: DataFrame) -> list[int]:
    """Features that most surely occur in more toxic texts than their usual share.

    All documents count, and equal texts count once.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    different = stored(
        rows.select("doc_id", "row", F.xxhash64("text").alias("same"))
        .join(toxic_ids.select("doc_id", F.lit(1).alias("toxic")).distinct(), "doc_id", "left")
        .groupBy("same").agg(F.min("row").alias("row"), F.coalesce(F.max("toxic"), F.lit(0)).alias("toxic"))
        .select("row", "toxic"), "toxicity",
    )
    n, toxic = different.agg(F.count("row"), F.sum("toxic")).first()
    if not toxic:
        return []
    share, usual = F.col("toxic") / toxic, (F.col("texts") + 1) / (n + 2)
    chosen = (
        join_listed(rows, different, "row").select("text", "toxic")
        .mapInArrow(_feature_counter(_mark_toxic_features(docs, toxic_ids)), "feature long, texts long, toxic long")
        .groupBy("feature").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= LEAST_TEXTS) & (share >= LIFT * usual))
        .orderBy(F.desc((share - usual) / F.sqrt(usual)), "feature").limit(FEATURES)
    )
    return [row["feature"] for row in chosen.select("feature").collect()]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, column: str = "toxic",
    labelled_rows: int = LABELLED_ROWS, toxic_rows: int = TOXIC_ROWS, unlabelled_rows: int = UNLABELLED_ROWS,
) -> ToxicityModel:
    """Learn from documents labelled toxic and from all documents as unlabelled text.

    Features are chosen by counts over all documents and labels.  The weights are fitted,
    and the share of toxic texts is taken, on samples of the given sizes at most.
    """
    labelled = training_labels(labels, column, labelled_rows)
    n, positive = labelled.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    prior = min(0.5, (positive + 1) / (n + 2))
    toxic_ids = labelled.where("label = 1").limit(toxic_rows).select("doc_id", F.lit(1).alias("toxic"))
    other_ids = (
        docs.select("doc_id", F.lit(0).alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(unlabelled_rows)
    )
    chosen = F.broadcast(toxic_ids.union(other_ids))  # bounded by the two limits
    texts = stored(docs.join(chosen, "doc_id").select("doc_id", "toxic", "text"), "toxicity").repartition(16, "doc_id")
    features = _choose_features(docs, permitted_labels(labels, column).where("label = 1"))

    @F.pandas_udf("array<float>")
    def described(column: pd.Series) -> pd.Series:
        return column.map(describer(features))

    rows = texts.select("doc_id", "toxic", described("text").alias("row")).toPandas().sort_values("doc_id")
    groups = (
        np.array(part.tolist(), "f4").reshape(len(part), 2 * len(features))
        for part in (rows.loc[rows["toxic"] == kind, "row"] for kind in (1, 0))
    )
    return ToxicityModel(features, *fit_from_positive(*groups, prior))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text: `doc_id` and `score`, the probability that it is toxic.

    Null and empty texts have no features and get the lowest start.  Rows that repeat an
    id are scored each.  Without toxic labels every text gets the same low score.
    """
    rows = id_and_text(docs, id_col, text_col)
    model = fit_toxicity_model(rows, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describe = describer(model.features)
        for batch in batches:
            scores = [float(model.score(describe(text.as_py()))) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity scores of all documents, and which documents reach the threshold."""
    scored = score_toxicity(read_corpus(spark, root), read_corpus(spark, root, "labels"))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
