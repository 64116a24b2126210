"""Toxicity scores from a classifier that treats groups of people alike.

The model is a logistic regression on which words and word beginnings a text
holds, so that it knows an insult in all its forms. Trained plainly
on text where insults and mentions of a group come together, it would count the
mention itself as toxic. So each labelled text that names a group is also read
with the group's word swapped for that of every other group of the same kind,
and the squared change of the score is added to the loss. This pulls the
weights of those words together, and a small penalty on their size, as on all
weights, pulls them towards nothing: neutral mentions don't raise the score.

The model is fitted on a bounded sample: at most about ``TRAIN_DOCS`` labelled
documents, chosen by a hash of their ids, and of the features whose share of toxic
texts differs from the average beyond chance the ``FEATURES`` clearest. Null or empty texts have no words and get the score of
the intercept. Rows with a null label teach nothing. Without labels of both
kinds the score is the share of toxic labels, or 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.tables import map_batches, read_table, stored
from shoplytics.llm.words import plain_words

# Words that name groups; those of one line can stand for each other in a sentence.
GROUPS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("woman", "man"),
    ("women", "men"),
    ("immigrant", "refugee", "foreigner", "citizen"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "blind", "deaf"),
)

TRAIN_DOCS = 20_000
FEATURES = 400
# Standard deviations from the average share of toxic texts; among a million words none gets there by chance.
LEAST_SURPLUS = 5.0
SHRINKAGE = 0.1
FAIRNESS = 10.0
STEPS = 25
# Lengths in characters of the word beginnings that count as features of their own.
BEGINNINGS = (3, 4, 5, 6)
THRESHOLD = 0.7


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    intercept: float

    def score(self, text: str | None) -> float:
        held = self.weights.keys() & text_features(text)
        return float(1 / (1 + np.exp(-self.intercept - sum(self.weights[feature] for feature in sorted(held)))))


def word_features(word: str) -> list[str]:
    """The word and its beginnings, marked by a hyphen."""
    return [word, *(f"{word[:length]}-" for length in BEGINNINGS if length < len(word))]


def text_features(text: str | None) -> set[str]:
    words = set(b" ".join(plain_words(text)).decode().split(" ")) - {""}
    return words.union(*({f"{w[:n]}-" for w in words if len(w) > n} for n in BEGINNINGS))


def fit_weights(held: np.ndarray, toxic: np.ndarray, features: list[str], fairness: float = FAIRNESS) -> np.ndarray:
    """Weights of ``features`` and the intercept, by Newton's method; ``held`` has a row of 0 and 1 for each text."""
    place = {feature: i for i, feature in enumerate(features)}
    rows = np.column_stack([held, np.ones(len(held))]).astype(np.float64)
    penalty = np.diag(np.append(np.full(len(features), SHRINKAGE), 1e-6))

    def vector(word: str) -> np.ndarray:
        known = [place[feature] for feature in word_features(word) if feature in place]
        return np.bincount(known, minlength=len(penalty)).astype(float)

    for group in GROUPS:
        for word in place.keys() & set(group):
            texts = held[:, place[word]].sum() / (len(group) - 1)
            for other in group:
                change = vector(other) - vector(word)
                penalty += fairness * texts * np.outer(change, change)
    weights = np.zeros(len(penalty))
    for _ in range(STEPS):
        expected = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (expected - toxic) + penalty @ weights
        curve = (rows * (expected * (1 - expected))[:, None]).T @ rows + penalty
        step = np.linalg.solve(curve, slope)
        weights -= step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def learn(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> ToxicityModel:
    """Fit the model on ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks with 0 or 1."""
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int"))
    count, toxic = labels.agg(F.count("*"), F.sum("toxic")).first()
    if not count or toxic in (0, count):
        share = (toxic or 0) / max(1, count)
        return ToxicityModel({}, float(np.log(max(share, 1e-9) / max(1 - share, 1e-9))))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * train_docs / count)

    def feature_sets(rows: pa.RecordBatch) -> dict:
        held = [list(text_features(text)) for text in rows.column("text").to_pylist()]
        return {"toxic": rows.column("toxic"), "features": held}

    # The sample is bounded, and so small enough to be sent to all tasks.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    held = stored(map_batches(sample, feature_sets, "toxic int, features array<string>"))
    texts, toxic_texts = held.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counted = held.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("k")
    )
    rate = toxic_texts / max(1, texts)
    surplus = F.abs(F.col("k") - F.col("n") * rate) / F.sqrt(F.col("n") * (rate * (1 - rate) + 1e-9))
    named = F.col("feature").isin([word for group in GROUPS for word in group])
    best = counted.where(named | (surplus >= LEAST_SURPLUS)).orderBy(F.desc(named), F.desc(surplus), "feature").limit(FEATURES)
    features = sorted(row.feature for row in best.select("feature").collect())
    known = F.array(*map(F.lit, features)) if features else F.array().cast("array<string>")
    rows = held.select("toxic", F.array_intersect("features", known).alias("features")).collect()
    place = {word: i for i, word in enumerate(features)}
    matrix = np.zeros((len(rows), len(features)), np.float32)
    for i, row in enumerate(rows):
        matrix[i, [place[feature] for feature in row.features]] = 1
    weights = fit_weights(matrix, np.array([row.toxic for row in rows], float), features)
    return ToxicityModel(dict(zip(features, weights.tolist())), float(weights[-1]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of each row of ``docs``."""

    def batch(rows: pa.RecordBatch) -> dict:
        return {"doc_id": rows.column("doc_id"), "score": [model.score(text) for text in rows.column("text").to_pylist()]}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), batch, "doc_id long, score double")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    scored = score(docs, learn(docs, labels.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
