"""Quality classifier: ordinal regression on graded ratings.

A cumulative-link model shares one weight per hashed text feature between all
grades and separates the grades by ordered thresholds:
``P(grade > j) = sigmoid(w . x - threshold_j)``. It gives an expected grade and
the probability of reaching a wanted grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.llm.scoring import balanced_sample, keep_texts, score_texts
from vaultkit.llm.tables import table
from vaultkit.llm.words import SPACED, Texts, hash_words, mix

#: Bound of the training sample per grade.
SAMPLE_PER_GRADE = 1500
#: Hashed features: shapes of four characters, repetition of words, and words.
SHAPES, REPEATS, WORDS = 1 << 12, 64, 1 << 18
STEPS, RATE, DECAY = 200, 0.05, 1e-5
#: A document is selected if it reaches grade 1 with this probability.
MIN_TAIL = 0.5

_SHAPE = np.arange(256, dtype=np.uint32)
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("a") : ord("z") + 1] = ord("a")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")
_SHAPE[128:] = ord("a")


def text_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features as (text, feature, value); each block is scaled by the text's length."""
    n = len(texts)
    owner = np.repeat(np.arange(n), np.diff(texts.bounds))
    shape = _SHAPE[texts.data]
    parts = []
    if len(shape) > 3:
        gram = shape[:-3] << 24 | shape[1:-2] << 16 | shape[2:-1] << 8 | shape[3:]
        hashed = (gram * np.uint32(0x9E3779B1)) >> np.uint32(20)
        inside = owner[:-3] == owner[3:]
        counts = np.bincount(owner[:-3][inside] * SHAPES + hashed[inside], minlength=n * SHAPES)
        cells = np.flatnonzero(counts)
        rows = cells // SHAPES
        parts.append((rows, cells % SHAPES, 10 * counts[cells] / np.bincount(rows, counts[cells], minlength=n)[rows]))
    words = hash_words(texts, SPACED)
    size = np.diff(words.first)
    owner = np.repeat(np.arange(n), size)
    if len(owner):
        parts.append((owner, SHAPES + REPEATS + (words.hashes >> np.uint64(46)).astype(np.int64), 1 / np.sqrt(size)[owner]))
        # How often a word repeats one of the few before it, in tenths of the text's words.
        for back in (1, 2, 3):
            same = np.zeros(len(owner))
            same[back:] = (words.hashes[back:] == words.hashes[:-back]) & (owner[back:] == owner[:-back])
            share = np.bincount(owner, same, minlength=n) / np.maximum(size, 1)
            parts.append((np.arange(n), np.full(n, SHAPES + back), 5 * share))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class GradeModel:
    """Shared weights and ordered thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def __call__(self, texts: Texts) -> dict[str, np.ndarray]:
        """expected_grade, tail (probability of grade 1 or more), top (of the highest grade) and selected."""
        rows, features, values = text_features(texts)
        line = np.bincount(rows, self.weights[features] * values, minlength=len(texts))
        above = _sigmoid(line[:, None] - self.thresholds)
        return {
            "expected_grade": above.sum(axis=1),
            "tail": above[:, 0],
            "top": above[:, -1],
            "selected": above[:, 0] >= MIN_TAIL,
        }


def fit_grades(rows: np.ndarray, features: np.ndarray, values: np.ndarray, grades: np.ndarray) -> GradeModel:
    """Fit by full-batch Adam on the ordinal likelihood; thresholds stay ordered through positive gaps."""
    levels = max(int(grades.max()), 1)
    weights = np.zeros(SHAPES + REPEATS + WORDS)
    gaps = np.concatenate([[-0.5], np.zeros(levels - 1)])  # first threshold, then log gaps
    params = [weights, gaps]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, STEPS + 1):
        thresholds = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
        line = np.bincount(rows, weights[features] * values, minlength=len(grades))
        above = _sigmoid(line[:, None] - thresholds)
        edges = np.hstack([np.ones((len(line), 1)), above, np.zeros((len(line), 1))])
        slopes = edges * (1 - edges)
        at = np.arange(len(line))
        chance = np.maximum(edges[at, grades] - edges[at, grades + 1], 1e-9)
        slope = (slopes[at, grades] - slopes[at, grades + 1]) / chance / len(line)
        by_threshold = np.zeros((len(line), levels + 2))
        by_threshold[at, grades] -= slopes[at, grades] / chance / len(line)
        by_threshold[at, grades + 1] += slopes[at, grades + 1] / chance / len(line)
        from_right = np.cumsum(by_threshold.sum(axis=0)[1:-1][::-1])[::-1]
        gradients = [
            np.bincount(features, slope[rows] * values, minlength=len(weights)) - DECAY * weights,
            from_right * np.concatenate([[1.0], np.exp(gaps[1:])]),
        ]
        for p, g, (m, v) in zip(params, gradients, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p += RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return GradeModel(weights.astype(np.float32), np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])])))


def train_grade_model(docs: DataFrame, ratings: DataFrame, per_grade: int = SAMPLE_PER_GRADE) -> GradeModel:
    """Fit on a bounded sample of documents with a rating (doc_id, grade from 0 upwards).

    Rows without id, text or grade are left out. Without any rated document every
    text gets even odds and is selected.
    """
    sample = balanced_sample(ratings.where("doc_id is not null and grade is not null"), "grade", per_grade)
    rated = {r["doc_id"]: int(r["grade"]) for r in sample.collect()}
    if not rated:
        return GradeModel(np.zeros(SHAPES + REPEATS + WORDS, np.float32), np.zeros(1))

    def features(texts: Texts) -> dict[str, list]:
        rows, names, values = text_features(texts)
        order = np.argsort(rows, kind="stable")
        cuts = np.searchsorted(rows[order], np.arange(1, len(texts)))
        return {
            "names": [x.astype(np.int32).tobytes() for x in np.split(names[order], cuts)],
            "weights": [x.astype(np.float32).tobytes() for x in np.split(values[order], cuts)],
        }

    # The sample is bounded, so its ids may be broadcast.
    chosen = docs.where("text is not null").join(F.broadcast(sample.select("doc_id").distinct()), "doc_id", "left_semi")
    found = score_texts(chosen, features, "names binary, weights binary").collect()
    if not found:
        return GradeModel(np.zeros(SHAPES + REPEATS + WORDS, np.float32), np.zeros(1))
    names = [np.frombuffer(r["names"], np.int32) for r in found]
    rows = np.repeat(np.arange(len(found)), [len(x) for x in names])
    values = np.concatenate([np.frombuffer(r["weights"], np.float32) for r in found])
    return fit_grades(rows, np.concatenate(names), values, np.array([rated[r["doc_id"]] for r in found]))


def graded_ratings(labels: DataFrame) -> DataFrame:
    """Grades from the label table: 0 junk, 1 readable but abusive, 2 good. Rows that lack a needed rating are left out."""
    readable = F.when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, readable)
    return labels.select("doc_id", grade.alias("grade")).where("doc_id is not null and grade is not null")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document: expected grade, chance of reaching grades 1 and 2, and whether it is selected."""
    docs = table(spark, folder, "documents")
    model = train_grade_model(docs, graded_ratings(table(spark, folder, "labels")))
    return score_texts(docs, model, "expected_grade double, tail double, top double, selected boolean")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that likely reach grade 1; columns stay."""
    return keep_texts(docs, train_grade_model(docs, graded_ratings(labels)), "selected")
