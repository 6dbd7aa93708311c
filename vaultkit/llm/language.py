"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of hashed letter trigrams. Every
language has several centroids, found by clustering its training texts, and the
closest one by cosine names the language. Texts farther from every centroid
than nearly all training texts are from their own are rejected. A text of few
words is never as near as a long one, so the distance allowed follows length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.llm.scoring import balanced_sample, id_remainder, keep_texts, score_texts
from vaultkit.llm.tables import table
from vaultkit.llm.words import LOWER, Texts

DIMENSIONS = 4096
#: Bound of the training sample per language.
SAMPLE_PER_LANGUAGE = 600
CENTROIDS_PER_LANGUAGE = 3
#: Rejected: texts less similar to their centroid than this share of the least similar training text.
REJECT_SHARE = 0.5
#: Numbers of trigrams for which the least similarity is measured; between them it is interpolated.
LENGTHS = (1, 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024)
UNKNOWN = "und"

#: ASCII bytes that are no letters count as one gap between words.
_LETTERS = LOWER.copy()
_LETTERS[[i for i in range(128) if not chr(i).isalpha()]] = 0x20


def trigram_counts(texts: Texts) -> np.ndarray:
    """Hashed letter-trigram counts, one row per text; runs of non-letters count once."""
    n = len(texts)
    owner = np.repeat(np.arange(n), np.diff(texts.bounds))
    low = _LETTERS[texts.data]
    keep = low != 0x20
    keep[1:] |= low[:-1] != 0x20
    low, owner = low[keep].astype(np.uint32), owner[keep]
    if len(low) < 3:
        return np.zeros((n, DIMENSIONS), dtype=np.float32)
    gram = (low[:-2] << 16 | low[1:-1] << 8 | low[2:]) * np.uint32(0x9E3779B1) >> np.uint32(20)
    inside = owner[:-2] == owner[2:]
    cells = owner[:-2][inside] * DIMENSIONS + gram[inside]
    return np.bincount(cells, minlength=n * DIMENSIONS).reshape(n, DIMENSIONS).astype(np.float32)


def has_letter(texts: Texts) -> np.ndarray:
    """Whether each text has a letter of any script."""
    ascii_letter = (_LETTERS != 0x20) & (np.arange(256) < 128)
    counts = np.concatenate([[0], np.cumsum(ascii_letter[texts.data])])
    found = counts[texts.bounds[1:]] > counts[texts.bounds[:-1]]
    for i in np.flatnonzero(~found):
        text = texts.data[texts.bounds[i] : texts.bounds[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = any(c.isalpha() for c in text)
    return found


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _clusters(rows: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means, started from rows far from each other."""
    centres = rows[:1]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(10):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.array([rows[nearest == j].mean(axis=0) if (nearest == j).any() else c for j, c in enumerate(centres)]))
    return centres


@dataclass
class LanguageModel:
    """Centroids with their language, inverse document frequencies and the least similarity accepted at each of ``LENGTHS``."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray

    def __call__(self, texts: Texts) -> dict[str, np.ndarray | list]:
        """lang, score (cosine, 0 to 1) and accepted for each text."""
        if not self.languages:
            return {"lang": [UNKNOWN] * len(texts), "score": np.zeros(len(texts)), "accepted": np.zeros(len(texts), bool)}
        counts = trigram_counts(texts)
        near = _unit(np.sqrt(counts) * self.idf) @ self.centroids.T
        letters = has_letter(texts)
        score = np.where(letters, np.clip(near.max(axis=1), 0, 1), 0.0)
        lang = [self.languages[i] if ok else UNKNOWN for i, ok in zip(near.argmax(axis=1), letters, strict=True)]
        length = counts.sum(axis=1)
        least = np.interp(np.log2(np.maximum(length, 1)), np.log2(LENGTHS), self.least)
        # Without a single trigram there is nothing to measure; letters alone decide.
        return {"lang": lang, "score": score.astype(float), "accepted": letters & ((length == 0) | (score >= least))}


def _least_similarity(counts: np.ndarray, idf: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The similarity that nearly all texts of each length reach, less the margin of ``REJECT_SHARE``.

    Texts of every length are drawn from the trigrams of the training texts.
    """
    draw = np.random.default_rng(7)
    near: list[list[np.ndarray]] = [[] for _ in LENGTHS]
    for start in range(0, len(counts), 100):  # few rows at a time keep this small beside the sample itself
        shares = np.cumsum(counts[start : start + 100], axis=1)
        shares = shares[shares[:, -1] > 0]
        for length, found in zip(LENGTHS, near, strict=True):
            drawn = np.zeros((len(shares), DIMENSIONS), dtype=np.float32)
            for row, share in zip(drawn, shares, strict=True):
                at = np.searchsorted(share, draw.random(length) * share[-1], side="right")
                row += np.bincount(np.minimum(at, DIMENSIONS - 1), minlength=DIMENSIONS)
            found.append((_unit(np.sqrt(drawn) * idf) @ centroids.T).max(axis=1, initial=0))
    return np.array([REJECT_SHARE * float(np.quantile(rows, 0.01)) if len(rows) else 0.0 for rows in map(np.concatenate, near)])


def train_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit centroids on a bounded sample of rows with doc_id, text and lang.

    Rows without text or language are left out. Without any training row the
    model answers ``und`` for every text.
    """
    rows = balanced_sample(labelled.where("text is not null and lang is not null"), "lang", per_language)

    def features(texts: Texts) -> dict[str, np.ndarray | list]:
        return {"counts": [row.astype(np.float32).tobytes() for row in trigram_counts(texts)]}

    # The languages are looked up by id, so that features stay a function of the text alone.
    known = {r[0]: r[1] for r in rows.select("doc_id", "lang").collect()}
    found = [r for r in score_texts(rows, features, "counts binary", most_rows=200).collect() if r[0] in known]
    if not found:
        return LanguageModel([], np.zeros((0, DIMENSIONS)), np.zeros(DIMENSIONS), np.zeros(len(LENGTHS)))
    counts = np.array([np.frombuffer(r[1], dtype=np.float32) for r in found])
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(1)
    rows_ = _unit(np.sqrt(counts) * idf)
    langs = np.array([known[r[0]] for r in found])
    del found
    names, centres = [], []
    for lang in sorted(set(langs)):
        own = _clusters(rows_[langs == lang], CENTROIDS_PER_LANGUAGE)
        names += [str(lang)] * len(own)
        centres.append(own)
    centroids = np.vstack(centres)
    del rows_
    return LanguageModel(names, centroids, idf, _least_similarity(counts, idf, centroids))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; one fold of four is held out of training.

    ``accepted`` is false where the text is too far from every language.
    """
    docs = table(spark, folder, "documents")
    model = train_language_model(docs.where(id_remainder(F.col("doc_id"), 4) != 2))
    found = score_texts(docs, model, "lang string, score double, accepted boolean")
    return found.select(
        "doc_id", (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "accepted"
    )


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Documents close to a language that the corpus itself labels; columns stay."""
    return keep_texts(docs, train_language_model(docs), "accepted")
