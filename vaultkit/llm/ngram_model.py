"""Interpolated modified Kneser-Ney bigram model.

Spark counts the n-grams in ranges of their hashes. Each range becomes a set of
sorted arrays in the shared checkpoint folder, which the scoring tasks map into
memory and search. A bigram's 64-bit key holds 32 bits of either word's hash, so
bigrams with the same context stand together; single words keep all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.llm.scoring import id_remainder, score_texts
from vaultkit.llm.shared_arrays import map_array, write_array
from vaultkit.llm.tables import stored, table
from vaultkit.llm.words import SPACED, Texts, hash_words, text_slices
from vaultkit.sources.store import work_root

START, END = np.uint64(0x5EED0F7E87000001), np.uint64(0xE0D0F7E87000002D)
#: Text bytes whose counts one range holds on average; bounds the memory of a merging task.
RANGE_BYTES = 32_000_000
#: Text bytes counted together before anything is shuffled.
COUNT_BYTES = 12_000_000
#: Larger counts are kept in a short list of their own.
_MANY = 255
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def token_stream(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes with one end per text, the token before each, and the first token of each text."""
    words = hash_words(texts, SPACED)
    tokens = np.insert(words.hashes, words.first[1:], END)
    first = words.first[:-1] + np.arange(len(texts))
    before = np.concatenate([[START], tokens[:-1]]).astype(np.uint64)
    before[first] = START
    return tokens, before, first


def _bigrams(tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
    return (before & ~_LOW) | (tokens >> _HALF)


def _range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Which of ``ranges`` equal hash ranges each key falls into."""
    return ((keys >> _HALF) * np.uint64(ranges) >> _HALF).astype(np.int64)


def _total(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their summed counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts[order], first)


def _parcels(kind: str, keys: np.ndarray, counts: np.ndarray, ranges: int) -> Iterator[tuple]:
    """Sorted keys and counts cut by range; upper halves are stored as steps, which compress well."""
    cuts = np.searchsorted(_range_of(keys, ranges), np.arange(ranges + 1))
    for at in np.flatnonzero(np.diff(cuts)):
        own = keys[cuts[at] : cuts[at + 1]]
        steps = np.diff(own >> _HALF, prepend=np.uint64(0)).astype(np.uint32)
        yield kind, int(at), steps.tobytes(), (own & _LOW).astype(np.uint32).tobytes(), counts[cuts[at] : cuts[at + 1]].astype(np.int64).tobytes()


def _unpacked(parcels: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    keys = [
        np.cumsum(np.frombuffer(high, np.uint32), dtype=np.uint64) << _HALF | np.frombuffer(low, np.uint32)
        for high, low in zip(parcels["high"], parcels["low"], strict=True)
    ]
    counts = [np.frombuffer(c, np.int64) for c in parcels["counts"]]
    return _total(np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros(0, np.int64), *counts]))


_PARCEL = "kind string, part int, high binary, low binary, counts binary"


def _counted(texts: DataFrame, ranges: int, kind: str) -> DataFrame:
    """Counts of words or pairs (bigrams), summed over some megabytes of text each."""

    def run(batches):
        for batch in batches:
            rows = []
            for _, _, some in text_slices(batch.column(0), COUNT_BYTES):
                tokens, before, _ = token_stream(some)
                keys = tokens if kind == "word" else _bigrams(tokens, before)
                rows += _parcels(kind, *np.unique(keys, return_counts=True), ranges)
            if rows:
                yield _batch(rows)

    return texts.select("text").mapInArrow(run, _PARCEL)


def _batch(rows: list[tuple]):
    import pyarrow as pa

    kinds = [pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    names = ["kind", "part", "high", "low", "counts"]
    return pa.RecordBatch.from_arrays([pa.array(x, type=t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def _count_classes(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.array([(counts == i).sum() for i in range(1, 5)], dtype=np.int64)


def discounts(classes: np.ndarray) -> np.ndarray:
    """Discounts for counts 0, 1, 2 and 3 or more, from the number of n-grams seen 1 to 4 times."""
    n1, n2, n3, n4 = (float(x) for x in classes)
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 1, 2, 3])


@dataclass
class KneserNey:
    """The stored model: where its arrays are, and its totals."""

    root: str
    ranges: int
    tokens: int
    types: int
    pairs: int
    discount: np.ndarray
    lower_discount: np.ndarray
    lower_left: float
    _arrays: dict = field(default_factory=dict, repr=False)

    def _array(self, name: str, part: int, kind: str) -> np.ndarray:
        if (name, part) not in self._arrays:
            self._arrays[name, part] = map_array(self.root, f"{name}-{part}", kind)
        return self._arrays[name, part]

    def _look_up(self, keys: np.ndarray, index: tuple[str, str], columns: dict[str, str]) -> list[np.ndarray]:
        """Values stored for sorted keys; 0 where a key is unknown."""
        out = [np.zeros(len(keys)) for _ in columns]
        wide = keys << _HALF if index[1] == "u4" else keys
        cuts = np.searchsorted(_range_of(wide, self.ranges), np.arange(self.ranges + 1))
        for part in np.flatnonzero(np.diff(cuts)):
            known = self._array(index[0], part, index[1])
            if not len(known):
                continue
            own = keys[cuts[part] : cuts[part + 1]].astype(known.dtype)
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            hit = np.flatnonzero(known[at] == own)
            for values, (name, kind) in zip(out, columns.items(), strict=True):
                values[cuts[part] + hit] = self._array(name, part, kind)[at[hit]]
        return out

    def __call__(self, texts: Texts) -> dict[str, np.ndarray]:
        """n_tokens, n_known, base_score (smoothed single-word counts) and score, in log10."""
        tokens, before, first = token_stream(texts)
        words, word_at = np.unique(tokens, return_inverse=True)
        count, follows = self._look_up(words, ("word", "u8"), {"word_count": "i8", "word_follows": "u4"})
        base = np.log10((count + 0.5) / (self.tokens + 0.5 * (self.types + 1)))
        lower = self.lower_left / (self.types + 1) + np.maximum(follows - self.lower_discount[np.minimum(follows, 3).astype(int)], 0) / max(self.pairs, 1)

        pairs, pair_at = np.unique(_bigrams(tokens, before), return_inverse=True)
        (seen,) = self._look_up(pairs, ("pair", "u8"), {"pair_count": "u1"})
        many = np.flatnonzero(seen == _MANY)
        seen[many] = self._look_up(pairs[many], ("many", "u8"), {"many_count": "i8"})[0]
        contexts, context_at = np.unique(pairs >> _HALF, return_inverse=True)
        total, *kinds = self._look_up(contexts, ("context", "u4"), {"context_count": "i8", "once": "u4", "twice": "u4", "more": "u4"})
        left = np.where(total > 0, sum(d * n for d, n in zip(self.discount[1:], kinds, strict=True)) / np.maximum(total, 1), 1.0)
        higher = np.maximum(seen - self.discount[np.minimum(seen, 3).astype(int)], 0) / np.maximum(total, 1)[context_at]
        chance = higher[pair_at] + left[context_at][pair_at] * lower[word_at]
        return {
            "n_tokens": np.diff(np.append(first, len(tokens))),
            "n_known": np.add.reduceat((count > 0)[word_at].astype(np.int64), first),
            "base_score": np.add.reduceat(base[word_at], first),
            "score": np.add.reduceat(np.log10(chance), first),
        }


def train_kneser_ney(texts: DataFrame) -> KneserNey:
    """Count all n-grams of a ``text`` column and store the model's arrays.

    Null texts count as empty ones, which still have an end. An empty table gives
    a model in which every token has the same chance.
    """
    spark = texts.sparkSession
    root = work_root(spark, "ngram-model")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + size // RANGE_BYTES

    def merge_pairs(parcels: pd.DataFrame) -> pd.DataFrame:
        part = int(parcels["part"].iloc[0])
        keys, counts = _unpacked(parcels)
        many = counts >= _MANY
        write_array(root, f"pair-{part}", keys)
        write_array(root, f"pair_count-{part}", np.minimum(counts, _MANY).astype(np.uint8))
        write_array(root, f"many-{part}", keys[many])
        write_array(root, f"many_count-{part}", counts[many])
        first = np.flatnonzero(np.r_[True, (keys[1:] ^ keys[:-1]) > _LOW])
        write_array(root, f"context-{part}", (keys[first] >> _HALF).astype(np.uint32))
        write_array(root, f"context_count-{part}", np.add.reduceat(counts, first))
        for name, chosen in (("once", counts == 1), ("twice", counts == 2), ("more", counts > 2)):
            write_array(root, f"{name}-{part}", np.add.reduceat(chosen, first, dtype=np.uint32))
        # How many contexts of this range each word follows.
        word, contexts = np.unique(keys & _LOW, return_counts=True)
        totals = ("totals", -1, b"", b"", np.append(_count_classes(counts), len(keys)).tobytes())
        return pd.DataFrame([*_parcels("follows", word << _HALF, contexts, ranges), totals], columns=["kind", "part", "high", "low", "counts"])

    def merge_words(parcels: pd.DataFrame) -> pd.DataFrame:
        part = int(parcels["part"].iloc[0])
        keys, counts = _unpacked(parcels[parcels["kind"] == "word"])
        follows, contexts = _unpacked(parcels[parcels["kind"] == "follows"])
        own = np.zeros(len(keys), dtype=np.uint32)
        if len(follows):
            at = np.minimum(np.searchsorted(follows, keys & ~_LOW), len(follows) - 1)
            own = np.where(follows[at] == keys & ~_LOW, contexts[at], 0).astype(np.uint32)
        write_array(root, f"word-{part}", keys)
        write_array(root, f"word_count-{part}", counts)
        write_array(root, f"word_follows-{part}", own)
        sums = [*_count_classes(contexts), (contexts > 2).sum(), len(keys), counts.sum()]
        return pd.DataFrame({"totals": [[int(x) for x in sums]]})

    # Hashing the texts twice costs less than keeping all counts on disk.
    merged = stored(_counted(texts, ranges, "pair").groupBy("part").applyInPandas(merge_pairs, _PARCEL), "ngram-follows")
    pair_totals = [np.frombuffer(r[0], np.int64) for r in merged.where("kind = 'totals'").select("counts").collect()]
    words = _counted(texts, ranges, "word").unionByName(merged.where("kind = 'follows'"))
    word_totals = words.groupBy("part").applyInPandas(merge_words, "totals array<long>").collect()
    pairs = np.sum([np.zeros(5, np.int64), *pair_totals], axis=0)
    lower = np.sum([np.zeros(7, np.int64), *(np.array(r[0]) for r in word_totals)], axis=0)
    lower_discount = discounts(lower[:4])
    kept = float(lower_discount[1:] @ lower[[0, 1, 4]]) / pairs[4] if pairs[4] else 1.0
    return KneserNey(root, ranges, int(lower[6]), int(lower[5]), int(pairs[4]), discounts(pairs[:4]), lower_discount, kept)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of four of five folds.

    ``base_score`` is the text's log10 probability under smoothed single-word
    counts, ``score`` under the Kneser-Ney model.
    """
    docs = table(spark, folder, "documents")
    model = train_kneser_ney(docs.where(id_remainder(F.col("doc_id"), 5) != 1))
    return score_texts(docs, model, "n_tokens long, n_known long, base_score double, score double", most_rows=1 << 30).select(
        "doc_id",
        (id_remainder(F.col("doc_id"), 5) == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
