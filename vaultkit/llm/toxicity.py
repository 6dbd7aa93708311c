"""Toxicity by a subsequence string kernel with Nystroem landmarks.

Two words are as similar as the three-letter subsequences they share, gaps
included at a discount, so an insult with letters inserted stays close to the
plain one. A support vector machine over similarities to landmark words scores
every word; a text scores as its most toxic word. Only texts are labelled, so
training alternates between fitting the machine and choosing, in each toxic
text, the word that explains its label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.llm.scoring import balanced_sample, id_remainder, score_texts
from vaultkit.llm.tables import table
from vaultkit.llm.words import LOWER, SPACED, Texts, hash_words

#: Bound of the training sample per label.
SAMPLE_PER_LABEL = 1000
LANDMARKS = 240
DECAY = 0.6
#: Largest distance from the first to the last letter of a subsequence.
SPAN = 5
#: Longer runs of letters are read in overlapping windows of this many bytes.
WINDOW = 24
ROUNDS = 3
TOXIC_FROM = 0.3

_CODES = 32
_GAPS = [(a, b) for a in range(1, SPAN) for b in range(1, SPAN) if a + b <= SPAN]
#: Letters 1 to 26, digits 27, other scripts' bytes 28 to 31; 0 for anything else.
_CODE = np.zeros(256, dtype=np.uint16)
_CODE[ord("a") : ord("z") + 1] = np.arange(1, 27)
_CODE[ord("0") : ord("9") + 1] = 27
_CODE[128:] = 28 + np.arange(128) % 4
_CODE = _CODE[LOWER]


@dataclass
class Pieces:
    """Distinct words as letter codes, and which of them each text holds (``piece`` sorted by ``owner``)."""

    codes: np.ndarray
    bounds: np.ndarray
    owner: np.ndarray
    piece: np.ndarray


def _windows(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over long stretches: index of the stretch, start and length."""
    counts = np.maximum((ends - starts - WINDOW + WINDOW // 2 - 1) // (WINDOW // 2), 0) + 1
    of = np.repeat(np.arange(len(starts)), counts)
    at = starts[of] + (np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)) * (WINDOW // 2)
    return of, at, np.minimum(WINDOW, ends[of] - at)


def word_pieces(texts: Texts) -> Pieces:
    """Distinct words of some texts; spelled-out letters (``i d i o t``) also count as one word."""
    words = hash_words(texts, SPACED)
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.first))
    short = words.lengths <= WINDOW
    _, first, piece = np.unique(words.hashes[short], return_index=True, return_inverse=True)
    starts, lengths = [words.starts[short][first]], [words.lengths[short][first]]
    owners, pieces = [text_of[short]], [piece]
    single = words.lengths == 1
    opens = np.flatnonzero(single & ~np.r_[False, single[:-1] & (text_of[1:] == text_of[:-1])][: len(single)])
    closes = np.flatnonzero(single & ~np.r_[single[1:] & (text_of[1:] == text_of[:-1]), False][: len(single)])
    spelled = closes - opens >= 2
    for from_, to, owner in (
        (words.starts[~short], (words.starts + words.lengths)[~short], text_of[~short]),
        (words.starts[opens[spelled]], words.starts[closes[spelled]] + 1, text_of[opens[spelled]]),
    ):
        if len(from_):
            of, at, size = _windows(from_, to)
            pieces.append(np.arange(len(at)) + sum(map(len, starts)))
            owners.append(owner[of])
            starts.append(at)
            lengths.append(size)
    start, length = np.concatenate(starts), np.concatenate(lengths)
    spot = np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())
    codes = _CODE[texts.data[spot]]
    letters = codes > 0
    kept = np.concatenate([[0], np.cumsum(letters)])
    owner, piece = np.concatenate(owners), np.concatenate(pieces)
    order = np.argsort(owner, kind="stable")
    return Pieces(codes[letters], kept[np.concatenate([[0], np.cumsum(length)])], owner[order], piece[order])


def _subsequences(codes: np.ndarray, bounds: np.ndarray):
    """Every three-letter subsequence of every word: (word, table cell, weight), per gap pattern."""
    word = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for a, b in _GAPS:
        n = len(codes) - a - b
        if n > 0:
            inside = np.flatnonzero(word[:n] == word[a + b :])
            cell = (codes[inside].astype(np.int32) * _CODES + codes[inside + a]) * _CODES + codes[inside + a + b]
            yield word[inside], cell, DECAY ** (a + b)


def _norms(bounds: np.ndarray) -> np.ndarray:
    """Length-only normaliser of a word's subsequence weights."""
    size = np.diff(bounds)
    return np.sqrt(np.maximum(sum(np.maximum(size - a - b, 0) * DECAY ** (2 * (a + b)) for a, b in _GAPS), 1e-6))


def word_values(codes: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Value of every word under a weight per subsequence."""
    total = np.zeros(len(bounds) - 1)
    for word, cell, weight in _subsequences(codes, bounds):
        total += np.bincount(word, weights[cell] * weight, minlength=len(total))
    return total / _norms(bounds)


@dataclass
class ToxicityModel:
    """The machine folded into one weight per subsequence, and the slope and offset that make it a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def most(self, pieces: Pieces, texts: int) -> np.ndarray:
        """Value of the most toxic word of each text; -5 without words."""
        values = np.full(texts, -5.0)
        if len(pieces.owner):
            by_word = word_values(pieces.codes, pieces.bounds, self.weights)
            first = np.flatnonzero(np.r_[True, pieces.owner[1:] != pieces.owner[:-1]])
            values[pieces.owner[first]] = np.maximum.reduceat(by_word[pieces.piece], first)
        return values

    def __call__(self, texts: Texts) -> dict[str, np.ndarray]:
        line = np.clip(self.slope * self.most(word_pieces(texts), len(texts)) + self.offset, -30, 30)
        return {"score": 1 / (1 + np.exp(-line))}


def _pick(codes: np.ndarray, bounds: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(bounds)[words]
    spot = np.repeat(bounds[words] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    return codes[spot], np.concatenate([[0], np.cumsum(sizes)])


def _fit_machine(codes: np.ndarray, bounds: np.ndarray, bad: np.ndarray, good: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Support vector machine with squared hinge loss on Nystroem features; returns weights per subsequence.

    The last cell of the table, which no subsequence of letters uses, holds no weight.
    """
    table_ = np.zeros((len(landmarks), _CODES**3), dtype=np.float32)
    own_codes, own_bounds = _pick(codes, bounds, landmarks)
    for word, cell, weight in _subsequences(own_codes, own_bounds):
        np.add.at(table_, (word, cell), weight)
    table_ /= _norms(own_bounds)[:, None]
    values, vectors = np.linalg.eigh((table_ @ table_.T).astype(np.float64))
    strong = values > 1e-4 * values.max()
    root = vectors[:, strong] / np.sqrt(values[strong])
    basis = np.ascontiguousarray((root.T @ table_).T.astype(np.float32))
    chosen = np.concatenate([bad, good])
    features = np.zeros((len(chosen), basis.shape[1] + 1), dtype=np.float32)
    for at in range(0, len(chosen), 500):
        some, cuts = _pick(codes, bounds, chosen[at : at + 500])
        for word, cell, weight in _subsequences(some, cuts):
            if len(word):
                first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
                features[at + word[first], :-1] += weight * np.add.reduceat(basis[cell], first, axis=0)
        features[at : at + 500, :-1] /= _norms(cuts)[:, None]
    features[:, -1] = 1
    sign = np.r_[np.ones(len(bad)), -np.ones(len(good))]
    cost = np.r_[np.full(len(bad), 0.5 / max(len(bad), 1)), np.full(len(good), 0.5 / max(len(good), 1))]
    weights = np.zeros(features.shape[1])
    for _ in range(12):  # Newton steps: ridge regression on the points inside the margin
        close = sign * (features @ weights) < 1
        part = features[close]
        weighted = part * cost[close, None]
        weights = np.linalg.solve(part.T @ weighted + 1e-4 * np.eye(len(weights)), weighted.T @ sign[close])
    return np.concatenate([basis @ weights[:-1], weights[-1:]])


def train_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit on a bounded sample of documents labelled toxic or not (doc_id, toxic 0/1).

    Rows without id, text or label are left out. Unless both labels occur, every
    text scores alike.
    """
    sample = balanced_sample(labels.where("doc_id is not null and toxic is not null"), "toxic", per_label)
    known = {r["doc_id"]: int(r["toxic"]) for r in sample.select("doc_id", "toxic").collect()}
    nothing = ToxicityModel(np.zeros(_CODES**3, np.float32), 0.0, -3.0)
    if len(set(known.values())) < 2:
        return nothing

    def distinct_words(texts: Texts) -> dict[str, list]:
        pieces = word_pieces(texts)
        words = [pieces.codes[a:b].astype(np.uint8).tobytes() for a, b in zip(pieces.bounds[:-1], pieces.bounds[1:], strict=True)]
        cuts = np.searchsorted(pieces.owner, np.arange(1, len(texts)))
        return {"words": [sorted({words[i] for i in of} - {b""}) for of in np.split(pieces.piece, cuts)]}

    # The sample is bounded, so its ids may be broadcast.
    chosen = docs.where("text is not null").join(F.broadcast(sample.select("doc_id").distinct()), "doc_id", "left_semi")
    found = [(known[r[0]], r[1]) for r in score_texts(chosen, distinct_words, "words array<binary>").collect() if r[1]]
    toxic = np.array([x for x, _ in found], dtype=bool)
    if toxic.all() or not toxic.any():
        return nothing
    names: dict[bytes, int] = {}
    bags = [np.array([names.setdefault(bytes(w), len(names)) for w in words]) for _, words in found]
    codes = np.frombuffer(b"".join(names), dtype=np.uint8).astype(np.uint16)
    bounds = np.concatenate([[0], np.cumsum([len(w) for w in names])])
    in_bad = np.bincount(np.concatenate([b for b, t in zip(bags, toxic, strict=True) if t]), minlength=len(names))
    in_good = np.bincount(np.concatenate([b for b, t in zip(bags, toxic, strict=True) if not t]), minlength=len(names))
    # First guess: the word that is most over-represented in toxic texts.
    value = (in_bad - 2.0 * in_good * toxic.sum() / (~toxic).sum()) / np.sqrt(in_bad + in_good + 1)
    clean = np.flatnonzero(in_good)
    draw = np.random.default_rng(7)
    weights, shift = np.zeros(_CODES**3), 0.0
    for _ in range(ROUNDS):
        witness, often = np.unique([b[value[b].argmax()] for b, t in zip(bags, toxic, strict=True) if t], return_counts=True)
        hard = clean[np.argsort(-value[clean])[:2000]]
        good = np.setdiff1d(np.r_[hard, draw.choice(clean, min(6000, len(clean)), replace=False)], witness)
        if shift:  # clean words that the last machine took for insults, or nearly so, weigh more
            good = np.repeat(good, np.where(value[good] + shift > -0.8, 20, 1))
        marks = np.r_[witness[np.argsort(-often)[: LANDMARKS * 2 // 3]], draw.choice(clean, min(LANDMARKS // 3, len(clean)), replace=False)]
        *weights, shift = _fit_machine(codes, bounds, np.repeat(witness, np.minimum(often, 20)), good, np.unique(marks))
        weights = np.array(weights)
        value = word_values(codes, bounds, weights)
    # Turn the best word's value into a probability by logistic regression.
    line = np.array([value[b].max() for b in bags]) + shift
    fit = np.zeros(2)
    points = np.c_[line, np.ones(len(line))]
    for _ in range(20):
        chance = 1 / (1 + np.exp(-np.clip(points @ fit, -30, 30)))
        curve = points.T @ (points * (chance * (1 - chance))[:, None]) + 1e-2 * np.eye(2)
        fit = fit + np.linalg.solve(curve, points.T @ (toxic - chance) - 1e-2 * fit)
    return ToxicityModel(weights.astype(np.float32), float(fit[0]), float(fit[0] * shift + fit[1]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity; one fold of four is held out of training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = train_toxicity_model(docs, labels.where(id_remainder(F.col("doc_id"), 4) != 2))
    return score_texts(docs, model, "score double").select(
        "doc_id",
        (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
