"""Word hashing over whole Arrow text columns, without a Python object per word.

Texts arrive as the UTF-8 bytes of an Arrow string array. Both word rules cut
at ASCII bytes only, so words are found on the bytes themselves: a table says
which bytes belong to a word, and each word becomes one 64-bit hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Words end at ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Words hold letters, digits and anything beyond ASCII (after lower-casing).
ALNUM = np.ones(256, dtype=bool)
ALNUM[0x00:0x30] = ALNUM[0x3A:0x61] = ALNUM[0x7B:0x80] = False

_LONG_WORD = 64
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Hashes of all words; those of text i are ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, most_bytes: int = 4_000_000, most_rows: int = 1 << 30) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into runs of whole texts of about ``most_bytes`` and at most ``most_rows``.

    Yields first row, end row and the texts. Null reads as empty. A text longer
    than the bound forms a run of its own.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        end = int(np.searchsorted(bounds, bounds[start] + most_bytes, side="right")) - 1
        end = min(max(end, start + 1), start + most_rows, n)
        yield start, end, Texts(whole[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start])
        start = end


def hash_words(texts: Texts, word_bytes: np.ndarray) -> Words:
    """Hash every word of every text, A-Z lower-cased."""
    low = np.zeros(len(texts.data) + 8, dtype=np.uint8)
    low[:-8] = LOWER[texts.data]
    inside = word_bytes[low]
    inside[len(texts.data) :] = False
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = texts.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(texts.data))]
    joined = edges[inside[edges] & inside[edges - 1]]  # a word ends where its text does
    opens[joined] = True
    closes[joined - 1] = True
    starts = np.flatnonzero(opens)
    lengths = np.flatnonzero(closes) + 1 - starts
    loads = np.ndarray((len(low) - 7,), dtype="<u8", buffer=low.data, strides=(1,))
    hashes = mix(lengths.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    left, at, rows = lengths, starts, None
    for _ in range(_LONG_WORD // 8):
        if not len(at):
            break
        part = loads[at] & _KEEP[np.minimum(left, 8)]
        if rows is None:
            hashes = mix(hashes ^ part)
        else:
            hashes[rows] = mix(hashes[rows] ^ part)
        more = np.flatnonzero(left > 8)
        rows = more if rows is None else rows[more]
        left, at = left[more] - 8, at[more] + 8
    for row in np.flatnonzero(lengths > _LONG_WORD):
        word = low[starts[row] : starts[row] + lengths[row]].tobytes()
        hashes[row] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return Words(hashes, starts, lengths, np.searchsorted(starts, texts.bounds))


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``size`` words has one shingle, its whole word
    sequence; one without words has none.
    """
    h = words.hashes
    runs = h[: max(len(h) - size + 1, 0)].copy()
    for k in range(1, size):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + h[k : k + len(runs)])
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        elif b == a:
            yield runs[:0]
        else:
            short = np.full(1, b - a, dtype=np.uint64)
            for x in h[a:b]:
                short = mix(short * np.uint64(0x9E3779B97F4A7C15) + x)
            yield short
