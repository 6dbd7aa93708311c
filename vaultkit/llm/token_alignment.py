"""Aligning the tokens of two tokenizers over the same text.

Both token lists are laid over the text's bytes. Dictionaries lead from the byte
offset where a token ends to its place in the list; the offsets that both hold
cut the lists into groups of tokens that cover the same bytes. Inside a group
every pair of tokens with a byte in common is linked. Counts of linked id pairs
over the whole corpus then tell how usual each link is.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultkit.llm.packing import RANKS, load_encoding
from vaultkit.llm.shared_arrays import map_array, write_array
from vaultkit.llm.tables import stored, table
from vaultkit.llm.words import text_slices
from vaultkit.sources.store import work_root

PIECES = "piece_bpe_32k.model"
#: Links whose id pairs are looked at together, and id pairs per stored range; both bound the memory of a task.
RUN_LINKS = 1_000_000
RANGE_PAIRS = 2_000_000
#: Text encoded between two results, which bounds what a task holds.
_TEXT_BYTES = 1_000_000


@dataclass
class Vocabulary:
    """Bytes of every token id and their lengths; ``encode`` gives the id array of each text."""

    encode: Callable[[list[str]], list[np.ndarray]]
    tokens: list[bytes]
    lengths: np.ndarray


def _vocabulary(encode, tokens: list[bytes]) -> Vocabulary:
    return Vocabulary(encode, tokens, np.array([len(t) for t in tokens]))


def byte_level(rank_file: str) -> Vocabulary:
    """Byte-level vocabulary; a text is encoded with a space before it, special tokens in it as plain text."""
    encoding = load_encoding(rank_file)
    ranks = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
    return _vocabulary(lambda texts: [encoding.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64) for text in texts], ranks)


def piece_bytes(piece: str) -> bytes:
    """Text of a piece: U+2581 is a space, and <0xHH> one byte."""
    if len(piece) == 6 and piece.startswith("<0x"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def sentence_pieces(model_file: str) -> Vocabulary:
    """Vocabulary of a piece model, which puts the space before a text by itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [piece_bytes(model.id_to_piece(i)) for i in range(model.get_piece_size())]
    return _vocabulary(lambda texts: [np.array(ids, np.int64) for ids in model.encode(texts, num_threads=1)], pieces)


def common_cuts(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where groups end in either list, as numbers of tokens, from the tokens' end offsets.

    Two texts of the same length share at least their last end.
    """
    at_a = dict(zip(ends_a.tolist(), range(1, len(ends_a) + 1), strict=True))
    at_b = dict(zip(ends_b.tolist(), range(1, len(ends_b) + 1), strict=True))
    common = sorted(at_a.keys() & at_b.keys())
    return np.fromiter(map(at_a.__getitem__, common), np.int64, len(common)), np.fromiter(map(at_b.__getitem__, common), np.int64, len(common))


def endings(sizes: tuple[int, int]) -> list[str]:
    """All ids as decimal text with what follows them: those of a before a comma, before a bar, then those of b."""
    return [f"{i}{end}" for size, ends in zip(sizes, (",|", ",;"), strict=True) for end in ends for i in range(size)]


def groups_text(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, sizes: tuple[int, int], names: list[str]) -> str:
    """The groups as text, ``a1,a2|b1;a3|b2,b3``, with the ``endings`` of vocabularies of ``sizes`` ids."""
    words = np.empty(len(a) + len(b), np.int64)
    # A token stands behind all tokens of earlier groups; one of b also behind its own group's of a.
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[cuts_a - 1], last_b[cuts_b - 1] = sizes[0], sizes[1]
    before = np.concatenate([[0], cuts_b[:-1]])
    words[np.arange(len(a)) + np.repeat(before, np.diff(cuts_a, prepend=0))] = a + last_a
    words[np.arange(len(b)) + np.repeat(cuts_a, np.diff(cuts_b, prepend=0))] = b + last_b + 2 * sizes[0]
    return "".join([names[i] for i in words.tolist()])[:-1]


def expand_links(ends_a: np.ndarray, ends_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping pairs of tokens, as places in both lists, in text order.

    A group of m and n tokens has m + n - 1 links: one where the group ends, and
    one at every end inside it, which is an end in one list only. Both lists' ends
    are therefore put in order with the groups' own ends counted once.
    """
    inside = np.ones(len(ends_b), bool)
    inside[cuts_b - 1] = False
    ends = np.sort(np.concatenate([ends_a, ends_b[inside]]), kind="stable")
    return np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)


_COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "link_a", "link_b"]
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, link_a binary, link_b binary"


def align(texts: list[str | None], a: Vocabulary, b: Vocabulary, names: list[str]) -> Iterator[tuple]:
    """n_a, n_b, n_groups, groups_sha256, n_links and the packed ids of all links, for each text."""
    sizes = (len(a.tokens), len(b.tokens))
    kind = "<u2" if max(sizes) <= 1 << 16 else "<u4"
    plain = [text or "" for text in texts]
    for text, ids_a, ids_b in zip(plain, a.encode(plain), b.encode(plain), strict=True):
        # Byte-level tokens always spell their text; pieces may not.
        if not text or b"".join([b.tokens[i] for i in ids_b.tolist()]) != b" " + text.encode():
            yield 0, 0, 0, "", 0, b"", b""
            continue
        ends_a, ends_b = np.cumsum(a.lengths[ids_a]), np.cumsum(b.lengths[ids_b])
        cuts = common_cuts(ends_a, ends_b)
        groups = groups_text(ids_a, ids_b, *cuts, sizes, names)
        at_a, at_b = expand_links(ends_a, ends_b, *cuts)
        links = (ids.astype(kind)[at].tobytes() for ids, at in ((ids_a, at_a), (ids_b, at_b)))
        yield len(ids_a), len(ids_b), len(cuts[0]), sha256(groups.encode()).hexdigest(), len(at_a), *links


def aligned_texts(docs: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """Per document: tokens on either side, groups, their digest, and the ids of all links in text order.

    ``link_a`` and ``link_b`` hold one little-endian number per link, of two bytes
    each if both vocabularies allow it and of four otherwise.
    Texts that are null or empty, and texts whose pieces do not spell the text
    itself (some models rewrite rare characters), have no tokens and no links.
    Repeated rows are aligned each on its own; other columns are ignored.
    """

    def run(batches):
        a, b = byte_level(rank_file), sentence_pieces(model_file)
        names = endings((len(a.tokens), len(b.tokens)))
        for batch in batches:
            for start, end, _ in text_slices(batch.column(1), _TEXT_BYTES):
                some = batch.slice(start, end - start)
                columns = zip(*align(some.column(1).to_pylist(), a, b, names), strict=True)
                yield pa.RecordBatch.from_arrays([some.column(0), *map(pa.array, columns)], names=_COLUMNS)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _ALIGNED)


def _link_runs(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with about ``RUN_LINKS`` links at a time, their numbers of links, and all links.

    The last three columns are n_links, link_a and link_b. A link is one number, ordered by the second id.
    """
    lengths = batch.column(batch.num_columns - 3).to_numpy()
    ends, start = np.cumsum(lengths), 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + RUN_LINKS)))
        rows = batch.slice(start, end - start)
        a, b = (_unpacked(rows.column(i), int(lengths[start:end].sum())) for i in (rows.num_columns - 2, rows.num_columns - 1))
        yield rows, lengths[start:end], b.astype(np.int64) << 32 | a
        start = end


def _unpacked(column: pa.Array, links: int) -> np.ndarray:
    """The numbers in all values of a binary column."""
    if not links:
        return np.zeros(0, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(f"<u{(bounds[-1] - bounds[0]) // links}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Each linked pair of ids and how many links of the corpus hold it (n)."""

    def count(batches):
        for batch in batches:
            for _, _, links in _link_runs(batch):
                pairs, n = np.unique(links, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    return aligned.select("n_links", "link_a", "link_b").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


class LinkCounts:
    """Counts of linked id pairs in sorted arrays that tasks map into memory, in ranges by the second id."""

    def __init__(self, root: str, ranges: int):
        self.root, self.ranges = root, ranges
        self._open: dict[int, tuple] = {}

    def write(self, part: int, rows: pd.DataFrame) -> None:
        rows = rows.sort_values("pair")
        for name, kind in (("pair", np.int64), ("n", np.int64), ("best", np.bool_)):
            write_array(self.root, f"{name}-{part}", rows[name].to_numpy(kind))

    def __call__(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each pair, and whether it is the highest of its second id."""
        n, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        parts = (pairs >> 32) % self.ranges
        for part in np.unique(parts):
            if part not in self._open:
                self._open[part] = tuple(map_array(self.root, f"{name}-{part}", kind) for name, kind in (("pair", "i8"), ("n", "i8"), ("best", "?")))
            known, counts, highest = self._open[part]
            rows = np.flatnonzero(parts == part)
            at = np.searchsorted(known, pairs[rows])
            n[rows], best[rows] = counts[at], highest[at]
        return n, best


def link_counts(aligned: DataFrame) -> LinkCounts:
    """Count the linked id pairs of the whole corpus and store them for look-up."""
    counted = stored(pair_counts(aligned), "linked-ids")
    counts = LinkCounts(work_root(aligned.sparkSession, "link-counts"), 1 + counted.count() // RANGE_PAIRS)
    second = F.shiftright("pair", 32)
    marked = counted.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(second))).withColumn("part", (second % counts.ranges).cast("int"))

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        counts.write(int(rows["part"].iloc[0]), rows)
        return pd.DataFrame({"pairs": [len(rows)]})

    marked.groupBy("part").applyInPandas(write, "pairs long").agg(F.sum("pairs")).collect()
    return counts


def rated_alignments(aligned: DataFrame) -> DataFrame:
    """Replace the links of stored ``aligned_texts`` by their number and how usual they are.

    n_best counts links whose id pair is the most frequent one of its second id
    (ties included), count_sum adds the corpus-wide counts of all links.
    """
    counts = link_counts(aligned)
    fixed = [c for c in aligned.columns if "link" not in c]

    def run(batches):
        for batch in batches:
            for rows, lengths, links in _link_runs(batch):
                n, best = counts(links)
                ends = np.concatenate([[0], np.cumsum(lengths)])
                sums = [np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[ends]) for x in (best, n)]
                columns = [*rows.columns[: len(fixed)], pa.array(lengths), *map(pa.array, sums)]
                yield pa.RecordBatch.from_arrays(columns, names=[*fixed, "n_links", "n_best", "count_sum"])

    kinds = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in fixed)
    return aligned.select(*fixed, "n_links", "link_a", "link_b").mapInArrow(run, f"{kinds}, n_links long, n_best long, count_sum long")


def document_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align both vocabularies over every document and rate the links; files lie in ``tokenizers`` or TOKENIZER_DIR."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = table(spark, folder, "documents")
    aligned = stored(aligned_texts(docs, os.path.join(tokenizers, RANKS), os.path.join(tokenizers, PIECES)), "aligned-texts")
    return rated_alignments(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
