"""Dropping lines that documents share, all but their first occurrence.

Spark counts the documents of every distinct line. Lines of two or more
documents go into shards, and each shard becomes a minimal perfect hash over its
line hashes with three arrays beside it: a fingerprint, the number of documents
and the document that keeps the line. Tasks map these arrays into memory and
probe them with the lines of their own documents, so no document is ever joined
with its lines. A line without an entry belongs to one document; its fingerprint
tells it from the entry it hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.llm.perfect_hash import PerfectHash
from vaultkit.llm.shared_arrays import map_array, write_array
from vaultkit.llm.tables import stored, table
from vaultkit.llm.words import text_slices
from vaultkit.sources.store import work_root

#: Shorter lines (code points, without outer white space) are never dropped.
LEAST_LENGTH = 10
SHARD_LINES = 1_000_000
BLANKS = b" \t\n\x0b\x0c\r"
#: Documents without an id count as one document that comes last.
NO_ID = (1 << 63) - 1
_SLICE_BYTES = 8_000_000


def line_key(line: bytes) -> bytes:
    """What lines are compared by: no outer white space, A-Z lower-cased."""
    return line.strip(BLANKS).lower()  # on bytes, lower() changes A-Z only


def _long_enough(key: bytes, least: int) -> bool:
    return len(key) >= least and (len(key) >= 4 * least or len(key.decode()) >= least)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[list[bytes]]]]:
    """Ids and lines of some megabytes of documents at a time; a null text is one empty line."""
    for start, end, _ in text_slices(batch.column(1), _SLICE_BYTES):
        texts = batch.column(1).slice(start, end - start).fill_null("").cast(pa.binary()).to_pylist()
        yield batch.column(0).slice(start, end - start), [text.split(b"\n") for text in texts]


def _owners(ids: pa.Array, counts: list[int]) -> np.ndarray:
    """The document of every line."""
    return np.repeat(ids.fill_null(NO_ID).to_numpy(), counts)


def _hashes(keys: list[bytes]) -> np.ndarray:
    """Two independent 64-bit hashes per key."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), np.uint64).reshape(-1, 2)


class SharedLines:
    """The stored index of all lines that several documents hold."""

    def __init__(self, root: str, shards: int):
        self.root, self.shards = root, shards
        self._open: dict[int, tuple] = {}

    def write(self, shard: int, rows: pd.DataFrame) -> None:
        """Store one shard from its distinct lines: place, fingerprint, documents, owner."""
        keys = rows["place"].to_numpy().view(np.uint64)
        index = PerfectHash.build(keys)
        at = index(keys)
        for name in ("words", "before", "sizes"):
            write_array(self.root, f"{name}-{shard}", getattr(index, name))
        for name, kind in (("fingerprint", np.int64), ("documents", np.uint32), ("owner", np.int64)):
            values = np.zeros(len(keys), kind)
            values[at] = np.minimum(rows[name].to_numpy(), np.iinfo(kind).max)
            write_array(self.root, f"{name}-{shard}", values)

    def _shard(self, shard: int) -> tuple:
        if shard not in self._open:
            index = PerfectHash(*(map_array(self.root, f"{n}-{shard}", k) for n, k in (("words", "u8"), ("before", "i8"), ("sizes", "i8"))))
            self._open[shard] = (index, *(map_array(self.root, f"{n}-{shard}", k) for n, k in (("fingerprint", "u8"), ("documents", "u4"), ("owner", "i8"))))
        return self._open[shard]

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of documents and owner of each line; 1 and -1 for lines without an entry."""
        documents, owner = np.ones(len(hashes), np.int64), np.full(len(hashes), -1, np.int64)
        shard = np.ascontiguousarray(hashes[:, 1]).view(np.int64) % self.shards
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(self.shards + 1))
        for part in np.flatnonzero(np.diff(cuts)):
            index, prints, counts, owners = self._shard(int(part))
            if not len(prints):
                continue
            rows = order[cuts[part] : cuts[part + 1]]
            at = index(hashes[rows, 0])
            known = (at >= 0) & (prints[at] == hashes[rows, 1])
            documents[rows[known]], owner[rows[known]] = counts[at[known]], owners[at[known]]
        return documents, owner


def index_shared_lines(docs: DataFrame, least_length: int = LEAST_LENGTH, shard_lines: int = SHARD_LINES) -> SharedLines:
    """Count every document's distinct lines and index those of two or more documents."""

    def distinct_lines(batches):
        for batch in batches:
            for ids, texts in _slices(batch):
                keys = [{k for k in map(line_key, lines) if _long_enough(k, least_length)} for lines in texts]
                hashes = _hashes([k for some in keys for k in some]).view(np.int64)
                owners = _owners(ids, [len(some) for some in keys])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (hashes[:, 0], hashes[:, 1], owners)], names=["place", "fingerprint", "owner"])

    lines = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(distinct_lines, "place long, fingerprint long, owner long")
    shared = stored(
        lines.groupBy("place", "fingerprint").agg(F.count("*").alias("documents"), F.min("owner").alias("owner")).where("documents > 1"), "shared-lines"
    )
    index = SharedLines(work_root(docs.sparkSession, "line-index"), 1 + shared.count() // shard_lines)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        index.write(int(rows["shard"].iloc[0]), rows)
        return pd.DataFrame({"lines": [len(rows)]})

    sharded = shared.withColumn("shard", F.pmod("fingerprint", F.lit(index.shards)).cast("int"))
    sharded.groupBy("shard").applyInPandas(build, "lines long").agg(F.sum("lines")).collect()
    return index


def drop_shared_lines(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """doc_id, the text without lines that an earlier document holds, n_lines before and n_dropped.

    Lines are compared by ``line_key``. One found in several documents stays,
    with all its repeats, in the document of the smallest id only. Lines below
    ``least_length`` code points always stay. A null text is one empty line; rows
    without an id count as one document that comes last. Other columns are ignored.
    """
    index = index_shared_lines(docs, least_length)

    def probe(batches):
        for batch in batches:
            for ids, texts in _slices(batch):
                keys = [line_key(line) for lines in texts for line in lines]
                judged = np.array([_long_enough(k, least_length) for k in keys])
                drop = np.zeros(len(keys), bool)
                counts = np.array([len(lines) for lines in texts])
                own = _owners(ids, counts)[judged]
                documents, owner = index(_hashes([k for k, long in zip(keys, judged, strict=True) if long]))
                drop[judged] = (documents > 1) & (owner != own)
                first = np.cumsum(counts) - counts
                dropped = np.add.reduceat(drop.astype(np.int64), first)
                kept = [
                    b"\n".join(lines if not n else [line for line, gone in zip(lines, drop[at : at + len(lines)], strict=True) if not gone])
                    for lines, n, at in zip(texts, dropped, first, strict=True)
                ]
                columns = [ids, pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts), pa.array(dropped)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "n_lines", "n_dropped"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(probe, "doc_id long, text string, n_lines long, n_dropped long")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many lines it had and lost, and the SHA-256 of the text that is left."""
    kept = drop_shared_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
