"""Packing tokenised documents into training sequences by vector best fit.

Every open sequence has three residual capacities: tokens, documents and
attention cost (the sum of squared piece lengths). A piece goes to the sequence
that fits it in all three and is left with the smallest weighted residual norm.
Pieces are dealt at random into blocks of bounded size, and each block is packed
longest first in one task.
"""

from __future__ import annotations

import base64
import os
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.llm.tables import stored, table

LENGTH = 2048
#: As many documents as tokens and the attention cost of one full piece: with these
#: defaults both only rank sequences, and no sequence is closed before it is full.
MAX_DOCUMENTS = LENGTH
MAX_ATTENTION = LENGTH * LENGTH
#: Weights of the residual tokens, documents and attention cost, each as a share of its capacity.
WEIGHTS = (1.0, 0.01, 0.01)
BLOCK_PIECES = 4096
#: Rank file of the byte-level vocabulary, how it splits text, and its one special token.
RANKS = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


def load_encoding(rank_file: str):
    """The tokenizer of a rank file (one base64 token and its id per line)."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_pieces(docs: DataFrame, rank_file: str, length: int = LENGTH, end_id: int = 0) -> DataFrame:
    """Tokenise whole documents and cut only those longer than ``length``.

    Per piece: doc_id, piece, start, length and ids_crc32. The first piece takes
    the remainder, so that all later ones are full. A null text is empty and
    still has its end token.
    """

    def run(batches):
        encoding = load_encoding(rank_file)
        for batch in batches:
            rows: list[tuple] = []
            for row, text in enumerate(batch.column(1)):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all").astype("<u4")
                ids = np.append(ids, np.uint32(end_id))
                cuts = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
                for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    rows.append((row, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            if rows:
                row, *values = (np.array(x, dtype=np.int64) for x in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(values[0].astype(np.int32)), *map(pa.array, values[1:])],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(
    lengths: np.ndarray,
    capacity: int = LENGTH,
    max_documents: int = MAX_DOCUMENTS,
    max_attention: int = MAX_ATTENTION,
    weights: tuple[float, float, float] = WEIGHTS,
) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, placed longest first."""
    full = np.array([capacity, max_documents, max_attention], dtype=np.float64)
    scale = np.array(weights) / full**2
    left = np.empty((len(lengths), 3))
    bins = np.zeros(len(lengths), dtype=np.int64)
    offsets = np.zeros(len(lengths), dtype=np.int64)
    names = np.empty(len(lengths), dtype=np.int64)
    opened = used = 0
    smallest = int(lengths.min()) if len(lengths) else 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        rest = left[:opened] - need
        norm = np.where((rest >= 0).all(axis=1), (rest * rest) @ scale, np.inf)
        at = int(norm.argmin()) if opened else -1
        if at < 0 or norm[at] == np.inf:
            at, opened = opened, opened + 1
            left[at], names[at] = full, used
            used += 1
        bins[i], offsets[i] = names[at], capacity - left[at, 0]
        left[at] -= need
        if left[at, 0] < smallest or left[at, 1] < 1:  # nothing fits any more: close it
            opened -= 1
            left[at], names[at] = left[opened], names[opened]
    return bins, offsets


def pack(pieces: DataFrame, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Add sequence_id and offset (gapless from 0 in its sequence) to every piece.

    Blocks hold about ``block_pieces`` pieces whatever the size of the corpus; an
    empty input gives an empty result.
    """
    blocks = max(1, round(pieces.count() / block_pieces))
    # Repeated rows are told apart by their place in the stored files, so they spread too.
    spread = F.xxhash64("doc_id", "piece", "ids_crc32", F.monotonically_increasing_id())
    dealt = stored(pieces.withColumn("block", F.pmod(spread, F.lit(blocks))), "pieces-in-blocks")

    def place(block: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(block["length"].to_numpy())
        return block.drop(columns="block").assign(sequence_id=(block["block"].to_numpy() << 24) + sequence, offset=offset)

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return dealt.groupBy("block").applyInPandas(place, f"{names}, sequence_id long, offset long")


def packed(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Tokenise and pack documents; the vocabulary defaults to the byte-level one in ``TOKENIZER_DIR``."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return pack(stored(token_pieces(docs, rank_file), "token-pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of a folder into sequences of at most 2048 tokens."""
    return packed(table(spark, folder, "documents"))
