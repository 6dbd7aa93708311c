"""Shards of near-equal size by sampled splitters.

A size-weighted sample of sort keys gives quantile boundaries; records are
range-partitioned between them, and ranges that hold more than a shard has room
for are subdivided, in key order, until every shard holds its share of bytes.
The key orders equal texts next to each other and still tells them apart, so a
text that fills a third of the corpus is cut like any other range.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultkit.llm.tables import stored, table

SHARDS = 16
#: Sampled keys per range, on average; the sample has this times the number of ranges, however many rows there are.
DRAWS_PER_RANGE = 32


def text_key() -> Column:
    """Sort key of a document: 31 bits of its text's hash, then 32 bits that tell copies apart."""
    upper = F.shiftright(F.xxhash64("text"), 33)
    lower = F.xxhash64("doc_id", F.lit("copy")).bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftleft(upper, 32).bitwiseOR(lower)


def _splitters(rows: DataFrame, ranges: int) -> np.ndarray:
    """Quantile boundaries of a sample in which a record's chance follows its size."""
    draw = (F.xxhash64("key", F.lit("draw")).bitwiseAND(F.lit((1 << 53) - 1)) + 1) / float(1 << 53)
    total = rows.agg(F.sum("size")).first()[0] or 0
    drawn = rows.where(-F.log(draw) / F.col("size") * total < ranges * DRAWS_PER_RANGE)
    keys = np.sort(np.array([r[0] for r in drawn.select("key").collect()], dtype=np.int64))
    return np.unique(keys[np.linspace(0, len(keys), ranges, endpoint=False).astype(int)[1:]]) if len(keys) else keys


def shard_by_size(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign rows with a long ``key`` and a positive ``size`` to shards of near-equal total size.

    Adds shard (0 to ``shards - 1``, in key order) and slot (gapless position in
    the shard). Shards differ by one record's size at most. Equal keys stay in
    row order of their id column ``doc_id``; an empty input gives an empty result.
    """
    spark = rows.sparkSession
    rows = stored(rows, "sized-records")  # the texts behind them are read once
    ranges = max(8 * shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    bounds = _splitters(rows, ranges)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key.to_numpy(), side="right").astype(np.int32))

    placed = rows.withColumn("range", range_of("key"))
    order = Window.partitionBy("range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(
        placed.withColumn("bytes_before", F.coalesce(F.sum("size").over(order), F.lit(0)))
        .withColumn("rows_before", F.count("size").over(order)),
        "sharded-ranges",
    )
    # One row per range: what precedes it, and so where shard borders subdivide it.
    sums = placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        "range",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("range_bytes"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("range_rows"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    middle = F.col("bytes_before") + F.col("range_bytes") + F.col("size") / 2
    shard = F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int")
    ranked = placed.join(F.broadcast(offsets), "range").withColumn("shard", shard).withColumn(
        "row", F.col("rows_before") + F.col("range_rows")
    )
    first = ranked.groupBy("shard").agg(F.min("row").alias("first_row"))
    return ranked.join(F.broadcast(first), "shard").withColumn("slot", F.col("row") - F.col("first_row")).select(
        *rows.columns, "shard", "slot"
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Plan 16 shards of near-equal bytes for all documents; a null text counts as empty."""
    docs = table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        text_key().alias("key"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shard_by_size(rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
