"""Rows that are alone with their key.

Most lines of a feed come once and most versions are their key's only one. Such
rows have no repeats and no history, so whatever compares the rows of a key can
pass them on as they are and exchange the others only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.sources.store import stored

# True for rows that are alone with their key.
SINGLE = "_single"
# Keys on several rows are sent to every task in lists, 8 bytes each; beyond this many, no row counts as single.
MOST_LISTED = 10_000_000
LISTS = 1 << 16


def with_single(rows: DataFrame, key: str) -> DataFrame:
    """Mark the rows whose key no other row has.

    Keys are compared by a 64-bit hash. Keys that share one are taken for one key,
    so a row may go unmarked without need, but never the other way round.
    """
    code = F.xxhash64(key)
    codes = rows.groupBy(code.alias("_code")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_code")
    several = stored(codes, "keys-on-several-rows")
    if several.count() > MOST_LISTED:
        return rows.withColumn(SINGLE, F.lit(False))
    place = F.pmod("_code", F.lit(LISTS)).alias("_place")
    lists = several.groupBy(place).agg(F.collect_list("_code").alias("_codes"))
    placed = rows.withColumn("_code", code).select("*", place).join(F.broadcast(lists), "_place", "left")
    listed = F.coalesce(F.array_contains("_codes", F.col("_code")), F.lit(False))
    return placed.select(*rows.columns, (~listed).alias(SINGLE))
