"""Gapless, repeatable row numbers without a single-partition window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Instead the rows are range-partitioned and sorted on the full sort order,
each row records its partition and its position inside it, and that frame is
checkpointed to the shared checkpoint folder so the positions are fixed even
if a task is retried.  A count per partition (one row per partition, a size
bounded by the partition count) gives each partition its offset, which is
broadcast back.  The result is 1..N in the requested total order whatever the
input order or partitioning; rows tied on every sort column are
interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultkit.sources.store import checkpoint_root

_PID = "_rn_part"
_TIE = "_rn_tie"
_MID = "_rn_pos"


def assign_row_ids(df: DataFrame, order: list[Column], name: str = "row_id",
                   partitions: int | None = None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows tied on every sort column are interchangeable; a final tie-breaker
    # lets range partitioning split even a group of copies holding a large
    # share of the rows, instead of sending it to one task.
    full_order = [*order, F.col(_TIE)]
    placed = (
        df.withColumn(_TIE, F.monotonically_increasing_id())
        .repartitionByRange(n, *full_order)
        .sortWithinPartitions(*full_order)
        .drop(_TIE)
        .withColumns({_PID: F.spark_partition_id(), _MID: F.monotonically_increasing_id()})
        .checkpoint(eager=True)
    )
    counts = placed.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), _PID)
    position = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return numbered.withColumn(name, (F.col("_offset") + position + 1).cast("long")).drop(_PID, _MID, "_offset")
