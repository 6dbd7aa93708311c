"""Type 2 history over insert-only satellites.

Stored satellite rows never change; validity end dates are derived with a
window over each key's versions, and point-in-time reads filter on the
half-open interval ``[load_date, load_end_date)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultkit.model import LOAD_DATE, LOAD_END_DATE

# End date shown for an open version in reports.
OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0)


def derive_end_dates(stored: DataFrame, key: str) -> DataFrame:
    """Set each version's end to the smallest later load date of the same key."""
    w = Window.partitionBy(key).orderBy(LOAD_DATE)
    return stored.withColumn(LOAD_END_DATE, F.lead(LOAD_DATE).over(w))


def current(sat: DataFrame) -> DataFrame:
    return sat.where(F.col(LOAD_END_DATE).isNull())


def valid_at(t: Column) -> Column:
    return (F.col(LOAD_DATE) <= t) & (F.col(LOAD_END_DATE).isNull() | (t < F.col(LOAD_END_DATE)))


def as_of(sat: DataFrame, when: str | dt.datetime) -> DataFrame:
    """The version of each key valid at ``when`` (at most one per key)."""
    return sat.where(valid_at(F.lit(when).cast("timestamp_ntz")))


def starts_in_force(moments: DataFrame, versions: DataFrame, key: str, at: str, start: str = LOAD_DATE) -> DataFrame:
    """For each distinct key and moment, when the version in force began: ``key, at, in_force``.

    Versions follow each other without gaps, so each one holds until the next.
    Moments and version starts are merged in time order and the last start is
    carried forward, which takes one sort per key and no join on time ranges. A
    moment before the first version gets NULL.
    """
    starts = versions.select(key, F.col(start).alias(at), F.col(start).alias("in_force"))
    merged = moments.select(key, at).distinct().withColumn("in_force", F.lit(None).cast("timestamp_ntz")).unionByName(starts)
    # A version that begins at the very moment is already in force.
    order = Window.partitionBy(key).orderBy(at, F.col("in_force").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    carried = merged.select(key, at, F.last("in_force", ignorenulls=True).over(order).alias("last"), "in_force")
    return carried.where(F.col("in_force").isNull()).select(key, at, F.col("last").alias("in_force"))
