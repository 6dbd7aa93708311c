"""Integrity audits: the key and column constraints Parquet cannot enforce.

Each audit returns the violating keys as rows, so an empty result means the
check passed.  All are aggregations with partial aggregation, or anti-joins,
never per-row Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def audited_keys(df: DataFrame, checks: Sequence[tuple[str, str, Sequence[str]]], *more: str) -> DataFrame:
    """Distinct values behind each key of several tables: ``table_name, hash_key, *more, value``.

    A check names a table, its key column and the columns that make up a value.
    Every row is expanded to all of its keys, so one scan and one shuffle serve
    all checks; repeats are dropped before the shuffle.
    """
    entries = [
        F.struct(F.lit(table).alias("table_name"), F.col(key).alias("hash_key"), F.array(*[F.col(c).cast("string") for c in columns]).alias("value"))
        for table, key, columns in checks
    ]
    rows = df.select(*more, F.inline(F.array(*entries)))
    return rows.select("table_name", "hash_key", *more, "value").distinct()


def several_values(keys: DataFrame, count_name: str) -> DataFrame:
    """Audited keys with two or more distinct values, and how many they have."""
    by = [c for c in keys.columns if c != "value"]
    return keys.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def several_hashes(df: DataFrame, checks: Sequence[tuple[str, str, str]], count_name: str, *more: str) -> DataFrame:
    """Keys of several tables with two or more distinct hashes, and how many they have: ``table_name, hash_key, *more, count_name``.

    A check names a table, its key column and a hash column. Like ``audited_keys``, but
    hashes are compared as the 16 bytes that their 32 digits stand for and tables by
    number, so that a key takes less than half the memory.
    """
    entries = [F.struct(F.lit(i).alias("_table"), F.unhex(key).alias("hash_key"), F.unhex(value).alias("value")) for i, (_, key, value) in enumerate(checks, 1)]
    keys = df.select(*more, F.inline(F.array(*entries))).distinct()
    found = keys.groupBy("_table", "hash_key", *more).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)
    table = F.element_at(F.array(*[F.lit(name) for name, _, _ in checks]), F.col("_table"))
    return found.select(table.alias("table_name"), F.lower(F.hex("hash_key")).alias("hash_key"), *more, count_name)


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key has no parent row."""
    return child.join(parent.select(key).distinct(), key, "left_anti")


def spelling_clashes(keys: DataFrame) -> DataFrame:
    """Audited keys with two or more distinct texts, and the texts sorted by UTF-8 bytes."""
    texts = keys.where(F.col("value")[0].isNotNull()).groupBy("table_name", "hash_key")
    return texts.agg(F.array_sort(F.collect_list(F.col("value")[0])).alias("spellings")).where(F.size("spellings") > 1)


def column_violations(df: DataFrame, table_name: str, not_null: list[str],
                      max_length: dict[str, int]) -> DataFrame:
    """Rows breaking each rule, in one pass: ``table_name, column_name, rule, violations``."""
    checks: list[tuple[str, str, Column]] = []
    for c in not_null:
        if c in df.columns:
            checks.append((c, "not_null", F.col(c).isNull()))
    for c, n in max_length.items():
        if c in df.columns:
            checks.append((c, "max_length", F.length(F.col(c)) > F.lit(n)))
    if not checks:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, rule string, "
                                                   "violations bigint")
    counts = df.agg(*[F.count_if(cond).alias(f"_{i}") for i, (_, _, cond) in enumerate(checks)])
    stacked = ", ".join(f"'{c}', '{r}', _{i}" for i, (c, r, _) in enumerate(checks))
    return (counts.select(F.expr(f"stack({len(checks)}, {stacked})").alias("column_name", "rule", "violations"))
            .where(F.col("violations") > 0)
            .select(F.lit(table_name).alias("table_name"), "column_name", "rule", "violations"))
