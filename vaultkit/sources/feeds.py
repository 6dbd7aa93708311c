"""Readers for the retail feeds, always with a declared schema.

Schemas are never inferred: a feed whose files disagree with the declared
types fails at read time instead of loading silently re-typed values.
Parquet reads push column pruning and filters down to the scan; CSV reads
(the original hand-made import of the staging table) map the source's
spaced or hyphenated headers to snake case.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultkit.retail import (
    CUSTOMER_UPDATES_SCHEMA,
    NARROW_COLUMNS,
    NARROW_SCHEMA,
    PRODUCT_UPDATES_SCHEMA,
    WIDE_SCHEMA,
)
from vaultkit.sources.csv_records import csv_fields, csv_records


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_narrow(spark: SparkSession, folder: str) -> DataFrame:
    """The narrow staging feed (13 columns and its extract time), values untouched."""
    return read_parquet(spark, table_path(folder, "retail_staging"), NARROW_SCHEMA)


def read_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "order_lines"), WIDE_SCHEMA)


def read_customer_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "customer_updates"), CUSTOMER_UPDATES_SCHEMA)


def read_product_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "product_updates"), PRODUCT_UPDATES_SCHEMA)


# Header spellings of the original staging CSV, mapped to the staging columns.
CSV_HEADERS = {
    "ship mode": "ship_mode", "segment": "segment", "country": "country", "city": "city",
    "state": "state", "postal code": "postal_code", "region": "region", "category": "category",
    "sub-category": "sub_category", "sales": "sales", "quantity": "quantity",
    "discount": "discount", "profit": "profit",
}


def read_narrow_csv(spark: SparkSession, path: str, extract_ts: str | None = None,
                    encoding: str = "UTF-8") -> DataFrame:
    """Read a staging CSV export (heading line, RFC 4180 quoting) into the staging schema.

    Columns are matched by their headings, in any order and case; a missing one is
    an error. The extract time is a parameter because the CSV does not carry one.
    Values stay exact, line breaks and outer spaces included; an empty field reads
    as NULL.
    """
    headings, records = csv_records(spark, path, encoding)
    places = {CSV_HEADERS.get(h.strip().lower()): i for i, h in enumerate(headings)}
    missing = [c for c in NARROW_COLUMNS if c not in places]
    if missing:
        raise ValueError(f"{path} has no heading for {', '.join(missing)}")
    return csv_fields(headings, records).select(
        *[F.col(f"_{places[c]}").try_cast(NARROW_SCHEMA[c].dataType).alias(c) for c in NARROW_COLUMNS],
        F.lit(extract_ts).cast("timestamp_ntz").alias("extract_ts"))
