"""Splitting CSV exports into records without reading a file in one task.

A record may hold line breaks inside quotes, so a line is not always a record.
Files are still read in blocks, line by line: whether a line starts inside quotes
follows from the number of quotes before it, which is added up per block first and
then within each block. Doubled quotes count twice and change nothing.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultkit.sources.store import work_root


def _lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Every line with its file, block, order and number of quotes; a carriage return at its end is dropped."""
    lines = spark.read.option("lineSep", "\n").option("encoding", encoding).text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("at"), quotes.alias("quotes"))


def csv_records(spark: SparkSession, path: str, encoding: str = "UTF-8") -> tuple[list[str], DataFrame]:
    """The column headings of an export and its records as text (column ``record``).

    An export is one file or a folder of files that all start with the same
    heading line. Blank lines between records are skipped.
    """
    lines = _lines(spark, path, encoding)
    by_block = Window.partitionBy("file").orderBy("block")
    earlier = by_block.rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("n"), F.min("at").alias("first"), F.min_by("value", "at").alias("heading"))
    blocks = blocks.select("file", "block", "heading", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                           F.when(F.row_number().over(by_block) == 1, F.col("first")).alias("heading_at"))
    headings = [r[0] for r in blocks.where("heading_at IS NOT NULL").select("heading").distinct().limit(2).collect()]
    if len(headings) != 1:
        raise ValueError(f"{path} {'is empty' if not headings else 'has files with different headings'}")

    order = Window.partitionBy("file", "block").orderBy("at")
    before = F.col("before") + F.coalesce(F.sum("quotes").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = lines.join(blocks.drop("heading"), ["file", "block"]).withColumn("inside", before % 2 == 1)
    placed = placed.withColumn("start", F.last(F.when(~F.col("inside"), F.col("at")), ignorenulls=True).over(order))
    kept = work_root(spark, "csv-lines")
    placed.where("heading_at IS NULL OR at <> heading_at").write.parquet(kept)
    placed = spark.read.parquet(kept)

    # Lines that end where they began need no grouping; only those of longer records are brought together.
    ends_inside = (F.col("quotes") % 2 == 1) != F.col("inside")
    single = placed.where(~F.col("inside") & ~ends_inside).select("value")
    longer = placed.where(F.col("inside") | ends_inside)
    # A record that runs on into the next block started at the last start before that block.
    last = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = longer.groupBy("file", "block").agg(F.max("start").alias("s")).select("file", "block", F.last("s", ignorenulls=True).over(last).alias("carried"))
    joined = longer.join(carried, ["file", "block"]).groupBy("file", F.coalesce("start", "carried").alias("record")).agg(
        F.array_sort(F.collect_list(F.struct("at", "value"))).alias("lines"))
    text = F.array_join(F.transform("lines", lambda line: line["value"]), "\n").alias("value")
    ended = F.regexp_replace("value", r"\r\z", "").alias("record")
    records = single.unionByName(joined.select(text)).select(ended).where("record <> ''")
    return next(csv.reader([headings[0].rstrip("\r").removeprefix("\ufeff")])), records


def csv_fields(headings: list[str], records: DataFrame) -> DataFrame:
    """The records' fields as text columns named ``_0``, ``_1`` and so on; empty fields are NULL."""
    schema = ", ".join(f"_{i} string" for i in range(len(headings)))
    row = F.from_csv("record", schema, {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"})
    fields = records.select(row.alias("row"))
    return fields.select(*[F.nullif(F.col(f"row._{i}"), F.lit("")).alias(f"_{i}") for i in range(len(headings))])
