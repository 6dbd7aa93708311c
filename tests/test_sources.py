"""Feed readers: declared schemas and the staging CSV layout."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from vaultkit.retail import NARROW_COLUMNS, NARROW_SCHEMA
from vaultkit.sources.feeds import read_narrow, read_narrow_csv

# Header spellings of the original staging export.
HEADERS = ["Ship Mode", "Segment", "Country", "City", "State", "Postal Code", "Region", "Category",
           "Sub-Category", "Sales", "Quantity", "Discount", "Profit"]


def test_narrow_feed_reads_with_its_declared_schema(spark, data_dir):
    df = read_narrow(spark, os.path.join(data_dir, "sf0.001"))
    assert df.schema == NARROW_SCHEMA


def test_staging_csv_round_trip(spark, data_dir):
    """Rows written as a quoted CSV export read back unchanged (empty text reads as NULL)."""
    rows = read_narrow(spark, os.path.join(data_dir, "odd")).select(*NARROW_COLUMNS)
    # Made up for the test: text with the separator, quotes, line breaks and a no-break space.
    extra = spark.createDataFrame(
        [("First Class", "Consumer", "United States", 'Mount "Vernon", East', "Ohio", 43050, "East",
          "Technology", "Phones", "1,234.50", "2", "0", "N/A"),
         ("Same Day", "Corporate", "United States", "Saint Paul", "Minnesota", None, None,
          "Furniture", "Chairs", " 10.5 ", None, "0.1", "-3")],
        ", ".join(f"{c} {'int' if c == 'postal_code' else 'string'}" for c in NARROW_COLUMNS))
    rows = rows.unionByName(extra)
    expected = rows.select(*[F.when(F.col(c) != F.lit(""), F.col(c)).alias(c) if c != "postal_code" else F.col(c)
                             for c in NARROW_COLUMNS])
    path = os.path.join(tempfile.mkdtemp(prefix="vaultkit-csv-"), "staging.csv")
    # The export may order its columns differently.
    (rows.toDF(*HEADERS).select(*[f"`{h}`" for h in reversed(HEADERS)]).coalesce(1).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    # Small blocks, so that records run over their borders.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
    back = read_narrow_csv(spark, path, extract_ts="2024-01-02 02:00:00")
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert back.schema == NARROW_SCHEMA
    assert rows_of_spark(back.select(*NARROW_COLUMNS)) == rows_of_spark(expected)
    assert back.where(F.col("extract_ts").isNull()).count() == 0


def test_export_without_a_heading_is_refused(spark, tmp_path):
    (tmp_path / "export.csv").write_text("Ship Mode,Segment\r\nSame Day,Consumer\r\n")
    with pytest.raises(ValueError, match="no heading for country"):
        read_narrow_csv(spark, str(tmp_path))


def test_windows_line_ends_and_blank_lines(spark, tmp_path):
    text = "\ufeff" + ",".join(HEADERS).upper() + "\r\n" + ",".join("abcde7ghijklm") + '\r\n\r\n"A\r\nb",,,,,x,,,,,,,""\r\n'
    (tmp_path / "export.csv").write_bytes(text.encode())
    rows = {tuple(r)[:-1] for r in read_narrow_csv(spark, str(tmp_path)).collect()}
    assert rows == {(*"abcde", 7, *"ghijklm"), ("A\r\nb", *[None] * 12)}
