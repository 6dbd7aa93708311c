"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on everything its
predecessor kept; results are stored as Parquet between stages, so a later
failure repeats one stage only. All stages but the last return the columns of
the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultkit.llm import decontaminate, language, packing, quality, set_join
from vaultkit.llm.tables import stored, table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are close to no language of the corpus."""
    return language.keep_known_languages(docs)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk."""
    return quality.keep_good(docs, table(spark, folder, "labels"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return set_join.drop_near_duplicates(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents contaminated with benchmark passages."""
    return decontaminate.drop_contaminated(docs, table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into sequences."""
    return packing.packed(docs)


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("decontamination", no_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
