"""Applying a small trained model to whole texts, batch by batch."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from vaultkit.llm.words import Texts, text_slices

#: From the texts of a slice to one array per output column.
Scorer = Callable[[Texts], dict[str, np.ndarray | list]]


def _scores(column: pa.Array, scorer: Scorer, most_rows: int) -> dict[str, list]:
    parts: dict[str, list] = {}
    for _, _, texts in text_slices(column, most_rows=most_rows):
        for name, values in scorer(texts).items():
            parts.setdefault(name, []).extend(values.tolist() if isinstance(values, np.ndarray) else values)
    return parts


def score_texts(docs: DataFrame, scorer: Scorer, fields: str, most_rows: int = 1000) -> DataFrame:
    """doc_id, text-derived columns named by ``fields`` (a DDL string), one row per input row.

    Null texts are scored as empty ones. Other columns are ignored.
    """
    extra = T.StructType.fromDDL(fields)
    schema = T.StructType([docs.schema["doc_id"], *extra.fields])
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                got = _scores(batch.column(1), scorer, most_rows)
                columns = [batch.column(0), *(pa.array(got[f.name], type=arrow.field(f.name).type) for f in extra.fields)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def keep_texts(docs: DataFrame, scorer: Scorer, keep: str, most_rows: int = 1000) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text gets a true ``keep`` from the scorer."""
    at = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_scores(batch.column(at), scorer, most_rows)[keep], type=pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def id_remainder(doc_id: Column, parts: int) -> Column:
    """Stable fold of a row: crc32 of the id as text, modulo ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def balanced_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of ``key``; all of them where there are fewer.

    The labels are few; their counts are the only thing that reaches the driver.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    draw = F.abs(F.xxhash64(key, F.lit("sample"))) / float(1 << 63)
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), min(1.0, per_label / n)).otherwise(share)
    return rows.where(draw <= share).limit(2 * per_label * max(len(counts), 1))
