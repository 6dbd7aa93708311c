"""Exact top-k by inner product with pivot-table elimination.

Distances from every vector to a set of pivots are computed once, and vectors
near the same pivot form groups. For each pivot a group keeps the nearest and the
farthest distance. By the triangle inequality each pivot then bounds the distance
between a query and a whole group from below, hence all inner products from above:
``2 q.x = |q|^2 + |x|^2 - d(q, x)^2``. Groups are evaluated in the order of their
best bound, and a query stops for good once the next bound is below its k-th
score. Bounding groups keeps the table's cost far below that of the products it
saves, even where vectors point everywhere and hardly any can be ruled out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultkit.llm.tables import stored, table

TOP = 20
PIVOTS = 64
#: Vectors per block of the table and queries per block; both bound the memory of a task.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048
#: Vectors of one group, evaluated between two looks at the stopping rule.
GROUP = 512


def _matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Vectors as rows; missing trailing components count as 0."""
    width = max(width, max(map(len, vectors), default=0))
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def group_bounds(queries: np.ndarray, rows: np.ndarray, starts: np.ndarray, to_pivot: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each query and each group of rows (given by their starts) a number that no inner product exceeds."""
    near, far = np.minimum.reduceat(to_pivot, starts), np.maximum.reduceat(to_pivot, starts)
    query_to_pivot = _distances(queries, pivots)
    least = np.zeros((len(queries), len(starts)))
    for own, low, high in zip(query_to_pivot.T, near.T, far.T, strict=True):
        np.maximum(least, np.maximum(low - own[:, None], own[:, None] - high), out=least)
    squares = (queries**2).sum(axis=1)[:, None] + np.maximum.reduceat((rows**2).sum(axis=1), starts)
    return (squares - least**2) / 2 + 1e-4 * (1 + squares)  # the slack covers rounding


def best_of_block(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, pivots: np.ndarray, top: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``top`` rows of a block as (query ids, row ids, scores), without its own row."""
    to_pivot = _distances(rows, pivots)
    nearest = to_pivot.argmin(axis=1)
    order = np.lexsort((to_pivot[np.arange(len(rows)), nearest], nearest))
    rows, row_ids = rows[order], row_ids[order]
    starts = np.arange(0, len(rows), GROUP)
    bounds = group_bounds(queries, rows, starts, to_pivot[order], pivots)
    by_bound = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), top), -np.inf)  # the highest scores so far, the lowest of them first
    found = []
    for turn in range(len(starts)):
        group = by_bound[:, turn]
        asking = bounds[np.arange(len(queries)), group] >= best[:, 0]
        if not asking.any():
            break
        for at in np.unique(group[asking]):
            who = np.flatnonzero(asking & (group == at))
            ids = row_ids[starts[at] : starts[at] + GROUP]
            scores = queries[who] @ rows[starts[at] : starts[at] + GROUP].T
            scores[query_ids[who][:, None] == ids] = -np.inf
            held = np.concatenate([best[who], scores], axis=1)
            best[who] = np.partition(held, held.shape[1] - top, axis=1)[:, -top:]  # puts the lowest one first
            query, row = np.nonzero((scores >= best[who, 0][:, None]) & (scores > -np.inf))
            found.append((who[query], ids[row], scores[query, row]))
    query, ids, scores = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query_ids[query[rank < top]], ids[rank < top], scores[rank < top]


def top_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` rows of ``vectors`` with the largest inner product for every query, its own id left out.

    Both inputs have vec_id and vector (an array of whole numbers). Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller id. Vectors
    of different lengths are compared as if padded with zeros. Empty inputs give
    an empty result.
    """
    n, asked = vectors.count(), queries.count()
    blocks, query_blocks = -(-n // BLOCK_VECTORS) or 1, -(-asked // BLOCK_QUERIES) or 1
    # Pivots: a bounded draw of the vectors, spread by hash.
    drawn = vectors.select("vector").orderBy(F.xxhash64("vec_id", F.lit("pivot"))).limit(PIVOTS).toPandas()["vector"]
    pivots = _matrix(drawn)

    def dealt(rows: DataFrame, into: int) -> DataFrame:
        return rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(into)).cast("int"))

    # Every block of queries meets every block of vectors once.
    table_side = dealt(vectors, blocks).withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    query_side = dealt(queries, query_blocks).withColumnRenamed("block", "query_block").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )

    def search(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        columns = [np.zeros(0)] * 3
        if len(rows) and len(asking):
            width = max(pivots.shape[1], max(map(len, rows["vector"])), max(map(len, asking["vector"])))
            wide = np.pad(pivots, ((0, 0), (0, width - pivots.shape[1])))
            asked = _matrix(asking["vector"], width), asking["vec_id"].to_numpy()
            columns = best_of_block(*asked, _matrix(rows["vector"], width), rows["vec_id"].to_numpy(), wide, top)
        return pd.DataFrame({"query_id": columns[0], "vec_id": columns[1], "score": columns[2]}).astype("int64")

    best = table_side.groupBy("query_block", "block").cogroup(query_side.groupBy("query_block", "block")).applyInPandas(
        search, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and the embedding in whole steps of ``1 / scale``; without null ids and null or non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every vector whose id is divisible by 20, among all vectors."""
    vectors = stored(whole_vectors(table(spark, folder, "embeddings")), "whole-vectors")
    return top_products(vectors, vectors.where("vec_id % 20 = 0"))
