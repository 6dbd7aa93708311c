"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that has an edge.

    ``edges`` has the columns a and b, in any direction and with repeats.
    Returns node and component (a component's smallest node points to itself).
    Alternating star steps: every node first hangs its larger neighbours, then
    its smaller ones, below the smallest it knows, until only stars are left.
    """
    pairs = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "component-edges"
    )
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        known = stored(both.groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("most")), "component-nodes")
        # In a star the centre knows larger nodes only, and every other node knows just the centre.
        if known.where("least < a and least < most").isEmpty():
            break
        larger = both.where("b > a").join(known.select("a", F.least("a", "least").alias("m")), "a")
        larger = larger.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        pairs = stored(smaller.where("a <> b").distinct(), "component-edges")
    return known.select(F.col("a").alias("node"), F.least("a", "least").alias("component"))
