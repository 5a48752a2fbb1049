"""Connected components of a distributed edge list.

Alternating star contractions: every round links the neighbours of a node to
the smallest of them, until each component is a star around its smallest node.
Rounds run as joins and partial aggregates; only two figures reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonomist.session import materialize


def _edges(df: DataFrame) -> DataFrame:
    return df.where("node != other").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return _edges(both.where("other > node").join(least, "node").select(
        F.col("other").alias("node"), F.col("least").alias("other")))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    least = down.groupBy("node").agg(F.min("other").alias("least"))
    return _edges(down.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
                  .unionByName(least.select("node", F.col("least").alias("other"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge (node, other); the component is its smallest node."""
    figures = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
    edges = materialize(_small_star(_edges(edges)))
    before = figures(edges)
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        now = figures(edges)
        if now == before:
            break
        before = now
    return (edges.select("node", F.col("other").alias("component"))
            .unionByName(edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()))
