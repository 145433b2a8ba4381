"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import materialize


def star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else its smaller) neighbours to the smallest node around it."""
    sides = edges if not larger else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = sides.join(least, "a")
    if larger:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return linked.where("a > b").distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Each linked node `a` but the smallest of its component, with that smallest node `b`.

    `edges` has node ids `a` and `b`; direction, loops and repeats do not matter. Every round links
    nodes to a smaller one at most, so the number of edges stays within that of the input; the number
    of rounds grows with the logarithm of a component's size. Each round is cut off by a checkpoint.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        edges = materialize(star(star(edges, larger=True), larger=False))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges
        seen = state
