"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpaths.llm.frames import written


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node that it is connected to, for every
    node of `edges` (`a`, `b`) that is not itself the smallest.

    Each round hangs all neighbours of a node, first the larger and then the
    smaller ones, below the smallest of them. The edges become stars after a number
    of rounds that grows with the logarithm of the longest path. No node's
    neighbours are gathered; each round is written out, so none is repeated."""
    stars = written(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                    .distinct(), "stars")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.hash("node", "component"))).first()
        if state == before or not state[0]:
            return stars
        before = state
        both = stars.union(stars.select("component", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (both.where("other > node").join(least, "node")
                  .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct())
        least = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = larger.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("component")), F.struct(F.col("other").alias("node"), F.col("least").alias("component")))).alias("edge"))
        stars = written(smaller.select("edge.*").where("node <> component").distinct(), "stars")
