"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """`node`, `component` for every node of `links` (columns `a`, `b`); the least node names a component.

    Each pass moves every node onto the neighbour that comes first in an order drawn anew for the
    pass, then on to that one's own choice, and contracts the links accordingly, until none is left. The random order halves chains as
    well as stars, so the number of passes grows with the logarithm of the longest path. A node with
    many links only ever meets a running minimum, never a list of its neighbours. Links with a null
    end are ignored; an empty table gives an empty result.
    """
    links = links.select("a", "b").where("a != b")
    nodes = stage(links.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    hops = []
    while True:
        order = lambda c: F.struct(F.xxhash64(c, F.lit(len(hops))).alias("rank"), F.col(c).alias("node"))
        ends = links.select("a", "b").unionAll(links.select(F.col("b"), F.col("a")))
        first = ends.groupBy("a").agg(F.min(order("b")).alias("other"))
        near = first.select(F.col("a").alias("old"), F.least("other", order("a"))["node"].alias("mid"))
        hop = stage(near.join(near.toDF("mid", "new"), "mid").select("old", "new"))
        moved = (
            links.join(hop.toDF("a", "new_a"), "a").join(hop.toDF("b", "new_b"), "b")
            .where("new_a != new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        )
        hops.append(hop)
        links = stage(moved.distinct())
        if links.isEmpty():
            break

    def follow(labels: DataFrame, hop: DataFrame) -> DataFrame:
        moved = labels.join(hop, labels["label"] == hop["old"], "left")
        return moved.select("node", F.coalesce("new", "label").alias("label"))

    labels = stage(reduce(follow, hops, nodes.withColumn("label", F.col("node"))))
    least = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(least, "label").select("node", "component")
