"""Connected components of a large graph, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of all nodes with an edge; a component is named by its smallest node.

    ``edges`` has columns ``a`` and ``b``.  Two steps alternate until nothing changes: every
    node links its larger neighbours to its smallest one, then its smaller neighbours.  The
    number of rounds grows with the logarithm of the number of nodes.
    """
    def towards_least(links: DataFrame, larger: bool) -> DataFrame:
        least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        near = links.join(least, "a")
        moved = near.where("b > a" if larger else "b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.where("a != least").select("a", F.col("least").alias("b"))
        return moved.unionByName(own).distinct()

    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    down, before = stored(down, "components"), None
    while True:  # written tables cut the lineage of each round
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        down = stored(towards_least(towards_least(both, True), False), "components")
        state = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 32))).first()
        if state == before:
            break
        before = state
    roots = down.select(F.col("b").alias("node")).distinct()
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
