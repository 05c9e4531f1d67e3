"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewright.llm.store import stored


def connected_components(links: DataFrame, max_rounds: int = 40) -> DataFrame:
    """The smallest node that each linked node reaches: (node, component).

    `links` has two long columns `a` and `b`.  Every round ties a node's
    larger neighbours to its smallest one, then its smaller neighbours, until
    every group is a star around its smallest node.  The number of rounds
    grows with the logarithm of a group's size.
    """
    def ties(edges: DataFrame, larger: bool) -> DataFrame:
        """Tie the larger (or the smaller) neighbours of each node, and itself, to the smallest."""
        from_here = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
        if larger:
            from_here = from_here.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        lowest = from_here.groupBy("node").agg(F.min("other").alias("_low")).select(
            "node", F.least("node", "_low").alias("low"))
        joined = from_here.join(lowest, "node")
        if larger:
            tied = joined.where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
        else:
            tied = joined.select(F.col("other").alias("a"), F.col("low").alias("b")).unionByName(
                lowest.select(F.col("node").alias("a"), F.col("low").alias("b")))
        return tied.where("a <> b").distinct()

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    before = None
    for _ in range(max_rounds):
        edges = stored(ties(ties(edges, larger=True), larger=False), "components")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    else:
        raise RuntimeError("the components did not settle")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
