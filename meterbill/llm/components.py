"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.llm.shared import durable


def _to_smallest(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest one.

    With ``only_smaller`` a node sees just its smaller neighbours; otherwise it
    sees all, and moves the larger ones. Smallest neighbours come from an
    aggregate, so a node with very many links is reduced before the shuffle. They
    are written before the join, so that Spark can split such a node's links there.
    """
    seen = edges if only_smaller else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = durable(seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least-neighbours")
    joined = seen.join(least, "a")
    if only_smaller:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each linked node can reach.

    ``edges`` has two columns of ids with an order; direction, repeats and loops
    don't matter, and rows with a null are ignored. Nodes without a link to
    another node are left out. Links are moved towards smaller nodes until every
    component is a star, which takes a number of rounds that grows with the
    logarithm of the longest chain.
    """
    a, b = edges.columns
    now = durable(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
        now = durable(_to_smallest(_to_smallest(now, only_smaller=False), only_smaller=True), "links")
