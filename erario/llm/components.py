"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.tables import written


def _toward_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link every neighbour of a node to the least node around it.

    ``edges`` hold ``a`` > ``b``. Either all neighbours count and the greater
    ones are relinked, or the lesser ones count and are relinked with the node.
    """
    around = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if both_ways:
        around = around.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = around.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    joined = around.join(least, "node")
    if both_ways:
        linked = joined.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        linked = joined.select(F.col("other").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return linked.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least id reachable) for every node that isn't the least itself.

    ``edges`` have the ids ``a`` and ``b``. The neighbours of each node are
    linked to the least node around it, from both sides in turn, until only
    stars remain; the number of steps grows with the logarithm of the graph's
    diameter. Each step is written, so lost executors repeat one step at most.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a > b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        edges = written(_toward_least(_toward_least(edges, True), False), "links")
