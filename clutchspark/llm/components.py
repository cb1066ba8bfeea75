"""Connected components of a graph that no single task or the driver could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clutchspark.session import cut_lineage, remove_written


def _point_to_least(edges: DataFrame, only_smaller: bool, written: list[str]) -> DataFrame:
    """Replace each node's edges by edges from its neighbours to the least node around it.

    The least nodes are written first: both sides of the join then come
    straight from a shuffle, which lets Spark split the edges of a node with
    very many neighbours over several tasks.
    """
    if only_smaller:
        around = edges
    else:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = cut_lineage(around.groupBy("a").agg(F.min("b").alias("b"))
                        .select("a", F.least("a", "b").alias("least")), written)
    joined = around.join(least, "a")
    if only_smaller:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node and root (the least node of its component) for every node of ``edges`` (a, b).

    Alternates two steps that tie neighbours to the least node around them
    until nothing changes; the number of steps grows with the logarithm of the
    longest path. Each step's edges are written to the shared folder.
    """
    spark, written = edges.sparkSession, []
    current = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a <> b").distinct(), written)
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        near = cut_lineage(_point_to_least(current, False, written), written)
        current = cut_lineage(_point_to_least(near, True, written), written)
        remove_written(spark, written[:-1])
        del written[:-1]
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
