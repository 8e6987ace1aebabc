"""Connected components of a graph of links, in few rounds.

Each round rewires every node twice.  First its larger neighbours are linked to the
smallest node around it, then itself and its smaller neighbours.  Components keep
their nodes, paths shrink by about half, and in the end each node is linked with
nothing but the smallest node of its component.  The number of rounds grows with the
logarithm of the longest path.  Links are never more than at the start.

A node with very many neighbours is aggregated before the shuffle, and joins on it
can be split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtrail.session import work_folder


def _smallest_around(links: DataFrame) -> DataFrame:
    """Links with the smallest neighbour of ``a`` as ``low``, if smaller than ``a``."""
    lowest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    return links.join(lowest, links.a == lowest.node).select("a", "b", F.least("a", "low").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _smallest_around(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` lead from larger to smaller nodes."""
    around = _smallest_around(links)
    moved = around.select(F.explode(F.array(F.struct("b", "low"), F.struct(F.col("a").alias("b"), "low"))).alias("n"))
    return moved.filter("n.b <> n.low").select(F.col("n.b").alias("a"), F.col("n.low").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """One row per linked node: ``id`` and ``component``, the smallest node reachable.

    ``links`` has the columns ``a`` and ``b`` of one type that can be ordered.  Links
    with a null side and links of a node with itself connect nothing.
    """
    spark = links.sparkSession
    root = work_folder(spark, "components")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    def state(df: DataFrame):
        """Number and digest of the links; unchanged once each component is a star."""
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    down = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before, rounds = saved(down, "links"), None, 0
    while (now := state(edges)) != before:
        before, rounds = now, rounds + 1
        edges = saved(_small_star(_large_star(edges)), f"round-{rounds}")
    ends = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(ends)
