"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that lost executors cost no recomputation."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node that is not its own root.

    ``edges`` has columns ``a`` and ``b`` in any order; loops and repeats are allowed.
    Each step links all neighbours of a node to the smallest one, first its larger
    neighbours, then its smaller ones (Kiveris et al., 2014), until nothing changes.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                  .filter("node <> root").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy(F.col("node").alias("centre")).agg(F.min("root").alias("least"))
        least = least.select("centre", F.least("centre", "least").alias("least"))
        # Larger neighbours of each node, linked to the smallest in its neighbourhood.
        large = edges.join(least, edges.root == least.centre).select("node", F.col("least").alias("root")).distinct()
        # Each node has only smaller neighbours left; all of them get the smallest.
        lowest = large.groupBy(F.col("node").alias("centre")).agg(F.min("root").alias("least"))
        small = large.join(lowest, large.node == lowest.centre)
        edges = saved(small.select(F.explode(F.array(F.struct("node", F.col("least").alias("root")),
                                                     F.struct(F.col("root").alias("node"), F.col("least").alias("root"))))
                                   .alias("edge")).select("edge.*").filter("node <> root").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if now == before:
            return edges
        before = now
