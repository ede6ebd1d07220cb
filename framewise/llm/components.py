"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``edges`` (``a``, ``b``).

    Each round takes the smallest root among a node and its neighbours, then that
    root's own root, so long chains shorten by half. Rounds end when nothing changes.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")).checkpoint()
    while True:
        near = both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, roots.node == near.a).select("node", "root", F.least("root", "near").alias("lower"))
        above = roots.select(F.col("node").alias("via"), F.col("root").alias("above"))
        moved = lower.join(above, lower.lower == above.via).select("node", F.least("lower", "above").alias("root"), (F.least("lower", "above") < F.col("root")).alias("changed")).checkpoint()
        roots = moved.select("node", "root")
        if not moved.where("changed").limit(1).count():
            return roots
