"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.storage import stored


def _roots(links: DataFrame) -> DataFrame:
    """node and root: every node points to its smallest neighbour if that is smaller than
    itself, and pointers are doubled until all end at a node that points to itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    parents = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), "a").alias("root")))
    while True:
        up = parents.select(F.col("node").alias("root"), F.col("root").alias("above"))
        moved = stored(parents.join(up, "root").select("node", F.col("above").alias("root"),
                                                      (F.col("above") != F.col("root")).alias("moved")))
        parents = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) of every node of ``links`` (columns a, b).

    Each pass merges all nodes into the local minima among them and keeps
    only links between different minima, so their number at least halves;
    the links never leave the executors. Null ends and self-links are ignored.
    """
    links = stored(links.filter(F.col("a") != F.col("b")).select("a", "b").distinct())
    found = None
    while found is None or not links.isEmpty():
        roots = _roots(links)
        if found is None:
            found = roots.select("node", F.col("root").alias("component"))
        else:
            found = stored(found.join(roots.withColumnRenamed("node", "component"), "component", "left")
                           .select("node", F.coalesce("root", "component").alias("component")))
        links = stored(links.join(roots.select(F.col("node").alias("a"), F.col("root").alias("x")), "a")
                       .join(roots.select(F.col("node").alias("b"), F.col("root").alias("y")), "b")
                       .filter(F.col("x") != F.col("y"))
                       .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
    return found
