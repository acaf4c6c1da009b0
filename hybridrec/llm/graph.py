"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hybridrec.llm.common import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Re-attach each node's larger (or smaller) neighbours to the least node it can see.

    ``edges`` has ``a > b``.  Only the least neighbour is gathered for a node, never its list.
    """
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        linked = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        linked = edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return linked.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges(a, b)``.

    ``component`` is the least node of the component.  The steps repeat until the edges form
    stars; each is stored in the shared work folder, so a lost executor repeats one step only.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while True:
        # done when every node has one edge, to a node that has no smaller neighbour itself
        roots = now.select("b").distinct().withColumnRenamed("b", "a")
        if now.join(roots, "a", "left_semi").isEmpty() and now.groupBy("a").count().where("count > 1").isEmpty():
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        now = stored(_star(_star(now, True), False), "links")
