"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two bigint columns ``a`` and ``b``. Returns ``node`` and
    ``component``, one row for each node that has a link to another; null
    ends and links of a node to itself are ignored.

    Every round merges each node into the smallest node two steps away and
    keeps the links between merged nodes, so the graph shrinks by a factor
    each time. The rounds are joins and grouped minima over staged tables: no
    node's links are gathered in one place, however many it has.
    """
    links = stage(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .distinct(), "links")
    found = None
    while found is None or not links.isEmpty():
        ends = links.select(F.col("a").alias("node"), F.col("b").alias("to")).union(links.select("b", "a"))
        first = ends.groupBy("node").agg(F.least("node", F.min("to")).alias("top"))
        step = first.select(F.col("node").alias("top"), F.col("top").alias("next"))
        merged = stage(first.join(step, "top").select("node", F.col("next").alias("component")), "merged")
        left = merged.select(F.col("node").alias("a"), F.col("component").alias("x"))
        right = merged.select(F.col("node").alias("b"), F.col("component").alias("y"))
        links = stage(links.join(left, "a").join(right, "b").where("x <> y")
                      .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        if found is None:
            found = merged
        else:
            later = merged.select(F.col("node").alias("component"), F.col("component").alias("next"))
            found = stage(found.join(later, "component", "left")
                          .select("node", F.coalesce("next", "component").alias("component")), "merged")
    return found
