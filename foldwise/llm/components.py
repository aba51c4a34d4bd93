"""Connected components of a table of links: union-find carried out as joins.

Every round hooks each node to its smallest linked neighbour, shortens the resulting chains to their
roots by pointer jumping, and contracts the links onto the roots.  A star of any size contracts in one
round, and links between nodes already joined disappear, so later rounds see far fewer rows.  Nothing
is collected but whether rows are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.session import cut_lineage


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``(node, root)`` pointers until every one ends at a node that has none."""
    while True:
        up = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
        jumped = cut_lineage(
            parents.join(up, "root", "left").select("node", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        )
        parents = jumped.select("node", "root")
        if jumped.where("moved").isEmpty():
            return parents


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, component_id)`` of every node that a link joins to another; the id is its smallest node.

    Links are undirected and may repeat; links with a null end or from a node to itself join nothing.
    """
    edges = cut_lineage(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .distinct()
    )
    labels = None
    while not edges.isEmpty():
        parents = _roots(edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root")))
        if labels is None:
            labels = parents
        else:
            up = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
            moved = labels.join(up, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
            labels = cut_lineage(moved.unionByName(parents.join(labels, "node", "left_anti")))
        ends = parents.select(F.col("node").alias("high"), F.col("root").alias("high_root"))
        starts = parents.select(F.col("node").alias("low"), F.col("root").alias("low_root"))
        joined = edges.join(ends, "high", "left").join(starts, "low", "left")
        a, b = F.coalesce("high_root", "high"), F.coalesce("low_root", "low")
        edges = cut_lineage(joined.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct())
    if labels is None:
        return edges.select(F.col("high").alias("node"), F.col("low").alias("component_id"))
    roots = labels.select(F.col("root").alias("node"), F.col("root").alias("component_id")).distinct()
    return labels.select("node", F.col("root").alias("component_id")).unionByName(roots)
