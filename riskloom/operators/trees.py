"""Walks over parent links of any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import materialize


def descendants(nodes: DataFrame, roots: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Every (root, node) pair with the node at or below the root.

    Path doubling: after round k each node knows the roots less than 2**k
    levels above it and its ancestor 2**k levels up, so a tree of any depth
    takes as many rounds as the logarithm of its depth.  The pairs never
    outgrow the result.  A node listed under several parents stands below each
    of them.  Ancestors that still exist after as many levels as there are
    links can only come from a cycle, which is an error.
    """
    up = materialize(nodes.select(F.col(id_col).alias("node"), F.col(parent_col).alias("above"))
                     .where("node IS NOT NULL AND above IS NOT NULL").distinct())
    links = up.count()
    found = materialize(roots.select(F.col(id_col).alias("root"), F.col(id_col).alias("node"))
                        .where("node IS NOT NULL").distinct())
    levels = 1
    while not up.isEmpty():
        if levels > links:
            raise RuntimeError("the tree holds a cycle")
        reached = up.join(found.select("root", F.col("node").alias("above")), "above")
        found = materialize(found.unionByName(reached.select("root", "node")).distinct())
        higher = up.select(F.col("node").alias("above"), F.col("above").alias("top"))
        up = materialize(up.join(higher, "above").select("node", F.col("top").alias("above")).distinct())
        levels *= 2
    return found
