"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import map_batches, store


def spanning_forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edges that connect what the edges ``left`` - ``right`` connect.

    Every node but the smallest of its component gets one edge, to the smallest.
    """
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[:len(left)], at[len(left):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            break
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for all nodes of ``edges``.

    Each round draws a random order and merges every node into the first of its
    neighbours and itself, which leaves a fraction of the nodes, until no edge
    is left.  Nodes are longs.  Each task first thins its edges to a forest.
    """

    def thin(batches):
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if parts:
            a, b = spanning_forest(*(np.concatenate(x) for x in zip(*parts, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    known = edges.select(F.col(left).cast("long").alias("a"), F.col(right).cast("long").alias("b"))
    edge = store(map_batches(known.where("a <> b"), thin, "a long, b long"))
    steps: list[DataFrame] = []
    while not edge.isEmpty():
        both = edge.union(edge.select("b", "a"))
        rank = lambda x: F.struct(F.xxhash64(F.lit(len(steps)), x), x.alias("x"))
        best = both.groupBy("a").agg(F.min(rank(F.col("b"))).alias("best"))
        chosen = best.select(F.col("a").alias("node"), F.least("best", rank(F.col("a"))).getField("x").alias("into"))
        step = store(chosen)
        steps.append(step)
        moved = edge.join(step.select(F.col("node").alias("a"), F.col("into").alias("c")), "a")
        moved = moved.join(step.select(F.col("node").alias("b"), F.col("into").alias("d")), "b")
        moved = moved.select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).where("a <> b")
        edge = store(moved.distinct())
    if not steps:
        return edge.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("node").alias("into"), F.col("into").alias("to"))
        found = found.join(later, "into", "left").select("node", F.coalesce("to", "into").alias("into"))
    smallest = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(smallest, "into").select("node", "component")
