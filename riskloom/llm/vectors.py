"""Near-duplicate vectors by an epsilon grid order join.

Vectors are scaled to length 1, turned to their principal axes and sorted by
the cells of a grid over the leading ones.  Cells are as wide as the distance
that the wanted cosine allows, so near vectors stand in near cells.  The sorted
sequence is cut into blocks and those are joined in intervals: a pair of
intervals is split into pairs of shorter ones again and again, except where
their bounds lie too far apart.  Only the blocks that are left meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import extended, map_batches, numbered, store
from riskloom.llm.components import components, spanning_forest
from riskloom.operators.ids import assign_ids
from riskloom.sources.tables import read_table

BLOCK = 4096  # vectors
FAN = 8  # intervals that one is split into
LEADING = 8  # axes that bounds and cells cover


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _units(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small values stay in range
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, width: int, leading: int = LEADING) -> np.ndarray:
    """The ``leading`` directions in which ``vector`` varies most, as columns.

    Each task adds up one matrix of ``width`` squared products.
    """

    def add(batches):
        total, mean, count = np.zeros((width, width)), np.zeros(width), 0
        for batch in batches:
            rows = _units(_rows(batch.column("vector"), width))
            total += rows.T @ rows
            mean += rows.sum(axis=0)
            count += len(rows)
        values = np.concatenate([total.ravel(), mean, [count]])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(values)), "part": values})

    sums = map_batches(vectors.select("vector"), add, "cell long, part double").groupBy("cell").agg(F.sum("part"))
    values = np.array([value for _, value in sorted(sums.collect())])
    if not len(values) or not values[-1]:
        return np.eye(width)[:, :leading]
    mean = values[width * width:-1] / values[-1]
    spread = values[:width * width].reshape(width, width) / values[-1] - np.outer(mean, mean)
    return np.linalg.eigh(spread)[1][:, ::-1][:, :leading]


def near_blocks(blocks: DataFrame, count: int, width: int, reach: float) -> DataFrame:
    """Pairs ``x`` <= ``y`` of blocks that may hold vectors within squared distance ``reach``."""
    levels = [blocks.select("block", "low", "high")]
    while count > 1:
        count = -(-count // FAN)
        levels.append(levels[-1].groupBy(F.floor(F.col("block") / FAN).alias("block")).agg(
            F.array(*(F.min(F.col("low")[i]) for i in range(width))).alias("low"),
            F.array(*(F.max(F.col("high")[i]) for i in range(width))).alias("high")))
    pairs = levels[-1].select(F.col("block").alias("x"), F.col("block").alias("y"))
    gaps = [F.greatest(F.col("x_low")[i] - F.col("y_high")[i], F.col("y_low")[i] - F.col("x_high")[i], F.lit(0.0))
            for i in range(width)]
    apart = sum((gap * gap for gap in gaps), F.lit(0.0))
    for below in reversed(levels[:-1]):
        side = lambda name, below=below: below.select(
            F.floor(F.col("block") / FAN).alias(name), F.col("block").alias(f"{name}_block"),
            F.col("low").alias(f"{name}_low"), F.col("high").alias(f"{name}_high"))
        pairs = pairs.join(side("x"), "x").join(side("y"), "y").where("x_block <= y_block").where(apart <= reach)
        pairs = pairs.select(F.col("x_block").alias("x"), F.col("y_block").alias("y"))
    return pairs


def _links(a: np.ndarray, b: np.ndarray, cosine: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the linked rows of ``a`` and ``b``; a first look in single precision spares most work."""
    a, b = _units(a), _units(b)
    rough = b.astype(np.float32).T
    left, right = [], []
    for start in range(0, len(a), 512):
        i, j = np.nonzero(a[start:start + 512].astype(np.float32) @ rough >= cosine - 1e-4)
        i += start
        for at in range(0, len(i), 1 << 16):
            x, y = i[at:at + (1 << 16)], j[at:at + (1 << 16)]
            near = np.einsum("ij,ij->i", a[x], b[y]) >= cosine
            left.append(x[near])
            right.append(y[near])
    i, j = np.concatenate([*left, np.empty(0, int)]), np.concatenate([*right, np.empty(0, int)])
    return (i[i != j], j[i != j]) if same else (i, j)


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                           cosine: float = 0.9) -> DataFrame:
    """``key``, ``n_links`` and ``component_id`` of every row.

    Two rows are linked if the cosine of their vectors, in double precision,
    reaches ``cosine``; the component is the smallest key that links lead to.
    Vectors that are null, empty or zero, or hold a null, NaN or infinity, have
    no links.  Shorter vectors count as filled up with zeros.  Equal vectors
    take part in the join as one.  Keys are longs; rows that share one are
    still vectors of their own, and null counts as the smallest.
    """
    known = numbered(vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector")), "key")
    rows = known.select(F.col("_row").alias("id"), "vector")
    sound = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists("vector", lambda x: x != 0), F.lit(False))
    valid = rows.where(sound)
    width = valid.agg(F.max(F.size("vector"))).first()[0] or 1
    kind = rows.schema["vector"].dataType.elementType.simpleString()
    fill = F.array_repeat(F.lit(0).cast(kind), F.lit(width) - F.size("vector"))
    valid = valid.withColumn("vector", F.concat("vector", fill))
    ones = store(valid.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))

    leading = min(LEADING, width)
    axes = principal_axes(ones, width, leading)
    reach = 2 - 2 * cosine + 1e-9

    def turn(batches):
        for batch in batches:
            place = _units(_rows(batch.column("vector"), width)) @ axes
            cells = np.floor(place / np.sqrt(reach)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(place), pa.list_(pa.float64())),
                 pa.array(list(cells), pa.list_(pa.int32()))], names=[*batch.schema.names, "place", "cells"])

    turned = map_batches(ones, turn, extended(ones, place="array<double>", cells="array<int>"))
    order = assign_ids(turned, ["cells", "id"], -1, "number")
    order = order.withColumn("block", F.floor(F.col("number") / BLOCK))

    def gather(table: pa.Table) -> pa.Table:
        place = _rows(table.column("place").combine_chunks(), leading)
        return pa.table({
            "block": table.column("block")[:1], "low": pa.array([place.min(axis=0)], pa.list_(pa.float64())),
            "high": pa.array([place.max(axis=0)], pa.list_(pa.float64())),
            "ids": pa.array([table.column("id").to_numpy()], pa.list_(pa.int64())),
            "copies": pa.array([table.column("copies").to_numpy()], pa.list_(pa.int64())),
            "rows": pa.array([table.column("vector").combine_chunks().flatten().to_numpy()],
                             pa.list_(table.schema.field("vector").type.value_type))})

    shape = f"block long, low array<double>, high array<double>, ids array<long>, copies array<long>, rows array<{kind}>"
    blocks = store(order.groupBy("block").applyInArrow(gather, shape))
    pairs = near_blocks(blocks, blocks.count(), leading, reach)
    side = lambda name: blocks.select(F.col("block").alias(name), *(
        F.col(c).alias(f"{name}_{c}") for c in ("ids", "copies", "rows")))
    met = pairs.join(side("x"), "x").join(side("y"), "y")

    def link(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name).slice(i, 1).flatten().to_numpy() for name in batch.schema.names
                       if "_" in name}
                same = batch.column("x")[i] == batch.column("y")[i]
                a, b = _links(row["x_rows"].reshape(-1, width), row["y_rows"].reshape(-1, width), cosine, same)
                ids, other = row["x_ids"], row["y_ids"]
                counts = [(ids, np.bincount(a, row["y_copies"][b], len(ids)))]
                if not same:
                    counts.append((other, np.bincount(b, row["x_copies"][a], len(other))))
                node, low = spanning_forest(ids[a], other[b])
                for who, links in counts:
                    at = np.flatnonzero(links)
                    yield pa.RecordBatch.from_pydict({"id": who[at], "links": links[at].astype(np.int64),
                                                      "into": who[at]})
                yield pa.RecordBatch.from_pydict({"id": node, "links": np.zeros(len(node), np.int64), "into": low})

    found = store(map_batches(met, link, "id long, links long, into long"))
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found, "id", "into").withColumnRenamed("node", "id")
    ones = ones.join(linked, "id", "left").join(joined, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    alone = rows.where(~sound).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    found = valid.join(ones, "vector").select("id", "n_links", "component_id").unionAll(alone)
    name = lambda row, key: known.select(F.col("_row").alias(row), F.col("key").alias(key))
    return found.withColumnRenamed("component_id", "first").join(name("id", key), "id").join(
        name("first", "component_id"), "first").select(key, "n_links", "component_id")


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding; one vector of each component is kept."""
    found = near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
