"""Ranked search for a set of queries over all documents, by bags of words.

Only words that some query holds can raise a score.  Restricted to these, many
documents have the same bag: copies, boilerplate, and all that share no word
with any query.  Documents whose bags and length factors are equal form a class,
and all of a class score alike.  So each class is scored once, and its members
take their places by ascending id.

Queries come in blocks of a bounded size, and each block meets all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import map_batches, slices, store
from riskloom.sources.tables import read_table

BEST = 10
LENGTH_SHARE = 75  # percent of a document's length factor that depends on its length
BLOCK_QUERIES, BLOCK_CHARACTERS = 256, 1 << 18
CELLS = 1 << 21
# Letters and digits of ASCII and all that is not ASCII; capital letters of ASCII turn small.
_LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The words of a text, in order."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def blocks(queries: Iterable, texts: str) -> Iterator[list]:
    """``queries`` in lists of a bounded number and length; a longer one is a list of its own."""
    block, size = [], 0
    for query in queries:
        length = len(query[texts] or "")
        if block and (len(block) == BLOCK_QUERIES or size + length > BLOCK_CHARACTERS):
            yield block
            block, size = [], 0
        block.append(query)
        size += length
    if block:
        yield block


def _bags(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """``row``, ``doc``, the size ``n`` of each text in terms, and its ``terms`` in ``number`` with their ``counts``."""
    numbers = pa.list_(pa.int32())

    def count(batches):
        for batch in slices(batches):
            sizes, found, counts = [], [], []
            for text in batch.column("text").to_pylist():
                words = terms(text)
                bag = Counter(map(number.get, words))
                bag.pop(None, None)
                known = sorted(bag)
                sizes.append(len(words))
                found.append(known)
                counts.append([bag[term] for term in known])
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(found, numbers),
                                              pa.array(counts, numbers)], names=["doc", "n", "terms", "counts"])

    bags = map_batches(docs, count, "doc long, n long, terms array<int>, counts array<int>").where("n > 0")
    return store(bags.withColumn("row", F.monotonically_increasing_id()))


def _classes(bags: DataFrame, documents: int, length: int, best: int) -> DataFrame:
    """Documents of equal bags and length factors ``m``, by ``class``; of each class the ``best`` first by ``doc``.

    No query can return more of them.
    """
    rows = bags.withColumn("m", F.expr(f"{100 - LENGTH_SHARE} + cast(n as decimal(19, 0)) * "
                                       f"{LENGTH_SHARE * documents} div {length}"))
    # The hash brings likely members together, the values themselves decide.
    rows = rows.withColumn("hash", F.xxhash64("terms", "counts", "m"))
    members = (Window.partitionBy("hash", "m", "terms", "counts").orderBy("doc", "row")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = rows.withColumn("place", F.row_number().over(members)).withColumn("class", F.first("row").over(members))
    return store(placed.where(F.col("place") <= best).select("class", "place", "doc", "m", "terms", "counts"))


def _scores(classes: DataFrame, queries: list[Counter], weights: np.ndarray, best: int) -> DataFrame:
    """``query``, ``class``, ``doc`` and ``score`` of the ``best`` classes per query in each partition.

    ``queries`` says how often each query holds each term.
    """
    longest = max(sum(bag.values()) for bag in queries)
    # Doubles multiply fast, and exactly as long as no sum needs more than 53 bits.
    kind = np.float64 if longest * int(weights.max(initial=0)) * 10**6 < 1 << 53 else np.int64

    def score(batches):
        worth = np.zeros((len(weights), len(queries)), kind)
        for query, bag in enumerate(queries):
            worth[list(bag), query] = list(bag.values())
        worth *= weights[:, None].astype(kind)
        top = [np.empty((3, 0), np.int64)] * len(queries)
        step = max(1, CELLS // max(1, len(weights)))
        for part in (batch.slice(at, step) for batch in batches for at in range(0, batch.num_rows, step)):
            which = np.repeat(np.arange(part.num_rows), np.diff(part.column("terms").offsets.to_numpy()))
            count = part.column("counts").flatten().to_numpy().astype(np.int64)
            factor = part.column("m").to_numpy()[which]
            cells = np.zeros((part.num_rows, len(weights)), kind)
            cells[which, part.column("terms").flatten().to_numpy()] = (
                1_000_000_000 * count // (1000 * count + 8 * factor))
            names = np.stack([part.column("class").to_numpy(), part.column("doc").to_numpy()])
            for query, scores in enumerate((cells @ worth).T.astype(np.int64)):
                least = top[query][2, -1] if top[query].shape[1] == best else 1
                able = np.flatnonzero(scores >= least)
                if len(able):
                    both = np.hstack([top[query], np.vstack([names[:, able], scores[able]])])
                    top[query] = both[:, np.lexsort((both[1], -both[2]))[:best]]
        found = np.hstack(top)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(top)), [x.shape[1] for x in top])), *map(pa.array, found)],
            names=["query", "class", "doc", "score"])

    return map_batches(classes, score, "query long, class long, doc long, score long")


def _first(rows: DataFrame, best: int) -> DataFrame:
    """The ``best`` rows of each query and their ``rank``: highest scores first, equal ones by ``doc``."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query_key: str = "item_id",
           query_text: str = "text", best: int = BEST) -> DataFrame:
    """The ``best`` documents for each query: ``query_key``, ``rank`` from 1, ``key`` and ``score``.

    Only scores above 0 count, and equal ones rank by ascending key, a null key
    first.  A query's terms count as often as it holds them.  Queries that share
    a key are one query with the terms of all their different texts; null texts
    have no terms.  Keys are longs.  Each row of ``docs`` is a document, also if
    its key is not the only one.
    """
    spark, lowest = docs.sparkSession, -(1 << 63)
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(lowest)).alias("doc"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_key).alias("key"), F.col(query_text).alias("text")).distinct()
    asked = asked.groupBy("key").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"))
    kind = queries.schema[query_key].dataType.simpleString()
    results = [spark.createDataFrame([], f"`{query_key}` {kind}, rank int, `{key}` long, score long")]
    for block in blocks(asked.orderBy("key").toLocalIterator(), "text"):
        known = sorted({term for query in block for term in terms(query["text"])})
        number = {term: i for i, term in enumerate(known)}
        bags = _bags(rows, number)
        documents, length = bags.agg(F.count("*"), F.sum("n")).first()
        if not documents:
            break
        holding = dict(bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1)))
                            for i in range(len(known))], dtype=np.int64)
        members = _classes(bags, documents, length, best)
        wanted = [Counter(map(number.__getitem__, terms(query["text"]))) for query in block]
        top = _first(_scores(members.where("place = 1").drop("place"), wanted, weights, best), best)
        found = _first(top.select("query", "class", "score").join(members.select("class", "doc"), "class"), best)
        names = spark.createDataFrame([(i, query["key"]) for i, query in enumerate(block)], f"query long, key {kind}")
        results.append(found.join(F.broadcast(names), "query").select(
            F.col("key").alias(query_key), "rank", F.nullif("doc", F.lit(lowest)).alias(key), "score"))
    return reduce(DataFrame.unionAll, results)


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item, to see which ones leak into the corpus."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
