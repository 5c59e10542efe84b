"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams in order of
frequency.  A document is ranked the same way and gets the language whose
profile is nearest by the out-of-place distance: the sum, over the document's
n-grams, of how far each stands from its place in the profile.

Texts that are null or hold no letter get ``und`` with score 0.  Rows without
a language, and languages without a letter in their texts, teach nothing; with
no profile at all every document is ``und``.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import fold, map_batches, sampled, slices
from riskloom.sources.tables import read_table

UNKNOWN = "und"
BORDER = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case letter of each code point; a word border for all others."""
    table = np.full(0x110000, BORDER, dtype=np.int64)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = char.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the n-grams (1 to 3 characters, word borders count).

    A code packs the characters' code points, 21 bits each.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    chars = np.full(len(points) + 2, BORDER, dtype=np.int64)
    chars[1:-1] = _letters()[points]
    letter = chars != BORDER
    pairs = (chars[:-1] << 21) | chars[1:]
    grams = np.concatenate([
        chars[letter],
        pairs[letter[:-1] | letter[1:]],
        ((pairs[:-1] << 21) | chars[2:])[letter[1:-1]],
    ])
    grams.sort()
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    return grams[first], np.diff(first, append=len(grams))


def train_profiles(docs: DataFrame, text: str = "text", lang: str = "lang",
                   size: int = 300, max_languages: int = 2000) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language, most frequent first.

    Counts are reduced per task, then per n-gram; the top of a language is
    taken in slices first, so a language that holds most rows burdens no task.
    """
    schema = "lang string, gram long, n long"

    def count(batches):
        held: dict[str, list] = {}

        def merged(parts):
            codes, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
            unique, at = np.unique(codes, return_inverse=True)
            return unique, np.bincount(at, weights=counts).astype(np.int64)

        for batch in slices(batches, text):
            for words, name in zip(batch.column(text).to_pylist(), batch.column(lang).to_pylist(),
                                   strict=True):
                parts = held.setdefault(name, [])
                parts.append(ngram_counts(words))
                if len(parts) >= 200:
                    held[name] = [merged(parts)]
        for name, parts in held.items():
            grams, counts = merged(parts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(grams), pa.string()),
                                              "gram": grams, "n": counts})

    known = docs.select(F.col(text), F.col(lang)).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = map_batches(known, count, schema).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = [F.desc("n"), F.asc("gram")]
    part = F.pmod(F.hash("gram"), F.lit(64))
    top = counts.withColumn("_r", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
    top = top.where(F.col("_r") <= size)
    top = top.withColumn("_r", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    rows = top.where(F.col("_r") <= size).orderBy("lang", "_r").limit(size * max_languages + 1).collect()
    profiles: dict[str, list[int]] = {}
    for row in rows:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    if len(profiles) > max_languages:
        raise ValueError(f"more than {max_languages} languages: raise max_languages if that is meant")
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]], key: str = "doc_id",
             text: str = "text", size: int = 300) -> DataFrame:
    """Predict each text's language: ``key``, ``lang_pred`` and ``score``.

    The score is 1 less the mean distance to the winning profile, as a share
    of the largest possible one.  Ties go to the first language by name.
    """
    names = sorted(profiles)
    vocabulary = np.unique(np.array([g for p in profiles.values() for g in p], dtype=np.int64))
    place = np.full((len(names), len(vocabulary) + 1), -1, dtype=np.int64)
    for row, name in enumerate(names):
        place[row, np.searchsorted(vocabulary, profiles[name])] = np.arange(len(profiles[name]))
    key_type = docs.schema[key].dataType.simpleString()

    def nearest(words: str | None) -> tuple[str, float]:
        grams, counts = ngram_counts(words or "")
        if not len(grams) or not names:
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:size]]
        at = np.searchsorted(vocabulary, top)
        at[vocabulary[np.minimum(at, len(vocabulary) - 1)] != top] = len(vocabulary)
        places = place[:, at]
        off = np.where(places < 0, size, np.minimum(np.abs(places - np.arange(len(top))), size))
        distance = off.mean(axis=1) / size
        best = int(distance.argmin())
        return names[best], float(1 - distance[best])

    def predict(batches):
        for batch in slices(batches, text):
            found = [nearest(words) for words in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], names=[key, "lang_pred", "score"])

    return map_batches(docs.select(key, text), predict,
                       f"{key} {key_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str, max_training_docs: int = 40_000) -> DataFrame:
    """Language of every document, learned from four fifths of them.

    Profiles come from about ``max_training_docs`` labelled documents outside
    the held-out fifth.
    """
    docs = read_table(spark, data_dir, "documents")
    known = docs.where(F.col("lang").isNotNull() & (fold(F.col("doc_id"), 5) != 0))
    profiles = train_profiles(sampled(known, max_training_docs, "doc_id"))
    found = identify(docs, profiles)
    return found.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score")
