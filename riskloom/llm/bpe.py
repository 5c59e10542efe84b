"""BPE encoding by backtracking over longest matches, decoding by an offset table.

The encoder walks a word from left to right and takes the longest token that
an Aho-Corasick automaton finds there, provided that it is compatible with the
token before: merging the two tokens' bytes alone must give just these two.
Where no token fits it steps back and takes the next shorter one.  A position
found to be a dead end is never tried again, so the time is linear in the
word's length, and the tokens are exactly those that the merges give.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import extended, map_batches, slices
from riskloom.llm.vocabulary import SPLIT, Vocabulary, default_path
from riskloom.sources.tables import read_table


class Encoder(dict):
    """Token ids of text; as a dict, those of words seen before (at most ``room``), packed."""

    def __init__(self, vocabulary: Vocabulary, room: int = 600_000):
        self.room = room
        tokens = vocabulary.tokens
        self.size = max(tokens) + 1
        self.length = [len(tokens.get(i, b"")) for i in range(self.size)]
        self.split = {i: (i, i) for i in tokens} | vocabulary.merges
        self.merged = {pair: i for i, pair in vocabulary.merges.items()}
        self.fits: dict[int, bool] = {}
        self.finder = ahocorasick.Automaton()
        for i, token in tokens.items():
            self.finder.add_word(token.decode("latin-1"), i)
        self.finder.make_automaton()
        # The next shorter token that begins like a token, or -1.
        number = {token: i for i, token in tokens.items()}
        self.shorter = [next((number[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in number), -1)
                        for t in (tokens.get(i, b"") for i in range(self.size))]
        self.words = regex.compile(SPLIT)
        self.special = vocabulary.special
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
                                 if self.special else r"(?!)")

    def compatible(self, first: int, second: int) -> bool:
        """Whether the merges leave ``first`` and ``second`` side by side."""
        pair = first * self.size + second
        known = self.fits.get(pair)
        if known is None:
            if len(self.fits) >= 4 * self.room:
                self.fits.clear()
            known = self.fits[pair] = self._compatible(first, second)
        return known

    def _compatible(self, first: int, second: int) -> bool:
        # Undo the latest merge on either side of the border, one at a time: a
        # merge across the border that ranks before the undone one would have
        # come first.
        limit = len(self.split) + 1
        while True:
            across = self.merged.get((first, second))
            if across is not None and across < limit:
                return False
            if first > second:
                limit, first = first, self.split[first][1]
                if first == limit:
                    limit, second = second + 1, self.split[second][0]
                    if second + 1 == limit:
                        return True
            else:
                limit, second = second + 1, self.split[second][0]
                if second + 1 == limit:
                    limit, first = first, self.split[first][1]
                    if first == limit:
                        return True

    def __missing__(self, word: str) -> bytes:
        raw = word if word.isascii() else word.encode("utf-8", "surrogatepass").decode("latin-1")
        # Mostly the longest matches fit one another, and no step back is needed.
        tokens = [token for _, token in self.finder.iter_long(raw)]
        fits, size = self.fits, self.size
        for first, second in pairwise(tokens):
            if not fits.get(first * size + second) and not self.compatible(first, second):
                tokens = self._backtrack(raw)
                break
        packed = np.array(tokens, np.int32).tobytes()
        if len(word) <= 64:
            if len(self) >= self.room:
                self.clear()
            self[word] = packed
        return packed

    def _backtrack(self, raw: str) -> list[int]:
        length, shorter, fits = self.length, self.shorter, self.fits
        # Matches come by their end, so the longest from a place is its last one.
        longest = {end - length[token]: token for end, token in self.finder.iter(raw)}
        tokens: list[int] = []
        dead: set[int] = set()
        last = len(raw) - 1
        at, before, token = -1, -1, longest[-1]
        while True:
            end = at + length[token]
            if end not in dead and (before < 0 or fits.get(before * self.size + token)
                                    or self.compatible(before, token)):
                tokens.append(token)
                if end == last:
                    break
                at, before, token = end, token, longest[end]
                continue
            token = shorter[token]
            if token < 0:
                dead.add(at)
                token = tokens.pop()
                at -= length[token]
                before = tokens[-1] if tokens else -1
        return tokens

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``; special tokens written out in it count as such."""
        parts = self.cut.split(text) if any(s in text for s in self.special) else [text]
        found = [np.frombuffer(b"".join(map(self.__getitem__, self.words.findall(part))), np.int32)
                 if part not in self.special else np.array([self.special[part]], np.int32) for part in parts]
        return found[0] if len(found) == 1 else np.concatenate(found)


class Decoder:
    """All tokens' bytes in one array, with the offset at which each begins."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = vocabulary.tokens | {i: s.encode() for s, i in vocabulary.special.items()}
        table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.bytes = np.frombuffer(b"".join(table), dtype=np.uint8)
        self.offsets = np.cumsum([0, *map(len, table)])

    def decode(self, ids: np.ndarray) -> str:
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        ends = np.cumsum(lengths)
        where = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
        return self.bytes[where].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _tables(text: str) -> tuple[Encoder, Decoder]:
    vocabulary = Vocabulary(text)
    return Encoder(vocabulary), Decoder(vocabulary)


def _shared(df: DataFrame, path: str):
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` of every text, by the vocabulary file at that path.

    Null texts count as empty and have no ids.
    """
    shared = _shared(docs, vocabulary)
    key_type = docs.schema[key].dataType.simpleString()

    def encode(batches):
        encoder = _tables(shared.value)[0]
        for batch in slices(batches, text):
            ids = [encoder.encode(t or "") for t in batch.column(text).to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.ListArray.from_arrays(offsets, np.concatenate(ids))], names=[key, "ids"])

    return map_batches(docs.select(key, text), encode, f"{key} {key_type}, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with one more column, the text that ``ids`` stand for.

    Bytes that aren't valid UTF-8 become U+FFFD; null ids give a null text.
    """
    shared = _shared(encoded, vocabulary)

    def decode(batches):
        decoder = _tables(shared.value)[1]
        for batch in batches:
            column = batch.column(ids)
            values = column.values.to_numpy(zero_copy_only=False)
            offsets = column.offsets.to_numpy()
            texts = [decoder.decode(values[a:b]) if ok else None for a, b, ok in
                     zip(offsets[:-1], offsets[1:], column.is_valid().to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, into])

    return map_batches(encoded, decode, extended(encoded, **{into: "string"}))


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    vocabulary = vocabulary or default_path()
    encoded = encode_texts(read_table(spark, data_dir, "documents"), vocabulary)
    decoded = decode_ids(encoded, vocabulary)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
