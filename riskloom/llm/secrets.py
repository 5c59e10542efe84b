"""Secret scan with a trigram inverted index.

Each rule is a regular expression with a Boolean query over the trigrams that
every match must hold.  A batch of texts is one index segment: for the trigrams
that the queries name it keeps the sorted numbers of the texts that hold them
(postings).  Intersecting and uniting postings leaves few candidate texts, and
only those meet the expression.  A rule that no trigram is mandatory for, such
as a run of hex digits, scans every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import map_batches, slices
from riskloom.sources.tables import read_table

SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    ``group`` is the part of a match whose length must reach ``least``.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# The first three are the base kinds; the rest are formats of well-known keys.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
    # Up to the END line, whatever headers stand between, but not into the next key.
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
                        r"(?:(?:[^-]|-(?!----(?:BEGIN|END) [A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----))*+"
                        r"-----END [A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----)?"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def trigram_query(pattern: str) -> tuple[frozenset[str], ...]:
    """Mandatory trigrams of ``pattern`` as alternatives of sets, in lower case.

    A text that matches holds all trigrams of at least one set.  An empty set,
    or no literal text at all, means that the rule must scan every text.
    """
    ways = _literals(re._parser.parse(pattern, re.ASCII))
    return tuple({frozenset(g for run in way for g in _trigrams(run)) for way in ways})


def _trigrams(run: str) -> list[str]:
    return [run[i:i + 3] for i in range(len(run) - 2)]


def _literals(tree, most: int = 64) -> list[tuple[str, ...]]:
    """Ways to match ``tree``, each the runs of literal text it must hold.

    "\\0" in a run marks text that isn't fixed.  Beyond ``most`` ways the rest
    counts as not fixed, which only makes the query weaker.
    """
    ways = [""]
    for op, value in tree:
        name = str(op)
        if name == "LITERAL":
            options = [chr(value).lower()] if value < 128 else ["\0"]
        elif name == "SUBPATTERN":
            options = ["\0".join(way) for way in _literals(value[3], most)]
        elif name == "BRANCH":
            options = ["\0".join(way) for branch in value[1] for way in _literals(branch, most)]
        elif name == "MAX_REPEAT" and value[0] == 1 and value[1] == 1:
            options = ["\0".join(way) for way in _literals(value[2], most)]
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            options = ["", *("\0".join(way) for way in _literals(value[2], most))]
        else:
            options = ["\0"]
        options = list(dict.fromkeys(options))
        if len(ways) * len(options) > most:
            options = ["\0"]
        ways = [way + option for way in ways for option in options]
    return [tuple(way.split("\0")) for way in ways]


class Segment:
    """Postings of the named trigrams over one batch of texts."""

    def __init__(self, texts: list[str], trigrams: list[str]):
        self.count = len(texts)
        raw = [t.encode("utf-8", "surrogatepass") for t in texts]
        starts = np.cumsum([0, *(len(t) + 3 for t in raw)])[:-1]
        body = np.frombuffer(b"\0\0\0".join(raw) + b"\0\0\0", dtype=np.uint8)
        body = _LOWER[body].astype(np.uint32)
        codes = (body[:-2] << 16) | (body[1:-1] << 8) | body[2:]
        wanted = np.array([_code(t) for t in trigrams], dtype=np.uint32)
        # A small table of the low bits drops nearly all positions at once.
        maybe = np.zeros(1 << 16, dtype=bool)
        maybe[wanted & 0xFFFF] = True
        at = np.flatnonzero(maybe[codes & 0xFFFF])
        found, owner = codes[at], np.searchsorted(starts, at, "right") - 1
        self.postings = {t: np.unique(owner[found == code]) for t, code in zip(trigrams, wanted, strict=True)}

    def candidates(self, query: tuple[frozenset[str], ...]) -> np.ndarray:
        """Numbers of the texts that satisfy ``query``, ascending."""
        if not all(query):
            return np.arange(self.count)
        ways = [reduce(np.intersect1d, (self.postings[t] for t in way)) for way in query]
        return reduce(np.union1d, ways)


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _code(trigram: str) -> int:
    a, b, c = trigram.encode()
    return a << 16 | b << 8 | c


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key`` and ``spans`` (kind, start, end in code points) of every text.

    Matches of one rule are leftmost and don't overlap; a match whose measured
    part is too short is dropped after that.  Spans come by start, then in the
    order of ``rules``.  Null and empty texts have none.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries if all(query) for way in query for t in way})
    compiled = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    key_type = docs.schema[key].dataType.simpleString()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches):
        for batch in slices(batches, text):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            segment = Segment(texts, trigrams)
            spans: list[list] = [[] for _ in texts]
            for order, (rule, query, finder) in enumerate(zip(rules, queries, compiled, strict=True)):
                for number in segment.candidates(query):
                    spans[number] += [(m.start(), order, m.end()) for m in finder.finditer(texts[number])
                                      if m.end(rule.group) - m.start(rule.group) >= rule.least]
            rows = [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(found)]
                    for found in spans]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(rows, kind)], names=[key, "spans"])

    return map_batches(docs.select(key, text), scan, f"{key} {key_type}, spans {SPANS}")


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``<secret>``.

    All other columns and rows stay as they are; a null text stays null.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries if all(query) for way in query for t in way})
    compiled = [re.compile(rule.pattern, re.ASCII) for rule in rules]

    def clean(batches):
        for batch in slices(batches, text):
            texts = batch.column(text).to_pylist()
            segment = Segment([t or "" for t in texts], trigrams)
            spans: dict[int, list] = {}
            for rule, query, finder in zip(rules, queries, compiled, strict=True):
                for number in segment.candidates(query):
                    spans.setdefault(int(number), []).extend(
                        m.span() for m in finder.finditer(texts[number] or "")
                        if m.end(rule.group) - m.start(rule.group) >= rule.least)
            for number, found in spans.items():
                if found:
                    texts[number] = _masked(texts[number], found)
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return map_batches(docs, clean, docs.schema)


def _masked(words: str, spans: list[tuple[int, int]]) -> str:
    kept, last = [], 0
    for start, end in sorted(spans):
        if start >= last:
            kept += [words[last:start], "<secret>"]
        last = max(last, end)
    return "".join([*kept, words[last:]])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the base kinds and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in RULES[:3]]
    joined = lambda spans: F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *map(of, kinds), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
