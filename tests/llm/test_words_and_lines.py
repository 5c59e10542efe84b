"""Periodic runs, ranked search and common lines against brute force.

All texts here are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from riskloom.llm import common_lines, periodic_runs, ranked_search

ODD = [None, "", " ", "\n\n", "\n", "a", "A\x0b\n a \r\na", "é日本🙂 É", "x y\x1c²½ _z_"]
SCHEMA = "doc_id long, text string, row long, hash string, terms int, runs int, doc long, common int"


def table(spark, rows):
    """Documents with extra columns whose names the operators use too."""
    return spark.createDataFrame([(i, t, 1, "h", 2, 3, 4, 5) for i, t in rows], SCHEMA).repartition(3)


def brute_runs(words):
    """Every stretch of equal words at a distance, by its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looping(rnd):
    words = []
    for _ in range(rnd.randint(0, 12)):
        unit = [rnd.choice("ab") for _ in range(rnd.randint(1, 14))]
        words += (unit * rnd.randint(1, 7))[:rnd.randint(1, 90)] + [rnd.choice("abc")] * rnd.randint(0, 2)
    return words


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_brute_force_whatever_arrives_at_once(seed, monkeypatch):
    rnd = random.Random(seed)
    monkeypatch.setattr(periodic_runs, "CHUNK", rnd.choice([1, 7, 64, 1 << 16]))
    texts = [looping(rnd) for _ in range(rnd.randint(0, 8))]
    assert periodic_runs.runs_of([[w.encode() for w in t] for t in texts]) == [brute_runs(t) for t in texts]


def test_run_digest_of_odd_and_very_long_texts(spark):
    rnd = random.Random(1)
    texts = ODD + [" ".join(looping(rnd)) for _ in range(30)] + ["same " * 50_000, "a b c " * 9 + "x" + " b a" * 9]
    rows = [*enumerate(texts), (None, "w " * 8), (3, "w " * 8)]
    expected = []
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 50_000, 1)] if len(words) == 50_000 else brute_runs(words)
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((key, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                         hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest(),
                         hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in gone).encode()).hexdigest()))
    found = [tuple(r) for r in periodic_runs.run_digest(table(spark, rows)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert periodic_runs.run_digest(table(spark, [])).count() == 0


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w)
            for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def brute_search(docs, queries, best=10):
    bags = [(key, Counter(terms(text))) for key, text in docs if terms(text)]
    number, length = len(bags), sum(sum(bag.values()) for _, bag in bags)
    holding = Counter(term for _, bag in bags for term in bag)
    rows = []
    for item, text in queries:
        scores = []
        for key, bag in bags:
            factor = 25 + 75 * sum(bag.values()) * number // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 8 * factor)) for t in terms(text) if t in bag)
            if score > 0:
                scores.append((-score, key))
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:best], 1)]
    return rows


def test_ranked_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 3)
    monkeypatch.setattr(ranked_search, "CELLS", 40)
    rnd = random.Random(2)
    vocabulary = [*"abcdefghij", "É", "é", "日本", "A1", "a1", "B"]
    sentence = lambda most: rnd.choice(" .,-\n").join(rnd.choices(vocabulary, k=rnd.randint(1, most)))
    texts = ODD + [sentence(40) for _ in range(60)] + ["a b c"] * 40 + ["C, b: A"] * 20 + ["word " * 30_000 + "d"]
    rnd.shuffle(texts)
    docs, queries = list(enumerate(texts)), [(i, sentence(9)) for i in range(8)] + [(8, "a a b"), (9, "?"), (10, None)]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = ranked_search.search(table(spark, docs), asked).collect()
    assert sorted(map(tuple, found)) == sorted(brute_search(docs, queries))
    twice = ranked_search.search(table(spark, docs), asked.union(asked)).collect()
    assert sorted(twice) == sorted(found)


def test_ranked_search_of_empty_tables_and_null_keys(spark):
    asked = spark.createDataFrame([(1, "a b"), (None, "b")], "item_id long, text string")
    assert ranked_search.search(table(spark, []), asked).count() == 0
    assert ranked_search.search(table(spark, [(1, "a")]), asked.limit(0)).count() == 0
    rows = [(None, "a b"), (None, "b"), (4, "a"), (4, "a"), (5, "c"), (6, "c"), (7, "c")]
    found = ranked_search.search(table(spark, rows), asked).collect()
    assert sorted((r.doc_id or 0) for r in found if r.item_id == 1) == [0, 0, 4, 4]
    assert [r.doc_id for r in found if r.item_id is None] == [None, None]


def brute_lines(texts, least):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    counts = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")})
    gone = {k for k, n in counts.items() if k and n >= least}
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) not in gone]
        yield "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("batches", [1, 9])
def test_common_lines_equal_brute_force(spark, batches):
    rnd = random.Random(3)
    lines = ["", " ", "Menu", "menu\t", "É", "é", "Home | About", *(f"line {i}" for i in range(40))]
    texts = ODD + ["\n".join(rnd.choices(lines, k=rnd.randint(1, 12))) for _ in range(50)]
    texts += ["one text, many copies\nMENU"] * 12 + ["again\n" * 20_000, "a\nlast"]
    rows = [(rnd.choice([None, 7, i]), text) for i, text in enumerate(texts)]
    found = common_lines.drop_common_lines(table(spark, rows), least=5, batches=batches).collect()
    expected = [(key, *rest) for (key, _), rest in zip(rows, brute_lines(texts, 5), strict=True)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert common_lines.drop_common_lines(table(spark, []), batches=1).count() == 0


def test_runs_of_line_hashes_merge_in_levels(spark):
    runs = common_lines.LineRuns(spark, least=3)
    for i in range(6):
        rows = [(bytes([i]), 1), (b"always", 1), (b"often", i % 2)]
        runs.add(spark.createDataFrame(rows, "hash binary, docs long"))
    assert [len(level) for level in runs.levels] == [2, 1]
    assert {bytes(r.hash) for r in runs.finish().collect()} == {b"always", b"often"}
