"""Suffix arrays, components and similarity joins against brute force.

All texts and vectors here are made up for the tests.
"""

import random

import numpy as np

from riskloom.llm import near_duplicates, vectors
from riskloom.llm.components import components
from riskloom.llm.suffix_array import common_prefixes, suffix_array


def test_suffix_array_and_prefixes():
    rnd = random.Random(1)
    for _ in range(1500):
        text = [rnd.randint(1, rnd.randint(1, 4)) for _ in range(rnd.randint(0, 40))]
        values = np.array(text, dtype=np.uint8)
        order = sorted(range(len(text)), key=lambda i: text[i:])
        assert suffix_array(values, 5).tolist() == suffix_array(values, 600).tolist() == order
        assert [text[i:i + 6] for i in suffix_array(values, 5, 6)] == [text[i:i + 6] for i in order]
        if text:
            shared = common_prefixes(values, np.array(order), 9)
            for a, b in zip(order[:-1], order[1:], strict=True):
                same = next((k for k in range(9) if text[a + k:a + k + 1] != text[b + k:b + k + 1]
                             or b + k >= len(text) or a + k >= len(text)), 9)
                assert shared[b] == same


def test_components(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(500, 560)]
    edges = spark.createDataFrame([*path, *star, (3, 3), (900, 901), (901, 900)], "a long, b long").repartition(7)
    found = {r.node: r.component for r in components(edges, "a", "b").collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(500, 560)]} | {900: 900, 901: 900}


def test_edit_distance():
    rnd = random.Random(2)
    for _ in range(3000):
        a = [rnd.randint(0, 3) for _ in range(rnd.randint(0, 12))]
        b = [x for x in a if rnd.random() > 0.2] + [9] * rnd.randint(0, 2)
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        most = rnd.randint(0, 12)
        assert near_duplicates.edit_distance(np.array(a, np.uint64), np.array(b, np.uint64), most) == min(row[-1], most + 1)


def test_near_copies_are_grouped_and_others_left(spark):
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(6))
    base = [[word() for _ in range(150)] for _ in range(12)]
    rows, family = [], []
    for number, words in enumerate(base):
        for copy in range(5):
            edited = list(words)
            for at in rnd.sample(range(150), copy):
                edited[at] = word()
            rows.append(" ".join(edited))
            family.append(number)
    passage = " ".join(base[0][:60])
    rows += [passage + " " + " ".join(word() for _ in range(120)) for _ in range(20)] + [None, "", "one", "one"]
    family += [*range(100, 120), 200, 200, 201, 201]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r.group for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: family.index(f) for i, f in enumerate(family)}


def test_texts_at_the_wanted_similarity_meet():
    rnd = np.random.default_rng(7)
    met = []
    for _ in range(300):
        words = rnd.integers(0, 1 << 32, 300).astype(np.uint64)
        edited = words.copy()
        edited[rnd.choice(300, 60, replace=False)] = rnd.integers(0, 1 << 32, 60)
        assert near_duplicates.similar(words, edited)
        met.append((near_duplicates.sketches(words) == near_duplicates.sketches(edited)).any())
    assert np.mean(met) > 0.95


def test_vector_links_equal_brute_force(spark):
    rnd = np.random.default_rng(4)
    centres = rnd.normal(size=(40, 16))
    rows = [list(map(float, centres[i % 40] + rnd.normal(size=16) * (0.02 if i % 3 else 0.4))) for i in range(400)]
    rows += [rows[0]] * 5 + [[2 * x for x in rows[1]], [0.0] * 16, None, [float("nan")] * 16, [None] * 16, [], [1e200] * 16]
    data = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(data).collect()}
    units = {i: np.array(r) / np.max(np.abs(r)) for i, r in enumerate(rows)
             if r and None not in r and np.isfinite(r).all() and any(r)}
    ids = np.array(list(units))
    matrix = np.stack([u / np.linalg.norm(u) for u in units.values()])
    near = matrix @ matrix.T >= 0.9
    low = ids.copy()
    for _ in range(len(ids)):
        low = np.array([low[row].min() for row in near])
    expected = {i: (0, i) for i in range(len(rows))}
    expected |= {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(axis=1), low, strict=True)}
    assert found == expected


def test_vectors_that_share_an_id_or_have_none_keep_their_own_links(spark):
    rows = [(None, [1.0, 0.0]), (None, [0.0, 1.0]), (5, [1.0, 0.01]), (5, [-1.0, 0.0]), (7, [1.0, 0.02]), (8, [0.0, -1.0])]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(map(tuple, vectors.near_duplicate_vectors(data).collect()), key=str)
    assert found == sorted([(None, 2, None), (None, 0, None), (5, 2, None), (5, 0, 5), (7, 2, None), (8, 0, 8)], key=str)


def test_near_copies_without_a_key_are_grouped(spark):
    rnd = random.Random(8)
    words = [["".join(rnd.choice("abcdefgh") for _ in range(6)) for _ in range(120)] for _ in range(3)]
    texts = [" ".join(w) for w in words] + [" ".join(["changed", *words[0][1:]]), " ".join(["changed", *words[1][1:]])]
    docs = spark.createDataFrame(list(zip([None, None, None, None, 4], texts, strict=True)), "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id is None for r in found)) == [False] + [True] * 4
    assert sorted(sum(r.group == x.group for x in found) for r in found) == [1, 2, 2, 2, 2]
