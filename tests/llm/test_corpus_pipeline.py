"""Rows that the pipeline's stages keep.

All texts here are made up for the tests.
"""

import random

import corpus_pipeline


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long").repartition(3)


def prose(rnd, words=80):
    return " ".join("".join(rnd.choice("abcdefgh") for _ in range(6)) for _ in range(words))


def test_rows_without_an_id_of_their_own_count_as_documents(spark):
    rnd = random.Random(5)
    texts = [prose(rnd) for _ in range(7)]
    ids = [None, None, 4, 4, 4, 5, 6]
    copies = [(None, texts[0]), (4, texts[2]), (9, texts[5]), (7, texts[1])]
    docs = documents(spark, [*zip(ids, texts, strict=True), *copies])
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        (i or 0, t) for i, t in zip(ids, texts, strict=True))


def test_passages_go_from_later_rows_whatever_their_ids(spark):
    rnd = random.Random(6)
    passage = prose(rnd, 20)
    heads = [prose(rnd, 10) for _ in range(6)]
    ids = [None, None, 4, 4, 4, 8]
    docs = documents(spark, [(i, f"{head}\n{passage}") for i, head in zip(ids, heads, strict=True)])
    found = corpus_pipeline.drop_repeats(spark, docs, "")
    assert found.columns == docs.columns
    rows = found.collect()
    assert sorted((r.doc_id or 0, r.text[:len(heads[0])]) for r in rows) == sorted(
        (i or 0, head) for i, head in zip(ids, heads, strict=True))
    assert [r.doc_id for r in rows if passage in r.text] == [None]
    assert all(r.n_chars == len(r.text) for r in rows)
