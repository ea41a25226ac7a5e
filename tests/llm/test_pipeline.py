"""Stages of the corpus pipeline on made-up documents with missing and repeated ids."""

import random

import corpus_pipeline


def _text(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


def test_one_of_each(spark):
    same, other = _text(1), _text(2)
    edited = same.replace(same.split()[40], "edited")
    rows = [(1, same), (2, edited), (None, same), (None, other), (None, other), (None, _text(3)), (5, _text(4)), (5, _text(5)), (7, None), (None, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "x", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    left = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert left.columns == docs.columns
    want = [(1, same), (None, other), (None, _text(3)), (5, _text(4)), (5, _text(5)), (7, None), (None, None), (None, "")]
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=repr) == sorted(want, key=repr)


def test_stages_on_no_documents(spark, sf0001):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0
