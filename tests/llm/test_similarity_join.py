"""The similarity join against a comparison of all pairs, on made-up texts."""

import random
import re
from itertools import combinations

import pytest

from rentlens.llm import similarity_join
from rentlens.llm.tables import NO_ID


def word(rng, letters="abcdefgh"):
    return "".join(rng.choices(letters, k=rng.randint(3, 6)))


def components(texts, percent=85):
    sets = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    found = {doc: doc for doc in sets}
    for a, b in combinations(sorted(sets), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0 and found[a] != found[b]:
            low, high = sorted((found[a], found[b]))
            found = {doc: low if c == high else c for doc, c in found.items()}
    return {doc: (len(sets[doc]), found[doc]) for doc in sets}


def edited_copies(rng, base, count, first):
    """Copies of ``base`` and copies of copies, some edited too far to be linked with it."""
    texts = {first: base}
    for doc in range(first + 1, first + count):
        words = list(texts[rng.randrange(first, doc)] if doc % 3 == 0 else base)
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = word(rng, "klmnop")
        texts[doc] = words[: rng.randrange(len(words) * 4 // 5, len(words) + 1)] if doc % 5 == 0 else words
    return {doc: " ".join(words) for doc, words in texts.items()}


@pytest.mark.parametrize("block", [1 << 20, 1500])
def test_components(spark, monkeypatch, block):
    """All links are found, also where families are joined in many blocks."""
    monkeypatch.setattr(similarity_join, "BLOCK", block)
    rng = random.Random(11)
    texts = {}
    for family in range(4):
        texts |= edited_copies(rng, [word(rng) for _ in range(rng.choice([6, 40, 120, 160]))], 90, family * 100)
    passage = " ".join(word(rng) for _ in range(60))
    texts |= {i: f"{passage} {' '.join(word(rng) for _ in range(rng.randint(1, 80)))}" for i in range(500, 560)}
    texts |= {600: None, 601: "", 602: " \n", 603: "one two", 604: "ONE\ttwo", 605: "é É", 606: "É é", 607: "é É", 608: "a b c d e"}
    rows = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], "doc_id long, text string, size int, runs string")
    found = similarity_join.similar_documents(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == components(texts)


def test_missing_and_repeated_ids(spark):
    rows = [(7, "the same text twice over"), (7, "the same text twice over"), (None, "the same text twice over"), (None, "another one"), (9, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((tuple(r) for r in similarity_join.similar_documents(docs).collect()), key=repr)
    assert found == sorted([(7, 2, 7), (7, 2, 7), (None, 2, 7), (None, 1, None), (9, 1, 9)], key=repr)
    assert similarity_join.similar_documents(docs.limit(0)).collect() == []


def test_only_texts_with_a_family_are_shuffled(spark):
    """Texts that can't be similar to another are left where they are read."""
    rows = spark.range(-1000, 4000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    members = spark.createDataFrame([(i, 0) for i in (-7, 0, 0, 5, 3999, NO_ID)], "doc_id long, hub long")
    rows = rows.union(spark.createDataFrame([(5, "again"), (NO_ID, "no id")], rows.schema))
    found = {tuple(r) for r in similarity_join._texts_of(rows, members).collect()}
    assert found >= {(-7, "text -7"), (0, "text 0"), (5, "text 5"), (5, "again"), (3999, "text 3999"), (NO_ID, "no id")}
    assert len(found) < 10
    assert similarity_join._texts_of(rows, members.limit(0)).collect() == []
