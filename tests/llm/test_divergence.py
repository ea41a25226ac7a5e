"""Divergence of sources against a plain computation over all terms, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rentlens.llm import divergence


def ranked(rows, least_docs, top):
    """The same rows from dictionaries of all counts."""
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    groups = set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang, source))
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang,].update(terms)
    result = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        shares = {}
        for group in [(lang,), *(g for g in groups if g[0] == lang)]:
            total = sum(counts[group][t] for t in kept)
            shares[group] = {t: 1 + 1_000_000_000 * (counts[group][t] + 2) // (total + 2 * len(kept)) for t in kept}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for group in [g for g in shares if len(g) == 2]:
            p = shares[group]
            pairs = [(-sum(f(p[t], q[t]) for t in kept), other[1].encode()) for other, q in shares.items() if len(other) == 2 and other != group]
            terms = [(-f(p[t], shares[lang,][t]), t.encode()) for t in kept if counts[group][t] and p[t] > shares[lang,][t]]
            result |= {(*group, "pair", item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(pairs), 1)}
            result |= {(*group, "term", item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(terms)[:top], 1)}
    return result


@pytest.mark.parametrize("block", [128, 2])
def test_all_ranks(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK", block)
    rng = random.Random(12)
    words = ["".join(rng.choices("abCdéß語", k=rng.randint(1, 4))) for _ in range(150)]
    rows = []
    for i in range(400):
        lang, source = rng.choice(["aa", "bb", None]), rng.choice(["one", "two", "three", "é", None])
        own = words[len(f"{lang}{source}") * 7 % 50 :] if i % 3 else words
        rows.append((" ".join(rng.choice(own) + rng.choice(["", "1", "-x"]) for _ in range(rng.randint(0, 40))), lang, source))
    rows += [(None, "aa", "silent"), ("", "bb", "silent"), ("rare words", "cc", "one"), ("others", "cc", "two"), ("alone", "dd", "one")]
    docs = spark.createDataFrame([(*row, 0, "x") for row in rows], "text string, lang string, source string, total int, term string")
    found = divergence.source_divergence(docs, least_docs=5, top=7).collect()
    want = ranked(rows, 5, 7)
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_terms_that_few_others_beat():
    rng = np.random.default_rng(3)
    for size, highest in ((1, 3), (40, 3), (700, 12), (3000, 500)):
        count, common = rng.integers(1, highest, size), rng.integers(1, highest, size)
        terms = [f"{x:06d}" for x in rng.permutation(size)]
        name = np.array([int(t) for t in terms])
        beats = (count[:, None] >= count) & (common[:, None] <= common) & (name[:, None] < name)
        assert sorted(divergence.skyband(count, common, terms, 10)) == np.flatnonzero(beats.sum(axis=0) < 10).tolist()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(docs).collect() == []
