"""Repetitive passages against a search that tries every period, on made-up words."""

import random

import numpy as np

from rentlens.llm import periodic_runs


def every_run(words):
    """Start, length and smallest period of every run, found by trying all periods."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            stretch = words[start : i + period]
            if len(stretch) >= max(6, 4 * period) and not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                found.append((start, len(stretch), period))
            i += i == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(rng):
    words = []
    for _ in range(rng.randint(1, 6)):
        phrase = [rng.choice("abcdefghi"[: rng.choice([1, 2, 3, 9])]) for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 20]))]
        words += (phrase * rng.randint(1, 9))[: rng.randint(1, 150)]
        if rng.random() < 0.3:
            words += words[-rng.randint(1, 40) :] * rng.randint(1, 5)
    return words[:400]


def test_every_run_is_found(spark):
    rng = random.Random(13)
    texts = {i: repetitive(rng) for i in range(600)}
    blanks = [" ", "\n", " \t", "\x0b\r"]
    rows = [(i, "".join(w + rng.choice(blanks) for w in words), i) for i, words in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")  # a column named like one of the result
    for row in periodic_runs.periodic_runs(docs).collect():
        words = texts[row.doc_id]
        runs = every_run(words)
        assert [tuple(run) for run in row.runs] == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (None, "A a " * 5), (4, "no no no no no"), (5, "x " * 6), (5, "x " * 6), (6, "é\u00a0é " * 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = periodic_runs.run_digests(docs)
    got = sorted((tuple(r)[:6] for r in found.collect()), key=repr)
    none = (0, None, None, None, None)
    assert got == sorted([(1, *none), (2, *none), (3, *none), (None, 1, 0, 10, 2, 5000), (4, *none), (5, 1, 0, 6, 1, 6000), (5, 1, 0, 6, 1, 6000), (6, 1, 0, 7, 1, 7000)], key=repr)
    assert periodic_runs.run_digests(docs.limit(0)).collect() == []


def test_long_texts():
    """A long period, whose word numbers take several digits, and a text of one word."""
    phrase = np.random.default_rng(0).integers(0, 60_000, 50_000)
    words = np.r_[np.arange(60_000, 60_100), np.tile(phrase, 5), 60_100]
    assert periodic_runs.find_runs(words, len(words) - 1) == [(100, 250_100, 50_000)]
    assert periodic_runs.find_runs(np.r_[np.zeros(300_000, int), 1], 300_000) == [(0, 300_000, 1)]
