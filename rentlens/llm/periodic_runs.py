"""Passages that repeat themselves at once, such as a phrase said over and over.

A run is a stretch of consecutive words in which words ``period`` apart are
the same, with at least four periods and six words, as long as it can be.

Runs are searched at one scale after the other: at scale B, those with a period
from B up to 2B. Such a run holds at least two neighbouring blocks of B words
that occur again one period later, so

1. every block is slid over the words behind it, and the squared differences of
   word numbers are summed for every distance by a number-theoretic transform,
   that is in exact integers. A sum of zero is an occurrence. Word numbers too
   large for exact sums are compared digit by digit;
2. neighbouring blocks that occur again at the same distance are one seed, which
   is extended word by word, by less than a block on either side.

Blocks with a word that does not come again within 2B words can't repeat and are
left out before. Texts are searched together, with a word of its own after each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.tables import id_and_text, public_id, slices, utf8
from rentlens.llm.words import NOT_BLANK, find_words, hash_words

LEAST_WORDS = 6
LEAST_PERIODS = 4
#: A prime of the form k * 2^27 + 1 and a generator of its residues.
PRIME, GENERATOR = 15 * (1 << 27) + 1, 31
RUNS = "array<struct<start: long, length: long, period: long>>"
_P = np.uint64(PRIME)


def _rest(x: np.ndarray) -> np.ndarray:
    """``x`` modulo ``PRIME``; numpy divides by a constant faster than it takes the remainder."""
    return x - x // _P * _P


def _once(x: np.ndarray) -> np.ndarray:
    """``x`` modulo ``PRIME`` if it is under twice that; smaller ones wrap around and stay."""
    return np.minimum(x, x - _P)


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half) * (-1 if inverse else 1), PRIME)
    powers = np.ones(half, np.uint64)
    done = 1
    while done < half:
        powers[done : 2 * done] = powers[:done] * np.uint64(pow(root, done, PRIME)) % _P
        done *= 2
    return powers


def _transform(x: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, its values in bit-reversed order."""
    half = x.shape[1] // 2
    while half:
        pairs = x.reshape(len(x), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        x = np.empty_like(pairs)
        x[:, :, 0], x[:, :, 1] = _once(a + b), _rest((a + _P - b) * _roots(half, False))
        x = x.reshape(len(x), -1)
        half //= 2
    return x


def _restore(x: np.ndarray) -> np.ndarray:
    """Undoes ``_transform``."""
    half, size = 1, x.shape[1]
    while half < size:
        pairs = x.reshape(len(x), -1, 2, half)
        a, b = pairs[:, :, 0], _rest(pairs[:, :, 1] * _roots(half, True))
        x = np.empty_like(pairs)
        x[:, :, 0], x[:, :, 1] = _once(a + b), _once(a + _P - b)
        x = x.reshape(len(x), -1)
        half *= 2
    return _rest(x * np.uint64(pow(size, -1, PRIME)))


def _squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each row: the summed squared differences of a block of B values and each of the B stretches of its window.

    Exact as long as no sum reaches ``PRIME``.
    """
    rows, size = blocks.shape
    padded = np.zeros((2, rows, 2 * size), np.uint64)
    padded[0, :, :size] = blocks[:, ::-1]
    padded[1, :, : 2 * size - 1] = windows
    both = _transform(padded.reshape(2 * rows, -1)).reshape(2, rows, -1)
    products = _restore(_rest(both[0] * both[1]))[:, size - 1 : 2 * size - 1]
    sums = np.zeros((rows, 2 * size), np.uint64)
    np.cumsum(windows * windows, axis=1, out=sums[:, 1:])
    squares = sums[:, size:] - sums[:, :size] + (blocks * blocks).sum(axis=1, dtype=np.uint64)[:, None]
    return _rest(_rest(squares) + 2 * (_P - products))


def _recurrences(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of a block (by its place in ``starts``) and a distance from ``size`` up to twice that at which it occurs again."""
    base = isqrt((PRIME - 1) // size) + 1
    last = len(words) - 1
    found = []
    step = max(1, (1 << 13) // size)  # few enough to stay in a core's cache
    for i in range(0, len(starts), step):
        at = starts[i : i + step, None]
        blocks = words[at + np.arange(size)]
        windows = words[np.minimum(at + size + np.arange(2 * size - 1), last)]
        rows, alike, scale = np.arange(len(at)), np.ones((len(at), size), bool), 1
        while len(rows) and scale <= last:
            digit = lambda x: (x[rows] // scale % base).astype(np.uint64)
            alike[rows] &= _squared_differences(digit(blocks), digit(windows)) == 0
            rows, scale = rows[alike[rows].any(axis=1)], scale * base
        row, distance = np.nonzero(alike)
        found.append((row + i, distance + size))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _within(runs: list[tuple[int, int, int]], low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether a run holds the whole stretch from ``low`` to ``high``."""
    if not runs:
        return np.zeros(len(low), bool)
    start, end, _ = np.array(sorted(runs)).T
    at = np.searchsorted(start, low, "right") - 1
    return (at >= 0) & (np.maximum.accumulate(end)[at] >= high)


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """Start, end and smallest period of every run.

    ``words`` are numbers below ``len(words)``, equal for equal words; the last
    one occurs once. ``longest`` is the length of the longest text in there.
    """
    order = np.argsort(words, kind="stable")
    again = np.full(len(words), len(words), np.int64)
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]

    runs: list[tuple[int, int, int]] = []
    size = 1
    while LEAST_PERIODS * size <= longest:
        repeats = again < 2 * size
        repeats[1:-1] &= repeats[:-2] | repeats[2:]
        blocks = np.flatnonzero(repeats)
        # a stretch within a run of a shorter period has that period itself
        blocks = blocks[~_within(runs, blocks * size, blocks * size + 3 * size)]
        if len(blocks):
            place, distance = _recurrences(words, blocks * size, size)
            order = np.lexsort((place, distance))
            block, distance = blocks[place[order]], distance[order]
            opens = np.flatnonzero(np.r_[True, (np.diff(block) != 1) | (np.diff(distance) != 0)][: len(block)])
            closes = np.r_[opens[1:], len(block)][: len(opens)] - 1
            low, high, period = block[opens] * size, (block[closes] + 1) * size, distance[opens]
            seeds = (closes > opens) & ~_within(runs, low, high + period)
            for a, b, p in zip(low[seeds].tolist(), high[seeds].tolist(), period[seeds].tolist(), strict=True):
                first = max(0, a - size)
                before = words[first:a] != words[first + p : a + p]
                behind = words[b + p : b + p + size]
                after = words[b : b + len(behind)] != behind
                start = first + int(np.flatnonzero(before)[-1]) + 1 if before.any() else first
                end = b + p + (int(after.argmax()) if after.any() else len(after))
                if end - start >= max(LEAST_WORDS, LEAST_PERIODS * p):
                    runs.append((start, end, p))
        size *= 2
        if len(again) % 2:
            again = np.append(again, len(words))
        again = again.reshape(-1, 2).max(axis=1)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapsed(text: bytes, runs: list[dict]) -> bytes:
    words = text.split()
    if runs:
        kept = np.ones(len(words), bool)
        for run in runs:
            kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    for batch in batches:
        data, offsets = utf8(batch["text"])
        for low, high in slices(offsets):
            starts, ends = find_words(data, offsets[low : high + 1], NOT_BLANK)
            cuts = np.searchsorted(starts, offsets[low : high + 1])
            texts = high - low
            # words by number, and after each text one more that occurs nowhere else
            _, numbers = np.unique(hash_words(data, starts, ends, exact_case=True), return_inverse=True)
            words = np.empty(len(numbers) + texts, np.int64)
            words[np.arange(len(numbers)) + np.repeat(np.arange(texts), np.diff(cuts))] = numbers
            first = cuts[:-1] + np.arange(texts)
            words[first + np.diff(cuts)] = len(numbers) + np.arange(texts)
            runs: list[list[dict]] = [[] for _ in range(texts)]
            for start, end, period in find_runs(words, int(np.diff(cuts).max())):
                row = int(np.searchsorted(first, start, "right")) - 1
                runs[row].append({"start": start - int(first[row]), "length": end - start, "period": period})
            collapsed = [_collapsed(data[offsets[low + row] : offsets[low + row + 1]].tobytes(), runs[row]) for row in range(texts)]
            columns = [batch["doc_id"].slice(low, texts), pa.array(runs, kind), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` (first word, length and period of each, by place) and ``collapsed`` for each row of ``docs``.

    ``collapsed`` is the text without the words that a run holds after its first
    period, the others joined by one blank. Words are parted by ASCII white
    space and compared as written. A null or empty text has no runs and an
    empty ``collapsed``. Rows are judged one by one, so that repeated rows and
    ids, missing ids included, come back as often as given.
    """
    rows = id_and_text(docs, id_column, text_column)
    return rows.mapInArrow(_search, f"doc_id long, runs {RUNS}, collapsed string").withColumn("doc_id", public_id())


def run_digests(docs: DataFrame) -> DataFrame:
    """How many runs each document has, its most repetitive one, and checksums of all runs and of the collapsed text.

    The most repetitive run has the most periods, compared exactly; of several,
    it is the first, then the one with the shortest period. Without runs its
    columns are null.
    """
    found = periodic_runs(docs)
    most = F.expr(
        "array_sort(runs, (x, y) -> case when x.length * y.period <> y.length * x.period then if(x.length * y.period > y.length * x.period, -1, 1)"
        " when x.start <> y.start then if(x.start < y.start, -1, 1) else cast(x.period - y.period as int) end)"
    )
    listed = F.expr("concat_ws('', transform(runs, x -> concat(x.start, ',', x.length, ',', x.period, '\\n')))")
    found = found.withColumn("most", F.get(most, F.lit(0)))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
