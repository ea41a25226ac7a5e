"""Benchmark passages inside documents: Wu-Manber search over words.

Texts and benchmark items are sequences of words. The strings searched for are
all windows of 13 consecutive words of an item (a shorter item is one window).
A shift table, indexed by the last two words under the cursor, says how far no
occurrence can end, so most words are never looked at. Where it says zero, the
windows with that ending are taken from their bucket and compared in full.
Numpy moves many cursors at a time over a batch of documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlens.llm.tables import id_and_text, public_id, read_table, slices, stored, utf8
from rentlens.llm.words import ALPHANUMERIC, find_words, hash_words, mix

WINDOW = 13
#: Word positions that one cursor covers.
STRETCH = 512
SHIFT_BITS = 18


class Windows:
    """Windows of one length, with their shift table and suffix buckets.

    A window is the place in ``text``, the words of all items one after another,
    where it first occurs; the items that hold window w are
    ``items[cuts[w] : cuts[w + 1]]``.
    """

    def __init__(self, text: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int):
        self.text, self.length, self.block = text, length, min(2, length)
        key = np.zeros(len(starts), np.uint64)
        for k in range(length):
            key = mix(key * np.uint64(3) + text[starts + k])
        order = np.argsort(key, kind="stable")
        starts, self.items = starts[order], items[order]
        same = np.ones(len(starts) - 1, bool)
        for k in range(length):
            same &= text[starts[1:] + k] == text[starts[:-1] + k]
        first = np.flatnonzero(np.append(True, ~same))
        self.cuts, starts = np.append(first, len(starts)), starts[first]
        last = self.blocks(text, starts + length - 1)
        self.order = np.argsort(last, kind="stable")
        self.suffix, self.starts = last[self.order], starts[self.order]
        self.shift = np.full(1 << SHIFT_BITS, length - self.block + 1, np.int64)
        for end in range(self.block - 1, length):
            at = self.blocks(text, starts + end) >> np.uint64(64 - SHIFT_BITS)
            np.minimum.at(self.shift, at.astype(np.int64), length - 1 - end)

    def blocks(self, words: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the block of words that ends at ``end``."""
        return mix(words[end]) if self.block == 1 else mix(words[end] * np.uint64(3) + words[end - 1])

    def search(self, words: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last word of each occurrence and its window; texts lie between ``cuts``."""
        first, stop = cuts[:-1] + self.length - 1, cuts[1:]
        pieces = np.maximum(0, -(-(stop - first) // STRETCH))
        own = np.repeat(np.arange(len(first)), pieces)
        cursor = first[own] + STRETCH * (np.arange(len(own)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        stop = np.minimum(cursor + STRETCH, stop[own])
        ends, found = [], []
        while len(cursor):
            block = self.blocks(words, cursor)
            skip = self.shift[(block >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)]
            at, suffix = cursor[skip == 0], block[skip == 0]
            if len(at):
                low, high = np.searchsorted(self.suffix, suffix), np.searchsorted(self.suffix, suffix, "right")
                size = high - low
                window = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
                at = np.repeat(at, size)
                for k in range(self.length):
                    same = words[at - k] == self.text[self.starts[window] + self.length - 1 - k]
                    at, window = at[same], window[same]
                ends.append(at)
                found.append(self.order[window])
            cursor = cursor + np.maximum(skip, 1)
            cursor, stop = cursor[cursor < stop], stop[cursor < stop]
        return (np.concatenate(ends), np.concatenate(found)) if ends else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def build(items: pa.Table, size: int = WINDOW) -> list[Windows]:
    """Search tables of all windows of ``items`` (``item_id``, ``text``), one for each length."""
    items = items.combine_chunks()
    if not items.num_rows:
        return []
    data, offsets = utf8(items["text"].chunk(0))
    starts, ends = find_words(data, offsets, ALPHANUMERIC)
    text, cuts = hash_words(data, starts, ends), np.searchsorted(starts, offsets)
    del starts, ends
    ids, counts = items["item_id"].to_numpy(), np.diff(cuts)
    found = []
    for length in np.unique(np.minimum(counts, size)):
        own = np.flatnonzero(np.minimum(counts, size) == length)
        windows = counts[own] - length + 1
        if length:
            first = np.repeat(cuts[own] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
            found.append(Windows(text, first, np.repeat(ids[own], windows), int(length)))
    return found


def _search(shared, keep_text: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = shared.value
        for batch in batches:
            data, offsets = utf8(batch["text"])
            counts, spans, items = [], [], []
            earlier = zip(batch["hits"].to_pylist(), batch["items"].to_pylist(), strict=True)
            for low, high in slices(offsets):
                starts, ends = find_words(data, offsets[low : high + 1], ALPHANUMERIC)
                words, cuts = hash_words(data, starts, ends), np.searchsorted(starts, offsets[low : high + 1])
                marks, of = np.zeros(len(words) + 1, np.int64), defaultdict(set)
                for table in tables:
                    at, window = table.search(words, cuts)
                    np.add.at(marks, at - table.length + 1, 1)
                    np.add.at(marks, at + 1, -1)
                    for doc, w in {*zip(np.searchsorted(cuts, at, "right") - 1, window, strict=True)}:
                        of[doc].update(table.items[table.cuts[w] : table.cuts[w + 1]].tolist())
                hit = np.cumsum(marks[:-1]) > 0
                for doc in range(high - low):
                    own = hit[cuts[doc] : cuts[doc + 1]]
                    before, known = next(earlier)
                    if before:
                        own = own.copy()
                        for span in before:
                            own[span["first"] : span["last"] + 1] = True
                    edge = np.flatnonzero(np.diff(own, prepend=False, append=False)) if own.any() else ()
                    counts.append(len(own))
                    spans.append([{"first": a, "last": b - 1} for a, b in zip(edge[::2], edge[1::2], strict=True)])
                    items.append(sorted(of.get(doc, set()) | set(known)))
            rest = batch.drop_columns(["n_words", "hits", "items", *([] if keep_text else ["text"])])
            new = [pa.array(counts, pa.int64()), pa.array(spans, batch["hits"].type), pa.array(items, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*rest.columns, *new], [*rest.schema.names, "n_words", "hits", "items"])

    return search


def find_benchmark(docs: DataFrame, benchmark: DataFrame, most_chars: int = 20_000_000, id_column: str = "doc_id", text_column: str = "text", carry: bool = False) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``hits`` and ``items`` of every row of ``docs``.

    ``hits`` are the ranges of word positions that lie in an occurrence of a
    benchmark window, ``n_hit`` their words, ``items`` the ids of the items
    found. Words are runs of ASCII letters, digits and non-ASCII characters,
    without regard to case in A-Z. A null text has no words; benchmark rows
    without a text or an id are left out.

    The search tables go to every executor. Their size is checked: a benchmark
    of more than ``most_chars`` characters (about 120 MB of tables) is searched for
    in several passes.
    With ``carry``, ``text`` and the other columns, in ``doc``, come along.
    """
    spark = docs.sparkSession
    tests = benchmark.select(F.col("item_id").cast("long"), "text").dropna()
    passes = max(1, -(-(tests.agg(F.sum(F.length("text"))).first()[0] or 0) // most_chars))
    found = id_and_text(docs, id_column, text_column, carry).withColumns(
        {"n_words": F.lit(0).cast("long"), "hits": F.array().cast("array<struct<first: long, last: long>>"), "items": F.array().cast("array<long>")}
    )
    for k in range(passes):
        part = tests.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).toArrow()
        keep_text = carry or k < passes - 1
        kind = StructType([f for f in found.schema if keep_text or f.name != "text"])
        found = found.mapInArrow(_search(spark.sparkContext.broadcast(build(part)), keep_text), kind)
        if k < passes - 1:
            found = stored(found, "searched")
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1)
    return found.withColumn("doc_id", public_id()).withColumn("n_hit", n_hit)


def contaminated(found: DataFrame):
    """Whether a twentieth of a document's words or more are benchmark words."""
    return (found["n_hit"] > 0) & (found["n_hit"] * 20 >= found["n_words"])


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every document of the corpus."""
    found = find_benchmark(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), contaminated(found).alias("contaminated"))
