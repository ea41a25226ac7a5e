"""Lines that several documents repeat, found with two Bloom filters.

One pass over the texts notes each line's hash in a first filter, and in a
second one if the first knew it already. Only lines that the second filter
knows can be repeats; they alone are shuffled, compared exactly by a 128-bit
fingerprint, and kept in the document with the smallest id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlens.llm.tables import id_and_text, public_id, read_table, stored

BLANKS = b" \t\n\x0b\x0c\r"
#: Bytes of a filter that travel together when the tasks' filters are merged.
SEGMENT = 1 << 16


def _keys(text: str, least: int) -> list[bytes]:
    """Fingerprint of each line, or nothing for one that is too short to count."""
    keys = []
    for line in text.encode().split(b"\n"):
        key = line.strip(BLANKS)
        long_enough = len(key) >= 4 * least or (len(key) >= least and len(key.decode()) >= least)
        keys.append(xxhash.xxh3_128_digest(key.lower()) if long_enough else b"")
    return keys


class Seen:
    """Bloom filters of what was seen once and of what was seen again."""

    def __init__(self, bits: int, once: np.ndarray | None = None, again: np.ndarray | None = None):
        self.mask = np.uint64(bits - 1)
        self.once = np.zeros(bits // 8, np.uint8) if once is None else once
        self.again = np.zeros(bits // 8, np.uint8) if again is None else again

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte and bit of both hash functions: each half of a fingerprint is one."""
        places = keys.reshape(-1, 2) & self.mask
        return (places >> np.uint64(3)).astype(np.int64), np.left_shift(1, places & np.uint64(7)).astype(np.uint8)

    @staticmethod
    def _known(bits: np.ndarray, at: np.ndarray, bit: np.ndarray) -> np.ndarray:
        return ((bits[at] & bit) != 0).all(axis=1)

    def add(self, keys: np.ndarray) -> None:
        """``keys``: 128 bits each, as two numbers; each document gives a key once."""
        keys, counts = np.unique(keys.view("V16").reshape(-1), return_counts=True)
        at, bit = self._places(keys.view(np.uint64))
        twice = (counts > 1) | self._known(self.once, at, bit)
        np.bitwise_or.at(self.again, at[twice], bit[twice])
        np.bitwise_or.at(self.once, at, bit)

    def repeated(self, keys: np.ndarray) -> np.ndarray:
        return self._known(self.again, *self._places(keys))


def _fill(bits: int, least: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Seen(bits)
        for batch in batches:
            keys = b"".join(key for text in batch["text"] for key in {*_keys(text.as_py(), least)})
            if keys:
                seen.add(np.frombuffer(keys, np.uint64))
        for k in range(0, bits // 8, SEGMENT):
            once, again = seen.once[k : k + SEGMENT], seen.again[k : k + SEGMENT]
            if once.any():
                yield pa.RecordBatch.from_pylist([{"segment": k, "once": zlib.compress(once, 1), "again": zlib.compress(again, 1)}])

    return fill


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges each segment's filters, which arrive one after the other.

    What two tasks saw once each was seen again: all its bits are set in both.
    """
    segment, once, again = None, None, None
    packed = lambda: pa.RecordBatch.from_pylist([{"segment": segment, "once": b"", "again": zlib.compress(again, 1)}], schema=pa.schema({"segment": pa.int64(), "once": pa.binary(), "again": pa.binary()}))
    for batch in batches:
        for row in batch.to_pylist():
            new_once, new_again = (np.frombuffer(zlib.decompress(row[x]), np.uint8) for x in ("once", "again"))
            if row["segment"] != segment:
                if segment is not None:
                    yield packed()
                segment, once, again = row["segment"], new_once, new_again
            else:
                again = again | new_again | (once & new_once)
                once = once | new_once
    if segment is not None:
        yield packed()


def _suspects(seen, least: int):
    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom = seen.value
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                own = sorted({*_keys(text.as_py(), least)} - {b""})
                ids += [doc] * len(own)
                keys += own
            if keys:
                found = np.flatnonzero(bloom.repeated(np.frombuffer(b"".join(keys), np.uint64)))
                yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in found], pa.int64()), pa.array([keys[i] for i in found], pa.binary())], ["doc_id", "key"])

    return suspects


def _rewrite(least: int):
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for value, drop in zip(batch["text"], batch["drop"], strict=True):
                text, drop = value.as_py(), set(drop.as_py() or ())
                kept = own = text.split("\n")
                if drop:
                    kept = [line for line, key in zip(own, _keys(text, least), strict=True) if key not in drop]
                texts.append("\n".join(kept))
                lines.append(len(own))
                dropped.append(len(own) - len(kept))
            rest = batch.drop_columns(["text", "drop"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())], [*rest.schema.names, "text", "n_lines", "n_dropped"])

    return rewrite


def drop_repeated_lines(docs: DataFrame, least_chars: int = 10, filter_bits: int = 1 << 26, id_column: str = "doc_id", text_column: str = "text", carry: bool = False) -> DataFrame:
    """``doc_id``, ``text`` without the lines that an earlier document holds, ``n_lines`` and ``n_dropped``.

    Lines are equal if they are so without blanks at the ends and with A-Z in
    lower case; those of fewer than ``least_chars`` characters always stay. A
    line found in two documents or more stays in the one with the smallest id,
    as often as it is there. A null or empty text is one empty line. Rows
    without an id count as one document, after all others; so do rows that
    repeat an id.

    The filters take ``filter_bits`` bits each, whatever the input: with far
    more distinct lines than that, more lines are shuffled, and the result is
    the same. With ``carry``, ``doc`` holds the other columns of ``docs``.
    """
    rows = id_and_text(docs, id_column, text_column)
    spark = docs.sparkSession
    kind = "segment long, once binary, again binary"
    merged = rows.select("text").mapInArrow(_fill(filter_bits, least_chars), kind).repartition("segment").sortWithinPartitions("segment").mapInArrow(_merge, kind)
    bloom = Seen(filter_bits)
    bloom.once = bloom.once[:0]
    for row in merged.select("segment", "again").collect():  # filter_bits at most
        bloom.again[row["segment"] : row["segment"] + SEGMENT] = np.frombuffer(zlib.decompress(row["again"]), np.uint8)
    seen = spark.sparkContext.broadcast(bloom)

    suspects = stored(rows.mapInArrow(_suspects(seen, least_chars), "doc_id long, key binary"), "suspected-lines")
    first = suspects.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first <> last")
    drop = suspects.join(first, "key").filter("doc_id <> first").groupBy("doc_id").agg(F.collect_set("key").alias("drop"))
    whole = id_and_text(docs, id_column, text_column, carry)
    kind = StructType([f for f in whole.schema if f.name != "text"]).add("text", "string").add("n_lines", "long").add("n_dropped", "long")
    kept = whole.join(drop, "doc_id", "left").mapInArrow(_rewrite(least_chars), kind)
    return kept.withColumn("doc_id", public_id())


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of every document and a checksum of what is left of it."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
