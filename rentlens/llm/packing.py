"""Token sequences of fixed length with little padding: best-fit decreasing.

Each task tokenizes its own documents and packs them, so nothing is shuffled.
Documents longer than a window are first cut into full windows; what is left of
every document is placed, longest first, into the open window with the least
room that still takes it. A segment tree over the remaining room finds it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentlens.llm.tables import id_and_text, public_id, read_table

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
END_OF_TEXT = "<|endoftext|>"
#: How this vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = 1 << 30


@lru_cache(maxsize=1)
def byte_bpe(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level BPE whose ranks ``ranks_file`` lists; the end-of-text mark follows the last rank."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=1)
def _slower(ranks_file: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.splitext(ranks_file)[0] + ".json")


def token_ids(ranks_file: str, text: str) -> list[int]:
    """The ids of ``text``.

    The fast encoder gives up on very long white space; the same vocabulary as a
    ``.json`` file beside ``ranks_file`` serves then.
    """
    try:
        return byte_bpe(ranks_file).encode(text, allowed_special="all")
    except ValueError:
        return _slower(ranks_file).encode(text, add_special_tokens=False).ids


class OpenWindows:
    """Windows that still have room, by how much they have."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.least = [NONE] * (2 * self.leaves)  # of each subtree: the smallest room that some window has
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]

    def _set(self, room: int, value: int) -> None:
        i = self.leaves + room
        self.least[i] = value
        while i > 1:
            i //= 2
            self.least[i] = min(self.least[2 * i], self.least[2 * i + 1])

    def add(self, window: int, room: int) -> None:
        if room:
            self.by_room[room].append(window)
            if len(self.by_room[room]) == 1:
                self._set(room, room)

    def take(self, need: int) -> tuple[int, int] | None:
        """The window with the least room of at least ``need``, and that room."""
        i = self.leaves + need
        room = self.least[i]
        while room == NONE and i > 1:
            if i % 2 == 0:
                room = self.least[i + 1]
            i //= 2
        if room == NONE:
            return None
        window = self.by_room[room].pop()
        if not self.by_room[room]:
            self._set(room, NONE)
        return window, room


def best_fit(lengths: list[int], size: int) -> tuple[list[int], list[int], int]:
    """Window and offset of each piece, and the number of windows."""
    open_windows, windows, offsets, count = OpenWindows(size), [0] * len(lengths), [0] * len(lengths), 0
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        window, room = open_windows.take(lengths[piece]) or (count, size)
        count = max(count, window + 1)
        windows[piece], offsets[piece] = window, size - room
        open_windows.add(window, room - lengths[piece])
    return windows, offsets, count


def _packer(ranks_file: str, size: int, pool_tokens: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        full, rest, waiting = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal next_id, full, rest, waiting
            windows, offsets, count = best_fit([len(p[2]) for p in rest], size)
            rows = [(*p, next_id + i, 0) for i, p in enumerate(full)]
            rows += [(*p, next_id + len(full) + w, o) for p, w, o in zip(rest, windows, offsets, strict=True)]
            next_id += len(full) + count
            full, rest, waiting = [], [], 0
            doc, start, ids, tokens, sequence, offset = zip(*rows, strict=True)
            columns = [doc, start, [len(x) for x in ids], [x.tobytes() for x in ids], tokens, sequence, offset]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [f.split()[0] for f in SCHEMA.split(", ")])

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.array([*token_ids(ranks_file, text.as_py()), 0], "<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    (full if len(piece) == size else rest).append((doc, start, piece, len(ids)))
                waiting += len(ids)
                if waiting >= pool_tokens:
                    yield packed()
        if waiting:
            yield packed()

    return pack


def pack_sequences(docs: DataFrame, ranks_file: str, size: int = 1024, pool_tokens: int = 1 << 22, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``size`` tokens.

    ``start`` and ``length`` place the piece in its document's tokens (a 0 after
    the last one included), ``sequence_id`` and ``offset`` in its sequence;
    ``ids`` holds the tokens as little-endian 32-bit numbers. A null or empty
    text is the closing 0 alone. A task packs about ``pool_tokens`` tokens at a
    time, which bounds its memory. Repeated rows are packed as often as given.
    """
    return id_and_text(docs, id_column, text_column).mapInArrow(_packer(ranks_file, size, pool_tokens), SCHEMA).withColumn("doc_id", public_id())


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of the corpus lies in sequences of 1,024, with a checksum for each piece."""
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_sequences(read_table(spark, tables_dir, "documents"), ranks_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
