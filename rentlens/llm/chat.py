"""Chat transcripts in one tagged text format, with the spans to train on.

A turn reads ``<|im_start|>role``, a line feed, its text, ``<|im_end|>``, a
line feed. Marks inside texts are escaped: every ``<``, backslashes, ``|`` gets
one backslash more, which can be taken away again without loss.

The bytes of a batch are laid out in one step: segment lengths give cumulative
offsets, and numpy scatters headers and contents into one Arrow buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.tables import NO_ID, public_id, slices, utf8

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
_TURN = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*?)" + re.escape(CLOSE) + "\n", re.DOTALL)
SPANS = "array<struct<start: int, end: int>>"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(roles: pa.Array) -> pa.Array:
    """Roles also end at the line feed, so theirs are written as an escape."""
    roles = pc.replace_substring(pc.replace_substring(roles, "%", "%25"), "\n", "%0A")
    return pc.replace_substring(roles, "|", "%7C")


def unescape_role(role: str) -> str:
    return role.replace("%7C", "|").replace("%0A", "\n").replace("%25", "%")


def _scatter(out: np.ndarray, to: np.ndarray, source: np.ndarray, offsets: np.ndarray) -> None:
    """Copies the values between ``offsets`` in ``source`` to the places ``to`` in ``out``."""
    sizes = np.diff(offsets)
    out[np.repeat(to - offsets[:-1], sizes) + np.arange(offsets[0], offsets[-1])] = source[offsets[0] : offsets[-1]]


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one buffer; offsets of the turns, start and end of their texts."""
    (role_bytes, role_at), (text_bytes, text_at) = utf8(roles), utf8(texts)
    fixed = [np.frombuffer(x.encode(), np.uint8) for x in (OPEN, "\n", CLOSE + "\n")]
    count = len(roles)
    lengths = np.empty((count, 5), np.int64)
    lengths[:, [0, 2, 4]] = [len(x) for x in fixed]
    lengths[:, 1], lengths[:, 3] = np.diff(role_at), np.diff(text_at)
    ends = np.cumsum(lengths).reshape(count, 5)
    starts = ends - lengths
    buffer = pa.allocate_buffer(int(ends[-1, -1]))
    out = np.frombuffer(buffer, np.uint8)
    for segment, value in zip((0, 2, 4), fixed, strict=True):
        out[starts[:, segment, None] + np.arange(len(value))] = value
    _scatter(out, starts[:, 1], role_bytes, role_at)
    _scatter(out, starts[:, 3], text_bytes, text_at)
    return buffer, np.append(starts[:, 0], ends[-1, -1]), starts[:, 3], ends[:, 3]


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    piece = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids, roles, texts = batch["conv_id"].to_numpy(zero_copy_only=False), _escape_role(batch["role"]), escape(batch["text"])
        trained = pc.equal(batch["role"], TRAINED_ROLE).to_numpy(zero_copy_only=False)
        for low, high in slices(utf8(texts)[1]):
            own = ids[low:high]
            buffer, turns, text_start, text_end = assemble(roles[low:high], texts[low:high])
            first = np.flatnonzero(np.diff(own, prepend=own[0] - 1))
            bounds = np.append(first, high - low)
            learn = np.flatnonzero(trained[low:high])
            base = turns[first][np.searchsorted(first, learn, "right") - 1]
            spans = pa.StructArray.from_arrays([pa.array(x[learn] - base, pa.int32()) for x in (text_start, text_end)], ["start", "end"])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(own[first]), pa.array(piece + np.arange(len(first))), pa.array(np.diff(bounds), pa.int64()),
                    pa.StringArray.from_buffers(len(first), pa.py_buffer(turns[bounds].astype(np.int32)), buffer),
                    pa.ListArray.from_arrays(np.searchsorted(learn, bounds).astype(np.int32), spans),
                ],
                ["conv_id", "piece", "n_turns", "formatted", "loss_spans"],
            )
            piece += len(first)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation as text in pieces of whole turns, in the order of ``piece``.

    Turns are ordered by ``turn`` (missing ones first), then role and text;
    repeated rows stay. A null role or text is empty; rows without a
    conversation id form one conversation. ``loss_spans`` are the byte ranges of
    ``formatted`` that hold assistant texts. Most conversations are one piece;
    one that is larger than a task should hold spreads over several.
    """
    turns = conversations.select(
        F.coalesce(conversations["conv_id"].cast("long"), F.lit(NO_ID)).alias("conv_id"),
        conversations["turn"].alias("turn"),
        *(F.coalesce(conversations[x], F.lit("")).alias(x) for x in ("role", "text")),
    )
    ordered = turns.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_format, f"conv_id long, piece long, n_turns long, formatted string, loss_spans {SPANS}")


class _Digest:
    """What was read back of one conversation so far."""

    def __init__(self, conversation: int):
        self.conversation, self.turns, self.chars, self.loss_chars = conversation, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, spans: list[dict]) -> None:
        self.chars += len(formatted)
        for role, text in _TURN.findall(formatted):
            self.turns += 1
            self.all.update(f"{unescape_role(role)}\n{unescape(text)}\n".encode())
        data = formatted.encode()
        for span in spans:
            text = unescape(data[span["start"] : span["end"]].decode())
            self.loss_chars += len(text)
            self.loss.update(text.encode())

    def row(self) -> tuple:
        return self.conversation, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    open_one: _Digest | None = None
    for batch in batches:
        done = []
        for conversation, formatted, spans in zip(batch["conv_id"].to_pylist(), batch["formatted"], batch["loss_spans"], strict=True):
            if open_one is None or open_one.conversation != conversation:
                if open_one:
                    done.append(open_one.row())
                open_one = _Digest(conversation)
            open_one.add(formatted.as_py(), spans.as_py())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names)
    if open_one:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in open_one.row()], names)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and checksums of every conversation, read back from its formatted text.

    ``turns_sha256`` covers role and text of each turn, ``loss_sha256`` the
    unescaped texts under the loss spans. The pieces of a conversation stream
    through one task, one at a time, because a checksum has an order.
    """
    pieces = format_conversations(conversations).repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    digests = pieces.mapInArrow(_read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return digests.withColumn("conv_id", public_id("conv_id"))
