"""Personal data in texts: written rules, and a tagger that finds other spellings.

The rules find e-mail addresses, IP addresses, payment cards and phone numbers
as they are usually written. A character-level bidirectional LSTM with CRF
transitions, trained in numpy on generated spans inside real text, adds
spellings that the rules miss, such as phone numbers without a country code.

Every kind holds a digit or an at sign, so the tagger reads windows around
those characters only. Windows overlap; where none has a span whole, wider ones
are read. Of all spans that they propose for a text, the set without overlaps
that has the highest total score stays.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.tables import id_and_text, public_id, read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, number of the kind, end

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ANCHOR = re.compile(r"[0-9@]+")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = re.findall("[0-9]+", text)
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 12 <= len(digits) <= 19 and _luhn(digits)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Around each at sign: the run before it and the domain after it, in one pass over the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", at + 1)


def by_rules(text: str) -> list[Span]:
    """Spans of each kind, leftmost first and without overlaps within a kind."""
    if not _ANCHOR.search(text):
        return []
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(m[0])]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


# The tagger. Tags: 0 outside; 1 + 2k begins kind k, 2 + 2k continues it.

TAGS = 1 + 2 * len(KINDS)
WIDTH, STRIDE, HIDDEN = 64, 32, 24
#: Half of it, by which the widest windows overlap, exceeds the longest valid e-mail address (320 characters).
WIDEST = 1024
_SYMBOLS = 99


def _codes(text: str) -> np.ndarray:
    """ASCII characters by themselves, other letters alike, the rest alike; 0 pads."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.where((points >= 32) & (points < 127), points - 31, np.where(points > 191, 96, np.where(points < 32, 97, 98))).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Both directions are computed together; index 0 reads forward, 1 backward."""

    inputs: np.ndarray  # (2, symbols, 4 hidden)
    state: np.ndarray  # (2, hidden, 4 hidden)
    out: np.ndarray  # (2, hidden, tags)
    bias: np.ndarray  # (tags)
    moves: np.ndarray  # (tags, tags), from and to

    @classmethod
    def new(cls, rng: np.random.Generator) -> Tagger:
        small = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
        inputs = small(2, _SYMBOLS, 4 * HIDDEN)
        inputs[:, :, HIDDEN : 2 * HIDDEN] += 1  # remember at first
        return cls(inputs, small(2, HIDDEN, 4 * HIDDEN), small(2, HIDDEN, TAGS), small(TAGS), small(TAGS, TAGS))

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.state, self.out, self.bias, self.moves]

    def run(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Score of each tag at each character: (windows, width, tags)."""
        both = np.stack([codes, codes[:, ::-1]])
        count, width = codes.shape
        h = np.zeros((2, count, HIDDEN), np.float32)
        c, hs = h, np.empty((2, count, width, HIDDEN), np.float32)
        for t in range(width):
            gates = h @ self.state
            gates[0] += self.inputs[0][both[0, :, t]]
            gates[1] += self.inputs[1][both[1, :, t]]
            i, f, o = np.split(_sigmoid(gates[:, :, : 3 * HIDDEN]), 3, axis=2)
            g = np.tanh(gates[:, :, 3 * HIDDEN :])
            before, c = c, f * c + i * g
            if keep is not None:
                keep.append((i, f, o, g, before, c, h))
            h = o * np.tanh(c)
            hs[:, :, t] = h
        if keep is not None:
            keep.append(hs)
        return hs[0] @ self.out[0] + hs[1][:, ::-1] @ self.out[1] + self.bias

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Of the CRF's negative log-likelihood of ``tags``."""
        kept: list = []
        scores = self.run(codes, kept)
        hs = kept.pop()
        count, width, _ = scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, width):
            ahead[:, t] = _logsum(ahead[:, t - 1, :, None] + self.moves, 1) + scores[:, t]
        for t in range(width - 2, -1, -1):
            behind[:, t] = _logsum(self.moves + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
        total = _logsum(ahead[:, -1], 1)
        error = np.exp(ahead + behind - total[:, None, None])
        error[np.arange(count)[:, None], np.arange(width), tags] -= 1
        d_moves = np.zeros_like(self.moves)
        for t in range(1, width):
            pair = ahead[:, t - 1, :, None] + self.moves + (scores[:, t] + behind[:, t])[:, None] - total[:, None, None]
            d_moves += np.exp(pair).sum(axis=0)
        np.add.at(d_moves, (tags[:, :-1], tags[:, 1:]), -1)

        errors = np.stack([error, error[:, ::-1]])
        d_out = np.einsum("dnth,dntk->dhk", hs, errors)
        d_hs = np.einsum("dntk,dhk->dnth", errors, self.out)
        d_inputs, d_state = np.zeros_like(self.inputs), np.zeros_like(self.state)
        both = np.stack([codes, codes[:, ::-1]])
        d_h, d_c = np.zeros((2, count, HIDDEN), np.float32), 0.0
        for t in range(width - 1, -1, -1):
            i, f, o, g, before, c, h = kept[t]
            d_h = d_h + d_hs[:, :, t]
            bent = np.tanh(c)
            d_c = d_c + d_h * o * (1 - bent**2)
            gates = np.concatenate([d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * bent * o * (1 - o), d_c * i * (1 - g**2)], axis=2)
            d_state += h.transpose(0, 2, 1) @ gates
            for d in (0, 1):
                np.add.at(d_inputs[d], both[d, :, t], gates[d])
            d_h, d_c = gates @ self.state.transpose(0, 2, 1), d_c * f
        return [x / count for x in (d_inputs, d_state, d_out, error.sum(axis=(0, 1)), d_moves)]

    def decode(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best tags of each window, and how much better each is than none."""
        scores = self.run(codes)
        count, width, _ = scores.shape
        best, origin = scores[:, 0], np.zeros(scores.shape, np.int64)
        for t in range(1, width):
            options = best[:, :, None] + self.moves
            origin[:, t] = options.argmax(axis=1)
            best = options.max(axis=1) + scores[:, t]
        tags = np.empty((count, width), np.int64)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(width - 1, 0, -1):
            tags[:, t - 1] = origin[np.arange(count), t, tags[:, t]]
        return tags, np.take_along_axis(scores, tags[:, :, None], 2)[:, :, 0] - scores[:, :, 0]


def _examples(rng: np.random.Generator, kind: int) -> str:
    """An invented value of a kind in one of its spellings, or a harmless number (kind -1)."""
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    name = lambda low, high: "".join(map(chr, rng.integers(97, 123, rng.integers(low, high))))
    pick = lambda *options: options[rng.integers(len(options))]
    if kind == 0:
        local = name(3, 9) + pick("", "." + name(2, 7), number(2), "." + number(2), "_" + name(2, 5))
        return local + pick("@", "@", " @ ", "(@)", " [@] ") + name(3, 9) + pick("", number(1)) + pick("", "." + name(4, 8)) + pick(".com", ".org", ".net", ".de", ".fr")
    if kind == 1:
        return pick(".", ".", " . ", "[.]").join(str(x) for x in rng.integers(0, 256, 4))
    if kind == 2:
        body = pick("4", "5", "37") + number(13)
        body = next(body + str(d) for d in range(10) if _luhn(body + str(d)))
        return pick("", " ", "-", ".", "/", "  ").join(body[k : k + 4] for k in range(0, len(body), 4))
    if kind == 3:
        area, a, b = number(3), number(3), number(4)
        return pick(f"+1 ({area}) {a}-{b}", f"({area}) {a}-{b}", f"{area}-{a}-{b}", f"{area}.{a}.{b}", f"00{number(2)} {area} {a}{b}", f"+{number(2)}/{area}/{a}{b}")
    return pick(
        number(rng.integers(1, 8)), f"{number(1)}.{number(1)}", f"{number(1)}.{number(1)}.{number(2)}", f"20{number(2)}-0{rng.integers(1, 10)}-1{number(1)}",
        f"1{number(1)}:{number(2)}", f"${number(3)}.{number(2)}", f"{number(1)},{number(3)},{number(3)}", "@" + name(3, 9), name(2, 5) + number(4) + name(1, 5) + number(3), "AKIA" + name(6, 9).upper() + number(5),
        f'{name(4, 8)}="{number(4)}{name(2, 4)}{number(5)}{name(1, 3)}{number(3)}"',
    )


def train_tagger(texts: list[str], steps: int = 160, batch: int = 64, seed: int = 3) -> Tagger:
    """A tagger trained on generated, labelled spans inside windows of ``texts``."""
    rng = np.random.default_rng(seed)
    plain = _ANCHOR.sub("", " ".join(texts)) or " "
    plain += " " * WIDTH
    tagger = Tagger.new(rng)
    first, second = ([np.zeros_like(p) for p in tagger.parameters()] for _ in range(2))
    for step in range(1, steps + 1):
        codes, tags = np.zeros((batch, WIDTH), np.int64), np.zeros((batch, WIDTH), np.int64)
        for row in range(batch):
            start = rng.integers(0, len(plain) - WIDTH + 1)
            kind = int(rng.integers(-2, len(KINDS)))
            value, at = _examples(rng, max(kind, -1)), int(rng.integers(0, WIDTH - 10))
            around = plain[start : start + WIDTH]
            text = f"{around[:at]} {value}{' ,.;)'[rng.integers(5)]} {around[at:]}"[:WIDTH]
            codes[row] = _codes(text)
            if kind >= 0:
                tags[row, at + 1 : at + 1 + len(value)] = 2 + 2 * kind
                tags[row, at + 1] = 1 + 2 * kind
        rate = 0.03 * min(1, 2 * (1 - step / (steps + 1)))
        for p, g, m, v in zip(tagger.parameters(), tagger.gradients(codes, tags), first, second, strict=True):
            g = np.clip(g, -1, 1)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return tagger


def _windows(text: str) -> list[int]:
    """Starts of the overlapping windows around every digit and at sign."""
    starts: list[int] = []
    for anchor in _ANCHOR.finditer(text):
        low = max(0, anchor.start() - STRIDE) // STRIDE * STRIDE
        low = max(low, starts[-1] + STRIDE) if starts else low
        starts += range(low, anchor.end(), STRIDE)
    return starts


def _apart(proposed: dict[Span, float]) -> list[Span]:
    """The spans without overlaps whose scores have the highest sum."""
    spans = sorted(proposed, key=lambda s: s[2])
    ends = [s[2] for s in spans]
    best: list[tuple[float, int, bool]] = [(0.0, 0, False)]  # score of the first k spans, what precedes, whether the last is in
    for k, span in enumerate(spans):
        before = bisect_right(ends, span[0], 0, k)
        score = best[before][0] + proposed[span]
        best.append((score, before, True) if score > best[k][0] else (best[k][0], k, False))
    kept, k = [], len(spans)
    while k:
        _, before, taken = best[k]
        if taken:
            kept.append(spans[k - 1])
        k = before
    return kept[::-1]


def _plausible(text: str, start: int, end: int, kind: int) -> bool:
    """Whether a proposed span is not part of a longer word and can be of its kind."""
    if text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum():
        return False
    text = text[start:end]
    if kind and any(c.isalpha() for c in text):
        return False
    digits = len(_digits(text))
    return (lambda: "@" in text and "." in text, lambda: _is_ip(text), lambda: _is_card(text), lambda: 9 <= digits <= 15)[kind]()


def _can_grow(piece: str, kind: int) -> bool:
    """Whether a span that a window cuts can be of its kind once it is whole."""
    if kind and any(c.isalpha() for c in piece):
        return False
    return kind < 2 or len(_digits(piece)) <= (19 if kind == 2 else 15)


def _propose(tagger: Tagger, texts: list[str], places: list[tuple[int, int]], width: int, proposed: list[dict[Span, float]]) -> dict[tuple[int, int], list[tuple[int, int]]]:
    """Adds the whole spans in windows at ``places`` to ``proposed``; returns the cut ones by text and kind."""
    cut: dict[tuple[int, int], list[tuple[int, int]]] = {}
    most = 512 * WIDTH // width
    for low in range(0, len(places), most):
        part = places[low : low + most]
        codes = np.zeros((len(part), width), np.int64)
        for row, (n, start) in enumerate(part):
            own = _codes(texts[n][start : start + width])
            codes[row, : len(own)] = own
        tags, gains = tagger.decode(codes)
        for (n, start), own, gain in zip(part, tags, gains, strict=True):
            if not own.any():
                continue
            size, t = min(width, len(texts[n]) - start), 0
            while t < size:
                end = t + 1
                if own[t]:
                    kind = int(own[t] - 1) // 2
                    while end < size and own[end] == 2 + 2 * kind:
                        end += 1
                    if (t == 0 and start > 0) or (end == width and start + end < len(texts[n])):
                        if _can_grow(texts[n][start + t : start + end], kind):
                            cut.setdefault((n, kind), []).append((start + t, start + end))
                    elif _plausible(texts[n], start + t, start + end, kind):
                        span = (start + t, kind, start + end)
                        proposed[n][span] = max(proposed[n].get(span, 0), float(gain[t:end].sum()))
                t = end
    return cut


def by_tagger(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger finds in each text."""
    proposed: list[dict[Span, float]] = [{} for _ in texts]
    places, width = [(n, start) for n, text in enumerate(texts) for start in _windows(text)], WIDTH
    while places and width <= WIDEST:
        cut = _propose(tagger, texts, places, width, proposed)
        wider: set[tuple[int, int]] = set()
        for (n, kind), pieces in cut.items():
            whole = sorted(s for s in proposed[n] if s[1] == kind)
            starts, reach = [s[0] for s in whole], [0, *accumulate((s[2] for s in whole), max)]
            for a, b in pieces:
                if reach[bisect_right(starts, a)] < b:  # no other window has it whole
                    wider.update((n, start) for start in range(max(0, a // width - 1) * width, b, width))
        places, width = sorted(wider), 2 * width
    return [_apart(p) if p else [] for p in proposed]


def find_personal_data(docs: DataFrame, tagger: Tagger, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (``start``, ``kind``, ``end``, ``by_rule``) of every row.

    Positions count characters; ``end`` is exclusive. All spans of the rules
    stay; those of the tagger are added where they touch none of them. A null
    or empty text has no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = "array<struct<start: long, kind: string, end: long, by_rule: boolean>>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans: list[list[tuple]] = []
            texts, rows = [], []
            for row, value in enumerate(batch["text"]):
                text = value.as_py()
                spans.append([(*s, True) for s in by_rules(text)])
                if _ANCHOR.search(text):
                    texts.append(text)
                    rows.append(row)
            for row, found in zip(rows, by_tagger(shared.value, texts), strict=True):
                ruled = spans[row]
                starts, reach = [s[0] for s in ruled], [0, *accumulate((s[2] for s in ruled), max)]
                spans[row] = sorted(ruled + [(*s, False) for s in found if reach[bisect_left(starts, s[2])] <= s[0]])
            out = [[{"start": a, "kind": KINDS[k], "end": b, "by_rule": r} for a, k, b, r in own] for own in spans]
            fields = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("by_rule", pa.bool_())])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, pa.list_(fields))], ["doc_id", "spans"])

    return id_and_text(docs, id_column, text_column).mapInArrow(find, f"doc_id long, spans {kind}").withColumn("doc_id", public_id())


def document_personal_data(spark: SparkSession, tables_dir: str, sample: int = 200) -> DataFrame:
    """Personal data of every document: counts and checksum of the rules' spans, and all spans.

    The tagger learns how text looks around its generated values from the
    first ``sample`` documents.
    """
    docs = read_table(spark, tables_dir, "documents")
    texts = [row.text for row in docs.select("text").dropna().limit(sample).collect()]
    found = find_personal_data(docs, train_tagger(texts))
    ruled = F.filter("spans", lambda s: s["by_rule"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter(ruled, lambda s: s["kind"] == kind))
    counts = [of_kind(kind).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(ruled), 256).alias("base_sha256"), listed("spans").alias("spans"))
