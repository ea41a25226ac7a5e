"""Words of UTF-8 texts as 64-bit hashes, found and hashed in numpy.

A-Z and a-z hash alike, unless asked not to. A word is a run of bytes of a given class; since each
byte of a non-ASCII character is 0x80 or above, classes that treat those bytes
alike cut texts exactly where a pattern over characters would.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: All but blank, tab, line feed, vertical tab, form feed and carriage return.
NOT_BLANK = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
#: ASCII letters and digits, and every non-ASCII character.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_EXACT = np.random.default_rng(20).integers(1, 1 << 64, 256, dtype=np.uint64)
_VALUES = _EXACT.copy()
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 bits of the result; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.ones(size, np.uint64)
    up[1:] = _BASE
    down = np.ones(size, np.uint64)
    down[1:] = _INVERSE
    return np.cumprod(up), np.cumprod(down)


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions in ``data`` of every word of the texts between ``offsets``."""
    low, high = int(offsets[0]), int(offsets[-1])
    inside = np.zeros(high - low + 2, bool)
    inside[1:-1] = word_bytes[data[low:high]]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > low) & (offsets < high)] - low  # texts touch; a word ends with its text
    opens[cuts] = inside[cuts + 1]
    closes[cuts - 1] = inside[cuts]
    return np.flatnonzero(opens) + low, np.flatnonzero(closes) + low + 1


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int = 1 << 20, exact_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, from prefix sums over about ``step`` bytes at a time."""
    out = np.empty(len(starts), np.uint64)
    values = _EXACT if exact_case else _VALUES
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, low + step, "right")))
        size = int(ends[j - 1]) - low
        up, down = _powers(1 << max(20, size.bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[low : low + size]] * up[:size], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return mix(out)


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words; the run's length is part of it."""
    count = max(0, len(words) - size + 1)
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = out * _BASE + words[k : k + count]
    return mix(out)
