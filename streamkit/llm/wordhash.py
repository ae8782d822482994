"""64-bit hashes of all words of many texts at once, with numpy.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A to Z count as a to z.  A word's hash is a
polynomial over its bytes, taken as the difference of two running sums, so no
Python code runs per word.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

from streamkit.llm.common import text_buffers

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@functools.cache
def _byte_values() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    return mix(folded + np.uint64(1))


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[:1] = 1
        return np.multiply.accumulate(steps)

    return of(BASE), of(INVERSE)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the position of each text's first word (one more entry for the end)."""
    data, bounds = text_buffers(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    word = ~IS_SPACE[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    filled = np.flatnonzero(np.diff(bounds))
    begins[bounds[filled]] = word[bounds[filled]]
    ends[bounds[filled + 1] - 1] = word[bounds[filled + 1] - 1]
    first, after = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers, inverses = _powers(1 << int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[after] - sums[first]) * inverses[first]), np.searchsorted(first, bounds)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive entries of one text's word hashes; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = mix(total * np.uint64(BASE) + words[i : i + len(total)])
    return total
