"""Words of Arrow text columns as NumPy arrays.

A word is a run of bytes other than space and the controls 0x09-0x0D.  The
functions here work on a column of texts at once, without a Python object per
text or word: word limits, 64-bit word hashes, hashes of word windows.
Texts are handled in slices of about ``SLICE_BYTES``, so that memory stays
bounded however many rows an Arrow batch has; a longer text is a slice alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_MIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of the batch with about ``SLICE_BYTES`` of text each; no empty part."""
    limits = text_buffer(batch.column(column))[1]
    row = 0
    while row < batch.num_rows:
        to = int(np.searchsorted(limits, limits[row] + SLICE_BYTES, "right")) - 1
        to = min(max(to, row + 1), batch.num_rows)
        yield batch.slice(row, to - row)
        row = to


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins and ends; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    limits = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[limits[0]:limits[-1]], limits - limits[0]


def per_text(flags: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many positions of each text are flagged."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[limits[1:]] - total[limits[:-1]]


class Words:
    """Word limits of a column of texts; ``outside`` tells for each byte value whether it separates words.

    ``start`` and ``end``: byte positions in ``data``; ``first[i]`` to
    ``first[i + 1]``: the words of text i.
    """

    def __init__(self, texts: pa.Array, outside: np.ndarray = SPACE):
        self.data, self.limits = text_buffer(texts)
        self.inside = ~outside[self.data]
        begins = np.zeros(len(self.data) + 1, bool)
        begins[self.limits] = True
        start = self.inside.copy()
        start[1:] &= ~self.inside[:-1] | begins[1:-1]
        end = self.inside.copy()
        end[:-1] &= ~self.inside[1:] | begins[1:-1]
        self.start, self.end = np.flatnonzero(start), np.flatnonzero(end) + 1
        self.first = np.searchsorted(self.start, self.limits)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower``: A-Z count as a-z."""
        return hash_runs(LOWER[self.data] if lower else self.data, self.start, self.end)


def hash_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hashes, modulo 2**64 and then mixed, of disjoint byte runs in rising order."""
    if not len(start):
        return np.zeros(0, np.uint64)
    length = end - start
    powers = np.cumprod(np.full(int(length.max()), _BASE))
    into = np.cumsum(length) - length
    at = np.arange(int(length.sum())) - np.repeat(into, length)
    values = (data[np.repeat(start, length) + at] + np.uint64(1)) * powers[at]
    return mix(np.add.reduceat(values, into) + length.astype(np.uint64))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; run i begins at word i, also across texts."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, np.uint64(size))
    for k in range(size):
        out = mix(out * _BASE + hashes[k:k + n])
    return out


def inner_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Which of the ``windows`` lie inside one text."""
    words = int(first[-1])
    n = max(0, words - size + 1)
    text_end = np.repeat(first[1:], np.diff(first))
    return np.arange(n) + size <= text_end[:n]


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """The distinct ``size``-word shingles of each text, as rising hashes.

    A text with fewer words has its whole word sequence as its one shingle;
    a text without words has none.
    """
    hashes = words.hashes(lower=True)
    runs, out = windows(hashes, size), []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        else:
            out.append(windows(hashes[a:b], int(b - a)) if b > a else runs[:0])
    return out
