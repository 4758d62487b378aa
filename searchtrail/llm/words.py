"""Words and shingles of many texts at once, as hashes in numpy arrays.

Texts stay UTF-8 bytes. A word is a run of bytes of a given class with A-Z
lower-cased, and its hash is a polynomial over the bytes, taken from running sums
so that no text is walked in Python. Texts are handled in slices of a few million
bytes, which bounds the memory of a task by its longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that is true inside the given inclusive byte ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Digits, letters and everything beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Everything but ASCII white space.
NON_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


_VALUES = _byte_values()
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) <= n:
        size = max(n, 2 * len(_powers[0])) + 1
        for i, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


@dataclass
class Words:
    """Words of consecutive texts: ``first[i]:first[i + 1]`` are those of text i.

    ``start`` and ``end`` are byte positions in ``data``, and text i takes up the
    bytes ``bytes_at[i]:bytes_at[i + 1]``.
    """

    data: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    bytes_at: np.ndarray


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Iterator[Words]:
    """Words of every text, in order, a slice of texts at a time. Null has no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        to = min(to, len(texts))
        yield _words(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], word_bytes)
        at = to


def _words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    n = len(data)
    inside = np.zeros(n + 1, dtype=bool)
    inside[:n] = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[offsets < n]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    stops = ~inside
    stops[offsets] = True
    ends = np.flatnonzero(stops)
    end = ends[np.searchsorted(ends, start, side="right")] if len(start) else start
    up, down = _power_tables(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    return Words(data, hashes, start, end, np.searchsorted(start, offsets), offsets)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive words; empty if there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _BASE
        out += hashes[k:k + n]
    return mix(out)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its shingles of ``size`` words.

    A text with fewer words has its whole sequence as one shingle, one without
    words an empty set.
    """
    runs = window_hashes(words.hashes, size)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        elif b > a:
            yield window_hashes(words.hashes[a:b], int(b - a)) + np.uint64(b - a)
        else:
            yield np.zeros(0, dtype=np.uint64)
