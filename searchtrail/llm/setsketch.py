"""SetSketch: a summary of a set from which similar sets can be found and compared.

Each of the registers keeps the least of one exponentially distributed value per
element, on an exponentially spaced and truncated scale. The larger register wins
when sets are merged. Two registers agree about as often as the sets overlap, so
groups of registers (bands) serve as keys to find similar sets.
"""

from __future__ import annotations

import numpy as np

from .words import mix

REGISTERS = 160
BANDS = 32
#: Neighbouring register values stand for values this factor apart.
SCALE = 1.02
#: Rate of the exponential distribution and the largest register value.
RATE, TOP = 20.0, 4000
_MULTIPLIERS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_CHUNK = 1024
_GRID = np.linspace(0.0, 1.0, 101)


def sketch(elements: np.ndarray) -> np.ndarray:
    """Registers of a set of 64-bit hashes; all 0 for the empty set."""
    if not len(elements):
        return np.zeros(REGISTERS, dtype="<u2")
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(elements), _CHUNK):
        values = elements[at:at + _CHUNK, None] * _MULTIPLIERS[None, :]
        np.minimum(least, values.min(axis=0), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64.000001) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SCALE)), 0, TOP).astype("<u2")


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key per band for each row of registers; equal keys mean equal bands."""
    rows = registers.reshape(len(registers), BANDS, REGISTERS // BANDS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for k in range(rows.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return keys


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity of set pairs that makes their registers likeliest.

    ``a`` and ``b`` hold a row of registers per pair. The joint likelihood counts the
    registers that are larger in one, larger in the other, or equal.
    """
    if not len(a):
        return np.zeros(0)
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (size_a / np.maximum(size_a + size_b, 1))[:, None]
    v = 1 - u
    similarity = _GRID[None, :] * np.minimum(u, v) / np.maximum(np.maximum(u, v), 1e-12)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (SCALE - 1) / SCALE) / np.log(SCALE)

    up, down = chance(u - v * similarity), chance(v - u * similarity)
    tiny = 1e-12
    likelihood = (more * np.log(up + tiny) + less * np.log(down + tiny)
                  + (REGISTERS - more - less) * np.log(np.maximum(1 - up - down, 0) + tiny))
    return similarity[np.arange(len(a)), likelihood.argmax(axis=1)]
