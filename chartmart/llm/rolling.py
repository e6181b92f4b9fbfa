"""Rolling hashes over the bytes and words of a text, computed with numpy.

A run of values v[s], v[s+1], ... hashes to the sum of v[s+i] * BASE**i modulo
2**64, finally mixed.  Prefix sums give the hash of any run in constant time, so
every window of a text costs a few array operations.  Two different runs share a
hash with a chance of about one in 2**60."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C1B
_INVERSE = pow(BASE, -1, 2**64)
_tables = {BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    table = _tables[base]
    if len(table) < n:
        steps = np.full(max(n, 2 * len(table), 4096), base, np.uint64)
        steps[0] = 1
        table = _tables[base] = np.multiply.accumulate(steps)
    return table[:n]


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums that ``run_hashes`` takes differences of; one longer than ``values``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(BASE, len(values)), out=sums[1:])
    return sums


def byte_sums(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Prefix sums of a text's bytes; ``fold_case`` reads A-Z as a-z."""
    return prefix_sums((_FOLDED if fold_case else _BYTES)[data])


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run [start, end)."""
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(sums))[starts])


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` values, in order of its start."""
    n = max(0, len(sums) - width)
    return mix((sums[width:] - sums[:n]) * _powers(_INVERSE, n))


def word_spans(data: np.ndarray, gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of bytes that ``gap`` doesn't mark."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(gap[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_windows(text: bytes, width: int, fold_case: bool = False) -> tuple[int, np.ndarray]:
    """Number of words, and the hash of every window of ``width`` words."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(data)
    if len(starts) < width:
        return len(starts), np.zeros(0, np.uint64)
    words = run_hashes(byte_sums(data, fold_case), starts, ends)
    return len(starts), window_hashes(prefix_sums(words), width)
