"""Number arrays as compressed byte or bit planes.

A plane holds the same byte (or bit) of every number.  High planes of small or
sorted numbers are nearly constant, so each compresses far better than the
interleaved bytes would."""

from __future__ import annotations

import numpy as np
import zstandard

LEVEL = 1


def to_planes(values: np.ndarray, bits: bool = False) -> list[bytes]:
    """Compressed planes of an unsigned little-endian array, lowest first."""
    rows = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize)
    if bits:
        rows = np.unpackbits(rows, axis=1, bitorder="little")
    squeeze = zstandard.ZstdCompressor(level=LEVEL).compress
    return [squeeze((np.packbits(plane) if bits else plane).tobytes()) for plane in np.ascontiguousarray(rows.T)]


def from_planes(planes: list[bytes], n: int, dtype, bits: bool = False) -> np.ndarray:
    """The array of ``n`` numbers that ``to_planes`` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    rows = [np.frombuffer(expand(p), np.uint8) for p in planes]
    if bits:
        rows = [np.unpackbits(r, count=n) for r in rows]
        return np.packbits(np.stack(rows, 1), axis=1, bitorder="little").reshape(-1).view(dtype)
    return np.ascontiguousarray(np.stack(rows, 1)).reshape(-1).view(dtype)


def squeeze(values: np.ndarray) -> bytes:
    """One compressed string of all byte planes."""
    rows = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize)
    return zstandard.ZstdCompressor(level=LEVEL).compress(np.ascontiguousarray(rows.T).tobytes())


def expand(blob: bytes, dtype) -> np.ndarray:
    """The array that ``squeeze`` was given."""
    size = np.dtype(dtype).itemsize
    rows = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(rows.T).reshape(-1).view(dtype)
