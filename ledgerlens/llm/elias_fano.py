"""Elias-Fano coding of non-decreasing integers.

n values below u take about n * (2 + log2(u / n)) bits: the low bits of each are
stored as they are, and the high parts as a bit row in which the i-th one stands
at position high(i) + i.  ``select`` finds single values through a small directory
of how many ones stand before each chunk of that row.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = "<qqB"  # count, first value, low bits
_CHUNK = 64  # bytes of the bit row for each entry of the directory


def encode(values: np.ndarray) -> bytes:
    """The bytes of a non-decreasing array of int64, which may be empty."""
    n = len(values)
    first = int(values[0]) if n else 0
    rest = (values.astype(np.int64) - first).view(np.uint64)
    width = max(0, (int(rest[-1]) // n).bit_length() - 1) if n else 0
    low = (rest[:, None] >> np.arange(width, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
    places = (rest >> np.uint64(width)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
    high[places] = 1
    return struct.pack(_HEAD, n, first, width) + np.packbits(low.ravel()).tobytes() + np.packbits(high).tobytes()


class EliasFano:
    """Reads what :func:`encode` has written."""

    def __init__(self, data: bytes):
        self.n, self.first, self.width = struct.unpack_from(_HEAD, data)
        head = struct.calcsize(_HEAD)
        split = head + (self.n * self.width + 7) // 8
        self.low = np.frombuffer(data[head:split], np.uint8)
        self.high = np.frombuffer(data[split:], np.uint8)
        ones = np.bitwise_count(self.high).astype(np.int64)
        self.directory = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), _CHUNK)))]) \
            if len(ones) else np.zeros(1, np.int64)

    def __len__(self) -> int:
        return self.n

    def select(self, i: int) -> int:
        """The i-th value, from 0."""
        chunk = int(np.searchsorted(self.directory, i, "right")) - 1
        bits = np.unpackbits(self.high[chunk * _CHUNK:(chunk + 1) * _CHUNK])
        place = chunk * _CHUNK * 8 + int(np.flatnonzero(bits)[i - self.directory[chunk]])
        start = i * self.width
        own = np.unpackbits(self.low[start // 8:(start + self.width + 7) // 8])[start % 8:start % 8 + self.width]
        low = sum(int(bit) << k for k, bit in enumerate(own))
        return self.first + ((place - i) << self.width) + low

    def values(self) -> np.ndarray:
        """All values."""
        high = np.flatnonzero(np.unpackbits(self.high)) - np.arange(self.n)
        bits = np.unpackbits(self.low, count=self.n * self.width).reshape(self.n, self.width).astype(np.int64)
        return self.first + (high << self.width) + (bits << np.arange(self.width)).sum(axis=1, dtype=np.int64)
