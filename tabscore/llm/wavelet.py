"""Wavelet matrix: a compressed token sequence that answers access, count and position queries.

Bit plane ``b`` holds one bit of every token; each plane orders the tokens by the bit before
it, zeros first. Ranks are looked up in running totals kept every 64 bytes.
"""

from __future__ import annotations

import struct

import numpy as np
import zstandard

MAGIC = b"WVM1"
BLOCK = 64


class WaveletMatrix:
    """Token ids as bit planes, most significant first."""

    def __init__(self, size: int, planes: list[np.ndarray]) -> None:
        self.size = size
        self.planes = planes
        self.ranks: list[np.ndarray | None] = [None] * len(planes)
        self.zeros = [size - int(np.bitwise_count(p).sum()) for p in planes]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """Planes of unsigned integers, as many as the largest one has bits."""
        size, planes = len(ids), []
        for bit in range(int(ids.max()).bit_length() - 1 if len(ids) else -1, -1, -1):
            ones = (ids >> bit & 1).astype(bool)
            planes.append(np.packbits(ones))
            ids = np.concatenate([ids[np.flatnonzero(~ones)], ids[np.flatnonzero(ones)]])
        return cls(size, planes)

    def to_bytes(self) -> bytes:
        """File format: magic, length and plane count, then each plane's compressed size and bytes."""
        pack = zstandard.ZstdCompressor(level=1).compress
        parts = [MAGIC, struct.pack("<QI", self.size, len(self.planes))]
        for plane in self.planes:
            data = pack(plane.tobytes())
            parts += [struct.pack("<Q", len(data)), data]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        """Read what ``to_bytes`` wrote."""
        if data[:4] != MAGIC:
            raise ValueError("not a wavelet matrix")
        size, count = struct.unpack_from("<QI", data, 4)
        unpack, at, planes = zstandard.ZstdDecompressor().decompress, 16, []
        for _ in range(count):
            length, = struct.unpack_from("<Q", data, at)
            planes.append(np.frombuffer(unpack(data[at + 8:at + 8 + length]), dtype=np.uint8))
            at += 8 + length
        return cls(size, planes)

    def _ones_before(self, level: int, at: int) -> int:
        """Set bits of a plane before a position."""
        plane = self.planes[level]
        if self.ranks[level] is None:
            padded = np.zeros(-(-len(plane) // BLOCK) * BLOCK, dtype=np.uint8)
            padded[:len(plane)] = np.bitwise_count(plane)
            self.ranks[level] = np.append(0, np.cumsum(padded.reshape(-1, BLOCK).sum(axis=1, dtype=np.int64)))
        byte, bit = divmod(at, 8)
        block = byte // BLOCK
        total = int(self.ranks[level][block]) + int(np.bitwise_count(plane[block * BLOCK:byte]).sum())
        return total + ((int(plane[byte]) >> (8 - bit)).bit_count() if bit else 0)

    def access(self, at: int) -> int:
        """The token at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at // 8]) >> (7 - at % 8) & 1
            ones = self._ones_before(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, stop: int) -> tuple[int, int]:
        """Where the token's occurrences before ``stop`` lie in the order after the last plane."""
        a, b = 0, stop
        for level in range(len(self.planes)):
            ones_a, ones_b = self._ones_before(level, a), self._ones_before(level, b)
            if token >> (len(self.planes) - 1 - level) & 1:
                a, b = self.zeros[level] + ones_a, self.zeros[level] + ones_b
            else:
                a, b = a - ones_a, b - ones_b
        return a, b

    def rank(self, token: int, stop: int | None = None) -> int:
        """How often the token occurs before ``stop``, or at all."""
        if token < 0 or token >> len(self.planes):
            return 0
        a, b = self._range(token, self.size if stop is None else stop)
        return b - a

    def select(self, token: int, nth: int) -> int:
        """Position of the ``nth`` occurrence of the token, from 0."""
        if not 0 <= nth < self.rank(token):
            raise IndexError(nth)
        at = self._range(token, 0)[0] + nth
        for level in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - level) & 1
            wanted = at - self.zeros[level] if bit else at
            low, high = 0, self.size
            while low < high:
                middle = (low + high) // 2
                ones = self._ones_before(level, middle + 1)
                if (ones if bit else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at

    def ids(self) -> np.ndarray:
        """The whole sequence, as unsigned 32-bit integers."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        values = np.zeros(self.size, dtype=kind)
        for bit, level in enumerate(range(len(self.planes) - 1, -1, -1)):
            ones = np.unpackbits(self.planes[level], count=self.size).view(bool)
            values[self.zeros[level]:] |= kind(1 << bit)
            above = np.empty_like(values)
            above[np.flatnonzero(~ones)] = values[:self.zeros[level]]
            above[np.flatnonzero(ones)] = values[self.zeros[level]:]
            values = above
        return values.astype(np.uint32)
