"""Apply a tokenizer to each distinct part of many texts once, and put the results together with numpy.

A text is cut in front of white space, and a part is looked up by the hash of its bytes. What a
worker has learnt about parts is kept in flat arrays for its later batches and tasks, and
found through two direct-mapped tables. A part that lost its place in both is learnt again.
The bytes found are compared with the text, so parts that share a hash don't share values.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tabscore.llm.words import AS_IS, PIECE, hash_spans, mix, text_buffer

U64 = np.uint64
REMEMBERED = 800_000
REMEMBERED_BYTES = 1 << 26
ROWS = 1000
SLOT_BITS = 21
_MAYBE_BLANK = np.zeros(256, dtype=bool)
_MAYBE_BLANK[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
_BEFORE_BLANK = np.zeros(256, dtype=bool)
_BEFORE_BLANK[[0xC2, 0x80, 0x81, 0x9A]] = True


class PartEncoder:
    """Encodes texts with ``encode``, which maps parts to all their values in order and a count for each.

    ``blanks`` lists the bytes in front of which texts are cut, unless white space stands
    before them. ``head`` is put before each text.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], blanks: bytes, head: str = "") -> None:
        self.encode = encode
        self.blank = np.zeros(256, dtype=bool)
        self.blank[list(blanks)] = True
        self.head = head
        self._forget()

    def _forget(self) -> None:
        self.names = np.zeros(1, dtype=U64)
        self.place = np.zeros(1, dtype=np.int64)
        self.count = np.zeros(1, dtype=np.int64)
        self.values = np.zeros(0, dtype=np.int32)
        self.spelled = np.zeros(0, dtype=np.uint8)
        self.spelled_at = np.zeros(1, dtype=np.int64)
        self.size = np.zeros(1, dtype=np.int64)
        self.tables = np.zeros((2, 1 << SLOT_BITS), dtype=np.int32)

    @staticmethod
    def _slots(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (names >> U64(64 - SLOT_BITS)).astype(np.int64), (names & U64((1 << SLOT_BITS) - 1)).astype(np.int64)

    def _parts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every part; a part ends where the next one begins."""
        lo, end, size = int(offsets[0]), int(offsets[-1]), PIECE
        starts, hashes = [], []
        while lo < end:
            hi = min(lo + size, end)
            piece = data[lo:hi]
            cut = self.blank[piece]
            if hi - lo > 1:
                before = piece[:-1]
                inside = self.blank[before]
                wide = np.flatnonzero(_MAYBE_BLANK[before[1:]] & _BEFORE_BLANK[before[:-1]]) + 1
                inside[wide] = True
                cut[1:] &= ~inside
            cut[0] = True
            a, b = np.searchsorted(offsets, [lo, hi])
            rows = offsets[a:b] - lo
            cut[rows] = True
            at = np.flatnonzero(cut)
            if hi < end and hi != offsets[min(b, len(offsets) - 1)]:
                if len(at) == 1:
                    size *= 2
                    continue
                hi = lo + int(at[-1])
                at = at[:-1]
            starts.append(at + lo)
            hashes.append(hash_spans(data[lo:hi], at, np.append(at[1:], hi - lo), AS_IS))
            lo, size = hi, PIECE
        if not starts:
            return np.zeros(0, np.int64), np.zeros(0, U64)
        start, named = np.concatenate(starts), np.concatenate(hashes)
        if self.head:
            first = np.searchsorted(start, offsets[:-1][np.diff(offsets) > 0])
            named[first] = mix(named[first] + U64(1))
        return start, named

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The values of all texts in order, and the number of values of each; null texts have none."""
        done = [self._encode_rows(column.slice(low, ROWS)) for low in range(0, max(1, len(column)), ROWS)]
        return np.concatenate([d[0] for d in done]), np.concatenate([d[1] for d in done])

    def _encode_rows(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_buffer(column)
        start, named = self._parts(data, offsets)
        if not len(start):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        if len(self.names) > REMEMBERED or len(self.spelled) > REMEMBERED_BYTES:
            self._forget()
        size = np.diff(start, append=offsets[-1])
        # The size of a part that opens a text is negative: it has other values, as ``head`` is put before it.
        if self.head:
            size[np.searchsorted(start, offsets[:-1][np.diff(offsets) > 0])] *= -1
        high, low = self._slots(named)
        at = self.tables[0][high].astype(np.int64)
        rest = np.flatnonzero(self.names[at] != named)
        at[rest] = self.tables[1][low[rest]]
        rest = rest[self.names[at[rest]] != named[rest]]
        if len(rest):
            distinct, sample, which = np.unique(named[rest], return_index=True, return_inverse=True)
            high, low = self._slots(distinct)
            known = len(self.names)
            self.tables[0][high] = self.tables[1][low] = np.arange(known, known + len(distinct))
            self._learn(distinct, data, start[rest[sample]], size[rest[sample]])
            at[rest] = known + which
        while len(other := self._mistaken(at, data, start, size)):
            at[other] = np.arange(len(self.names), len(self.names) + len(other))
            self._learn(np.zeros(len(other), U64), data, start[other], size[other])
        count = self.count[at]
        total = np.concatenate([[0], np.cumsum(count)])
        values = self.values[np.repeat(self.place[at] - total[:-1], count) + np.arange(total[-1])]
        return values, np.diff(total[np.searchsorted(start, offsets)])

    def _mistaken(self, at: np.ndarray, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Parts of the text that were taken for others with the same hash."""
        other = np.flatnonzero(self.size[at] != size)
        if len(other):
            return other
        size, low, found = np.abs(size), 0, []
        while low < len(at):
            high = max(low + 1, int(np.searchsorted(start, start[low] + PIECE)))
            first = start[low:high]
            length = size[low:high]
            here = np.arange(first[0], first[-1] + length[-1])
            same = self.spelled[here + np.repeat(self.spelled_at[at[low:high]] - first, length)] == data[here[0]:here[-1] + 1]
            if not same.all():
                found.append(low + np.unique(np.searchsorted(first, here[~same], "right") - 1))
            low = high
        return np.concatenate(found) if found else other

    def _learn(self, names: np.ndarray, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        """Remember new parts after all others."""
        raw = data.data
        spelled = [bytes(raw[a:a + n]) for a, n in zip(start.tolist(), np.abs(size).tolist())]
        values, count = self.encode([(self.head if n < 0 else "") + part.decode("utf-8", "replace")
                                     for part, n in zip(spelled, size.tolist())])
        self.place = np.concatenate([self.place, len(self.values) + np.cumsum(count) - count])
        self.names, self.count = np.concatenate([self.names, names]), np.concatenate([self.count, count])
        self.values = np.concatenate([self.values, np.asarray(values, dtype=np.int32)])
        length = np.abs(size)
        self.spelled_at = np.concatenate([self.spelled_at, len(self.spelled) + np.cumsum(length) - length])
        self.size = np.concatenate([self.size, size])
        self.spelled = np.concatenate([self.spelled, np.frombuffer(b"".join(spelled), dtype=np.uint8)])
