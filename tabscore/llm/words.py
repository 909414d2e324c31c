"""Hash every word of an Arrow string column with numpy, without a Python loop over words.

A word's hash is a polynomial over its bytes, read off a running sum: the sum up to the
word's end minus the sum up to its start, scaled back by the start position. All arithmetic
is modulo 2**64. The text buffer is worked through in pieces of about a megabyte, cut
between words, so temporary arrays stay small however long a text is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
PIECE = 1 << 20
LONG = 500
U64 = np.uint64

LETTERS_AND_DIGITS = np.ones(256, dtype=bool)
LETTERS_AND_DIGITS[:0x30] = False
LETTERS_AND_DIGITS[0x3A:0x61] = False
LETTERS_AND_DIGITS[0x41:0x5B] = True
LETTERS_AND_DIGITS[0x7B:0x80] = False

NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False

AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[0x41:0x5B] += 0x20


class Words(NamedTuple):
    """Word hashes of all rows in order; row ``r`` owns ``hashes[first[r]:first[r + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray
    prefixes: list[np.ndarray]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> U64(30))
    h = h * U64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> U64(27))
    h = h * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, dtype=U64)
    out[0] = 1
    return np.multiply.accumulate(out)


_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if n <= PIECE + 1:
        if 0 not in _TABLES:
            _TABLES[0] = (_powers(BASE, PIECE + 1), _powers(pow(BASE, -1, 2**64), PIECE + 1))
        return _TABLES[0]
    return _powers(BASE, n), _powers(pow(BASE, -1, 2**64), n)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the byte offset of each row; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64 if wide else np.int32) if buffers[1] else np.zeros(1, np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    return data, offsets


def hash_spans(piece: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span, after mapping them through ``fold``."""
    return _span_hasher(piece, fold)(starts, ends)


def _span_hasher(piece: np.ndarray, fold: np.ndarray) -> Callable[..., np.ndarray]:
    power, inverse = _tables(len(piece) + 1)
    total = np.zeros(len(piece) + 1, dtype=U64)
    np.cumsum((fold[piece].astype(U64) + U64(1)) * power[:len(piece)], out=total[1:])
    return lambda starts, ends, salt=0: mix(
        (total[ends] - total[starts]) * inverse[starts] + (U64(salt << 32) if salt else (ends - starts).astype(U64)))


def _cut(data: np.ndarray, offsets: np.ndarray, lo: int, end: int, is_word: np.ndarray) -> int:
    """End of the piece that starts at ``lo``: a row's end or a place just after a separator."""
    hi = lo + PIECE
    if hi >= end:
        return end
    row_start = int(offsets[np.searchsorted(offsets, hi, "right") - 1])
    if row_start > lo:
        return row_start
    row_end = int(offsets[np.searchsorted(offsets, lo, "right")])
    gaps = np.flatnonzero(~is_word[data[lo:hi]])
    if len(gaps):
        return lo + int(gaps[-1]) + 1
    while hi < row_end:
        gaps = np.flatnonzero(~is_word[data[hi:hi + PIECE]])
        if len(gaps):
            return min(row_end, hi + int(gaps[0]) + 1)
        hi += PIECE
    return row_end


def hash_words(column: pa.Array, is_word: np.ndarray = LETTERS_AND_DIGITS, fold: np.ndarray = LOWER,
               prefixes: tuple[int, ...] = ()) -> Words:
    """Hash each maximal run of ``is_word`` bytes, after mapping bytes through ``fold``.

    ``prefixes`` also gives, per byte length, the hash of each word's first bytes (of the
    whole word where it is shorter). Bytes from 0x80 up count as word bytes, so letters
    outside ASCII stay whole.
    """
    data, offsets = text_buffer(column)
    lo, end = int(offsets[0]), int(offsets[-1])
    hashes, places, heads = [], [], [[] for _ in prefixes]
    while lo < end:
        hi = _cut(data, offsets, lo, end, is_word)
        piece = data[lo:hi]
        n = len(piece)
        inside = is_word[piece]
        edge = np.zeros(n + 1, dtype=bool)
        edge[0] = edge[n] = True
        a, b = np.searchsorted(offsets, [lo, hi])
        edge[offsets[a:b] - lo] = True
        before = np.empty(n, dtype=bool)
        before[0] = False
        before[1:] = inside[:-1]
        starts = np.flatnonzero(inside & (~before | edge[:n]))
        after = np.empty(n, dtype=bool)
        after[-1] = False
        after[:-1] = inside[1:]
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        if len(starts):
            hashed = _span_hasher(piece, fold)
            found = hashed(starts, ends)
            # Long words can be made to agree in a sum modulo 2**64.
            for i in np.flatnonzero(ends - starts > LONG).tolist():
                digest = hashlib.blake2b(fold[piece[starts[i]:ends[i]]].tobytes(), digest_size=8).digest()
                found[i] = int.from_bytes(digest, "little")
            hashes.append(found)
            places.append(starts + lo)
            for k, size in enumerate(prefixes):
                heads[k].append(hashed(starts, np.minimum(starts + size, ends), size))
        lo = hi
    place = np.concatenate(places) if places else np.zeros(0, np.int64)
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, U64)
    return Words(join(hashes), np.searchsorted(place, offsets), [join(h) for h in heads])


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` values from each position on; the last ``size - 1`` positions have none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, U64)
    out, covered = np.zeros(n, dtype=U64), 0
    span, power = hashes, 1
    factor = BASE
    while power <= size:
        if size & power:
            out += span[covered:covered + n] * U64(pow(BASE, covered, 2**64))
            covered += power
        if power * 2 <= size:
            span = span[:len(span) - power] + span[power:] * U64(factor)
        factor = factor * factor % 2**64
        power *= 2
    return mix(out)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of ``size`` words.

    A row with fewer words has one shingle, made of all of them; a row without words has none.
    """
    runs = run_hashes(words.hashes, size)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            out.append(run_hashes(words.hashes[a:b], int(b - a)))
        else:
            out.append(np.zeros(0, U64))
    return out
