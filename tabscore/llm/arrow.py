"""Small helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def binary_rows(matrix: np.ndarray) -> pa.Array:
    """A binary column with the bytes of each row of a 2-D array."""
    n, width = len(matrix), matrix.shape[1] * matrix.itemsize
    return binary_slices(matrix, np.arange(n + 1, dtype=np.int64) * width)


def binary_slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column that cuts the bytes of ``data`` at ``offsets``."""
    data = np.ascontiguousarray(data)
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def numbers(column: pa.Array) -> np.ndarray:
    """A numeric column as a numpy array."""
    return column.to_numpy(zero_copy_only=False)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup batches sorted by integer ``keys`` so that no group is cut between two of them.

    Yields each batch with the offsets of its groups.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch.num_rows - 1
        if held and _same(held[0], 0, batch, last, keys):
            held.append(batch)
            continue
        cuts = _cuts(batch, keys)
        # Only groups that lie in several batches are copied. The last one is, too, so as not to keep its whole batch.
        begun = int(cuts[1]) if held and _same(held[0], 0, batch, 0, keys) else 0
        yield from _joined([*held, batch.slice(0, begun)], keys)
        yield from _joined([batch.slice(begun, int(cuts[-1]) - begun)], keys)
        held = [batch.take(pa.array(np.arange(cuts[-1], batch.num_rows)))]
    yield from _joined(held, keys)


def _same(a: pa.RecordBatch, i: int, b: pa.RecordBatch, j: int, keys: list[str]) -> bool:
    return all(a.column(k)[i].as_py() == b.column(k)[j].as_py() for k in keys)


def _cuts(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Start of each group."""
    change = np.zeros(batch.num_rows, dtype=bool)
    change[0] = True
    for k in keys:
        values = numbers(batch.column(k))
        change[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(change)


def _joined(parts: list[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    parts = [p for p in parts if p.num_rows]
    if parts:
        whole = parts[0] if len(parts) == 1 else pa.concat_batches(parts)
        yield whole, np.append(_cuts(whole, keys), whole.num_rows)


def text_slices(column: pa.Array, rows: int = 1000, size: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Cut a string column into row ranges of at most ``rows`` rows and ``size`` bytes, or one row."""
    stops = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    low = 0
    while low < len(column):
        before = int(stops[low - 1]) if low else 0
        high = min(low + rows, max(low + 1, int(np.searchsorted(stops, before + size, "right"))))
        yield low, high
        low = high


def small_batches(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold a few megabytes of a text column, or one row."""
    for batch in batches:
        for low, high in text_slices(batch.column(text)):
            yield batch.slice(low, high - low)
