"""Exact de-duplication by Grace hashing: partition until a bucket fits a table, compare whole contents.

Texts count as equal when they are identical without ASCII white space. Every input
partition first collapses its own copies, so a text that a third of all rows share is
shuffled once per partition and not once per row. The remaining contents are partitioned by
their hash. A task keeps contents in an open-addressing table of bounded size and moves what
does not fit to spill files, partitioned by further bits of the hash, which it then treats
the same way. Spill files are private to a task and removed by it; a lost task starts anew.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.storage import stored
from tabscore.sources.tables import read_table

BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
TABLE_BYTES = 64 << 20
FAN_OUT = 16
ROWS = 5000


class ContentTable:
    """Open-addressing hash table with linear probing; entries are equal only if all bytes are."""

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.contents: list[bytes] = []
        self.hashes: list[int] = []
        self.size = 0

    def find(self, content: bytes, hashed: int) -> int:
        """Index of the entry with this content, or -1."""
        mask = len(self.slots) - 1
        at = hashed & mask
        while (entry := self.slots[at]) >= 0:
            if self.hashes[entry] == hashed and self.contents[entry] == content:
                return entry
            at = (at + 1) & mask
        return -1

    def add(self, content: bytes, hashed: int) -> int:
        """Add a content that is not there yet and return its index."""
        if 2 * len(self.contents) >= len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for entry, old in enumerate(self.hashes):
                self._place(entry, old)
        self.contents.append(content)
        self.hashes.append(hashed)
        self.size += len(content) + 200
        self._place(len(self.contents) - 1, hashed)
        return len(self.contents) - 1

    def _place(self, entry: int, hashed: int) -> None:
        mask = len(self.slots) - 1
        at = hashed & mask
        while self.slots[at] >= 0:
            at = (at + 1) & mask
        self.slots[at] = entry


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """For every row, which row of its group of equal texts stays.

    Returns ``<key>, keep_id, group_size, kept, text_sha256``. Of equal texts the row with
    the most code points stays, then the one with the smallest key. A null text is an empty
    one. Null keys come last in that order; of repeated rows with one key, each is kept if
    that key is. Other columns are ignored.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    rows = stored(docs.mapInArrow(
        partial(_collapse, table_bytes=table_bytes),
        f"id {kind}, text_sha256 string, part int, entry bigint, content binary, n bigint, length int"), "contents")
    groups = (rows.where("n is not null").select("part", "entry", "content", "n", "length", "id")
              .repartition(F.xxhash64("content"))
              .mapInArrow(partial(_match, table_bytes=table_bytes),
                          f"part int, entry bigint, keep_id {kind}, group_size bigint"))
    return rows.where("n is null").select("id", "text_sha256", "part", "entry").join(groups, ["part", "entry"]).select(
        F.col("id").alias(key), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _rank(length: int, key: object) -> tuple:
    """Sorts the row that stays first."""
    return (-length, key is None, 0 if key is None else key)


def _collapse(batches: Iterable[pa.RecordBatch], table_bytes: int) -> Iterator[pa.RecordBatch]:
    """A row for each document that names its content, then a row for each content of this partition.

    A table that is full is written out and a new one begun; equal contents of two tables
    meet in the next step like those of two partitions.
    """
    part, first, table, best = TaskContext.get().partitionId(), 0, ContentTable(), []
    for batch in batches:
        kind = batch.column("id").type
        texts = batch.column("text").fill_null("")
        entries, hashes = [], []
        for key, length, raw in zip(batch.column("id").to_pylist(), pc.utf8_length(texts).to_pylist(),
                                    texts.cast(pa.binary()).to_pylist()):
            content = raw.translate(None, BLANKS)
            digest = hashlib.sha256(content)
            hashed = int.from_bytes(digest.digest()[:8])
            at = table.find(content, hashed)
            if at < 0:
                at = table.add(content, hashed)
                best.append([0, _rank(length, key), length, key])
            group = best[at]
            group[0] += 1
            if (rank := _rank(length, key)) < group[1]:
                group[1:] = [rank, length, key]
            entries.append(first + at)
            hashes.append(digest.hexdigest())
        yield _content_rows(batch.column("id"), hashes, part, entries, None, None, None)
        if table.size > table_bytes:
            yield from _contents(table, best, part, first, kind)
            first, table, best = first + len(best), ContentTable(), []
    if best:
        yield from _contents(table, best, part, first, kind)


def _contents(table: ContentTable, best: list[list], part: int, first: int, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    a = 0
    while a < len(best):
        b, size = a, 0
        while b < len(best) and b - a < ROWS and size < 8 << 20:
            size += len(table.contents[b])
            b += 1
        yield _content_rows(pa.array([x[3] for x in best[a:b]], kind), [None] * (b - a), part,
                            list(range(first + a, first + b)), table.contents[a:b], [x[0] for x in best[a:b]],
                            [x[2] for x in best[a:b]])
        a = b


def _content_rows(ids: pa.Array, hashes: list, part: int, entries: list, contents: list | None, n: list | None,
                  lengths: list | None) -> pa.RecordBatch:
    rows = len(entries)
    nothing = [None] * rows
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(hashes, pa.string()), pa.array([part] * rows, pa.int32()), pa.array(entries, pa.int64()),
         pa.array(contents or nothing, pa.binary()), pa.array(n or nothing, pa.int64()),
         pa.array(lengths or nothing, pa.int32())],
        names=["id", "text_sha256", "part", "entry", "content", "n", "length"])


def _match(batches: Iterable[pa.RecordBatch], table_bytes: int) -> Iterator[pa.RecordBatch]:
    """The row that stays and the group's size, for each content of each input partition."""
    kind = None

    def rows() -> Iterator[tuple]:
        nonlocal kind
        for batch in batches:
            kind = batch.column("id").type
            yield from zip(*(batch.column(c).to_pylist() for c in ("content", "part", "entry", "n", "length", "id")))

    out: list[tuple] = []

    def packed() -> pa.RecordBatch:
        part, entry, keep, size = zip(*out)
        out.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int64()), pa.array(keep, kind), pa.array(size, pa.int64())],
            names=["part", "entry", "keep_id", "group_size"])

    for members in group_equal(rows(), table_bytes):
        keep = min(members, key=lambda m: _rank(m[3], m[4]))[4]
        total = sum(m[2] for m in members)
        for m in members:
            out.append((m[0], m[1], keep, total))
            if len(out) >= ROWS:
                yield packed()
    if out:
        yield packed()


def group_equal(rows: Iterable[tuple], table_bytes: int, level: int = 0) -> Iterator[list[tuple]]:
    """Group tuples by their first item, a content, and yield each group without it.

    Contents beyond ``table_bytes`` go to spill files by the next digit of their hash, and
    each file is grouped in turn. Copies of a content in the table never spill, so a file
    always holds fewer different contents than its source.
    """
    table, groups, files = ContentTable(), [], []
    with ExitStack() as stack:
        for content, *rest in rows:
            digest = hashlib.blake2b(content, digest_size=8, salt=level.to_bytes(8)).digest()
            hashed = int.from_bytes(digest)
            at = table.find(content, hashed)
            if at >= 0:
                groups[at].append(tuple(rest))
            elif not groups or table.size + len(content) <= table_bytes:
                table.add(content, hashed)
                groups.append([tuple(rest)])
            else:
                if not files:
                    files = [stack.enter_context(tempfile.TemporaryFile()) for _ in range(FAN_OUT)]
                pickle.dump((content, *rest), files[hashed >> 60], pickle.HIGHEST_PROTOCOL)
        yield from groups
        del table, groups
        for file in files:
            file.seek(0)
            yield from group_equal(_unpickled(file), table_bytes, level + 1)


def _unpickled(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for every document, among those with equal text."""
    return mark_copies(read_table(spark, folder, "documents"))
