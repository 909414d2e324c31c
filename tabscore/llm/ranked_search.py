"""Ranked lexical search: the best documents for each query text, by weighted term frequency.

Documents are indexed in shards with a posting list per term. A search keeps intervals of a
shard's documents in a queue, best first. Range-maximum tables over the posting lists give
each term's highest impact within an interval, and their sum bounds the score of every
document there. An interval is split at the document with the highest impact, short ones are
scored whole, and the search ends when no interval can hold a better document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.llm.arrow import text_slices
from tabscore.llm.storage import stored
from tabscore.llm.words import hash_words
from tabscore.sources.tables import read_table

SHARD_WORDS = 3_000_000
SHORT = 512
QUERY_CHARACTERS = 20_000_000
SLOPE = 90
PARTS = "n_docs bigint, n_terms bigint, lengths binary, terms binary, starts binary, docs binary, times binary"


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store posting lists of all words of all texts, in shards of bounded size.

    A word is a run of letters and digits; A to Z are folded to lower case. Null texts have none.
    """
    kind = docs.schema[key].dataType.simpleString()
    return stored(docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(
        _shards, f"keys array<{kind}>, {PARTS}"), "postings")


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, hashes, counts, size = [], [], [], 0
    for batch in batches:
        for low, high in text_slices(batch.column("text")):
            words = hash_words(batch.column("text").slice(low, high - low))
            keys.append(batch.column("key").slice(low, high - low))
            hashes.append(words.hashes)
            counts.append(np.diff(words.first))
            size += len(words.hashes)
            if size >= SHARD_WORDS:
                yield _postings(keys, hashes, counts)
                keys, hashes, counts, size = [], [], [], 0
    if keys:
        yield _postings(keys, hashes, counts)


def _postings(keys: list[pa.Array], hashes: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
    """One shard. Its documents are numbered in order of their keys, so that the lower number wins a tie."""
    key, words, count = pa.concat_arrays(keys), np.concatenate(hashes), np.concatenate(counts)
    by_key = pc.sort_indices(key)
    order = by_key.to_numpy()
    first = (np.cumsum(count) - count)[order]
    count = count[order]
    words = words[np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(words))]
    doc = np.repeat(np.arange(len(count), dtype=np.uint32), count)
    order = np.argsort(words, kind="stable")
    words, doc = words[order], doc[order]
    new_term = np.append(True, words[1:] != words[:-1])[:len(words)]
    at = np.flatnonzero(new_term | np.append(True, doc[1:] != doc[:-1])[:len(words)])
    starts = np.append(np.flatnonzero(new_term[at]), len(at)).astype(np.uint32)
    data = (count.astype(np.uint32), words[at[starts[:-1]]], starts, doc[at], np.diff(at, append=len(words)).astype(np.uint32))
    return pa.RecordBatch.from_arrays(
        [pa.array([key.take(by_key).to_pylist()], pa.list_(key.type)),
         pa.array([int((count > 0).sum())]), pa.array([len(words)]), *(pa.array([d.tobytes()], pa.binary()) for d in data)],
        names=["keys", "n_docs", "n_terms", "lengths", "terms", "starts", "docs", "times"])


class Queries(NamedTuple):
    """Query keys, and the terms of all queries with the places of each query's own among them."""

    keys: pa.Array
    terms: np.ndarray
    own: list[np.ndarray]


def _read_queries(keys: list, texts: list[str | None], kind: pa.DataType) -> Queries:
    words = hash_words(pa.array(texts, pa.string()))
    terms = np.unique(words.hashes)
    own = [np.searchsorted(terms, np.unique(words.hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:])]
    return Queries(pa.array(keys, kind), terms, own)


def _lists(row: dict[str, pa.Scalar], terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First posting of each term in a shard, and the number of its postings."""
    held, starts = (np.frombuffer(row[c].as_py(), dtype=t) for c, t in (("terms", np.uint64), ("starts", np.uint32)))
    if not len(held):
        return np.zeros(len(terms), np.int64), np.zeros(len(terms), np.int64)
    at = np.minimum(np.searchsorted(held, terms), len(held) - 1)
    first = starts[at].astype(np.int64)
    return first, np.where(held[at] == terms, starts[at + 1] - first, 0)


def _document_counts(batches: Iterable[pa.RecordBatch], queries: Broadcast) -> Iterator[pa.RecordBatch]:
    """In how many documents the queries' terms occur, summed over a task."""
    total = np.zeros(len(queries.value.terms), dtype=np.int64)
    for batch in batches:
        for i in range(batch.num_rows):
            total += _lists({c: batch.column(c)[i] for c in batch.schema.names}, queries.value.terms)[1]
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["term", "n"])


class Shard(NamedTuple):
    """Posting lists of the queries' terms, one after another: ``spot`` is list * ``n_docs`` + document.

    ``tops[j][i]`` is the posting with the highest impact among the ``2**j`` from ``i`` on.
    """

    n_docs: int
    first: np.ndarray
    last: np.ndarray
    spot: np.ndarray
    impact: np.ndarray
    tops: np.ndarray


def _read_shard(row: dict[str, pa.Scalar], terms: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int) -> Shard:
    first, count = _lists(row, terms)
    count = np.where(weights > 0, count, 0)
    last = np.cumsum(count)
    at = np.repeat(first - last + count, count) + np.arange(last[-1] if len(last) else 0)
    lengths, docs, times = (np.frombuffer(row[c].as_py(), dtype=np.uint32).astype(np.int64) for c in ("lengths", "docs", "times"))
    docs, times = docs[at], times[at]
    long = 100 - SLOPE + SLOPE * lengths[docs] * n_docs // n_terms
    impact = np.repeat(weights, count) * (1_000_000_000 * times // (1000 * times + 8 * long))
    spot = np.repeat(np.arange(len(terms)), count) * len(lengths) + docs
    tops = [np.arange(len(at), dtype=np.int32)]
    for j in range(1, int(count.max(initial=1)).bit_length()):
        half = 1 << j - 1
        left, right = tops[-1][:-half], tops[-1][half:]
        level = tops[-1].copy()
        level[:len(left)] = np.where(impact[right] > impact[left], right, left)
        tops.append(level)
    return Shard(len(lengths), last - count, last, spot, impact, np.stack(tops))


def _search(shard: Shard, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best documents of a shard for the query with these terms, and their scores; lower numbers win ties."""
    own = own[shard.last[own] > shard.first[own]]
    base = own * shard.n_docs
    best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    queue: list[tuple] = []

    def add(left: int, right: int, low: np.ndarray, high: np.ndarray) -> None:
        held = np.flatnonzero(high > low)
        if len(held):
            a, size = low[held], high[held] - low[held]
            level = np.frexp(size)[1] - 1
            one, other = shard.tops[level, a], shard.tops[level, a + size - (1 << level)]
            most = np.maximum(shard.impact[one], shard.impact[other])
            j = int(most.argmax())
            top = one[j] if shard.impact[one[j]] == most[j] else other[j]
            heappush(queue, (-int(most.sum()), left, right, int(shard.spot[top] % shard.n_docs), low, high))

    def offer(docs: np.ndarray, found: np.ndarray) -> None:
        nonlocal best, scores
        good = found > (scores[-1] - 1 if len(scores) == k else 0)
        docs, found = np.append(best, docs[good]), np.append(scores, found[good])
        order = np.lexsort((docs, -found))[:k]
        best, scores = docs[order], found[order]

    add(0, shard.n_docs, shard.first[own], shard.last[own])
    while queue:
        bound, left, right, top, low, high = heappop(queue)
        if len(scores) == k and -bound < scores[-1]:
            break
        if right - left <= SHORT:
            size = high - low
            at = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
            total = np.zeros(right - left, dtype=np.int64)
            np.add.at(total, shard.spot[at] - np.repeat(base, size) - left, shard.impact[at])
            offer(np.arange(left, right), total)
            continue
        middle = np.searchsorted(shard.spot, base + top)
        here = np.minimum(middle, len(shard.spot) - 1)
        hit = (middle < high) & (shard.spot[here] == base + top)
        offer(np.array([top]), np.array([shard.impact[here[hit]].sum()]))
        add(left, top, low, middle)
        add(top + 1, right, middle + hit, high)
    return best, scores


def _search_all(batches: Iterable[pa.RecordBatch], queries: Broadcast, statistics: Broadcast, k: int) -> Iterator[pa.RecordBatch]:
    weights, n_docs, n_terms = statistics.value
    for batch in batches:
        for i in range(batch.num_rows):
            row = {c: batch.column(c)[i] for c in batch.schema.names}
            shard = _read_shard(row, queries.value.terms, weights, n_docs, n_terms)
            found = [_search(shard, own, k) for own in queries.value.own]
            size = [len(best) for best, _ in found]
            docs, scores = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (zip(*found) if found else ((), ())))
            query = np.repeat(np.arange(len(found)), size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), queries.value.keys.take(pa.array(query)), row["keys"].values.take(pa.array(docs)), pa.array(scores)],
                names=["query", "item", "key", "score"])


def search(index: DataFrame, queries: DataFrame, k: int = 10, query_key: str = "item_id", text: str = "text", key: str = "doc_id") -> DataFrame:
    """The ``k`` best documents of the index for each query: ``<query_key>, rank, <key>, score``.

    A term that ``df`` of ``N`` documents hold weighs ``floor(1000 ln((2N+2) / (2df+1)))``. Each
    occurrence in a document adds less than the one before, and less in longer documents.
    Equal scores are ordered by key, null keys last. Only scores above 0 count, so queries
    without words or matches have no rows. Equal rows of ``queries`` are one query; different
    texts under one key are ranked apart.

    Queries are searched in blocks of bounded size, each against the whole index.
    """
    spark = index.sparkSession
    kinds = [frame.schema[c].dataType for frame, c in ((queries, query_key), (index, "keys"))]
    queries = queries.select(F.col(query_key).alias("item"), F.col(text).cast("string").alias("text")).where("text is not null").distinct()
    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    blocks = -(-(queries.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARACTERS)
    schema = f"query bigint, item {kinds[0].simpleString()}, key {kinds[1].elementType.simpleString()}, score bigint"
    found = spark.createDataFrame([], f"{schema}, rank int")
    for block in range(blocks if n_terms else 0):
        rows = queries.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        held = _read_queries(rows.column("item").to_pylist(), rows.column("text").to_pylist(), rows.schema.field("item").type)
        shared = spark.sparkContext.broadcast(held)
        counted = index.select("terms", "starts").mapInArrow(partial(_document_counts, queries=shared), "term bigint, n bigint")
        weights = np.zeros(len(held.terms), dtype=np.int64)
        for term, n in counted.groupBy("term").agg(F.sum("n")).collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        statistics = spark.sparkContext.broadcast((weights, n_docs, n_terms))
        hits = index.mapInArrow(partial(_search_all, queries=shared, statistics=statistics, k=k), schema)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key"))
        found = found.unionByName(hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    return found.select(F.col("item").alias(query_key), "rank", F.col("key").alias(key), "score")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(build_index(read_table(spark, folder, "documents")), read_table(spark, folder, "benchmark"))
