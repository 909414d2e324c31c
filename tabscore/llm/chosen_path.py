"""Set similarity join of documents by recursive splitting on shared tokens (chosen path).

Each text becomes the set of its five-word shingles, and the set becomes 64 MinHash tokens,
so that two sets agree in a share of their tokens equal to their Jaccard similarity. A run
splits the sets into buckets: a set enters the bucket of each token that a random function,
common to all sets, picks; on average 1/threshold tokens. Buckets that are still large are
split again on further tokens. Similar sets then meet in a bucket of one run with a known
probability, however often it is split, and runs are repeated until the target recall is
reached.

Small buckets are searched by brute force on the tokens. The candidates found are grouped
and the groups compared again on their complete shingle sets, in blocks of bounded size, so
that the reported links are exact and no list of all pairs is ever written.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.arrow import binary_rows, binary_slices, numbers, small_batches, whole_groups
from tabscore.llm.graph import PARTS, components, with_group_values
from tabscore.llm.storage import stored
from tabscore.llm.words import hash_words, mix, shingle_sets
from tabscore.sources.tables import read_table

TOKENS = 64
LEAF_ROWS = 4096
LEVELS = 4
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 500_000
# Shingles and sets that are multiplied at a time when blocks are compared.
COLUMNS, ROWS = 2048, 256
U64 = np.uint64
FACTORS = mix(np.arange(1, TOKENS + 1, dtype=U64)) | U64(1)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                    threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Class of near-duplicate texts and number of links of every row.

    Returns ``<key>, class_id, n_links, n_copies, text_hash, stays``. Two texts are linked when the Jaccard
    similarity of their sets of ``words``-word shingles is at least ``threshold``; a class
    is a connected group, named after its smallest key. ``n_links`` counts the other
    different shingle sets a text is linked to, ``n_copies`` the rows with the same set.
    ``text_hash`` tells apart texts that share a key. ``stays`` marks the one text to keep of each class.

    A text with fewer words has one shingle made of all of them. Null, empty and wordless
    texts are alone in their class. Rows with a null key take part, but only name a class
    when every row in it has a null key; the class is null then. Different texts under one key
    are compared like any others. Other columns are ignored.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"), F.xxhash64(text).alias("text_hash"))
    id_type = docs.schema["id"].dataType.simpleString()
    runs = _runs_needed(threshold, recall)
    sets = stored(docs.mapInArrow(
        partial(_signatures, words=words, runs=runs, threshold=threshold),
        f"id {id_type}, text_hash bigint, set_id bigint, size int, tokens binary, paths array<bigint>")
        .withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(PARTS))), "sets")
    # The text that stands for a set: the one with the smallest key, null keys last.
    text_name = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")
    distinct = stored(sets.where("set_id is not null").groupBy("set_id").agg(
        F.min(text_name).alias("first"), F.count("*").alias("n_copies"), F.first("size").alias("size"),
        F.first("tokens").alias("tokens"), F.first("paths").alias("paths"), F.collect_set("part").alias("parts")), "distinct-sets")
    groups = components(_candidate_links(distinct, threshold))
    links = _exact_links(docs, distinct, groups, words, threshold)
    linked = distinct.select("set_id", "first", "n_copies", "parts").join(links, "set_id", "left")
    named = with_group_values(linked, "root", "set_id", least=(F.min, F.col("first"))).unionByName(
        linked.where("root is null").withColumn("least", F.col("first"))).select(
        "set_id", F.explode("parts").alias("part"), "least", "n_links", "n_copies")
    # Copies of one text are dealt into parts, so that they don't all meet in one task.
    rows = sets.select("id", "text_hash", "set_id", "part").join(named, ["set_id", "part"], "left")
    return rows.select(
        F.col("id").alias(key), F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.col("least.id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).cast("bigint").alias("n_copies"), "text_hash",
        (F.col("set_id").isNull() | text_name.eqNullSafe(F.col("least"))).alias("stays"))


def _runs_needed(threshold: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with the wanted probability.

    The pair counts as met when it stays together through all ``LEVELS`` splits. How many
    tokens its sets have in common varies from pair to pair, and so does its chance.
    """
    common = np.arange(max(1, _tokens_asked(threshold)), TOKENS + 1)
    share = np.array([math.comb(TOKENS, m) * threshold**m * (1 - threshold) ** (TOKENS - m) for m in common.tolist()])
    share /= share.sum()
    meet = np.ones(len(common))
    for _ in range(LEVELS):
        meet = 1 - (1 - meet / (threshold * TOKENS)) ** common
    runs = 1
    while (share * (1 - meet) ** runs).sum() > 1 - recall:
        runs += 1
    return runs


def _tokens_asked(threshold: float) -> int:
    """Common tokens asked of a pair: four standard deviations fewer than expected at the threshold."""
    return math.floor(threshold * TOKENS - 4 * math.sqrt(threshold * (1 - threshold) * TOKENS))


def _chosen(tokens: np.ndarray, seeds: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and names of the buckets that each set enters below its node, given by ``seeds``."""
    named = mix(tokens.astype(U64) + (np.arange(TOKENS, dtype=U64) << U64(32)))
    drawn = mix(named ^ seeds[:, None])
    rows, cols = np.nonzero(drawn < U64(int(2**64 / (threshold * TOKENS))))
    return rows, mix(drawn[rows, cols] + U64(1)).view(np.int64)


def _signatures(batches: Iterable[pa.RecordBatch], words: int, runs: int, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = shingle_sets(hash_words(batch.column("text")), words)
        n = len(sets)
        tokens = np.zeros((n, TOKENS), dtype=np.uint32)
        ids = np.zeros(n, dtype=U64)
        sizes = np.array([len(s) for s in sets], dtype=np.int32)
        for i, s in enumerate(sets):
            if len(s):
                ids[i] = mix(s).sum(dtype=U64) + U64(len(s))
                low = np.full(TOKENS, 2**64 - 1, dtype=U64)
                for a in range(0, len(s), 4096):
                    low = np.minimum(low, (FACTORS[:, None] * s[None, a:a + 4096]).min(axis=1))
                tokens[i] = (low >> U64(32)).astype(np.uint32) ^ (low & U64(0xFFFFFFFF)).astype(np.uint32)
        rows, paths = [], []
        for run in range(runs):
            r, p = _chosen(tokens, np.full(n, mix(np.array([run + 1], dtype=U64))[0]), threshold)
            rows.append(r)
            paths.append(p)
        row, path = np.concatenate(rows), np.concatenate(paths)
        order = np.argsort(row, kind="stable")
        offsets = np.searchsorted(row[order], np.arange(n + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("text_hash"), pa.array(ids.view(np.int64), mask=sizes == 0), pa.array(sizes), binary_rows(tokens),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(path[order]))],
            names=["id", "text_hash", "set_id", "size", "tokens", "paths"])


def _candidate_links(distinct: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` that connect all sets which meet in a bucket and look similar there."""
    tokens = distinct.select("set_id", "tokens")
    entries = distinct.select("set_id", F.explode("paths").alias("path"))
    found = None
    for level in range(1, LEVELS + 1):
        sizes = entries.groupBy("path").agg(F.count("*").alias("n"), F.min("set_id").alias("least")).where("n > 1")
        met = entries.join(sizes, "path")
        leaves = met.where(F.col("n") <= LEAF_ROWS).join(tokens, "set_id").select("path", "set_id", "tokens")
        links = (leaves.repartition("path").sortWithinPartitions("path", "set_id")
                 .mapInArrow(partial(_search_buckets, threshold=threshold), "a bigint, b bigint"))
        found = links if found is None else found.unionByName(links)
        large = met.where(F.col("n") > LEAF_ROWS)
        if level == LEVELS:
            # Sets that still share a large bucket agree in several tokens: the exact comparison decides.
            return found.unionByName(large.select(F.col("set_id").alias("a"), F.col("least").alias("b")))
        large = stored(large.select("path", "set_id"), "large-buckets")
        if large.isEmpty():
            return found
        entries = (large.join(tokens, "set_id").select("path", "set_id", "tokens")
                   .mapInArrow(partial(_split_buckets, threshold=threshold), "set_id bigint, path bigint"))
    return found


def _split_buckets(batches: Iterable[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, paths = _chosen(_token_rows(batch), numbers(batch.column("path")).view(U64), threshold)
        yield pa.RecordBatch.from_arrays([batch.column("set_id").take(pa.array(rows)), pa.array(paths)], names=["set_id", "path"])


def _token_rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("tokens").to_pylist()), dtype=np.uint32).reshape(-1, TOKENS)


def _search_buckets(batches: Iterable[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """In each bucket, links that join every set to the ones that agree in enough tokens."""
    need = _tokens_asked(threshold)
    for batch, cuts in whole_groups(batches, ["path"]):
        tokens = _token_rows(batch)
        left, right = [], []
        for start, stop in zip(cuts[:-1], cuts[1:]):
            rest = np.arange(start, stop)
            reached: list[int] = []
            while len(rest):
                if not reached:
                    reached.append(int(rest[0]))
                    rest = rest[1:]
                    continue
                at = reached.pop()
                alike = (tokens[rest] == tokens[at]).sum(axis=1) >= need
                hits = rest[alike]
                left += [at] * len(hits)
                right += hits.tolist()
                reached += hits.tolist()
                rest = rest[~alike]
        ids = batch.column("set_id")
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(left, pa.int64())), ids.take(pa.array(right, pa.int64()))],
                                         names=["a", "b"])


def _exact_links(docs: DataFrame, distinct: DataFrame, groups: DataFrame, words: int, threshold: float) -> DataFrame:
    """``set_id, root, n_links`` of the sets in a candidate group, from their complete shingle sets."""
    sized = groups.withColumnRenamed("node", "set_id").join(distinct.select("set_id", "first", "size"), "set_id")
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_ROWS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    members = with_group_values(sized, "root", "set_id", n=(F.sum, F.lit(1)), shingles=(F.sum, F.col("size"))).select(
        F.col("first.id").alias("first_id"), F.col("first.text_hash").alias("first_hash"), "root", "set_id", blocks.alias("blocks"),
        F.xxhash64("first.id", "first.text_hash").alias("name"))
    # Rows that repeat an id and its text lie together after the join, so they are dropped without moving shingles.
    named = docs.withColumn("name", F.xxhash64("id", "text_hash"))
    same = docs["id"].eqNullSafe(members["first_id"]) & (docs["text_hash"] == members["first_hash"])
    texts = named.join(members, "name").where(same).dropDuplicates(["name", "set_id"]).select(
        "text", "root", "set_id", "blocks").mapInArrow(
        partial(_complete_sets, words=words), "set_id bigint, root bigint, blocks int, shingles binary")
    mine = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    dealt = (texts.withColumn("block", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("task", F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other"))))
    compared = stored(dealt.select("task", "set_id", "block", "blocks", "shingles").repartition("task")
                      .sortWithinPartitions("task", "set_id")
                      .mapInArrow(partial(_compare_blocks, threshold=threshold),
                                  "set_id bigint, link bigint, n_links bigint, blocks int"), "links")
    spread = components(compared.where("blocks > 1").select(F.col("set_id").alias("a"), F.col("link").alias("b")))
    return (compared.groupBy("set_id").agg(F.min("link").alias("link"), F.sum("n_links").alias("n_links"))
            .join(spread.withColumnRenamed("node", "set_id"), "set_id", "left")
            .select("set_id", F.coalesce("root", "link").alias("root"), "n_links"))


def _complete_sets(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the texts that stand for a set."""
    for batch in small_batches(batches):
        sets = shingle_sets(hash_words(batch.column("text")), words)
        offsets = np.cumsum([0, *(8 * len(s) for s in sets)])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("set_id", "root", "blocks")), binary_slices(np.concatenate([np.zeros(0, U64), *sets]), offsets)],
            names=["set_id", "root", "blocks", "shingles"])


def _compare_blocks(batches: Iterable[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Count each set's links within one block, or between two, and name its smallest relative."""
    for batch, cuts in whole_groups(batches, ["task"]):
        block, raw = numbers(batch.column("block")), batch.column("shingles")
        least, counts = np.arange(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64)
        for start, stop in zip(cuts[:-1], cuts[1:]):
            sets = [np.frombuffer(raw[i].as_py(), dtype=U64) for i in range(start, stop)]
            linked = _alike(sets, threshold)
            np.fill_diagonal(linked, False)
            own = block[start:stop]
            if own[0] != own.max() or own[0] != own.min():
                linked &= own[:, None] != own[None, :]
            counts[start:stop] = linked.sum(axis=1)
            least[start:stop] = start + _smallest_reached(linked)
        ids = batch.column("set_id")
        yield pa.RecordBatch.from_arrays([ids, ids.take(pa.array(least)), pa.array(counts), batch.column("blocks")],
                                         names=["set_id", "link", "n_links", "blocks"])


def _alike(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of one block have a Jaccard similarity of at least ``threshold``.

    Matrices of all pairs are the largest arrays here, so only counts and answers are held for all of them.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    _, place, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    common = seen[place] > 1
    column = np.cumsum(seen > 1) - 1
    owner, place = owner[common], column[place[common]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    del common, column, seen, order
    both = np.zeros((len(sets), len(sets)), dtype=np.int32)
    width = int(place[-1]) + 1 if len(place) else 0
    for low in range(0, width, COLUMNS):
        a, b = np.searchsorted(place, [low, low + COLUMNS])
        present = np.zeros((len(sets), min(COLUMNS, width - low)), dtype=np.float32)
        present[owner[a:b], place[a:b] - low] = 1
        for row in range(0, len(sets), ROWS):
            both[row:row + ROWS] += (present[row:row + ROWS] @ present.T).astype(np.int32)
    linked = np.empty(both.shape, dtype=bool)
    for row in range(0, len(sets), ROWS):
        part = both[row:row + ROWS]
        linked[row:row + ROWS] = part / (sizes[row:row + ROWS, None] + sizes[None, :] - part) >= threshold - 1e-12
    return linked


def _smallest_reached(linked: np.ndarray) -> np.ndarray:
    """Index of the first member of each member's connected group."""
    group = np.full(len(linked), -1)
    for first in range(len(linked)):
        if group[first] < 0:
            group[first] = first
            reached = [first]
            while reached:
                new = np.flatnonzero(linked[reached.pop()] & (group < 0))
                group[new] = first
                reached += new.tolist()
    return group


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document at five words and a similarity of 0.8."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("text_hash", "stays")
