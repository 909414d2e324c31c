"""Find and remove long passages that occur more than once, with a De Bruijn graph of words.

Each run of 35 words is an edge of the graph. A text is a walk, cut into short non-branching
paths: consecutive edges that share the same minimal 12-word run. Equal edges always share
it, so paths are joined on it in Spark, and an edge whose hash is met at two places is a
candidate. The words of all candidates are then read from their texts, by their source
coordinates, and compared themselves, so that no hash decides what is removed. Paths that
occur more than once in one batch are collapsed before each shuffle, so a passage found in a
third of all texts does not gather in one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.arrow import binary_slices, numbers, whole_groups
from tabscore.llm.storage import stored
from tabscore.llm.words import AS_IS, NOT_BLANK, hash_words, mix, run_hashes
from tabscore.sources.tables import read_table

WINDOW = 35
ANCHOR = 12
U64 = np.uint64


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Word spans covered by a window of words that also starts anywhere else.

    Returns ``<key>, text_hash, spans``, one row per text that has any; a span is
    ``start, stop`` in words from 0, and spans of one text may touch. ``text_hash`` tells
    apart texts that share a key. Texts shorter than the window have no spans.
    """
    docs = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).cast("string").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    paths = docs.mapInArrow(partial(_paths, window=window),
                            f"anchor bigint, id {kind}, text_hash bigint, start int, edges binary, n int, shared bigint")
    found = paths.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        partial(_repeated_edges, window=window), f"id {kind}, text_hash bigint, start int, stop int, anchor bigint")
    candidates = stored(found.groupBy(F.col("id").alias("span_id"), F.col("text_hash").alias("span_hash")).agg(
        F.collect_set(F.struct("start", "stop", "anchor")).alias("spans")), "candidates")
    same = F.col("id").eqNullSafe(F.col("span_id")) & (F.col("text_hash") == F.col("span_hash"))
    passages = docs.join(candidates, same).select("id", "text_hash", "text", "spans.start", "spans.stop", "spans.anchor").mapInArrow(
        _span_words, f"anchor bigint, id {kind}, text_hash bigint, start int, stop int, words binary")
    equal = passages.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        partial(_equal_words, window=window), f"id {kind}, text_hash bigint, start int, stop int")
    return equal.groupBy("id", "text_hash").agg(F.collect_set(F.struct("start", "stop")).alias("spans")).withColumnRenamed("id", key)


def _leftmost_minima(values: np.ndarray, span: int) -> np.ndarray:
    """Position of the smallest of each ``span`` consecutive values, the first one on ties."""
    low, at, width = values, np.arange(len(values)), 1
    while width < span:
        step = min(width, span - width)
        right = low[step:] < low[:-step]
        low = np.where(right, low[step:], low[:-step])
        at = np.where(right, at[step:], at[:-step])
        width += step
    return at


def _paths(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Cut each text into paths of edges with one anchor.

    A path that is unique in its batch gives one row with its edges. Of equal paths each
    gives a row without edges, already known to be repeated, and one more row without a
    text lets paths elsewhere find them. Rows without edges are dealt out at random and
    carry their anchor as ``shared``.
    """
    size = min(ANCHOR, window)
    for batch in batches:
        words = hash_words(batch.column("text"), NOT_BLANK, AS_IS)
        edges = run_hashes(words.hashes, window)
        if not len(edges):
            continue
        grams = run_hashes(words.hashes, size)
        at = _leftmost_minima(grams, window - size + 1)
        counts = np.diff(words.first)
        row = np.repeat(np.arange(len(counts)), counts)[:len(edges)]
        place = np.flatnonzero(np.arange(len(edges)) + window <= words.first[row + 1])
        if not len(place):
            continue
        new = np.ones(len(place), dtype=bool)
        new[1:] = (np.diff(at[place]) != 0) | (np.diff(place) != 1)
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(place)))
        start = place[first]
        whole = mix(edges[start] ^ mix(edges[start + length - 1] + length.astype(U64)))
        _, sample, group, seen = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
        copied = seen[group] > 1
        once = np.flatnonzero(~copied)
        shown = np.concatenate([once, sample[seen > 1]])
        copies = np.flatnonzero(copied)
        anchor = grams[at[start]].view(np.int64)
        lengths = length[shown]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        taken = edges[np.repeat(start[shown] - offsets[:-1], lengths) + np.arange(offsets[-1])]
        apart = mix(start.astype(U64) + (U64(len(edges)) << U64(32))).view(np.int64)
        source = np.concatenate([once, np.full(len(shown) - len(once), -1), copies])
        owner = pa.array(row[start[source]], pa.int64(), mask=source < 0)
        nothing = pa.nulls(len(copies), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([anchor[shown], apart[copies]])),
             batch.column("id").take(owner), batch.column("text_hash").take(owner),
             pa.array((start - words.first[row[start]])[source].astype(np.int32), mask=source < 0),
             pa.concat_arrays([binary_slices(taken, offsets * 8), nothing]),
             pa.array(np.concatenate([lengths, length[copies]]).astype(np.int32)),
             pa.concat_arrays([pa.nulls(len(shown), pa.int64()), pa.array(anchor[copies])])],
            names=["anchor", "id", "text_hash", "start", "edges", "n", "shared"])


def _repeated_edges(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Spans of the edges whose hash occurs at two places or more, from all paths with the same anchor."""
    for batch, _ in whole_groups(batches, ["anchor"]):
        lengths = numbers(batch.column("n")).astype(np.int64)
        known = batch.column("edges").is_null().to_numpy(zero_copy_only=False)
        start = numbers(batch.column("start").fill_null(-1)).astype(np.int64)
        compared = np.flatnonzero(~known)
        spans = [(np.flatnonzero(known), start[known], start[known] + lengths[known])]
        if len(compared):
            edge = np.frombuffer(b"".join(batch.column("edges").take(pa.array(compared)).to_pylist()), dtype=U64)
            n = lengths[compared]
            path = np.repeat(compared, n)
            _, which = np.unique(edge, return_inverse=True)
            # A path without a text stands for several equal ones.
            times = np.bincount(which, weights=np.where(start[path] < 0, 2, 1))
            repeated = (times[which] > 1) & (start[path] >= 0)
            offset = np.arange(len(path)) - np.repeat(np.cumsum(n) - n, n)
            hit = np.flatnonzero(repeated)
            if len(hit):
                begins = np.ones(len(hit), dtype=bool)
                begins[1:] = (np.diff(hit) != 1) | (np.diff(path[hit]) != 0)
                ends = np.append(begins[1:], True)
                a, b = hit[begins], hit[ends]
                spans.append((path[a], start[path[a]] + offset[a], start[path[a]] + offset[b] + 1))
        rows = np.concatenate([s[0] for s in spans])
        if len(rows):
            rows = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("text_hash").take(rows),
                 pa.array(np.concatenate([s[1] for s in spans]).astype(np.int32)),
                 pa.array((np.concatenate([s[2] for s in spans]) + window - 1).astype(np.int32)),
                 pc.coalesce(batch.column("shared"), batch.column("anchor")).take(rows)],
                names=["id", "text_hash", "start", "stop", "anchor"])


def _span_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each candidate span, joined by one space.

    Spans with the same words in one batch are repeated: each gives a row without words,
    and one more row without a text lets spans elsewhere find them.
    """
    for batch in batches:
        found, times = [], Counter()
        first: dict[bytes, bytes] = {}
        for row, (raw, *spans) in enumerate(zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                                *(batch.column(c).to_pylist() for c in ("start", "stop", "anchor")))):
            words = raw.split()
            for start, stop, anchor in zip(*spans):
                said = b" ".join(words[start:stop])
                said = first.setdefault(said, said)
                times[said] += 1
                found.append((row, start, stop, anchor, said))
        apart = mix(np.arange(len(found), dtype=U64) + (U64(len(first)) << U64(32))).view(np.int64).tolist()
        shown = {said: anchor for *_, anchor, said in found if times[said] > 1}
        out = [(anchor, row, start, stop, said) if times[said] == 1 else (apart[i], row, start, stop, None)
               for i, (row, start, stop, anchor, said) in enumerate(found)]
        out += [(anchor, None, None, None, said) for said, anchor in shown.items()]
        if out:
            anchor, row, start, stop, said = zip(*out)
            owner = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor, pa.int64()), batch.column("id").take(owner), batch.column("text_hash").take(owner),
                 pa.array(start, pa.int32()), pa.array(stop, pa.int32()), pa.array(said, pa.binary())],
                names=["anchor", "id", "text_hash", "start", "stop", "words"])


def _equal_words(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The parts of candidate spans whose words occur at two places or more."""
    for batch, cuts in whole_groups(batches, ["anchor"]):
        said, start, stop = (batch.column(c).to_pylist() for c in ("words", "start", "stop"))
        spans = []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            times: Counter[bytes] = Counter()
            for i in range(a, b):
                if said[i] is not None:
                    # A span without a text stands for several equal ones.
                    times[said[i]] += 2 if start[i] is None else 1
            windows: Counter[bytes] = Counter()
            if len(times) > 1 and min(times.values()) == 1:
                for text, n in times.items():
                    for w in _windows(text, window):
                        windows[w] += n
            for i in range(a, b):
                if start[i] is None:
                    continue
                if said[i] is None or times[said[i]] > 1:
                    spans.append((i, start[i], stop[i]))
                elif windows:
                    spans += [(i, start[i] + k, start[i] + k + window) for k, w in enumerate(_windows(said[i], window)) if windows[w] > 1]
        if spans:
            row, begin, end = zip(*spans)
            rows = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("text_hash").take(rows), pa.array(begin, pa.int32()), pa.array(end, pa.int32())],
                names=["id", "text_hash", "start", "stop"])


def _windows(text: bytes, window: int) -> list[bytes]:
    """Every run of ``window`` words."""
    words = text.split(b" ")
    return [b" ".join(words[k:k + window]) for k in range(len(words) - window + 1)]


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Every text without the words that a repeated window covers.

    Returns ``<key>, n_words, n_removed, kept_text``, one row per input row. Words are runs
    without ASCII white space; the kept ones are joined by one space. A null text has no
    words. All copies of a passage go, the first one too. Rows with a null key, repeated
    rows and different texts under one key are treated like any other.
    """
    spans = repeated_spans(docs, key, text, window).select(
        F.col(key).alias("span_id"), F.col("text_hash").alias("span_hash"), "spans")
    texts = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"), F.xxhash64(text).alias("text_hash"))
    kind = texts.schema["id"].dataType.simpleString()
    joined = texts.join(spans, F.col("id").eqNullSafe(F.col("span_id")) & (F.col("text_hash") == F.col("span_hash")), "left")
    out = joined.select("id", "text", "spans.start", "spans.stop").mapInArrow(
        _cut_words, f"id {kind}, n_words bigint, n_removed bigint, kept_text string")
    return out.withColumnRenamed("id", key)


def _cut_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, kept = [], [], []
        for raw, starts, stops in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                      batch.column("start").to_pylist(), batch.column("stop").to_pylist()):
            words = (raw or b"").split()
            total.append(len(words))
            if starts:
                depth = np.zeros(len(words) + 1, dtype=np.int32)
                np.add.at(depth, starts, 1)
                np.add.at(depth, stops, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "kept_text"])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document as parts of repeated passages, and a hash of what is kept."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
