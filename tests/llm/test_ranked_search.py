"""Ranked search against a plain scoring of every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabscore.llm import ranked_search
from tests.llm.test_byte_pairs import same_hash_words
from tests.llm.texts import corpus, frame

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def expected(docs, items, k=10):
    held = [(key, Counter(WORD.findall((text or "").translate(FOLD)))) for key, text in docs]
    lengths = [sum(c.values()) for _, c in held]
    n, total, df = sum(x > 0 for x in lengths), sum(lengths), Counter(t for _, c in held for t in c)
    out = []
    for item, text in set(items):
        scored = []
        for (key, count), long in zip(held, lengths):
            m = 100 - 90 + (90 * long * n // total if total else 0)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * m))
                        for t in set(WORD.findall((text or "").translate(FOLD))) if count[t])
            if score > 0:
                scored.append((-score, key is None, key or 0))
        out += [(item, rank, None if null else key, -score) for rank, (score, null, key) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def texts():
    """Documents with common words, copies and shared passages, and queries made of their words."""
    rng = random.Random(7)
    rows = corpus(3, 80)
    common = [w for _, t in rows[:40] for w in (t or "").split()]
    rows += [(2000 + i, " ".join(rng.choices(common, k=rng.randint(1, 90)))) for i in range(700)]
    rows += [(4000 - i, "The same text, 9 times") for i in range(30)] + [(None, "same text without a key"), (5000, same_hash_words()[0])]
    items = [(i, " ".join(rng.choices(common, k=rng.randint(1, 40)))) for i in range(30)]
    items += [(100, "SAME text"), (100, "SAME text"), (101, None), (102, "..."), (103, "neverseen"), (None, "same"), (100, "another same"),
              (104, same_hash_words()[1]), (105, same_hash_words()[0])]
    return rows, items


def test_equal_to_scoring_everything(spark):
    rows, items = texts()
    table = frame(spark, rows, extra=True).repartition(3)
    queries = spark.createDataFrame([(*i, 5, "x") for i in items], "item_id bigint, text string, rank int, item string")
    out = ranked_search.search(ranked_search.build_index(table), queries).collect()
    assert sorted(((r.item_id, r["rank"], r.doc_id, r.score) for r in out), key=str) == expected(rows, items)


@pytest.mark.parametrize("short", [1, 7, 100_000])
def test_intervals_are_split_and_pruned(monkeypatch, short):
    monkeypatch.setattr(ranked_search, "SHORT", short)
    rows, items = texts()
    rows = [r for r in rows if r[0] is not None]
    shard_rows = list(ranked_search._shards([pa.record_batch([pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows])], ["key", "text"])]))
    queries = ranked_search._read_queries([i for i, _ in items], [t or "" for _, t in items], pa.int64())
    row = {c: shard_rows[0].column(c)[0] for c in shard_rows[0].schema.names}
    count = ranked_search._lists(row, queries.terms)[1]
    n, total = row["n_docs"].as_py(), row["n_terms"].as_py()
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * c + 1))) for c in count.tolist()])
    shard = ranked_search._read_shard(row, queries.terms, weights, n, total)
    found = [ranked_search._search(shard, own, 10) for own in queries.own]
    got = {(i, rank, row["keys"][int(d)].as_py(), int(s)) for (i, _), (docs, scores) in zip(items, found)
           for rank, (d, s) in enumerate(zip(docs, scores), 1)}
    assert sorted(got, key=str) == expected(rows, items)


def test_empty_tables(spark):
    queries = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert ranked_search.search(ranked_search.build_index(frame(spark, [])), queries).collect() == []
    assert ranked_search.search(ranked_search.build_index(frame(spark, [(1, "a b"), (2, None)])), queries.limit(0)).collect() == []
