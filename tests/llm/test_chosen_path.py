"""Near-duplicate join against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np

from tabscore.llm import chosen_path
from tabscore.llm.chosen_path import near_duplicates
from tests.llm.texts import corpus, frame, words


def shingles(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def brute(rows):
    """{doc_id: (class, links, copies)} from all pairs of different sets."""
    sets = {}
    for key, text in rows:
        sets.setdefault(shingles(text), []).append(key)
    alone = {key: (key, 0, 1) for key in sets.pop(frozenset(), [])}
    names = list(sets)
    link = {s: [t for t in names if t != s and len(s & t) >= 0.8 * len(s | t)] for s in names}
    out, done = {}, set()
    for s in names:
        if s in done:
            continue
        group, todo = {s}, [s]
        while todo:
            new = [t for t in link[todo.pop()] if t not in group]
            group.update(new)
            todo += new
        done |= group
        least = min(min(sets[t]) for t in group)
        out |= {key: (least, len(link[t]), len(sets[t])) for t in group for key in sets[t]}
    return out | alone


def near_copies(seed=5):
    rng = random.Random(seed)
    base = words(rng, 120)
    rows = []
    for i in range(90):
        own = list(base)
        for _ in range(rng.randint(0, 4)):
            own[rng.randrange(len(own))] = rng.choice(["edit", "change", "slip"]) + str(rng.randint(0, 40))
        rows.append((5000 + i, " ".join(own)))
    return rows


def test_classes_and_links_equal_brute_force(spark):
    rows = corpus(7) + near_copies()
    for extra in (False, True):
        out = near_duplicates(frame(spark, rows, extra), recall=0.999999).collect()
        assert {r.doc_id: (r.class_id, r.n_links, r.n_copies) for r in out} == brute(rows) and len(out) == len(rows)


def test_large_buckets_and_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "LEAF_ROWS", 20)
    monkeypatch.setattr(chosen_path, "BLOCK_ROWS", 16)
    rows = near_copies(9) + corpus(2, 20)
    out = near_duplicates(frame(spark, rows), recall=0.999999).collect()
    assert {r.doc_id: (r.class_id, r.n_links, r.n_copies) for r in out} == brute(rows)


def test_similar_sets_stay_together_through_all_splits():
    rng = np.random.default_rng(3)
    n = 5000
    left = rng.integers(0, 2**32, (n, chosen_path.TOKENS), dtype=np.uint32)
    right = np.where(rng.random(left.shape) < 0.8, left, rng.integers(0, 2**32, left.shape, dtype=np.uint32))
    met = np.zeros(n, dtype=bool)
    for _ in range(chosen_path._runs_needed(0.8, 0.999)):
        pair, seeds = np.arange(n), np.full(n, rng.integers(0, 2**63), dtype=np.uint64)
        for _ in range(chosen_path.LEVELS):
            a, b = (set(zip(*(x.tolist() for x in chosen_path._chosen(side[pair], seeds, 0.8)))) for side in (left, right))
            both = np.array(sorted(a & b), dtype=np.int64).reshape(-1, 2)
            pair, seeds = pair[both[:, 0]], both[:, 1].astype(np.uint64)
        met[pair] = True
    assert met.mean() > 0.997


def test_null_keys_repeated_rows_and_empty_table(spark):
    out = near_duplicates(frame(spark, [(None, "a b c"), (3, "a b c"), (3, "a b c"), (4, None), (None, None)])).collect()
    assert sorted((str(r.doc_id), str(r.class_id), r.n_links) for r in out) == [
        ("3", "3", 0), ("3", "3", 0), ("4", "4", 0), ("None", "3", 0), ("None", "None", 0)]
    assert near_duplicates(frame(spark, [])).collect() == []


def test_texts_that_share_a_key_or_have_none(spark):
    rng = random.Random(2)
    near = lambda base: " ".join([*base[:-1], "other"])
    first, second, third = (words(rng, 60) for _ in range(3))
    rows = [(1, " ".join(first)), (2, near(first)), (1, " ".join(second)), (3, near(second)), (None, " ".join(third)), (None, near(third)), (9, "a b")]
    out = {(r.doc_id, r.text_hash): r for r in near_duplicates(frame(spark, rows)).collect()}
    assert len(out) == len(rows)
    assert sorted((str(k[0]), str(r.class_id), r.n_links) for k, r in out.items()) == [
        ("1", "1", 1), ("1", "1", 1), ("2", "1", 1), ("3", "1", 1), ("9", "9", 0), ("None", "None", 1), ("None", "None", 1)]
    assert sorted(str(k[0]) for k, r in out.items() if r.stays) == ["1", "1", "9", "None"]


def test_recall_of_lone_pairs(spark):
    """At the default setting, pairs just above the threshold are found without a third text that connects them."""
    rng, rows = random.Random(8), []
    for i in range(300):
        text = words(rng, 120)
        copy = list(text)
        copy[30], copy[80] = "edited", "twice"
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(copy))]
    linked = [len(shingles(a[1]) & shingles(b[1])) >= 0.8 * len(shingles(a[1]) | shingles(b[1])) for a, b in zip(rows[::2], rows[1::2])]
    found = near_duplicates(frame(spark, rows)).where("n_links = 1 and class_id = doc_id - doc_id % 2").count()
    assert all(linked) and found >= 0.99 * len(rows)


def test_large_block_is_compared_in_little_memory():
    # Made-up sets: 1,500 near copies of one set of 400 shingles.
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 400, dtype=np.uint64)
    sets = []
    for _ in range(1500):
        own = base.copy()
        own[rng.random(400) < 0.1] = rng.integers(0, 2**63, dtype=np.uint64)
        sets.append(np.unique(own))
    tracemalloc.start()
    linked = chosen_path._alike(sets, 0.8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    for i, j in rng.integers(0, 1500, (300, 2)).tolist():
        common = len(np.intersect1d(sets[i], sets[j]))
        assert linked[i, j] == (common / (len(sets[i]) + len(sets[j]) - common) >= 0.8)
    # Each matrix of doubles over all pairs would take 18 MB.
    assert peak < 45e6
