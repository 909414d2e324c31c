"""Exact de-duplication and removal of repeated passages, against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pyarrow as pa

from tabscore.llm.grace_dedup import group_equal, mark_copies
from tabscore.llm.repeats import remove_repeats
from tabscore.llm.words import hash_words, run_hashes
from tests.llm.texts import corpus, frame


def brute_copies(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), key is None, key or 0, key))
    return {(key, min(g)[3], len(g), hashlib.sha256(content.encode()).hexdigest())
            for content, g in groups.items() for *_, key in g}


def test_copies_equal_brute_force(spark):
    rows = corpus() + [(2000 + i, "a b  c" + " " * (i % 3)) for i in range(40)]
    for extra in (False, True):
        out = mark_copies(frame(spark, rows, extra)).collect()
        assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in out} == brute_copies(rows)
        assert all(r.kept == (r.doc_id == r.keep_id) for r in out) and len(out) == len(rows)


def test_copies_with_a_table_that_holds_few_contents(spark):
    rows = corpus(seed=3)
    out = mark_copies(frame(spark, rows), table_bytes=500).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in out} == brute_copies(rows)


def test_spilled_groups_stay_whole():
    rows = [(str(i % 700).encode() * 5, i) for i in range(3000)]
    groups = list(group_equal(rows, table_bytes=3000))
    assert len(groups) == 700 and sorted(m[0] for g in groups for m in g) == list(range(3000))
    assert all(len({m[0] % 700 for m in g}) == 1 for g in groups)


def test_copies_of_null_keys_repeated_rows_and_empty_table(spark):
    out = mark_copies(frame(spark, [(None, "a"), (None, "a"), (5, "a"), (5, "a"), (6, None)])).collect()
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.kept) for r in out) == [
        ("5", 5, 4, True), ("5", 5, 4, True), ("6", 6, 1, True), ("None", 5, 4, False), ("None", 5, 4, False)]
    assert mark_copies(frame(spark, [])).collect() == []


def brute_repeats(rows, window=35):
    docs = [(key, (text or "").encode()) for key, text in rows]
    docs = [(key, re.findall(rb"[^\x20\x09-\x0D]+", text)) for key, text in docs]
    seen = Counter(tuple(w[i:i + window]) for _, w in docs for i in range(len(w) - window + 1))
    out = []
    for key, w in docs:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((str(key), len(w), len(gone), kept.decode()))
    return sorted(out)


def test_repeats_equal_brute_force(spark):
    for seed, extra in ((1, False), (2, True)):
        rows = corpus(seed)
        rows += [(i + 3000, rows[8][1]) for i in range(30)] + [(None, rows[8][1]), (None, None), (3000, rows[8][1])]
        out = remove_repeats(frame(spark, rows, extra)).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in out) == brute_repeats(rows)


def test_repeats_in_periodic_text_and_empty_table(spark):
    rows = [(1, " ".join("abcde"[i % 5] for i in range(60))), (2, " ".join(map(str, range(34)))),
            (3, " ".join(map(str, range(34)))), (4, " ".join(map(str, range(90)))), (5, " ".join(map(str, range(40, 100))))]
    out = remove_repeats(frame(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in out) == brute_repeats(rows)
    assert remove_repeats(frame(spark, [])).collect() == []


def test_different_words_with_equal_hashes_are_no_repeat(spark):
    # Made-up words: a Thue-Morse sequence and its complement have the same polynomial hash modulo 2**64.
    bits = [bin(i).count("1") % 2 for i in range(4096)]
    odd, even = "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)
    line = [f"w{i}" for i in range(34)]
    rows = [(1, " ".join([*line, odd])), (2, " ".join([*line, even])), (3, " ".join(["x", *line, odd, "y"]))]
    # Long words are hashed otherwise, but passages of such words still agree.
    odd, even = " ".join("ab"[b] for b in bits[:1024]), " ".join("ba"[b] for b in bits[:1024])
    hashes = [run_hashes(hash_words(pa.array([text])).hashes, 1024)[0] for text in (odd, even)]
    assert odd != even and hashes[0] == hashes[1]
    passages = [(1, odd), (2, even), (3, f"x {odd} y")]
    for some, window in ((rows[:2], 35), (rows, 35), (passages[:2], 1024), (passages, 1024)):
        for parts in (1, 3):
            out = remove_repeats(frame(spark, some).repartition(parts), window=window).collect()
            assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in out) == brute_repeats(some, window)
