"""License notices and benchmark items, against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

from tabscore.llm.decontamination import find_items
from tabscore.llm.license_texts import LICENSE_TEXTS
from tabscore.llm.licenses import NOTICES, PHRASES, find_notices
from tests.llm.texts import corpus, frame, words

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text):
    return re.findall(WORD, (text or "").lower())


def test_phrases_equal_brute_force(spark):
    rng = random.Random(4)
    rows = corpus(3, 30)
    for i in range(40):
        own = words(rng, 40)
        for _ in range(rng.randint(0, 4)):
            own.insert(rng.randrange(40), rng.choice([p for _, p in PHRASES] + ["MIT\nLicense,", "general public license", "the MIT"]))
        rows.append((4000 + i, " ".join(own)))
    rows += [(None, "CC-BY"), (None, "CC-BY"), (4100, "cc by cc by cc by"), (4101, "License"), (4102, "Apache license. " * 3000)]
    expected = []
    for key, text in rows:
        w = words_of(text)
        places = sorted((i, label) for label, p in PHRASES for i in range(len(w)) if w[i:i + len(p.split())] == p.split())
        expected.append((str(key), len(w), places))
    for extra in (False, True):
        out = find_notices(frame(spark, rows, extra)).collect()
        assert sorted((str(r.doc_id), r.n_words, sorted((s.start, s.label) for s in r.spans if s.base)) for r in out) == sorted(expected)
    assert find_notices(frame(spark, [])).collect() == []


def test_notices_with_changed_words(spark):
    rng = random.Random(5)
    rows, labels = [], {}
    for i, (label, text) in enumerate(NOTICES):
        notice = text.split()
        if len(notice) > 9:
            notice.insert(5, "also")
        rows.append((i, " ".join([*words(rng, 20), *notice, *words(rng, 20)])))
        labels[i] = label
    rows.append((99, "under the of the use in source to the terms"))
    for r in find_notices(frame(spark, rows)).collect():
        found = {s.label for s in r.spans if not s.base}
        assert labels.get(r.doc_id) in found if r.doc_id in labels else not found


def test_other_versions_and_variants_are_not_mixed_up(spark):
    texts = {
        "Licensed under the GNU General Public License version 2": set(),
        "Licensed under the GNU Lesser General Public License version 3": {"lgpl"},
        "Licensed under the Apache License, Version 1.1": set(),
        "Licensed under the Apache License, Version 2.1": set(),
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": set(),
        "Licensed under CC BY-NC-SA 4.0": set(),
        "MIT License MIT License MIT License": set(),
        "Licensed under the GNU General Public License (GPL) version 3": {"gpl-3.0"},
        "Licensed under the Apache License, Version 2.0": {"apache-2.0"},
        "Licensed under CC BY-NC 4.0": {"cc-by-nc-4.0"},
    }
    out = find_notices(frame(spark, list(enumerate(texts)))).collect()
    assert {r.doc_id: {s.label for s in r.spans if not s.base} for r in out} == dict(enumerate(texts.values()))


def test_whole_license_texts_with_changed_lines(spark):
    rng = random.Random(7)
    rows = []
    for i, text in enumerate(LICENSE_TEXTS.values()):
        lines = [line.split() for line in text.strip().splitlines()]
        lines[1][3:5] = ["somebody", "else", "and", "others"]
        lines.insert(2, words(rng, 9))
        rows.append((i, "\n".join(" ".join(line) for line in [words(rng, 30), *lines, words(rng, 30)])))
        # A single sentence of a license isn't the license.
        rows.append((100 + i, " ".join(text.split()[:12])))
    out = find_notices(frame(spark, rows), phrases=[], notices=[]).collect()
    assert {r.doc_id: [s.label for s in r.spans] for r in out} == {
        **{i: [label] for i, label in enumerate(LICENSE_TEXTS)}, **{100 + i: [] for i in range(len(LICENSE_TEXTS))}}


def test_only_ascii_letters_are_lower_cased(spark):
    # U+212A is the Kelvin sign, whose lower case is an ASCII k.
    out = find_notices(frame(spark, [(1, "\u212a CC BY"), (2, "k cc by")]), phrases=[("name", "k cc by")], notices=[], texts={}).collect()
    assert {r.doc_id: len(r.spans) for r in out} == {1: 0, 2: 1}


def similarity(a, b):
    k = min(5, len(b))
    a, b = (Counter(tuple(w[i:i + k]) for i in range(len(w) - k + 1)) for w in (a, b))
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_items_equal_brute_force(spark):
    rng = random.Random(6)
    items = [(i, " ".join(words(rng, rng.randint(14, 59)))) for i in range(40)]
    items += [(50, None), (51, ""), (52, "only three words"), (None, items[0][1]), (53, items[1][1])]
    rows = corpus(9, 30)
    for i in range(60):
        item = items[rng.randrange(40)][1].split()
        for _ in range(i % 3):
            item[rng.choice([0, -1, len(item) // 2])] = "other"
        rows.append((6000 + i, " ".join([*words(rng, rng.randint(0, 60)), *item, *words(rng, rng.randint(0, 60))])))
    rows += [(None, items[3][1]), (None, items[3][1]), (7000, "Only; three WORDS!"), (7001, items[4][1].upper().replace(" ", " - "))]
    expected = {}
    for key, text in rows:
        w = words_of(text)
        for name, item in items:
            target = words_of(item)
            if target and len(w) < 1000:
                best = max((similarity(w[i:i + len(target)], target) for i in range(max(1, len(w) - len(target) + 1))), default=0)
                if best >= 0.8:
                    expected[str(key), str(name)] = round(best, 6)
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id bigint, text string, words string")
    for extra in (False, True):
        out = find_items(frame(spark, rows, extra), benchmark).collect()
        assert {(str(r.doc_id), str(r.item_id)): round(r.similarity, 6) for r in out} == expected and len(out) == len(expected)
    assert find_items(frame(spark, []), benchmark).collect() == []
    assert find_items(frame(spark, rows), benchmark.limit(0)).collect() == []


def test_items_with_many_changed_words_are_all_found(spark):
    rng = random.Random(8)
    items = [(i, words(rng, 59)) for i in range(50)]
    rows = [(i, " ".join([*items[i % 50][1][:53], *words(rng, 6)])) for i in range(4000)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in find_items(frame(spark, rows), benchmark).collect()} == {(i, i % 50) for i in range(4000)}
