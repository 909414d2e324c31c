"""The toxicity classifier on held-out texts. The marker words are made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tabscore.llm.toxicity import fit, keep_clean, learning_rows, nonnegative_pu_fit, score
from tests.llm.texts import frame, words

MARKERS = ["grubble", "snarfed", "blortish", "vexquag"]


def labelled_texts(n=1500):
    rng = random.Random(11)
    rows, labels = [], []
    for i in range(n):
        text = words(rng, rng.randint(20, 120))
        toxic = rng.random() < 0.15
        for _ in range(rng.randint(2, 5) if toxic else 0):
            text.insert(rng.randrange(len(text)), rng.choice(MARKERS) + rng.choice(["", "s", "er"]))
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    return rows, labels


def test_held_out_texts_are_told_apart(spark):
    rows, labels = labelled_texts()
    odd = [(9000, None), (9001, ""), (9002, "word " * 100_000), (None, "clean words"), (None, None)]
    docs = frame(spark, rows + odd, extra=True)
    known = spark.createDataFrame(labels + [(None, 1), (9000, None)], "doc_id bigint, toxic int")
    models = fit(docs, known, learning_rows)
    held_out = {r.doc_id for r in docs.where(~learning_rows(F.col("doc_id"))).collect()}
    out = {r.doc_id: r.score for r in score(docs, models).collect() if r.doc_id is not None}
    right = [(out[i] >= 0.3) == bool(y) for i, y in labels if i in held_out]
    assert len(right) > 300 and np.mean(right) > 0.97
    assert all(0 <= s <= 1 for s in out.values()) and out[9000] < 0.3 and out[9001] < 0.3
    kept = keep_clean(docs, models)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} - {None} == {i for i, s in out.items() if s < 0.3}


def test_no_labels_and_empty_table(spark):
    nothing = spark.createDataFrame([], "doc_id bigint, toxic int")
    models = fit(frame(spark, [(1, "a b"), (2, "c")]), nothing, learning_rows)
    assert all(r.score < 0.3 for r in score(frame(spark, [(1, "a b"), (2, None)]), models).collect())
    assert score(frame(spark, []), fit(frame(spark, []), nothing, learning_rows)).collect() == []


def test_risk_uses_the_prior():
    """Two thirds of the hidden positives carry a feature that no negative has."""
    rng = np.random.default_rng(2)
    hidden = rng.random(4000) < 0.3
    mark = lambda toxic: (toxic & (rng.random(len(toxic)) < 0.67)).astype(np.float32)
    noise = lambda n: (rng.random(n) < 0.5).astype(np.float32)
    other = np.stack([mark(hidden), noise(4000)], axis=1)
    known = np.stack([mark(np.ones(800, bool)), noise(800)], axis=1)
    weights, bias = nonnegative_pu_fit(np.concatenate([known, other]), np.arange(4800) < 800, prior=0.3)
    assert weights[0] + bias > 0 > bias and abs(weights[1]) < 1
