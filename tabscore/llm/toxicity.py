"""Toxicity classifier learned from confirmed toxic texts and unlabelled ones.

Nobody confirms that a text is clean, so the classifiers minimise the non-negative
positive-unlabelled risk: the error on unlabelled texts, less the part that the share of
toxic texts among them explains, and never below zero. A text's features are the words and
word beginnings it contains; beginnings also catch inflected forms.

Fitting uses a bounded sample. It is dealt to a few Spark tasks, each of which trains one
linear classifier with numpy. Scoring averages them over every whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.arrow import text_slices
from tabscore.llm.words import Words, hash_words
from tabscore.sources.tables import read_table

BEGINNINGS = (4, 5, 6)
FEATURES = 1024
POSITIVES = 3000
UNLABELLED = 12_000
MODELS = 3
STEPS = 300
THRESHOLD = 0.3
U64 = np.uint64


class Classifier(NamedTuple):
    """Linear classifier on the presence of features; ``names`` are sorted feature hashes."""

    names: np.ndarray
    weights: np.ndarray
    bias: float


def _features(words: Words, a: int, b: int) -> np.ndarray:
    """Sorted distinct feature hashes of the words from ``a`` to ``b``."""
    return np.unique(np.concatenate([words.hashes[a:b], *(p[a:b] for p in words.prefixes)]))


def nonnegative_pu_fit(present: np.ndarray, positive: np.ndarray, prior: float, steps: int = STEPS,
                       rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias with the least non-negative positive-unlabelled risk under the logistic loss.

    ``present`` is texts by features, ``positive`` marks the confirmed rows, and ``prior`` is
    the share of positives among the rest. When the corrected risk on the unlabelled rows
    falls below zero, a step goes against its gradient, as the estimator prescribes.
    """
    known, other = present[positive], present[~positive]
    values = np.zeros(present.shape[1] + 1)
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        w, b = values[:-1].astype(np.float32), values[-1]
        up, uu = _sigmoid(known @ w + b), _sigmoid(other @ w + b)
        loss_as_negative = lambda p: -np.log(np.maximum(1 - p, 1e-7)).mean()
        clean = loss_as_negative(uu) - prior * loss_as_negative(up)
        slope_known = np.append(up @ known, up.sum()) / len(known)
        slope_other = np.append(uu @ other, uu.sum()) / len(other)
        slope_clean = slope_other - prior * slope_known
        if clean >= 0:
            miss = up - 1
            slope = prior * np.append(miss @ known, miss.sum()) / len(known) + slope_clean
        else:
            slope = -slope_clean
        slope[:-1] += decay * values[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        values -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return values[:-1], float(values[-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _train(rows: pd.DataFrame, prior: float) -> pd.DataFrame:
    """Choose the features that stand out in the confirmed texts, and fit one classifier."""
    words = hash_words(pa.array(rows["text"], pa.large_string()), prefixes=BEGINNINGS)
    texts = [_features(words, a, b) for a, b in zip(words.first[:-1], words.first[1:])]
    positive = rows["positive"].to_numpy(dtype=bool)
    if not positive.any() or positive.all():
        return pd.DataFrame({"names": [[]], "weights": [[]], "bias": [-10.0]})
    names, place = np.unique(np.concatenate(texts), return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    in_known = np.bincount(place[positive[owner]], minlength=len(names))
    in_other = np.bincount(place[~positive[owner]], minlength=len(names))
    # Likelihood that a feature is as common in both kinds, against the observed counts; there are many features.
    fair = (in_known + in_other) / len(texts)
    surprise = (in_known * np.log(np.maximum(in_known, 1) / (fair * positive.sum()))
                + in_other * np.log(np.maximum(in_other, 1) / (fair * (~positive).sum())))
    chosen = np.flatnonzero((in_known > fair * positive.sum()) & (surprise > np.log(len(names))))
    chosen = np.sort(chosen[np.argsort(-surprise[chosen], kind="stable")[:FEATURES]])
    column = np.full(len(names), -1)
    column[chosen] = np.arange(len(chosen))
    used = column[place] >= 0
    present = np.zeros((len(texts), len(chosen)), dtype=np.float32)
    present[owner[used], column[place[used]]] = 1
    weights, bias = nonnegative_pu_fit(present, positive, prior)
    return pd.DataFrame({"names": [names[chosen].view(np.int64)], "weights": [weights], "bias": [bias]})


def fit(docs: DataFrame, labels: DataFrame, learn: Callable[[Column], Column], key: str = "doc_id",
        text: str = "text", label: str = "toxic") -> list[Classifier]:
    """Fit the classifiers on at most ``POSITIVES`` confirmed and ``UNLABELLED`` other texts.

    ``learn`` tells by key which rows may be learnt from. The share of toxic texts is taken
    from all their labels. The samples follow a hash of the key, so they do not depend on
    the order of rows. Rows with a null key or label are not learnt from.
    """
    labels = labels.where(learn(F.col(key)) & F.col(label).isNotNull())
    prior = labels.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
    first = lambda rows, n: rows.select(F.col(key).alias("id")).orderBy(F.xxhash64("id"), "id").limit(n)
    known = first(labels.where(F.col(label) == 1), POSITIVES).distinct()
    other = first(docs.where(learn(F.col(key))), UNLABELLED).distinct()
    chosen = known.withColumn("positive", F.lit(True)).unionByName(other.withColumn("positive", F.lit(False)))
    sample = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), "id")
    models = max(1, min(MODELS, known.count() // 500))
    trained = sample.withColumn("model", F.pmod(F.xxhash64("id", F.lit("model")), F.lit(models))).groupBy("model").applyInPandas(
        partial(_train, prior=min(max(prior, 1e-3), 0.9)), "names array<bigint>, weights array<double>, bias double")
    return [Classifier(np.array(r.names, dtype=np.int64).view(U64), np.array(r.weights, dtype=np.float64), r.bias)
            for r in trained.collect()]


def score_texts(column: pa.Array, models: list[Classifier]) -> np.ndarray:
    """Average probability of each text to be toxic; a text without words has the models' base rate."""
    return np.concatenate([np.zeros(0), *(_score_slice(column.slice(a, b - a), models) for a, b in text_slices(column))])


def _score_slice(column: pa.Array, models: list[Classifier]) -> np.ndarray:
    words = hash_words(column, prefixes=BEGINNINGS)
    n = len(words.first) - 1
    if not models:
        return np.zeros(n)
    names = np.unique(np.concatenate([m.names for m in models]))
    maybe = np.zeros(1 << 20, dtype=bool)
    maybe[(names & U64(0xFFFFF)).astype(np.int64)] = True
    found = []
    for hashes in (words.hashes, *words.prefixes):
        at = np.flatnonzero(maybe[(hashes & U64(0xFFFFF)).astype(np.int64)])
        name = np.minimum(np.searchsorted(names, hashes[at]), max(0, len(names) - 1))
        real = names[name] == hashes[at] if len(names) else np.zeros(0, bool)
        row = np.searchsorted(words.first, at[real], "right") - 1
        found.append(row * len(names) + name[real])
    row, name = np.divmod(np.unique(np.concatenate(found)), max(1, len(names)))
    total = np.zeros(n)
    for m in models:
        weights = np.zeros(len(names))
        weights[np.searchsorted(names, m.names)] = m.weights
        total += _sigmoid(np.bincount(row, weights=weights[name], minlength=n) + m.bias)
    return total / len(models)


def _score(batches: Iterable[pa.RecordBatch], models: list[Classifier]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score_texts(batch.column("text"), models))],
                                         names=["id", "score"])


def _clean(batches: Iterable[pa.RecordBatch], models: list[Classifier], text: str, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(score_texts(batch.column(text), models) < threshold))


def score(docs: DataFrame, models: list[Classifier], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``<key>, score`` for every row; a null text counts as empty, other columns are ignored."""
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(partial(_score, models=models), f"id {kind}, score double").withColumnRenamed("id", key)


def keep_clean(docs: DataFrame, models: list[Classifier], text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows, with all their columns, that score below ``threshold``."""
    return docs.mapInArrow(partial(_clean, models=models, text=text, threshold=threshold), docs.schema)


def learning_rows(key: Column) -> Column:
    """Three quarters of the rows, by a checksum of the key; the others are held out."""
    return F.crc32(key.cast("string").cast("binary")) % 4 != 2


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document, with the held-out ones marked."""
    docs = read_table(spark, folder, "documents")
    models = fit(docs, read_table(spark, folder, "labels"), learning_rows)
    return score(docs, models).select(
        "doc_id", F.coalesce(~learning_rows(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
