"""Linear-model scoring and evaluation metrics against SQL statements of the same results."""

from __future__ import annotations

import pytest

from tabscore.operators import metrics as M
from tabscore.operators.ordered import quantile_cuts
from tabscore.plans import evaluation as E
from tests.conftest import data_dir
from tests.oracle import check

CASES = [
    (E.predict_proba, E.PREDICT_PROBA_SQL),
    (E.predict_class, E.PREDICT_CLASS_SQL),
    (E.confusion_matrix, E.CONFUSION_MATRIX_SQL),
    (E.accuracy, E.ACCURACY_SQL),
    (E.precision, E.PRECISION_SQL),
    (E.recall, E.RECALL_SQL),
    (E.f1_score, E.F1_SCORE_SQL),
    (E.roc_auc, E.ROC_AUC_SQL),
    (E.roc_curve, E.ROC_CURVE_SQL),
    (E.auc_by_site, E.AUC_BY_SITE_SQL),
    (E.evaluate_registered_models, E.EVALUATE_REGISTERED_MODELS_SQL),
    (E.leaderboard_table, E.LEADERBOARD_SQL),
    (E.select_champion, E.SELECT_CHAMPION_SQL),
    (E.decode_labels, E.DECODE_LABEL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    df = job(spark, folder)
    check(df, folder, sql)


def test_rounded_text_has_four_decimals(spark):
    rows = E.round_probabilities(spark, data_dir("sf0.001")).collect()
    assert rows and all(len(r["text"].split(".")[1]) == 4 for r in rows)
    assert all(abs(float(r["text"]) - r["rounded"]) < 1e-12 for r in rows)


def test_auc_reverses_under_negated_score(spark):
    from pyspark.sql import functions as F
    from tabscore.operators.metrics import roc_auc
    s = E.scored_exams(spark, data_dir("sf0.001"))
    a = roc_auc(s, [], "target", "score").collect()[0]["roc_auc"]
    b = roc_auc(s.withColumn("score", -F.col("score")), [], "target", "score").collect()[0]["roc_auc"]
    assert abs(a + b - 1.0) < 1e-9


@pytest.mark.parametrize("rows_per_bucket", [3, 20, 10_000])
def test_auc_counts_pairs_across_buckets(spark, monkeypatch, rows_per_bucket):
    """Tied, NULL and NaN scores, a group without a name, and one with a single class."""
    scores = [0.1, 0.2, 0.2, 0.4, 0.5, 0.5, 0.5, 0.8, None, float("nan")]
    rows = [(g, scores[i * k % 10], int(i * i % 7 < 3)) for k, g in enumerate(("a", "b", None), 3) for i in range(40)]
    rows += [("one class", s, 1) for s in scores]
    monkeypatch.setattr(M, "quantile_cuts", lambda df, value: quantile_cuts(df, value, rows_per_bucket))
    found = M.roc_auc(spark.createDataFrame(rows, "g string, score double, target int"), ["g"]).collect()

    def place(score):  # NULL is below all numbers, NaN above
        return -1.0 if score is None else 2.0 if score != score else score

    for r in found:
        pos, neg = ([place(s) for g, s, y in rows if g == r["g"] and y == wanted] for wanted in (1, 0))
        wins = sum((p > n) + (p == n) / 2 for p in pos for n in neg)
        assert (r["positives"], r["negatives"]) == (len(pos), len(neg))
        assert r["roc_auc"] == (pytest.approx(wins / len(pos) / len(neg)) if neg else None)
    assert len(found) == 4
