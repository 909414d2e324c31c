"""Training jobs: grid expansion, objective optimality, held-out quality, bundles and the full job."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabscore.operators.metrics import roc_auc
from tabscore.plans import training as TR
from tests.conftest import data_dir


def test_grid_candidates(spark):
    rows = TR.grid_candidates(spark, data_dir("sf0.001")).collect()
    sizes = {}
    for r in rows:
        sizes[r["family"]] = sizes.get(r["family"], 0) + 1
    assert sorted(sizes.values()) == [4, 8, 12]
    rf = sorted((r for r in rows if r["family"] == "random_forest"), key=lambda r: r["candidate"])
    assert rf[0]["params"] == {"max_depth": None, "min_samples_split": "2", "n_estimators": "100"}
    assert rf[1]["params"]["n_estimators"] == "200"


def test_logistic_regression_is_optimal(spark):
    folder = data_dir("sf0.001")
    coef = {r["index"]: r["coefficient"] for r in TR.logistic_regression(spark, folder).collect()}
    exams = TR.labelled(spark, folder)
    fit_rows = exams.filter(F.col("exam_id") % 5 != 0)
    prep = TR.Preprocessor.fit(fit_rows)
    rows = fit_rows.select(prep.feature_array().alias("f"), "target").collect()
    x = np.array([r["f"] for r in rows])
    y = np.array([r["target"] for r in rows], dtype=float)
    w = np.array([coef[i] for i in range(x.shape[1])])
    p = 1 / (1 + np.exp(-(x @ w + coef[-1])))
    grad = np.concatenate([x.T @ (p - y) + w / 0.1, [np.sum(p - y)]])
    assert np.linalg.norm(grad) < 1e-6 * len(y)


def _auc(spark, scored, folder):
    lab = TR.labelled(spark, folder).select("exam_id", "target")
    return roc_auc(scored.join(lab, "exam_id").withColumn("g", F.lit(0)), ["g"], "target", "probability") \
        .collect()[0]["roc_auc"]


@pytest.mark.parametrize("job", [TR.random_forest, TR.boosted_trees], ids=["forest", "boosted"])
def test_tree_models_separate_classes(spark, job):
    folder = data_dir("sf0.001")
    scored = job(spark, folder)
    assert _auc(spark, scored, folder) > 0.75
    rows = scored.collect()
    assert all(0 <= r["probability"] <= 1 and r["prediction"] == int(r["probability"] > 0.5) for r in rows)


def test_bundle_reload_matches(spark, scratch_dir):
    folder = data_dir("odd")
    reloaded = {r["exam_id"]: r["probability"] for r in TR.model_bundle(spark, folder, scratch_dir).collect()}
    prep, model, held = TR.fit_holdout(spark, folder, "logistic_regression")
    direct = {r["exam_id"]: r["probability"] for r in TR.MD.score(model, held, ["exam_id"]).collect()}
    assert reloaded.keys() == direct.keys()
    assert all(abs(reloaded[k] - direct[k]) < 1e-12 for k in direct)


def test_minimum_slice(spark):
    row = TR.minimum_slice_metrics(spark, data_dir("sf0.001")).collect()[0]
    assert row["roc_auc"] > 0.75 and row["n_train"] + row["n_test"] > 0


def _small_grid(spark):
    # A made-up small grid keeps the cross-validated search quick.
    return spark.createDataFrame([
        ("logistic_regression", 1, "C", ["0.1", "1", "-1"]),
        ("random_forest", 2, "n_estimators", ["5"]), ("random_forest", 2, "max_depth", [None, "3"]),
        ("boosted_trees", 3, "n_estimators", ["3", "5"]), ("boosted_trees", 3, "max_depth", ["2"]),
        ("boosted_trees", 3, "learning_rate", ["0.1"])],
        "family string, family_order int, param string, param_values array<string>")


def test_search_ranks_every_candidate(spark):
    grid, folder = _small_grid(spark), data_dir("sf0.001")
    scores = TR.cv_scores(spark, folder, grid).cache()
    folds = scores.collect()
    assert len(folds) == 7 * 5
    # A negative penalty cannot be fitted: no score, and the last rank.
    assert {(r["family"], r["candidate"]) for r in folds if r["roc_auc"] is None} == {("logistic_regression", 2)}
    ranked = TR.rank_candidates(scores, TR.grid_candidates_of(grid)).collect()
    assert [r["rank"] for r in ranked if r["mean_cv_auc"] is None] == [3]
    assert len({r["n_train"] + r["n_valid"] for r in folds}) == 1


def test_large_search_learns_from_all_rows(spark, monkeypatch):
    # Made-up limit: the training sets of this small table count as too large for one task.
    monkeypatch.setattr(TR.T, "FIT_ROWS", 100)
    learnt = []
    monkeypatch.setattr(TR.MD, "fit", lambda family, params, rows, n, fit=TR.MD.fit: learnt.append((rows.count(), n)) or fit(family, params, rows, n))
    grid = _small_grid(spark).where("family = 'logistic_regression' or param = 'max_depth' or family = 'boosted_trees' and param <> 'n_estimators'")
    grid = grid.unionByName(spark.sql("SELECT explode(array('random_forest', 'boosted_trees')) family, 0 family_order, 'n_estimators' param, array('2') param_values"))
    folds = TR.cv_scores(spark, data_dir("sf0.001"), grid).collect()
    areas = [r["roc_auc"] for r in folds if (r["family"], r["candidate"]) != ("logistic_regression", 2)]
    assert len(folds) == 6 * 5 and len(areas) == 5 * 5 and min(areas) > 0.5
    assert {n for pair in learnt for n in pair} == {r["n_train"] for r in folds}


@pytest.mark.parametrize("family", ["logistic_regression", "random_forest", "boosted_trees"])
def test_every_family_is_served_as_saved(spark, scratch_dir, family):
    exams = TR.labelled(spark, data_dir("odd"))
    prep, n = TR.Preprocessor.fit(exams), exams.count()
    params = {} if family == "logistic_regression" else {"n_estimators": "7", "max_depth": "4"}
    bundle = TR.ModelBundle(prep, TR.refit(family, params, prep, exams, n))
    bundle.save(spark, scratch_dir)
    before, after = ({r["exam_id"]: r["probability"] for r in b.score(exams).collect()}
                     for b in (bundle, TR.ModelBundle.load(spark, scratch_dir)))
    assert before == after and len(before) == n


def test_equal_means_rank_by_candidate_number(spark):
    # Made-up fold scores: candidates 0 and 1 tie below candidate 2.
    folds = spark.createDataFrame([("f", c, k, a) for c, a in ((1, 0.5), (0, 0.5), (2, 0.75)) for k in range(5)],
                                  "family string, candidate int, fold int, roc_auc double")
    cands = spark.sql("SELECT 'f' family, 1 family_order, CAST(id AS INT) candidate, map('a', 'b') params FROM range(3)")
    assert {r["candidate"]: r["rank"] for r in TR.rank_candidates(folds, cands).collect()} == {2: 1, 0: 2, 1: 3}


def test_patients_stay_in_one_fold(spark):
    rows = TR.patient_cross_validation(spark, data_dir("sf0.001")).collect()
    folds = {(r["patient_id"], r["fold"]) for r in rows}
    assert len(folds) == len({patient for patient, _ in folds}) and {fold for _, fold in folds} == set(range(5))
    sick, well = ([r["probability"] for r in rows if r["target"] == y] for y in (1, 0))
    assert sum(a > b for a in sick for b in well) > 0.75 * len(sick) * len(well)
