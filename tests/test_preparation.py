"""Preprocessing, splitting and row preparation against SQL statements and their invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabscore.operators.preprocess import Preprocessor
from tabscore.plans import preparation as P
from tests.conftest import data_dir
from tests.oracle import check

CASES = [
    (P.impute_median, P.IMPUTE_MEDIAN_SQL),
    (P.standardize, P.STANDARDIZE_SQL),
    (P.impute_mode, P.IMPUTE_MODE_SQL),
    (P.one_hot, P.ONE_HOT_SQL),
    (P.select_feature_columns, P.SELECT_FEATURES_SQL),
    (P.binarize_target_rows, P.BINARIZE_TARGET_SQL),
    (P.attach_exam_labels, P.ATTACH_LABELS_SQL),
    (P.require_exam_columns, P.REQUIRE_COLUMNS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    check(job(spark, folder), folder, sql)


def test_select_features_column_order(spark):
    df = P.select_feature_columns(spark, data_dir("sf0.001"))
    assert df.columns == ["exam_id", "age", "trestbps", "chol", "thalach", "oldpeak", "sex", "cp", "fbs",
                          "restecg", "exang", "slope", "ca", "thal", "target"]


def test_missing_required_column_fails_naming_all(spark):
    from tabscore.operators.prepare import MissingColumnsError, require_columns
    df = spark.createDataFrame([(1, 2.0)], "exam_id bigint, age double")
    with pytest.raises(MissingColumnsError) as err:
        require_columns(df, ["age", "sex", "Cp"])
    assert "sex" in str(err.value) and "Cp" in str(err.value)


def test_exact_median_even_and_odd_counts(spark):
    from tabscore.operators.preprocess import exact_medians
    rows = [(float(v), None) for v in (5, 1, 3, 3, 9, 7)] + [(None, float("nan")), (None, 2.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = {r["feature"]: r["median"] for r in exact_medians(df, ("a", "b")).collect()}
    assert got == {"a": 4.0, "b": 2.0}


def test_preprocess_roundtrip_and_width(spark, scratch_dir):
    folder = data_dir("odd")
    exams, prep = P.fitted(spark, folder)
    prep.save(spark, f"{scratch_dir}/prep")
    again = Preprocessor.load(spark, f"{scratch_dir}/prep")
    a = exams.select("exam_id", prep.feature_array().alias("f")).collect()
    b = {r["exam_id"]: r["f"] for r in exams.select("exam_id", again.feature_array().alias("f")).collect()}
    assert all(r["f"] == b[r["exam_id"]] for r in a)
    assert {len(r["f"]) for r in a} == {prep.width()}


def test_fit_stats_ignore_non_fit_rows(spark):
    folder = data_dir("sf0.001")
    base = P.preprocess_fit_stats(spark, folder).collect()
    exams = P.labelled(spark, folder)
    changed = exams.withColumn("age", F.when(F.col("exam_id") % 5 == 0, F.lit(999.0)).otherwise(F.col("age")))
    from tabscore.operators.preprocess import fit_stats
    again = fit_stats(changed.filter(P.default_fit_rows(changed))).collect()
    assert sorted(map(tuple, base)) == sorted(map(tuple, again))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stratified_split_quotas(spark, scale):
    import math
    df = P.stratified_split(spark, data_dir(scale))
    rows = df.collect()
    n = len(rows)
    n_test = math.ceil(0.2 * n)
    assert sum(r["is_test"] for r in rows) == n_test
    by_class = {}
    for r in rows:
        by_class.setdefault(r["target"], []).append(r)
    n_train = n - n_test
    for c, rs in by_class.items():
        train = sum(not r["is_test"] for r in rs)
        assert abs(train - n_train * len(rs) / n) < 1
    again = {r["exam_id"]: r["is_test"] for r in df.repartition(3).collect()}
    assert all(again[r["exam_id"]] == r["is_test"] for r in rows)


def test_folds_balanced(spark):
    rows = P.stratified_folds(spark, data_dir("sf0.001")).collect()
    sizes = [sum(r["fold"] == f for r in rows) for f in range(5)]
    assert max(sizes) - min(sizes) <= 1
    for c in (0, 1):
        cs = [sum(r["fold"] == f and r["target"] == c for r in rows) for f in range(5)]
        assert max(cs) - min(cs) <= 1
