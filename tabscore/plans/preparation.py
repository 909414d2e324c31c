"""Row preparation and preprocessing jobs over the labelled exams.

Fit rows are a deterministic subset of the labelled exams chosen by the caller (by default
``exam_id % 5 <> 0``); statistics come from them only and are applied unchanged to every
exam, so evaluation rows never leak into the fitted values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.operators import split as S
from tabscore.operators.prepare import (MissingColumnsError, attach_labels, binarize_target, labelled_exams,
                                        require_columns_report, select_features)
from tabscore.operators.preprocess import Preprocessor, fit_stats
from tabscore.sources.tables import job_folder, read_table
from tabscore.spec import EXAM_SPEC, FEATURE_ORDER, FILE_COLUMNS

SEED = 42


def default_fit_rows(df: DataFrame) -> Column:
    """The held-in rows used for fitting preprocessing statistics: ``exam_id % 5 <> 0``."""
    return F.col("exam_id") % 5 != 0


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_exams(read_table(spark, folder, "exam_records"), EXAM_SPEC)


def fitted(spark: SparkSession, folder: str) -> tuple[DataFrame, Preprocessor]:
    exams = labelled(spark, folder)
    return exams, Preprocessor.fit(exams.filter(default_fit_rows(exams)), EXAM_SPEC)


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric features with missing values replaced by the exact fit-row median."""
    exams, prep = fitted(spark, folder)
    return exams.select("exam_id", *prep.median_filled())


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Median-filled numeric features centred and scaled by fit-row mean and population deviation."""
    exams, prep = fitted(spark, folder)
    return exams.select("exam_id", *prep.standardized())


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical features with missing values replaced by the fit-row mode."""
    exams, prep = fitted(spark, folder)
    return exams.select("exam_id", *prep.mode_filled())


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Long form of the one-hot blocks: one row per exam, categorical feature and fitted category."""
    exams, prep = fitted(spark, folder)
    cells = []
    for s in prep.categorical:
        filled = F.coalesce(prep._value(s.feature), F.lit(s.fill))
        cells += [F.struct(F.lit(s.feature).alias("feature"), F.lit(c).alias("category"),
                           F.when(filled == F.lit(c), 1.0).otherwise(0.0).alias("indicator"))
                  for c in s.categories]
    out = exams.select("exam_id", F.explode(F.array(*cells)).alias("c"))
    return out.select("exam_id", "c.feature", "c.category", "c.indicator")


def preprocess(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each exam's feature array (standardised numeric, then one-hot blocks) and its target.

    The fitted preprocessing is saved, and the exams are transformed with the saved copy.
    """
    exams, prep = fitted(spark, folder)
    path = f"{job_folder(spark, 'preprocess', folder, out_dir)}/preprocess"
    prep.save(spark, path)
    prep = Preprocessor.load(spark, path)
    return exams.select("exam_id", prep.feature_array().alias("features"), "target")


def preprocess_fit_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted statistics: one row per feature."""
    exams = labelled(spark, folder)
    return fit_stats(exams.filter(default_fit_rows(exams)), EXAM_SPEC)


def stratified_split(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Seeded 80/20 split with exact class quotas."""
    exams = labelled(spark, folder).select("exam_id", "target")
    return S.stratified_split(exams, "exam_id", "target", 0.2, seed).select("exam_id", "target", "is_test")


def stratified_folds(spark: SparkSession, folder: str, seed: int = SEED, n_folds: int = 5) -> DataFrame:
    """Five class-balanced folds over the training side of the split."""
    train = stratified_split(spark, folder, seed).filter(~F.col("is_test")).select("exam_id", "target")
    return S.stratified_folds(train, "exam_id", "target", n_folds, seed).select("exam_id", "target", "fold")


def binarize_target_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every exam row (copies kept) with the raw severity replaced by the binary target."""
    return binarize_target(read_table(spark, folder, "exam_records"), EXAM_SPEC)


def select_feature_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Key, numeric features, categorical features and target, in that order."""
    return select_features(labelled(spark, folder), EXAM_SPEC)


def attach_exam_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Features of some exams fully outer-joined with the severities of others, on exam_id.

    The two sides are cut from the distinct exams by disjoint key rules so both one-sided
    cases occur.
    """
    exams = read_table(spark, folder, "exam_records").dropDuplicates(["exam_id"])
    features = exams.filter(F.col("exam_id") % 10 != 3).select("exam_id", *FEATURE_ORDER)
    labels = exams.filter(F.col("exam_id") % 10 != 7).select("exam_id", "num")
    return attach_labels(features, labels, "exam_id")


def require_exam_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Presence of every required exam column; fails naming all absent ones."""
    exams = read_table(spark, folder, "exam_records")
    report = require_columns_report(exams, FILE_COLUMNS)
    missing = [c for c in FILE_COLUMNS if c not in set(exams.columns)]
    if missing:
        raise MissingColumnsError(f"Missing required columns: {missing}")
    return report


# SQL statements of the same results, used as independent checks.
_NUM = EXAM_SPEC.numeric
_CAT = EXAM_SPEC.categorical
_CLEAN = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in EXAM_SPEC.features)
LABELLED_SQL = f"""labelled AS (
  SELECT exam_id, site, {_CLEAN}, CASE WHEN num > 0 THEN 1 ELSE 0 END AS target
  FROM (SELECT *, row_number() OVER (PARTITION BY exam_id) AS rn FROM exam_records) WHERE rn = 1),
fit AS (SELECT * FROM labelled WHERE exam_id % 5 <> 0)"""
_MED = ", ".join(f"median({c}) AS {c}" for c in _NUM)
_FILLED_NUM = ", ".join(f"coalesce(l.{c}, m.{c}) AS {c}" for c in _NUM)
IMPUTE_MEDIAN_SQL = f"""WITH {LABELLED_SQL}, med AS (SELECT {_MED} FROM fit)
SELECT l.exam_id, {_FILLED_NUM} FROM labelled l, med m"""
_MOMENTS = ", ".join(f"avg(f.{c}) AS m_{c}, CASE WHEN stddev_pop(f.{c}) = 0 THEN 1 ELSE stddev_pop(f.{c}) END AS s_{c}"
                     for c in _NUM)
STANDARDIZE_SQL = f"""WITH {LABELLED_SQL}, med AS (SELECT {_MED} FROM fit),
filled AS (SELECT l.exam_id, {_FILLED_NUM} FROM labelled l, med m),
mom AS (SELECT {_MOMENTS} FROM filled f WHERE exam_id % 5 <> 0)
SELECT exam_id, {", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in _NUM)} FROM filled, mom"""
_MODE_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c} AS value FROM fit WHERE {c} IS NOT NULL" for c in _CAT)
MODES_SQL = f"""cat_long AS ({_MODE_UNION}),
modes AS (
  SELECT feature, arg_max(value, (cnt, -value)) AS mode
  FROM (SELECT feature, value, count(*) AS cnt FROM cat_long GROUP BY ALL) GROUP BY feature)"""
_FILLED_CAT = ", ".join(f"coalesce(l.{c}, (SELECT mode FROM modes WHERE feature = '{c}')) AS {c}" for c in _CAT)
IMPUTE_MODE_SQL = f"""WITH {LABELLED_SQL}, {MODES_SQL}
SELECT l.exam_id, {_FILLED_CAT} FROM labelled l"""
ONE_HOT_SQL = f"""WITH {LABELLED_SQL}, {MODES_SQL},
filled AS (SELECT l.exam_id, {_FILLED_CAT} FROM labelled l),
fit_filled AS (SELECT * FROM filled WHERE exam_id % 5 <> 0),
cats AS ({" UNION ALL ".join(f"SELECT DISTINCT '{c}' AS feature, {c} AS category FROM fit_filled" for c in _CAT)}),
long AS (SELECT * FROM filled UNPIVOT (value FOR feature IN ({", ".join(_CAT)})))
SELECT long.exam_id, cats.feature, cats.category,
       CASE WHEN long.value = cats.category THEN 1.0 ELSE 0.0 END AS indicator
FROM long JOIN cats USING (feature)"""
SELECT_FEATURES_SQL = f"""WITH {LABELLED_SQL}
SELECT exam_id, {", ".join(EXAM_SPEC.features)}, target FROM labelled"""
BINARIZE_TARGET_SQL = f"""SELECT * EXCLUDE (num), CASE WHEN num > 0 THEN 1 ELSE 0 END AS target FROM exam_records"""
ATTACH_LABELS_SQL = f"""WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY exam_id) AS rn FROM exam_records) WHERE rn = 1)
SELECT coalesce(f.exam_id, l.exam_id) AS exam_id, {", ".join(f"f.{c}" for c in FEATURE_ORDER)}, l.num
FROM (SELECT exam_id, {", ".join(FEATURE_ORDER)} FROM d WHERE exam_id % 10 <> 3) f
FULL OUTER JOIN (SELECT exam_id, num FROM d WHERE exam_id % 10 <> 7) l ON f.exam_id = l.exam_id"""
REQUIRE_COLUMNS_SQL = "SELECT name AS \"column\", true AS present FROM (VALUES " + \
    ", ".join(f"('{c}')" for c in FILE_COLUMNS) + ") v(name)"
