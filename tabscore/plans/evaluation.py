"""Evaluate registered linear models on the labelled exams.

The labelled exams are de-duplicated once; scoring is a projection with the model compiled
into an expression; every metric is an aggregate over the scored rows. The score used for
ranking metrics is the probability rounded to 10 places, so that ties are stable across
engines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.functions.labels import decode_label, probability_text, round_probability
from tabscore.operators import metrics as M
from tabscore.operators.linear_model import (MAX_MODELS, load_terms, predicted_class, production_model_name,
                                             score_with_model, score_with_models)
from tabscore.operators.prepare import labelled_exams
from tabscore.sources.tables import read_table
from tabscore.spec import CLASS_NAMES, EXAM_SPEC

SCORE_PLACES = 10


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct labelled exams with NaN features as NULL and the binary target."""
    return labelled_exams(read_table(spark, folder, "exam_records"), EXAM_SPEC)


def scored_exams(spark: SparkSession, folder: str, model_name: str | None = None) -> DataFrame:
    """Labelled exams with probability, predicted class and ranking score under one model."""
    registry = read_table(spark, folder, "model_registry")
    name = model_name or production_model_name(registry)
    terms = load_terms(read_table(spark, folder, "model_terms"), [name])[name]
    scored = score_with_model(labelled(spark, folder), terms)
    return scored.select("*", F.lit(name).alias("model_name"),
                         predicted_class(F.col("probability")).alias("prediction"),
                         F.round("probability", SCORE_PLACES).alias("score"))


def scored_by_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled exams scored by every model that has linear terms."""
    terms_df = read_table(spark, folder, "model_terms")
    names = [r[0] for r in terms_df.select("model_name").distinct().limit(MAX_MODELS + 1).collect()]
    terms = load_terms(terms_df, names)
    scored = score_with_models(labelled(spark, folder).select("exam_id", "target", *EXAM_SPEC.features), terms)
    return scored.select("*", predicted_class(F.col("probability")).alias("prediction"),
                         F.round("probability", SCORE_PLACES).alias("score"))


def predict_proba(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of disease for every labelled exam under the production model."""
    return scored_exams(spark, folder).select("exam_id", "probability")


def predict_class(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class (1 only when the probability is strictly above 0.5) for every exam."""
    return scored_exams(spark, folder).select("exam_id", "probability", "prediction")


def round_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities rounded to four places, as numbers and as four-decimal text."""
    s = scored_exams(spark, folder)
    return s.select("exam_id", round_probability(F.col("probability")).alias("rounded"),
                    probability_text(F.col("probability")).alias("text"))


def decode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled exam's target with its display name."""
    return labelled(spark, folder).select("exam_id", "target", decode_label(F.col("target")).alias("label"))


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return M.with_ratios(M.confusion_counts(scored_exams(spark, folder), ["model_name"]))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The four actual-by-predicted cells of the production model, empty ones included."""
    counts = M.confusion_counts(scored_exams(spark, folder), [])
    return M.confusion_cells(counts, [], CLASS_NAMES)


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return _counts(spark, folder).select("model_name", "n", "accuracy")


def precision(spark: SparkSession, folder: str) -> DataFrame:
    return _counts(spark, folder).select("model_name", "tp", "fp", "precision")


def recall(spark: SparkSession, folder: str) -> DataFrame:
    return _counts(spark, folder).select("model_name", "tp", "fn", "recall")


def f1_score(spark: SparkSession, folder: str) -> DataFrame:
    return _counts(spark, folder).select("model_name", "f1_score")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of the production model with its class counts."""
    return M.roc_auc(scored_exams(spark, folder), ["model_name"], "target", "score")


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points of the production model, collinear interior points dropped."""
    return M.roc_curve(scored_exams(spark, folder), [], "target", "score")


def auc_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Per clinic site: exams, positives, mean probability and ROC AUC of the production model."""
    s = scored_exams(spark, folder).select("site", "target", "probability", "score").persist()
    auc = M.roc_auc(s, ["site"], "target", "score").select("site", "roc_auc")
    per_site = s.groupBy("site").agg(F.count(F.lit(1)).alias("n"),
                                     F.count_if(F.col("target") == 1).alias("positives"),
                                     F.avg("probability").alias("mean_probability"))
    return per_site.join(auc, "site").select("site", "n", "positives", "mean_probability", "roc_auc")


def evaluate_registered_models(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1 and ROC AUC of every linear model."""
    # Scored once and reused by both aggregates: the compiled models are a wide projection.
    s = scored_by_all_models(spark, folder).select("model_name", "target", "prediction", "score").persist()
    counts = M.with_ratios(M.confusion_counts(s, ["model_name"]))
    auc = M.roc_auc(s, ["model_name"], "target", "score").select("model_name", "roc_auc")
    return counts.drop("n").join(auc, "model_name")


def leaderboard(spark: SparkSession, folder: str, metric: str = "roc_auc") -> DataFrame:
    """Linear models ranked by ``metric`` on labelled exams, best first.

    Ties go to the earlier registration, then the name; a NULL metric ranks last.
    """
    ev = evaluate_registered_models(spark, folder)
    reg = read_table(spark, folder, "model_registry").select("model_name", "stage", "family", "registered_ts")
    # One row per model: the table is bounded by MAX_MODELS, so a global window is harmless.
    w = Window.orderBy(F.col(metric).desc_nulls_last(), F.col("registered_ts").asc_nulls_last(),
                       F.col("model_name"))
    return ev.join(reg, "model_name", "left").select("*", F.row_number().over(w).alias("rank"))


def leaderboard_table(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboard(spark, folder).select("model_name", "stage", "roc_auc", "accuracy", "rank")


def select_champion(spark: SparkSession, folder: str, metric: str = "roc_auc",
                    columns: tuple[str, ...] = ("model_name", "family", "roc_auc")) -> DataFrame:
    """The single model ranked first by ``metric``, with these ``columns`` of the leaderboard."""
    return leaderboard(spark, folder, metric).filter(F.col("rank") == 1).select(*columns)


# SQL statements of the same results over the tables as named views, used as independent
# checks of the jobs above. The model is joined term by term rather than compiled.
_FEATURES = ", ".join(EXAM_SPEC.features)
_CLEAN = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in EXAM_SPEC.features)
LABELLED_EXAMS_SQL = f"""
labelled AS (
  SELECT exam_id, site, {_CLEAN}, CASE WHEN num > 0 THEN 1 ELSE 0 END AS target
  FROM (SELECT *, row_number() OVER (PARTITION BY exam_id ORDER BY exam_id) AS rn FROM exam_records)
  WHERE rn = 1)"""
SCORED_BY_MODEL_SQL = LABELLED_EXAMS_SQL + f""",
wide AS (SELECT exam_id, {_FEATURES} FROM labelled),
long AS (
  SELECT * FROM wide UNPIVOT INCLUDE NULLS (x FOR feature IN ({_FEATURES}))),
contrib AS (
  SELECT t.model_name, l.exam_id,
         sum(CASE WHEN t.term = 'numeric' THEN t.weight * (coalesce(l.x, t.fill) - t.center) / t.scale
                  WHEN coalesce(l.x, t.fill) = t.level THEN t.weight ELSE 0 END) AS s
  FROM long l JOIN model_terms t ON t.feature = l.feature AND t.term IN ('numeric', 'category')
  GROUP BY ALL),
scored_all AS (
  SELECT c.model_name, c.exam_id, lb.site, lb.target,
         1 / (1 + exp(-(c.s + i.weight))) AS probability
  FROM contrib c JOIN model_terms i ON i.model_name = c.model_name AND i.term = 'intercept'
  JOIN labelled lb ON lb.exam_id = c.exam_id),
scored_m AS (
  SELECT *, CASE WHEN probability > 0.5 THEN 1 ELSE 0 END AS prediction,
         round(probability, 10) AS score FROM scored_all)"""
SCORED_SQL = SCORED_BY_MODEL_SQL + """,
production AS (
  SELECT model_name FROM model_registry WHERE stage = 'production'
  ORDER BY registered_ts DESC, model_name LIMIT 1),
scored AS (SELECT * FROM scored_m WHERE model_name = (SELECT model_name FROM production))"""
PREDICT_PROBA_SQL = f"WITH {SCORED_SQL} SELECT exam_id, probability FROM scored"
PREDICT_CLASS_SQL = f"WITH {SCORED_SQL} SELECT exam_id, probability, prediction FROM scored"
CONFUSION_MATRIX_SQL = f"""WITH {SCORED_SQL},
cells AS (SELECT a.actual, p.predicted FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT c.actual, c.predicted,
       CASE c.actual WHEN 0 THEN 'No disease' ELSE 'Disease' END AS actual_label,
       CASE c.predicted WHEN 0 THEN 'No disease' ELSE 'Disease' END AS predicted_label,
       (SELECT count(*) FROM scored s WHERE s.target = c.actual AND s.prediction = c.predicted) AS count
FROM cells c"""
_COUNTS_SQL = """counts AS (
  SELECT model_name, count(*) AS n,
         count(*) FILTER (WHERE target = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE target = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE target = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE target = 0 AND prediction = 0) AS tn
  FROM {src} GROUP BY model_name)"""
ACCURACY_SQL = f"WITH {SCORED_SQL}, {_COUNTS_SQL.format(src='scored')} " \
    "SELECT model_name, n, (tp + tn) / n AS accuracy FROM counts"
PRECISION_SQL = f"WITH {SCORED_SQL}, {_COUNTS_SQL.format(src='scored')} " \
    "SELECT model_name, tp, fp, coalesce(tp / nullif(tp + fp, 0), 0) AS precision FROM counts"
RECALL_SQL = f"WITH {SCORED_SQL}, {_COUNTS_SQL.format(src='scored')} " \
    "SELECT model_name, tp, fn, coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM counts"
F1_SCORE_SQL = f"WITH {SCORED_SQL}, {_COUNTS_SQL.format(src='scored')} " \
    "SELECT model_name, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score FROM counts"
# Pairwise definition of the AUC, computed from per-score class counts.
_AUC_SQL = """by_score AS (
  SELECT {g}, score, count(*) FILTER (WHERE target = 1) AS pos, count(*) FILTER (WHERE target = 0) AS neg
  FROM {src} GROUP BY ALL),
above AS (
  SELECT *, sum(pos) OVER (PARTITION BY {g} ORDER BY score DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pos_above FROM by_score),
auc AS (
  SELECT {g}, sum(pos) AS positives, sum(neg) AS negatives,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
           sum(neg::DOUBLE * (coalesce(pos_above, 0) + pos / 2.0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE)
         END AS roc_auc
  FROM above GROUP BY ALL)"""
ROC_AUC_SQL = f"WITH {SCORED_SQL}, {_AUC_SQL.format(g='model_name', src='scored')} " \
    "SELECT model_name, positives, negatives, roc_auc FROM auc"
AUC_BY_SITE_SQL = f"""WITH {SCORED_SQL}, {_AUC_SQL.format(g='site', src='scored')}
SELECT s.site, count(*) AS n, count(*) FILTER (WHERE target = 1) AS positives,
       avg(probability) AS mean_probability, any_value(a.roc_auc) AS roc_auc
FROM scored s JOIN auc a USING (site) GROUP BY s.site"""
ROC_CURVE_SQL = f"""WITH {SCORED_SQL},
by_score AS (
  SELECT score, count(*) FILTER (WHERE target = 1) AS pos, count(*) FILTER (WHERE target = 0) AS neg
  FROM scored GROUP BY score),
cum AS (
  SELECT score, pos, neg,
         sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
         lead(pos) OVER (ORDER BY score DESC) AS npos, lead(neg) OVER (ORDER BY score DESC) AS nneg,
         row_number() OVER (ORDER BY score DESC) AS i FROM by_score),
kept AS (
  SELECT * FROM cum WHERE i = 1 OR npos IS NULL OR NOT (npos = pos AND nneg = neg)),
tot AS (SELECT sum(pos) AS p, sum(neg) AS n FROM by_score),
pts AS (
  SELECT 0 AS point, 'Infinity'::DOUBLE AS threshold, 0 AS tp, 0 AS fp
  UNION ALL
  SELECT row_number() OVER (ORDER BY score DESC), score, tp, fp FROM kept)
SELECT point, threshold, CASE WHEN n > 0 THEN fp / n END AS fpr, CASE WHEN p > 0 THEN tp / p END AS tpr
FROM pts, tot"""
EVALUATE_REGISTERED_MODELS_SQL = f"""WITH {SCORED_BY_MODEL_SQL}, {_COUNTS_SQL.format(src='scored_m')},
{_AUC_SQL.format(g='model_name', src='scored_m')}
SELECT c.model_name, tp, fp, fn, tn, (tp + tn) / n AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score, a.roc_auc
FROM counts c JOIN auc a USING (model_name)"""
LEADERBOARD_SQL = f"""WITH {SCORED_BY_MODEL_SQL}, {_COUNTS_SQL.format(src='scored_m')},
{_AUC_SQL.format(g='model_name', src='scored_m')}
SELECT c.model_name, r.stage, a.roc_auc, (tp + tn) / n AS accuracy,
       row_number() OVER (ORDER BY a.roc_auc DESC NULLS LAST, r.registered_ts NULLS LAST, c.model_name) AS rank
FROM counts c JOIN auc a USING (model_name) LEFT JOIN model_registry r USING (model_name)"""
SELECT_CHAMPION_SQL = f"""WITH lb AS ({LEADERBOARD_SQL})
SELECT lb.model_name, r.family, lb.roc_auc FROM lb LEFT JOIN model_registry r USING (model_name)
WHERE rank = 1"""
DECODE_LABEL_SQL = f"""WITH {LABELLED_EXAMS_SQL}
SELECT exam_id, target, CASE target WHEN 0 THEN 'No disease' WHEN 1 THEN 'Disease' END AS label FROM labelled"""
ROUND_PROBABILITY_SQL = f"""WITH {SCORED_SQL}
SELECT exam_id, round(probability, 4) AS rounded, printf('%.4f', round(probability, 4)) AS text FROM scored"""
