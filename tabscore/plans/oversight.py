"""Watch the production model: drift of its inputs, calibration, explanations, and rivals beside it.

All jobs score with registered linear models compiled into expressions. Exams and requests count
once, however often their copies repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.operators import metrics as M
from tabscore.operators import requests as R
from tabscore.operators.linear_model import load_terms, logit_expr, predicted_class, probability_expr, production_model_name
from tabscore.operators.ordered import running_totals_desc
from tabscore.operators.prepare import distinct_by_key
from tabscore.operators.preprocess import value_counts
from tabscore.plans import evaluation as EV
from tabscore.plans import scoring as SC
from tabscore.sources.tables import job_folder, read_table
from tabscore.spec import FEATURE_ORDER, NUMERIC

# Distance between two distributions above which a feature has drifted, chance aside.
DRIFT_LIMIT = 0.1


def feature_drift(spark: SparkSession, folder: str, limit: float = DRIFT_LIMIT, out_dir: str | None = None) -> DataFrame:
    """Distance of each day's request values from the training exams, per feature.

    Numeric features are compared by the largest gap between the shares of values up to any x,
    categories by half the sum of differences in share. Between two values of a day only the
    training share moves, and it only grows, so the largest gap lies at one of the day's values or
    just below it: training totals are looked up there and never repeated per day.
    """
    path = f"{job_folder(spark, 'feature_drift', folder, out_dir)}/request_values"
    decoded = R.decoded(SC.distinct_requests(spark, folder), ["received_ts"])
    decoded.select(F.to_date("received_ts").alias("day"), *FEATURE_ORDER).write.mode("overwrite").parquet(path)
    requests = spark.read.parquet(path)
    exams = distinct_by_key(read_table(spark, folder, "exam_records"), "exam_id")

    days = value_counts(requests, FEATURE_ORDER, ("day",)).persist()
    training = value_counts(exams, FEATURE_ORDER).withColumnRenamed("cnt", "trained")
    known = training.unionByName(days.select("feature", "value", F.lit(0).cast("bigint").alias("trained"))).groupBy("feature", "value").agg(
        F.sum("trained").alias("trained"))
    totals = training.groupBy("feature").agg(F.sum("trained").alias("all_trained"))
    known = running_totals_desc(known, ["feature"], "value", ["trained"]).join(F.broadcast(totals), "feature")
    sizes = days.groupBy("day", "feature").agg(F.sum("cnt").alias("filled"))
    both = running_totals_desc(days, ["day", "feature"], "value", ["cnt"]).join(sizes, ["day", "feature"]).join(
        known.select("feature", "value", "trained", "cum_trained", "all_trained"), ["feature", "value"])

    share, trained = F.col("cnt") / F.col("filled"), F.col("trained") / F.col("all_trained")
    # Shares of values at or above this one, and above it: the gaps are those of the shares below.
    from_here = F.abs(F.col("cum_cnt") / F.col("filled") - F.col("cum_trained") / F.col("all_trained"))
    beyond = F.abs((F.col("cum_cnt") - F.col("cnt")) / F.col("filled") - (F.col("cum_trained") - F.col("trained")) / F.col("all_trained"))
    distances = both.groupBy("day", "feature").agg(
        F.max(F.greatest(from_here, beyond)).alias("gap"), ((F.sum(F.abs(share - trained)) + 1 - F.sum(trained)) / 2).alias("moved"))

    n_exams = exams.agg(F.count(F.lit(1)).alias("exams")).withColumn("k", F.lit(0))
    features = F.explode(F.array(*[F.lit(c) for c in FEATURE_ORDER])).alias("feature")
    rows = requests.groupBy("day").agg(F.count(F.lit(1)).alias("requests")).select("day", "requests", features, F.lit(0).alias("k"))
    rows = rows.join(F.broadcast(n_exams), "k").join(F.broadcast(totals), "feature", "left").join(sizes, ["day", "feature"], "left").join(
        distances, ["day", "feature"], "left")
    distance = F.when(F.col("feature").isin(*NUMERIC), F.col("gap")).otherwise(F.col("moved"))
    return rows.select(
        "day", "feature", "requests", (1 - F.coalesce("filled", F.lit(0)) / F.col("requests")).alias("missing_share"),
        F.try_divide(F.col("exams") - F.coalesce("all_trained", F.lit(0)), F.col("exams")).alias("training_missing_share"), distance.alias("distance"),
        F.coalesce(distance > limit + 1 / F.sqrt("filled"), F.lit(False)).alias("drifted"))


def site_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against observed disease rate per site and probability decile of the site.

    Exams are first counted per distinct score, so tied exams share a decile and a busy site is
    ranked in parallel.
    """
    by_score = EV.scored_exams(spark, folder).groupBy("site", "score").agg(
        F.count(F.lit(1)).alias("n"), F.sum("target").alias("positives"), F.sum("probability").alias("predicted")).persist()
    sites = by_score.groupBy("site").agg(F.sum("n").alias("exams"))
    ranked = running_totals_desc(by_score, ["site"], "score", ["n"]).join(sites, "site")
    decile = F.expr("1 + (10 * (exams - cum_n)) div exams").cast("int").alias("decile")
    return ranked.groupBy("site", decile).agg(
        F.sum("n").alias("n"), F.sum("positives").alias("positives"), F.sum("predicted").alias("predicted")).select(
        "site", "decile", "n", "positives", (F.col("predicted") / F.col("n")).alias("predicted_rate"),
        (F.col("positives") / F.col("n")).alias("observed_rate"))


def patient_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's exams in time with the change of risk since the visit before.

    An exam without a time has no place in the sequence and keeps only its probability.
    """
    exams = EV.scored_exams(spark, folder).select("patient_id", "exam_id", "exam_ts", "probability")
    dated = F.col("exam_ts").isNotNull()
    w = Window.partitionBy("patient_id", dated).orderBy("exam_ts", "exam_id")
    placed = exams.select("*", F.when(dated, F.row_number().over(w)).alias("visit"),
                          F.when(dated, F.lag("probability").over(w)).alias("previous_probability"),
                          F.when(dated, F.lag("exam_ts").over(w)).alias("_before"))
    days = (F.unix_micros("exam_ts") - F.unix_micros("_before")) / 86_400_000_000
    return placed.select("patient_id", "exam_id", "exam_ts", "visit", "probability", "previous_probability",
                         (F.col("probability") - F.col("previous_probability")).alias("change"), days.alias("days_since_previous"))


def champion_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Difference of each model's ROC AUC from production's, with its sampling error.

    An exam's placement is the share of the other class that it is ranked right against. Both
    models rank the same exams, so the error comes from the differences of placements per exam.
    """
    production = production_model_name(read_table(spark, folder, "model_registry"))
    scored = EV.scored_by_all_models(spark, folder).select("exam_id", "target", "model_name", "score").persist()
    counts = M.score_counts(scored, ["model_name"], "target", "score")
    totals = counts.groupBy("model_name").agg(F.sum("pos").alias("all_pos"), F.sum("neg").alias("all_neg"))
    ranks = running_totals_desc(counts, ["model_name"], "score", ["pos", "neg"]).join(F.broadcast(totals), "model_name")
    placement = F.when(F.col("target") == 1, F.try_divide(F.col("all_neg") - F.col("cum_neg") + F.col("neg") / 2, F.col("all_neg"))).otherwise(
        F.try_divide(F.col("cum_pos") - F.col("pos") / 2, F.col("all_pos")))
    placed = scored.join(ranks, ["model_name", "score"]).select("exam_id", "target", "model_name", placement.alias("placement"))
    # One array entry per model.
    exams = placed.groupBy("exam_id", "target").agg(
        F.collect_list(F.struct("model_name", "placement")).alias("models"),
        F.max(F.when(F.col("model_name") == production, F.col("placement"))).alias("production"))
    pairs = exams.select("target", "production", F.inline("models")).where(F.col("model_name") != production)
    ahead = F.col("placement") - F.col("production")
    sick, well = F.col("target") == 1, F.col("target") == 0
    sums = pairs.groupBy("model_name").agg(
        F.count_if(sick).alias("p"), F.count_if(well).alias("n"), F.avg(F.when(sick, F.col("placement"))).alias("area"),
        F.avg(F.when(sick, ahead)).alias("d"), F.var_samp(F.when(sick, ahead)).alias("v1"), F.var_samp(F.when(well, ahead)).alias("v0"))
    known = (F.col("p") > 1) & (F.col("n") > 1)
    error = F.sqrt(F.col("v1") / F.col("p") + F.col("v0") / F.col("n"))
    rows = sums.select("model_name", F.when(known, F.col("area")).alias("roc_auc"), F.when(known, F.col("d")).alias("difference"),
                       F.when(known, error).alias("standard_error"))
    low, high = (F.col("difference") + side * 1.96 * F.col("standard_error") for side in (-1, 1))
    return rows.select("*", low.alias("low"), high.alias("high"), ((low > 0) | (high < 0)).alias("differs"))


def _answered(spark: SparkSession, folder: str, job: str, out_dir: str | None) -> tuple[SC.ServingModel, DataFrame]:
    """The production model, and the requests that it answers, written once so that they are decoded once."""
    path = f"{job_folder(spark, job, folder, out_dir)}/checked_requests"
    SC.checked_requests(spark, folder, []).select("request_id", "failures", *FEATURE_ORDER).write.mode("overwrite").parquet(path)
    model = SC.serving_model(spark, folder)
    status = SC._score_columns(model, F.size("failures") == 0)[0]
    return model, spark.read.parquet(path).where(status == 200).drop("failures")


def explain_scores(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """How far each feature moves a request's logit from that of the average exam."""
    model, requests = _answered(spark, folder, "explain_scores", out_dir)
    parts = {c: logit_expr([t for t in model.terms or [] if t.feature == c]) for c in FEATURE_ORDER}
    means = EV.labelled(spark, folder).agg(*[F.avg(part).alias(c) for c, part in parts.items()]).collect()[0]
    rows = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"), (part - F.lit(means[c])).alias("contribution")) for c, part in parts.items()]
    return requests.select("request_id", F.inline(F.array(*rows)))


def shadow_scoring(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """What would change in the answered requests if another registered linear model were promoted."""
    model, requests = _answered(spark, folder, "shadow_scoring", out_dir)
    table = read_table(spark, folder, "model_terms")
    names = [r[0] for r in table.select("model_name").distinct().collect() if r[0] != model.name]
    rivals = spark.createDataFrame([(n,) for n in names], "model_name string")
    if not names or model.terms is None:
        none = [F.lit(0).cast("bigint").alias(c) for c in ("requests", "to_disease", "to_no_disease")]
        return rivals.select("*", *none, *[F.lit(None).cast("double").alias(c) for c in ("mean_change", "mean_abs_change", "max_abs_change")])
    terms = load_terms(table, names)
    scored = requests.select(probability_expr(model.terms).alias("production"), F.inline(F.array(
        *[F.struct(F.lit(n).alias("model_name"), probability_expr(terms[n]).alias("p")) for n in names])))
    finite = ~F.isnan("p") & (F.abs("p") != float("inf"))
    before, after = predicted_class(F.col("production")), predicted_class(F.col("p"))
    change = F.when(finite, F.col("p") - F.col("production"))
    sums = scored.groupBy("model_name").agg(
        F.count(change).alias("requests"), F.count_if(finite & (before < after)).alias("to_disease"),
        F.count_if(finite & (before > after)).alias("to_no_disease"), F.avg(change).alias("mean_change"),
        F.avg(F.abs(change)).alias("mean_abs_change"), F.max(F.abs(change)).alias("max_abs_change"))
    return rivals.join(sums, "model_name", "left").fillna(0, ["requests", "to_disease", "to_no_disease"])


# SQL statements of the same results, used as independent checks.
SITE_CALIBRATION_SQL = f"""WITH {EV.SCORED_SQL},
ranked AS (
  SELECT site, target, probability, rank() OVER (PARTITION BY site ORDER BY score) - 1 AS lower,
         count(*) OVER (PARTITION BY site) AS exams
  FROM scored)
SELECT site, (1 + 10 * lower // exams)::INT AS decile, count(*) AS n, sum(target) AS positives,
       avg(probability) AS predicted_rate, avg(target) AS observed_rate
FROM ranked GROUP BY ALL"""
PATIENT_HISTORY_SQL = f"""WITH {EV.SCORED_SQL},
visits AS (
  SELECT DISTINCT ON (exam_id) exam_id, patient_id, exam_ts FROM exam_records),
dated AS (
  SELECT exam_id, row_number() OVER w AS visit, lag(probability) OVER w AS previous_probability, lag(exam_ts) OVER w AS before
  FROM visits JOIN scored USING (exam_id) WHERE exam_ts IS NOT NULL
  WINDOW w AS (PARTITION BY patient_id ORDER BY exam_ts, exam_id))
SELECT patient_id, exam_id, exam_ts, visit, probability, previous_probability,
       probability - previous_probability AS change, (epoch_us(exam_ts) - epoch_us(before)) / 86400e6 AS days_since_previous
FROM visits JOIN scored USING (exam_id) LEFT JOIN dated USING (exam_id)"""
# Placements by their definition: every exam is compared with every exam of the other class.
CHAMPION_MARGIN_SQL = f"""WITH {EV.SCORED_SQL},
placed AS (
  SELECT a.model_name, a.exam_id, a.target,
         avg(CASE WHEN a.score = b.score THEN 0.5 WHEN (a.score > b.score) = (a.target = 1) THEN 1 ELSE 0 END) AS placement
  FROM scored_m a JOIN scored_m b ON a.model_name = b.model_name AND a.target <> b.target GROUP BY ALL),
pairs AS (
  SELECT m.model_name, m.target, m.placement, m.placement - p.placement AS ahead
  FROM placed m JOIN placed p USING (exam_id)
  WHERE p.model_name = (SELECT model_name FROM production) AND m.model_name <> p.model_name),
sums AS (
  SELECT model_name, avg(placement) FILTER (WHERE target = 1) AS roc_auc, avg(ahead) FILTER (WHERE target = 1) AS difference,
         sqrt(var_samp(ahead) FILTER (WHERE target = 1) / count(*) FILTER (WHERE target = 1)
              + var_samp(ahead) FILTER (WHERE target = 0) / count(*) FILTER (WHERE target = 0)) AS standard_error
  FROM pairs GROUP BY model_name)
SELECT *, difference - 1.96 * standard_error AS low, difference + 1.96 * standard_error AS high,
       abs(difference) > 1.96 * standard_error AS differs
FROM sums"""
