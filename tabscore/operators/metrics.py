"""Evaluation aggregates over any table of (label, prediction, score) rows.

All metrics take optional grouping columns, so one job evaluates many models, folds or
sites. Confusion counts and the ratios built on them are one hash aggregate with map-side
partial sums. ROC curves and exact AUC first collapse rows to one row per distinct score,
then take running counts in parallel buckets (see :mod:`tabscore.operators.ordered`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscore.operators.ordered import descending_bucket, number_rows_desc, quantile_cuts, running_totals_desc


def _safe_ratio(num: Column, den: Column, zero_value: float | None = 0.0) -> Column:
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    return ratio if zero_value is None else F.coalesce(ratio, F.lit(zero_value))


def confusion_counts(df: DataFrame, groups: list[str], label: str = "target",
                     prediction: str = "prediction") -> DataFrame:
    """tp, fp, fn, tn and n per group (one aggregation, partial on the map side)."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*groups).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count(F.lit(1)).alias("n"))


def with_ratios(counts: DataFrame) -> DataFrame:
    """Accuracy (NULL on no rows), precision, recall and F1 (0 on a zero denominator)."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        "*",
        _safe_ratio(tp + tn, F.col("n"), None).alias("accuracy"),
        _safe_ratio(tp, tp + fp).alias("precision"),
        _safe_ratio(tp, tp + fn).alias("recall"),
        _safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1_score"))


def confusion_cells(counts: DataFrame, groups: list[str], class_names: dict[int, str]) -> DataFrame:
    """The four (actual, predicted) cells per group, empty cells included, with display names."""
    names = F.create_map(*[x for k, v in sorted(class_names.items()) for x in (F.lit(k), F.lit(v))])
    cells = counts.select(*groups, F.explode(F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("count")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("count")),
    )).alias("c"))
    return cells.select(*groups, F.col("c.actual").alias("actual"), F.col("c.predicted").alias("predicted"),
                        F.try_element_at(names, F.col("c.actual")).alias("actual_label"),
                        F.try_element_at(names, F.col("c.predicted")).alias("predicted_label"),
                        F.col("c.count").cast("bigint").alias("count"))


def score_counts(df: DataFrame, groups: list[str], label: str, score: str) -> DataFrame:
    """Positives and negatives per group and distinct score."""
    return df.groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"))


def roc_auc(df: DataFrame, groups: list[str], label: str = "target", score: str = "score") -> DataFrame:
    """Exact AUC per group, tied scores counting half; NULL when a class is absent.

    ``sum(neg * (pos_above + pos / 2)) / (P * N)`` over distinct scores, in doubles. Positives in higher
    buckets are added to a bucket's sums, not to each of its scores. Buckets are cut at quantiles of the
    rows, so that the counts per score are made only once.
    """
    cuts = quantile_cuts(df, score)
    counts = score_counts(df, groups, label, score).withColumn("_bucket", descending_bucket(F.col(score), cuts))
    run = running_totals_desc(counts, [*groups, "_bucket"], score, ["pos"], cuts=[])
    pairs = F.col("neg").cast("double") * ((F.col("cum_pos") - F.col("pos")).cast("double")
                                           + F.col("pos").cast("double") / 2.0)
    # A bucket's sums are finished after the sort, by its level from below: tasks that sort keep one table of sums, not two.
    levels = run.groupBy(*groups, (F.lit(len(cuts)) - F.col("_bucket")).alias("_level")).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.sum(pairs).alias("_pairs"))
    higher = Window.partitionBy(*groups).orderBy(F.desc("_level")).rowsBetween(Window.unboundedPreceding, -1)
    above = F.coalesce(F.sum("pos").over(higher), F.lit(0)).cast("double")
    agg = levels.withColumn("_pairs", F.col("_pairs") + F.col("neg").cast("double") * above).groupBy(*groups).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum("_pairs").alias("_pairs"))
    denom = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*groups, "positives", "negatives",
                      F.when(denom > 0, F.col("_pairs") / denom).alias("roc_auc"))


def roc_curve(df: DataFrame, groups: list[str], label: str = "target", score: str = "score",
              drop_intermediate: bool = True) -> DataFrame:
    """ROC points per group: (point, threshold, fpr, tpr), starting at (0, 0) with +inf.

    Thresholds are the distinct scores in descending order; a row counts as positive when
    its score is at or above the threshold. With ``drop_intermediate`` an interior point is
    dropped when both running counts have zero second difference there.
    """
    counts = score_counts(df, groups, label, score)
    run = running_totals_desc(counts, groups, score, ["pos", "neg"], lead_cols=["pos", "neg"])
    first = (F.col("cum_pos") == F.col("pos")) & (F.col("cum_neg") == F.col("neg"))
    last = F.col("next_pos").isNull()
    straight = (F.col("next_pos") == F.col("pos")) & (F.col("next_neg") == F.col("neg"))
    keep = first | last | ~straight if drop_intermediate else F.lit(True)
    kept = run.filter(keep).select(*groups, score, F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"))
    numbered = number_rows_desc(kept, groups, score, "point", start=1)
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    origin = totals.select(*groups, F.lit(0).alias("point"), F.lit(float("inf")).alias("threshold"),
                           F.lit(0).cast("bigint").alias("tp"), F.lit(0).cast("bigint").alias("fp"))
    points = numbered.select(*groups, "point", F.col(score).cast("double").alias("threshold"),
                             F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"))
    both = origin.unionByName(points)
    allp = both.join(totals, on=groups, how="inner") if groups else _attach_totals(both, totals)
    return allp.select(*groups, F.col("point").cast("int").alias("point"), "threshold",
                       F.try_divide(F.col("fp").cast("double"), F.col("N").cast("double")).alias("fpr"),
                       F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("tpr"))


def _attach_totals(points: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the one-row class totals to ungrouped points through a constant key."""
    k = F.lit(0).alias("_k")
    return points.select("*", k).join(F.broadcast(totals.select("*", k)), on="_k").drop("_k")
