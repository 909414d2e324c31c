"""Training jobs: fit the three model families and tune them by cross-validation.

Preprocessing is always fitted on the rows a model is trained on (the fit rows, the training
side of the split, or the four training folds of a cross-validation round), so evaluation
rows never leak into any statistic. Single fits are MLlib jobs. A search fits the models of all
folds and candidates together (:mod:`tabscore.operators.trees`) while a training set fits in one
task, and else one by one with MLlib. Every fit learns from all rows of its training set.
"""

from __future__ import annotations

import logging
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.operators import metrics as M
from tabscore.operators import models as MD
from tabscore.operators import split as S
from tabscore.operators import trees as T
from tabscore.operators.prepare import labelled_exams
from tabscore.operators.preprocess import Preprocessor
from tabscore.sources.tables import job_folder, output_root, read_table
from tabscore.spec import EXAM_SPEC

SEED = 42
N_FOLDS = 5
# Folds scored at a time: the driver holds the models of each.
SCORE_THREADS = 3
# Rows of a training partition: about 50 MB of feature vectors.
ROWS_PER_TASK = 200_000
LOG = logging.getLogger(__name__)


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_exams(read_table(spark, folder, "exam_records"), EXAM_SPEC)


def vectors(prep: Preprocessor, df: DataFrame) -> DataFrame:
    """exam_id, label (double) and the feature vector."""
    return prep.transform(df, ["exam_id", F.col("target").cast("double").alias("label")], as_vector=True)


def fit_holdout(spark: SparkSession, folder: str, family: str, params: dict | None = None):
    """Fit preprocessing and a model on rows with exam_id % 5 <> 0; return (prep, model, held-out vectors)."""
    exams = labelled(spark, folder)
    train_rows = exams.filter(F.col("exam_id") % 5 != 0)
    prep = Preprocessor.fit(train_rows)
    train = vectors(prep, train_rows).cache()
    model = MD.fit(family, params or {}, train)
    return prep, model, vectors(prep, exams.filter(F.col("exam_id") % 5 == 0))


def feature_names(prep: Preprocessor) -> list[str]:
    names = [s.feature for s in prep.numeric]
    for s in prep.categorical:
        names += [f"{s.feature}={c:g}" for c in s.categories]
    return names


def logistic_regression(spark: SparkSession, folder: str, c: float = 0.1) -> DataFrame:
    """Coefficients of the L2 logistic regression, the intercept at index -1."""
    prep, model, _ = fit_holdout(spark, folder, "logistic_regression", {"C": str(c)})
    rows = [(-1, "intercept", float(model.intercept))]
    rows += [(i, n, float(w)) for i, (n, w) in enumerate(zip(feature_names(prep), model.coefficients.toArray()))]
    return spark.createDataFrame(rows, "index int, name string, coefficient double")


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out probabilities of a 100-tree, depth-5 Gini forest."""
    _, model, held = fit_holdout(spark, folder, "random_forest")
    return MD.score(model, held, ["exam_id"])


def boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out probabilities of 100 rounds of depth-3 boosted trees at rate 0.05."""
    _, model, held = fit_holdout(spark, folder, "boosted_trees")
    return MD.score(model, held, ["exam_id"])


class ModelBundle:
    """Preprocessing statistics and a fitted model of any family, saved and loaded as one folder."""

    def __init__(self, prep: Preprocessor, model):
        self.prep, self.model = prep, model

    def save(self, spark: SparkSession, path: str) -> None:
        self.prep.save(spark, f"{path}/preprocess")
        grown = isinstance(self.model, T.Trees)
        if grown:
            self.model.save(spark, f"{path}/trees")
        else:
            PipelineModel([self.model]).write().overwrite().save(f"{path}/classifier")
        spark.createDataFrame([("trees" if grown else "classifier",)], "part string").coalesce(1).write.mode("overwrite").text(f"{path}/kind")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelBundle:
        grown = spark.read.text(f"{path}/kind").collect()[0][0] == "trees"
        model = T.Trees.load(spark, f"{path}/trees") if grown else PipelineModel.load(f"{path}/classifier")
        return cls(Preprocessor.load(spark, f"{path}/preprocess"), model)

    def score(self, raw: DataFrame, keep: tuple[str, ...] = ("exam_id",)) -> DataFrame:
        """Score raw exam rows (NULLs and NaN included): ``keep``, probability, prediction."""
        if not isinstance(self.model, T.Trees):
            return MD.score(self.model, self.prep.transform(raw, list(keep), as_vector=True), list(keep))
        p = T.probabilities(raw.sparkSession, {"model": self.model}, [("model", None)])[0]
        scored = self.prep.transform(raw, list(keep)).select(*keep, p.alias("probability"))
        return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def model_bundle(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit, save and reload the preprocessing-plus-classifier unit, scoring held-out raw exams."""
    prep, model, _ = fit_holdout(spark, folder, "logistic_regression")
    path = f"{job_folder(spark, 'model_bundle', folder, out_dir)}/model_bundle"
    ModelBundle(prep, model).save(spark, path)
    held = labelled(spark, folder).filter(F.col("exam_id") % 5 == 0)
    return ModelBundle.load(spark, path).score(held)


def split_exams(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    exams = labelled(spark, folder)
    return S.stratified_split(exams, "exam_id", "target", 0.2, seed)


def minimum_slice_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out metrics of an L2 logistic regression fitted on a stratified 80%."""
    split = split_exams(spark, folder).cache()
    train_rows = split.filter(~F.col("is_test"))
    prep = Preprocessor.fit(train_rows)
    model = MD.fit("logistic_regression", {"C": "0.1"}, vectors(prep, train_rows).cache())
    test = vectors(prep, split.filter(F.col("is_test")))
    scored = MD.score(model, test, ["exam_id", "label"]).withColumn("target", F.col("label").cast("int"))
    return _metrics_row(scored, [], n_train=train_rows.count())


def _metrics_row(scored: DataFrame, groups: list[str], n_train: int | None = None) -> DataFrame:
    counts = M.with_ratios(M.confusion_counts(scored, groups))
    auc = M.roc_auc(scored.withColumn("_g", F.lit(0)), [*groups, "_g"], "target", "probability").drop(
        "_g", "positives", "negatives")
    joined = counts.join(auc, groups) if groups else _one_join(counts, auc)
    cols = [*groups]
    if n_train is not None:
        cols.append(F.lit(n_train).cast("bigint").alias("n_train"))
    cols += [F.col("n").alias("n_test"), "accuracy", "precision", "recall", "f1_score", "roc_auc"]
    return joined.select(*cols)


def _one_join(a: DataFrame, b: DataFrame) -> DataFrame:
    k = F.lit(0).alias("_k")
    return a.select("*", k).join(b.select("*", k), "_k").drop("_k")


# ---- tuning grid -------------------------------------------------------------------------------


def grid_candidates_of(grid: DataFrame) -> DataFrame:
    """Numbered candidates per family: the product of parameter values, names sorted, last fastest.

    Built with higher-order array functions over one row per family, so it stays in the JVM.
    """
    per_family = grid.groupBy("family").agg(
        F.min("family_order").alias("family_order"),
        F.sort_array(F.collect_list(F.struct("param", "param_values"))).alias("ps"))
    empty = F.array(F.create_map().cast("map<string,string>"))
    product = F.aggregate(
        "ps", empty,
        lambda acc, p: F.flatten(F.transform(acc, lambda m: F.transform(
            p["param_values"], lambda v: F.map_concat(m, F.create_map(p["param"], v))))))
    return per_family.select("family", "family_order", F.posexplode(product).alias("candidate", "params")).select(
        "family", "family_order", F.col("candidate").cast("int").alias("candidate"), "params")


def grid_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return grid_candidates_of(read_table(spark, folder, "search_grid"))


def _candidate_list(cands: DataFrame) -> list[tuple[str, int, int, dict]]:
    # A tuning grid is a configuration: a few dozen candidates, read once on the driver.
    rows = cands.orderBy("family_order", "candidate").collect()
    return [(r["family"], r["family_order"], r["candidate"], dict(r["params"])) for r in rows]


def _tree_fit(family: str, params: dict) -> tuple[T.TreeFit, int]:
    """A candidate's trees and the least rows of a node that it splits."""
    p = {**MD.DEFAULTS[family], **params}
    trees, depth = int(float(p["n_estimators"])), None if p["max_depth"] is None else int(float(p["max_depth"]))
    split, rate = int(float(p.get("min_samples_split", 2))), float(p["learning_rate"]) if family == "boosted_trees" else None
    if trees < 1 or split < 2 or (depth is not None and depth < 1) or (rate is not None and rate <= 0):
        raise ValueError(f"{family} cannot be fitted with {params}")
    return T.TreeFit(trees, depth, rate), split


def _shared_fits(cands: list[tuple[str, int, int, dict]]) -> tuple[list[T.TreeFit], dict]:
    """The tree fits that cover all candidates, and (fit, trees, depth, min_split) per candidate that can be fitted.

    All forests are cut from the largest one. Boosted candidates share a fit if only their rounds differ.
    """
    wanted: dict = {}
    for family, _, cand, params in cands:
        if family == "logistic_regression":
            continue
        try:
            wanted[family, cand] = _tree_fit(family, params)
        except ValueError as error:
            LOG.warning("%s", error)
    groups: dict = {}
    for name, (fit, _) in wanted.items():
        groups.setdefault(None if fit.rate is None else (fit.depth, fit.rate), []).append(name)
    fits, cuts = [], {}
    for members in groups.values():
        depths = [wanted[m][0].depth for m in members]
        for m in members:
            fit, split = wanted[m]
            cuts[m] = (len(fits), fit.trees, fit.depth, split)
        fits.append(T.TreeFit(max(wanted[m][0].trees for m in members), None if None in depths else max(depths), fit.rate))
    return fits, cuts


def fold_scores(train: DataFrame, grid: DataFrame, seed: int = SEED) -> DataFrame:
    """AUC of every candidate on every fold of ``train``, preprocessing refitted on the other four folds.

    Only the folds' labels and probabilities are kept, as a table from which one job takes all
    areas. A candidate that its family cannot fit gets a NULL area; any other error ends the search.
    """
    spark = train.sparkSession
    cands = _candidate_list(grid_candidates_of(grid))
    train = train.cache()
    exams = packed(S.stratified_folds(train, "exam_id", "target", N_FOLDS, seed), train.count()).cache()
    sizes = {r["fold"]: r["count"] for r in exams.groupBy("fold").count().collect()}
    total = sum(sizes.values())
    n_train = {fold: total - sizes.get(fold, 0) for fold in range(N_FOLDS)}
    work = f"{output_root(spark)}/tabscore/search/{uuid.uuid4().hex}"
    fits, cuts = _shared_fits(cands)
    penalties = {cand: float({**MD.DEFAULTS[family], **params}["C"]) for family, _, cand, params in cands if family == "logistic_regression"}
    penalties = {cand: c for cand, c in penalties.items() if c > 0}

    preps = Preprocessor.fit_without(exams, "fold", N_FOLDS)
    if max(n_train.values()) > T.FIT_ROWS:
        fitted = [c for c in cands if (c[0], c[2]) in cuts or (c[0] == "logistic_regression" and c[2] in penalties)]
        for fold, prep in enumerate(preps):
            _score_apart(exams, fold, prep, fitted, n_train[fold], f"{work}/scores/fold={fold}")
        return _fold_areas(spark, cands, n_train, total, f"{work}/scores" if fitted else None)
    parts = [prep.transform(exams.filter(F.col("fold") != fold), [F.lit(fold).alias("part"), F.col("exam_id").alias("key"),
                                                                  F.col("target").cast("double").alias("label")])
             for fold, prep in enumerate(preps)]
    rows = reduce(DataFrame.unionByName, parts)
    with ThreadPoolExecutor(1) as beside:
        linear = beside.submit(T.fit_linear, rows, list(penalties.values()), n_train) if penalties else None
        if fits:
            T.fit_trees(rows, fits, n_train).write.partitionBy("part").parquet(f"{work}/trees")
        lines = linear.result() if linear else {}

    def score(fold):
        models = {("logistic_regression", cand): lines[fold, i] for i, cand in enumerate(penalties) if (fold, i) in lines}
        scored = [(name, name, None) for name in models]
        if fits:
            models |= T.ensembles(spark.read.schema(f"part int, fit int, start int, {T.TREES_SCHEMA}").parquet(f"{work}/trees").where(F.col("part") == fold))
            scored += [(name, cut[0], cut[1:]) for name, cut in cuts.items() if cut[0] in models]
        if not scored:
            return
        p = T.probabilities(spark, models, [(model, cut) for _, model, cut in scored])
        names = F.array(*[F.struct(F.lit(family).alias("family"), F.lit(cand).alias("candidate")) for (family, cand), _, _ in scored])
        valid = preps[fold].transform(exams.filter(F.col("fold") == fold), ["target"]).select("target", F.posexplode(p).alias("i", "probability"))
        valid.select(F.element_at(names, F.col("i") + 1).alias("name"), "target", "probability").select(
            "name.*", "target", "probability").write.parquet(f"{work}/scores/fold={fold}")

    with ThreadPoolExecutor(SCORE_THREADS) as pool:
        list(pool.map(score, range(N_FOLDS)))
    exams.unpersist()
    train.unpersist()
    return _fold_areas(spark, cands, n_train, total, f"{work}/scores" if cuts or lines else None)


def _score_apart(exams: DataFrame, fold: int, prep: Preprocessor, cands: list[tuple[str, int, int, dict]], n: int, path: str) -> None:
    """Fit the candidates one by one on the ``n`` rows outside ``fold`` and write the labels and probabilities of those in it."""
    keep = ["target", F.col("target").cast("double").alias("label")]
    rows = packed(prep.transform(exams.where(F.col("fold") != fold), keep, as_vector=True), n).cache()
    valid = prep.transform(exams.where(F.col("fold") == fold), keep, as_vector=True)
    for family, _, cand, params in cands:
        scored = MD.score(MD.fit(family, params, rows, n), valid, ["target"])
        scored.select(F.lit(family).alias("family"), F.lit(cand).alias("candidate"), "target", "probability").write.mode("append").parquet(path)
    rows.unpersist()


def _fold_areas(spark: SparkSession, cands: list[tuple[str, int, int, dict]], n_train: dict[int, int], total: int, scores: str | None) -> DataFrame:
    """One row per candidate and fold with the area under its curve, from the labels and probabilities in ``scores``."""
    out = spark.createDataFrame(
        [(family, cand, fold, n, total - n) for family, _, cand, _ in cands for fold, n in n_train.items()],
        "family string, candidate int, fold int, n_train bigint, n_valid bigint")
    if scores is None:
        return out.withColumn("roc_auc", F.lit(None).cast("double"))
    keys = ["family", "candidate", "fold"]
    return out.join(M.roc_auc(spark.read.parquet(scores), keys, "target", "probability").select(*keys, "roc_auc"), keys, "left")


def cv_scores(spark: SparkSession, folder: str, grid: DataFrame | None = None, seed: int = SEED) -> DataFrame:
    """:func:`fold_scores` of the training side of the labelled exams."""
    grid = grid if grid is not None else read_table(spark, folder, "search_grid")
    split = split_exams(spark, folder, seed)
    return fold_scores(packed(split.filter(~F.col("is_test")).drop("is_test"), labelled(spark, folder).count()), grid, seed)


def packed(rows: DataFrame, n: int) -> DataFrame:
    """``n`` rows in as many partitions as they fill.

    Every step of a fit runs one task for each, and a cached table keeps all partitions of its last shuffle.
    """
    return rows.coalesce(max(1, math.ceil(n / ROWS_PER_TASK)))


def cv_fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    return cv_scores(spark, folder).withColumnRenamed("roc_auc", "auc")


def rank_candidates(folds: DataFrame, cands: DataFrame) -> DataFrame:
    """Mean fold AUC per candidate (NULL if any fold failed) and its rank within the family."""
    mean = folds.groupBy("family", "candidate").agg(
        F.when(F.count("roc_auc") == N_FOLDS, F.avg("roc_auc")).alias("mean_cv_auc"))
    # One row per candidate: the window over a family's candidates is tiny.
    w = Window.partitionBy("family").orderBy(F.col("mean_cv_auc").desc_nulls_last(), "candidate")
    return cands.join(mean, ["family", "candidate"], "left").select(
        "family", "family_order", "candidate", "params", "mean_cv_auc", F.row_number().over(w).alias("rank"))


def grid_search_cv(spark: SparkSession, folder: str) -> DataFrame:
    cands = grid_candidates(spark, folder)
    ranked = rank_candidates(cv_scores(spark, folder), cands)
    return ranked.select("family", "candidate", "params", "mean_cv_auc", F.col("rank").cast("int").alias("rank"))


def best_params(spark: SparkSession, folder: str) -> DataFrame:
    return grid_search_cv(spark, folder).filter(F.col("rank") == 1).select(
        "family", "candidate", "params", "mean_cv_auc")


def refit(family: str, params: dict, prep: Preprocessor, rows: DataFrame, n: int):
    """Fit one candidate on all ``n`` rows: in one task if they are few, else with MLlib's distributed fit."""
    keep = [F.lit(0).alias("part"), F.col("exam_id").alias("key"), F.col("target").cast("double").alias("label")]
    if family == "logistic_regression" or n > T.FIT_ROWS:
        return MD.fit(family, params, packed(prep.transform(rows, keep, as_vector=True), n), n)
    fit, split = _tree_fit(family, params)
    return T.ensembles(T.fit_trees(prep.transform(rows, keep), [fit], {0: n}))[0].cut(min_split=split)


def patient_cross_validation(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Out-of-fold probabilities of every labelled exam, all exams of a patient being in one fold."""
    fold = F.pmod(F.xxhash64(F.lit(seed), "patient_id"), F.lit(N_FOLDS)).cast("int")
    exams = labelled(spark, folder).withColumn("fold", fold).cache()
    sizes = {r["fold"]: r["count"] for r in exams.groupBy("fold").count().collect()}
    preps = Preprocessor.fit_without(exams, "fold", N_FOLDS)

    def score(fold):
        n = sum(sizes.values()) - sizes[fold]
        model = refit("logistic_regression", {"C": "0.1"}, preps[fold], exams.where(F.col("fold") != fold), n)
        return ModelBundle(preps[fold], model).score(exams.where(F.col("fold") == fold), ("exam_id", "patient_id", "fold", "target"))

    with ThreadPoolExecutor(N_FOLDS) as pool:
        return reduce(DataFrame.unionByName, pool.map(score, sorted(sizes))).drop("prediction")
