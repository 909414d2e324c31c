"""Leakage-free preprocessing: exact median fill, standardisation, mode fill and one-hot encoding.

Fitting is a handful of aggregations over the fit rows only, in long (feature, value) form so
one job serves every feature:

* the exact median comes from per-(feature, value) counts and parallel running totals over
  them, never from buffering a feature's values in one task;
* mean and population deviation of the filled values are one partial aggregate;
* modes and category lists come from per-(feature, value) counts.

The learned statistics are a table of one row per feature, bounded by the number of features
times their categories. It is checked against a size bound, read once on the driver, and
compiled into column expressions, so transforming is a narrow projection that runs on batches
and streams alike. The same table is what :meth:`Preprocessor.save` writes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.operators.ordered import running_totals_desc
from tabscore.operators.prepare import nan_to_null
from tabscore.spec import EXAM_SPEC, FeatureSpec

# The fitted statistics are model parameters; more categories than this is not a category.
MAX_CATEGORIES_PER_FEATURE = 10_000

# Distinct values of a partition of cached value counts.
COUNTS_PER_TASK = 1_000_000

STATS_SCHEMA = "feature string, kind string, fill double, mean double, std double, categories array<double>"


def long_values(df: DataFrame, features: tuple[str, ...], by: tuple[str, ...] = ()) -> DataFrame:
    """(by, feature, value) rows of the non-missing values of ``features``; NaN counts as missing."""
    wide = df.select(*by, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in features])
    long = wide.unpivot(list(by), list(features), "feature", "value")
    return long.filter(F.col("value").isNotNull())


def value_counts(df: DataFrame, features: tuple[str, ...], by: tuple[str, ...] = ()) -> DataFrame:
    """Count of every (by, feature, value); partial aggregation collapses repeats before the shuffle."""
    return long_values(df, features, by).groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias("cnt"))


def exact_medians(df: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """(feature, median): the exact median of the non-missing values, middle two averaged.

    Ranks come from running totals over the distinct values of each feature, computed in
    parallel buckets, so no task holds more than a bucket of distinct values.
    """
    return median_values(value_counts(df, features), ("feature",))


def median_values(counts: DataFrame, groups: tuple[str, ...]) -> DataFrame:
    """(groups, median) from the counts ``cnt`` of the distinct values of each group."""
    totals = counts.groupBy(*groups).agg(F.sum("cnt").alias("n"))
    run = running_totals_desc(counts, list(groups), "value", ["cnt"])
    # Ascending positions held by a value: [n - cum, n - cum + cnt - 1], with cum counting values >= it.
    ranked = run.join(F.broadcast(totals), list(groups))
    first = F.col("n") - F.col("cum_cnt")
    last = first + F.col("cnt") - 1
    lo = F.floor((F.col("n") - 1) / 2)
    hi = F.floor(F.col("n") / 2)
    picked = ranked.groupBy(*groups).agg(
        F.max(F.when((first <= lo) & (lo <= last), F.col("value"))).alias("_lo"),
        F.max(F.when((first <= hi) & (hi <= last), F.col("value"))).alias("_hi"))
    return picked.select(*groups, ((F.col("_lo") + F.col("_hi")) / 2).alias("median"))


def modes(counts: DataFrame) -> DataFrame:
    """(feature, mode): the most frequent value, the smallest among equally frequent ones."""
    return counts.groupBy("feature").agg(
        F.max_by(F.col("value"), F.struct(F.col("cnt"), -F.col("value"))).alias("mode"))


@dataclass(frozen=True)
class NumericStats:
    feature: str
    fill: float
    mean: float
    std: float


@dataclass(frozen=True)
class CategoricalStats:
    feature: str
    fill: float
    categories: tuple[float, ...]


class Preprocessor:
    """Fitted preprocessing of one feature spec: numeric and categorical statistics."""

    def __init__(self, numeric: list[NumericStats], categorical: list[CategoricalStats],
                 spec: FeatureSpec = EXAM_SPEC):
        self.numeric = numeric
        self.categorical = categorical
        self.spec = spec

    # ---- fitting -------------------------------------------------------------------------
    @classmethod
    def fit(cls, fit_rows: DataFrame, spec: FeatureSpec = EXAM_SPEC) -> Preprocessor:
        """Learn the statistics from ``fit_rows`` only."""
        return cls.from_stats(fit_stats(fit_rows, spec), spec)

    @classmethod
    def fit_without(cls, rows: DataFrame, fold: str, n_folds: int, spec: FeatureSpec = EXAM_SPEC) -> list[Preprocessor]:
        """For each fold, what :meth:`fit` learns from the rows of all other folds, in one pass over ``rows``."""
        others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(n_folds - 1)), lambda f: f != F.col(fold)))
        sizes = {r[fold]: r["count"] for r in rows.groupBy(fold).count().collect()}
        # A cached table keeps all partitions of its last shuffle, so few counts are packed into few of them.
        most = sum(sizes.values()) * len(spec.features) * n_folds
        # The values of each fold are counted first: only these counts are repeated.
        counts = value_counts(rows, spec.features, (fold,)).withColumn("part", others).groupBy("part", "feature", "value").agg(
            F.sum("cnt").alias("cnt")).coalesce(math.ceil(most / COUNTS_PER_TASK) or 1).persist()
        keys = ("part", "feature")
        medians = median_values(counts.where(F.col("feature").isin(*spec.numeric)), keys)
        off = F.col("value") - F.col("median")
        numeric = counts.join(F.broadcast(medians), list(keys)).groupBy(*keys, "median").agg(
            F.sum(F.col("cnt") * off).alias("off"), F.sum(F.col("cnt") * off * off).alias("square"))
        stats: list[dict] = [{} for _ in range(n_folds)]
        for r in numeric.collect():
            n = sum(size for f, size in sizes.items() if f != r["part"])
            shift = r["off"] / n  # missing values are filled with the median, so they add nothing
            std = max(r["square"] / n - shift * shift, 0.0) ** 0.5
            stats[r["part"]][r["feature"]] = NumericStats(r["feature"], r["median"], r["median"] + shift, std or 1.0)
        categorical = counts.where(F.col("feature").isin(*spec.categorical)).groupBy(*keys).agg(
            F.max_by("value", F.struct(F.col("cnt"), -F.col("value"))).alias("mode"), F.sort_array(F.collect_set("value")).alias("values"))
        for r in categorical.collect():
            stats[r["part"]][r["feature"]] = CategoricalStats(r["feature"], r["mode"], tuple(r["values"]))
        counts.unpersist()
        return [cls([s[c] for c in spec.numeric if c in s], [s[c] for c in spec.categorical if c in s], spec) for s in stats]

    @classmethod
    def from_stats(cls, stats: DataFrame, spec: FeatureSpec = EXAM_SPEC) -> Preprocessor:
        """Read a statistics table (one row per feature) into a fitted preprocessor."""
        n_features = len(spec.numeric) + len(spec.categorical)
        rows = stats.limit(n_features + 1).collect()
        if len(rows) > n_features:
            raise ValueError("statistics table has more rows than features")
        by_name = {r["feature"]: r for r in rows}
        numeric, categorical = [], []
        for c in spec.numeric:
            r = by_name.get(c)
            if r is not None and r["fill"] is not None:
                numeric.append(NumericStats(c, r["fill"], r["mean"], r["std"]))
        for c in spec.categorical:
            r = by_name.get(c)
            if r is not None and r["fill"] is not None:
                cats = tuple(r["categories"] or ())
                if len(cats) > MAX_CATEGORIES_PER_FEATURE:
                    raise ValueError(f"{c} has {len(cats)} categories, over the limit")
                categorical.append(CategoricalStats(c, r["fill"], cats))
        return cls(numeric, categorical, spec)

    # ---- persistence ---------------------------------------------------------------------
    def stats_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(s.feature, "numeric", s.fill, s.mean, s.std, None) for s in self.numeric]
        rows += [(s.feature, "categorical", s.fill, None, None, list(s.categories)) for s in self.categorical]
        return spark.createDataFrame(rows, STATS_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics as a small Parquet table, replacing what is there."""
        self.stats_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, spec: FeatureSpec = EXAM_SPEC) -> Preprocessor:
        return cls.from_stats(spark.read.schema(STATS_SCHEMA).parquet(path), spec)

    # ---- transforming --------------------------------------------------------------------
    @staticmethod
    def _value(feature: str) -> Column:
        return nan_to_null(F.col(feature).cast("double"))

    def median_filled(self) -> list[Column]:
        return [F.coalesce(self._value(s.feature), F.lit(s.fill)).alias(s.feature) for s in self.numeric]

    def standardized(self) -> list[Column]:
        return [((F.coalesce(self._value(s.feature), F.lit(s.fill)) - F.lit(s.mean)) / F.lit(s.std)).alias(s.feature)
                for s in self.numeric]

    def mode_filled(self) -> list[Column]:
        return [F.coalesce(self._value(s.feature), F.lit(s.fill)).alias(s.feature) for s in self.categorical]

    def indicators(self) -> list[Column]:
        """One 0/1 column per fitted category, in feature then ascending category order."""
        out = []
        for s in self.categorical:
            filled = F.coalesce(self._value(s.feature), F.lit(s.fill))
            out += [F.when(filled == F.lit(c), 1.0).otherwise(0.0) for c in s.categories]
        return out

    def feature_array(self) -> Column:
        """Standardised numeric values followed by the one-hot blocks, as ``array<double>``."""
        return F.array(*self.standardized(), *self.indicators())

    def width(self) -> int:
        return len(self.numeric) + sum(len(s.categories) for s in self.categorical)

    def transform(self, df: DataFrame, keep: list[str] | None = None, as_vector: bool = False) -> DataFrame:
        """``keep`` columns plus ``features`` (an array, or an MLlib vector with ``as_vector``)."""
        feats = self.feature_array()
        if as_vector:
            feats = array_to_vector(feats)
        return df.select(*(keep or []), feats.alias("features"))


def fit_stats(fit_rows: DataFrame, spec: FeatureSpec = EXAM_SPEC) -> DataFrame:
    """The statistics table learned from ``fit_rows``: one row per feature with any value.

    Numeric rows carry the exact median as fill, and the mean and population deviation of
    the filled values (a deviation of 0 becomes 1). Categorical rows carry the mode as fill
    and the ascending distinct filled values as categories.
    """
    spark = fit_rows.sparkSession
    num, cat = spec.numeric, spec.categorical
    rows: list[tuple] = []
    if num:
        medians = {r["feature"]: r["median"] for r in exact_medians(fit_rows, num).collect()}
        present = [c for c in num if medians.get(c) is not None]
        if present:
            filled = [F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(float(medians[c]))) for c in present]
            aggs = []
            for c, x in zip(present, filled):
                aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
            moments = fit_rows.agg(*aggs).collect()[0]
            for c in present:
                sd = moments[f"s_{c}"]
                rows.append((c, "numeric", float(medians[c]), moments[f"m_{c}"], 1.0 if not sd else sd, None))
    if cat:
        counts = value_counts(fit_rows, cat)
        # Distinct values per feature, bounded before anything is read on the driver.
        too_many = (counts.groupBy("feature").count()
                    .filter(F.col("count") > MAX_CATEGORIES_PER_FEATURE).limit(1).collect())
        if too_many:
            raise ValueError(f"{too_many[0]['feature']} has more than {MAX_CATEGORIES_PER_FEATURE} categories")
        per_feature = counts.groupBy("feature").agg(
            F.max_by(F.col("value"), F.struct(F.col("cnt"), -F.col("value"))).alias("mode"),
            F.sort_array(F.collect_list("value")).alias("values"))
        found = {r["feature"]: r for r in per_feature.collect()}
        for c in cat:
            r = found.get(c)
            if r is not None:
                # Missing values are filled with the mode, which is already a seen value.
                rows.append((c, "categorical", float(r["mode"]), None, None, [float(v) for v in r["values"]]))
    return spark.createDataFrame(rows, STATS_SCHEMA)
