"""Scoring with registered linear models stored as one row per term.

A model is an intercept, numeric terms ``weight * (coalesce(x, fill) - center) / scale`` and
category terms ``weight * (coalesce(x, fill) == level)``. The terms of a model are its
parameters, bounded by features times categories, so they are read once on the driver and
compiled into one column expression; scoring is then a narrow projection with no shuffle,
no join and no Python in the plan, and it runs unchanged on streams.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A linear model has at most a few terms per feature level; anything larger is not a model.
MAX_TERMS_PER_MODEL = 100_000
MAX_MODELS = 1_000


@dataclass(frozen=True)
class Term:
    term: str
    feature: str | None
    level: float | None
    fill: float | None
    center: float | None
    scale: float | None
    weight: float


def production_model_name(registry: DataFrame, stage: str = "production") -> str:
    """Name of the registered model in ``stage``; the latest registration wins if several."""
    rows = (registry.filter(F.col("stage") == stage)
            .orderBy(F.col("registered_ts").desc(), F.col("model_name"))
            .select("model_name").limit(1).collect())
    if not rows:
        raise LookupError(f"no model is registered in stage {stage!r}")
    return rows[0][0]


def load_terms(terms: DataFrame, model_names: list[str]) -> dict[str, list[Term]]:
    """Read the terms of the named models, refusing anything too large to be a model."""
    if len(model_names) > MAX_MODELS:
        raise ValueError(f"{len(model_names)} models exceed the limit of {MAX_MODELS}")
    limit = MAX_TERMS_PER_MODEL * max(len(model_names), 1)
    rows = (terms.filter(F.col("model_name").isin(model_names))
            .select("model_name", "term", "feature", "level", "fill", "center", "scale", "weight")
            .limit(limit + 1).collect())
    if len(rows) > limit:
        raise ValueError("model term table exceeds the size bound of a linear model")
    out: dict[str, list[Term]] = {m: [] for m in model_names}
    for r in rows:
        out[r["model_name"]].append(Term(r["term"], r["feature"], r["level"], r["fill"],
                                         r["center"], r["scale"], r["weight"]))
    for m, ts in out.items():
        if not ts:
            raise LookupError(f"model {m!r} has no terms")
    return out


def _filled(feature: str, fill: float | None) -> Column:
    x = F.col(feature).cast("double")
    x = F.when(F.isnan(x), F.lit(None)).otherwise(x)
    return x if fill is None else F.coalesce(x, F.lit(float(fill)))


def _level_weight(feature: str, fill: float | None, weights: dict[float, float]) -> Column:
    """The weight of the feature's level, 0 for a level without one."""
    levels = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    return F.coalesce(F.try_element_at(levels, _filled(feature, fill)), F.lit(0.0))


def _category_parts(terms: list[Term]) -> list[Column]:
    """One lookup per feature in place of a comparison per level. A repeated level starts another lookup, so both its weights count."""
    lookups: list[tuple[str, float | None, dict[float, float]]] = []
    for t in terms:
        level = float(t.level)
        if not lookups or lookups[-1][:2] != (t.feature, t.fill) or level in lookups[-1][2] or math.isnan(level):
            lookups.append((t.feature, t.fill, {}))
        lookups[-1][2][level] = float(t.weight)
    return [_level_weight(*lookup) for lookup in lookups]


def logit_expr(model_terms: list[Term]) -> Column:
    """The model's logit as one Spark expression, kept short: Java only interprets methods above 8,000 bytes."""
    ordered = sorted(model_terms, key=lambda t: (t.term, t.feature or "", t.level or 0.0))
    # Equality with a missing level never holds.
    parts = _category_parts([t for t in ordered if t.term == "category" and t.feature is not None and t.level is not None])
    for t in ordered:
        if t.term == "intercept":
            parts.append(F.lit(float(t.weight)))
        elif t.feature is None:
            continue  # a term bound to no feature has nothing to weigh
        elif t.term == "numeric":
            center = 0.0 if t.center is None else float(t.center)
            scale = 1.0 if not t.scale else float(t.scale)
            parts.append((_filled(t.feature, t.fill) - F.lit(center)) / F.lit(scale) * F.lit(float(t.weight)))
        elif t.term != "category":
            raise ValueError(f"unknown term kind {t.term!r}")
    total = parts[0] if parts else F.lit(0.0)
    for p in parts[1:]:
        total = total + p
    return total


def probability_expr(model_terms: list[Term]) -> Column:
    """Probability of class 1: the logistic function of the logit."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit_expr(model_terms)))


def score_with_model(df: DataFrame, model_terms: list[Term], prob_col: str = "probability") -> DataFrame:
    """Append the unrounded probability of class 1 to every row."""
    return df.withColumn(prob_col, probability_expr(model_terms))


def score_with_models(df: DataFrame, terms_by_model: dict[str, list[Term]],
                      prob_col: str = "probability") -> DataFrame:
    """Score every row under several models at once: one output row per input row and model.

    Each model is one expression in a single projection, then rows are exploded; no join.
    """
    pairs = [F.struct(F.lit(name).alias("model_name"), probability_expr(ts).alias(prob_col))
             for name, ts in sorted(terms_by_model.items())]
    return (df.withColumn("_scored", F.explode(F.array(*pairs)))
            .select(*[F.col(c) for c in df.columns], "_scored.model_name", f"_scored.{prob_col}"))


def predicted_class(prob: Column, threshold: float = 0.5) -> Column:
    """Class 1 only when the unrounded probability is strictly above the threshold."""
    return (prob > F.lit(threshold)).cast("int")
