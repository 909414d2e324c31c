"""Row preparation: schema checks, target binarisation, feature projection and label alignment.

These are plain projections and one de-duplication, so they stay inside whole-stage codegen
and work on streams as well as batches.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tabscore.spec import EXAM_SPEC, FeatureSpec


class MissingColumnsError(ValueError):
    """Raised when a table lacks required columns; the message names every absent one."""


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that comparisons and ``coalesce`` treat it as missing."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def clean_nan(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in the floating-point columns (all of them unless named)."""
    float_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    wanted = float_cols if columns is None else float_cols & set(columns)
    return df.select(*[nan_to_null(F.col(c)).alias(c) if c in wanted else F.col(c) for c in df.columns])


def require_columns_report(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """One row per required name with ``present``, compared case-sensitively with the schema."""
    names = set(df.schema.names)
    rows = [(c, c in names) for c in required]
    spark = df.sparkSession
    return spark.createDataFrame(rows, "column string, present boolean")


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise naming every required column it lacks."""
    names = set(df.schema.names)
    missing = [c for c in required if c not in names]
    if missing:
        raise MissingColumnsError(f"Missing required columns: {missing}")
    return df


def binary_target(raw: Column) -> Column:
    """1 when the raw severity is above 0, else 0; NULL and NaN severities give 0."""
    return F.when(nan_to_null(raw.cast("double")) > 0, 1).otherwise(0).cast("int")


def binarize_target(df: DataFrame, spec: FeatureSpec = EXAM_SPEC) -> DataFrame:
    """Replace the raw severity by the binary target, passing every other column through."""
    cols = [F.col(c) for c in df.columns if c != spec.raw_label]
    return df.select(*cols, binary_target(F.col(spec.raw_label)).alias(spec.label))


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key; rows sharing a key are copies, so which one survives is irrelevant.

    The aggregate is partial on the map side, so a key repeated across a third of the rows
    is collapsed before the shuffle.
    """
    return df.dropDuplicates([key])


def labelled_exams(exams: DataFrame, spec: FeatureSpec = EXAM_SPEC) -> DataFrame:
    """Distinct exams with NaN features as NULL and the binary target in place of the severity."""
    feats = set(spec.features)
    uniq = distinct_by_key(exams, spec.key)
    cols = []
    for c in uniq.columns:
        if c == spec.raw_label:
            cols.append(binary_target(F.col(c)).alias(spec.label))
        elif c in feats:
            cols.append(nan_to_null(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return uniq.select(*cols)


def select_features(df: DataFrame, spec: FeatureSpec = EXAM_SPEC) -> DataFrame:
    """Project key, numeric features, categorical features and label, in that order."""
    return df.select(spec.key, *spec.numeric, *spec.categorical, spec.label)


def attach_labels(features: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Align a feature table and a label table on ``key`` with a full outer join.

    Both sides hash-partition on the key; when one side is already partitioned on it, the
    join reuses that layout.
    """
    return features.join(labels, on=key, how="full_outer")
