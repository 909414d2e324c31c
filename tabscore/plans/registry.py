"""Model registry jobs: metadata access, model artifacts, champion metadata and the run log.

Registered linear models are tables of terms, so a saved model is a small Parquet folder of
its terms and reloading it is reading that folder; scoring after reload compiles the same
expression. The run log is an append-only Parquet table partitioned by experiment.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.labels import json_array_size, metadata_get, params_to_map
from tabscore.operators.linear_model import load_terms, production_model_name, score_with_model
from tabscore.plans import evaluation as EV
from tabscore.sources.tables import job_folder, read_table
from tabscore.spec import EXAM_SPEC

DEFAULT_EXPERIMENT = "cardio_risk"
METADATA_SCHEMA = ("best_model string, family string, metrics struct<accuracy:double,precision:double,"
                   "recall:double,f1_score:double,roc_auc:double>, best_params map<string,string>, "
                   "feature_columns array<string>")


def params_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each registered model's best parameters as a string map, with their count."""
    reg = read_table(spark, folder, "model_registry")
    return reg.select("model_name", params_to_map(F.col("metadata")).alias("params")).select(
        "model_name", "params", F.size("params").cast("int").alias("n_params"))


def metadata_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Nested metadata values with defaults: best model, ROC AUC text, run id, feature count."""
    reg = read_table(spark, folder, "model_registry")
    m = F.col("metadata")
    return reg.select("model_name", metadata_get(m, "$.best_model", "unknown").alias("best_model"),
                      metadata_get(m, "$.metrics.roc_auc", "n/a").alias("roc_auc"),
                      metadata_get(m, "$.run_id", "unknown").alias("run_id"),
                      json_array_size(m, "$.feature_columns").cast("int").alias("n_features"))


def save_linear_model(spark: SparkSession, folder: str, model_name: str, path: str) -> None:
    """Write a registered linear model's terms (weights, fills, centres, scales) to ``path``."""
    terms = read_table(spark, folder, "model_terms").filter(F.col("model_name") == model_name)
    terms.coalesce(1).write.mode("overwrite").parquet(path)


def load_linear_model(spark: SparkSession, path: str):
    """Read a saved linear model back: (name, terms)."""
    df = spark.read.parquet(path)
    names = [r[0] for r in df.select("model_name").distinct().limit(2).collect()]
    if len(names) != 1:
        raise ValueError(f"{path} does not hold exactly one model")
    return names[0], load_terms(df, names)[names[0]]


def model_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Save the production model, reload it in a new session, and score the labelled exams."""
    path = f"{job_folder(spark, 'model_roundtrip', folder, out_dir)}/production_model"
    name = production_model_name(read_table(spark, folder, "model_registry"))
    save_linear_model(spark, folder, name, path)
    fresh = spark.newSession()
    _, terms = load_linear_model(fresh, path)
    exams = EV.labelled(fresh, folder)
    return score_with_model(exams, terms).select("exam_id", "probability")


def champion_record(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the champion's name, family, metrics, best parameters and feature columns."""
    metrics = ("accuracy", "precision", "recall", "f1_score", "roc_auc")
    champ = EV.select_champion(spark, folder, columns=("model_name", "family", *metrics))
    params = params_map(spark, folder).select("model_name", "params")
    feats = F.array(*[F.lit(c) for c in EXAM_SPEC.features])
    return champ.join(params, "model_name", "left").select(
        F.col("model_name").alias("best_model"), "family",
        F.struct(*[F.col(c).cast("double").alias(c) for c in metrics]).alias("metrics"),
        F.coalesce(F.col("params"), F.create_map().cast("map<string,string>")).alias("best_params"),
        feats.alias("feature_columns"))


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    """The metadata record at ``path`` with the fixed schema; no row when nothing is there."""
    try:
        return spark.read.schema(METADATA_SCHEMA).json(path)
    except Exception as err:  # a missing folder gives an empty result, other errors propagate
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], METADATA_SCHEMA)
        raise


def model_metadata(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the champion's metadata as JSON and read it back with the fixed schema."""
    path = f"{job_folder(spark, 'model_metadata', folder, out_dir)}/champion_metadata"
    champion_record(spark, folder).coalesce(1).write.mode("overwrite").json(path)
    return read_metadata(spark, path)


def run_log(spark: SparkSession, folder: str, out_dir: str | None = None,
            experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Append one row per evaluated model to the experiment table and return the rows appended."""
    path = f"{job_folder(spark, 'run_log', folder, out_dir)}/run_log"
    run_id = uuid.uuid4().hex
    ev = EV.evaluate_registered_models(spark, folder)
    rows = ev.select(F.lit(run_id).alias("run_id"), F.current_timestamp().alias("logged_ts"), "model_name",
                     "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1_score", "roc_auc",
                     F.lit(experiment).alias("experiment"))
    rows.write.mode("append").partitionBy("experiment").parquet(path)
    back = spark.read.parquet(path).filter((F.col("experiment") == experiment) & (F.col("run_id") == run_id))
    return back.select("experiment", "run_id", "logged_ts", "model_name", "tp", "fp", "fn", "tn", "accuracy",
                       "precision", "recall", "f1_score", "roc_auc")


# SQL statements of the same results, used as independent checks.
METADATA_LOOKUP_SQL = """SELECT model_name,
  coalesce(json_extract_string(metadata, '$.best_model'), 'unknown') AS best_model,
  coalesce(json_extract(metadata, '$.metrics.roc_auc')::VARCHAR, 'n/a') AS roc_auc,
  coalesce(json_extract_string(metadata, '$.run_id'), 'unknown') AS run_id,
  json_array_length(metadata, '$.feature_columns')::INT AS n_features
FROM model_registry"""
MODEL_ROUNDTRIP_SQL = f"WITH {EV.SCORED_SQL} SELECT exam_id, probability FROM scored"
