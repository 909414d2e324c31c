"""Registry jobs: metadata access, model round trip, champion metadata and the run log."""

from __future__ import annotations

import json

import pytest

from tabscore.plans import evaluation as EV
from tabscore.plans import registry as RG
from tests.conftest import data_dir
from tests.oracle import check


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_metadata_lookup_matches_sql(spark, scale):
    folder = data_dir(scale)
    check(RG.metadata_lookup(spark, folder), folder, RG.METADATA_LOOKUP_SQL)


def test_model_roundtrip_matches_sql(spark, scratch_dir):
    folder = data_dir("odd")
    check(RG.model_roundtrip(spark, folder, scratch_dir), folder, RG.MODEL_ROUNDTRIP_SQL)
    check(RG.model_roundtrip(spark, folder, scratch_dir), folder, RG.MODEL_ROUNDTRIP_SQL)


def test_params_map_matches_json(spark):
    folder = data_dir("odd")
    reg = {r["model_name"]: json.loads(r["metadata"]) for r in
           spark.read.parquet(f"{folder}/model_registry.parquet").collect()}
    for r in RG.params_map(spark, folder).collect():
        bp = reg[r["model_name"]].get("best_params") or {}
        expected = {k: None if v is None else (v if isinstance(v, str) else json.dumps(v)) for k, v in bp.items()}
        assert r["params"] == expected and r["n_params"] == len(bp)


def test_metadata_record_and_missing_file(spark, scratch_dir):
    folder = data_dir("sf0.001")
    rows = RG.model_metadata(spark, folder, scratch_dir).collect()
    assert len(rows) == 1 and rows[0]["feature_columns"][:2] == ["age", "trestbps"]
    assert RG.read_metadata(spark, f"{scratch_dir}/nothing_here").count() == 0


def test_metadata_record_evaluates_the_models_once(spark, monkeypatch):
    folder = data_dir("sf0.001")
    evaluate, made = EV.evaluate_registered_models, []

    def counted(*args):
        made.append(evaluate(*args))
        return made[-1]

    monkeypatch.setattr(EV, "evaluate_registered_models", counted)
    record = RG.champion_record(spark, folder).collect()[0]
    assert len(made) == 1
    best = {r["model_name"]: r for r in made[0].collect()}[record["best_model"]]
    assert record["metrics"].asDict() == {c: best[c] for c in ("accuracy", "precision", "recall", "f1_score", "roc_auc")}


def test_run_log_appends(spark, scratch_dir):
    folder = data_dir("sf0.001")
    a = RG.run_log(spark, folder, scratch_dir).collect()
    b = RG.run_log(spark, folder, scratch_dir).collect()
    assert len(a) == len(b) > 0 and a[0]["run_id"] != b[0]["run_id"]
    total = spark.read.parquet(f"{scratch_dir}/run_log").count()
    assert total == len(a) + len(b)
