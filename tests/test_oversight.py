"""Oversight of the production model: SQL statements, plain recounts and sums that must hold."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tabscore.plans import oversight as OV
from tests.conftest import data_dir
from tests.oracle import check


@pytest.mark.parametrize("job, sql", [(OV.site_calibration, OV.SITE_CALIBRATION_SQL), (OV.patient_history, OV.PATIENT_HISTORY_SQL),
                                      (OV.champion_margin, OV.CHAMPION_MARGIN_SQL)], ids=["site", "history", "margin"])
def test_matches_sql(spark, job, sql):
    folder = data_dir("odd")
    check(job(spark, folder), folder, sql)


def _shares(values):
    values = [v for v in values if v is not None and not math.isnan(v)]
    return {v: n / len(values) for v, n in Counter(values).items()}, len(values)


def test_shadow_models_are_counted_as_scored_one_by_one(spark, scratch_dir):
    folder = data_dir("odd")
    rows = {r["model_name"]: r for r in OV.shadow_scoring(spark, folder, scratch_dir).collect()}
    answered = spark.read.parquet(f"{scratch_dir}/checked_requests").where(F.size("failures") == 0)
    terms = spark.read.parquet(f"{folder}/model_terms.parquet")
    names = [r[0] for r in terms.select("model_name").distinct().collect()]
    loaded = OV.load_terms(terms, names)
    scores = answered.select(*[OV.probability_expr(loaded[n]).alias(n) for n in names]).collect()
    production = (set(names) - rows.keys()).pop()
    for name, row in rows.items():
        changes = [r[name] - r[production] for r in scores]
        assert row["requests"] == len(scores) and row["mean_change"] == pytest.approx(sum(changes) / len(changes))
        assert row["to_disease"] == sum(r[name] > 0.5 >= r[production] for r in scores)
        assert row["to_no_disease"] == sum(r[production] > 0.5 >= r[name] for r in scores)
        assert row["max_abs_change"] == pytest.approx(max(map(abs, changes)))
