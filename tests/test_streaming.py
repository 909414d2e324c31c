"""Streaming jobs: results equal the batch jobs across stops, restarts and redeliveries."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

from pyspark.sql import functions as F
from tabscore.streaming import jobs as ST
from tests.conftest import data_dir


def _split_source(spark, table, path, order_col, n_files):
    """Write a table as several files in arrival order, so a stream sees several micro-batches."""
    df = spark.read.parquet(table)
    ranked = df.withColumn("_part", (F.percent_rank().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)) * n_files).cast("int"))
    for i in range(n_files + 1):
        part = ranked.filter(F.col("_part") == i).drop("_part")
        if part.limit(1).count():
            part.write.mode("overwrite").parquet(f"{path}/part{i:03d}")


def test_windows_are_spread_after_the_last_shuffle(spark):
    """A day's last requests stay in the next day's first windows, and no window is shuffled."""
    sums = {"requests": 1, "errors": 0, "n_lat": 0} | {f"c{i}": 0 for i in range(len(ST.PANEL_BOUNDS))}
    ends = [dt.datetime(2026, 3, 1, 23, 57), dt.datetime(2026, 3, 2, 0, 1), dt.datetime(2026, 3, 2, 0, 2)]
    panes = spark.createDataFrame([(end, "/score", *sums.values()) for end in ends],
                                  f"pane_end timestamp, handler string, {', '.join(f'{c} bigint' for c in sums)}")
    windows = ST.panel_windows(panes)
    expected = Counter(end + dt.timedelta(seconds=s) for end in ends for s in range(0, 300, 5))
    assert sorted((r["window_end"], r["requests"]) for r in windows.collect()) == sorted(expected.items())
    plan = windows._jdf.queryExecution().sparkPlan().toString()
    assert not {"Exchange", "HashAggregate"} & set(re.findall(r"\w+", plan[:plan.index("Generate")]))


def test_small_files_share_a_micro_batch(spark, scratch_dir):
    folder = data_dir("sf0.001")
    spark.read.parquet(f"{folder}/score_requests.parquet").limit(40).repartition(5).write.parquet(f"{scratch_dir}/src")
    assert ST.score_request_stream(spark, folder, scratch_dir, source=f"{scratch_dir}/src").count() > 0
    assert [name for name in os.listdir(f"{scratch_dir}/responses") if name.startswith("batch=")] == ["batch=0"]
