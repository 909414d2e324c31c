"""Named Parquet tables in one folder.

Every job reads its inputs by table name from a folder given by the caller, so the same
code runs on a laptop copy and on a shared cluster path.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; scans stay lazy so filters and projections push down."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or spark.sparkContext.getCheckpointDir() or None


def output_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes: the checkpoint folder, else the warehouse folder."""
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, folder: str, out_dir: str | None = None) -> str:
    """Where ``job`` writes its tables: ``out_dir``, else a folder of its own per job and source.

    Separate folders keep a job's results readable while other jobs, or the same job on other
    tables, run again.
    """
    if out_dir:
        return out_dir.rstrip("/")
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/tabscore/{job}/{tag}"
