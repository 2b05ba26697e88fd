"""The shared folder that jobs write to, and run names."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs stage tables and streaming checkpoints below it, so executors that
    are lost and restarted find what earlier stages wrote.
    """
    found = None
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return found.rstrip("/")


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Folder for the tables a job writes: ``out_dir`` or one below the shared folder."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_dir(spark)}/brandpulse-tables"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that Spark finds it in, so that other readers find it there too."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()


def new_run_id() -> str:
    """A fresh name for one run's output, so a run never overwrites another's files."""
    return uuid.uuid4().hex[:16]


def table_path(source_dir: str, name: str) -> str:
    """Where the input table ``name`` lives under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"
