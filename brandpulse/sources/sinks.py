"""Writing result tables.

Every write goes to a folder of its own (a fresh run id below the output
root), so no run deletes or overwrites files another run made. Reading a
table back gives later stages a short lineage: a lost executor recomputes
from the written files instead of from the raw inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.session import new_run_id, output_root, shared_dir


def run_folder(df: DataFrame, table: str, out_dir: str | None = None, run_id: str | None = None) -> str:
    """Folder for one run's copy of ``table``."""
    root = output_root(df.sparkSession, out_dir)
    return f"{root}/{table}/run={run_id or new_run_id()}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back.

    The read uses the written schema, so partition values such as dataset
    ids come back as strings exactly, in the original column order. Rows of a
    partitioned table are brought together first, so that a partition has few files;
    adaptive execution splits large partitions over several tasks.
    """
    if partition_by:
        writer = df.hint("rebalance", *[F.col(c) for c in partition_by]).write.partitionBy(*partition_by)
    else:
        writer = df.write
    writer = writer.mode("errorifexists")
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once, store it as Parquet in the shared folder and read it back.

    Later stages read the stored files, so a lost executor recomputes from
    them rather than from the raw inputs, and the plan runs exactly once
    (a reliable RDD checkpoint would compute an unpersisted plan twice).
    """
    path = f"{shared_dir(df.sparkSession)}/brandpulse-stages/{label}-{new_run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Give a ``materialize`` whose tables are removed at the end of the block.

    For large steps on the way to a small table: write that one with
    ``materialize`` within the block, and return nothing else that reads the others.
    """
    folder = f"{shared_dir(spark)}/brandpulse-stages/passing-{new_run_id()}"

    def stage(df: DataFrame, label: str) -> DataFrame:
        path = f"{folder}/{label}-{new_run_id()}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield stage
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)
