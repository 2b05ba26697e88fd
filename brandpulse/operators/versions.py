"""Comparing the reports of two deliveries of the same workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.operators.ordering import with_positions

KEY = ["country", "category", "brand"]


def consecutive_versions(versions: DataFrame) -> DataFrame:
    """Pair each version with the previous one of its family.

    ``versions`` has (family, dataset_id, version_time); versions are ordered
    by time, then dataset id, with skew-safe positions and a self-join.
    """
    ranked = with_positions(
        versions, ["family"], [F.asc("version_time"), F.asc("dataset_id")], name="_pos"
    )
    previous = ranked.select(
        "family", (F.col("_pos") + 1).alias("_pos"), F.col("dataset_id").alias("old_dataset_id")
    )
    return ranked.join(previous, ["family", "_pos"], "inner").select(
        "family", "old_dataset_id", F.col("dataset_id").alias("new_dataset_id")
    )


def _per_key(report: DataFrame, value: str, rank: str) -> DataFrame:
    """One row per dataset and key: the best-ranked row's value (reports may repeat keys)."""
    return report.groupBy("dataset_id", *KEY).agg(
        F.min_by(F.struct(F.col(rank).alias("rank"), F.col(value).alias("value")), F.col(rank)).alias("_best")
    ).select("dataset_id", *KEY, F.col("_best.rank").alias("rank"), F.col("_best.value").alias("value"))


def diff_reports(
    pairs: DataFrame, old_and_new: DataFrame, kind: str, value: str, rank: str
) -> DataFrame:
    """New, dropped and changed report rows between each pair of datasets.

    ``old_and_new`` holds the report rows of every dataset in ``pairs``.
    A key present in both versions is 'changed' when its value or rank moved.
    """
    best = _per_key(old_and_new, value, rank)
    old = pairs.join(
        best.withColumnRenamed("dataset_id", "old_dataset_id")
        .withColumnRenamed("rank", "old_rank")
        .withColumnRenamed("value", "old_value"),
        "old_dataset_id",
    )
    new = pairs.join(
        best.withColumnRenamed("dataset_id", "new_dataset_id")
        .withColumnRenamed("rank", "new_rank")
        .withColumnRenamed("value", "new_value"),
        "new_dataset_id",
    )
    both = old.join(new, ["family", "old_dataset_id", "new_dataset_id", *KEY], "full_outer")
    status = (
        F.when(F.col("old_rank").isNull() & F.col("old_value").isNull(), F.lit("new"))
        .when(F.col("new_rank").isNull() & F.col("new_value").isNull(), F.lit("dropped"))
        .when(
            ~F.col("old_value").eqNullSafe(F.col("new_value"))
            | ~F.col("old_rank").eqNullSafe(F.col("new_rank")),
            F.lit("changed"),
        )
    )
    return (
        both.withColumn("status", status)
        .filter(F.col("status").isNotNull())
        .select(
            "family",
            "old_dataset_id",
            "new_dataset_id",
            F.lit(kind).alias("kind"),
            *KEY,
            "status",
            F.col("old_rank").cast("string").alias("old_rank"),
            F.col("new_rank").cast("string").alias("new_rank"),
            F.col("old_value").cast("string").alias("old_value"),
            F.col("new_value").cast("string").alias("new_value"),
        )
    )
