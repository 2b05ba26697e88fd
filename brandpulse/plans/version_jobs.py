"""Comparing the reports of successive deliveries of a workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.operators import uploads as up
from brandpulse.operators import versions as ver
from brandpulse.plans.workbook_jobs import Workbooks, batch_report_counts
from brandpulse.sources.tables import read_table

# A periodic delivery is named <family>_<year>w<week>_<sequence>.xlsx; the family
# (folder and name) identifies the workbook across deliveries.
DELIVERY_PATTERN = r"^(.+)_\d{4}w\d{1,2}_\d+\.xlsx$"


def report_version_diff(
    spark: SparkSession,
    source_dir: str,
    family_pattern: str = DELIVERY_PATTERN,
    owner: str | None = None,
) -> DataFrame:
    """New, dropped and changed priority and risk rows between consecutive deliveries.

    Deliveries of one workbook family (the first group of ``family_pattern``
    in the dataset id) are ordered by the upload time of their current
    version in the upload log; each is compared with the one before it.
    Priority rows compare position and 26-week value change; risk rows
    compare the label (each dataset's default owner unless ``owner`` is given).
    """
    w = Workbooks.read(spark, source_dir)
    times = up.latest_uploads(read_table(spark, source_dir, "workbook_uploads")).select(
        "dataset_id", F.col("uploaded_at").alias("version_time")
    )
    versions = (
        w.datasets()
        .withColumn("family", F.regexp_extract("dataset_id", family_pattern, 1))
        .filter(F.col("family") != "")
        .join(times, "dataset_id", "inner")
    )
    pairs = ver.consecutive_versions(versions)
    involved = pairs.select(F.col("old_dataset_id").alias("dataset_id")).unionByName(
        pairs.select(F.col("new_dataset_id").alias("dataset_id"))
    ).distinct()
    _, priority, risks = batch_report_counts(w, owner)
    p = ver.diff_reports(
        pairs, priority.join(involved, "dataset_id", "left_semi"), "priority", "value_change_26", "position"
    )
    r = ver.diff_reports(pairs, risks.join(involved, "dataset_id", "left_semi"), "risk", "risk", "risk")
    return p.unionByName(r)
