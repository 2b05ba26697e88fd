"""Jobs over the upload log, the ingest history and raw workbook files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandpulse.operators import uploads as up
from brandpulse.sources.sinks import run_folder, write_table
from brandpulse.sources.tables import read_table


def latest_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current version of each dataset with its upload and version counts."""
    return up.latest_uploads(read_table(spark, source_dir, "workbook_uploads"))


def changed_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Datasets whose current upload differs from the last successfully processed content."""
    return up.changed_workbooks(
        read_table(spark, source_dir, "workbook_uploads"),
        read_table(spark, source_dir, "ingest_log"),
    )


def clean_upload_log(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The upload log read with its declared schema, de-duplicated and written as a table."""
    clean = up.clean_log(read_table(spark, source_dir, "workbook_uploads"))
    return write_table(clean, run_folder(clean, "upload_log_clean", out_dir))


def late_upload_report(
    spark: SparkSession, source_dir: str, max_delay_seconds: int = 3600
) -> DataFrame:
    """Uploads whose log rows arrived late or out of order."""
    return up.late_uploads(read_table(spark, source_dir, "workbook_uploads"), max_delay_seconds)


def content_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every upload that changed its dataset's content, in upload-time order."""
    return up.content_changes(read_table(spark, source_dir, "workbook_uploads"))


def upload_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uploads, datasets, content changes, late arrivals and bytes per UTC day."""
    log = read_table(spark, source_dir, "workbook_uploads")
    return up.daily_activity(log, up.content_changes(log))


def fingerprint_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """MD5 fingerprint, short form and length of every workbook file."""
    return up.fingerprints(read_table(spark, source_dir, "workbook_files"))
