"""The upload log: current versions, content changes, late arrivals and fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.operators.ordering import with_later_min, with_positions

UPLOAD_COLS = [
    "upload_id",
    "dataset_id",
    "file_name",
    "digest",
    "size_bytes",
    "uploaded_at",
    "received_at",
    "uploaded_by",
]


def delay_micros() -> F.Column:
    """Microseconds from upload to arrival of the log row (zone-free)."""
    return F.expr("timestampdiff(MICROSECOND, uploaded_at, received_at)")


def delay_seconds() -> F.Column:
    """Whole seconds from upload to arrival of the log row, truncated toward zero."""
    return F.expr("timestampdiff(MICROSECOND, uploaded_at, received_at) div 1000000").cast("long")


def epoch_micros(name: str) -> F.Column:
    """Microseconds since 1970-01-01 of a zone-free timestamp column."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {name})")


def unique_uploads(log: DataFrame) -> DataFrame:
    """One row per upload id; log rows that repeat exactly collapse (map-side first)."""
    return log.dropDuplicates(["upload_id"])


def clean_log(log: DataFrame) -> DataFrame:
    """The de-duplicated upload log with the delivery delay in whole seconds."""
    return unique_uploads(log).select(*UPLOAD_COLS, delay_seconds().alias("delay_seconds"))


def latest_uploads(log: DataFrame) -> DataFrame:
    """The current upload of each dataset (latest upload time, then highest id) and counts.

    Repeated log rows cannot change a maximum or a distinct count, so no
    de-duplication pass is needed; ``received_at`` plays no part.
    """
    best = F.max(F.struct("uploaded_at", "upload_id", "digest"))
    return (
        log.groupBy("dataset_id")
        .agg(
            best.alias("_best"),
            F.count_distinct("upload_id").alias("n_uploads"),
            F.count_distinct("digest").alias("n_versions"),
        )
        .select(
            "dataset_id",
            F.col("_best.upload_id").alias("upload_id"),
            F.col("_best.digest").alias("digest"),
            F.col("_best.uploaded_at").alias("uploaded_at"),
            F.col("n_uploads").cast("long"),
            F.col("n_versions").cast("long"),
        )
    )


def last_processed(ingest_log: DataFrame) -> DataFrame:
    """The digest of each dataset's latest successful run (ties: greatest digest)."""
    return (
        ingest_log.filter(F.col("status") == "ok")
        .groupBy("dataset_id")
        .agg(F.max(F.struct("ingested_at", "digest")).alias("_last"))
        .select("dataset_id", F.col("_last.digest").alias("previous_digest"))
    )


def changed_workbooks(log: DataFrame, ingest_log: DataFrame) -> DataFrame:
    """Datasets whose current content differs from the last successfully processed one."""
    current = latest_uploads(log)
    return (
        current.join(last_processed(ingest_log), "dataset_id", "left")
        .filter(F.col("previous_digest").isNull() | (F.col("digest") != F.col("previous_digest")))
        .select("dataset_id", "digest", "previous_digest", "uploaded_at")
    )


def content_changes(log: DataFrame) -> DataFrame:
    """Uploads whose content differs from the dataset's previous upload (first uploads too).

    Uploads are ordered by upload time, then id, so the order in which log
    rows arrived does not matter. Each upload's position within its dataset
    comes from the skew-safe positions, and the previous upload is found by
    a join on (dataset, position - 1), so no single task orders a whole dataset.
    """
    ranked = with_positions(
        unique_uploads(log).select("upload_id", "dataset_id", "digest", "uploaded_at"),
        ["dataset_id"],
        [F.asc("uploaded_at"), F.asc("upload_id")],
        name="_pos",
    )
    previous = ranked.select(
        "dataset_id", (F.col("_pos") + 1).alias("_pos"), F.col("digest").alias("previous_digest")
    )
    return (
        ranked.join(previous, ["dataset_id", "_pos"], "left")
        .filter(F.col("previous_digest").isNull() | (F.col("digest") != F.col("previous_digest")))
        .select("upload_id", "dataset_id", "digest", "previous_digest", "uploaded_at")
    )


def late_uploads(log: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Uploads whose log row arrived more than ``max_delay_seconds`` late or out of order.

    Out of order: another upload of the same dataset was uploaded later but
    its log row arrived earlier. The minimum arrival time over strictly later
    uploads (a skew-safe suffix minimum) answers that without comparing pairs.
    """
    rows = with_later_min(
        clean_log(log).withColumn("_t", epoch_micros("uploaded_at")),
        ["dataset_id"],
        "_t",
        "received_at",
        "_min_later",
    )
    out_of_order = F.coalesce(F.col("_min_later") < F.col("received_at"), F.lit(False))
    late = delay_micros() > F.lit(max_delay_seconds * 1_000_000)
    return rows.filter(late | out_of_order).select(
        "upload_id",
        "dataset_id",
        "uploaded_at",
        "received_at",
        "delay_seconds",
        out_of_order.alias("out_of_order"),
    )


def daily_activity(log: DataFrame, changes: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per UTC day of upload time: uploads, datasets, content changes, late arrivals, bytes."""
    uploads = unique_uploads(log)
    flagged = uploads.join(
        changes.select("upload_id").withColumn("_changed", F.lit(True)), "upload_id", "left"
    )
    late = delay_micros() > F.lit(late_seconds * 1_000_000)
    return (
        flagged.groupBy(F.window("uploaded_at", "1 day").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_uploads"),
            F.count_distinct("dataset_id").alias("n_datasets"),
            F.count_if(F.coalesce(F.col("_changed"), F.lit(False))).alias("n_changes"),
            F.count_if(late).alias("n_late"),
            F.sum("size_bytes").alias("total_bytes"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            *[F.col(c).cast("long") for c in ("n_uploads", "n_datasets", "n_changes", "n_late", "total_bytes")],
        )
    )


def fingerprints(files: DataFrame) -> DataFrame:
    """MD5 of each file's bytes (32 hex digits and the 8-digit short form) and its length."""
    digest = F.md5(F.col("content"))
    return files.select(
        "dataset_id",
        digest.alias("digest"),
        F.substring(digest, 1, 8).alias("short_digest"),
        F.length("content").cast("long").alias("length"),
    )
