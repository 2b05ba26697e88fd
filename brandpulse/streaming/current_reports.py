"""The current reports of every workbook, kept up to date while the upload log streams in.

Reports are stored once per version. A table of processed uploads says which version
is each dataset's newest, by upload time and id, whatever the order in which log rows arrived. Reading
the reports of the newest version leaves nothing over from replaced ones, also where the
newest version has no report rows at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse import schema as s
from brandpulse.operators import upload_versions as uv
from brandpulse.operators import uploads as up
from brandpulse.plans.history_jobs import WorkbookVersions
from brandpulse.sources.sinks import materialize
from brandpulse.sources.tables import read_table
from brandpulse.streaming.tables import VersionedTable, run_to_end, state_root, stream_source


class ReportStore:
    """The tables that the stream writes below ``root``, and what they hold now."""

    def __init__(self, spark: SparkSession, root: str):
        self.processed = VersionedTable(spark, f"{root}/processed", s.PROCESSED_UPLOADS)
        self.reports = VersionedTable(spark, f"{root}/reports", s.VERSION_REPORTS)
        self.violations = VersionedTable(spark, f"{root}/violations", s.VERSION_VIOLATIONS)

    def newest(self, before_batch: int | None = None) -> DataFrame:
        """Each dataset's newest processed upload, optionally without what a batch itself wrote."""
        rows = self.processed.all_rows()
        if before_batch is not None:
            rows = rows.filter(F.col("_batch") != before_batch)
        best = rows.groupBy("dataset_id").agg(F.max(F.struct("uploaded_at", "upload_id", "digest")).alias("best"))
        return best.select("dataset_id", "best.*")

    def current(self, table: VersionedTable) -> DataFrame:
        """Rows of ``table`` that belong to each dataset's newest version."""
        return table.union_all().join(self.newest().select("dataset_id", "digest"), ["dataset_id", "digest"], "left_semi")


def _report_rows(versions: WorkbookVersions) -> DataFrame:
    """Rows of both reports in the columns of ``VERSION_REPORTS``."""
    priority = versions.priority.withColumns({"report": F.lit("priority"), "risk": F.lit(None).cast("string")})
    nothing = {c: F.lit(None) for c in ("position", "value_change_52", "value_change_26")}
    risks = versions.risks.withColumns({"report": F.lit("risk"), **nothing})
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in s.VERSION_REPORTS]
    return priority.select(*columns).unionByName(risks.select(*columns))


def refresh_reports(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, files_per_batch: int = 1000
) -> ReportStore:
    """Process the uploads that arrived since the last call and return the store.

    For each dataset a micro-batch takes the newest of its uploads whose version has cells. If it is newer than
    what was processed, its reports and violations are built, unless that version has them already. A batch's work depends on
    the datasets it touches. It commits its tables one by one and ends with the processed uploads: a run
    that was stopped anywhere does the rest when it is called again.
    """
    store = ReportStore(spark, state_root(spark, "current_reports", source_dir, out_dir))
    cells = read_table(spark, source_dir, "sheet_cells")
    earlier = read_table(spark, source_dir, "earlier_sheet_cells")
    log = read_table(spark, source_dir, "workbook_uploads")
    last = up.latest_uploads(log).select("dataset_id", "digest", F.lit(True).alias("is_last"))
    replaced = earlier.select("dataset_id", "digest").distinct().join(last, ["dataset_id", "digest"], "left_anti")
    kept = last.join(cells.select("dataset_id").distinct(), "dataset_id", "left_semi")
    kept = materialize(kept.unionByName(replaced.withColumn("is_last", F.lit(False))), "versions-with-cells")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.processed.committed(batch_id):
            return
        known = store.newest(before_batch=batch_id).select("dataset_id", F.struct("uploaded_at", "upload_id").alias("known"))
        uploads = batch.join(kept, ["dataset_id", "digest"]).groupBy("dataset_id")
        newest = uploads.agg(F.max(F.struct("uploaded_at", "upload_id", "digest", "is_last")).alias("best"))
        newer = newest.select("dataset_id", "best.*").join(known, "dataset_id", "left")
        newer = newer.filter(F.col("known").isNull() | (F.struct("uploaded_at", "upload_id") > F.col("known"))).drop("known")
        newer = materialize(newer, "newer-versions")
        built = store.processed.all_rows().filter(F.col("_batch") != batch_id).select("dataset_id", "digest")
        versions = WorkbookVersions(uv.version_cells(newer.join(built, ["dataset_id", "digest"], "left_anti"), cells, earlier))
        store.violations.write(versions.violations, batch_id)
        store.reports.write(_report_rows(versions), batch_id)
        store.processed.write(newer, batch_id)

    uploads = stream_source(spark, source_dir, "workbook_uploads", s.WORKBOOK_UPLOADS, files_per_batch)
    run_to_end(uploads.writeStream.foreachBatch(handle), f"{store.processed.path.rsplit('/', 1)[0]}/checkpoint")
    return store


def current_reports(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, files_per_batch: int = 1000
) -> DataFrame:
    """Both reports of each dataset's newest version with cells, after all uploads so far were processed.

    A dataset whose newest version breaks a rule, or has empty reports, gives no rows.
    """
    store = refresh_reports(spark, source_dir, out_dir, files_per_batch)
    return store.current(store.reports)


def current_violations(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, files_per_batch: int = 1000
) -> DataFrame:
    """The rules that the newest versions break; what a newer version repaired is gone."""
    store = refresh_reports(spark, source_dir, out_dir, files_per_batch)
    return store.current(store.violations)
