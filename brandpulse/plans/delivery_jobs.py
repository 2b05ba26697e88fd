"""Delivering reports: file export with a manifest, and incremental refresh of workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandpulse import schema as s
from brandpulse.operators import drivers as drv
from brandpulse.operators import owners as own
from brandpulse.operators import penetration as pen
from brandpulse.operators import uploads as up
from brandpulse.plans import table_jobs
from brandpulse.plans.workbook_jobs import Workbooks, batch_report_counts
from brandpulse.session import qualified
from brandpulse.sources import xlsx
from brandpulse.sources.report_files import dataset_folder, safe_name, write_reports
from brandpulse.sources.sinks import materialize, run_folder, write_table
from brandpulse.sources.tables import read_table
from brandpulse.streaming.tables import VersionedTable

PRIORITY_FILE_COLS = [c for c in s.PRIORITY_REPORT_COLS if c not in ("dataset_id", "position")]
RISK_FILE_COLS = [
    "currency",
    "category",
    "brand_owner",
    "brand",
    "country",
    *s.PEN_MEASURES,
    *s.FLAGS,
]


def export_reports(
    priority: DataFrame, risks: DataFrame, names: DataFrame, folder: str, max_rows: int = xlsx.MAX_ROWS - 1
) -> DataFrame:
    """Write one ``.xlsx`` per dataset (priority) and per request (risks); lazily returns the manifest.

    ``names`` gives each dataset the owner its priority file is named after.
    Files carry the report's display labels, 'Yes'/'No' flags, blanks for
    missing values and 'inf'/'-inf' for infinite shares, rows in report order.
    A report of more than ``max_rows`` rows is refused: its manifest row has no ``path``.
    """
    named = priority.join(names.select("dataset_id", F.col("owner").alias("_name")), "dataset_id", "left").select(
        "*", F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("string").alias("owner")
    )
    risk_labels = {c: s.PRIORITY_LABELS[c] for c in RISK_FILE_COLS} | {"risk": "{owner} risk"}
    kinds = [
        ("priority", named, [safe_name(F.col("_name"))], "Priority Brands", "_priority_brands.xlsx",
         {c: s.PRIORITY_LABELS[c] for c in PRIORITY_FILE_COLS}, ["position"]),
        ("risks", risks, [F.col("request_id"), F.lit("/"), safe_name(F.col("owner"))], "Risks", "_risks.xlsx",
         risk_labels, ["row_id", "country"]),
    ]
    manifests = []
    for kind, report, name, sheet, ending, labels, order in kinds:
        place = F.concat(F.lit(f"{folder}/{kind}/"), dataset_folder(F.col("dataset_id")), F.lit("/"), *name, F.lit(ending))
        rows = materialize(report.withColumn("path", place), f"{kind}-report-rows")
        lengths = rows.groupBy("dataset_id", "request_id", "owner", "path").agg(F.count(F.lit(1)).alias("rows"))
        refused = lengths.filter(F.col("rows") > max_rows).select("path")
        written = write_reports(rows.join(refused, "path", "left_anti"), sheet, labels, order)
        # Joined to the lengths last, so a manifest row has a path only if its file was written.
        found = lengths.join(written.withColumnRenamed("path", "_written"), F.col("path") == F.col("_written"), "left")
        manifests.append(
            found.select("dataset_id", F.lit(kind).alias("kind"), "request_id", "owner", "rows", F.col("_written").alias("path"))
        )
    return manifests[0].unionByName(manifests[1])


def report_export(
    spark: SparkSession,
    source_dir: str,
    preferred: str = s.DEFAULT_PREFERRED_OWNER,
    out_dir: str | None = None,
    max_rows: int = xlsx.MAX_ROWS - 1,
) -> DataFrame:
    """Write each dataset's priority report and each request's risk report as files.

    Returns one row per written report. The manifest, a table beside the files, also has the refused ones: those of
    more than ``max_rows`` rows, by default what the format can hold, with their length and no path.
    """
    usable = table_jobs.usable_penetration(spark, source_dir)
    priority = drv.priority_report(
        drv.priority_rows(pen.score_opportunities(usable), table_jobs.ingested_drivers(spark, source_dir))
    )
    requests = read_table(spark, source_dir, "owner_requests")
    risks = table_jobs.requested_risks(usable, own.resolve_requests(requests, usable, preferred))
    folder = qualified(spark, run_folder(usable, "report_files", out_dir))
    manifest = export_reports(priority, risks, own.default_owner(usable, preferred), folder, max_rows)
    written = write_table(manifest, f"{folder}/_manifest").filter("path is not null")
    return written.select("dataset_id", "kind", "request_id", "owner", "rows")


def incremental_workbook_refresh(
    spark: SparkSession,
    source_dir: str,
    owner: str | None = None,
    out_dir: str | None = None,
    run_id: int = 0,
) -> DataFrame:
    """Recompute reports only for workbooks whose content changed since their last good run.

    Changed datasets are those whose current upload digest differs from the
    last 'ok' ingest (the given history plus the runs recorded in
    ``out_dir``). Their outcome, reports and ingest-log rows are written
    under one commit for ``run_id``: rerunning the same run after a stop
    writes nothing twice and returns the same rows. Reports are read per
    dataset from the newest run that wrote them, so unchanged datasets
    keep their earlier reports.
    """
    root = out_dir.rstrip("/") if out_dir else run_folder(spark.range(0), "incremental")
    own_log = VersionedTable(spark, f"{root}/ingest_log", s.INGEST_LOG)
    outcomes = VersionedTable(
        spark,
        f"{root}/outcomes",
        T.StructType(
            [
                T.StructField("dataset_id", T.StringType()),
                T.StructField("digest", T.StringType()),
                T.StructField("status", T.StringType()),
                T.StructField("priority_rows", T.LongType()),
                T.StructField("risk_rows", T.LongType()),
            ]
        ),
    )
    if not outcomes.committed(run_id):
        uploads = read_table(spark, source_dir, "workbook_uploads")
        # Rows that this run wrote before it was stopped are not history to its rerun.
        earlier = own_log.all_rows().filter(F.col("_batch") != run_id).drop("_batch")
        history = read_table(spark, source_dir, "ingest_log").unionByName(earlier)
        catalog = read_table(spark, source_dir, "sheet_catalog")
        changed = up.changed_workbooks(uploads, history).join(
            catalog.select("dataset_id").distinct(), "dataset_id", "left_semi"
        ).persist()
        w = Workbooks(
            catalog.join(changed, "dataset_id", "left_semi"),
            read_table(spark, source_dir, "sheet_cells").join(changed, "dataset_id", "left_semi"),
        )
        counts, priority, risks = batch_report_counts(w, owner)
        VersionedTable(spark, f"{root}/priority", priority.schema).write(priority, run_id)
        VersionedTable(spark, f"{root}/risks", risks.schema).write(risks, run_id)
        VersionedTable(spark, f"{root}/violations", w.violations.schema).write(w.violations, run_id)
        result = counts.join(changed.select("dataset_id", "digest"), "dataset_id").select(
            "dataset_id", "digest", "status", "priority_rows", "risk_rows"
        )
        own_log.write(
            result.select(
                "dataset_id",
                "digest",
                F.localtimestamp().alias("ingested_at"),
                F.when(F.col("status") == "ok", F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
            ),
            run_id,
        )
        outcomes.write(result, run_id)
        changed.unpersist()
    return outcomes.all_rows().filter(F.col("_batch") == run_id).drop("_batch")
