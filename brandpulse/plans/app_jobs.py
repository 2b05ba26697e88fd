"""Jobs over raw workbook files: decoding, the upload app's end-to-end run, and report export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse import schema as s
from brandpulse.operators import owners as own
from brandpulse.operators import penetration as pen
from brandpulse.operators import uploads as up
from brandpulse.operators import workbook as wb
from brandpulse.operators.ordering import top_n_within
from brandpulse.plans.workbook_jobs import Workbooks, priority_report_of
from brandpulse.sources.sinks import run_folder, write_table
from brandpulse.sources.tables import read_table
from brandpulse.sources.workbook_files import decode_catalog, decode_workbooks

RULE_ORDER = [
    "unreadable",
    "missing_sheet",
    "same_sheet",
    "header_too_short",
    "stray_text",
    "no_owner",
]


def scan_workbooks(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode every workbook file into one row per non-empty cell and write the cells table."""
    files = read_table(spark, source_dir, "workbook_files")
    _, cells = decode_workbooks(files)
    return write_table(cells, run_folder(cells, "sheet_cells", out_dir))


def list_sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each workbook file's sheets in order; unreadable files get one row with the reason."""
    return decode_catalog(read_table(spark, source_dir, "workbook_files")).select(
        "dataset_id", "sheet_idx", "sheet", "error"
    )


def workbook_app_run(
    spark: SparkSession,
    source_dir: str,
    preferred: str = s.DEFAULT_PREFERRED_OWNER,
    out_dir: str | None = None,
) -> DataFrame:
    """Process uploaded files end to end: fingerprint, find sheets, validate, pick owner, report.

    Writes both reports per file (partitioned by dataset) and a five-row
    preview of each; returns one outcome row per file.
    """
    files = read_table(spark, source_dir, "workbook_files")
    catalog, cells = decode_workbooks(files)
    w = Workbooks(catalog, cells)
    roles = wb.sheet_roles(catalog)
    violations = w.violations.select("dataset_id", F.col("rule").alias("status"))
    usable = w.penetration.join(w.valid, "dataset_id", "left_semi")
    owners = own.default_owner(usable, preferred).select("dataset_id", F.col("owner").alias("_owner"))
    scored = pen.score_opportunities(usable).join(owners, "dataset_id", "left")
    risks = pen.risk_report(scored, F.col("_owner"))
    priority = priority_report_of(w)
    written_p = write_table(priority, run_folder(files, "app_priority", out_dir), ["dataset_id"])
    written_r = write_table(risks, run_folder(files, "app_risks", out_dir), ["dataset_id"])
    write_table(
        top_n_within(written_p, ["dataset_id"], [F.asc("position")], 5, name="preview_position"),
        run_folder(files, "app_priority_preview", out_dir),
    )
    write_table(
        top_n_within(
            written_r, ["dataset_id"], [F.asc("row_id"), F.asc("country")], 5, name="preview_position"
        ),
        run_folder(files, "app_risk_preview", out_dir),
    )
    counts_p = written_p.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_p"))
    counts_r = written_r.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_r"))
    fingerprints = up.fingerprints(files).select("dataset_id", "short_digest")
    ok = F.col("status") == "ok"
    return (
        fingerprints.join(roles, "dataset_id", "left")
        .join(violations, "dataset_id", "left")
        .withColumn("status", F.coalesce(F.col("status"), F.lit("ok")))
        .join(owners, "dataset_id", "left")
        .join(counts_p, "dataset_id", "left")
        .join(counts_r, "dataset_id", "left")
        .select(
            "dataset_id",
            "short_digest",
            "penetration_sheet",
            "drivers_sheet",
            "status",
            F.when(ok, F.col("_owner")).alias("owner"),
            F.when(ok, F.coalesce(F.col("_p"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("priority_rows"),
            F.when(ok, F.coalesce(F.col("_r"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("risk_rows"),
        )
    )
