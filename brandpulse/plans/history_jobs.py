"""Jobs over every uploaded version of every workbook whose cells are kept."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse import schema as s
from brandpulse.operators import penetration as pen
from brandpulse.operators import upload_versions as uv
from brandpulse.plans.workbook_jobs import Workbooks, priority_report_of
from brandpulse.sources.sinks import materialize, run_folder, write_table
from brandpulse.sources.tables import read_table


class WorkbookVersions:
    """Reports of many workbook versions, each built from its own cells alone.

    ``cells`` are keyed by version (see :mod:`brandpulse.operators.upload_versions`) and stored once.
    """

    def __init__(self, cells: DataFrame):
        self.cells = materialize(cells, "version-cells")
        self.workbooks = Workbooks(materialize(uv.sheets_with_cells(self.cells), "version-sheets"), self.cells)

    @cached_property
    def digests(self) -> DataFrame:
        """(dataset_id, digest) of the versions that have cells."""
        return uv.with_version(self.workbooks.datasets())

    @cached_property
    def violations(self) -> DataFrame:
        return uv.with_version(materialize(self.workbooks.violations, "version-violations"))

    @cached_property
    def _scored(self) -> DataFrame:
        w = self.workbooks
        return pen.score_opportunities(w.penetration.join(w.valid, "dataset_id", "left_semi"))

    @cached_property
    def scored(self) -> DataFrame:
        """Penetration rows with their flags, of the valid versions."""
        return uv.with_version(self._scored)

    @cached_property
    def priority(self) -> DataFrame:
        return uv.with_version(priority_report_of(self.workbooks))

    @cached_property
    def risks(self) -> DataFrame:
        """Rows at risk for their own brand owner."""
        return uv.with_version(pen.risk_report_all_owners(self._scored))


def _read_versions(spark: SparkSession, source_dir: str) -> tuple[DataFrame, WorkbookVersions]:
    """(all versions in the upload log, reports of those with cells)."""
    versions = uv.upload_versions(read_table(spark, source_dir, "workbook_uploads"))
    cells = uv.version_cells(
        versions, read_table(spark, source_dir, "sheet_cells"), read_table(spark, source_dir, "earlier_sheet_cells")
    )
    return versions, WorkbookVersions(cells)


def workbook_version_backfill(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild both reports of every version with kept cells, and say how each version fared.

    Writes the priority reports, the risk reports and the violations as tables, the reports partitioned by version.
    Versions are numbered by their latest upload, those without cells included; ``status`` is ``ok`` or the rule that the version breaks.
    """
    versions, kept = _read_versions(spark, source_dir)
    key = ["dataset_id", "digest"]
    violations = write_table(kept.violations, run_folder(kept.violations, "version_violations", out_dir))
    outcome = versions.join(kept.digests, key).join(violations.select(*key, "rule"), key, "left")
    for name, report in (("priority", kept.priority), ("risk", kept.risks)):
        written = write_table(report, run_folder(report, f"version_{name}_reports", out_dir), key)
        outcome = outcome.join(written.groupBy(*key).agg(F.count(F.lit(1)).alias(f"{name}_rows")), key, "left")
    return outcome.select(
        *key,
        "version",
        "uploaded_at",
        F.coalesce("rule", F.lit("ok")).alias("status"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("priority_rows", "risk_rows")],
    )


def report_version_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, dropped and changed report rows between each version with cells and the one before it.

    A version that breaks a rule has empty reports. Rows are grouped by category, brand and country; a group
    is reported if any column or the number of its rows differs.
    """
    versions, kept = _read_versions(spark, source_dir)
    pairs = materialize(uv.successive_versions(versions.join(kept.digests, ["dataset_id", "digest"])), "version-pairs")
    priority = uv.changed_groups(pairs, kept.priority.drop("position"), "priority")
    return priority.unionByName(uv.changed_groups(pairs, kept.risks.drop("row_id"), "risk"))


def opportunity_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each category, brand and country that ever was a top opportunity: in how many versions, since when, and if it still is.

    Only valid versions count; ``still_top`` is false if the last version with cells breaks a rule.
    """
    versions, kept = _read_versions(spark, source_dir)
    versions = materialize(versions.join(kept.digests, ["dataset_id", "digest"]), "kept-versions")
    newest = versions.groupBy("dataset_id").agg(F.max("version").alias("_newest"))
    seen = kept.scored.groupBy("dataset_id", "digest", *uv.REPORT_KEY).agg(F.max("top_opportunity").alias("_top"))
    top_version = F.when(F.col("_top"), F.col("version"))
    history = (
        seen.join(versions.select("dataset_id", "digest", "version"), ["dataset_id", "digest"])
        .groupBy("dataset_id", *uv.REPORT_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.count(top_version).alias("n_top"),
            F.min(top_version).alias("first_top"),
            F.max(top_version).alias("last_top"),
        )
        .filter("n_top > 0")
    )
    return history.join(newest, "dataset_id").select(*history.columns, (F.col("last_top") == F.col("_newest")).alias("still_top"))
