"""Jobs over decoded workbooks (``sheet_cells`` and ``sheet_catalog``).

A workbook dataset is validated (sheet roles, header depth, stray text in
measure columns, owners present); datasets with any violation are held
back and get no report rows, so one bad workbook never stops a batch.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse import schema as s
from brandpulse.functions.missing import classify_cells
from brandpulse.operators import drivers as drv
from brandpulse.operators import owners as own
from brandpulse.operators import penetration as pen
from brandpulse.operators import workbook as wb
from brandpulse.plans import table_jobs
from brandpulse.sources.sinks import materialize, run_folder, write_table
from brandpulse.sources.tables import read_table


class Workbooks:
    """The stages of the workbook path, each built once per job and shared.

    The role-tagged cells are read anew by each stage, so no cache outlives
    the job or hides a replaced input; the small derived tables (headers, violations)
    and the tidy penetration and driver rows are stored in the shared folder,
    which cuts their lineage: a lost executor recomputes from those files,
    not from the raw cells.
    """

    def __init__(self, catalog: DataFrame, cells: DataFrame):
        self.catalog = catalog
        self.cells = cells

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "Workbooks":
        return cls(
            read_table(spark, source_dir, "sheet_catalog"),
            read_table(spark, source_dir, "sheet_cells"),
        )

    @cached_property
    def rcells(self) -> DataFrame:
        return wb.role_cells(self.cells, self.catalog)

    @cached_property
    def headers(self) -> DataFrame:
        return materialize(wb.resolve_headers(self.rcells), "headers")

    @cached_property
    def labels(self) -> DataFrame:
        return wb.measure_column_labels(self.headers)

    def datasets(self) -> DataFrame:
        return self.catalog.select("dataset_id").distinct()

    @cached_property
    def selection_violations(self) -> DataFrame:
        return materialize(wb.check_sheet_selection(self.catalog), "selection")

    @cached_property
    def header_checks(self) -> tuple[DataFrame, DataFrame]:
        header, stray = wb.header_violations(
            self.catalog, self.rcells, self.headers, self.selection_violations
        )
        return materialize(header, "header_checks"), stray

    @cached_property
    def loadable(self) -> DataFrame:
        """Datasets passing the sheet-selection and header-layout checks."""
        header, _ = self.header_checks
        return (
            self.datasets()
            .join(self.selection_violations, "dataset_id", "left_anti")
            .join(header, "dataset_id", "left_anti")
        )

    @cached_property
    def penetration(self) -> DataFrame:
        return materialize(wb.load_penetration(self.rcells, self.labels, self.loadable), "penetration")

    @cached_property
    def owner_violations(self) -> DataFrame:
        empty = self.loadable.join(self.penetration, "dataset_id", "left_anti")
        return empty.select(
            "dataset_id",
            F.lit("no_owner").alias("rule"),
            F.lit("no penetration row keeps all seven dimensions and a measure").alias("detail"),
        )

    @cached_property
    def violations(self) -> DataFrame:
        header, _ = self.header_checks
        return (
            self.selection_violations.unionByName(header)
            .unionByName(self.owner_violations)
        )

    @cached_property
    def valid(self) -> DataFrame:
        """Datasets without any violation."""
        return materialize(self.datasets().join(self.violations, "dataset_id", "left_anti"), "valid")

    @cached_property
    def drivers(self) -> DataFrame:
        return materialize(wb.load_value_drivers(self.rcells, self.headers, self.loadable), "drivers")


# ---------------------------------------------------------------- sheets


def detect_sheet_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each workbook's penetration and value-driver sheet, picked by name keywords."""
    return wb.sheet_roles(read_table(spark, source_dir, "sheet_catalog"))


def check_sheet_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workbooks that cannot be opened, lack a role sheet, or would use one sheet twice."""
    return wb.check_sheet_selection(read_table(spark, source_dir, "sheet_catalog"))


def normalize_missing_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every decoded cell classified as number, text or missing."""
    return classify_cells(read_table(spark, source_dir, "sheet_cells")).select(
        "dataset_id", "sheet_idx", "row_idx", "col_idx", "kind", "value", "clean_text"
    )


def resolve_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged multi-row headers of every chosen sheet, filled within their parents."""
    return Workbooks.read(spark, source_dir).headers


def measure_column_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country, horizon and change flag of every penetration measure column."""
    return Workbooks.read(spark, source_dir).labels


def name_driver_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names and targets of every value-driver measure column."""
    return wb.name_driver_columns(Workbooks.read(spark, source_dir).headers)


def split_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each penetration data row's number and dimension labels."""
    return wb.split_dimensions(Workbooks.read(spark, source_dir).rcells)


def unpivot_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """The penetration grid as one row per data row and labelled measure column."""
    w = Workbooks.read(spark, source_dir)
    return wb.unpivot_measures(w.rcells, w.labels)


# ---------------------------------------------------------------- validation


def check_header_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workbooks whose sheets are too short for their headers or hold text in measure columns."""
    header, _ = Workbooks.read(spark, source_dir).header_checks
    return header


def quarantine_measure_text(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Every measure cell holding unusable text, written to a quarantine table."""
    _, stray = Workbooks.read(spark, source_dir).header_checks
    return write_table(stray, run_folder(stray, "measure_text_quarantine", out_dir))


def check_owners_present(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workbooks whose penetration sheet yields no usable row, hence no owner."""
    return Workbooks.read(spark, source_dir).owner_violations


def validation_report(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Each workbook's first validation failure, written as a table."""
    v = Workbooks.read(spark, source_dir).violations
    return write_table(v, run_folder(v, "violations", out_dir))


# ---------------------------------------------------------------- tidy tables


def load_penetration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tidy penetration rows of every workbook passing the sheet and header checks."""
    return Workbooks.read(spark, source_dir).penetration


def load_value_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver rows of every workbook with all key and measure columns."""
    return Workbooks.read(spark, source_dir).drivers


def header_layout_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each workbook's penetration layout."""
    w = Workbooks.read(spark, source_dir)
    return wb.header_layout_profile(w.catalog, w.rcells, w.headers, w.selection_violations)


def duplicate_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Penetration data rows repeating another row of the same sheet."""
    return wb.duplicate_source_rows(Workbooks.read(spark, source_dir).rcells)


def duplicate_driver_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver keys occurring on more than one driver row."""
    return wb.duplicate_driver_keys(Workbooks.read(spark, source_dir).drivers)


# ---------------------------------------------------------------- reports


def priority_report_of(w: Workbooks, tangible=s.DEFAULT_TANGIBLE, growing=s.DEFAULT_GROWING) -> DataFrame:
    """Ranked priority report rows of every valid workbook."""
    valid = w.valid
    scored = pen.score_opportunities(w.penetration.join(valid, "dataset_id", "left_semi"), tangible, growing)
    drivers = w.drivers.join(valid, "dataset_id", "left_semi")
    return drv.priority_report(drv.priority_rows(scored, drivers))


def workbook_priority_report(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Each valid workbook's ranked priority report, written partitioned by dataset."""
    report = priority_report_of(Workbooks.read(spark, source_dir))
    return write_table(
        report, run_folder(report, "workbook_priority_report", out_dir), partition_by=["dataset_id"]
    )


def workbook_risk_report(
    spark: SparkSession,
    source_dir: str,
    preferred: str = s.DEFAULT_PREFERRED_OWNER,
    out_dir: str | None = None,
) -> DataFrame:
    """The risk report of every request for a valid workbook, written per request."""
    w = Workbooks.read(spark, source_dir)
    rows = w.penetration.join(w.valid, "dataset_id", "left_semi")
    requests = read_table(spark, source_dir, "owner_requests").join(w.valid, "dataset_id", "left_semi")
    risks = table_jobs.requested_risks(rows, own.resolve_requests(requests, rows, preferred))
    return write_table(
        risks, run_folder(risks, "workbook_risk_report", out_dir), partition_by=["request_id"]
    )


def request_resolution(
    spark: SparkSession, source_dir: str, preferred: str = s.DEFAULT_PREFERRED_OWNER
) -> DataFrame:
    """Every request resolved against delivered tables and decoded workbooks alike."""
    rows = table_jobs.usable_penetration(spark, source_dir).unionByName(
        Workbooks.read(spark, source_dir).penetration
    )
    return own.resolve_requests(read_table(spark, source_dir, "owner_requests"), rows, preferred)


def batch_report_counts(
    w: Workbooks,
    owner: str | None = None,
    tangible=s.DEFAULT_TANGIBLE,
    growing=s.DEFAULT_GROWING,
    preferred: str = s.DEFAULT_PREFERRED_OWNER,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(outcomes, priority rows, risk rows) of the batch job over workbooks ``w``.

    Without an owner each dataset's default owner is used for its risk report.
    """
    valid = w.valid
    usable = w.penetration.join(valid, "dataset_id", "left_semi")
    priority = priority_report_of(w, tangible, growing)
    scored = table_jobs.with_risk_owner(
        pen.score_opportunities(usable, tangible, growing), usable, owner, preferred
    )
    risks = pen.risk_report(scored, F.col("_risk_owner"))
    counts = (
        w.datasets()
        .join(valid.withColumn("_ok", F.lit(True)), "dataset_id", "left")
        .join(priority.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_p")), "dataset_id", "left")
        .join(risks.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_r")), "dataset_id", "left")
        .select(
            "dataset_id",
            F.when(F.col("_ok"), F.lit("ok")).otherwise(F.lit("held_back")).alias("status"),
            F.coalesce(F.col("_p"), F.lit(0)).cast("long").alias("priority_rows"),
            F.coalesce(F.col("_r"), F.lit(0)).cast("long").alias("risk_rows"),
        )
    )
    return counts, priority, risks


def batch_brand_reports(
    spark: SparkSession,
    source_dir: str,
    owner: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """The whole batch job: validate every workbook, write both reports and the violations.

    Returns one outcome row per workbook, computed from the written reports.
    """
    w = Workbooks.read(spark, source_dir)
    violations = w.violations
    write_table(violations, run_folder(violations, "violations", out_dir))
    _, priority, risks = batch_report_counts(w, owner)
    written_p = write_table(priority, run_folder(priority, "batch_priority", out_dir), ["dataset_id"])
    written_r = write_table(risks, run_folder(risks, "batch_risks", out_dir), ["dataset_id"])
    valid = w.valid.withColumn("_ok", F.lit(True))
    return (
        w.datasets()
        .join(valid, "dataset_id", "left")
        .join(written_p.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_p")), "dataset_id", "left")
        .join(written_r.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_r")), "dataset_id", "left")
        .select(
            "dataset_id",
            F.when(F.col("_ok"), F.lit("ok")).otherwise(F.lit("held_back")).alias("status"),
            F.coalesce(F.col("_p"), F.lit(0)).cast("long").alias("priority_rows"),
            F.coalesce(F.col("_r"), F.lit(0)).cast("long").alias("risk_rows"),
        )
    )
