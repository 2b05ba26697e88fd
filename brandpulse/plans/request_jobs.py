"""Answering report requests in one job, whatever form their datasets have."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.operators import drivers as drv
from brandpulse.operators import owners as own
from brandpulse.operators import penetration as pen
from brandpulse.plans.table_jobs import requested_priorities, requested_risks
from brandpulse.plans.workbook_jobs import Workbooks
from brandpulse.sources.sinks import materialize, run_folder, write_table
from brandpulse.sources.tables import read_table
from brandpulse.sources.workbook_files import decode_workbooks

#: Where a dataset is looked up, in this order.
SOURCES = {"table": "brand_penetration", "workbook": "sheet_catalog", "file": "workbook_files"}


def asked_datasets(requests: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Datasets that are asked for, with the name of the first of ``tables`` that holds each (``source``)."""
    asked = requests.select("dataset_id").distinct()
    found = [
        table.select("dataset_id").join(asked, "dataset_id", "left_semi").select("dataset_id", F.lit(i).alias("place"))
        for i, table in enumerate(tables.values())
    ]
    first = found[0].unionByName(found[1]).unionByName(found[2]).groupBy("dataset_id").agg(F.min("place").alias("place"))
    return first.select("dataset_id", F.element_at(F.array(*map(F.lit, tables)), F.col("place") + 1).alias("source"))


def request_batch_run(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every report request: with a delivered table, a decoded workbook or a raw workbook file.

    Only datasets that a request asks for are read, and only files that nothing else covers are decoded.
    Writes the workbooks' violations and, for each request, its priority report and its owner's risk report
    (partitioned by ``request_id``). Returns one row per request: the ``source`` of its dataset, ``status``
    (``unknown_dataset``, the rule that its workbook breaks, ``no_data``, ``negative_threshold`` or ``ok``),
    the owner of the risk report (the requested one if the dataset has it, else the first) and the length of both reports.
    """
    requests = read_table(spark, source_dir, "owner_requests")
    tables = {source: read_table(spark, source_dir, name) for source, name in SOURCES.items()}
    asked = materialize(asked_datasets(requests, tables), "asked-datasets")

    def of(source: str, table: DataFrame) -> DataFrame:
        return table.join(asked.filter(F.col("source") == source), "dataset_id", "left_semi")

    sheets, cells = decode_workbooks(of("file", tables["file"]))
    workbooks = Workbooks(
        of("workbook", tables["workbook"]).unionByName(sheets),
        of("workbook", read_table(spark, source_dir, "sheet_cells")).unionByName(cells),
    )
    violations = write_table(workbooks.violations, run_folder(asked, "violations", out_dir))
    penetration = pen.usable_rows(pen.ingest_penetration(of("table", tables["table"])))
    penetration = penetration.unionByName(workbooks.penetration.join(workbooks.valid, "dataset_id", "left_semi"))
    drivers = drv.ingest_drivers(of("table", read_table(spark, source_dir, "brand_drivers"))).unionByName(workbooks.drivers)

    resolved = materialize(own.resolve_requests(requests, penetration, preferred=None), "resolved-requests")
    priorities = requested_priorities(penetration, drivers, resolved)
    answers = resolved.join(asked, "dataset_id", "left").join(violations.select("dataset_id", "rule"), "dataset_id", "left")
    for name, report in (("priority", priorities), ("risk", requested_risks(penetration, resolved))):
        written = write_table(report, run_folder(asked, f"requested_{name}_reports", out_dir), ["request_id"])
        answers = answers.join(written.groupBy("request_id").agg(F.count(F.lit(1)).alias(f"{name}_rows")), "request_id", "left")
    unknown = F.when(F.col("source").isNull(), F.lit("unknown_dataset"))
    return answers.select(
        "request_id",
        "dataset_id",
        "source",
        F.coalesce(unknown, "rule", "status").alias("status"),
        "owner",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("priority_rows", "risk_rows")],
    )
