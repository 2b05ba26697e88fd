"""Reports of every uploaded version: against SQL, version by version, and as a stream that may stop anywhere."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from brandpulse.operators import upload_versions as uv
from brandpulse.plans import history_jobs, history_sql
from brandpulse.sources.tables import read_table
from brandpulse.streaming import current_reports as stream
from tests.compare import assert_same_rows, duckdb_rows

JOBS = [
    (history_jobs.workbook_version_backfill, history_sql.WORKBOOK_VERSION_BACKFILL),
    (history_jobs.report_version_diff, history_sql.REPORT_VERSION_DIFF),
    (history_jobs.opportunity_history, history_sql.OPPORTUNITY_HISTORY),
    (stream.current_reports, history_sql.CURRENT_REPORTS),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_jobs_match_sql(spark, data_root, tmp_path, job, sql):
    sf_dir = f"{data_root}/sf0.001"
    columns, expected = duckdb_rows(sf_dir, sql)
    found = job(spark, sf_dir, str(tmp_path)) if job in (JOBS[0][0], JOBS[3][0]) else job(spark, sf_dir)
    assert found.columns == columns
    assert_same_rows(found.collect(), expected, columns)


def test_version_keys_survive_any_text(spark):
    rows = [("a/b.xlsx", "0f"), ("", "x:1"), ("2:ab", ""), ("b", "1:a"), ("ü 1", "é:")]
    keyed = spark.createDataFrame(rows, "dataset_id string, digest string").select(
        uv.version_key(F.col("dataset_id"), F.col("digest")).alias("dataset_id")
    )
    assert [tuple(r) for r in uv.with_version(keyed).collect()] == rows
    assert keyed.distinct().count() == len(rows)


def test_changed_groups_count_repeats_and_nulls(spark):
    """Made-up report rows: a repeat that is lost, a null that moves to another column, and equal rows in another order."""
    rows = [
        ("old", "repeat", 1.0, 2.0), ("old", "repeat", 1.0, 2.0), ("new", "repeat", 1.0, 2.0),
        ("old", "null", None, 1.0), ("new", "null", 1.0, None),
        ("old", "same", 1.0, 2.0), ("old", "same", 3.0, 4.0), ("new", "same", 3.0, 4.0), ("new", "same", 1.0, 2.0),
        ("old", "gone", 1.0, 1.0), ("new", "fresh", 1.0, 1.0),
    ]
    table = spark.createDataFrame(rows, "digest string, brand string, x double, y double")
    table = table.selectExpr("'d' as dataset_id", "*", "'c' as category", "'FR' as country")
    pairs = spark.createDataFrame([("d", "old", "new")], "dataset_id string, from_digest string, to_digest string")
    found = uv.changed_groups(pairs, table, "risk").collect()
    assert {(r["brand"], r["change"], r["rows_before"], r["rows_after"]) for r in found} == {
        ("repeat", "changed", 2, 1), ("null", "changed", 1, 1), ("gone", "dropped", 1, 0), ("fresh", "new", 0, 1)
    }


@pytest.fixture(scope="module")
def few_workbooks(spark, data_root, tmp_path_factory):
    """Tables of the three workbooks with the most versions; the upload log in four files, the newest uploads first."""
    source, folder = f"{data_root}/sf0.001", tmp_path_factory.mktemp("few")
    earlier = read_table(spark, source, "earlier_sheet_cells")
    counts = earlier.groupBy("dataset_id").agg(F.count_distinct("digest").alias("n")).orderBy(F.desc("n"), "dataset_id")
    chosen = [r["dataset_id"] for r in counts.limit(3).collect()]
    for name in ("sheet_cells", "earlier_sheet_cells"):
        read_table(spark, source, name).filter(F.col("dataset_id").isin(chosen)).write.parquet(f"{folder}/{name}.parquet")
    log = read_table(spark, source, "workbook_uploads").filter(F.col("dataset_id").isin(chosen)).toPandas()
    log = log.sort_values("uploaded_at", ascending=False)
    (folder / "workbook_uploads.parquet").mkdir()
    for i in range(4):
        path = folder / "workbook_uploads.parquet" / f"part-{i}.parquet"
        log.iloc[i::4].astype({"uploaded_at": "datetime64[us]", "received_at": "datetime64[us]"}).to_parquet(path, index=False)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return str(folder)


@pytest.fixture(scope="module")
def expected_reports(spark, few_workbooks, tmp_path_factory):
    """The result of one undisturbed batch."""
    return stream.current_reports(spark, few_workbooks, str(tmp_path_factory.mktemp("whole"))).collect()


def test_a_version_is_not_affected_by_others(spark, data_root, few_workbooks, tmp_path):
    whole = history_jobs.workbook_version_backfill(spark, f"{data_root}/sf0.001", str(tmp_path / "a"))
    alone = history_jobs.workbook_version_backfill(spark, few_workbooks, str(tmp_path / "b"))
    chosen = {r["dataset_id"] for r in alone.select("dataset_id").distinct().collect()}
    same = [r for r in whole.collect() if r["dataset_id"] in chosen]
    assert len(same) > len(chosen) == 3
    assert_same_rows(alone.collect(), same, alone.columns)


def test_late_uploads_do_not_bring_back_old_reports(spark, few_workbooks, expected_reports, tmp_path):
    """Four batches, older uploads after newer ones; then a call that finds nothing new."""
    for _ in range(2):
        found = stream.current_reports(spark, few_workbooks, str(tmp_path), files_per_batch=1)
        assert_same_rows(found.collect(), expected_reports, found.columns)


def test_cells_are_not_moved_to_the_version_list(spark):
    """The list is stored first: planned as a small table, it is sent to the cells."""
    uploads = spark.createDataFrame([("d", "new", 1), ("d", "old", 0)], "dataset_id string, digest string, version long")
    versions = uploads.groupBy("dataset_id", "digest").agg(F.max(F.col("version") == 1).alias("is_last"))
    cell = "dataset_id string, sheet string, sheet_idx int, row_idx long, col_idx int, text string, number double"
    current = spark.createDataFrame([("d", "s", 0, 0, 0, "now", None)], cell)
    earlier = spark.createDataFrame([("d", "s", 0, 0, 0, "then", None, "old"), ("d", "s", 0, 0, 0, "stray", None, "gone")], f"{cell}, digest string")
    cells = uv.version_cells(versions, current, earlier)
    assert {(r.digest, r.text) for r in uv.with_version(cells).collect()} == {("new", "now"), ("old", "then")}
    assert "Aggregate" not in cells._jdf.queryExecution().optimizedPlan().toString()
