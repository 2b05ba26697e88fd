"""Workbook jobs against their expected-result SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from brandpulse.operators import workbook as wb
from brandpulse.plans import workbook_jobs as wj
from brandpulse.plans import workbook_sql as q
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "detect_sheet_roles": (wj.detect_sheet_roles, q.DETECT_SHEET_ROLES),
    "normalize_missing_cells": (wj.normalize_missing_cells, q.NORMALIZE_MISSING_CELLS),
    "resolve_headers": (wj.resolve_headers, q.RESOLVE_HEADERS),
    "measure_column_labels": (wj.measure_column_labels, q.MEASURE_COLUMN_LABELS),
    "name_driver_columns": (wj.name_driver_columns, q.NAME_DRIVER_COLUMNS),
    "split_dimensions": (wj.split_dimensions, q.SPLIT_DIMENSIONS),
    "unpivot_measures": (wj.unpivot_measures, q.UNPIVOT_MEASURES),
    "quarantine_measure_text": (wj.quarantine_measure_text, q.QUARANTINE_MEASURE_TEXT),
    "load_penetration": (wj.load_penetration, q.LOAD_PENETRATION),
    "load_value_drivers": (wj.load_value_drivers, q.LOAD_VALUE_DRIVERS),
    "duplicate_driver_keys": (wj.duplicate_driver_keys, q.DUPLICATE_DRIVER_KEYS),
    "duplicate_source_rows": (wj.duplicate_source_rows, q.DUPLICATE_SOURCE_ROWS),
    "header_layout_profile": (wj.header_layout_profile, q.HEADER_LAYOUT_PROFILE),
}

RULES = {
    "check_sheet_selection": (wj.check_sheet_selection, q.SELECTION_RULES),
    "check_header_layout": (wj.check_header_layout, q.HEADER_RULES),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    sf_dir = f"{data_root}/{folder}"
    df = job(spark, sf_dir)
    cols, expected = duckdb_rows(sf_dir, sql)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, cols)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(RULES))
def test_rules_match_expected_sql(spark, data_root, folder, name):
    job, sql = RULES[name]
    sf_dir = f"{data_root}/{folder}"
    got = job(spark, sf_dir).select("dataset_id", "rule").collect()
    cols, expected = duckdb_rows(sf_dir, sql)
    assert_same_rows(got, expected, cols)


def test_driver_cells_are_not_moved_to_the_column_list(spark):
    """The columns of each dataset are found and stored first: planned as a small table, they are sent to the cells."""
    catalog = spark.createDataFrame([("d", 0, "KPI", None)], "dataset_id string, sheet_idx int, sheet string, error string")
    cells = spark.createDataFrame(
        [("d", "KPI", 0, 2, 0, "Countries", None), ("d", "KPI", 0, 3, 0, "FR", None)],
        "dataset_id string, sheet string, sheet_idx int, row_idx long, col_idx int, text string, number double",
    )
    rcells = wb.role_cells(cells, catalog)
    rows = wb.load_value_drivers(rcells, wb.resolve_headers(rcells), catalog.select("dataset_id"))
    assert rows.collect() == []
    assert "min(col_idx" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_driver_numbers_are_not_sorted(spark):
    """Numbers are put together by hashing; only the cells of text keys are sorted, so a task holds few of its cells."""
    catalog = spark.createDataFrame([("d", 0, "KPI", None)], "dataset_id string, sheet_idx int, sheet string, error string")
    cells = spark.createDataFrame(
        [("d", "KPI", 0, 2, 0, "Countries", None)],
        "dataset_id string, sheet string, sheet_idx int, row_idx long, col_idx int, text string, number double",
    )
    rcells = wb.role_cells(cells, catalog)
    rows = wb.load_value_drivers(rcells, wb.resolve_headers(rcells), catalog.select("dataset_id"))
    plan = rows._jdf.queryExecution().executedPlan().toString().splitlines()
    of_rows = [line for line in plan if "Aggregate(key=[dataset_id" in line or "Aggregate(keys=[dataset_id" in line]
    sorted_rows = [line for line in of_rows if "SortAggregate" in line and "row_idx" in line]
    assert sorted_rows and not any("THEN value" in line for line in sorted_rows)
    assert any("HashAggregate" in line and "THEN value" in line for line in of_rows)
