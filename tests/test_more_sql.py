"""Request handling, owner spellings, missing values and workbook reports against expected-result SQL."""

from __future__ import annotations

import pytest

from brandpulse.plans import delivery_jobs as dj
from brandpulse.plans import table_jobs as tj
from brandpulse.plans import table_sql as tq
from brandpulse.plans import workbook_jobs as wj
from brandpulse.plans import workbook_sql as wq
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "owner_name_variants": (tj.owner_name_variants, tq.OWNER_NAME_VARIANTS),
    "null_counts": (tj.null_counts, tq.NULL_COUNTS),
    "unmatched_top_opportunities": (tj.unmatched_top_opportunities, tq.UNMATCHED_TOP_OPPORTUNITIES),
    "table_risk_report": (tj.table_risk_report, tq.TABLE_RISK_REPORT),
    "priority_per_request": (tj.priority_per_request, tq.PRIORITY_PER_REQUEST),
    "request_resolution": (wj.request_resolution, wq.REQUEST_RESOLUTION),
    "workbook_priority_report": (wj.workbook_priority_report, wq.WORKBOOK_PRIORITY_REPORT),
    "workbook_risk_report": (wj.workbook_risk_report, wq.WORKBOOK_RISK_REPORT),
    "batch_brand_reports": (wj.batch_brand_reports, wq.BATCH_BRAND_REPORTS),
    "incremental_workbook_refresh": (dj.incremental_workbook_refresh, wq.INCREMENTAL_WORKBOOK_REFRESH),
    "report_export": (dj.report_export, tq.REPORT_EXPORT),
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
def test_validation_rules_match_expected_sql(spark, data_root, folder):
    sf_dir = f"{data_root}/{folder}"
    got = wj.validation_report(spark, sf_dir).select("dataset_id", "rule").collect()
    cols, expected = duckdb_rows(sf_dir, wq.VALIDATION_RULES)
    assert_same_rows(got, expected, cols)
    owners = wj.check_owners_present(spark, sf_dir).select("dataset_id", "rule").collect()
    cols, expected = duckdb_rows(sf_dir, wq.NO_OWNER_RULES)
    assert_same_rows(owners, expected, cols)
