"""Table jobs against their expected-result SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from brandpulse.plans import table_jobs as tj
from brandpulse.plans import table_sql as q
from tests.compare import assert_same_rows, duckdb_rows

OWNER = "Caskey & Group"

CASES = {
    "ingest_penetration_table": (tj.ingest_penetration_table, q.INGEST_PENETRATION_TABLE),
    "ingest_driver_table": (tj.ingest_driver_table, q.INGEST_DRIVER_TABLE),
    "score_opportunities": (tj.score_opportunities, q.SCORE_OPPORTUNITIES),
    "filter_top_opportunities": (tj.filter_top_opportunities, q.FILTER_TOP_OPPORTUNITIES),
    "opportunities_with_drivers": (tj.opportunities_with_drivers, q.OPPORTUNITIES_WITH_DRIVERS),
    "driver_contributions": (tj.driver_contributions, q.DRIVER_CONTRIBUTIONS),
    "rank_priority": (tj.rank_priority, q.RANK_PRIORITY),
    "top_priority": (tj.top_priority, q.TOP_PRIORITY),
    "table_priority_report": (tj.table_priority_report, q.TABLE_PRIORITY_REPORT),
    "top_priority_per_category": (tj.top_priority_per_category, q.TOP_PRIORITY_PER_CATEGORY),
    "dominant_value_driver": (tj.dominant_value_driver, q.DOMINANT_VALUE_DRIVER),
    "risk_report_all_owners": (tj.risk_report_all_owners, q.RISK_REPORT_ALL_OWNERS),
    "flag_counts": (tj.flag_counts, q.FLAG_COUNTS),
    "distinct_owners": (tj.distinct_owners, q.DISTINCT_OWNERS),
    "resolve_default_owner": (tj.resolve_default_owner, q.RESOLVE_DEFAULT_OWNER),
    "threshold_sensitivity": (tj.threshold_sensitivity, q.THRESHOLD_SENSITIVITY),
    "check_driver_sum": (tj.check_driver_sum, q.CHECK_DRIVER_SUM),
    "owner_scorecard": (tj.owner_scorecard, q.OWNER_SCORECARD),
    "category_country_momentum": (tj.category_country_momentum, q.CATEGORY_COUNTRY_MOMENTUM),
    "cross_country_opportunities": (tj.cross_country_opportunities, q.CROSS_COUNTRY_OPPORTUNITIES),
    "preview_rows": (tj.preview_rows, q.PREVIEW_ROWS),
    "table_shape": (tj.table_shape, q.TABLE_SHAPE),
}

OWNER_CASES = {
    "classify_momentum_risk": (tj.classify_momentum_risk, q.CLASSIFY_MOMENTUM_RISK),
    "filter_owner": (tj.filter_owner, q.FILTER_OWNER),
    "risk_report": (tj.risk_report, q.RISK_REPORT),
    "risk_counts": (tj.risk_counts, q.RISK_COUNTS),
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
@pytest.mark.parametrize("owner", [OWNER, None])
@pytest.mark.parametrize("name", sorted(OWNER_CASES))
def test_owner_queries_match_expected_sql(spark, data_root, folder, name, owner):
    job, sql = OWNER_CASES[name]
    sf_dir = f"{data_root}/{folder}"
    df = job(spark, sf_dir, owner)
    cols, expected = duckdb_rows(sf_dir, q.with_owner(sql, owner))
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, cols)
