"""Physical plans stay distributed: no cartesian products, no Python rows, no global windows."""

from __future__ import annotations

import re

import pytest

from brandpulse.plans import table_jobs as tj
from brandpulse.plans import upload_jobs as uj
from brandpulse.plans import workbook_jobs as wj

JOBS = {
    "score_opportunities": tj.score_opportunities,
    "opportunities_with_drivers": tj.opportunities_with_drivers,
    "rank_priority": tj.rank_priority,
    "top_priority_per_category": tj.top_priority_per_category,
    "preview_rows": tj.preview_rows,
    "risk_report": tj.risk_report,
    "table_risk_report": tj.table_risk_report,
    "priority_per_request": tj.priority_per_request,
    "owner_scorecard": tj.owner_scorecard,
    "distinct_owners": tj.distinct_owners,
    "threshold_sensitivity": tj.threshold_sensitivity,
    "load_penetration": wj.load_penetration,
    "load_value_drivers": wj.load_value_drivers,
    "resolve_headers": wj.resolve_headers,
    "unpivot_measures": wj.unpivot_measures,
    "late_upload_report": uj.late_upload_report,
    "latest_uploads": uj.latest_uploads,
}

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_is_distributed(spark, data_root, name):
    plan = _plan(JOBS[name](spark, f"{data_root}/sf0.01"))
    for word in FORBIDDEN:
        assert word not in plan, word
    for spec in re.findall(r"Window \[[^\n]*?\], \[([^\]]*)\], \[", plan):
        assert spec.strip(), "window without partition keys"


def test_owner_filter_reaches_the_scan(spark, data_root):
    plan = _plan(tj.risk_report(spark, f"{data_root}/sf0.01", owner="Caskey & Group"))
    assert "EqualTo(brand_owner,Caskey & Group)" in plan


def test_window_specs_are_seen(spark, data_root):
    plan = _plan(tj.preview_rows(spark, f"{data_root}/sf0.01"))
    specs = re.findall(r"Window \[[^\n]*?\], \[([^\]]*)\], \[", plan)
    assert specs and all("dataset_id" in spec for spec in specs)
