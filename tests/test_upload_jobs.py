"""Upload-log jobs against their expected-result SQL."""

from __future__ import annotations

import pytest

from brandpulse.plans import upload_jobs as uj
from brandpulse.plans import upload_sql as q
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "latest_uploads": (uj.latest_uploads, q.LATEST_UPLOADS),
    "changed_workbooks": (uj.changed_workbooks, q.CHANGED_WORKBOOKS),
    "clean_upload_log": (uj.clean_upload_log, q.CLEAN_UPLOAD_LOG),
    "late_upload_report": (uj.late_upload_report, q.LATE_UPLOAD_REPORT),
    "content_changes": (uj.content_changes, q.CONTENT_CHANGES),
    "upload_activity": (uj.upload_activity, q.UPLOAD_ACTIVITY),
    "fingerprint_workbooks": (uj.fingerprint_workbooks, q.FINGERPRINT_WORKBOOKS),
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
