"""Report files round-trip through the reader; incremental refresh reruns without duplicates."""

from __future__ import annotations

import math
import re
from brandpulse.plans import delivery_jobs as dj


def _local(path: str) -> str:
    return re.sub(r"^file:(//)?", "", path)


def test_too_long_reports_are_refused_with_their_length(spark, data_root, tmp_path):
    src, out = f"{data_root}/sf0.001", str(tmp_path / "out")
    whole = {(r.kind, r.dataset_id, r.request_id): r.rows for r in dj.report_export(spark, src, out_dir=str(tmp_path / "all")).collect()}
    limit = sorted(whole.values())[len(whole) // 2]
    found = dj.report_export(spark, src, out_dir=out, max_rows=limit).collect()
    assert {(r.kind, r.dataset_id, r.request_id): r.rows for r in found} == {k: n for k, n in whole.items() if n <= limit}
    manifest = spark.read.parquet(f"{out}/report_files/*/_manifest").collect()
    assert {(r.kind, r.dataset_id, r.request_id): r.rows for r in manifest if r.path is None} == {
        k: n for k, n in whole.items() if n > limit
    }
    files = [p for p in (tmp_path / "out").rglob("*.xlsx")]
    assert len(files) == len(found) < len(whole)


def test_incremental_refresh_reruns_without_duplicates(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.01"
    out = str(tmp_path / "warehouse")
    first = sorted(dj.incremental_workbook_refresh(spark, src, out_dir=out, run_id=1).collect())
    again = sorted(dj.incremental_workbook_refresh(spark, src, out_dir=out, run_id=1).collect())
    assert first == again and len(first) > 0
    log = spark.read.parquet(f"{out}/ingest_log/data").count()
    assert log == len(first)
    # The next run sees the successful ones as processed and only retries the held-back ones.
    second = dj.incremental_workbook_refresh(spark, src, out_dir=out, run_id=2).collect()
    held_back = {r.dataset_id for r in first if r.status != "ok"}
    assert {r.dataset_id for r in second} == held_back
