"""Approximate percentiles and distinct counts against exact values computed in Python."""

from __future__ import annotations

import math

from brandpulse.plans import table_jobs as tj


def test_percentiles_fall_within_the_rank_tolerance(spark, data_root):
    src = f"{data_root}/sf0.1"
    rows = tj.usable_penetration(spark, src).select("category", "pen_52", "pen_52_vs_ya", "pen_26_vs_ya").collect()
    values = {}
    for r in rows:
        for m in ("pen_52", "pen_52_vs_ya", "pen_26_vs_ya"):
            values.setdefault((r.category, m), []).append(r[m])
    got = tj.penetration_percentiles(spark, src).collect()
    assert len(got) == 3 * len(values)
    for r in got:
        vs = sorted(values[(r.category, r.measure)])
        n = len(vs)
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.value]
        assert ranks, (r.category, r.measure, r.q)
        assert any(abs(k - r.q * n) <= 0.01 * n + 1 for k in ranks), (r.category, r.measure, r.q)


def test_distinct_brand_estimates_are_within_five_percent(spark, data_root):
    src = f"{data_root}/sf0.1"
    raw = spark.read.parquet(f"{src}/brand_penetration.parquet").collect()
    exact = {}
    for r in raw:
        if r.brand_owner is not None and r.brand is not None:
            exact.setdefault(r.brand_owner, set()).add((r.category, r.brand))
    got = {r.brand_owner: r.approx_brands for r in tj.approx_distinct_brands(spark, src).collect()}
    assert set(got) == set(exact)
    within = sum(1 for o, pairs in exact.items() if abs(got[o] - len(pairs)) <= 0.05 * len(pairs))
    assert within >= math.ceil(0.95 * len(exact))
