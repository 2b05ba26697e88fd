"""Laws the reports obey, checked on the delivered tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from brandpulse.operators import drivers as drv
from brandpulse.operators import penetration as pen
from brandpulse.plans import table_jobs as tj
from tests.compare import assert_same_rows


def test_raising_a_threshold_never_adds_a_row(spark, data_root):
    src = f"{data_root}/sf0.01"
    counts = {
        (t, g): pen.top_opportunities(tj.scored_penetration(spark, src, t, g)).count()
        for t in (0.0, 2.0, 4.0)
        for g in (0.0, 0.2, 1.0)
    }
    for (t, g), n in counts.items():
        for (t2, g2), n2 in counts.items():
            if t2 >= t and g2 >= g:
                assert n2 <= n


def test_risks_are_never_top_opportunities(spark, data_root):
    src = f"{data_root}/odd"
    risks = tj.risk_report_all_owners(spark, src)
    assert risks.filter(F.col("accelerating") | F.col("top_opportunity")).count() == 0
    union = None
    for r in tj.distinct_owners(spark, src).select("brand_owner").distinct().collect():
        part = tj.risk_report(spark, src, owner=r.brand_owner)
        union = part if union is None else union.unionByName(part)
    assert_same_rows(union.collect(), risks.collect(), risks.columns)


def test_shares_sum_to_100_when_drivers_add_up(spark, data_root):
    rows = tj.driver_contributions(spark, f"{data_root}/sf0.01").collect()
    checked = 0
    for r in rows:
        for w in ("52", "26"):
            change = r[f"value_change_{w}"]
            parts = [r[f"due_{d}_{w}"] for d in ("buyers", "frequency", "spend")]
            if change is None or change == 0 or abs(sum(parts) - change) > 1e-6 * max(1.0, abs(change)):
                continue
            total = sum(r[f"contribution_{d}_{w}"] for d in ("buyers", "frequency", "spend"))
            # The shares miss 100 by exactly the parts' own relative gap (plus rounding).
            gap = abs(sum(parts) - change) / abs(change) * 100.0
            assert abs(total - 100.0) <= gap + 1e-9, (total, gap)
            checked += 1
    assert checked > 0


def test_another_dataset_or_repartitioning_changes_no_row(spark, data_root):
    src = f"{data_root}/sf0.01"
    usable = tj.usable_penetration(spark, src)
    drivers = tj.ingested_drivers(spark, src)
    base = drv.priority_report(drv.priority_rows(pen.score_opportunities(usable), drivers))
    copy = F.concat(F.col("dataset_id"), F.lit("#copy"))
    more_pen = usable.unionByName(usable.withColumn("dataset_id", copy)).repartition(7)
    more_drv = drivers.unionByName(drivers.withColumn("dataset_id", copy)).repartition(5)
    both = drv.priority_report(drv.priority_rows(pen.score_opportunities(more_pen), more_drv))
    original = both.filter(~F.col("dataset_id").endswith("#copy"))
    assert_same_rows(original.collect(), base.collect(), base.columns)
