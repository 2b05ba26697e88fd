"""Report diffs between consecutive deliveries, checked on small hand-built reports."""

from __future__ import annotations

from brandpulse.operators import versions as ver


def test_consecutive_versions_pair_each_delivery_with_the_one_before(spark):
    versions = spark.createDataFrame(
        [("f", "a", 3), ("f", "b", 1), ("f", "c", 2), ("g", "x", 5)],
        "family string, dataset_id string, version_time long",
    )
    pairs = {(r.old_dataset_id, r.new_dataset_id) for r in ver.consecutive_versions(versions).collect()}
    assert pairs == {("b", "c"), ("c", "a")}


def test_diff_marks_new_dropped_and_changed_rows(spark):
    pairs = spark.createDataFrame([("f", "old", "new")], "family string, old_dataset_id string, new_dataset_id string")
    report = spark.createDataFrame(
        [
            ("old", "FR", "C", "kept", 0, 10.0),
            ("new", "FR", "C", "kept", 0, 10.0),
            ("old", "FR", "C", "moved", 1, 5.0),
            ("new", "FR", "C", "moved", 2, 5.0),
            ("old", "FR", "C", "gone", 2, 1.0),
            ("new", "DE", "C", "fresh", 1, 7.0),
            # a key repeated by two driver rows counts once, by its best position
            ("new", "DE", "C", "fresh", 3, 7.0),
        ],
        "dataset_id string, country string, category string, brand string, position long, value_change_26 double",
    )
    got = {
        r.brand: (r.status, r.old_rank, r.new_rank)
        for r in ver.diff_reports(pairs, report, "priority", "value_change_26", "position").collect()
    }
    assert got == {
        "moved": ("changed", "1", "2"),
        "gone": ("dropped", "2", None),
        "fresh": ("new", None, "1"),
    }
