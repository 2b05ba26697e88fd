"""Positions and top-n within groups, checked against a brute-force sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from brandpulse.operators.ordering import top_n_within, with_later_min, with_positions


def _rows(seed=7, n=3000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One group holds a third of the rows; some sort values are missing or repeated.
        g = "hot" if i % 3 == 0 else (None if i % 17 == 1 else f"g{rnd.randrange(40)}")
        v = None if rnd.random() < 0.05 else float(rnd.randrange(50))
        rows.append((g, v, i))
    rows += [("hot", 1.0, 5), ("hot", 1.0, 5)]  # exact copies
    return rows


def _expected(rows):
    by_group = {}
    for g, v, i in rows:
        by_group.setdefault(g, []).append((g, v, i))
    out = {}
    for g, items in by_group.items():
        items.sort(key=lambda r: (r[1] is None, -(r[1] or 0.0), r[2]))
        for pos, r in enumerate(items):
            out.setdefault(r, []).append(pos)
    return out


def test_positions_match_brute_force_with_a_hot_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double, i long").repartition(5)
    got = with_positions(
        df, ["g"], [F.desc_nulls_last("v"), F.asc("i")], num_partitions=13
    ).collect()
    expected = _expected(rows)
    seen = {}
    for r in got:
        seen.setdefault((r.g, r.v, r.i), []).append(r.position)
    assert {k: sorted(v) for k, v in seen.items()} == {k: sorted(v) for k, v in expected.items()}


def test_top_n_keeps_first_rows_of_each_group(spark):
    rows = _rows(seed=3)
    df = spark.createDataFrame(rows, "g string, v double, i long").repartition(7)
    got = top_n_within(df, ["g"], [F.desc_nulls_last("v"), F.asc("i")], 3).collect()
    expected = {k: v for k, v in _expected(rows).items() if min(v) < 3}
    seen = {}
    for r in got:
        seen.setdefault((r.g, r.v, r.i), []).append(r.position)
    assert sorted(((k, sorted(v)) for k, v in seen.items()), key=repr) == sorted(
        ((k, sorted(p for p in v if p < 3)) for k, v in expected.items()), key=repr
    )


def test_later_min_matches_brute_force_with_ties_and_a_hot_group(spark):
    import random as _r

    rnd = _r.Random(11)
    rows = []
    for i in range(2000):
        g = "hot" if i % 3 == 0 else (None if i % 13 == 1 else f"g{rnd.randrange(30)}")
        rows.append((g, rnd.randrange(60), None if rnd.random() < 0.05 else float(rnd.randrange(1000)), i))
    df = spark.createDataFrame(rows, "g string, t long, v double, i long").repartition(4)
    got = {r.i: r.m for r in with_later_min(df, ["g"], "t", "v", "m", num_partitions=9).collect()}
    for g, t, _, i in rows:
        later = [v for g2, t2, v, _ in rows if g2 == g and t2 > t and v is not None]
        assert got[i] == (min(later) if later else None), i


def test_operators_accept_empty_input(spark):
    empty = spark.createDataFrame([], "g string, t long, v double, i long")
    assert with_positions(empty, ["g"], [F.asc("i")]).count() == 0
    assert top_n_within(empty, ["g"], [F.asc("i")], 3).count() == 0
    assert with_later_min(empty, ["g"], "t", "v", "m").count() == 0
