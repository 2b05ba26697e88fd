"""Hand-worked cases: flags, risks, driver shares, ordering and merged headers."""

from __future__ import annotations

import math


from brandpulse import schema as s
from brandpulse.operators import drivers as drv
from brandpulse.operators import penetration as pen
from brandpulse.operators import workbook as wb
from brandpulse.plans.workbook_jobs import Workbooks

OWNER = "A & B"
# brand, owner, pen_26, pen_26_vs_ya, pen_52, pen_52_vs_ya, flags (T G A Top), risk for OWNER
FLAG_CASES = [
    ("b1", OWNER, 4, 0.5, 5, 0.3, "YYYY", "No"),
    ("b2", OWNER, 1.5, 0.5, 2, 0.3, "NYYN", "No"),
    ("b3", OWNER, 4, 0.2, 5, 0.1, "YNYN", "No"),
    ("b4", OWNER, 4, 0.5, 5, 0.5, "YYNN", "No"),
    ("b5", OWNER, 8, 3, 10, 6, "YYNN", "Growth Deceleration"),
    ("b6", OWNER, 4, -3, 10, 3, "YNNN", "Growth Deceleration"),
    ("b7", OWNER, 8, -4, 10, -3, "YNNN", "Decline Acceleration"),
    ("b8", OWNER, 8, -2, 10, -3, "YNYN", "No"),
    ("b9", OWNER, 8, 1, 10, -3, "YYYY", "No"),
    ("b10", OWNER, 8, -1, 10, 0, "YNNN", "No"),
    ("b11", "OTHER", 8, -4, 10, -3, "YNNN", "No"),
    ("b12", "OTHER", 4, 1, 5, None, "YYYY", "No"),
    ("b13", "OTHER", 4, 1, 5, 0.5, "YYYY", "No"),
]
DROPPED = [
    ("b14", None, 4, 1, 5, 0.5),
    ("b15", OWNER, None, None, None, None),
]


def _penetration(spark):
    rows = []
    for i, (brand, owner, p26, c26, p52, c52, *_) in enumerate(FLAG_CASES + [(*d, "", "") for d in DROPPED]):
        rows.append(
            ("d1", i, "Households", "EUR", "Total Panel", "Total Outlets", "C", owner, brand, "FR",
             None if p26 is None else float(p26), None if c26 is None else float(c26),
             None if p52 is None else float(p52), None if c52 is None else float(c52))
        )
    return spark.createDataFrame(rows, s.BRAND_PENETRATION)


def _yn(b):
    return "Y" if b else "N"


def test_flags_risks_and_dropped_rows(spark):
    ingested = pen.ingest_penetration(_penetration(spark))
    status = {r.brand: r.status for r in ingested.collect()}
    assert status["b14"] == "blank_dimension" and status["b15"] == "no_measures"
    scored = pen.score_opportunities(pen.usable_rows(ingested))
    labelled = {r.brand: r for r in pen.classify_momentum_risk(scored, OWNER).collect()}
    assert set(labelled) == {c[0] for c in FLAG_CASES}
    for brand, *_, flags, risk in FLAG_CASES:
        r = labelled[brand]
        assert "".join(_yn(r[f]) for f in s.FLAGS) == flags, brand
        assert r.risk == risk, brand
        assert not (r.risk != "No" and (r.accelerating or r.top_opportunity))
    report = pen.risk_report(scored, OWNER).collect()
    assert sorted(r.brand for r in report) == ["b5", "b6", "b7"]
    assert {r.owner for r in report} == {OWNER}


# brand, 52-week (change, buyers, frequency, spend), 26-week (same); b12 twice, b13 absent
DRIVER_ROWS = [
    ("b12", (400, 200, 100, 100), (300, 150, 75, 75)),
    ("b1", (200, 100, 50, 50), (100, 150, -25, -25)),
    ("b12", (80, 80, None, None), (100, 50, 25, 25)),
    ("b9", (0, 10, -10, 0), (-40, -20, -10, -10)),
]
EXPECTED_ORDER = [
    ("b12", (50, 25, 25), (50, 25, 25)),
    ("b1", (50, 25, 25), (150, -25, -25)),
    ("b12", (100, 0, 0), (50, 25, 25)),
    ("b9", (math.inf, -math.inf, None), (50, 25, 25)),
    ("b13", (None, None, None), (None, None, None)),
]


def _drivers(spark):
    rows = []
    for i, (brand, m52, m26) in enumerate(DRIVER_ROWS):
        values = [None if v is None else float(v) for v in (*m52, *m26)]
        rows.append(("d1", i, "FR", "M", "CH", "C", "SEG", "MAN", brand, "SUB", *values))
    return spark.createDataFrame(rows, s.BRAND_DRIVERS)


def test_join_shares_and_order(spark):
    scored = pen.score_opportunities(pen.usable_rows(pen.ingest_penetration(_penetration(spark))))
    drivers = drv.ingest_drivers(_drivers(spark))
    ranked = sorted(drv.priority_rows(scored, drivers).collect(), key=lambda r: r.position)
    assert [r.position for r in ranked] == list(range(len(EXPECTED_ORDER)))
    for r, (brand, s52, s26) in zip(ranked, EXPECTED_ORDER):
        assert r.brand == brand
        for w, shares in (("52", s52), ("26", s26)):
            got = [r[f"contribution_{d}_{w}"] for d in s.DRIVER_PARTS]
            for g, e in zip(got, shares):
                if e is None:
                    assert g is None, (brand, w, got)
                elif math.isinf(e):
                    assert g == e, (brand, w, got)
                else:
                    assert math.isclose(g, e), (brand, w, got)
    # Repeating every row keeps datasets apart and doubles each row's copies.
    doubled = drv.priority_rows(scored.unionByName(scored), drivers.unionByName(drivers))
    assert doubled.count() == 4 * 4 + 2


def _cells(spark, grid):
    rows = []
    for (r, c), text in grid.items():
        number = text if isinstance(text, float) else None
        rows.append(("wb", "Penetration Trends Template", 0, r, c, str(text) if number is None else repr(number), number))
    return rows


def test_merged_headers_stay_within_their_parent(spark):
    # A made-up penetration sheet laid out like the panel template, with a second
    # measure block whose total columns must not inherit the first block's country.
    grid = {(0, 0): "title"}
    for c, name in enumerate(s.PEN_DIMS):
        grid[(4, c)] = name
    grid.update({(1, 7): "Penetration", (2, 7): "Total Europe", (3, 9): "France"})
    grid.update({(1, 11): "Loyalty vs YA", (2, 11): "Total Europe", (3, 13): "France"})
    for c in range(7, 15):
        grid[(4, c)] = "Latest 52 Wks" if c % 2 else "Latest 26 Wks"
    grid[(4, 15)] = "Latest 13 Wks"
    grid[(1, 15)] = "Penetration"
    rows = _cells(spark, grid)
    catalog = spark.createDataFrame(
        [("wb", 0, "Penetration Trends Template", None), ("wb", 1, "KPIs", None)], s.SHEET_CATALOG
    )
    w = Workbooks(catalog, spark.createDataFrame(rows, s.SHEET_CELLS))
    labels = {r.col_idx: r for r in w.labels.collect()}
    expected = {
        7: ("Total Europe", "pen_52"),
        8: ("Total Europe", "pen_26"),
        9: ("France", "pen_52"),
        10: ("France", "pen_26"),
        11: ("Total Europe", "pen_52_vs_ya"),
        12: ("Total Europe", "pen_26_vs_ya"),
        13: ("France", "pen_52_vs_ya"),
        14: ("France", "pen_26_vs_ya"),
    }
    for c, (country, metric) in expected.items():
        assert (labels[c].country, labels[c].metric) == (country, metric), c
    assert labels[15].horizon == 13 and labels[15].metric is None


def test_driver_period_is_cut_at_the_first_hyphen_and_stripped(spark):
    # Made-up driver headers: a tab before the hyphen and a no-break space.
    headers = spark.createDataFrame(
        [
            ("wb", 1, "drivers", 8, "Latest 52 Wks\t- 01-Aug-01", "Value vs YA (Abs Change)", None, None),
            ("wb", 1, "drivers", 9, " Latest 26 Wks - x", "Value due to Buyers YA", None, None),
            ("wb", 1, "drivers", 10, "Latest 26 Wks", "Other", None, None),
        ],
        "dataset_id string, sheet_idx int, role string, col_idx int, h0 string, h1 string, h2 string, h3 string",
    )
    named = {r.col_idx: r for r in wb.name_driver_columns(headers).collect()}
    assert named[8].period == "Latest 52 Wks" and named[8].target == "value_change_52"
    assert named[9].target == "due_buyers_26"
    assert named[10].target is None


def test_default_owner_tries_the_escaped_spelling_before_the_first_owner(spark):
    from brandpulse.operators import owners as own

    rows = spark.createDataFrame(
        [("d1", "A &amp; B"), ("d1", "A"), ("d2", "Zed"), ("d2", "Alpha"), ("d3", "A & B")],
        "dataset_id string, brand_owner string",
    )
    got = {r.dataset_id: (r.owner, r.source) for r in own.default_owner(rows, "A & B").collect()}
    assert got == {"d1": ("A &amp; B", "escaped"), "d2": ("Alpha", "first"), "d3": ("A & B", "preferred")}
    current = {r.dataset_id: (r.owner, r.source) for r in own.default_owner(rows, "A & B", current="Zed").collect()}
    assert current["d2"] == ("Zed", "current") and current["d1"] == ("A &amp; B", "escaped")
