"""Comparing Spark results with DuckDB expected-result SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "brand_penetration",
    "brand_drivers",
    "owner_requests",
    "sheet_cells",
    "earlier_sheet_cells",
    "sheet_catalog",
    "workbook_files",
    "workbook_uploads",
    "ingest_log",
    "lineitem",
    "orders",
    "part",
    "customer",
    "nation",
    "region",
]


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__int__") and not isinstance(v, (bool, str, bytes)):
        return int(v)
    return v


def _key(row):
    return tuple(repr(x) for x in row)


def assert_same_rows(spark_rows, expected_rows, columns=None, rel_tol=1e-9):
    """Rows must match as multisets; doubles within ``rel_tol``."""
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for i, (a, b) in enumerate(zip(g, e)):
            name = columns[i] if columns else i
            if isinstance(a, tuple) and a and a[0] == "f" and isinstance(b, tuple) and b and b[0] == "f":
                assert math.isclose(a[1], b[1], rel_tol=rel_tol, abs_tol=1e-6), (name, g, e)
            else:
                assert a == b, (name, g, e)
