"""Column expressions for the business rules: flags, risk labels and driver shares.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and filters on the boolean flags reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brandpulse import schema as s


def as_col(value) -> Column:
    """A literal or an existing column, as a column."""
    return value if isinstance(value, Column) else F.lit(value)


def tangible(threshold=s.DEFAULT_TANGIBLE) -> Column:
    """52-week penetration strictly above the threshold."""
    return F.col("pen_52") > as_col(threshold)


def growing(threshold=s.DEFAULT_GROWING) -> Column:
    """26-week change against a year ago strictly above the threshold."""
    return F.col("pen_26_vs_ya") > as_col(threshold)


def accelerating() -> Column:
    """The 26-week change beats the 52-week change."""
    return F.col("pen_26_vs_ya") > F.col("pen_52_vs_ya")


def momentum_risk(owner_matches: Column) -> Column:
    """Risk label of a row, given whether its owner is the one asked about.

    Growth that is slowing (positive 52-week change, smaller 26-week change)
    or decline that is speeding up (negative 52-week change, smaller 26-week
    change). A 52-week change of exactly zero is never a risk.
    """
    l52, l26 = F.col("pen_52_vs_ya"), F.col("pen_26_vs_ya")
    return (
        F.when(~F.coalesce(owner_matches, F.lit(False)), F.lit(s.NO_RISK))
        .when((l52 > 0) & (l26 < l52), F.lit(s.GROWTH_DECELERATION))
        .when((l52 < 0) & (l26 < l52), F.lit(s.DECLINE_ACCELERATION))
        .otherwise(F.lit(s.NO_RISK))
    )


def share(part: Column, total: Column) -> Column:
    """``part / total * 100`` with spreadsheet division semantics.

    ``x / 0`` is signed infinity, ``0 / 0`` and missing inputs are null. The
    division happens before the multiplication, as in the report.
    """
    inf = F.lit(float("inf"))
    return (
        F.when(part.isNull() | total.isNull(), F.lit(None).cast("double"))
        .when(
            total == 0,
            F.when(part > 0, inf).when(part < 0, -inf).otherwise(F.lit(None).cast("double")),
        )
        .otherwise(part / total * F.lit(100.0))
    )


def contribution_columns() -> list[Column]:
    """The six driver shares, named ``contribution_{driver}_{weeks}``."""
    out = []
    for w in s.HORIZONS:
        for d in s.DRIVER_PARTS:
            out.append(
                share(F.col(f"due_{d}_{w}"), F.col(f"value_change_{w}")).alias(
                    f"contribution_{d}_{w}"
                )
            )
    return out


def owner_normal_form(c: Column) -> Column:
    """Owner spelling reduced for grouping variants.

    Every ``&amp;`` (repeatedly escaped too) becomes ``&``, Unicode whitespace
    is trimmed at both ends and inner runs collapse to one space, then upper case.
    """
    unescaped = F.regexp_replace(c, r"&(amp;)+", "&")
    trimmed = F.regexp_replace(unescaped, r"(?U)^\s+|\s+$", "")
    collapsed = F.regexp_replace(trimmed, r"(?U)\s+", " ")
    return F.upper(collapsed)


def unicode_strip(c: Column) -> Column:
    """Remove all Unicode whitespace (tabs and no-break spaces included) from both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
