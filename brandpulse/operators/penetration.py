"""Penetration rows: ingestion, opportunity flags and momentum risks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse import schema as s
from brandpulse.functions import rules
from brandpulse.functions.missing import nan_to_null

STATUS_OK = "ok"
STATUS_BLANK_DIMENSION = "blank_dimension"
STATUS_NO_MEASURES = "no_measures"


def ingest_penetration(raw: DataFrame) -> DataFrame:
    """Normalise a delivered penetration table and say which rows the reports can use.

    NaN measures count as missing. ``status`` is ``blank_dimension`` when a
    dimension is missing, ``no_measures`` when all four measures are missing,
    else ``ok``; only ``ok`` rows have their missing measures set to 0.0.
    Strings are kept exactly as delivered.
    """
    measures = {c: nan_to_null(F.col(c)) for c in s.PEN_MEASURES}
    blank_dim = F.lit(False)
    for c in s.PEN_DIMS:
        blank_dim = blank_dim | F.col(c).isNull()
    no_measures = F.lit(True)
    for m in measures.values():
        no_measures = no_measures & m.isNull()
    status = (
        F.when(blank_dim, F.lit(STATUS_BLANK_DIMENSION))
        .when(no_measures, F.lit(STATUS_NO_MEASURES))
        .otherwise(F.lit(STATUS_OK))
    )
    out = raw.select(
        "dataset_id",
        "row_id",
        *s.PEN_DIMS,
        "country",
        *[m.alias(c) for c, m in measures.items()],
        status.alias("status"),
    )
    is_ok = F.col("status") == STATUS_OK
    return out.select(
        "dataset_id",
        "row_id",
        *s.PEN_DIMS,
        "country",
        *[
            F.when(is_ok, F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.col(c)).alias(c)
            for c in s.PEN_MEASURES
        ],
        "status",
    )


def usable_rows(ingested: DataFrame) -> DataFrame:
    """The ``ok`` rows of an ingested penetration table, without the status column."""
    return ingested.filter(F.col("status") == STATUS_OK).select(*s.PEN_COLS)


def score_opportunities(
    pen: DataFrame,
    tangible_threshold: float | Column = s.DEFAULT_TANGIBLE,
    growing_threshold: float | Column = s.DEFAULT_GROWING,
) -> DataFrame:
    """Flag rows as tangible, growing, accelerating and top opportunity.

    Thresholds are literals or columns (for per-request thresholds). All
    comparisons are strict on unrounded doubles.
    """
    t = rules.tangible(tangible_threshold)
    g = rules.growing(growing_threshold)
    a = rules.accelerating()
    return pen.select(
        *s.PEN_COLS,
        t.alias("tangible"),
        g.alias("growing"),
        a.alias("accelerating"),
        (t & g & a).alias("top_opportunity"),
    )


def top_opportunities(scored: DataFrame) -> DataFrame:
    """Rows flagged as top opportunities, for every owner; repeats kept."""
    return scored.filter(F.col("top_opportunity"))


def only_owner(scored: DataFrame, owner: str | Column) -> DataFrame:
    """One owner's rows, compared exactly; a missing owner never matches."""
    return scored.filter(F.col("brand_owner") == rules.as_col(owner))


def classify_momentum_risk(scored: DataFrame, owner: str | Column) -> DataFrame:
    """Label every row with the momentum risk of ``owner``; other owners' rows read 'No'."""
    matches = F.col("brand_owner") == rules.as_col(owner)
    return scored.withColumn("risk", rules.momentum_risk(matches))


def at_risk(scored: DataFrame, owner: str | Column) -> DataFrame:
    """The owner's rows whose risk is not 'No', with the owner as a column.

    The owner filter runs before the label so it can reach the scan.
    """
    owner_col = rules.as_col(owner)
    return (
        only_owner(scored, owner_col)
        .withColumn("risk", rules.momentum_risk(F.lit(True)))
        .filter(F.col("risk") != s.NO_RISK)
        .withColumn("owner", owner_col)
    )


def risk_report(scored: DataFrame, owner: str) -> DataFrame:
    """The risk report of one owner: at-risk rows in report columns."""
    return at_risk(scored, owner).select(*s.RISK_REPORT_COLS)


def risk_report_all_owners(scored: DataFrame) -> DataFrame:
    """Every owner's risk rows in one pass: each row is judged against its own owner."""
    return (
        scored.filter(F.col("brand_owner").isNotNull())
        .withColumn("risk", rules.momentum_risk(F.lit(True)))
        .filter(F.col("risk") != s.NO_RISK)
        .withColumn("owner", F.col("brand_owner"))
        .select(*s.RISK_REPORT_COLS)
    )
