"""Jobs over penetration and driver tables delivered as data.

Each job takes a Spark session and the folder holding the input tables
(``<name>.parquet``) and returns a lazy DataFrame, except where a job's
purpose is to write a table: then it writes to a fresh folder below the
output root and returns the table read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse import schema as s
from brandpulse.functions import rules
from brandpulse.operators import drivers as drv
from brandpulse.operators import owners as own
from brandpulse.operators import penetration as pen
from brandpulse.operators import portfolio, profile
from brandpulse.operators.ordering import with_positions
from brandpulse.operators.wide import tidy_from_measures
from brandpulse.sources.sinks import run_folder, write_table
from brandpulse.sources.tables import read_table
from brandpulse.sources.wide_tables import read_wide_rows

# ---------------------------------------------------------------- inputs


def ingested_penetration(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivered penetration table, normalised, with a ``status`` per row (lazy)."""
    return pen.ingest_penetration(read_table(spark, source_dir, "brand_penetration"))


def usable_penetration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Penetration rows the reports can use (status ``ok``), measures zero-filled."""
    return pen.usable_rows(ingested_penetration(spark, source_dir))


def ingested_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivered driver table with keys and measures normalised (lazy)."""
    return drv.ingest_drivers(read_table(spark, source_dir, "brand_drivers"))


def scored_penetration(
    spark: SparkSession,
    source_dir: str,
    tangible_threshold: float = s.DEFAULT_TANGIBLE,
    growing_threshold: float = s.DEFAULT_GROWING,
) -> DataFrame:
    """Usable penetration rows with their four opportunity flags."""
    return pen.score_opportunities(
        usable_penetration(spark, source_dir), tangible_threshold, growing_threshold
    )


# ---------------------------------------------------------------- ingestion


def ingest_penetration_table(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the penetration table, write usable rows to a clean table and the rest to quarantine.

    Returns every input row with its status, read back from the two tables.
    """
    ingested = ingested_penetration(spark, source_dir)
    clean = write_table(
        ingested.filter(F.col("status") == pen.STATUS_OK).drop("status"),
        run_folder(ingested, "penetration_clean", out_dir),
    ).withColumn("status", F.lit(pen.STATUS_OK))
    quarantine = write_table(
        ingested.filter(F.col("status") != pen.STATUS_OK),
        run_folder(ingested, "penetration_quarantine", out_dir),
    )
    return clean.unionByName(quarantine)


def ingest_driver_table(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the driver table, normalise it and write the normalised table."""
    normalised = ingested_drivers(spark, source_dir)
    return write_table(normalised, run_folder(normalised, "drivers_clean", out_dir))


def load_wide_penetration(spark: SparkSession, folder: str) -> DataFrame:
    """Tidy rows of all penetration tables below ``folder`` that were delivered flat and wide.

    Each table brings its own countries; see :mod:`brandpulse.sources.wide_tables` for the files.
    """
    return tidy_from_measures(read_wide_rows(spark, folder))


# ---------------------------------------------------------------- opportunities


def score_opportunities(
    spark: SparkSession,
    source_dir: str,
    tangible_threshold: float = s.DEFAULT_TANGIBLE,
    growing_threshold: float = s.DEFAULT_GROWING,
) -> DataFrame:
    """Every usable row flagged tangible, growing, accelerating and top opportunity."""
    return scored_penetration(spark, source_dir, tangible_threshold, growing_threshold)


def filter_top_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Only the rows that are top opportunities, for every owner."""
    return pen.top_opportunities(scored_penetration(spark, source_dir))


def opportunities_with_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top opportunities with every matching driver row; unmatched ones keep null drivers."""
    return drv.attach_drivers(
        pen.top_opportunities(scored_penetration(spark, source_dir)),
        ingested_drivers(spark, source_dir),
    )


def driver_contributions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top opportunities with drivers and each driver's share of the value change."""
    return drv.add_contributions(opportunities_with_drivers(spark, source_dir))


def rank_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver shares positioned within each dataset by 26-week value change."""
    return drv.rank_priority(driver_contributions(spark, source_dir))


def top_priority(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` ranked priority rows of each dataset."""
    return drv.top_priority(driver_contributions(spark, source_dir), n)


def _priority_report_rows(
    spark: SparkSession,
    source_dir: str,
    tangible_threshold: float = s.DEFAULT_TANGIBLE,
    growing_threshold: float = s.DEFAULT_GROWING,
) -> DataFrame:
    scored = scored_penetration(spark, source_dir, tangible_threshold, growing_threshold)
    return drv.priority_report(drv.priority_rows(scored, ingested_drivers(spark, source_dir)))


def table_priority_report(
    spark: SparkSession,
    source_dir: str,
    tangible_threshold: float = s.DEFAULT_TANGIBLE,
    growing_threshold: float = s.DEFAULT_GROWING,
    out_dir: str | None = None,
) -> DataFrame:
    """The ranked priority report for every dataset, written partitioned by dataset."""
    report = _priority_report_rows(spark, source_dir, tangible_threshold, growing_threshold)
    return write_table(
        report, run_folder(report, "priority_report", out_dir), partition_by=["dataset_id"]
    )


def top_priority_per_category(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The best ``n`` priority rows of each category within each dataset."""
    return drv.top_per_category(_priority_report_rows(spark, source_dir), n)


def dominant_value_driver(spark: SparkSession, source_dir: str) -> DataFrame:
    """The driver contributing most to each priority row's value change, per horizon."""
    return drv.dominant_driver(_priority_report_rows(spark, source_dir))


# ---------------------------------------------------------------- risks


def with_risk_owner(
    scored: DataFrame,
    usable: DataFrame,
    owner: str | None,
    preferred: str = s.DEFAULT_PREFERRED_OWNER,
) -> DataFrame:
    """Scored rows with ``_risk_owner``: ``owner``, or null but for rows of their dataset's default owner.

    Without an owner the report follows the upload app: the preferred name or
    its escaped forms, else the dataset's first owner in code-point order.
    Rows are joined by dataset and owner, so a large dataset is spread over many tasks.
    """
    if owner is not None:
        return scored.withColumn("_risk_owner", F.lit(owner))
    defaults = own.default_owner(usable, preferred).select(
        "dataset_id", F.col("owner").alias("brand_owner"), F.col("owner").alias("_risk_owner")
    )
    return scored.join(defaults, ["dataset_id", "brand_owner"], "left")


def _scored_with_owner(spark: SparkSession, source_dir: str, owner: str | None) -> DataFrame:
    usable = usable_penetration(spark, source_dir)
    return with_risk_owner(pen.score_opportunities(usable), usable, owner)


def classify_momentum_risk(
    spark: SparkSession, source_dir: str, owner: str | None = None
) -> DataFrame:
    """Every scored row with the momentum-risk label of ``owner`` (default: per dataset)."""
    scored = _scored_with_owner(spark, source_dir, owner)
    return pen.classify_momentum_risk(scored, F.col("_risk_owner")).select(*s.SCORED_COLS, "risk")


def filter_owner(spark: SparkSession, source_dir: str, owner: str | None = None) -> DataFrame:
    """One owner's scored rows, at risk or not."""
    scored = _scored_with_owner(spark, source_dir, owner)
    return pen.only_owner(scored, F.col("_risk_owner")).select(*s.SCORED_COLS)


def risk_report(spark: SparkSession, source_dir: str, owner: str | None = None) -> DataFrame:
    """One owner's at-risk rows with their measures and flags."""
    return pen.risk_report(_scored_with_owner(spark, source_dir, owner), F.col("_risk_owner"))


def risk_report_all_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk rows of every owner in every dataset, in one pass."""
    return pen.risk_report_all_owners(scored_penetration(spark, source_dir))


def _resolved_requests(
    spark: SparkSession, source_dir: str, usable: DataFrame, preferred: str
) -> DataFrame:
    return own.resolve_requests(read_table(spark, source_dir, "owner_requests"), usable, preferred)


def requested_risks(usable: DataFrame, resolved: DataFrame) -> DataFrame:
    """Risk rows for each resolved request, with the request's own thresholds.

    Requests are joined to penetration rows on dataset and owner, so each
    request only touches its owner's rows.
    """
    ok = resolved.filter(F.col("status") == "ok").select(
        "request_id",
        "dataset_id",
        F.col("owner").alias("brand_owner"),
        F.col("tangible_threshold").alias("_t"),
        F.col("growing_threshold").alias("_g"),
    )
    rows = usable.join(ok, ["dataset_id", "brand_owner"], "inner")
    return (
        _score_with_request(rows)
        .withColumn("risk", rules.momentum_risk(F.lit(True)))
        .filter(F.col("risk") != s.NO_RISK)
        .withColumn("owner", F.col("brand_owner"))
        .select("request_id", *s.RISK_REPORT_COLS)
    )


def _score_with_request(rows: DataFrame) -> DataFrame:
    """Flags computed with each row's request thresholds ``_t`` and ``_g``."""
    t = rules.tangible(F.col("_t"))
    g = rules.growing(F.col("_g"))
    a = rules.accelerating()
    return rows.select(
        "request_id",
        *s.PEN_COLS,
        t.alias("tangible"),
        g.alias("growing"),
        a.alias("accelerating"),
        (t & g & a).alias("top_opportunity"),
    )


def table_risk_report(
    spark: SparkSession,
    source_dir: str,
    preferred: str = s.DEFAULT_PREFERRED_OWNER,
) -> DataFrame:
    """The risk report of every request against the delivered penetration tables."""
    usable = usable_penetration(spark, source_dir)
    return requested_risks(usable, _resolved_requests(spark, source_dir, usable, preferred))


def requested_priorities(usable: DataFrame, drivers: DataFrame, resolved: DataFrame) -> DataFrame:
    """The priority report of each runnable request, with the request's own thresholds.

    Requests that ask for one dataset with equal thresholds share one report: it is built and ranked once
    and copied to them at the end. Being accelerating and the driver match do not depend
    on thresholds, so drivers are attached before that.
    """
    setting = ["dataset_id", "_t", "_g"]
    ok = resolved.filter(F.col("status") == "ok").select(
        "request_id",
        "dataset_id",
        F.col("tangible_threshold").alias("_t"),
        F.col("growing_threshold").alias("_g"),
    )
    candidates = pen.score_opportunities(usable.filter(rules.accelerating()))
    with_drivers = drv.attach_drivers(candidates, drivers)
    top = (
        with_drivers.join(ok.select(*setting).distinct(), "dataset_id", "inner")
        .withColumn("tangible", rules.tangible(F.col("_t")))
        .withColumn("growing", rules.growing(F.col("_g")))
        .withColumn("top_opportunity", F.col("tangible") & F.col("growing") & F.col("accelerating"))
        .filter(F.col("top_opportunity"))
        .select("_t", "_g", *s.WITH_DRIVERS_COLS)
    )
    ranked = with_positions(drv.add_contributions(top), setting, drv.priority_order())
    return ranked.join(ok, setting).select("request_id", *s.PRIORITY_REPORT_COLS)


def priority_per_request(
    spark: SparkSession,
    source_dir: str,
    preferred: str = s.DEFAULT_PREFERRED_OWNER,
) -> DataFrame:
    """The priority report of each runnable request against the delivered tables, with that request's thresholds."""
    usable = usable_penetration(spark, source_dir)
    resolved = _resolved_requests(spark, source_dir, usable, preferred)
    return requested_priorities(usable, ingested_drivers(spark, source_dir), resolved)


def request_resolution_tables(
    spark: SparkSession, source_dir: str, preferred: str = s.DEFAULT_PREFERRED_OWNER
) -> DataFrame:
    """Request resolution against delivered tables only."""
    return _resolved_requests(spark, source_dir, usable_penetration(spark, source_dir), preferred)


# ---------------------------------------------------------------- owners


def distinct_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dataset's distinct owners with their code-point rank."""
    return own.distinct_owners(usable_penetration(spark, source_dir))


def resolve_default_owner(
    spark: SparkSession,
    source_dir: str,
    preferred: str = s.DEFAULT_PREFERRED_OWNER,
    current: str | None = None,
) -> DataFrame:
    """Each dataset's default owner for the risk report and the rule that chose it."""
    return own.default_owner(usable_penetration(spark, source_dir), preferred, current)


def owner_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Owner spellings that differ only by case, spacing or an escaped ampersand."""
    return own.owner_variants(read_table(spark, source_dir, "brand_penetration"))


# ---------------------------------------------------------------- profiling


def flag_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per value of each flag, per dataset."""
    return profile.flag_counts(scored_penetration(spark, source_dir))


def risk_counts(spark: SparkSession, source_dir: str, owner: str | None = None) -> DataFrame:
    """Rows per risk label for ``owner``, over all rows and over the owner's rows."""
    scored = _scored_with_owner(spark, source_dir, owner)
    classified = pen.classify_momentum_risk(scored, F.col("_risk_owner"))
    return profile.risk_counts(classified, F.col("_risk_owner"))


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values in every column of the delivered penetration and driver tables."""
    return profile.null_counts(
        read_table(spark, source_dir, "brand_penetration"), "brand_penetration"
    ).unionByName(
        profile.null_counts(read_table(spark, source_dir, "brand_drivers"), "brand_drivers")
    )


def table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per dataset at each processing stage, to see where rows drop or multiply."""
    raw_pen = read_table(spark, source_dir, "brand_penetration")
    raw_drv = read_table(spark, source_dir, "brand_drivers")
    usable = pen.usable_rows(pen.ingest_penetration(raw_pen))
    scored = pen.score_opportunities(usable)
    drivers = drv.ingest_drivers(raw_drv)
    top = pen.top_opportunities(scored)
    priority = drv.attach_drivers(top, drivers)
    datasets = raw_pen.select("dataset_id").unionByName(raw_drv.select("dataset_id")).distinct()
    return profile.table_shape(
        datasets,
        {
            "penetration_in": raw_pen,
            "penetration_ok": usable,
            "drivers": drivers,
            "top_opportunities": top,
            "priority": priority,
        },
    )


def preview_rows(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` scored rows of each dataset in source order."""
    return profile.preview_rows(scored_penetration(spark, source_dir), n)


def threshold_sensitivity(
    spark: SparkSession,
    source_dir: str,
    tangible_grid: Sequence[float] = (1.0, 2.0, 3.0, 5.0),
    growing_grid: Sequence[float] = (0.0, 0.1, 0.2, 0.5),
) -> DataFrame:
    """Top opportunities per dataset over a grid of thresholds."""
    return profile.threshold_sensitivity(
        usable_penetration(spark, source_dir), tangible_grid, growing_grid
    )


def penetration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate percentiles of penetration and its change per category."""
    return profile.penetration_percentiles(usable_penetration(spark, source_dir))


def approx_distinct_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct brands of each owner across all delivered datasets."""
    return profile.approx_distinct_brands(read_table(spark, source_dir, "brand_penetration"))


def check_driver_sum(spark: SparkSession, source_dir: str, tolerance: float = 0.05) -> DataFrame:
    """Driver rows whose parts do not add up to the value change."""
    return drv.check_driver_sum(ingested_drivers(spark, source_dir), tolerance)


# ---------------------------------------------------------------- portfolio


def _priority_unranked(spark: SparkSession, source_dir: str) -> DataFrame:
    scored = scored_penetration(spark, source_dir)
    return drv.attach_drivers(pen.top_opportunities(scored), ingested_drivers(spark, source_dir))


def owner_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each owner's portfolio per dataset: flags, risks and priority value change."""
    return portfolio.owner_scorecard(
        scored_penetration(spark, source_dir), _priority_unranked(spark, source_dir)
    )


def category_country_momentum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top opportunities and their value change per category and country."""
    return portfolio.category_country_momentum(
        scored_penetration(spark, source_dir), _priority_unranked(spark, source_dir)
    )


def cross_country_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brands that are top opportunities in several countries of a dataset."""
    return portfolio.cross_country_opportunities(scored_penetration(spark, source_dir))


def unmatched_top_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top opportunities without drivers, and whether a near spelling exists."""
    return portfolio.unmatched_top_opportunities(
        opportunities_with_drivers(spark, source_dir), ingested_drivers(spark, source_dir)
    )
