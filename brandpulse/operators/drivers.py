"""Value drivers: ingestion, the join to top opportunities, shares and ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse import schema as s
from brandpulse.functions import rules
from brandpulse.functions.missing import nan_to_null
from brandpulse.operators.ordering import top_n_within, with_positions


DRIVER_MEASURE_NAMES = list(s.DRIVER_MEASURES)


def ingest_drivers(raw: DataFrame) -> DataFrame:
    """Normalise a delivered driver table the way the workbook path does.

    Missing join keys become the text '0' and missing or NaN measures 0.0;
    dimensions that play no part in the join are dropped. Repeated keys stay.
    """
    return raw.select(
        "dataset_id",
        "driver_row_id",
        *[F.coalesce(F.col(c), F.lit("0")).alias(c) for c in s.DRIVER_KEYS],
        *[
            F.coalesce(nan_to_null(F.col(c)), F.lit(0.0)).alias(c)
            for c in s.DRIVER_MEASURES
        ],
    )


def attach_drivers(
    top: DataFrame, drivers: DataFrame, carry: list[str] | None = None
) -> DataFrame:
    """Left-join value drivers to top opportunities on dataset, country, category and brand.

    Matching is exact. Every matching driver row gives one output row, so
    repeated driver keys repeat the opportunity; an opportunity without a
    match keeps one row with null driver columns. The join is an equi-join,
    so adaptive execution picks broadcast or sort-merge from measured sizes.
    ``carry`` names extra left-hand columns to keep in front.
    """
    right = drivers.select(
        F.col("dataset_id").alias("_d_dataset_id"),
        F.col("countries").alias("_d_country"),
        F.col("category").alias("_d_category"),
        F.col("brand").alias("_d_brand"),
        "driver_row_id",
        *s.DRIVER_MEASURES,
    )
    cond = (
        (top["dataset_id"] == right["_d_dataset_id"])
        & (top["country"] == right["_d_country"])
        & (top["category"] == right["_d_category"])
        & (top["brand"] == right["_d_brand"])
    )
    return top.join(right, cond, "left").select(*(carry or []), *s.WITH_DRIVERS_COLS)


def add_contributions(with_drivers: DataFrame) -> DataFrame:
    """Each driver as a percentage of the value change, for both horizons, unrounded."""
    return with_drivers.select("*", *rules.contribution_columns())


def priority_order() -> list:
    """Report order: signed 26-week value change, largest first, then source position."""
    return [
        F.desc_nulls_last("value_change_26"),
        F.asc_nulls_last("row_id"),
        F.asc_nulls_last("country"),
        F.asc_nulls_last("driver_row_id"),
    ]


def rank_priority(contributions: DataFrame) -> DataFrame:
    """Position each row within its dataset by 26-week value change, largest first.

    The change is signed; missing changes go last and ties are broken by
    row, country and driver row.
    """
    return with_positions(contributions, ["dataset_id"], priority_order())


def top_priority(contributions: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each dataset in the order of ``rank_priority``, without ranking the others."""
    return top_n_within(contributions, ["dataset_id"], priority_order(), n)


def priority_rows(scored: DataFrame, drivers: DataFrame) -> DataFrame:
    """Ranked top opportunities with their drivers and driver shares (all columns)."""
    return rank_priority(
        add_contributions(attach_drivers(scored.filter(F.col("top_opportunity")), drivers))
    )


def priority_report(ranked: DataFrame) -> DataFrame:
    """Project ranked rows to the priority report's columns."""
    return ranked.select(*s.PRIORITY_REPORT_COLS)


def top_per_category(report: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-positioned priority rows of every category in every dataset."""
    return top_n_within(
        report, ["dataset_id", "category"], [F.asc("position")], n, name="category_position"
    ).select(*s.PRIORITY_REPORT_COLS, "category_position")


def dominant_driver(report: DataFrame) -> DataFrame:
    """Which driver has the largest signed part of the value change, per horizon.

    Ties go to buyers, then frequency, then spend; null without a driver match.
    """
    out = [F.col("dataset_id"), F.col("position")]
    for w in s.HORIZONS:
        b, f, sp = (F.col(f"due_{d}_{w}") for d in s.DRIVER_PARTS)
        out.append(
            F.when(b.isNull() | f.isNull() | sp.isNull(), F.lit(None).cast("string"))
            .when((b >= f) & (b >= sp), F.lit("buyers"))
            .when(f >= sp, F.lit("frequency"))
            .otherwise(F.lit("spend"))
            .alias(f"dominant_{w}")
        )
    return report.select(*out)


def check_driver_sum(drivers: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Driver rows whose three parts miss the value change by more than ``tolerance``."""
    per_horizon = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(w).alias("horizon"),
                    F.col(f"value_change_{w}").alias("value_change"),
                    (
                        F.col(f"due_buyers_{w}")
                        + F.col(f"due_frequency_{w}")
                        + F.col(f"due_spend_{w}")
                    ).alias("parts_sum"),
                )
                for w in s.HORIZONS
            ]
        )
    ).alias("h")
    return (
        drivers.select("dataset_id", "driver_row_id", per_horizon)
        .select("dataset_id", "driver_row_id", "h.*")
        .withColumn("gap", F.col("parts_sum") - F.col("value_change"))
        .filter(F.abs(F.col("gap")) > F.lit(tolerance))
    )
