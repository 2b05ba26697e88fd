"""Portfolio views built on the scored rows and the priority rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse import schema as s
from brandpulse.functions import rules


def owner_scorecard(scored: DataFrame, priority: DataFrame) -> DataFrame:
    """Per dataset and owner: flag counts, own risk counts and priority value change.

    ``priority`` holds top opportunities with drivers (ranked or not); the
    value change sums ignore missing values and stay null when none is present.
    """
    risk = rules.momentum_risk(F.lit(True))
    counts = (
        scored.filter(F.col("brand_owner").isNotNull())
        .groupBy("dataset_id", "brand_owner")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.count_if(F.col(f)).alias(f"n_{'top' if f == 'top_opportunity' else f}") for f in s.FLAGS],
            F.count_if(risk == s.GROWTH_DECELERATION).alias("n_growth_deceleration"),
            F.count_if(risk == s.DECLINE_ACCELERATION).alias("n_decline_acceleration"),
        )
    )
    value = (
        priority.filter(F.col("brand_owner").isNotNull())
        .groupBy("dataset_id", "brand_owner")
        .agg(F.sum("value_change_26").alias("priority_value_change_26"))
    )
    return counts.join(value, ["dataset_id", "brand_owner"], "left").select(
        "dataset_id",
        "brand_owner",
        *[
            F.col(c).cast("long")
            for c in (
                "n_rows",
                "n_tangible",
                "n_growing",
                "n_accelerating",
                "n_top",
                "n_growth_deceleration",
                "n_decline_acceleration",
            )
        ],
        "priority_value_change_26",
    )


def category_country_momentum(scored: DataFrame, priority: DataFrame) -> DataFrame:
    """Per dataset, category and country: rows, top opportunities, their share and value change."""
    keys = ["dataset_id", "category", "country"]
    counts = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("top_opportunity")).alias("n_top"),
        F.avg("pen_52").alias("mean_pen_52"),
    )
    value = priority.groupBy(*keys).agg(F.sum("value_change_26").alias("top_value_change_26"))
    return counts.join(value, keys, "left").select(
        *keys,
        F.col("n_rows").cast("long"),
        F.col("n_top").cast("long"),
        (F.col("n_top") / F.col("n_rows")).alias("top_share"),
        "top_value_change_26",
        "mean_pen_52",
    )


def cross_country_opportunities(scored: DataFrame) -> DataFrame:
    """Brands that are top opportunities, with the distinct countries where they are.

    Countries are de-duplicated before they are gathered, so each list is at
    most the number of geographies in the dataset.
    """
    pairs = (
        scored.filter(F.col("top_opportunity"))
        .select("dataset_id", "category", "brand", "country")
        .distinct()
    )
    return pairs.groupBy("dataset_id", "category", "brand").agg(
        F.count("country").alias("n_countries"),
        F.sort_array(F.collect_list("country")).alias("countries"),
    )


def unmatched_top_opportunities(with_drivers: DataFrame, drivers: DataFrame) -> DataFrame:
    """Top opportunities without a driver row, and whether a near spelling exists.

    A near spelling matches on country, category and brand once Unicode
    whitespace is stripped from both ends and letters are lower-cased.
    """

    def norm(c):
        return F.lower(rules.unicode_strip(c))

    near = (
        drivers.select(
            "dataset_id",
            norm(F.col("countries")).alias("_nc"),
            norm(F.col("category")).alias("_ncat"),
            norm(F.col("brand")).alias("_nb"),
        )
        .distinct()
        .withColumn("near_match", F.lit(True))
    )
    unmatched = with_drivers.filter(F.col("driver_row_id").isNull()).select(
        *s.PEN_COLS,
        norm(F.col("country")).alias("_nc"),
        norm(F.col("category")).alias("_ncat"),
        norm(F.col("brand")).alias("_nb"),
    )
    return unmatched.join(near, ["dataset_id", "_nc", "_ncat", "_nb"], "left").select(
        *s.PEN_COLS, F.coalesce(F.col("near_match"), F.lit(False)).alias("near_match")
    )
