"""Brand owners: listing, default choice, spelling variants and request resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse import schema as s
from brandpulse.functions import rules
from brandpulse.operators.ordering import with_positions

SOURCES = ["current", "preferred", "escaped", "double_escaped", "first"]


def distinct_owners(pen: DataFrame) -> DataFrame:
    """Distinct non-null owners per dataset, exactly as written, with 0-based code-point rank."""
    owners = (
        pen.select("dataset_id", "brand_owner")
        .filter(F.col("brand_owner").isNotNull())
        .distinct()
    )
    return with_positions(owners, ["dataset_id"], [F.asc("brand_owner")], name="ordinal")


def _escaped(name: str, times: int) -> str:
    return name.replace("&", "&" + "amp;" * times)


def default_owner(
    pen: DataFrame,
    preferred: str | None = s.DEFAULT_PREFERRED_OWNER,
    current: str | None = None,
) -> DataFrame:
    """Each dataset's default owner for the risk report, and why it was chosen.

    In order: ``current`` if it is an owner, ``preferred``, ``preferred`` with
    every '&' written '&amp;', then '&amp;amp;', else the first owner in
    code-point order. Names that are None are skipped. One aggregation with map-side partial results.
    """
    o = F.col("brand_owner")
    rank = F.lit(4)
    names = [current, *(preferred and _escaped(preferred, times) for times in range(3))]
    for i, name in reversed(list(enumerate(names))):
        if name is not None:
            rank = F.when(o == F.lit(name), F.lit(i)).otherwise(rank)
    best = (
        pen.select("dataset_id", "brand_owner")
        .filter(o.isNotNull())
        .groupBy("dataset_id")
        .agg(F.min(F.struct(rank.alias("rank"), o.alias("owner"))).alias("best"))
    )
    source = F.element_at(F.array(*[F.lit(x) for x in SOURCES]), F.col("best.rank") + 1)
    return best.select("dataset_id", F.col("best.owner").alias("owner"), source.alias("source"))


def owner_variants(pen: DataFrame) -> DataFrame:
    """Owner spellings that differ only by case, spacing or an escaped ampersand."""
    return (
        pen.filter(F.col("brand_owner").isNotNull())
        .withColumn("normal_owner", rules.owner_normal_form(F.col("brand_owner")))
        .groupBy("dataset_id", "normal_owner")
        .agg(
            F.sort_array(F.collect_set("brand_owner")).alias("variants"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .filter(F.size("variants") >= 2)
    )


def resolve_requests(
    requests: DataFrame,
    pen: DataFrame,
    preferred: str | None = s.DEFAULT_PREFERRED_OWNER,
) -> DataFrame:
    """Resolve each request to its status, owner and thresholds.

    ``pen`` holds the usable penetration rows of every dataset. A request is
    ``no_data`` without rows, ``negative_threshold`` if a threshold it gives
    is below zero, else ``ok`` with the requested owner when it is exactly one
    of the dataset's owners, or else the dataset's default owner.
    """
    datasets = pen.select("dataset_id").distinct().withColumn("_has_data", F.lit(True))
    owners = (
        pen.select("dataset_id", F.col("brand_owner").alias("owner"))
        .filter(F.col("owner").isNotNull())
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    defaults = default_owner(pen, preferred).select(
        "dataset_id", F.col("owner").alias("_default")
    )
    t = F.col("tangible_threshold")
    g = F.col("growing_threshold")
    status = (
        F.when(F.col("_has_data").isNull(), F.lit("no_data"))
        .when((t < 0) | (g < 0), F.lit("negative_threshold"))
        .otherwise(F.lit("ok"))
    )
    resolved = (
        requests.join(datasets, "dataset_id", "left")
        .join(owners, ["dataset_id", "owner"], "left")
        .join(defaults, "dataset_id", "left")
        .withColumn("status", status)
    )
    return resolved.select(
        "request_id",
        "dataset_id",
        "status",
        F.when(
            F.col("status") == "ok",
            F.when(F.col("_known"), F.col("owner")).otherwise(F.col("_default")),
        ).alias("owner"),
        F.coalesce(t, F.lit(s.DEFAULT_TANGIBLE)).alias("tangible_threshold"),
        F.coalesce(g, F.lit(s.DEFAULT_GROWING)).alias("growing_threshold"),
    )
