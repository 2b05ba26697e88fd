"""Connected components of a table of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.sources.sinks import materialize


def _with_least(links: DataFrame) -> DataFrame:
    """Add ``low`` to every link: the smallest of ``a`` and all that it is linked with."""
    return links.join(links.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "a")


def _large_star(links: DataFrame) -> DataFrame:
    """Link the neighbours above every node to the smallest among its neighbours and itself."""
    around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_least(around).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its neighbours below it to the smallest of these; in all links ``a`` is above ``b``."""
    moved = _with_least(links).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return moved.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Give ``node`` and ``root``, the smallest node of its component, for every linked node but the roots.

    ``links`` has the columns ``a`` and ``b``; rows with a null or with ``a``
    equal to ``b`` link nothing. Links stay in tables of the shared folder; the
    number of steps grows with the logarithm of the longest chain. Each star is stored,
    because the next one reads it several times and its plan would grow with each.
    """
    state = None
    links = links.select("a", "b").dropna().filter("a <> b")
    while True:
        links = materialize(_small_star(materialize(_large_star(links), "large-stars")), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
