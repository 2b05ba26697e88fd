"""Judging URLs against rules of a host and a path prefix, as a sort-merge range join.

In the order of canonical keys (host with its labels reversed, then path), the
URLs that a rule fits are one interval, and the intervals of one host's rules
are nested or apart. So rules and URLs are sorted together and swept once: the
sweep keeps a stack of the rules that are open at each point, and its top is the
longest rule that fits a URL. No URL is compared with each rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandpulse.llm.small_tables import small_table
from brandpulse.session import table_path

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SALTS = 64


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ASCII_UPPER, ASCII_UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """``a.example.org`` as ``org.example.a``, so that a domain's hosts sort together."""
    return F.array_join(F.reverse(F.split(host, r"\.", -1)), ".")


def _parent_hosts(key: Column) -> Column:
    """A reversed host and all domains above it: ``org.example.a``, ``org.example``, ``org``."""
    labels = F.split(key, r"\.", -1)
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), ".")
    )


def match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the longest rule that fits each distinct pair of ``host`` and ``path`` in ``urls``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains where the URL's path starts with the rule's path; the
    longest rule (host and path together) wins, and of equally long ones that
    of the longer host. Returns ``host``, ``path``, ``rule`` and ``verdict`` of the pairs that a
    rule fits. Repeated rules count once; of rules that differ in verdict
    only, ``block`` wins. Rules with a null host, path or verdict and URLs
    without a host fit nothing.

    URLs of one domain are dealt over ``SALTS`` groups, each with a copy of
    that domain's rules, so that a domain with most URLs is swept by many tasks.
    """
    # No UTF-8 text has the byte FF, so path + FF follows all paths that start with path.
    rule = (
        rules.dropna(subset=["host", "path", "verdict"])
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            reversed_host(F.col("host")).alias("domain"),
            F.encode("path", "UTF-8").alias("start"),
            F.struct(
                (F.length("host") + F.length("path")).alias("length"),
                F.length("host").alias("host_length"),
                F.concat("host", "path").alias("rule"),
                "verdict",
            ).alias("match"),
        )
    )
    events = (
        rule.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        .withColumn(
            "event",
            F.explode(
                F.array(
                    F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
                    F.struct(F.concat("start", F.lit(b"\xff")).alias("at"), F.lit(-1).alias("step")),
                )
            ),
        )
        .select(
            "domain",
            "salt",
            "event.at",
            "event.step",
            F.when(F.col("event.step") == 1, F.col("match")).alias("match"),
            F.lit(None).cast("string").alias("host"),
            F.lit(None).cast("string").alias("path"),
        )
    )
    asked = (
        urls.select("host", "path")
        .filter("host <> '' and path is not null")
        .distinct()
        .withColumn("domain", F.explode(_parent_hosts(reversed_host(F.col("host")))))
        .join(rule.select("domain").distinct(), "domain", "left_semi")
        .select(
            "domain",
            F.pmod(F.xxhash64("host", "path"), F.lit(SALTS)).cast("int").alias("salt"),
            F.encode("path", "UTF-8").alias("at"),
            F.lit(0).alias("step"),
            F.lit(None).cast(rule.schema["match"].dataType).alias("match"),
            "host",
            "path",
        )
    )
    # At equal keys a rule opens (1) before the URL (0) is asked.
    sweep = Window.partitionBy("domain", "salt").orderBy("at", F.desc("step"))
    opened = Window.partitionBy("domain", "salt", "depth").orderBy("at", F.desc("step"))
    up_to_here = (Window.unboundedPreceding, Window.currentRow)
    return (
        events.unionByName(asked)
        .withColumn("depth", F.sum("step").over(sweep.rowsBetween(*up_to_here)))
        # The top of the stack is the rule that last opened at this depth.
        .withColumn("top", F.last("match", ignorenulls=True).over(opened.rowsBetween(*up_to_here)))
        .filter("step = 0 and depth > 0")
        .groupBy("host", "path")
        .agg(F.max("top").alias("top"))
        .select("host", "path", "top.rule", "top.verdict")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``.

    ``rule`` is null and ``verdict`` is ``default`` where no rule fits, also for
    a null URL or one without ``://``. Columns of ``pages`` that have one of
    these four names are replaced.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*kept, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return parts.join(match_url_rules(parts, rules), ["host", "path"], "left").select(
        *kept, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every page's URL under ``RULES``."""
    pages = spark.read.parquet(table_path(source_dir, "pages")).select("page_id", "url")
    rules = small_table(spark, RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
