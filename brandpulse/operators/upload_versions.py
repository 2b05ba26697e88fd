"""The uploaded versions of each workbook, and how reports differ between them.

A version is a distinct content (``digest``) of a dataset. The workbook operators
know one key, ``dataset_id``; for them a version's key is its digest and
dataset id in one string, so that no window, join or check mixes two versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse import schema as s
from brandpulse.operators.ordering import with_positions
from brandpulse.sources.sinks import materialize

REPORT_KEY = ["category", "brand", "country"]


def version_key(dataset_id: Column, digest: Column) -> Column:
    """Both parts in one string; the digest's length in front keeps any two versions apart."""
    return F.concat(F.length(digest).cast("string"), F.lit(":"), digest, dataset_id)


def with_version(df: DataFrame) -> DataFrame:
    """Turn the version keys in ``dataset_id`` back into ``dataset_id`` and ``digest``."""
    key = F.col("dataset_id")
    size = F.substring_index(key, ":", 1)
    start = F.length(size) + 2
    others = [c for c in df.columns if c != "dataset_id"]
    return df.select(
        F.substr(key, start + size.cast("int")).alias("dataset_id"),
        F.substr(key, start, size.cast("int")).alias("digest"),
        *others,
    )


def upload_versions(log: DataFrame) -> DataFrame:
    """Each dataset's versions in the order of their latest upload, numbered from 0.

    Repeated log rows and the order of arrival change nothing. ``is_last``
    marks the current version.
    """
    per_digest = log.groupBy("dataset_id", "digest").agg(F.max(F.struct("uploaded_at", "upload_id")).alias("_last"))
    ranked = with_positions(per_digest, ["dataset_id"], [F.asc("_last"), F.asc("digest")], name="version")
    last = ranked.groupBy("dataset_id").agg(F.max("version").alias("_newest"))
    return ranked.join(last, "dataset_id").select(
        "dataset_id",
        "digest",
        "version",
        F.col("_last.uploaded_at").alias("uploaded_at"),
        (F.col("version") == F.col("_newest")).alias("is_last"),
    )


def version_cells(versions: DataFrame, current: DataFrame, earlier: DataFrame) -> DataFrame:
    """The cells of the given versions, keyed by version.

    ``current`` holds the cells of every dataset's last version, ``earlier``
    those of replaced versions with their ``digest``.
    """
    # Stored, so that its small size is known and it goes to the cells, not the cells to it.
    versions = materialize(versions.select("dataset_id", "digest", "is_last"), "versions")
    last = current.join(versions.filter("is_last").select("dataset_id", "digest"), "dataset_id")
    replaced = earlier.join(versions.filter("not is_last").select("dataset_id", "digest"), ["dataset_id", "digest"], "left_semi")
    columns = [f.name for f in s.SHEET_CELLS.fields if f.name != "dataset_id"]
    both = last.select("dataset_id", "digest", *columns).unionByName(replaced.select("dataset_id", "digest", *columns))
    return both.select(version_key(F.col("dataset_id"), F.col("digest")).alias("dataset_id"), *columns)


def sheets_with_cells(cells: DataFrame) -> DataFrame:
    """A sheet catalog of the sheets that have cells."""
    return cells.select("dataset_id", "sheet_idx", "sheet", F.lit(None).cast("string").alias("error")).distinct()


def successive_versions(versions: DataFrame) -> DataFrame:
    """(dataset_id, from_digest, to_digest) for every version and the one before it among ``versions``."""
    ranked = with_positions(versions.select("dataset_id", "digest", "version"), ["dataset_id"], [F.asc("version")], name="_at")
    before = ranked.select("dataset_id", (F.col("_at") + 1).alias("_at"), F.col("digest").alias("from_digest"))
    return ranked.join(before, ["dataset_id", "_at"]).select("dataset_id", "from_digest", F.col("digest").alias("to_digest"))


def changed_groups(pairs: DataFrame, rows: DataFrame, report: str) -> DataFrame:
    """Groups of report rows (by category, brand and country) that differ between the two versions of each pair.

    ``rows`` holds the report rows of all versions with ``dataset_id`` and ``digest``. A group's rows are compared as a
    multiset, by their number and the sum of two 64-bit hashes of each row: one aggregation, without pairing rows.
    """
    values = [c for c in rows.columns if c not in ("dataset_id", "digest", *REPORT_KEY)]
    # Hashing leaves nulls out, so the flags tell (null, 1) from (1, null).
    flags = [F.col(c).isNull() for c in values]
    hashed = rows.select(
        "dataset_id",
        "digest",
        *REPORT_KEY,
        *[F.xxhash64(F.lit(lane), *values, *flags).cast("decimal(38,0)").alias(f"_h{lane}") for lane in (0, 1)],
    )
    groups = hashed.groupBy("dataset_id", "digest", *REPORT_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_h0").alias("_h0"), F.sum("_h1").alias("_h1")
    )
    sides = [
        pairs.withColumnRenamed(digest, "digest")
        .join(groups, ["dataset_id", "digest"])
        .select(
            "dataset_id",
            *[F.col("digest").alias(c) if c == digest else F.col(c) for c in ("from_digest", "to_digest")],
            *REPORT_KEY,
            (F.col("n") * int(side == 0)).alias("rows_before"),
            (F.col("n") * int(side == 1)).alias("rows_after"),
            *[(F.col(h) * (1 - 2 * side)).alias(h) for h in ("_h0", "_h1")],
        )
        for side, digest in enumerate(("from_digest", "to_digest"))
    ]
    both = sides[0].unionByName(sides[1]).groupBy("dataset_id", "from_digest", "to_digest", *REPORT_KEY)
    sums = both.agg(*[F.sum(c).alias(c) for c in ("rows_before", "rows_after", "_h0", "_h1")])
    change = F.when(F.col("rows_before") == 0, "new").when(F.col("rows_after") == 0, "dropped").otherwise("changed")
    return sums.filter("rows_before <> rows_after or _h0 <> 0 or _h1 <> 0").select(
        "dataset_id",
        "from_digest",
        "to_digest",
        F.lit(report).alias("report"),
        *REPORT_KEY,
        change.alias("change"),
        "rows_before",
        "rows_after",
    )
