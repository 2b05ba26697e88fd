"""Sharding documents with a k-d tree over their metadata.

The tree splits all documents again and again at a weighted median, along the
metadata dimension in which the documents of the node spread widest, until
every leaf is one shard. Shards so hold near equal numbers of bytes and
documents that are alike in metadata. Everything runs as DataFrame
aggregations over one narrow row per distinct text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandpulse.operators.ordering import with_positions
from brandpulse.session import table_path
from brandpulse.sources.sinks import materialize

ROW_OVERHEAD = 16
VALUE_BINS = 1024
TIE_BINS = 4096
#: Up to so many nodes, of some 50 bytes, go to all tasks; the rows of more are joined by a shuffle.
BROADCAST_NODES = 1 << 16


def text_as_number(col: Column) -> Column:
    """A string's place along its dimension, drawn by a hash of all of it, as names have no order that matters; null is -1."""
    return F.when(col.isNull(), -1.0).otherwise(F.shiftrightunsigned(F.xxhash64(col), 12).cast("double"))


def _reached(rows: DataFrame, bin_column: str, target: str, columns: Sequence[str]) -> DataFrame:
    """For each shard the bin in which the running sum of ``weight`` reaches ``target``, and the sum ``before`` it."""
    return (
        rows.groupBy("shard", *columns, bin_column)
        .agg(F.sum("weight").alias("weight"))
        .withColumn("before", F.sum("weight").over(Window.partitionBy("shard").orderBy(bin_column)) - F.col("weight"))
        .filter((F.col("before") < F.col(target)) & (F.col("before") + F.col("weight") >= F.col(target)))
    )


def _with_nodes(rows: DataFrame, nodes: DataFrame, count: int, how: str) -> DataFrame:
    """Join the columns of the tree's nodes, of which there are up to ``count``."""
    return rows.join(F.broadcast(nodes) if count <= BROADCAST_NODES else nodes, "shard", how)


def kd_shards(rows: DataFrame, dimensions: Sequence[str], shards: int) -> DataFrame:
    """Add ``shard``, 0 to ``shards`` - 1, to ``rows`` with a positive ``weight``, ``tie`` and numeric ``dimensions``.

    A node of n shards is split into n // 2 and the rest, at the value below
    which that share of its weight lies. Rows with the value of the cut are
    split by ``tie``, a hash, so a value that a third of all rows share
    doesn't unbalance the tree. A node goes by the first of its shards. Each level
    is stored, so the work grows with the tree's depth, and the nodes are
    rows of a table too, so their number isn't bounded by the driver.
    """
    placed = rows.withColumns({"shard": F.lit(0), "parts": F.lit(shards)})
    widths = F.array(*[F.max(d) - F.min(d) for d in dimensions])
    spread = F.array(*[F.lit(w or 1.0) for w in rows.agg(widths).first()[0] or []])
    axes = F.array(*dimensions)
    for level in range((shards - 1).bit_length()):
        nodes = (
            placed.filter("parts > 1")
            .groupBy("shard", "parts")
            .agg(F.sum("weight").alias("total"), F.array(*map(F.min, dimensions)).alias("low"), widths.alias("width"))
            .withColumn("relative", F.zip_with("width", spread, lambda w, s: w / s))
            .withColumn("axis", F.array_position("relative", F.array_max("relative")).cast("int") - 1)
            .select(
                "shard",
                "axis",
                F.get("low", "axis").alias("low"),
                F.get("width", "axis").alias("width"),
                F.floor(F.col("parts") / 2).cast("int").alias("half"),
                (F.col("total") * F.floor(F.col("parts") / 2) / F.col("parts")).alias("target"),
            )
        )
        share = F.when(F.col("width") > 0, (F.get(axes, "axis") - F.col("low")) / F.col("width")).otherwise(0.0)
        cell = F.floor(share * (VALUE_BINS - 1)).cast("int")
        of_node = ["axis", "low", "width", "half", "target"]
        cuts = materialize(
            _reached(_with_nodes(placed, nodes, 1 << level, "inner").withColumn("cell", cell), "cell", "target", of_node)
            .withColumn("left", F.col("target") - F.col("before"))
            .select("shard", "axis", "low", "width", "half", "left", F.col("cell").alias("cut")),
            "shard-cuts",
        )
        at_cut = _with_nodes(placed, cuts, 1 << level, "inner").filter(cell == F.col("cut"))
        # The rows at the cut go to the side that they leave nearer to the target.
        nearer = 2 * (F.col("left") - F.col("before")) >= F.col("weight")
        ties = _reached(at_cut, "tie", "left", ["left"]).select(
            "shard", (F.col("tie") + nearer.cast("int")).alias("cut_tie")
        )
        right = (cell > F.col("cut")) | ((cell == F.col("cut")) & (F.col("tie") >= F.col("cut_tie")))
        moved = F.when(F.col("half").isNull(), 0).when(right, F.col("half")).otherwise(0)
        parts = F.when(F.col("half").isNull(), F.col("parts")).when(right, F.col("parts") - F.col("half"))
        placed = materialize(
            _with_nodes(placed, cuts.join(ties, "shard"), 1 << level, "left").select(
                *rows.columns, (F.col("shard") + moved).alias("shard"), parts.otherwise(F.col("half")).alias("parts")
            ),
            "shard-level",
        )
    return placed.drop("parts")


def shard_documents(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int | None = None,
    text: str = "text",
    metadata: Sequence[str] = ("source", "lang"),
    seed: int | None = None,
) -> DataFrame:
    """Give every document a shard and a slot in it; give either ``shards`` or ``target_bytes``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus ``ROW_OVERHEAD``),
    ``text_crc32``, ``shard`` and ``slot``, which counts each shard's rows
    from 0 by ``doc_id``. With a ``seed``, slots follow an order drawn by it in which repeated rows lie
    apart, and ``copy`` numbers these from 1. Equal texts share a shard, also where one text
    outweighs a shard; a null text counts as empty. The dimensions of the
    tree are the text's length and the string columns ``metadata``, of which
    equal texts take the smallest value. Repeated rows each get a slot, an
    empty table gives an empty result, and other columns are ignored.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(
        docs.select(
            F.col("doc_id"),
            (F.octet_length(value) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(value).alias("text_crc32"),
            F.xxhash64(value).alias("text_hash"),
            *[text_as_number(F.col(m)).alias(f"d{i}") for i, m in enumerate(metadata)],
        ),
        "shard-rows",
    )
    key = ["text_hash", "text_crc32", "size"]
    dims = [f"d{i}" for i in range(len(metadata))]
    groups = materialize(
        rows.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("copies"), *[F.min(d).alias(d) for d in dims])
        .withColumn("weight", F.col("copies") * F.col("size"))
        .withColumn("length", F.log2(F.col("size").cast("double")))
        .withColumn("tie", F.pmod(F.col("text_hash"), F.lit(TIE_BINS)).cast("int")),
        "shard-groups",
    )
    if shards is None:
        total = groups.agg(F.sum("weight")).first()[0] or 0
        shards = max(1, math.ceil(total / target_bytes))
    placed = kd_shards(groups, [*dims, "length"], shards).select(*key, "shard")
    rows, columns, order = rows.select("doc_id", *key), ["doc_id", "size", "text_crc32", "shard", "slot"], ["doc_id", "text_hash"]
    if seed is not None:
        rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy("size")))
        columns, order = [*columns, "text_hash", "copy"], [F.xxhash64(F.lit(seed), "doc_id", "text_hash", "copy")]
    return with_positions(rows.join(placed, key), ["shard"], order, "slot").select(*columns)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    placed = shard_documents(spark.read.parquet(table_path(source_dir, "documents")), shards=40)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
