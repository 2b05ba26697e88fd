"""Positions and top-n within groups that stay parallel when one group is huge.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sorts each group in
one task, so a dataset holding a third of all rows would run on one core.
These operators split every group across many tasks instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.sources.sinks import materialize


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _num_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(int(conf), 1)


def with_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 0-based ``name`` column: each row's rank within its group in sort order.

    The rows are range-partitioned on (group, order), so a big group spans
    many partitions and each partition numbers its own rows. Only a group
    that crosses a partition boundary needs an offset from earlier
    partitions; there are at most two such groups per partition, so that
    offset table is bounded by twice the partition count and is broadcast.
    Rows equal on every sort key may take their positions in either order.
    Runs one Spark job at once to store the numbered rows; needs
    ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).
    """
    groups = list(group_cols)
    order = _cols(order_cols)
    n = num_partitions or _num_partitions(df)
    ranged = df.repartitionByRange(n, *_cols(groups), *order).withColumn(
        "_part", F.spark_partition_id()
    )
    in_part = Window.partitionBy("_part", *groups)
    # Materialised once in the shared folder, so the row numbers and the
    # offsets below read the same partitioning even if a stage is recomputed
    # after an executor is lost.
    numbered = materialize(
        ranged.withColumn("_local", F.row_number().over(in_part.orderBy(*order)) - 1).withColumn(
            "_n", F.count(F.lit(1)).over(in_part)
        ),
        "positions",
    )
    per_part = numbered.groupBy("_part", *groups).agg(F.max("_n").alias("_n"))
    by_group = Window.partitionBy(*groups)
    spanning = (
        per_part.withColumn("_parts", F.count(F.lit(1)).over(by_group))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .filter(F.col("_parts") > 1)
    )
    joined = _join_spanning(numbered, spanning, groups, "_offset")
    return joined.withColumn(
        name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("long")
    ).drop("_part", "_local", "_n", "_offset")


def _join_spanning(rows: DataFrame, spanning: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Attach ``value`` of the (partition, group) pairs in the small spanning table.

    The table holds at most two groups per partition, so it is broadcast;
    group values compare null-safely, as window partitions do.
    """
    right = spanning.select(
        F.col("_part").alias("_s_part"),
        *[F.col(g).alias(f"_s_g{i}") for i, g in enumerate(groups)],
        F.col(value),
    )
    cond = F.col("_part") == F.col("_s_part")
    for i, g in enumerate(groups):
        cond = cond & rows[g].eqNullSafe(F.col(f"_s_g{i}"))
    joined = rows.join(F.broadcast(right), cond, "left")
    return joined.drop("_s_part", *[f"_s_g{i}" for i in range(len(groups))])


def top_n_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    n: int,
    name: str = "position",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in sort order, numbered from 0 as ``name``.

    First each input partition keeps its own first ``n`` per group, so no task
    sees more than one partition's share of a group; then at most
    ``n`` times the partition count of rows per group are ranked together.
    """
    groups = list(group_cols)
    order = _cols(order_cols)
    local = Window.partitionBy("_part", *groups).orderBy(*order)
    pre = (
        df.withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.row_number().over(local))
        .filter(F.col("_local") <= n)
        .drop("_local", "_part")
    )
    final = Window.partitionBy(*groups).orderBy(*order)
    return (
        pre.withColumn(name, (F.row_number().over(final) - 1).cast("long"))
        .filter(F.col(name) < n)
    )


def with_later_min(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the minimum of ``value_col`` over rows of the group with a greater ``order_col``.

    Null when no row of the group has a greater order value. Rows are
    range-partitioned on (group, order), so equal order values share a
    partition and a hot group spans many partitions. Each partition takes
    its own suffix minimum; only groups crossing partition boundaries (at
    most two per partition) need the minimum of later partitions, from a
    table bounded by twice the partition count.
    """
    groups = list(group_cols)
    n = num_partitions or _num_partitions(df)
    ranged = df.repartitionByRange(n, *_cols(groups), F.col(order_col)).withColumn(
        "_part", F.spark_partition_id()
    )
    in_part = Window.partitionBy("_part", *groups)
    # Sorted downwards, later rows come first, so the frame only grows and each row is added once.
    later = in_part.orderBy(F.col(order_col).desc()).rangeBetween(Window.unboundedPreceding, -1)
    local = materialize(
        ranged.withColumn("_local_min", F.min(value_col).over(later)).withColumn(
            "_part_min", F.min(value_col).over(in_part)
        ),
        "later_min",
    )
    per_part = local.groupBy("_part", *groups).agg(F.min("_part_min").alias("_part_min"))
    by_group = Window.partitionBy(*groups)
    spanning = (
        per_part.withColumn("_parts", F.count(F.lit(1)).over(by_group))
        .withColumn(
            "_later",
            F.min("_part_min").over(by_group.orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter(F.col("_parts") > 1)
    )
    joined = _join_spanning(local, spanning, groups, "_later")
    return joined.withColumn(
        name,
        F.when(F.col("_later").isNull(), F.col("_local_min"))
        .when(F.col("_local_min").isNull(), F.col("_later"))
        .otherwise(F.least("_local_min", "_later")),
    ).drop("_part", "_local_min", "_part_min", "_later")
