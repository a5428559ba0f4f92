"""Sorting, positions and previews without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractlab.session import checkpoint_dir


def running_counts(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    counted: Column,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``before`` and ``total``: the sum of ``counted`` over earlier rows of the group, and over all.

    ``order`` must make the order total within a group. A window partitioned
    by the group alone would put a large group in one task. Instead the
    rows are range-partitioned on (group, order), checkpointed so partition
    numbers survive a recomputation, counted inside each (group, partition)
    chunk, and shifted by the sizes of the group's earlier chunks, a table
    with at most (groups + partitions) rows.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(keys) or ["_g"]
    base = df if keys else df.withColumn("_g", F.lit(0))
    ranged = (base.withColumn("_one", counted.cast("bigint"))
              .repartitionByRange(parts, *[F.col(k) for k in groups], *order)
              .withColumn("_p", F.spark_partition_id())
              .checkpoint(eager=True))
    group = Window.partitionBy(*groups)
    earlier = group.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    chunks = ranged.groupBy(*groups, "_p").agg(F.sum("_one").alias("_size")).select(
        *groups, "_p", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_size").over(group).alias("total"))
    inside = Window.partitionBy(*groups, "_p").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    counts = (ranged.withColumn("_inside", F.coalesce(F.sum("_one").over(inside), F.lit(0)))
              .join(chunks, [*groups, "_p"])
              .withColumn("before", F.col("_offset") + F.col("_inside"))
              .drop("_one", "_p", "_inside", "_offset"))
    return counts if keys else counts.drop("_g")


def group_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    out: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based place of each row within its group, in ``order``."""
    counts = running_counts(df, keys, order, F.lit(True), partitions)
    return counts.withColumn(out, F.col("before") + 1).drop("before", "total")


def global_positions(
    df: DataFrame, order: Sequence[Column], out: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add the 1-based place of each row in ``order`` over the whole table."""
    return group_positions(df, [], order, out, partitions)


def preview(df: DataFrame, key: str, columns: Sequence[str], n: int = 5) -> DataFrame:
    """The first and last ``n`` rows in key order, with their end and position.

    Each end is a per-partition top-n merged on the driver side of the plan
    (``TakeOrderedAndProject``), so only 2n rows per partition move.
    """
    head = df.orderBy(F.col(key).asc()).limit(n).select(*columns)
    tail = df.orderBy(F.col(key).desc()).limit(n).select(*columns)
    head = head.select(F.lit("head").alias("end"),
                       F.row_number().over(Window.orderBy(F.col(key).asc())).cast("int").alias("position"),
                       *columns)
    tail = tail.select(F.lit("tail").alias("end"),
                       F.row_number().over(Window.orderBy(F.col(key).desc())).cast("int").alias("position"),
                       *columns)
    return head.unionByName(tail)
