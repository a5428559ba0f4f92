"""Exact grouped quantiles that never gather a group into one task.

Spark's exact ``percentile`` merges every distinct value of a group in a
single buffer, which fails when one group holds a large share of a very big
table. Here a quantile is found by rank instead: distinct (group, value) pairs
are counted, each pair gets the number of smaller values in its group
(`sorting.running_counts`), and the pairs that cover the two ranks around
``p * (n - 1)`` give the quantile by linear interpolation.

Ranking sorts every distinct value across the cluster. Where most groups are
small, `group_medians` sorts those within single tasks and ranks only the others.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractlab.operators.sorting import running_counts
from tractlab.session import checkpoint_dir

#: Values of one group, over all columns, that a task sorts at once (32 MB).
TASK_VALUES = 4_000_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group.

    Returns one row per group that has at least one non-null, non-NaN value:
    the key columns and one column per probability (``names``). The
    position of quantile p among the n sorted values is p * (n - 1).
    Rows with a NULL key are ignored.
    """
    keys = list(keys)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    if len(names) != len(probs):
        raise ValueError("one name per probability")
    values = df.select(*keys, F.col(value).cast("double").alias("_v")).where(~F.isnan("_v"))
    counts = values.dropna().groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_counts(counts, keys, [F.col("_v")], F.col("_c"), partitions)
    return ranked_quantiles(ranked, keys, "_v", "_c", probs, names)


def ranked_quantiles(
    ranked: DataFrame,
    keys: Sequence[str],
    value: str,
    rows: str,
    probs: Sequence[float],
    names: Sequence[str],
) -> DataFrame:
    """Quantiles per group from distinct values with their ``rows``, as `running_counts` ranks them."""

    def at(rank: Column) -> Column:
        covered = (F.col("before") <= rank) & (rank < F.col("before") + F.col(rows))
        return F.max(F.when(covered, F.col(value)))

    ends = []
    for i, p in enumerate(probs):
        place = F.lit(float(p)) * (F.col("total") - 1)
        ends += [at(F.floor(place)).alias(f"_low{i}"), at(F.ceil(place)).alias(f"_high{i}"),
                 F.max(place - F.floor(place)).alias(f"_part{i}")]
    found = ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *ends).where("_rows > 0")
    low, high, part = ([F.col(f"{name}{i}") for i in range(len(probs))] for name in ("_low", "_high", "_part"))
    return found.select(*keys, *[
        F.when(part[i] == 0, low[i]).otherwise(low[i] + (high[i] - low[i]) * part[i]).alias(name)
        for i, name in enumerate(names)])


def group_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], task_values: int = TASK_VALUES
) -> DataFrame:
    """(keys..., column, median): the exact median of each numeric column in each group.

    Groups of at most ``task_values`` values are each sorted by one task, so their
    rows are shuffled once, as they are. Larger groups go through `exact_quantiles`.
    NULL and NaN don't count, and rows with a NULL key are ignored.
    """
    keys, columns = list(keys), list(columns)
    cells = [f"_v{i}" for i in range(len(columns))]
    rows = df.dropna(subset=keys).select(
        *keys, *[F.col(f"`{c}`").cast("double").alias(v) for c, v in zip(columns, cells, strict=True)])
    checkpoint_dir(df.sparkSession)
    # There are at most (all values / task_values) large groups.
    large = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
             .where(F.col("_rows") * len(columns) > task_values).select(*keys).checkpoint(eager=True))

    def medians(group: pa.Table) -> pa.Table:
        values = np.sort(np.stack([group.column(v).to_numpy() for v in cells]), axis=1)  # NaN comes last
        n = np.count_nonzero(~np.isnan(values), axis=1)
        each = np.arange(len(cells))
        low, high = values[each, np.maximum(n - 1, 0) // 2], values[each, np.minimum(n // 2, group.num_rows - 1)]
        found = np.where(n % 2 == 1, low, low + (high - low) * 0.5)
        return pa.table({**{k: group.column(k)[:1] for k in keys}, "_medians": pa.array([found])})

    schema = T.StructType([*[rows.schema[k] for k in keys], T.StructField("_medians", T.ArrayType(T.DoubleType()))])
    names = F.array(*[F.lit(c) for c in columns])
    small = (rows.join(F.broadcast(large), keys, "left_anti").groupBy(*keys).applyInArrow(medians, schema)
             .select(*keys, F.posexplode("_medians").alias("_i", "median")).where(~F.isnan("median"))
             .select(*keys, F.get(names, F.col("_i")).alias("column"), "median"))
    if large.isEmpty():
        return small
    long = (rows.join(F.broadcast(large), keys, "left_semi").unpivot(keys, cells, "_cell", "_value")
            .select(*keys, F.get(names, F.substring("_cell", 3, 9).cast("int")).alias("column"), "_value"))
    return small.unionByName(exact_quantiles(long, [*keys, "column"], "_value", [0.5], names=["median"]))
