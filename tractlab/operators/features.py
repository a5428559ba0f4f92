"""Model inputs: feature arrays, seeded splits, scaling, weights and folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractlab.operators.sorting import group_positions


def assemble_features(
    df: DataFrame, key: str, features: Sequence[str], label: str, out: str = "features"
) -> DataFrame:
    """(key, features array<double>, label) for rows whose features are all present."""
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(f"`{c}`").isNotNull() & ~F.isnan(F.col(f"`{c}`").cast("double"))
    return df.where(complete).select(
        key, F.array(*[F.col(f"`{c}`").cast("double") for c in features]).alias(out),
        F.col(label).cast("int").alias("label"))


def hash_unit(seed: int, key: str) -> Column:
    """A number in [0, 2^32) from the first 8 hex digits of md5('seed:key')."""
    text = F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def assign_split(
    df: DataFrame, key: str, seed: int = 42, test_share: float = 0.2, out: str = "split"
) -> DataFrame:
    """Add 'test' or 'train' from a hash of the seed and the key alone.

    The assignment never depends on row order, partitioning or other rows,
    so reruns and recomputations agree.
    """
    bound = int(round(test_share * 2**32))
    return df.withColumn(out, F.when(hash_unit(seed, key) < bound, "test").otherwise("train"))


def feature_ranges(train: DataFrame, col: str = "features", size: int | None = None) -> list[tuple]:
    """(min, max) of each array position over the training rows (one aggregate)."""
    n = size if size is not None else len(train.select(col).first()[0])
    row = train.agg(*[F.min(F.col(col)[i]).alias(f"mn{i}") for i in range(n)],
                    *[F.max(F.col(col)[i]).alias(f"mx{i}") for i in range(n)]).first()
    return [(row[f"mn{i}"], row[f"mx{i}"]) for i in range(n)]


def minmax_scale(df: DataFrame, ranges: Sequence[tuple], col: str = "features") -> DataFrame:
    """Map position j to (x - min_j) / (max_j - min_j); 0 where the range is 0.

    The ranges are fitted elsewhere (on training rows) and applied to any
    rows without clipping, so test values may leave [0, 1].
    """
    parts = []
    for i, (lo, hi) in enumerate(ranges):
        x = F.col(col)[i]
        if lo is None or hi is None or hi == lo:
            parts.append(F.lit(0.0))
        else:
            parts.append((x - F.lit(float(lo))) / F.lit(float(hi - lo)))
    return df.withColumn(col, F.array(*parts))


def with_vector(df: DataFrame, col: str = "features", out: str = "vec") -> DataFrame:
    """Add the feature array as an MLlib dense vector."""
    return df.withColumn(out, array_to_vector(F.col(col)))


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """(label, rows, balanced, ratio): n / (2 n_class), and negatives / positives for label 1."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # The counts table has one row per class, so a whole-table window is cheap.
    every = Window.partitionBy()
    n = F.sum("rows").over(every)
    neg = F.sum(F.when(F.col(label) == 0, F.col("rows"))).over(every)
    pos = F.sum(F.when(F.col(label) == 1, F.col("rows"))).over(every)
    return counts.select(
        F.col(label).cast("int").alias(label), F.col("rows").cast("bigint"),
        (n / (2.0 * F.col("rows"))).alias("balanced"),
        F.when(F.col(label) == 0, F.lit(1.0))
        .otherwise(F.try_divide(neg.cast("double"), pos)).alias("ratio"))


def weight_values(df: DataFrame, label: str = "label", kind: str = "balanced") -> dict[int, float]:
    """The per-class weights as a small mapping (one entry per class)."""
    return {r[label]: r[kind] for r in class_weights(df, label).collect()}


def with_weight(df: DataFrame, weights: dict[int, float], label: str = "label", out: str = "weight") -> DataFrame:
    """Add a row weight from the per-class mapping."""
    expr = F.lit(1.0)
    for cls, w in weights.items():
        expr = F.when(F.col(label) == cls, F.lit(float(w))).otherwise(expr)
    return df.withColumn(out, expr)


def stratified_folds(
    df: DataFrame, key: str, label: str = "label", k: int = 5, seed: int = 42, out: str = "fold"
) -> DataFrame:
    """Add a fold in 0..k-1 so that each label's fold sizes differ by at most 1.

    Rows are placed in a seeded hash order within their label (positions
    computed without gathering a label into one task), and dealt round-robin.
    """
    ranked = group_positions(df.withColumn("_h", hash_unit(seed, key)), [label],
                             [F.col("_h"), F.col(key)], out="_pos")
    return ranked.withColumn(out, ((F.col("_pos") - 1) % k).cast("int")).drop("_h", "_pos")
