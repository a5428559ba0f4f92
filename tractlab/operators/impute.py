"""Skew-aware fills of missing values, globally or per group.

The rule: a column's gaps take its median when the sample skewness of its
values exceeds a threshold (1 by default), else its mean; with fewer than
three values the mean is used. Statistics come from one grouped aggregate
over the long ``(group..., column, value)`` table, which Spark combines map
side, plus the exact medians of ``group_medians`` or, without groups, of
``exact_quantiles``. Fitting and applying are separate, so fill values can be
learned on training rows only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlab.operators.profile import numeric_columns
from tractlab.operators.quantiles import exact_quantiles, group_medians

#: Columns whose gaps are marked in one long.
_BITS = 60


def _missing_expr(c: str) -> Column:
    return F.col(f"`{c}`").isNull() | F.isnan(F.col(f"`{c}`").cast("double"))


def missing_shares(
    df: DataFrame, exclude: Sequence[str] = (), key: str | None = None
) -> dict[str, float]:
    """Percent of rows missing (NULL or NaN) per numeric column, from one aggregate.

    With ``key``, rows that share a key are copies and count once. Only the key
    and one bit per column are shuffled to find them.
    """
    cols = numeric_columns(df, exclude=exclude)
    if not cols:
        return {}
    missing = [_missing_expr(c) for c in cols]
    if key is not None:
        bits = [F.when(m, F.lit(1 << i % _BITS)).otherwise(F.lit(0)).cast("long") for i, m in enumerate(missing)]
        words = [reduce(Column.bitwiseOR, bits[i:i + _BITS]) for i in range(0, len(bits), _BITS)]
        df = df.select(key, *[w.alias(f"_word{i}") for i, w in enumerate(words)]).distinct()
        missing = [F.getbit(f"_word{i // _BITS}", F.lit(i % _BITS)) == 1 for i in range(len(cols))]
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(m).alias(f"_m{i}") for i, m in enumerate(missing)]).first()
    n = row["_n"] or 0
    return {c: (row[f"_m{i}"] * 100.0 / n if n else 0.0) for i, c in enumerate(cols)}


def lightly_missing(
    df: DataFrame, exclude: Sequence[str] = (), lo: float = 0.0, hi: float = 30.0, key: str | None = None
) -> list[str]:
    """Numeric columns whose missing share is above ``lo`` and at most ``hi`` percent."""
    return [c for c, pct in missing_shares(df, exclude, key).items() if lo < pct <= hi]


def heavily_missing(
    df: DataFrame, exclude: Sequence[str] = (), lo: float = 30.0, hi: float = 50.0, key: str | None = None
) -> list[str]:
    """Numeric columns whose missing share lies strictly between ``lo`` and ``hi`` percent."""
    return [c for c, pct in missing_shares(df, exclude, key).items() if lo < pct < hi]


def _long(df: DataFrame, columns: Sequence[str], ids: Sequence[str]) -> DataFrame:
    wide = df.select(*ids, *[F.col(f"`{c}`").cast("double").alias(c) for c in columns])
    long = wide.unpivot(list(ids), list(columns), "column", "value")
    return long.withColumn("value", F.when(~F.isnan("value"), F.col("value")))


def fit_fills(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    skew_threshold: float = 1.0,
) -> DataFrame:
    """Fill value per (keys..., column): median if skewness > threshold, else mean.

    Groups with a NULL key are not fitted; a group without values gets no
    row, so its gaps stay NULL. ``df`` is read several times.
    """
    keys = list(keys)
    long = _long(df, columns, keys).where(F.col("value").isNotNull())
    for k in keys:
        long = long.where(F.col(k).isNotNull())
    gk = [*keys, "column"]
    v = F.col("value")
    n = F.count(v).cast("double")
    stats = long.groupBy(*gk).agg(
        n.alias("n"), F.avg(v).alias("mean"), F.var_pop(v).alias("m2"),
        F.skewness(v).alias("g1"))
    med = (group_medians(df, keys, columns) if keys and columns
           else exact_quantiles(long, gk, "value", [0.5], names=["median"]))
    skew = (F.when(F.col("n") < 3, F.lit(None).cast("double"))
            .when(F.col("m2") == 0, F.lit(0.0))
            .otherwise(F.col("g1") * F.sqrt(F.col("n") * (F.col("n") - 1)) / (F.col("n") - 2)))
    fitted = stats.join(med, gk, "left").withColumn("skew", skew)
    fill = (F.when(F.col("n") < 3, F.col("mean"))
            .when(F.col("skew") > skew_threshold, F.col("median"))
            .otherwise(F.col("mean")))
    return fitted.select(*gk, "n", "skew", "mean", "median", fill.alias("fill"))


def filled_cells(
    df: DataFrame,
    fills: DataFrame,
    key: str,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    extra: Sequence[str] = (),
) -> DataFrame:
    """(key, extra..., column, value) for every gap that a fill value covers.

    Gaps whose group has no fill (no values, or a NULL group key) are left
    out; observed values are never touched.
    """
    keys = list(keys)
    gaps = _long(df, columns, [key, *keys, *extra]).where(F.col("value").isNull())
    res = gaps.drop("value").join(fills.select(*keys, "column", "fill"), [*keys, "column"])
    return res.where(F.col("fill").isNotNull()).select(
        key, *extra, "column", F.col("fill").alias("value"))


def apply_fills(
    df: DataFrame, fills: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """``df`` with each listed column's gaps replaced by its group's fill.

    The fills are pivoted to one row per group (one column per listed
    column) and left-joined on the group keys, so each row meets its
    group's fills once; rows with a NULL key keep their values.
    """
    keys = list(keys)
    cols = list(columns)
    if keys:
        wide = (fills.groupBy(*keys).pivot("column", cols)
                .agg(F.first("fill")))
        wide = wide.select(*keys, *[F.col(f"`{c}`").alias(f"_fill_{i}") for i, c in enumerate(cols)])
        joined = df.join(wide, keys, "left")
    else:
        # One fill per column: a list bounded by the table's width.
        values = {r["column"]: r["fill"] for r in fills.select("column", "fill").collect()}
        joined = df.select("*", *[F.lit(values.get(c)).cast("double").alias(f"_fill_{i}")
                                  for i, c in enumerate(cols)])
    out = []
    pos = {c: i for i, c in enumerate(cols)}
    for f in df.schema.fields:
        if f.name in pos:
            i = pos[f.name]
            filled = F.coalesce(F.when(~F.isnan(F.col(f"`{f.name}`").cast("double")),
                                       F.col(f"`{f.name}`").cast("double")),
                                F.col(f"_fill_{i}"))
            out.append(filled.alias(f.name))
        else:
            out.append(F.col(f"`{f.name}`"))
    return joined.select(*out)


def impute_global(
    df: DataFrame, key: str, columns: Sequence[str], skew_threshold: float = 1.0
) -> DataFrame:
    """(key, column, value) filling each gap with the column's skew-aware fill."""
    fills = fit_fills(df, columns, (), skew_threshold)
    return filled_cells(df, fills, key, columns)


def impute_by_group(
    df: DataFrame, key: str, columns: Sequence[str], keys: Sequence[str], skew_threshold: float = 1.0
) -> DataFrame:
    """(key, column, value) filling each gap with its group's skew-aware fill."""
    fills = fit_fills(df, columns, keys, skew_threshold)
    return filled_cells(df, fills, key, columns, keys)


def fill_from_training(
    df: DataFrame,
    key: str,
    split: str,
    train_value: str,
    columns: Sequence[str],
    keys: Sequence[str],
    skew_threshold: float = 1.0,
) -> DataFrame:
    """(key, split, column, value): group fills fitted on training rows, applied to all.

    Only rows whose ``split`` equals ``train_value`` shape the fill values,
    so test rows never leak into them; the gaps of every row are filled.
    """
    fills = fit_fills(df.where(F.col(split) == train_value), columns, keys, skew_threshold)
    return filled_cells(df, fills, key, columns, keys, extra=[split])
