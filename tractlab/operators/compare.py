"""Grouped and class comparisons: counts, rates, means, medians and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractlab import presets
from tractlab.functions.columns import round_half_even, safe_ratio
from tractlab.operators.quantiles import exact_quantiles


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def class_counts(df: DataFrame, label: str = presets.LABEL, out: str = "tracts") -> DataFrame:
    """Rows per label value; NULL labels are left out."""
    return (df.where(F.col(label).isNotNull())
            .groupBy(label).agg(F.count(F.lit(1)).alias(out)))


def group_class_counts(
    df: DataFrame,
    keys: str | Sequence[str] = presets.COUNTY,
    label: str = presets.LABEL,
    yes: str = "desert_yes",
    no: str = "desert_no",
) -> DataFrame:
    """Positive and negative rows per group; rows with a NULL key are left out.

    One aggregate with a map-side combine, so a group holding a large share
    of rows costs no more than any other.
    """
    ks = _keys(keys)
    return (df.where(_not_null(ks))
            .groupBy(*ks)
            .agg(F.count_if(F.col(label) == 1).alias(yes),
                 F.count_if(F.col(label) == 0).alias(no)))


def with_rate(
    counts: DataFrame,
    yes: str = "desert_yes",
    no: str = "desert_no",
    out: str = "rate",
    digits: int = 2,
    one_sided: str = "share",
) -> DataFrame:
    """Add yes / (yes + no) * 100, rounded half to even.

    ``one_sided="share"`` gives 100 or 0 to a group with one class only;
    ``"null"`` leaves it NULL instead.
    """
    pct = safe_ratio(F.col(yes), F.col(yes) + F.col(no)) * F.lit(100.0)
    if one_sided == "null":
        pct = F.when((F.col(yes) > 0) & (F.col(no) > 0), pct)
    elif one_sided != "share":
        raise ValueError("one_sided must be 'share' or 'null'")
    return counts.withColumn(out, round_half_even(pct, digits))


def group_mean(
    df: DataFrame, keys: str | Sequence[str], value: str, out: str
) -> DataFrame:
    """Plain (unweighted) mean of the non-null values per group."""
    ks = _keys(keys)
    return df.where(_not_null(ks)).groupBy(*ks).agg(F.avg(value).alias(out))


def group_median(
    df: DataFrame, keys: str | Sequence[str], value: str, out: str, digits: int | None = 0
) -> DataFrame:
    """Exact median per group (interpolated), optionally rounded half to even.

    Every group with a key appears; it is NULL when it has no value. The
    median comes from the distributed rank search of ``exact_quantiles``,
    so a very large group is never gathered into one task.
    """
    ks = _keys(keys)
    base = df.where(_not_null(ks))
    groups = base.select(*ks).distinct()
    med = exact_quantiles(base, ks, value, [0.5], names=[out])
    res = groups.join(med, ks, "left")
    if digits is not None:
        res = res.withColumn(out, round_half_even(F.col(out), digits))
    return res


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int = 10,
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k.

    ``orderBy().limit()`` plans a per-partition top-k and merges only k rows
    per partition; the numbering runs on those k rows alone.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).cast("int").alias(rank), *df.columns)


def class_means_long(
    df: DataFrame,
    measures: Sequence[str] = presets.CLASS_MEASURES,
    label: str = presets.LABEL,
) -> DataFrame:
    """(measure, label, mean) for each measure and label value present."""
    wide = df.where(F.col(label).isNotNull()).groupBy(label).agg(
        *[F.avg(m).alias(m) for m in measures])
    return (wide.unpivot([label], list(measures), "measure", "mean")
            .select("measure", F.col(label).cast("int").alias(label), "mean"))


def class_side_by_side(
    df: DataFrame,
    measures: Sequence[str] = presets.CLASS_MEASURES,
    label: str = presets.LABEL,
    negative: str = "mean_no",
    positive: str = "mean_yes",
) -> DataFrame:
    """One row per measure with the two classes' means side by side.

    A single global aggregate (a conditional mean per class and measure)
    replaces the pivot, so there is no shuffle beyond the final merge.
    """
    aggs = []
    for i, m in enumerate(measures):
        aggs.append(F.avg(F.when(F.col(label) == 0, F.col(m))).alias(f"n{i}"))
        aggs.append(F.avg(F.when(F.col(label) == 1, F.col(m))).alias(f"y{i}"))
    one = df.agg(*aggs)
    parts = ", ".join(f"'{m}', n{i}, y{i}" for i, m in enumerate(measures))
    return one.selectExpr(
        f"stack({len(measures)}, {parts}) as (measure, {negative}, {positive})")


def demographic_profile(
    df: DataFrame,
    groups: Sequence[tuple[str, str]] = presets.DEMOGRAPHIC_GROUPS,
    label: str = presets.LABEL,
) -> DataFrame:
    """(Race, Desert_Status, Share): the mean share of each group per class."""
    aggs = []
    rows = []
    for i, (name, col) in enumerate(groups):
        aggs.append(F.avg(F.when(F.col(label) == 1, F.col(col))).alias(f"y{i}"))
        aggs.append(F.avg(F.when(F.col(label) == 0, F.col(col))).alias(f"n{i}"))
        rows.append(f"'{name}', 'food_desert_yes', y{i}")
        rows.append(f"'{name}', 'food_desert_no', n{i}")
    one = df.agg(*aggs)
    return one.selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) as (Race, Desert_Status, Share)")


def class_trend(
    df: DataFrame,
    x: str = presets.INCOME,
    y: str = presets.POVERTY,
    target: str = "LILATracts_halfAnd10",
) -> DataFrame:
    """Least-squares line of y on x per non-null target value.

    ``regr_*`` aggregates use only rows where both x and y are present and
    merge partial moments, so the fit is one pass with a map-side combine.
    """
    fit = (df.where(F.col(target).isNotNull())
           .groupBy(target)
           .agg(F.regr_count(F.col(y), F.col(x)).alias("n"),
                F.regr_sxx(F.col(y), F.col(x)).alias("sxx"),
                F.regr_slope(F.col(y), F.col(x)).alias("slope"),
                F.regr_intercept(F.col(y), F.col(x)).alias("intercept")))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    return fit.select(
        F.col(target).cast("int").alias("target_value"),
        F.col("n").cast("bigint").alias("n"),
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
    )
