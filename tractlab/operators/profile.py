"""Data-quality profiles: counts, missing values, kinds, summaries and boxes.

Wide profiles are computed either as one global aggregate over the columns
(a single scan with a tiny partial buffer per task) or over a long
``(column, value)`` table, which turns per-column work into grouped work
that Spark spreads by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractlab.functions.columns import FLOAT_TYPES, NUMERIC_TYPES, spark_type_name
from tractlab.operators.quantiles import ranked_quantiles
from tractlab.operators.sorting import running_counts


def _lit_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _missing(df: DataFrame, name: str):
    f = df.schema[name]
    col = F.col(f"`{name}`")
    if isinstance(f.dataType, FLOAT_TYPES):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the int, bigint and double columns, in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def string_columns(df: DataFrame) -> list[str]:
    """Names of the text columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def long_values(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """(ids..., column, value) with numeric values as doubles, NaN and NULL dropped."""
    wide = df.select(*ids, *[F.col(f"`{c}`").cast("double").alias(c) for c in columns])
    long = wide.unpivot(list(ids), list(columns), "column", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def _column_frame(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column name with its 1-based position and type name."""
    spark = df.sparkSession
    pos = {f.name: i + 1 for i, f in enumerate(df.schema.fields)}
    rows = [(c, pos[c], spark_type_name(df.schema[c].dataType)) for c in columns]
    return spark.createDataFrame(rows, "column string, position int, type string")


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: position, type and non-null (and non-NaN) count, plus the row count."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~_missing(df, c)).alias(f"_c{i}") for i, c in enumerate(names)]
    one = df.agg(*aggs)
    parts = ", ".join(
        f"{_lit_str(c)}, {i + 1}, {_lit_str(spark_type_name(df.schema[c].dataType))}, _c{i}"
        for i, c in enumerate(names))
    return one.selectExpr(
        f"stack({len(names)}, {parts}) as (column, position, type, non_null)", "_rows as rows"
    ).select("column", F.col("position").cast("int"), "type",
             F.col("non_null").cast("bigint"), F.col("rows").cast("bigint"))


def missing_report(
    df: DataFrame,
    percent: bool = True,
    sort: bool = False,
    top_n: int | None = None,
) -> DataFrame:
    """(column, missing, missing_pct) for every column; NaN counts as missing.

    ``sort`` orders by the missing count, largest first (name as tie-breaker),
    and ``top_n`` keeps that many rows of the sorted report.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(names)]
    one = df.agg(*aggs)
    parts = ", ".join(f"{_lit_str(c)}, _m{i}" for i, c in enumerate(names))
    rep = one.selectExpr(f"stack({len(names)}, {parts}) as (column, missing)", "_rows")
    rep = rep.select(
        "column", F.col("missing").cast("bigint").alias("missing"),
        (F.try_divide(F.col("missing").cast("double"), F.col("_rows")) * 100.0).alias("missing_pct"))
    if not percent:
        rep = rep.drop("missing_pct")
    if sort or top_n is not None:
        rep = rep.orderBy(F.col("missing").desc(), F.col("column"))
        if top_n is not None:
            rep = rep.limit(top_n)
    return rep


def missing_above(df: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Columns whose missing percentage is strictly above ``threshold``."""
    rep = missing_report(df)
    return rep.where(F.col("missing_pct") > threshold).select("column", "missing_pct")


def missing_between(df: DataFrame, lo: float = 0.0, hi: float = 30.0) -> DataFrame:
    """Columns whose missing percentage lies in [lo, hi], both ends included."""
    rep = missing_report(df)
    return rep.where(F.col("missing_pct").between(lo, hi)).select("column", "missing_pct")


def sparse_columns(df: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Columns at least ``threshold`` percent missing."""
    rep = missing_report(df)
    return rep.where(F.col("missing_pct") >= threshold).select("column", "missing_pct")


def column_names(report: DataFrame, column: str = "column") -> list[str]:
    """The names listed in a (small) per-column report."""
    return [r[0] for r in report.select(column).collect()]


def prune_sparse(df: DataFrame, threshold: float = 50.0) -> DataFrame:
    """``df`` without the columns at least ``threshold`` percent missing.

    One aggregate runs to find them; only the column names reach the driver.
    """
    return df.drop(*column_names(sparse_columns(df, threshold)))


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, distinct): distinct non-null, non-NaN values per numeric column.

    The long table is de-duplicated on (column, value), spreading every
    column over all tasks, then counted per column with a map-side combine.
    """
    long = long_values(df, columns)
    return (long.select("column", "value").distinct().groupBy("column")
            .agg(F.count(F.lit(1)).alias("distinct")))


def column_kinds(
    df: DataFrame, binary_threshold: int = 2, unique_cutoff: int = 3
) -> DataFrame:
    """(column, distinct_values, kind) for each numeric column.

    Binary when the distinct count equals ``binary_threshold``, continuous
    when it is at least ``unique_cutoff``, else neither.
    """
    cols = numeric_columns(df)
    names = _column_frame(df, cols).select("column")
    counts = names.join(distinct_counts(df, cols), "column", "left").select(
        "column", F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct_values"))
    kind = (F.when(F.col("distinct_values") == binary_threshold, "binary")
            .when(F.col("distinct_values") >= unique_cutoff, "continuous")
            .otherwise("neither"))
    return counts.withColumn("kind", kind)


def ranked_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every distinct value of every column with its number of rows and its rank.

    (column, present, value, level, rows, before, total): numbers are in
    ``value``, all else as text in ``level``; NULL and NaN are one row with
    ``present`` false. ``before`` counts the rows with smaller values, ``total``
    all rows of the column that are present or all that aren't. The table is
    written once, so whatever is derived from it reads ``df`` no more.
    """
    cells = []
    for c in columns:
        value = F.when(~_missing(df, c), F.col(f"`{c}`"))
        numeric = isinstance(df.schema[c].dataType, NUMERIC_TYPES)
        no_number, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
        cells += [F.lit(c), *((value.cast("double"), no_text) if numeric
                              else (no_number, value.cast("string")))]
    long = df.select(F.stack(F.lit(len(columns)), *cells).alias("column", "value", "level"))
    counts = long.groupBy("column", "value", "level").agg(F.count(F.lit(1)).alias("rows"))
    present = F.col("value").isNotNull() | F.col("level").isNotNull()
    return running_counts(counts.withColumn("present", present), ["column", "present"],
                          [F.col("value"), F.col("level")], F.col("rows"))


def column_summary(df: DataFrame) -> DataFrame:
    """Per column: type, mean, exact median, distinct and null counts, std, variance.

    All of it follows from one table of distinct values (`ranked_values`), the
    variance from squared distances to the mean. Text columns get NULL statistics.
    """
    if not df.columns:
        raise ValueError("a table without columns has no summary")
    ranked = ranked_values(df, df.columns)
    here, rows, value = F.col("present"), F.col("rows"), F.col("value")
    counts = ranked.groupBy("column").agg(
        F.sum("rows").alias("all"),
        F.coalesce(F.sum(F.when(~here, rows)), F.lit(0)).alias("nulls"),
        F.count_if(here).alias("distinct"),
        (F.sum(value * rows) / F.sum(F.when(value.isNotNull(), rows))).alias("mean"))
    squares = (ranked.where(value.isNotNull())
               .join(F.broadcast(counts.select("column", "mean")), "column")
               .groupBy("column")
               .agg(F.sum(rows * (value - F.col("mean")) ** 2).alias("squares"),
                    F.sum(rows).alias("n")))
    median = ranked_quantiles(ranked.where(value.isNotNull()), ["column"], "value", "rows",
                              [0.5], ["median"])
    variance = F.when(F.col("n") > 1, F.col("squares") / (F.col("n") - 1))
    return (_column_frame(df, df.columns).join(counts, "column", "left")
            .join(squares, "column", "left").join(median, "column", "left")
            .select("column", "type", "mean", "median",
                    F.coalesce("distinct", F.lit(0)).alias("distinct"),
                    F.coalesce("nulls", F.lit(0)).alias("nulls"),
                    (F.col("nulls").cast("double") / F.col("all") * 100.0).alias("null_pct"),
                    F.sqrt(variance).alias("std"), variance.alias("variance")))


def category_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column, level, rows, levels) for each text column and non-null level."""
    cols = list(columns) if columns is not None else string_columns(df)
    long = (df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in cols])
            .unpivot([], cols, "column", "level").where(F.col("level").isNotNull()))
    per_level = long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("rows"))
    levels = per_level.groupBy("column").agg(F.count(F.lit(1)).alias("levels"))
    return per_level.join(F.broadcast(levels), "column").select(
        "column", "level", F.col("rows").cast("bigint"), F.col("levels").cast("bigint"))


def box_fences(ranked: DataFrame, whisker: float = 1.5) -> DataFrame:
    """(column, n, q1, median, q3, iqr, lo_fence, hi_fence) of each column with values.

    ``ranked`` holds present numbers only, as `ranked_values` gives them.
    """
    quart = ranked_quantiles(ranked, ["column"], "value", "rows", [0.25, 0.5, 0.75],
                             ["q1", "median", "q3"])
    counts = ranked.groupBy("column").agg(F.sum("rows").alias("n"))
    iqr = F.col("q3") - F.col("q1")
    return counts.join(quart, "column").select(
        "column", "n", "q1", "median", "q3", iqr.alias("iqr"),
        (F.col("q1") - F.lit(whisker) * iqr).alias("lo_fence"),
        (F.col("q3") + F.lit(whisker) * iqr).alias("hi_fence"))


def box_stats(df: DataFrame, columns: Sequence[str] | None = None, whisker: float = 1.5) -> DataFrame:
    """Quartiles and whiskers of each numeric column (all NULL when it has no value).

    A whisker is the furthest value within ``whisker`` IQRs of the box. The
    fences table has one row per column, so broadcasting it is bounded by
    the table's width, and the whiskers are a conditional min and max over the
    distinct values.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    ranked = ranked_values(df, cols).where("value IS NOT NULL")
    fences = box_fences(ranked, whisker)
    whiskers = (ranked.join(F.broadcast(fences.select("column", "lo_fence", "hi_fence")), "column")
                .groupBy("column")
                .agg(F.min(F.when(F.col("value") >= F.col("lo_fence"), F.col("value"))).alias("whisker_low"),
                     F.max(F.when(F.col("value") <= F.col("hi_fence"), F.col("value"))).alias("whisker_high")))
    names = _column_frame(df, cols).select("column")
    return (names.join(fences, "column", "left").join(whiskers, "column", "left")
            .select("column", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                    "q1", "median", "q3", "iqr", "whisker_low", "whisker_high"))


def box_outliers(
    df: DataFrame, key: str, columns: Sequence[str] | None = None, whisker: float = 1.5
) -> DataFrame:
    """(key, column, value) for each value strictly beyond its column's fences."""
    cols = list(columns) if columns is not None else numeric_columns(df, exclude=[key])
    ranked = ranked_values(df, cols).where("value IS NOT NULL")
    fences = box_fences(ranked, whisker).select("column", "lo_fence", "hi_fence")
    long = long_values(df, cols, ids=[key])
    return (long.join(F.broadcast(fences), "column")
            .where((F.col("value") < F.col("lo_fence")) | (F.col("value") > F.col("hi_fence")))
            .select(key, "column", "value"))


def approx_column_summary(
    df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10000, rsd: float = 0.01
) -> DataFrame:
    """(column, n, median_approx, distinct_approx) from mergeable sketches.

    ``percentile_approx`` returns a stored value with rank error at most
    n / accuracy; HyperLogLog++ gives the distinct count with relative
    standard deviation ``rsd``. The sketches are grouped by column over the
    long table, so each task keeps one fixed-size sketch per column.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    sketches = long_values(df, cols).groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", 0.5, accuracy).alias("median_approx"),
        F.approx_count_distinct("value", rsd).alias("distinct_approx"))
    names = _column_frame(df, cols).select("column")
    return names.join(sketches, "column", "left").select(
        "column", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.col("median_approx").cast("double"), F.col("distinct_approx").cast("bigint"))


def approx_box_stats(
    df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10000
) -> DataFrame:
    """(column, n, q1_approx, median_approx, q3_approx) from one sketch per column."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    sketches = long_values(df, cols).groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"))
    names = _column_frame(df, cols).select("column")
    return names.join(sketches, "column", "left").select(
        "column", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.col("q")[0].cast("double").alias("q1_approx"),
        F.col("q")[1].cast("double").alias("median_approx"),
        F.col("q")[2].cast("double").alias("q3_approx"))
