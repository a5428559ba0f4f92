"""Profiles of the tract table as delivered, or of its distinct tracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlab import presets
from tractlab.operators import profile, validate
from tractlab.session import checkpoint_dir, output_path
from tractlab.sources.tables import load_tracts, read_table


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tract_atlas")


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and, per column, position, type and non-null count."""
    return profile.table_overview(_raw(spark, folder))


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells per column, as a count and a percentage of rows."""
    return profile.missing_report(_raw(spark, folder))


def missing_above(spark: SparkSession, folder: str, threshold: float = 30.0) -> DataFrame:
    """Columns more than ``threshold`` percent missing."""
    return profile.missing_above(_raw(spark, folder), threshold)


def missing_between(spark: SparkSession, folder: str, lo: float = 0.0, hi: float = 30.0) -> DataFrame:
    """Columns whose missing percentage lies in [lo, hi]."""
    return profile.missing_between(_raw(spark, folder), lo, hi)


def prune_sparse_columns(spark: SparkSession, folder: str, threshold: float = 50.0) -> DataFrame:
    """Columns at least half missing, with their share.

    The table without them is written beside the session's other outputs; see
    `pruned_tracts` for a path of your own.
    """
    report = profile.sparse_columns(_raw(spark, folder), threshold)
    pruned_tracts(spark, folder, output_path(spark, "pruned_tracts"), threshold)
    return report


def pruned_tracts(
    spark: SparkSession, folder: str, path: str, threshold: float = 50.0
) -> DataFrame:
    """Write all tract rows without the sparse columns to ``path`` and read them back."""
    profile.prune_sparse(_raw(spark, folder), threshold).write.parquet(path)
    return spark.read.parquet(path)


def column_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Binary, continuous or neither for each numeric column."""
    return profile.column_kinds(_raw(spark, folder))


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Type, mean, median, distinct and null counts, std and variance per column."""
    return profile.column_summary(_raw(spark, folder))


def category_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Levels of the text columns and the rows at each level."""
    return profile.category_profile(_raw(spark, folder), [presets.STATE, presets.COUNTY])


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and whiskers of every numeric measure of the distinct tracts."""
    df = load_tracts(spark, folder)
    return profile.box_stats(df, profile.numeric_columns(df, exclude=[presets.KEY]))


def box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Tract values beyond their column's whiskers."""
    return profile.box_outliers(load_tracts(spark, folder), presets.KEY)


def approx_column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based median and distinct count per numeric column."""
    return profile.approx_column_summary(_raw(spark, folder))


def approx_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based quartiles of every numeric measure of the distinct tracts."""
    df = load_tracts(spark, folder)
    return profile.approx_box_stats(df, profile.numeric_columns(df, exclude=[presets.KEY]))


def tract_quality_check(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every value of a distinct tract that breaks a rule of `validate.tract_faults`.

    The distinct tracts are written as stored to two tables below ``path``:
    ``clean`` without any fault, ``faulty`` with the others.
    """
    checkpoint_dir(spark)
    tracts = _raw(spark, folder).distinct()
    checked = tracts.withColumn("_faults", validate.tract_faults(tracts)).checkpoint(eager=True)
    out = path or output_path(spark, "tract_quality")
    checked.where(F.size("_faults") == 0).drop("_faults").write.parquet(f"{out}/clean")
    checked.where(F.size("_faults") > 0).drop("_faults").write.parquet(f"{out}/faulty")
    return checked.select(presets.KEY, F.inline("_faults"))
