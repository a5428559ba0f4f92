"""Labelling, projection, key and ordering jobs over the distinct tracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractlab import presets
from tractlab.operators import geo, sorting, transform
from tractlab.plans.common import labelled_tracts
from tractlab.session import checkpoint_dir, output_path
from tractlab.sources.boundaries import boundary_scan as read_boundaries
from tractlab.sources.tables import load_tracts, read_table
from tractlab.sources.versions import replace_table

KEY = presets.KEY


def desert_label(spark: SparkSession, folder: str) -> DataFrame:
    """(CensusTract, is_desert) for each distinct tract."""
    return labelled_tracts(spark, folder, [])


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled tracts without the one-mile and redundant access columns."""
    return transform.drop_redundant(labelled_tracts(spark, folder))


def select_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """The key and every floating-point measure of each distinct tract."""
    df = load_tracts(spark, folder)
    return transform.select_by_type(df, include=[T.DoubleType, T.FloatType], keep=[KEY])


def filter_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Median family income of the desert tracts only."""
    df = labelled_tracts(spark, folder, [presets.INCOME])
    return transform.filter_by_class(df, presets.LABEL, 1, [KEY, presets.INCOME])


def normalize_key(spark: SparkSession, folder: str) -> DataFrame:
    """The 11-character code of each tract and whether a boundary has it."""
    tracts = load_tracts(spark, folder, [])
    return geo.key_matches(tracts, read_boundaries(spark, folder))


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Tracts ranked by poverty rate, highest first, missing rates last."""
    df = load_tracts(spark, folder, [presets.POVERTY])
    order = [F.col(presets.POVERTY).desc_nulls_last(), F.col(KEY).asc()]
    return sorting.global_positions(df, order).select(KEY, presets.POVERTY, "position")


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first and last n tracts in tract-code order."""
    df = load_tracts(spark, folder, [presets.STATE, presets.COUNTY])
    return sorting.preview(df, KEY, [KEY, presets.STATE, presets.COUNTY], n)


def attach_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct tract with its boundary, NULL where it has none."""
    tracts = load_tracts(spark, folder, [])
    bounds = read_boundaries(spark, folder).select("GEOID", "ALAND", "AWATER", "geometry", "crs")
    return geo.attach_boundaries(tracts, bounds).select(
        KEY, "GEOID", "ALAND", "AWATER", "geometry", "crs")


def county_name_repair(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Tracts whose county name isn't the usual one of their county code, with that name.

    The usual name is the one that most tracts with the code carry, without white
    space at its ends. All distinct tracts are written with it, to ``path`` (as the
    new version of that table) or beside the session's other outputs.
    """
    checkpoint_dir(spark)
    tracts = read_table(spark, folder, "tract_atlas").distinct().withColumn(
        "_code", F.floor(F.col(presets.KEY) / 1_000_000))
    name = F.regexp_replace(presets.COUNTY, r"(?U)^\s+|\s+$", "")
    names = tracts.groupBy("_code", name.alias("_name")).count().where("_name != ''")
    usual = names.groupBy("_code").agg(F.min(F.struct(-F.col("count"), "_name"))["_name"].alias("_usual"))
    named = tracts.join(usual, "_code", "left").checkpoint(eager=True)
    repaired = named.withColumn(presets.COUNTY, F.coalesce("_usual", presets.COUNTY))
    replace_table(repaired.drop("_code", "_usual"), path or output_path(spark, "named_tracts"))
    return named.where(F.col("_usual").isNotNull() & ~F.col(presets.COUNTY).eqNullSafe(F.col("_usual"))).select(
        presets.KEY, F.col(presets.COUNTY).alias("stored"), F.col("_usual").alias("repaired"))
