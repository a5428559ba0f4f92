"""Boundary tables: one row per tract with WKB geometry and a CRS."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlab.sources.tables import read_table


def boundary_scan(spark: SparkSession, folder: str, name: str = "tract_boundaries") -> DataFrame:
    """The boundary table with geometry as opaque bytes."""
    return read_table(spark, folder, name)


def crs_report(boundaries: DataFrame) -> DataFrame:
    """(crs, boundaries): rows per coordinate reference system, NULL included."""
    return boundaries.groupBy("crs").agg(F.count(F.lit(1)).alias("boundaries"))
