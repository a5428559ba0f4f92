"""Loading the input tables.

Paths are always arguments. Tables are read lazily so that Catalyst prunes
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tractlab.functions.columns import nulls_for_nan
from tractlab.presets import KEY


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``, as stored."""
    return spark.read.parquet(table_path(folder, name))


def load_tracts(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The tract code and the named columns (default: all), one row per tract, NaN as NULL.

    The raw file repeats some rows exactly, and rows that share a code are
    copies. They stay copies when columns are left out, so one hash aggregate
    over the columns in use removes them; name the columns to keep it small.
    """
    df = read_table(spark, folder, "tract_atlas")
    if columns is not None:
        df = df.select(KEY, *columns)
    return nulls_for_nan(df).distinct()
