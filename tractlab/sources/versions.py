"""Tables that are replaced as a whole while older versions stay readable.

Each version is a folder of its own below the table's path. Nothing is
deleted, so a result that still reads an older version keeps working.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path``, and read it back."""
    version = f"{path.rstrip('/')}/version={time.time_ns()}"
    df.write.parquet(version)
    return df.sparkSession.read.parquet(version)


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the table at ``path``."""
    versions = spark.read.parquet(path).agg(F.max("version"))
    return spark.read.parquet(f"{path.rstrip('/')}/version={versions.first()[0]}")
