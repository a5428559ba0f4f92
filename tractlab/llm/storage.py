"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tractlab.session import scratch_path


def new_path(df: DataFrame, name: str) -> str:
    """A path under the shared folder that no other run uses."""
    return scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back.

    This cuts the lineage: when an executor is lost, later stages read the
    table again instead of repeating the work that made it.
    """
    path = new_path(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def bucketed(df: DataFrame, key: str) -> Iterator[DataFrame]:
    """``df`` written in buckets of ``key``, so that joins by it leave the rows in place.

    The table is deleted at the end; write what is derived from it before.
    """
    spark = df.sparkSession
    name = f"buckets_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_path(spark, name)}'")
    try:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        df.write.bucketBy(buckets, key).sortBy(key).saveAsTable(f"{name}.rows")
        yield spark.table(f"{name}.rows")
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def unused_name(df: DataFrame) -> str:
    """A column name that ``df`` doesn't have, in any case of letters."""
    taken = {name.lower() for name in df.columns}
    return next(name for k in range(len(taken) + 1) if (name := f"key_{k}") not in taken)
