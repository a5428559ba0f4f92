"""Shared first steps of the jobs: the labelled, de-duplicated tract table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tractlab import presets
from tractlab.operators.transform import label_desert
from tractlab.sources.tables import load_tracts


def labelled_tracts(
    spark: SparkSession, folder: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Distinct tracts, NaN as NULL, with the ``is_desert`` label.

    With ``columns``, only the tract code, these and the label.
    """
    if columns is None:
        return label_desert(load_tracts(spark, folder))
    flags = [*presets.DESERT_ACCESS_FLAGS, presets.DESERT_VEHICLE_FLAG]
    read = list(dict.fromkeys([*columns, *flags]))
    return label_desert(load_tracts(spark, folder, read)).select(presets.KEY, *columns, presets.LABEL)
