"""Projections, filters and per-row rewrites of the tract table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractlab import presets
from tractlab.functions.columns import desert_rule


def label_desert(
    df: DataFrame,
    name: str = presets.LABEL,
    access_flags: Sequence[str] = presets.DESERT_ACCESS_FLAGS,
    vehicle_flag: str = presets.DESERT_VEHICLE_FLAG,
) -> DataFrame:
    """Add the 0/1 food-desert label: (any access flag = 1) AND vehicle flag = 1."""
    return df.withColumn(name, desert_rule(access_flags, vehicle_flag))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail clearly when a named column is absent (``drop`` would ignore it)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")


def drop_columns(df: DataFrame, names: Iterable[str], *, strict: bool = False) -> DataFrame:
    """Drop the named columns; with ``strict`` every name must exist."""
    names = list(names)
    if strict:
        require_columns(df, names)
    return df.drop(*[n for n in names if n in df.columns])


def drop_redundant(
    df: DataFrame,
    one_mile: Sequence[str] = presets.ONE_MILE_COLUMNS,
    redundant: Sequence[str] = presets.REDUNDANT_ACCESS_COLUMNS,
) -> DataFrame:
    """Drop the one-mile and redundant access columns that exist in ``df``."""
    return drop_columns(df, list(one_mile) + list(redundant))


def columns_of_type(
    df: DataFrame,
    include: Sequence[type] | None = None,
    exclude: Sequence[type] = (),
) -> list[str]:
    """Names of the columns whose type is one of ``include`` and none of ``exclude``."""
    out = []
    for f in df.schema.fields:
        if include is not None and not isinstance(f.dataType, tuple(include)):
            continue
        if exclude and isinstance(f.dataType, tuple(exclude)):
            continue
        out.append(f.name)
    return out


def select_by_type(
    df: DataFrame,
    include: Sequence[type] | None = None,
    exclude: Sequence[type] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """The ``keep`` columns, then those of the included types, in table order."""
    chosen = [c for c in columns_of_type(df, include, exclude) if c not in keep]
    return df.select(*keep, *chosen)


def filter_by_class(
    df: DataFrame, label: str, value: int, columns: Sequence[str]
) -> DataFrame:
    """The named columns of the rows whose label equals ``value``."""
    return df.where(F.col(label) == value).select(*columns)


def recode_values(
    df: DataFrame, columns: Sequence[str], mapping: Mapping[int, str] | None = None
) -> DataFrame:
    """Map values of the named columns (0 to 'No', 1 to 'Yes' by default).

    Only the named columns change, so counts elsewhere stay numbers; values
    outside the mapping become their text.
    """
    mapping = dict(mapping or {0: "No", 1: "Yes"})
    out = df
    for c in columns:
        expr: Column | None = None
        for k, v in mapping.items():
            expr = (F.when(F.col(c) == k, F.lit(v)) if expr is None
                    else expr.when(F.col(c) == k, F.lit(v)))
        out = out.withColumn(c, expr.otherwise(F.col(c).cast("string")))
    return out


def fill_constant(df: DataFrame, value: float = 0, subset: Sequence[str] | None = None) -> DataFrame:
    """Replace NULLs by ``value`` in the named (default: all numeric) columns."""
    return df.na.fill(value, subset=list(subset) if subset is not None else None)


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Rename by mapping, or by position when given a full list of names."""
    if isinstance(mapping, Mapping):
        require_columns(df, mapping.keys())
        return df.withColumnsRenamed(dict(mapping))
    names = list(mapping)
    if len(names) != len(df.columns):
        raise ValueError("a positional rename needs one name per column")
    return df.toDF(*names)
