"""Scalar and aggregate expressions built from ``pyspark.sql.functions``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TYPE_NAMES = {
    T.IntegerType: "int",
    T.LongType: "bigint",
    T.DoubleType: "double",
    T.FloatType: "float",
    T.StringType: "string",
    T.BinaryType: "binary",
    T.BooleanType: "boolean",
    T.ShortType: "smallint",
    T.ByteType: "tinyint",
}

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)
FLOAT_TYPES = (T.DoubleType, T.FloatType)


def spark_type_name(dtype: T.DataType) -> str:
    """Short SQL name of a column type, such as 'int' or 'double'."""
    for cls, name in _TYPE_NAMES.items():
        if isinstance(dtype, cls):
            return name
    return dtype.simpleString()


def nan_to_null(c: str | Column) -> Column:
    """NULL where the value is NaN; other values unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def nulls_for_nan(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the floating columns (all of them by default).

    Spark treats NaN as a value that spreads through sums and sorts above
    numbers; the analysis treats it as missing, so it is converted on entry.
    """
    wanted = set(columns) if columns is not None else None
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, FLOAT_TYPES) and (wanted is None or f.name in wanted):
            exprs.append(nan_to_null(f.name).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def desert_rule(
    access_flags: Iterable[str] = ("LILATracts_halfAnd10", "LILATracts_1And20"),
    vehicle_flag: str = "HUNVFlag",
) -> Column:
    """1 when any access flag is 1 and the vehicle flag is 1, else 0.

    A NULL flag is not 1, so the result is never NULL.
    """
    any_access = None
    for name in access_flags:
        cond = F.coalesce(F.col(name) == 1, F.lit(False))
        any_access = cond if any_access is None else (any_access | cond)
    vehicle = F.coalesce(F.col(vehicle_flag) == 1, F.lit(False))
    return F.when(any_access & vehicle, F.lit(1)).otherwise(F.lit(0)).cast("int")


def round_half_even(c: Column, digits: int = 0) -> Column:
    """Round to ``digits`` decimals, halves to even, as pandas does.

    ``rint`` works on the binary double, matching pandas on values such as
    rates that are not exactly representable; ``bround`` works in decimal
    and differs on a few of them.
    """
    if digits == 0:
        return F.rint(c)
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never an error)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pad_code(c: str | Column, width: int | None = 11) -> Column:
    """A numeric code as decimal text, left-padded with zeros to ``width``.

    Codes already at least ``width`` long are kept whole (``lpad`` alone would
    cut them). ``width=None`` only casts.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = col.cast("string")
    if width is None:
        return text
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))
