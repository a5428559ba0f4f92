"""Checks of tract values against the ranges that their columns promise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A tract counts as group quarters from this percentage of residents on.
GROUP_QUARTERS_PERCENT = 67


def tract_faults(df: DataFrame) -> Column:
    """An array of ``(rule, column, value)``, one entry per rule that a column breaks.

    - percent: a percentage lies outside 0 to 100.
    - flag: an integer column is neither 0 nor 1.
    - low_income: a flag for low income and low access is 1 in a tract without low income.
    - group_quarters: the flag disagrees with the percentage of residents.

    NULL and NaN break no rule.
    """
    stored = {f.name: F.nanvl(F.col(f.name).cast("double"), F.lit(None).cast("double"))
              for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    broken = []
    for name, value in stored.items():
        if name in ("PCTGQTRS", "PovertyRate") or name.endswith("share"):
            broken.append(("percent", name, ~value.between(0, 100)))
        if isinstance(df.schema[name].dataType, T.IntegerType):
            broken.append(("flag", name, ~value.isin(0.0, 1.0)))
        if name.startswith("LILATracts_"):
            broken.append(("low_income", name, (value == 1) & (stored["LowIncomeTracts"] == 0)))
    many = stored["PCTGQTRS"] >= GROUP_QUARTERS_PERCENT
    flag = stored["GroupQuartersFlag"]
    broken.append(("group_quarters", "GroupQuartersFlag", ((flag == 1) & ~many) | ((flag == 0) & many)))
    return F.filter(F.array(*[
        F.when(wrong, F.struct(F.lit(rule).alias("rule"), F.lit(name).alias("column"), stored[name].alias("value")))
        for rule, name, wrong in broken]), lambda fault: fault.isNotNull())
