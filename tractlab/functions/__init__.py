"""Column expressions shared by the operators; all stay inside the JVM."""

from tractlab.functions.columns import (
    desert_rule,
    nan_to_null,
    nulls_for_nan,
    pad_code,
    round_half_even,
    safe_ratio,
    spark_type_name,
)

__all__ = [
    "desert_rule",
    "nan_to_null",
    "nulls_for_nan",
    "pad_code",
    "round_half_even",
    "safe_ratio",
    "spark_type_name",
]
