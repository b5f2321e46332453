"""Downcast numeric columns to the smallest type that fits, for compact storage."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame

from comeback.functions.sql import quoted
from comeback.operators.frames import with_columns
from comeback.operators.profiling import present_value

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
_FLOAT_TYPES = ("float", "double")
_FLOAT32_MAX = float(np.finfo(np.float32).max)


def narrowest_type(
    current_type: str, min_value: float | None, max_value: float | None, whole: bool
) -> str:
    """Return the narrowest type that strictly contains the range: a max of 127 needs 16 bits."""
    if min_value is None or max_value is None:
        return current_type
    if whole:
        for dtype, bits in _INTEGER_BITS.items():
            if -(2 ** (bits - 1)) < min_value and max_value < 2 ** (bits - 1) - 1:
                return dtype
    if (
        current_type in _FLOAT_TYPES
        and -_FLOAT32_MAX < min_value
        and max_value < _FLOAT32_MAX
    ):
        return "float"
    return current_type


def fit_downcast_types(df: DataFrame) -> dict[str, str]:
    """Infer each integer or float column's narrowest type in one pass. Others keep their type."""
    dtypes = dict(df.dtypes)
    stat_exprs = []
    for field in df.schema:
        if dtypes[field.name] in (*_INTEGER_BITS, *_FLOAT_TYPES):
            value = present_value(field)
            is_integral = (
                f"{value} = rint({value})"
                if dtypes[field.name] in _FLOAT_TYPES
                else "true"
            )
            stat_exprs.append(
                f"struct(min({value}), max({value}), bool_and({is_integral})) AS {quoted(field.name)}"
            )
    column_stats = df.selectExpr(*stat_exprs).first().asDict() if stat_exprs else {}
    return dtypes | {
        name: narrowest_type(dtypes[name], *stats)
        for name, stats in column_stats.items()
    }


def cast_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Cast columns to ``dtypes``. NaN becomes null for integer types, which cannot represent it."""

    def build_cast_expr(name: str, dtype: str) -> str:
        value = (
            present_value(df.schema[name]) if dtype in _INTEGER_BITS else quoted(name)
        )
        return f"CAST({value} AS {dtype})"

    current_types = dict(df.dtypes)
    return with_columns(
        df,
        {
            c: build_cast_expr(c, dtype)
            for c, dtype in dtypes.items()
            if dtype != current_types[c]
        },
    )
