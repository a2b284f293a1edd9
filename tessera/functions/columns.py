"""Scalar column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.FloatType, T.DoubleType)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FLOATING)


def is_missing(name: str, dtype: T.DataType) -> Column:
    """NULL for every type; NaN as well for float and double columns.

    Testing NaN only on floating columns keeps mixed-type tables from raising
    on strings or timestamps.
    """
    c = F.col(name)
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_flags(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when any of ``columns`` is missing in the row."""
    cols = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    flag = F.lit(False)
    for name in cols:
        flag = flag | is_missing(name, types[name])
    return flag


def safe_share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double; NULL when the whole is zero or NULL."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


def percent_label(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` in floating point, truncated toward zero, then ``%``.

    The division comes first, so 29 of 100 gives ``28%`` and 2 of 3 ``66%``.
    A zero or NULL whole gives NULL.
    """
    pct = (part.cast("double") / whole.cast("double") * F.lit(100.0)).cast("int")
    return F.when(whole != 0, F.format_string("%d%%", pct))
