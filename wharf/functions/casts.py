"""Casts with the warehouse's semantics.

* Codes stored in doubles become text without a trailing ``.0`` (1.0 -> '1').
* Numbers become exact ``decimal(38,9)`` values, never Spark's bare ``decimal(10,0)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, FloatType, DoubleType, IntegralType

EXACT = DecimalType(38, 9)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str) -> Column:
    """A double holding a whole number as bigint."""
    return _col(c).cast("long")


def _float_as_text(c: Column) -> Column:
    return F.when(c == F.floor(c), c.cast("long").cast("string")).otherwise(c.cast("string"))


def code_as_text(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df`` as text; floating whole values lose their decimals.

    The expression depends on the column's type: strings pass through unchanged (so
    '007' stays '007'), integers are cast, floating values drop a ``.0``.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return _float_as_text(c)
    if isinstance(dtype, (IntegralType, DecimalType)):
        return c.cast("string")
    return c


def exact_decimal(c: Column | str) -> Column:
    """The value as exact ``decimal(38,9)`` (33.75 stays 33.75)."""
    return _col(c).cast(EXACT)
