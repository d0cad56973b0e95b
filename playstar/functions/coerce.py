"""Strict conversion of text values to the staging column types.

A loaded value is text: either a JSON string or the literal text of a JSON
number. Null and '' give null. Integer columns take only whole numbers written
without fraction or exponent and within range; decimal columns take any
number and round half up to their scale. Every other value is *bad*: the
conversion returns null together with a flag, so a loader can reject the row
instead of silently loading a null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHOLE = r"^-?[0-9]+\z"
_NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _try_cast(c: Column, t: T.DataType) -> Column:
    return c.try_cast(t)


def is_empty(raw: Column) -> Column:
    """True when a raw value counts as absent: null or ''."""
    return raw.isNull() | (raw == F.lit(""))


def convert(raw: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """Convert one raw text value to ``dtype``.

    Returns ``(value, bad)``: ``value`` is the typed value or null, and ``bad``
    is true when the raw value was present but can't be converted.
    """
    if isinstance(dtype, T.StringType):
        return raw, F.lit(False)
    empty = is_empty(raw)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        as_long = F.when(raw.rlike(_WHOLE), _try_cast(raw, T.LongType()))
        if isinstance(dtype, T.IntegerType):
            as_long = F.when(as_long.between(_INT_MIN, _INT_MAX), as_long)
        value = F.when(~empty, as_long.cast(dtype))
    elif isinstance(dtype, T.DecimalType):
        value = F.when(~empty & raw.rlike(_NUMBER), _try_cast(raw, dtype))
    elif isinstance(dtype, T.DoubleType):
        value = F.when(~empty & raw.rlike(_NUMBER), _try_cast(raw, dtype))
    else:
        raise TypeError(f"no strict conversion to {dtype.simpleString()}")
    bad = ~empty & value.isNull()
    return value, bad


def narrow_long(c: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """Narrow an already numeric column to ``dtype``: out-of-range integers
    and decimals that overflow are bad, nulls stay null."""
    if isinstance(dtype, T.IntegerType):
        value = F.when(c.between(_INT_MIN, _INT_MAX), c.cast(dtype))
    else:
        value = _try_cast(c, dtype)
    return value, c.isNotNull() & value.isNull()
