"""Reusable column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign, then digits only.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
# A decimal number with a dot as separator and an optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_condition(column: str | Column, value) -> Column:
    """True where ``column`` equals ``value`` exactly (NULL never matches)."""
    return F.coalesce(_col(column) == F.lit(value), F.lit(False))


def other_condition(column: str | Column, values: Sequence) -> Column:
    """True where ``column`` is NULL or holds none of ``values``."""
    return ~F.coalesce(_col(column).isin(list(values)), F.lit(False))


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double"))


def round_half_up(c: str | Column) -> Column:
    """Round to a whole number with halves away from zero (2.5 gives 3.0)."""
    return F.round(_col(c), 0)


def is_whole_number(c: str | Column) -> Column:
    return _col(c).rlike(WHOLE_NUMBER)


def is_decimal_number(c: str | Column) -> Column:
    return _col(c).rlike(DECIMAL_NUMBER)


def strict_int(c: str | Column) -> Column:
    """Text to a 32-bit int; NULL for anything but an in-range whole number."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("int"))


def strict_long(c: str | Column) -> Column:
    """Text to a 64-bit int; NULL for anything but an in-range whole number."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("bigint"))


def strict_double(c: str | Column) -> Column:
    """Text to a double; NULL unless it is a dot-decimal number."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))
