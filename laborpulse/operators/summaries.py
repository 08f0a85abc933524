"""Summaries that stand for their rows, so that many tables can be made from one scan.

A summary has one row for each combination of some fields, with the number of
rows and the least, greatest, sum and count of each measure.  Pivot tables,
crosstabs, frequencies and rankings give the same result on it as on the rows.

``summaries`` makes several of them in one pass, for tables that have few
fields in common; ``part`` picks one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = "_rows"
PART = "_part"


def summary(df: DataFrame, fields: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Summarise ``df`` by ``fields``."""
    return df.groupBy(*fields).agg(F.count("*").alias(ROWS), *(
        getattr(F, how)(m).alias(f"{how}_{m}") for m in measures for how in ("min", "max", "sum", "count")))


def summaries(df: DataFrame, parts: dict[str, Sequence[str]]) -> DataFrame:
    """Count the rows of ``df`` by each set of fields in ``parts``, in one pass.

    No two parts may have the same fields.  In each part the other parts'
    fields are null.
    """
    fields = list(dict.fromkeys(f for names in parts.values() for f in names))
    name = F.lit(None)
    for part_name, own in parts.items():
        # grouping_id has a bit for each field, the first one highest, set if the row isn't grouped by it.
        bits = "".join("0" if f in own else "1" for f in fields)
        name = F.when(F.grouping_id() == int(bits, 2), part_name).otherwise(name)
    return df.groupingSets([[F.col(f) for f in own] for own in parts.values()], *fields).agg(
        F.count("*").alias(ROWS), name.alias(PART))


def part(df: DataFrame, name: str) -> DataFrame:
    """One part of ``summaries``; rows that aren't summed up are returned as they are."""
    return df.where(F.col(PART) == name) if PART in df.columns else df


def is_summary(df: DataFrame) -> bool:
    return ROWS in df.columns


def row_count(df: DataFrame, condition: Column | None = None) -> Column:
    """Aggregate: how many rows meet ``condition``, of ``df`` or of those that it sums up."""
    met = F.lit(True) if condition is None else condition
    return F.coalesce(F.sum(F.when(met, F.col(ROWS))), F.lit(0)) if is_summary(df) else F.count_if(met)


def mean(df: DataFrame, field: str) -> Column:
    """Aggregate: the mean of ``field`` over rows, of ``df`` or of those that it sums up by ``field``."""
    if not is_summary(df):
        return F.avg(field)
    return F.try_divide(F.sum(F.col(field) * F.col(ROWS)), F.sum(F.when(F.col(field).isNotNull(), F.col(ROWS))))


def row_count_sql(df: DataFrame) -> str:
    """The SQL aggregate that counts rows, of ``df`` or of those that it sums up."""
    return f"sum({ROWS})" if is_summary(df) else "count(*)"
