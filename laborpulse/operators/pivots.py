"""Pivot tables and crosstabs.

The output columns are fixed by the caller as an ordered list of
``(column_name, value)`` buckets, plus an optional catch-all bucket for any
other value and NULL.  Each cell is a conditional aggregate, so the whole
table is one hash aggregate with a partial (map-side) phase: one scan, one
shuffle, and no discovery pass over the data.  Column names never depend on
the data, so values with dots or NULL cannot collide with column names.

``spark_pivot`` keeps Spark's data-driven pivot for interactive use, where
the columns are discovered from the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborpulse.functions.columns import bucket_condition, other_condition, round_half_up
from laborpulse.operators.summaries import ROWS, is_summary

Bucket = tuple[str, object]


def _summed_cell(aggregate: str, measure: str | None, cond: Column) -> Column:
    """The same cell as ``_cell``, from the rows of a summary."""
    def total(name: str) -> Column:
        return F.sum(F.when(cond, F.col(name)))

    if aggregate == "count":
        return F.nullif(total(ROWS), F.lit(0))
    if aggregate == "count_zero":
        return F.coalesce(total(ROWS), F.lit(0))
    if aggregate in ("min", "max"):
        return getattr(F, aggregate)(F.when(cond, F.col(f"{aggregate}_{measure}")))
    if aggregate == "sum":
        return total(f"sum_{measure}")
    mean = F.try_divide(total(f"sum_{measure}"), total(f"count_{measure}"))
    return round_half_up(mean) if aggregate == "round_avg" else mean


def _cell(aggregate: str, measure: str | None, cond: Column) -> Column:
    if aggregate == "count":
        # An empty pivot cell is NULL, not 0.
        return F.nullif(F.count_if(cond), F.lit(0))
    if aggregate == "count_zero":
        return F.count_if(cond)
    value = F.when(cond, F.col(measure))
    if aggregate == "min":
        return F.min(value)
    if aggregate == "max":
        return F.max(value)
    if aggregate == "avg":
        return F.avg(value)
    if aggregate == "round_avg":
        return round_half_up(F.avg(value))
    if aggregate == "sum":
        return F.sum(value)
    raise ValueError(f"unknown aggregate {aggregate!r}")


def pivot_table(df: DataFrame, rows: str | Sequence[str], column: str,
                buckets: Sequence[Bucket], aggregate: str = "count",
                measure: str | None = None, other: str | None = None,
                order: bool = False) -> DataFrame:
    """Spread ``aggregate`` of ``measure`` over the values of ``column``.

    ``aggregate`` is ``count`` (empty cell NULL), ``count_zero`` (empty cell
    0), ``min``, ``max``, ``avg``, ``round_avg`` or ``sum``.  ``other``
    names a bucket for rows whose ``column`` is NULL or matches no bucket.
    ``df`` may be a summary of the rows (``operators.summaries``).
    Row keys keep their types; a NULL key is a row of its own.  ``order``
    sorts rows by the keys, NULL first.
    """
    keys = [rows] if isinstance(rows, str) else list(rows)
    cell = _summed_cell if is_summary(df) else _cell
    cells = [cell(aggregate, measure, bucket_condition(column, value)).alias(name)
             for name, value in buckets]
    if other is not None:
        cells.append(cell(aggregate, measure,
                          other_condition(column, [v for _, v in buckets])).alias(other))
    out = df.groupBy(*keys).agg(*cells)
    if order:
        out = out.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    return out


def crosstab(df: DataFrame, row: str, column: str, buckets: Sequence[Bucket],
             other: str | None = None, order: bool = True) -> DataFrame:
    """Two-way count table with 0 for empty cells.

    The key column is named ``<row>_<column>`` and holds the row value as
    text, NULL shown as ``null``.  Rows are sorted by that text unless
    ``order`` is false.
    """
    key = f"{row}_{column}"
    keyed = df.withColumn(key, F.coalesce(F.col(row).cast("string"), F.lit("null")))
    return pivot_table(keyed, key, column, buckets, "count_zero", other=other, order=order)


def unique_names(wanted: Sequence[str]) -> list[str]:
    """The names, numbered where they repeat when case is ignored, as Spark and most stores do."""
    names: list[str] = []
    used: set[str] = set()
    for name in wanted:
        new, k = name, 1
        while new.lower() in used:
            k += 1
            new = f"{name}_{k}"
        used.add(new.lower())
        names.append(new)
    return names


def distinct_names(df: DataFrame) -> DataFrame:
    """The table with names that ``unique_names`` makes of its own."""
    return df.toDF(*unique_names(df.columns))


def spark_pivot(df: DataFrame, rows: str | Sequence[str], column: str,
                aggregate: Column, values: Sequence | None = None) -> DataFrame:
    """Spark's own pivot: one column per value of ``column``.

    Without ``values`` Spark first runs a job to discover them (capped by
    ``spark.sql.pivotMaxValues``); pass them when they are known.  Each
    spelling of a value has its own column: where names differ in case only,
    the later ones get a number, so that the table can be saved.
    """
    keys = [rows] if isinstance(rows, str) else list(rows)
    grouped = df.groupBy(*keys)
    pivoted = grouped.pivot(column, list(values)) if values is not None else grouped.pivot(column)
    return distinct_names(pivoted.agg(aggregate))
