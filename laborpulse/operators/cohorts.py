"""Cohort counts, summaries and percentage shares.

A cohort is a row predicate.  Several cohorts or conditions are evaluated
in one conditional aggregate, so a whole family of counts or shares costs a
single scan instead of one action per number.  Counts and shares may be taken
from a summary of the rows (``operators.summaries``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborpulse.functions.columns import percent
from laborpulse.operators.summaries import row_count


def cohort_sizes(df: DataFrame, column: str, labels: Sequence[str],
                 name: str = "count") -> DataFrame:
    """One row per label with the number of rows whose ``column`` equals it.

    Labels without rows give 0, so the result always has ``len(labels)``
    rows.  The counts come from one global aggregate, then ``inline`` turns
    the single result row into one row per label.
    """
    counts = df.agg(*[
        row_count(df, F.col(column) == F.lit(label)).alias(f"c{i}")
        for i, label in enumerate(labels)
    ])
    rows = F.array(*[
        F.struct(F.lit(label).alias(column), F.col(f"c{i}").alias(name))
        for i, label in enumerate(labels)
    ])
    return counts.select(F.inline(rows))


def summarize(df: DataFrame, where: Column | None, **aggregates: Column) -> DataFrame:
    """One row of aggregates over the rows meeting ``where``.

    NULL values are ignored by the usual aggregates; an empty selection
    gives NULL (and 0 for counts).
    """
    selected = df if where is None else df.where(where)
    return selected.agg(*[expr.alias(name) for name, expr in aggregates.items()])


def shares(df: DataFrame, within: Column, conditions: dict[str, Column],
           relative_to: Column | None = None) -> DataFrame:
    """Percentages of a cohort that meet each condition, in one aggregate.

    Each output column is ``100 * (rows of within meeting the condition) /
    (rows of relative_to)``; ``relative_to`` defaults to ``within`` itself.
    A condition that evaluates to NULL for a row does not count it.  An
    empty denominator gives NULL instead of an error.
    """
    denominator = within if relative_to is None else relative_to
    # Only rows of either cohort matter; the filter reaches the Parquet scan.
    df = df.where(within if relative_to is None else (within | relative_to))
    return df.agg(*[
        percent(row_count(df, within & cond), row_count(df, denominator)).alias(name)
        for name, cond in conditions.items()
    ])
