"""Value lists, frequency counts, rankings and top-k.

Counts use Spark's two-phase aggregation, so a hot group is first reduced
inside each task and never gathered whole.  Rankings break ties by key
(ascending, NULL first) so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborpulse.operators.summaries import ROWS, is_summary


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of ``column``, NULL included."""
    return df.select(column).distinct()


def frequencies(df: DataFrame, by: str | Sequence[str], name: str = "count") -> DataFrame:
    """Row count per group; NULL is a group of its own.  ``df`` may be a summary of the rows."""
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*keys).agg((F.sum(ROWS) if is_summary(df) else F.count(F.lit(1))).alias(name))


def ranking(df: DataFrame, by: str | Sequence[str], name: str = "count",
            top: int | None = None, ordered: bool = True) -> DataFrame:
    """Groups from most to least frequent, ties by key ascending with NULL first.

    ``top`` keeps only the first ``top`` groups (a top-k, planned as
    ``TakeOrderedAndProject`` without a full sort).  ``ordered=False``
    returns the counts unsorted, for callers that combine several tables.
    """
    keys = [by] if isinstance(by, str) else list(by)
    if not ordered and top is None:
        return frequencies(df, keys, name)
    ordered = frequencies(df, keys, name).orderBy(
        F.col(name).desc(), *[F.col(k).asc_nulls_first() for k in keys])
    return ordered.limit(top) if top is not None else ordered


def top_k_per_group(counts: DataFrame, group: str | Sequence[str], item: str,
                    k: int, measure: str = "count", rank_name: str = "rank") -> DataFrame:
    """Keep the ``k`` largest ``measure`` values per group, ranked 1..k.

    Ties go to the smaller ``item`` (NULL first).  ``counts`` is an already
    aggregated table, one row per (group, item), so each window partition
    holds one group's distinct items rather than its raw rows.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(F.col(measure).desc(), F.col(item).asc_nulls_first())
    return (counts.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= k))


def preview(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (ascending, NULL first)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
