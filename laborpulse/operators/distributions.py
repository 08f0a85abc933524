"""Weighted distributions of a whole-number field within groups.

Records are first summed for each value, so what is sorted has a row for each
distinct value, not for each record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Coefficients of a polynomial for the tail of the normal distribution (Abramowitz and Stegun, 26.2.17).
NORMAL_TAIL = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def value_steps(records: DataFrame, group: Sequence[str], value: str, weight: str) -> DataFrame:
    """One row per group and value: ``x``, its ``records``, ``weight`` and ``squares`` (of weights), and running sums.

    ``below`` and ``amount_below`` are the weight, and the weight times value,
    of smaller values; ``total``, ``amount``, ``all_squares`` and
    ``all_records`` are those of the group.
    """
    w, x = F.col(weight), F.col(value).cast("double")
    cells = records.groupBy(*group, x.alias("x")).agg(F.count("*").alias("records"), F.sum(w).alias("weight"), F.sum(w * w).alias("squares"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    amount = F.col("weight") * F.col("x")
    return cells.select(
        "*", F.coalesce(F.sum("weight").over(before), F.lit(0.0)).alias("below"), F.coalesce(F.sum(amount).over(before), F.lit(0.0)).alias("amount_below"),
        F.sum("weight").over(whole).alias("total"), F.sum(amount).over(whole).alias("amount"),
        F.sum("squares").over(whole).alias("all_squares"), F.sum("records").over(whole).alias("all_records"))


def gini() -> Column:
    """Aggregate of ``value_steps``: the mean distance of two records over twice the mean; NULL if all values are 0."""
    apart = F.sum(F.col("weight") * (F.col("x") * F.col("below") - F.col("amount_below")))
    return F.try_divide(apart, F.max("total") * F.max("amount"))


def lorenz(share: float) -> Column:
    """Aggregate of ``value_steps``: the part of the total amount held by the lowest ``share`` of the weight.

    The curve is convex, so at any place it is as high as the highest of the
    lines that its pieces lie on.
    """
    line = F.col("amount_below") + (share * F.col("total") - F.col("below")) * F.col("x")
    return F.try_divide(F.max(line), F.max("amount"))


def median() -> Column:
    """Aggregate of ``value_steps``: the smallest value up to which records hold half of the weight."""
    # Sums of equal weights may differ from their exact half in the last digits.
    return F.min(F.when(F.col("below") + F.col("weight") >= F.col("total") * (0.5 - 1e-12), F.col("x")))


def normal_share(z: Column) -> Column:
    """The share of a standard normal distribution below ``z``, to seven digits."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    tail = F.lit(0.0)
    for c in reversed(NORMAL_TAIL):
        tail = (tail + c) * t
    tail = tail * F.exp(-z * z / 2) / 2.5066282746310002
    return F.when(z > 0, 1 - tail).otherwise(tail)


def median_deviation(steps: DataFrame, group: Sequence[str]) -> DataFrame:
    """``deviation``: the standard deviation of the median over samples drawn from the records with replacement.

    A sample's median is at most x if the drawn records up to x outweigh the
    others.  The difference of these weights is a sum over all draws and
    nearly normal, which gives the probability of each value without drawing.
    """
    over = F.col("below") + F.col("weight") - F.col("total") / 2
    spread = F.sqrt(F.greatest(F.col("all_squares") / 4 - over * over / F.col("all_records"), F.lit(0.0)))
    order = Window.partitionBy(*group).orderBy("x")
    last = F.lead("x").over(order).isNull()
    reached = steps.withColumn("reached", F.when(last | (spread == 0), 1.0).otherwise(normal_share(over / F.greatest(spread, F.lit(1e-300)))))
    chance = F.col("reached") - F.coalesce(F.lag("reached").over(order), F.lit(0.0))
    typical = reached.withColumn("chance", chance).withColumn("typical", F.sum(F.col("chance") * F.col("x")).over(Window.partitionBy(*group)))
    away = F.col("x") - F.col("typical")
    return typical.groupBy(*group).agg(F.sqrt(F.greatest(F.sum(F.col("chance") * away * away), F.lit(0.0))).alias("deviation"))
