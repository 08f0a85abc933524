"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PART = 20_000


def running_totals(table: DataFrame, group: str, value: str, key: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group up to and with each row.

    Rows of a group are ordered by a hash of ``key``, so their order is
    shuffled but the same in every run.  A large group is cut into parts by
    ranges of the hash; totals of whole parts are added to those within a
    part, and no task holds a group.  A null group is a group of its own.
    """
    own = [f"`{c}`" for c in table.columns]
    hashed = table.withColumn("_hash", F.xxhash64(F.lit(17), key))
    sizes = hashed.groupBy(F.col(group).alias("_group")).agg(F.ceil(F.count("*") / ROWS_PER_PART).alias("_parts"))
    dealt = hashed.join(sizes, F.col(group).eqNullSafe(F.col("_group"))).withColumn(
        "_part", F.floor((F.shiftrightunsigned("_hash", 1) / 2.0**63) * F.col("_parts")))
    # The unsigned shift keeps the order of the hash's bits, not its sign.
    order = Window.partitionBy("_group", "_part").orderBy(F.shiftrightunsigned("_hash", 1), "_hash", key)
    totals = dealt.groupBy(F.col("_group").alias("_g"), F.col("_part").alias("_p")).agg(F.sum(value).alias("_total"))
    before = totals.withColumn("_before", F.coalesce(F.sum("_total").over(
        Window.partitionBy("_g").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = dealt.withColumn("_within", F.sum(value).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return within.join(before, F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_part") == F.col("_p"))).select(
        *own, (F.col("_before") + F.col("_within")).alias(name))
