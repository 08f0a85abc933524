"""Record versions: latest version per id, exact repeats and revisions.

A record id can be delivered several times: exact repeats (same id and
received_at, equal rows) and revisions (a later received_at).  The latest
version is found with ``max(struct(received_at, ...))`` per id, an
aggregate with a map-side phase, so even an id with a huge number of
deliveries is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborpulse.llm.membership import that_cannot_match, that_may_match


def latest_versions(df: DataFrame, key: str = "id", order: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Rows sharing ``key`` and ``order`` are expected to be equal copies;
    if they are not, the greatest row wins, so the result never depends on
    delivery order or batching.  Column order is kept.
    """
    others = [c for c in df.columns if c not in (key, order)]
    latest = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_v")
    return (df.groupBy(key).agg(latest)
            .select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in df.columns]))


def _split_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` may occur more than once, and rows whose ``key`` surely occurs once.

    Only keys are counted, so the second part is neither shuffled nor held in memory.
    """
    repeated = df.groupBy(key).count().where("count > 1")
    return that_may_match(df, repeated, key), that_cannot_match(df, repeated, key)


def latest_whole_rows(df: DataFrame, key: str = "id", order: str = "received_at") -> DataFrame:
    """The rows of ``latest_versions``, for when all columns of a wide table are kept.

    It reads ``df`` three times, and in return only rows whose key was
    delivered more than once go through the aggregate.
    """
    several, single = _split_repeated(df, key)
    return latest_versions(several, key, order).union(single)


def drop_repeats(df: DataFrame) -> DataFrame:
    """One row per distinct whole row (NULL equal to NULL); revisions stay.

    Rows are compared whole only if their fingerprint occurs more than once.
    """
    several, single = _split_repeated(df.withColumn("_row", F.xxhash64(*(f"`{c}`" for c in df.columns))), "_row")
    return several.drop("_row").distinct().union(single.drop("_row"))


def revisions(df: DataFrame, key: str = "id", order: str = "received_at",
              value: str = "ingreso_laboral") -> DataFrame:
    """Ids delivered in two or more versions.

    ``versions`` counts distinct ``order`` values; ``value_changed`` says
    whether ``value`` of the latest version differs from the earliest,
    NULL equal to NULL.
    """
    pair = F.struct(F.col(order), F.col(value))
    out = (df.groupBy(key)
           .agg(F.count_distinct(order).alias("versions"),
                F.min(pair).alias("_first"),
                F.max(pair).alias("_last"))
           .where(F.col("versions") >= 2))
    return out.select(
        key, "versions",
        F.col(f"_first.{order}").alias("first_received"),
        F.col(f"_last.{order}").alias("last_received"),
        (~F.col(f"_first.{value}").eqNullSafe(F.col(f"_last.{value}"))).alias("income_changed"),
    )
