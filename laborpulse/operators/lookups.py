"""Joining survey codes to lookup tables.

Lookups (provinces, cantons, months) are small and fixed, while the survey
grows with every delivery.  A lookup is broadcast to the executors only
after its row count has been checked against a bound; beyond the bound the
join falls back to a shuffled join planned by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a lookup may have to be broadcast.  A code/name row is a few
# dozen bytes, so this keeps the broadcast table well under 100 MB.
BROADCAST_MAX_ROWS = 1_000_000


def sized_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the side turns out to be large; a large side is returned unmarked
    and Spark plans a shuffled join for it.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def decode(df: DataFrame, lookup: DataFrame, code: str, key: str,
           max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Replace ``df[code]`` by the lookup's other columns (inner join).

    Rows whose code is NULL or has no lookup row drop out; the lookup's key
    must be unique or rows multiply.  The result keeps ``df``'s columns in
    order without ``code``, then the lookup's columns other than ``key``.
    Columns are dropped by reference, so a lookup may share column names.
    """
    lk = sized_broadcast(lookup, max_rows)
    joined = df.join(lk, df[code] == lk[key], "inner")
    keep = [df[c] for c in df.columns if c != code]
    keep += [lk[c] for c in lookup.columns if c != key]
    return joined.select(*keep)


def attach_names(df: DataFrame, lookup: DataFrame, code: str, key: str,
                 max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add the lookup's name columns beside ``df[code]`` (left join).

    Every row of ``df`` stays; a NULL or unknown code gives NULL names.
    """
    lk = sized_broadcast(lookup, max_rows)
    joined = df.join(lk, df[code] == lk[key], "left")
    return joined.select(*[df[c] for c in df.columns], *[lk[c] for c in lookup.columns if c != key])


def observed_mapping(df: DataFrame, lookup: DataFrame, code: str, key: str,
                     name: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Distinct (code, key, name) triples matched by the inner join, by code."""
    codes = df.select(code).distinct()
    lk = sized_broadcast(lookup, max_rows)
    return (codes.join(lk, codes[code] == lk[key], "inner")
            .select(codes[code], lk[key], lk[name])
            .distinct()
            .orderBy(F.col(code).asc_nulls_first(), F.col(name).asc_nulls_first()))


def unmatched_codes(df: DataFrame, lookups: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Survey codes with no lookup row, and how many rows carry each.

    ``lookups`` lists ``(code_column, lookup, key_column)``.  The survey is
    scanned once: each row contributes one ``(code_kind, code)`` pair per
    lookup, pairs are counted with partial aggregation, and known keys are
    removed with an anti join against the broadcast union of the lookups.
    NULL codes never match and are reported.
    """
    pairs = F.array(*[
        F.struct(F.lit(code).alias("code_kind"), F.col(code).cast("int").alias("code"))
        for code, _, _ in lookups
    ])
    counts = (df.select(F.inline(pairs))
              .groupBy("code_kind", "code").agg(F.count(F.lit(1)).alias("rows")))
    known = None
    for code, lookup, key in lookups:
        part = lookup.select(F.lit(code).alias("code_kind"), F.col(key).cast("int").alias("code"))
        known = part if known is None else known.unionByName(part)
    known = sized_broadcast(known.distinct())
    return counts.join(known, ["code_kind", "code"], "left_anti")


def key_duplicates(lookups: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Lookup codes that occur more than once: (lookup, code, rows)."""
    out = None
    for label, lookup, key in lookups:
        part = (lookup.groupBy(F.col(key).cast("int").alias("code"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1)
                .select(F.lit(label).alias("lookup"), "code", "rows"))
        out = part if out is None else out.unionByName(part)
    return out


def name_collisions(lookup: DataFrame, key: str, name: str) -> DataFrame:
    """Names held by two or more codes, with the sorted codes and their number.

    Lookups have a fixed, small size, so the per-name code lists are bounded.
    """
    return (lookup.groupBy(name)
            .agg(F.sort_array(F.collect_list(F.col(key).cast("int"))).alias("codes"),
                 F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2))
