"""Raking (iterative proportional fitting) of sampling weights.

Raking rescales weights so that weighted totals match known population
margins on several dimensions at once (for example province and gender).
The factors only depend on the weighted totals of the cells formed by the
raking dimensions, so the work is split in three Spark steps:

1. one aggregate collapses the records into cells (group x categories),
   a table bounded by the number of categories, not by the data size;
2. each group's cells and margins are cogrouped and fitted with a few
   vectorised pandas iterations (``applyInPandas``);
3. the per-cell factors are joined back to the records.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborpulse.operators.lookups import sized_broadcast
from laborpulse.session import checkpoint_root

# Category text standing for NULL in a raking dimension.
NULL_CATEGORY = "<null>"


def _category(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit(NULL_CATEGORY))


def _fit(dimensions: Sequence[str], max_iter: int, tol: float):
    """The per-group fitting function for ``applyInPandas``.

    Targets are kept only for categories present in the group, and each
    dimension's targets are rescaled to the first dimension's total:
    raking can only meet margins that agree on the overall total.
    """
    def fit(cells: pd.DataFrame, margins: pd.DataFrame) -> pd.DataFrame:
        if cells.empty:
            return cells.assign(factor=pd.Series(dtype="float64"), gap=pd.Series(dtype="float64"))
        base = cells["weight"].to_numpy(dtype="float64")
        codes, targets = [], []
        total = None
        for d in dimensions:
            code, cats = pd.factorize(cells[d], sort=False)
            wanted = (margins[margins["dimension"] == d].groupby("category")["target"].sum()
                      .reindex(cats).to_numpy(dtype="float64"))
            # Categories without a target keep their current weighted total.
            current = np.bincount(code, weights=base, minlength=len(cats))
            fixed = np.isnan(wanted)
            if total is None:
                total = np.nansum(wanted) + current[fixed].sum()
            free = total - current[fixed].sum()
            if np.nansum(wanted) > 0 and free > 0:
                wanted = np.where(fixed, current, wanted * free / np.nansum(wanted))
            else:
                wanted = current
            codes.append(code)
            targets.append(wanted)
        factor = np.ones(len(cells))
        for _ in range(max_iter):
            change = 0.0
            for code, wanted in zip(codes, targets):
                current = np.bincount(code, weights=base * factor, minlength=len(wanted))
                with np.errstate(divide="ignore", invalid="ignore"):
                    ratio = np.where(current > 0, wanted / current, 1.0)
                change = max(change, float(np.max(np.abs(ratio - 1.0))))
                factor = factor * ratio[code]
            if change < tol:
                break
        gap = max(float(np.max(np.abs(np.bincount(code, weights=base * factor, minlength=len(wanted)) - wanted)
                               / np.maximum(wanted, 1e-12))) for code, wanted in zip(codes, targets))
        return cells.assign(factor=factor, gap=gap)

    return fit


def rake_weights(records: DataFrame, weight: str, dimensions: Sequence[str], margins: DataFrame,
                 group: Sequence[str] = (), max_iter: int = 1000, tol: float = 1e-8,
                 output: str = "raked_weight", gap: str | None = None) -> DataFrame:
    """Add ``output``: ``weight`` rescaled to match ``margins``.

    ``margins`` has the ``group`` columns plus ``dimension`` (one of
    ``dimensions``), ``category`` (the value as text, ``<null>`` for NULL)
    and ``target`` (the wanted weighted total).  Categories without a
    target keep their weighted total; the other targets of a dimension are
    scaled so every dimension adds up to the same total.  Rows with a NULL
    weight get a NULL result.

    Margins that contradict each other can't all be met.  ``gap`` names a
    column for the largest relative miss among the margins of the row's group.
    """
    group = list(group)
    dims = list(dimensions)
    keyed = records
    if not group:
        # One group holding everything.
        group = ["_rk_all"]
        keyed = keyed.withColumn("_rk_all", F.lit(0))
        margins = margins.withColumn("_rk_all", F.lit(0))
    for d in dims:
        keyed = keyed.withColumn(f"_rk_{d}", _category(d))
    cat_cols = [f"_rk_{d}" for d in dims]
    cells = (keyed.where(F.col(weight).isNotNull())
             .groupBy(*group, *cat_cols).agg(F.sum(weight).alias("weight")))
    cells = cells.select(*group, *[F.col(f"_rk_{d}").alias(d) for d in dims], "weight")
    # Fresh column identities on both sides: margins are often derived
    # from the same records, and cogroup must tell the two inputs apart.
    margins = margins.select(*[F.col(g).alias(g) for g in group],
                             F.col("dimension").cast("string").alias("dimension"),
                             F.col("category").cast("string").alias("category"),
                             F.col("target").cast("double").alias("target"))
    cells = cells.select(*[F.col(c).alias(c) for c in cells.columns])
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in cells.schema.fields]
    schema = ", ".join(fields + ["factor double", "gap double"])
    fitted = (cells.groupBy(*group).cogroup(margins.groupBy(*group))
              .applyInPandas(_fit(dims, max_iter, tol), schema))
    # One row per cell: bounded by groups x categories, checked before the
    # broadcast.  Stored so the size check and the join share one fit.
    checkpoint_root(records.sparkSession)
    factors = fitted.select(*group, *[F.col(d).alias(f"_rk_{d}") for d in dims], "factor", "gap").checkpoint()
    factors = sized_broadcast(factors)
    joined = keyed.join(factors, [keyed[c].eqNullSafe(factors[c]) for c in group + cat_cols], "left")
    return joined.select(
        *[keyed[c] for c in records.columns],
        (keyed[weight] * F.coalesce(factors["factor"], F.lit(1.0))).alias(output),
        *([factors["gap"].alias(gap)] if gap else []))
