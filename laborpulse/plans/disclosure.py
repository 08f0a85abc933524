"""Counts that can be published without giving respondents away."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborpulse.operators.suppression import withheld_cells
from laborpulse.operators.versions import latest_versions


def withhold_small_counts(survey: DataFrame, k: int = 5) -> DataFrame:
    """Records per year, canton and ethnicity, with totals, and with NULL for counts that are withheld.

    Counts from 1 to ``k`` - 1 are withheld, and so many others that none of
    these can be worked out from the totals.  Uses latest versions; NULL is a
    value like any other; a year with one canton or one ethnicity is left out.
    """
    cells = latest_versions(survey.select("id", "received_at", "anio", "canton", "etnia")).groupBy("anio", "canton", "etnia").agg(F.count("*").alias("records"))

    def publish(year: pa.Table) -> pa.Table:
        rows = year.to_pylist()
        cantons, groups = (sorted({r[c] for r in rows}, key=lambda v: (v is not None, v)) for c in ("canton", "etnia"))
        counts = np.zeros((len(cantons), len(groups)), np.int64)
        for r in rows:
            counts[cantons.index(r["canton"]), groups.index(r["etnia"])] = r["records"]
        if min(counts.shape) < 2:
            return schema.empty_table()
        hidden = withheld_cells(counts, k)
        return pa.Table.from_pylist([
            {"anio": rows[0]["anio"], "canton": canton, "etnia": group, "records": None if hidden[i, j] else int(counts[i, j]),
             "canton_total": int(counts[i].sum()), "etnia_total": int(counts[:, j].sum())}
            for i, canton in enumerate(cantons) for j, group in enumerate(groups)], schema)

    schema = pa.schema([("anio", pa.int32()), ("canton", pa.int32()), ("etnia", pa.string()),
                        *((c, pa.int64()) for c in ("records", "canton_total", "etnia_total"))])
    # A year has one row for each pair of a canton and an ethnicity.
    return cells.groupBy("anio").applyInArrow(publish, "anio int, canton int, etnia string, records bigint, canton_total bigint, etnia_total bigint")
