"""Spark's data-driven pivots and crosstab: the wide tables, melted back to
(keys, column value, cell), equal a plain grouped aggregate in DuckDB."""

from __future__ import annotations

import math

import pytest

from laborpulse import jobs
from laborpulse.operators.pivots import unique_names
from tests.helpers import data_dir, duckdb_frame

# job -> (row keys, pivot column, DuckDB aggregate, whether empty cells are 0)
CASES = {
    "pivot_count": (["condicion_actividad"], "estado", "count(*)", False),
    "pivot_count_numeric": (["condicion_actividad"], "provincia", "count(*)", False),
    "pivot_min": (["condicion_actividad"], "genero", "min(edad)", False),
    "pivot_max": (["condicion_actividad"], "genero", "max(edad)", False),
    "pivot_rounded_avg": (["condicion_actividad"], "etnia", "round(avg(edad))", False),
    "pivot_multikey_count": (["etnia", "provincia"], "genero", "count(*)", False),
    "pivot_multikey_avg": (["condicion_actividad", "nivel_de_instruccion"], "genero", "avg(ingreso_laboral)", False),
    "crosstab": (["condicion_actividad_genero"], "genero", "count(*)", True),
}


def _melt(df, keys):
    """Melt by position: Spark resolves names without case, and data-driven
    columns may differ only in case."""
    pdf = df.toPandas()
    out = []
    for row in pdf.itertuples(index=False, name=None):
        key = tuple("null" if v is None or v != v
                    else str(int(v)) if isinstance(v, float) and v.is_integer() else str(v)
                    for v in row[:len(keys)])
        for col, v in zip(df.columns[len(keys):], row[len(keys):]):
            if v is not None and v == v:
                out.append((key, col, float(v)))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_data_driven_pivot(spark, name, scale):
    keys, column, agg, zero_fill = CASES[name]
    folder = data_dir(scale)
    melted = _melt(getattr(jobs, name)(spark, folder), keys)
    if zero_fill:
        melted = [m for m in melted if m[2] != 0]
    got = sorted(melted)
    if zero_fill:
        key_sql = "coalesce(CAST(condicion_actividad AS VARCHAR), 'null')"
    else:
        key_sql = ", ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    sql = (f"SELECT {key_sql}, coalesce(CAST({column} AS VARCHAR), 'null') AS col, "
           f"CAST({agg} AS DOUBLE) AS v FROM survey_records GROUP BY ALL HAVING {agg} IS NOT NULL")
    exp_df = duckdb_frame(sql, folder)
    # Spellings that differ in case only get numbered names, in the order of the values.
    values = sorted({row[len(keys)] for row in exp_df.itertuples(index=False, name=None)})
    names = dict(zip(values, unique_names([*keys, *values])[len(keys):]))
    expected = sorted((tuple("null" if v is None else str(v) for v in row[:len(keys)]), names[row[len(keys)]],
                       row[len(keys) + 1]) for row in exp_df.itertuples(index=False, name=None))
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[0] == e[0] and g[1] == e[1], (g, e)
        assert math.isclose(g[2], e[2], rel_tol=1e-9), (g, e)
