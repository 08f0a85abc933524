"""Demographic tables: crosstabs, pivots and rankings by status, gender,
ethnicity, marital status, province and year.

Pivot columns are fixed buckets (the survey's known labels plus a
catch-all), so each table is a single conditional aggregate whose columns
do not depend on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborpulse.operators.frequencies import frequencies, ranking, top_k_per_group
from laborpulse.operators.pivots import crosstab, pivot_table
from laborpulse.plans.sqltext import cells
from laborpulse.schema import ETHNICITIES, MAN, MARITAL_STATUSES, PROVINCE_CODES, WOMAN

STATUS = "condicion_actividad"

GENDER_BUCKETS = [("hombre", MAN), ("mujer", WOMAN)]
ETHNICITY_BUCKETS = [(f"etnia_{i}", label) for i, label in enumerate(ETHNICITIES, start=1)]
MARITAL_BUCKETS = [(f"estado_{i}", label) for i, label in enumerate(MARITAL_STATUSES, start=1)]
PROVINCE_BUCKETS = [(f"p{code}", code) for code in PROVINCE_CODES]

_COUNT_NULL = "NULLIF(count(*) FILTER (WHERE {cond}), 0)"
_COUNT_ZERO = "count(*) FILTER (WHERE {cond})"


def _agg(fn: str, measure: str) -> str:
    return f"{fn}({measure}) FILTER (WHERE {{cond}})"


def status_gender_crosstab(survey: DataFrame, ordered: bool = True) -> DataFrame:
    """Rows by status and gender; empty cells 0, NULL status shown as 'null'."""
    return crosstab(survey, STATUS, "genero", GENDER_BUCKETS, other="otro", order=ordered)


STATUS_GENDER_CROSSTAB_SQL = f"""
SELECT coalesce(CAST(condicion_actividad AS VARCHAR), 'null') AS condicion_actividad_genero,
  {cells(_COUNT_ZERO, "genero", GENDER_BUCKETS, "otro")}
FROM survey_records GROUP BY 1 ORDER BY 1
"""


def min_age_status_gender(survey: DataFrame, ordered: bool = True) -> DataFrame:
    """Youngest age per status and gender."""
    return pivot_table(survey, STATUS, "genero", GENDER_BUCKETS, "min", "edad",
                       other="otro", order=ordered)


MIN_AGE_STATUS_GENDER_SQL = f"""
SELECT condicion_actividad,
  {cells(_agg("min", "edad"), "genero", GENDER_BUCKETS, "otro")}
FROM survey_records GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def max_age_status_gender(survey: DataFrame, ordered: bool = True) -> DataFrame:
    """Oldest age per status and gender."""
    return pivot_table(survey, STATUS, "genero", GENDER_BUCKETS, "max", "edad",
                       other="otro", order=ordered)


MAX_AGE_STATUS_GENDER_SQL = f"""
SELECT condicion_actividad,
  {cells(_agg("max", "edad"), "genero", GENDER_BUCKETS, "otro")}
FROM survey_records GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def max_income_status_ethnicity(survey: DataFrame, ordered: bool = True) -> DataFrame:
    """Highest income per status and ethnicity."""
    return pivot_table(survey, STATUS, "etnia", ETHNICITY_BUCKETS, "max", "ingreso_laboral",
                       other="etnia_otro", order=ordered)


MAX_INCOME_STATUS_ETHNICITY_SQL = f"""
SELECT condicion_actividad,
  {cells(_agg("max", "ingreso_laboral"), "etnia", ETHNICITY_BUCKETS, "etnia_otro")}
FROM survey_records GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def status_by_province(survey: DataFrame) -> DataFrame:
    """Rows per status and province code 1-24, other codes and NULL together."""
    return pivot_table(survey, STATUS, "provincia", PROVINCE_BUCKETS, "count", other="p_otro")


STATUS_BY_PROVINCE_SQL = f"""
SELECT condicion_actividad,
  {cells(_COUNT_NULL, "provincia", PROVINCE_BUCKETS, "p_otro")}
FROM survey_records GROUP BY 1
"""


def status_by_marital(survey: DataFrame) -> DataFrame:
    """Rows per status and marital status."""
    return pivot_table(survey, STATUS, "estado", MARITAL_BUCKETS, "count", other="estado_otro")


STATUS_BY_MARITAL_SQL = f"""
SELECT condicion_actividad,
  {cells(_COUNT_NULL, "estado", MARITAL_BUCKETS, "estado_otro")}
FROM survey_records GROUP BY 1
"""


def avg_age_status_ethnicity(survey: DataFrame, ordered: bool = True) -> DataFrame:
    """Mean age rounded half away from zero, per status and ethnicity."""
    return pivot_table(survey, STATUS, "etnia", ETHNICITY_BUCKETS, "round_avg", "edad",
                       other="etnia_otro", order=ordered)


AVG_AGE_STATUS_ETHNICITY_SQL = f"""
SELECT condicion_actividad,
  {cells("round(avg(edad) FILTER (WHERE {cond}))", "etnia", ETHNICITY_BUCKETS, "etnia_otro")}
FROM survey_records GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def gender_by_ethnicity_province(survey: DataFrame) -> DataFrame:
    """Rows per (ethnicity, province code), split by gender."""
    return pivot_table(survey, ["etnia", "provincia"], "genero", GENDER_BUCKETS, "count",
                       other="otro")


GENDER_BY_ETHNICITY_PROVINCE_SQL = f"""
SELECT etnia, provincia,
  {cells(_COUNT_NULL, "genero", GENDER_BUCKETS, "otro")}
FROM survey_records GROUP BY 1, 2
"""


def avg_income_status_education_gender(survey: DataFrame, ordered: bool = True) -> DataFrame:
    """Unrounded mean income per (status, education), split by gender."""
    return pivot_table(survey, [STATUS, "nivel_de_instruccion"], "genero", GENDER_BUCKETS,
                       "avg", "ingreso_laboral", other="otro", order=ordered)


AVG_INCOME_STATUS_EDUCATION_GENDER_SQL = f"""
SELECT condicion_actividad, nivel_de_instruccion,
  {cells(_agg("avg", "ingreso_laboral"), "genero", GENDER_BUCKETS, "otro")}
FROM survey_records GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def status_ranking(survey: DataFrame, ordered: bool = True) -> DataFrame:
    """Statuses by rows, most first; ties by status, NULL first."""
    return ranking(survey, STATUS, ordered=ordered)


STATUS_RANKING_SQL = """
SELECT condicion_actividad, count(*) AS count FROM survey_records
GROUP BY 1 ORDER BY count DESC, condicion_actividad NULLS FIRST
"""


def top_province_code(survey: DataFrame) -> DataFrame:
    """The province code with most rows; ties to the smallest code, NULL first."""
    return ranking(survey, "provincia", top=1)


TOP_PROVINCE_CODE_SQL = """
SELECT provincia, count(*) AS count FROM survey_records
GROUP BY 1 ORDER BY count DESC, provincia NULLS FIRST LIMIT 1
"""


def province_code_ranking(survey: DataFrame, ordered: bool = True) -> DataFrame:
    """Every province code by rows, most first; NULL and unknown codes too."""
    return ranking(survey, "provincia", ordered=ordered)


PROVINCE_CODE_RANKING_SQL = """
SELECT provincia, count(*) AS count FROM survey_records
GROUP BY 1 ORDER BY count DESC, provincia NULLS FIRST
"""


def marital_by_year(survey: DataFrame, ordered: bool = True) -> DataFrame:
    """Rows per survey year and marital status, by year."""
    return pivot_table(survey, "anio", "estado", MARITAL_BUCKETS, "count",
                       other="estado_otro", order=ordered)


MARITAL_BY_YEAR_SQL = f"""
SELECT anio,
  {cells(_COUNT_NULL, "estado", MARITAL_BUCKETS, "estado_otro")}
FROM survey_records GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def top_education_per_cohort(survey: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent education levels within every status."""
    counts = frequencies(survey, [STATUS, "nivel_de_instruccion"])
    top = top_k_per_group(counts, STATUS, "nivel_de_instruccion", k)
    return top.select(STATUS, F.col("rank").cast("int"), "nivel_de_instruccion", "count")


TOP_EDUCATION_PER_COHORT_SQL = """
SELECT condicion_actividad, CAST(rank AS INTEGER) AS rank, nivel_de_instruccion, count FROM (
  SELECT condicion_actividad, nivel_de_instruccion, count(*) AS count,
         row_number() OVER (PARTITION BY condicion_actividad
                            ORDER BY count(*) DESC, nivel_de_instruccion NULLS FIRST) AS rank
  FROM survey_records GROUP BY 1, 2)
WHERE rank <= 3
"""
