"""Research questions: armed forces, agricultural wages, provinces, minors,
and the same questions asked through Spark SQL.

Questions about provinces and minors run on the survey decoded with the
province lookup (an inner join), so rows with a NULL or unknown province
code are not part of them; the armed-forces and agriculture counts run on
every delivered row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborpulse.functions.columns import percent
from laborpulse.operators.frequencies import frequencies, ranking
from laborpulse.operators.lookups import decode, sized_broadcast
from laborpulse.operators.pivots import pivot_table
from laborpulse.operators.summaries import row_count, row_count_sql
from laborpulse.plans.sqltext import in_list, quote, temp_views
from laborpulse.schema import (
    ADULT_AGE,
    AGRICULTURE,
    ARMED_FORCES,
    BASIC_WAGE,
    SECONDARY,
    SELECTED_PROVINCE_CODES,
    SQL_PROVINCE_CODE,
)

OCCUPATION = "grupo_ocupacion"
EDUCATION = "nivel_de_instruccion"
INDUSTRY = "rama_actividad"
INCOME = "ingreso_laboral"

# The survey decoded with province names, as reference SQL.
NAMED_SQL = """
SELECT s.* EXCLUDE (provincia), p.nombreprov
FROM survey_records s JOIN provinces p ON s.provincia = p.codigoprov
"""


def with_province_names(survey: DataFrame, provinces: DataFrame) -> DataFrame:
    """The survey with ``provincia`` replaced by ``nombreprov`` (inner join)."""
    return decode(survey, provinces, "provincia", "codigoprov")


def forces_with_secondary(survey: DataFrame) -> DataFrame:
    """Armed-forces members whose education is exactly secondary."""
    cohort = survey.where((F.col(OCCUPATION) == ARMED_FORCES) & (F.col(EDUCATION) == SECONDARY))
    return frequencies(cohort, OCCUPATION)


FORCES_WITH_SECONDARY_SQL = f"""
SELECT grupo_ocupacion, count(*) AS count FROM survey_records
WHERE grupo_ocupacion = {quote(ARMED_FORCES)} AND nivel_de_instruccion = {quote(SECONDARY)}
GROUP BY 1
"""


def forces_education_ranking(survey: DataFrame, ordered: bool = True) -> DataFrame:
    """Education levels of armed-forces members, most frequent first."""
    return ranking(survey.where(F.col(OCCUPATION) == ARMED_FORCES), EDUCATION, ordered=ordered)


FORCES_EDUCATION_RANKING_SQL = f"""
SELECT nivel_de_instruccion, count(*) AS count FROM survey_records
WHERE grupo_ocupacion = {quote(ARMED_FORCES)}
GROUP BY 1 ORDER BY count DESC, nivel_de_instruccion NULLS FIRST
"""


def forces_education_pivot(survey: DataFrame, ordered: bool = True) -> DataFrame:
    """Armed-forces rows per education level as one occupation column."""
    cohort = survey.where(F.col(OCCUPATION) == ARMED_FORCES)
    return pivot_table(cohort, EDUCATION, OCCUPATION, [("fuerzas_armadas", ARMED_FORCES)],
                       "count", order=ordered)


FORCES_EDUCATION_PIVOT_SQL = f"""
SELECT nivel_de_instruccion, count(*) AS fuerzas_armadas FROM survey_records
WHERE grupo_ocupacion = {quote(ARMED_FORCES)}
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def _agri(survey: DataFrame, income_condition) -> DataFrame:
    return frequencies(survey.where((F.col(INDUSTRY) == AGRICULTURE) & income_condition), INDUSTRY)


def agri_at_least_basic_wage(survey: DataFrame, wage: int = BASIC_WAGE) -> DataFrame:
    """Agricultural workers earning at least the basic wage."""
    return _agri(survey, F.col(INCOME) >= wage)


def agri_below_basic_wage(survey: DataFrame, wage: int = BASIC_WAGE) -> DataFrame:
    """Agricultural workers earning below the basic wage (0 included)."""
    return _agri(survey, F.col(INCOME) < wage)


def agri_missing_income(survey: DataFrame) -> DataFrame:
    """Agricultural workers with no recorded income."""
    return _agri(survey, F.col(INCOME).isNull())


def _agri_sql(cond: str) -> str:
    return f"""
SELECT rama_actividad, count(*) AS count FROM survey_records
WHERE rama_actividad = {quote(AGRICULTURE)} AND {cond}
GROUP BY 1
"""


AGRI_AT_LEAST_BASIC_WAGE_SQL = _agri_sql(f"ingreso_laboral >= {BASIC_WAGE}")
AGRI_BELOW_BASIC_WAGE_SQL = _agri_sql(f"ingreso_laboral < {BASIC_WAGE}")
AGRI_MISSING_INCOME_SQL = _agri_sql("ingreso_laboral IS NULL")


def agri_missing_income_by_year(named: DataFrame, ordered: bool = True) -> DataFrame:
    """Per year, agricultural workers with missing income (known provinces)."""
    cohort = named.where((F.col(INDUSTRY) == AGRICULTURE) & F.col(INCOME).isNull())
    return pivot_table(cohort, "anio", INDUSTRY, [("agri", AGRICULTURE)], "count", order=ordered)


AGRI_MISSING_INCOME_BY_YEAR_SQL = f"""
SELECT anio, count(*) AS agri FROM ({NAMED_SQL})
WHERE rama_actividad = {quote(AGRICULTURE)} AND ingreso_laboral IS NULL
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def agri_income_bands_by_year(survey: DataFrame, wage: int = BASIC_WAGE) -> DataFrame:
    """Per year, agricultural workers at or above, below, and without the basic wage."""
    income = F.col(INCOME)
    return (survey.where(F.col(INDUSTRY) == AGRICULTURE)
            .groupBy("anio")
            .agg(F.count_if(income >= wage).alias("at_least_400"),
                 F.count_if(income < wage).alias("below_400"),
                 F.count_if(income.isNull()).alias("missing"))
            .orderBy(F.col("anio").asc_nulls_first()))


AGRI_INCOME_BANDS_BY_YEAR_SQL = f"""
SELECT anio,
  count(*) FILTER (WHERE ingreso_laboral >= {BASIC_WAGE}) AS at_least_400,
  count(*) FILTER (WHERE ingreso_laboral < {BASIC_WAGE}) AS below_400,
  count(*) FILTER (WHERE ingreso_laboral IS NULL) AS missing
FROM survey_records WHERE rama_actividad = {quote(AGRICULTURE)}
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def top_province_name(named: DataFrame) -> DataFrame:
    """The province name with most rows; ties to the first name by code point."""
    return ranking(named, "nombreprov", top=1)


TOP_PROVINCE_NAME_SQL = f"""
SELECT nombreprov, count(*) AS count FROM ({NAMED_SQL})
GROUP BY 1 ORDER BY count DESC, nombreprov LIMIT 1
"""


def selected_provinces_ranking(named: DataFrame, names: Sequence[str] | DataFrame,
                               ordered: bool = True) -> DataFrame:
    """A fixed list of provinces ranked by rows (not the actual top seven).

    ``names`` is a list of names, or a one-column DataFrame of names taken
    from the lookup; either way it is small and bounded by the lookup.
    """
    if isinstance(names, DataFrame):
        wanted = sized_broadcast(names.select(F.col(names.columns[0]).alias("nombreprov")).distinct())
        cohort = named.join(wanted, "nombreprov", "left_semi")
    else:
        cohort = named.where(F.col("nombreprov").isin(list(names)))
    return ranking(cohort, "nombreprov", ordered=ordered)


SELECTED_PROVINCES_RANKING_SQL = f"""
SELECT nombreprov, count(*) AS count FROM ({NAMED_SQL})
WHERE nombreprov IN (SELECT nombreprov FROM provinces WHERE codigoprov IN {in_list(SELECTED_PROVINCE_CODES)})
GROUP BY 1 ORDER BY count DESC, nombreprov
"""


def minors_count(named: DataFrame, age: int = ADULT_AGE) -> DataFrame:
    """Rows of people under ``age`` (known provinces); 0 if none."""
    return named.where(F.col("edad") < age).agg(row_count(named).alias("count"))


MINORS_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE edad < {ADULT_AGE}) AS count FROM ({NAMED_SQL})
"""


def minors_by_age(named: DataFrame, age: int = ADULT_AGE) -> DataFrame:
    """Rows per single age below ``age`` (known provinces)."""
    return frequencies(named.where(F.col("edad") < age), "edad")


MINORS_BY_AGE_SQL = f"""
SELECT edad, count(*) AS count FROM ({NAMED_SQL})
WHERE edad < {ADULT_AGE} GROUP BY 1
"""

def minors_status_by_age(named: DataFrame, age: int = ADULT_AGE) -> DataFrame:
    """Minors per status and single year of age; negative ages together."""
    buckets = [(f"edad_{a}", a) for a in range(age)]
    return pivot_table(named.where(F.col("edad") < age), "condicion_actividad", "edad",
                       buckets, "count", other="edad_neg")


MINORS_STATUS_BY_AGE_SQL = f"""
SELECT condicion_actividad,
  {", ".join(f"NULLIF(count(*) FILTER (WHERE edad = {a}), 0) AS edad_{a}" for a in range(ADULT_AGE))},
  NULLIF(count(*) FILTER (WHERE edad < 0), 0) AS edad_neg
FROM ({NAMED_SQL}) WHERE edad < {ADULT_AGE}
GROUP BY 1
"""


def minors_share_by_province(named: DataFrame, age: int = ADULT_AGE) -> DataFrame:
    """Per province name: rows, minors and their percentage."""
    out = named.groupBy("nombreprov").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("edad") < age).alias("minors"))
    return out.withColumn("pct", percent(F.col("minors"), F.col("rows")))


MINORS_SHARE_BY_PROVINCE_SQL = f"""
SELECT nombreprov, count(*) AS rows, count(*) FILTER (WHERE edad < {ADULT_AGE}) AS minors,
       100.0::DOUBLE * count(*) FILTER (WHERE edad < {ADULT_AGE}) / count(*) AS pct
FROM ({NAMED_SQL}) GROUP BY 1
"""


def _like_pattern(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return "%" + escaped.replace("'", "\\'") + "%"


def sql_province_count(spark: SparkSession, named: DataFrame, provinces: DataFrame,
                       text: str | None = None) -> DataFrame:
    """Row count of the first province (by name) whose name contains ``text``.

    Asked through Spark SQL on a temporary view, then filtered through the
    DataFrame API on the visible column.  Without ``text`` the name the
    lookup gives the default province code is used, found by a scalar
    subquery rather than a round trip through the driver.
    """
    with temp_views(spark, survey_named=named, provinces=provinces) as v:
        counts = spark.sql(f"SELECT nombreprov AS Provincia, {row_count_sql(named)} AS count FROM {v['survey_named']} "
                           "GROUP BY nombreprov")
        if text is None:
            counts = counts.where(F.expr(
                f"contains(Provincia, (SELECT first(nombreprov) FROM {v['provinces']} "
                f"WHERE codigoprov = {SQL_PROVINCE_CODE}))"))
        else:
            counts = counts.where(f"Provincia LIKE '{_like_pattern(text)}'")
        return counts.orderBy("Provincia").limit(1)


SQL_PROVINCE_COUNT_SQL = f"""
SELECT nombreprov AS Provincia, count(*) AS count FROM ({NAMED_SQL})
WHERE contains(nombreprov, (SELECT nombreprov FROM provinces WHERE codigoprov = {SQL_PROVINCE_CODE}))
GROUP BY 1 ORDER BY 1 LIMIT 1
"""


def sql_agri_count(spark: SparkSession, named: DataFrame, label: str = AGRICULTURE) -> DataFrame:
    """Rows per industry label containing ``label``, through Spark SQL."""
    with temp_views(spark, survey_named=named) as v:
        counts = spark.sql(f"SELECT rama_actividad, {row_count_sql(named)} AS count FROM {v['survey_named']} "
                           "GROUP BY rama_actividad")
        return counts.where(f"rama_actividad LIKE '{_like_pattern(label)}'")


SQL_AGRI_COUNT_SQL = f"""
SELECT rama_actividad, count(*) AS count FROM ({NAMED_SQL})
WHERE contains(rama_actividad, {quote(AGRICULTURE)})
GROUP BY 1
"""


def sql_minors_by_age(spark: SparkSession, named: DataFrame, age: int = ADULT_AGE) -> DataFrame:
    """Rows per age through Spark SQL, then ages below ``age``; equals minors_by_age."""
    with temp_views(spark, survey_named=named) as v:
        counts = spark.sql(f"SELECT edad, {row_count_sql(named)} AS count FROM {v['survey_named']} GROUP BY edad")
        return counts.where(f"`edad` < {int(age)}")


SQL_MINORS_BY_AGE_SQL = MINORS_BY_AGE_SQL
