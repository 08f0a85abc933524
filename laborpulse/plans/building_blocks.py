"""The general operators shown on the survey, each with the survey's own
columns and literals.

These are the building blocks the named analyses are made of -- projection,
filters, a lookup join, counts, shares, Spark's data-driven pivots and
crosstab, sorting, views and SQL -- exposed one by one so each can be run
and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborpulse.functions.columns import percent, round_half_up
from laborpulse.operators.frequencies import ranking
from laborpulse.operators.lookups import sized_broadcast
from laborpulse.operators.pivots import distinct_names, spark_pivot
from laborpulse.plans.sqltext import in_list, quote, temp_views
from laborpulse.plans.research import NAMED_SQL
from laborpulse.schema import (
    ADEQUATE,
    AGRICULTURE,
    ARMED_FORCES,
    HIDDEN_UNEMPLOYED,
    SECONDARY,
    SELECTED_PROVINCE_CODES,
    SQL_PROVINCE_CODE,
)

STATUS = "condicion_actividad"


def project_columns(survey: DataFrame) -> DataFrame:
    """Keep occupation and education only."""
    return survey.select("grupo_ocupacion", "nivel_de_instruccion")


PROJECT_COLUMNS_SQL = "SELECT grupo_ocupacion, nivel_de_instruccion FROM survey_records"


def drop_columns(survey: DataFrame) -> DataFrame:
    """Every column but the province code."""
    return survey.drop("provincia")


DROP_COLUMNS_SQL = "SELECT * EXCLUDE (provincia) FROM survey_records"


def filter_equals(survey: DataFrame) -> DataFrame:
    """The adequately employed: status equal to the label, case-sensitive."""
    return survey.where(F.col(STATUS) == ADEQUATE)


FILTER_EQUALS_SQL = f"SELECT * FROM survey_records WHERE condicion_actividad = {quote(ADEQUATE)}"


def filter_threshold(survey: DataFrame) -> DataFrame:
    """Adequately employed with income above 1000; NULL never passes."""
    return filter_equals(survey).where(F.col("ingreso_laboral") > 1000)


FILTER_THRESHOLD_SQL = FILTER_EQUALS_SQL + " AND ingreso_laboral > 1000"


def filter_and(survey: DataFrame) -> DataFrame:
    """Armed-forces members whose education is secondary (two conditions)."""
    return survey.where((F.col("grupo_ocupacion") == ARMED_FORCES) & (F.col("nivel_de_instruccion") == SECONDARY))


FILTER_AND_SQL = (f"SELECT * FROM survey_records WHERE grupo_ocupacion = {quote(ARMED_FORCES)} "
                  f"AND nivel_de_instruccion = {quote(SECONDARY)}")


def filter_is_null(survey: DataFrame) -> DataFrame:
    """Agricultural workers with no recorded income."""
    return survey.where((F.col("rama_actividad") == AGRICULTURE) & F.col("ingreso_laboral").isNull())


FILTER_IS_NULL_SQL = (f"SELECT * FROM survey_records WHERE rama_actividad = {quote(AGRICULTURE)} "
                      "AND ingreso_laboral IS NULL")


def filter_equals_null(survey: DataFrame) -> DataFrame:
    """Rows whose income compares equal to NULL -- none ever do -- counted."""
    return filter_equals(survey).where(F.col("ingreso_laboral") == F.lit(None)).agg(
        F.count(F.lit(1)).alias("count"))


FILTER_EQUALS_NULL_SQL = (f"SELECT count(*) AS count FROM survey_records WHERE condicion_actividad = "
                          f"{quote(ADEQUATE)} AND ingreso_laboral = NULL")


def join_lookup(survey: DataFrame, provinces: DataFrame) -> DataFrame:
    """Inner join on differently named keys, keeping both key columns."""
    lk = sized_broadcast(provinces)
    return survey.join(lk, survey["provincia"] == lk["codigoprov"], "inner")


JOIN_LOOKUP_SQL = "SELECT s.*, p.* FROM survey_records s JOIN provinces p ON s.provincia = p.codigoprov"


def count_rows(survey: DataFrame) -> DataFrame:
    """Size of the adequate cohort as a one-row table; 0 when empty."""
    return survey.where(F.col(STATUS) == ADEQUATE).agg(F.count(F.lit(1)).alias("count"))


COUNT_ROWS_SQL = (f"SELECT count(*) FILTER (WHERE condicion_actividad = {quote(ADEQUATE)}) AS count "
                  "FROM survey_records")


def share_within_cohort(survey: DataFrame) -> DataFrame:
    """Percentage of the adequate cohort with income above 1000."""
    cohort = F.col(STATUS) == ADEQUATE
    return survey.where(cohort).agg(
        percent(F.count_if(F.col("ingreso_laboral") > 1000), F.count(F.lit(1))).alias("pct"))


SHARE_WITHIN_COHORT_SQL = (f"SELECT 100.0::DOUBLE * count(*) FILTER (WHERE ingreso_laboral > 1000) / "
                           f"NULLIF(count(*), 0) AS pct FROM survey_records "
                           f"WHERE condicion_actividad = {quote(ADEQUATE)}")


def share_across_cohorts(survey: DataFrame) -> DataFrame:
    """Hidden-unemployment rows with missing income, as a percentage of the
    adequate cohort's size (one cohort's matches over another's size)."""
    hidden = F.col(STATUS) == HIDDEN_UNEMPLOYED
    adequate = F.col(STATUS) == ADEQUATE
    return survey.where(hidden | adequate).agg(
        percent(F.count_if(hidden & F.col("ingreso_laboral").isNull()), F.count_if(adequate)).alias("pct"))


SHARE_ACROSS_COHORTS_SQL = (
    f"SELECT 100.0::DOUBLE * count(*) FILTER (WHERE condicion_actividad = {quote(HIDDEN_UNEMPLOYED)} "
    f"AND ingreso_laboral IS NULL) / NULLIF(count(*) FILTER (WHERE condicion_actividad = "
    f"{quote(ADEQUATE)}), 0) AS pct FROM survey_records")


def crosstab(survey: DataFrame) -> DataFrame:
    """Spark's own two-way table of status by gender, columns from the data,
    sorted by its key."""
    return distinct_names(survey.stat.crosstab(STATUS, "genero")).orderBy(f"{STATUS}_genero")


def pivot_count(survey: DataFrame) -> DataFrame:
    """Rows per status and marital status, one column per value found."""
    return spark_pivot(survey, STATUS, "estado", F.count(F.lit(1)))


def pivot_count_numeric(survey: DataFrame) -> DataFrame:
    """Rows per status and province code, columns in numeric order."""
    return spark_pivot(survey, STATUS, "provincia", F.count(F.lit(1)))


def pivot_min(survey: DataFrame) -> DataFrame:
    """Youngest age per status and gender value, sorted by status."""
    return spark_pivot(survey, STATUS, "genero", F.min("edad")).orderBy(STATUS)


def pivot_max(survey: DataFrame) -> DataFrame:
    """Oldest age per status and gender value, sorted by status."""
    return spark_pivot(survey, STATUS, "genero", F.max("edad")).orderBy(STATUS)


def pivot_rounded_avg(survey: DataFrame) -> DataFrame:
    """Rounded mean age per status and ethnicity value, sorted by status."""
    return spark_pivot(survey, STATUS, "etnia", round_half_up(F.avg("edad"))).orderBy(STATUS)


def pivot_multikey_count(survey: DataFrame) -> DataFrame:
    """Rows per (ethnicity, province code) and gender value."""
    return spark_pivot(survey, ["etnia", "provincia"], "genero", F.count(F.lit(1)))


def pivot_multikey_avg(survey: DataFrame) -> DataFrame:
    """Mean income per (status, education) and gender value, sorted by status."""
    return spark_pivot(survey, [STATUS, "nivel_de_instruccion"], "genero",
                       F.avg("ingreso_laboral")).orderBy(STATUS)


def sort_ascending(survey: DataFrame) -> DataFrame:
    """Statuses with their row counts, sorted by status with NULL first."""
    return survey.groupBy(STATUS).agg(F.count(F.lit(1)).alias("count")).orderBy(F.col(STATUS).asc_nulls_first())


SORT_ASCENDING_SQL = ("SELECT condicion_actividad, count(*) AS count FROM survey_records "
                      "GROUP BY 1 ORDER BY 1 NULLS FIRST")


def group_count(survey: DataFrame) -> DataFrame:
    """Rows per industry; rows without one are a group of their own."""
    return survey.groupBy("rama_actividad").count()


GROUP_COUNT_SQL = "SELECT rama_actividad, count(*) AS count FROM survey_records GROUP BY 1"


def frequency_ranking(survey: DataFrame) -> DataFrame:
    """Education levels of the adequate cohort, most frequent first."""
    return ranking(filter_equals(survey), "nivel_de_instruccion")


FREQUENCY_RANKING_SQL = (f"SELECT nivel_de_instruccion, count(*) AS count FROM survey_records "
                         f"WHERE condicion_actividad = {quote(ADEQUATE)} "
                         f"GROUP BY 1 ORDER BY count DESC, nivel_de_instruccion NULLS FIRST")


def round_half_up_income(survey: DataFrame) -> DataFrame:
    """Mean income per status rounded to a whole number, halves away from zero."""
    return survey.groupBy(STATUS).agg(round_half_up(F.avg("ingreso_laboral")).alias("avg_income"))


ROUND_HALF_UP_SQL = ("SELECT condicion_actividad, round(avg(ingreso_laboral)) AS avg_income "
                     "FROM survey_records GROUP BY 1")


def sql_temp_view(spark: SparkSession, named: DataFrame) -> DataFrame:
    """The decoded survey, read by SQL from a view that stays open to later queries."""
    named.createOrReplaceTempView("survey_named")
    return spark.sql("SELECT * FROM survey_named")


def sql_group_count(spark: SparkSession, named: DataFrame) -> DataFrame:
    """Rows per province name through SQL, the key given an alias."""
    with temp_views(spark, survey_named=named) as v:
        return spark.sql(f"SELECT nombreprov AS Provincia, count(*) AS count FROM {v['survey_named']} "
                         "GROUP BY nombreprov")


def sql_then_filter(spark: SparkSession, named: DataFrame, provinces: DataFrame) -> DataFrame:
    """Rows per province name through SQL, filtered by a SQL text afterwards
    (names containing the default province's name)."""
    counts = sql_group_count(spark, named)
    with temp_views(spark, provinces=provinces) as v:
        return counts.where(
            f"contains(Provincia, (SELECT first(nombreprov) FROM {v['provinces']} "
            f"WHERE codigoprov = {SQL_PROVINCE_CODE}))")


def filter_like(spark: SparkSession, named: DataFrame, provinces: DataFrame) -> DataFrame:
    """Decoded rows whose province name contains the default province's name
    (a case-sensitive substring match)."""
    # The needle is the one lookup row of the default code.
    lk = provinces.where(F.col("codigoprov") == SQL_PROVINCE_CODE).select(F.col("nombreprov").alias("_needle"))
    return named.join(sized_broadcast(lk), F.col("nombreprov").contains(F.col("_needle")), "left_semi")


def filter_any_of(named: DataFrame, provinces: DataFrame) -> DataFrame:
    """Decoded rows from any of the seven selected provinces."""
    names = provinces.where(F.col("codigoprov").isin(SELECTED_PROVINCE_CODES)).select("nombreprov")
    names = sized_broadcast(names.select(F.col("nombreprov").alias("_name")))
    return named.join(names, named["nombreprov"] == names["_name"], "left_semi")


def filter_sql_text(named: DataFrame) -> DataFrame:
    """Decoded rows of minors, selected by a SQL condition with a quoted name."""
    return named.where("`edad` < 18")


_DEFAULT_NAME = f"(SELECT nombreprov FROM provinces WHERE codigoprov = {SQL_PROVINCE_CODE})"

SQL_TEMP_VIEW_SQL = NAMED_SQL
SQL_GROUP_COUNT_SQL = f"SELECT nombreprov AS Provincia, count(*) AS count FROM ({NAMED_SQL}) GROUP BY nombreprov"
SQL_THEN_FILTER_SQL = (f"SELECT * FROM ({SQL_GROUP_COUNT_SQL}) "
                       f"WHERE contains(Provincia, {_DEFAULT_NAME})")
FILTER_LIKE_SQL = f"SELECT * FROM ({NAMED_SQL}) WHERE contains(nombreprov, {_DEFAULT_NAME})"
FILTER_ANY_OF_SQL = (f"SELECT * FROM ({NAMED_SQL}) WHERE nombreprov IN "
                     f"(SELECT nombreprov FROM provinces WHERE codigoprov IN {in_list(SELECTED_PROVINCE_CODES)})")
FILTER_SQL_TEXT_SQL = f"SELECT * FROM ({NAMED_SQL}) WHERE edad < 18"

SCAN_LOOKUP_SQL = "SELECT codigoprov, nombreprov FROM provinces"
