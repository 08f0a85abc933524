"""Three end-to-end reports -- employment cohorts, demographic tables and
research questions -- as one long table each.

A report is a set of named tables, built unsorted: row order means nothing
once the tables are stacked, and a global sort per table would cost a
sampling job each.  ``as_long`` stacks them into one
DataFrame with columns ``section``, ``row_key``, ``column`` and ``value``
(text), so a whole report can be written or shown in one go; the named
tables themselves stay available for callers that want them one by one.
Each table is its own plan, on the survey or on a stored summary of it, which
spares the other tables their scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborpulse.operators.summaries import part, summaries, summary
from laborpulse.plans import cohorts, research, tables


def cohort_summary(survey: DataFrame) -> DataFrame:
    """What all cohort tables need: the rows by status, education and income."""
    return summary(survey, [cohorts.STATUS, cohorts.EDUCATION, cohorts.INCOME], [])


def cohort_tables(survey: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """Statuses, cohort sizes, education rankings, income extremes, means, shares, of the survey or of its ``cohort_summary``."""
    return {
        "status_values": (cohorts.status_values(survey), ["condicion_actividad"]),
        "cohort_sizes": (cohorts.cohort_sizes(survey), ["condicion_actividad"]),
        "education_values": (cohorts.education_values(survey), ["nivel_de_instruccion"]),
        "education_by_cohort": (cohorts.education_by_cohort(survey, ordered=False),
                                ["condicion_actividad", "nivel_de_instruccion"]),
        "adequate_min_income": (cohorts.adequate_min_income(survey), []),
        "adequate_max_income": (cohorts.adequate_max_income(survey), []),
        "other_max_income": (cohorts.other_max_income(survey), []),
        "adequate_avg_income": (cohorts.adequate_avg_income(survey), []),
        "adequate_income_shares": (cohorts.adequate_income_shares(survey), []),
        "hidden_missing_share": (cohorts.hidden_missing_share(survey), []),
    }


def demographic_summary(survey: DataFrame) -> DataFrame:
    """What all demographic tables need.  Stored once, it spares a scan of the survey for each of them."""
    fields = ["anio", "provincia", "genero", "etnia", "estado", "nivel_de_instruccion", "condicion_actividad"]
    return summary(survey, fields, ["edad", "ingreso_laboral"])


def demographic_tables(survey: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """Every demographic crosstab, pivot table and ranking, of the survey or of its ``demographic_summary``."""
    status = ["condicion_actividad"]
    return {
        "status_gender_crosstab": (tables.status_gender_crosstab(survey, ordered=False), ["condicion_actividad_genero"]),
        "min_age_status_gender": (tables.min_age_status_gender(survey, ordered=False), status),
        "max_age_status_gender": (tables.max_age_status_gender(survey, ordered=False), status),
        "max_income_status_ethnicity": (tables.max_income_status_ethnicity(survey, ordered=False), status),
        "status_by_province": (tables.status_by_province(survey), status),
        "status_by_marital": (tables.status_by_marital(survey), status),
        "avg_age_status_ethnicity": (tables.avg_age_status_ethnicity(survey, ordered=False), status),
        "gender_by_ethnicity_province": (tables.gender_by_ethnicity_province(survey), ["etnia", "provincia"]),
        "avg_income_status_education_gender": (tables.avg_income_status_education_gender(survey, ordered=False),
                                               ["condicion_actividad", "nivel_de_instruccion"]),
        "status_ranking": (tables.status_ranking(survey, ordered=False), status),
        "top_province_code": (tables.top_province_code(survey), ["provincia"]),
        "province_code_ranking": (tables.province_code_ranking(survey, ordered=False), ["provincia"]),
        "marital_by_year": (tables.marital_by_year(survey, ordered=False), ["anio"]),
    }


def research_summary(survey: DataFrame) -> DataFrame:
    """What all research tables need: the rows by job and education, by industry and income, and by province, age and status."""
    return summaries(survey, {
        "forces": [research.OCCUPATION, research.EDUCATION],
        "industries": [research.INDUSTRY, research.INCOME, "anio", "provincia"],
        "people": ["provincia", "edad", "condicion_actividad"],
    })


def research_tables(spark: SparkSession, survey: DataFrame,
                    provinces: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """Armed forces, agricultural wages, provinces and minors, plus SQL forms, of the survey or of its ``research_summary``."""
    forces, industries = part(survey, "forces"), part(survey, "industries")
    named_industries = research.with_province_names(industries, provinces)
    people = research.with_province_names(part(survey, "people"), provinces)
    names = provinces.where(F.col("codigoprov").isin(research.SELECTED_PROVINCE_CODES)).select("nombreprov")
    return {
        "forces_with_secondary": (research.forces_with_secondary(forces), ["grupo_ocupacion"]),
        "forces_education_ranking": (research.forces_education_ranking(forces, ordered=False), ["nivel_de_instruccion"]),
        "forces_education_pivot": (research.forces_education_pivot(forces, ordered=False), ["nivel_de_instruccion"]),
        "agri_at_least_basic_wage": (research.agri_at_least_basic_wage(industries), ["rama_actividad"]),
        "agri_below_basic_wage": (research.agri_below_basic_wage(industries), ["rama_actividad"]),
        "agri_missing_income": (research.agri_missing_income(industries), ["rama_actividad"]),
        "agri_missing_income_by_year": (research.agri_missing_income_by_year(named_industries, ordered=False), ["anio"]),
        "top_province_name": (research.top_province_name(people), ["nombreprov"]),
        "selected_provinces_ranking": (research.selected_provinces_ranking(people, names, ordered=False), ["nombreprov"]),
        "minors_count": (research.minors_count(people), []),
        "minors_by_age": (research.minors_by_age(people), ["edad"]),
        "minors_status_by_age": (research.minors_status_by_age(people), ["condicion_actividad"]),
        "sql_province_count": (research.sql_province_count(spark, people, provinces), ["Provincia"]),
        "sql_agri_count": (research.sql_agri_count(spark, named_industries), ["rama_actividad"]),
        "sql_minors_by_age": (research.sql_minors_by_age(spark, people), ["edad"]),
    }


def as_long(report: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Stack named tables into (section, row_key, column, value) rows.

    ``row_key`` joins a row's key values with `` | `` (NULL as ``null``);
    every other column becomes one row holding its value as text.  A table
    made of key columns only (a list of values) has an empty ``row_key``.
    """
    out = None
    for section, (df, keys) in report.items():
        values = [c for c in df.columns if c not in keys]
        if not values:
            # A plain list of values: the values are the cells.
            keys, values = [], list(keys)
        row_key = (F.concat_ws(" | ", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])
                   if keys else F.lit(""))
        cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                          for c in values])
        part = df.select(F.lit(section).alias("section"), row_key.alias("row_key"), F.inline(cells))
        out = part if out is None else out.unionByName(part)
    return out


def write_tables(report: dict[str, tuple[DataFrame, list[str]]], out_dir: str) -> list[str]:
    """Write every table of a report as Parquet under ``out_dir/<section>``.

    ``out_dir`` must not hold those sections yet; nothing is replaced.
    Returns the paths written.
    """
    paths = []
    for section, (df, _) in report.items():
        path = f"{out_dir.rstrip('/')}/{section}"
        df.write.mode("errorifexists").parquet(path)
        paths.append(path)
    return paths
