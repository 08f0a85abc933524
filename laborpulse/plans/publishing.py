"""Files for others to use: wide tables with a column for every value found,
and public microdata in which no respondent stands out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborpulse.functions.columns import percent, round_half_up
from laborpulse.operators.pivots import unique_names
from laborpulse.operators.versions import latest_versions
from laborpulse.plans.decoding import LATEST_SQL
from laborpulse.schema import OUTLIER_INCOME

STATUS = "condicion_actividad"
STATUS_GENDER = "condicion_actividad_genero"


def _sum(cond: Column, name: str) -> Column:
    return F.sum(F.when(cond, F.col(name)))


def _rows(cond: Column) -> Column:
    return _sum(cond, "rows")


# Each table: row keys, the field spread over columns, and the cell over summary rows that meet a condition.
WIDE_TABLES = {
    "status_gender_crosstab": ([STATUS_GENDER], "genero", lambda c: F.coalesce(_rows(c), F.lit(0))),
    "min_age_status_gender": ([STATUS], "genero", lambda c: F.min(F.when(c, F.col("min_age")))),
    "max_age_status_gender": ([STATUS], "genero", lambda c: F.max(F.when(c, F.col("max_age")))),
    "max_income_status_ethnicity": ([STATUS], "etnia", lambda c: F.max(F.when(c, F.col("max_income")))),
    "status_by_province": ([STATUS], "provincia", _rows),
    "status_by_marital": ([STATUS], "estado", _rows),
    "avg_age_status_ethnicity": ([STATUS], "etnia", lambda c: round_half_up(F.try_divide(_sum(c, "sum_age"), _sum(c, "ages")))),
    "gender_by_ethnicity_province": (["etnia", "provincia"], "genero", _rows),
    "avg_income_status_education_gender": ([STATUS, "nivel_de_instruccion"], "genero",
                                           lambda c: F.try_divide(_sum(c, "sum_income"), _sum(c, "incomes"))),
    "marital_by_year": (["anio"], "estado", _rows),
}


def survey_summary(survey: DataFrame) -> DataFrame:
    """Counts, ages and incomes for every combination of the fields that the wide tables use.

    The tables are built from this summary, so the survey is read once.
    """
    summary = survey.groupBy("anio", "provincia", "genero", "etnia", "estado", "nivel_de_instruccion", STATUS).agg(
        F.count("*").alias("rows"), F.min("edad").alias("min_age"), F.max("edad").alias("max_age"),
        F.sum("edad").alias("sum_age"), F.count("edad").alias("ages"), F.max("ingreso_laboral").alias("max_income"),
        F.sum("ingreso_laboral").alias("sum_income"), F.count("ingreso_laboral").alias("incomes"))
    return summary.withColumn(STATUS_GENDER, F.coalesce(STATUS, F.lit("null")))


def save_wide_tables(summary: DataFrame, folder: str) -> DataFrame:
    """Save every wide table as Parquet at ``folder/<name>``, which must not exist yet.

    Each distinct value of the spread field, NULL and every variant in case
    or spaces included, has a column of its own.  Returns the list of these
    columns: ``table_name``, ``source_value``, ``column_name`` and ``cells``,
    the rows with a value there (in the crosstab: a count above 0).
    """
    spark = summary.sparkSession
    spread = sorted({column for _, column, _ in WIDE_TABLES.values()})
    fields = F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in spread))
    # Column names must be known before a table is built; categories are few.
    found = [(r["field"], r["value"]) for r in summary.select(F.inline(fields)).distinct().collect()]
    lists = []
    for name, (keys, column, cell) in WIDE_TABLES.items():
        values = sorted((v for c, v in found if c == column),
                        key=lambda v: (v is None, int(v) if v and column == "provincia" else 0, v or ""))
        names = unique_names([*keys, *("null" if v is None else v or "empty" for v in values)])[len(keys):]
        cells = [cell(F.col(column).cast("string").eqNullSafe(F.lit(v))).alias(n) for n, v in zip(names, values)]
        if not cells:
            continue
        summary.groupBy(*keys).agg(*cells).write.parquet(f"{folder}/{name}")
        # Positions as names, so that no character in a value needs quoting.
        saved = spark.read.parquet(f"{folder}/{name}").toDF(*keys, *(f"_{i}" for i in range(len(names))))
        least = 1 if name == "status_gender_crosstab" else None
        filled = [F.count_if(F.col(f"_{i}") >= least) if least else F.count(f"_{i}") for i in range(len(names))]
        lists.append(saved.agg(F.array(*(
            F.struct(F.lit(name).alias("table_name"), F.lit(v).cast("string").alias("source_value"), F.lit(n).alias("column_name"), f.alias("cells"))
            for v, n, f in zip(values, names, filled))).alias("columns")).select(F.inline("columns")))
    if not lists:
        return spark.createDataFrame([], "table_name string, source_value string, column_name string, cells bigint")
    out = lists[0]
    for part in lists[1:]:
        out = out.unionByName(part)
    return out


def register_survey(spark: SparkSession, named: DataFrame, view: str = "SQL_TABLE") -> None:
    """Keep the decoded survey open to SQL under the name ``view`` for the rest of the session."""
    named.createOrReplaceTempView(view)


TRAITS = ["anio", "provincia", "area", "genero", "grupo_edad", "nivel_de_instruccion", "etnia"]
#: The traits that each round still shows.
ROUNDS = [TRAITS, TRAITS[:5], TRAITS[:2]]
_MEASURES = [STATUS, "ingreso_laboral", "factor_expansion"]


def public_fields(survey: DataFrame) -> DataFrame:
    """Latest versions with the fields that may be published: ages in tens, incomes up to the outlier threshold."""
    latest = latest_versions(survey.select("id", "received_at", "edad", *(c for c in TRAITS if c != "grupo_edad"), *_MEASURES))
    income = F.when(F.col("ingreso_laboral") > OUTLIER_INCOME, F.lit(OUTLIER_INCOME)).otherwise(F.col("ingreso_laboral"))
    return latest.withColumn("grupo_edad", (F.floor(F.col("edad") / 10) * 10).cast("int")).withColumn(
        "ingreso_laboral", income.cast("int")).select(*TRAITS, *_MEASURES)


def release_rounds(records: DataFrame, k: int = 5) -> DataFrame:
    """For each combination of traits, its ``records`` and the round (``ronda``) that releases them.

    A round releases what at least ``k`` of the remaining records share in
    the traits it shows; NULL means withheld.  Windows run over combinations,
    of which a province and year has few, never over records.
    """
    cells = records.groupBy(*TRAITS).agg(F.count("*").alias("records")).withColumn("ronda", F.lit(None).cast("int"))
    for number, shown in enumerate(ROUNDS, start=1):
        left = F.sum(F.when(F.col("ronda").isNull(), F.col("records"))).over(Window.partitionBy(*shown))
        cells = cells.withColumn("_left", left).withColumn(
            "ronda", F.coalesce("ronda", F.when(F.col("_left") >= k, F.lit(number)))).drop("_left")
    return cells


def released_records(records: DataFrame, rounds: DataFrame) -> DataFrame:
    """The records that a round releases, with the traits that it shows."""
    cells = rounds.where("ronda IS NOT NULL").select("ronda", *(F.col(c).alias(f"_{c}") for c in TRAITS))
    joined = records.join(cells, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in TRAITS])
    shown = [F.when(F.col("ronda") <= sum(c in r for r in ROUNDS), F.col(c)).alias(c) for c in TRAITS]
    return joined.select("ronda", *shown, *_MEASURES)


def withheld_per_year(rounds: DataFrame) -> DataFrame:
    """Records of each year, and how many of them no round releases."""
    return rounds.groupBy("anio").agg(F.sum("records").alias("records"), F.sum(
        F.when(F.col("ronda").isNull(), F.col("records")).otherwise(0)).alias("withheld")).withColumn(
        "withheld_pct", percent(F.col("withheld"), F.col("records")))


_VALUES = ", ".join(_MEASURES)

RELEASE_PUBLIC_MICRODATA_SQL = f"""
WITH r AS (
  SELECT anio, provincia, area, genero, CAST(floor(edad / 10.0) * 10 AS INTEGER) AS grupo_edad, nivel_de_instruccion, etnia,
         condicion_actividad, factor_expansion,
         CASE WHEN ingreso_laboral > {OUTLIER_INCOME} THEN {OUTLIER_INCOME} ELSE ingreso_laboral END AS ingreso_laboral
  FROM ({LATEST_SQL})),
a AS (SELECT *, count(*) OVER (PARTITION BY {", ".join(ROUNDS[0])}) AS n1 FROM r),
b AS (SELECT *, count(*) OVER (PARTITION BY {", ".join(ROUNDS[1])}) AS n2 FROM a WHERE n1 < 5),
c AS (SELECT *, count(*) OVER (PARTITION BY {", ".join(ROUNDS[2])}) AS n3 FROM b WHERE n2 < 5)
SELECT 1 AS ronda, {", ".join(TRAITS)}, {_VALUES} FROM a WHERE n1 >= 5
UNION ALL SELECT 2, anio, provincia, area, genero, grupo_edad, NULL, NULL, {_VALUES} FROM b WHERE n2 >= 5
UNION ALL SELECT 3, anio, provincia, NULL, NULL, NULL, NULL, NULL, {_VALUES} FROM c WHERE n3 >= 5
"""
