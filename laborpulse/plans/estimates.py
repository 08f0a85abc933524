"""Weighted estimates for publication: unemployment as first and later seen,
the informal sector, and the earnings equation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborpulse.functions.columns import percent
from laborpulse.operators.learning import NOT_REPORTED_INCOME
from laborpulse.operators.lookups import sized_broadcast
from laborpulse.operators.versions import latest_versions
from laborpulse.plans.decoding import LATEST_SQL
from laborpulse.plans.sqltext import in_list, quote
from laborpulse.plans.waves import delivery_deadline
from laborpulse.schema import INFORMAL_SECTOR, UNEMPLOYED_STATUSES, WOMAN

STATUS, INCOME, WEIGHT = "condicion_actividad", "ingreso_laboral", "factor_expansion"
VINTAGE_DAYS = (30, 90, 180, 365)


def unemployment_rate_vintages(survey: DataFrame, days: Sequence[int] = VINTAGE_DAYS) -> DataFrame:
    """Each wave's unemployment rate as known some days after its month ended.

    A vintage holds the latest version of each record among the rows received
    by then; ``final_pct`` uses every row.  All vintages come from one
    aggregate per record, so the survey is read and shuffled once.  Rows
    whose month isn't 1 to 12 are left out.
    """
    rows = survey.where(F.col("mes").between(1, 12)).select(
        "anio", "mes", "id", "received_at", WEIGHT, F.trim(STATUS).isin(UNEMPLOYED_STATUSES).alias("_out"))
    version = F.struct("received_at", "_out", WEIGHT)
    seen = [F.max(F.when(F.col("received_at") <= delivery_deadline(d), version)).alias(f"_v{d}") for d in days]
    records = rows.groupBy("anio", "mes", "id").agg(*seen, F.max(version).alias("_all"))

    def rate(v: str):
        weight = F.col(f"{v}.{WEIGHT}")
        return percent(F.coalesce(F.sum(F.when(F.col(f"{v}._out"), weight)), F.lit(0.0)), F.sum(weight))

    vintages = [F.struct(F.lit(int(d)).alias("days"), F.count(f"_v{d}").alias("records"),
                         rate(f"_v{d}").alias("unemployment_pct")) for d in days]
    waves = records.groupBy("anio", "mes").agg(F.array(*vintages).alias("_vintages"), rate("_all").alias("final_pct"))
    return (waves.select("anio", "mes", F.inline("_vintages"), "final_pct").where("records > 0")
            .select("anio", "mes", "days", "records", "unemployment_pct", "final_pct"))


_RATE_SQL = "100.0::DOUBLE * coalesce(sum(v.f) FILTER (WHERE v.u), 0) / NULLIF(sum(v.f), 0)"

UNEMPLOYMENT_RATE_VINTAGES_SQL = f"""
WITH vintages AS (SELECT unnest([-1, {", ".join(map(str, VINTAGE_DAYS))}])::INTEGER AS days),
records AS (
  SELECT anio, mes, days, id, arg_max(struct_pack(
    u := trim(condicion_actividad) IN {in_list(UNEMPLOYED_STATUSES)}, f := factor_expansion), received_at) AS v
  FROM (SELECT * FROM survey_records WHERE mes BETWEEN 1 AND 12), vintages
  WHERE days < 0 OR received_at <= (make_date(anio, mes, 1) + INTERVAL 1 MONTH + to_days(days))::TIMESTAMP AT TIME ZONE 'UTC'
  GROUP BY 1, 2, 3, 4),
rates AS (SELECT anio, mes, days, count(*) AS records, {_RATE_SQL} AS pct FROM records GROUP BY 1, 2, 3)
SELECT r.anio, r.mes, r.days, r.records, r.pct AS unemployment_pct, a.pct AS final_pct
FROM rates r JOIN rates a ON r.anio = a.anio AND r.mes = a.mes AND a.days < 0 WHERE r.days >= 0
"""


def informal_sector_share_by_province(survey: DataFrame, provinces: DataFrame) -> DataFrame:
    """Weighted share of the employed who work in the informal sector, per year and province.

    Uses latest versions.  Everyone but the two unemployed statuses is
    employed; a missing sector counts as employed, not as informal.  Records
    without a weight or a known province are left out.
    """
    latest = latest_versions(survey.select("id", "received_at", "anio", "provincia", STATUS, "sectorizacion", WEIGHT))
    unemployed = F.coalesce(F.trim(STATUS).isin(UNEMPLOYED_STATUSES), F.lit(False))
    employed = latest.where(~unemployed & F.col(WEIGHT).isNotNull())
    cells = employed.groupBy("anio", "provincia").agg(
        F.sum(WEIGHT).alias("employed"),
        F.sum(F.when(F.trim("sectorizacion") == INFORMAL_SECTOR, F.col(WEIGHT)).otherwise(0.0)).alias("_informal"))
    lookup = sized_broadcast(provinces)
    return cells.join(lookup, cells["provincia"] == lookup["codigoprov"]).select(
        "anio", "provincia", "nombreprov", "employed", percent(F.col("_informal"), F.col("employed")).alias("informal_pct"))


INFORMAL_SECTOR_SHARE_BY_PROVINCE_SQL = f"""
SELECT s.anio, s.provincia, p.nombreprov, sum(s.factor_expansion) AS employed,
  100.0::DOUBLE * coalesce(sum(s.factor_expansion) FILTER (WHERE trim(s.sectorizacion) = {quote(INFORMAL_SECTOR)}), 0)
    / NULLIF(sum(s.factor_expansion), 0) AS informal_pct
FROM ({LATEST_SQL}) s JOIN provinces p ON s.provincia = p.codigoprov
WHERE s.factor_expansion IS NOT NULL AND coalesce(trim(s.condicion_actividad) NOT IN {in_list(UNEMPLOYED_STATUSES)}, true)
GROUP BY 1, 2, 3
"""

#: Fields with an indicator for each value but the smallest.
EARNINGS_CATEGORIES = ("anio", "nivel_de_instruccion", "rama_actividad")


def earnings_equation(records: DataFrame) -> DataFrame:
    """How log income depends on age, gender, year, education and industry, each with the others held equal.

    Weighted least squares over ``records`` (latest versions) with a reported
    income, a weight and no missing field.  Records that agree in all terms
    are first reduced to their weighted mean, which leaves the solution as it
    is, so the fit reads a table that hardly grows with the survey.

    Returns one row per term: ``term``, ``value`` (of an indicator),
    ``coefficient`` and ``records`` for which the term isn't 0; no rows if no
    record is left.
    """
    income, weight = F.col(INCOME), F.col(WEIGHT)
    kept = records.where((income > 0) & (income != NOT_REPORTED_INCOME) & (weight > 0)).dropna(
        subset=["anio", "edad", "genero", "nivel_de_instruccion", "rama_actividad"])
    woman = (F.lower(F.trim("genero")) == WOMAN.lower()).cast("int").alias("mujer")
    cells = kept.groupBy("edad", woman, *EARNINGS_CATEGORIES).agg(
        F.count("*").alias("records"), F.sum(weight).alias("weight"),
        (F.sum(weight * F.log(income)) / F.sum(weight)).alias("label")).persist(StorageLevel.MEMORY_AND_DISK)

    def use(term: str, value, used) -> Column:
        return F.struct(F.lit(term).alias("term"), value.cast("string").alias("value"), F.when(used, F.col("records")).otherwise(0).alias("n"))

    nothing, aged = F.lit(None), F.col("edad") != 0
    uses = F.array(use("constante", nothing, F.lit(True)), use("edad", nothing, aged), use("edad2", nothing, aged),
                   use("mujer", nothing, F.col("mujer") == 1), *(use(c, F.col(c), F.lit(True)) for c in EARNINGS_CATEGORIES))
    # One row per term: years, education levels and industries are few.
    counts = {(r["term"], r["value"]): r["n"] for r in
              cells.select(F.inline(uses)).groupBy("term", "value").agg(F.sum("n").alias("n")).collect()}
    terms = [("edad", None), ("edad2", None), ("mujer", None)]
    features = [F.col("edad"), F.col("edad") * F.col("edad"), F.col("mujer")]
    for c in EARNINGS_CATEGORIES:
        values = sorted((v for term, v in counts if term == c), key=int if c == "anio" else None)
        terms += [(c, v) for v in values[1:]]
        features += [F.col(c).cast("string") == v for v in values[1:]]
    found = []
    if counts:
        data = cells.select("label", "weight", array_to_vector(F.array(*(f.cast("double") for f in features))).alias("features"))
        model = LinearRegression(weightCol="weight", regParam=0.0, solver="normal", tol=1e-12, maxIter=1000).fit(data)
        fitted = [float(model.intercept), *(float(x) for x in model.coefficients)]
        found = [(t, v, x, counts[t, v]) for (t, v), x in zip([("constante", None), *terms], fitted)]
    cells.unpersist()
    return records.sparkSession.createDataFrame(found, "term string, value string, coefficient double, records bigint")
