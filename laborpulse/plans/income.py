"""Income distribution: quantiles, medians, outliers, weighted means and
the gender gap, plus the approximate distinct-record count per province.

Quantiles and distinct counts use Spark's mergeable sketches
(``percentile_approx``, ``approx_count_distinct``), which aggregate
partially inside each task, so a province or status holding a large share
of all rows never has to be gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborpulse.operators.lookups import decode
from laborpulse.operators.versions import latest_versions
from laborpulse.plans.decoding import LATEST_SQL
from laborpulse.operators.learning import NOT_REPORTED_INCOME
from laborpulse.plans.sqltext import in_list, quote
from laborpulse.schema import EMPLOYED_STATUSES, MAN, OUTLIER_INCOME, WOMAN

STATUS = "condicion_actividad"
INCOME = "ingreso_laboral"
# Rank accuracy of the quantile sketch: 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def income_quantiles_by_status(survey: DataFrame) -> DataFrame:
    """Approximate quartiles and median of income per status."""
    q = F.percentile_approx(INCOME, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    out = (survey.where(F.col(INCOME).isNotNull())
           .groupBy(STATUS).agg(F.count(INCOME).alias("n"), q.alias("_q")))
    return out.select(STATUS, "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"))


def median_income_by_province(survey: DataFrame, provinces: DataFrame) -> DataFrame:
    """Approximate median income per province name (known provinces)."""
    named = decode(survey.where(F.col(INCOME).isNotNull()), provinces, "provincia", "codigoprov")
    return named.groupBy("nombreprov").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(INCOME, 0.5, QUANTILE_ACCURACY).alias("median"))


def approx_distinct_ids_by_province(survey: DataFrame) -> DataFrame:
    """Rows and estimated distinct record ids per province code."""
    return survey.groupBy("provincia").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", DISTINCT_RSD).alias("distinct_ids"))


def income_outlier_records(survey: DataFrame, threshold: int = OUTLIER_INCOME) -> DataFrame:
    """Every row with income above ``threshold``, repeats listed each time."""
    return (survey.where(F.col(INCOME) > threshold)
            .select("id", "received_at", "anio", "mes", "provincia", STATUS, INCOME))


INCOME_OUTLIER_RECORDS_SQL = f"""
SELECT id, received_at, anio, mes, provincia, condicion_actividad, ingreso_laboral
FROM survey_records WHERE ingreso_laboral > {OUTLIER_INCOME}
"""


def weighted_mean_income_by_province(survey: DataFrame, provinces: DataFrame) -> DataFrame:
    """Weighted mean income per province name on the latest record versions."""
    latest = latest_versions(survey.select("id", "received_at", "provincia", INCOME, "factor_expansion")).where(
        F.col(INCOME).isNotNull() & F.col("factor_expansion").isNotNull())
    named = decode(latest, provinces, "provincia", "codigoprov")
    w = F.col("factor_expansion")
    return named.groupBy("nombreprov").agg(
        F.try_divide(F.sum(w * F.col(INCOME)), F.sum(w)).alias("mean_income"),
        F.count(F.lit(1)).alias("records"))


WEIGHTED_MEAN_INCOME_BY_PROVINCE_SQL = f"""
SELECT p.nombreprov, sum(l.factor_expansion * l.ingreso_laboral) / sum(l.factor_expansion) AS mean_income,
       count(*) AS records
FROM ({LATEST_SQL}) l JOIN provinces p ON l.provincia = p.codigoprov
WHERE l.ingreso_laboral IS NOT NULL AND l.factor_expansion IS NOT NULL
GROUP BY 1
"""


def gender_income_gap_by_year(survey: DataFrame) -> DataFrame:
    """Per year: mean income of men and of women and the gap in percent.

    Every year of the survey has a row; other gender values are left out
    of the means.  ``gap_pct = 100 * (mean_men - mean_women) / mean_men``;
    NULL when a mean is missing or the men's mean is 0.
    """
    genero = F.col("genero")
    out = (survey.groupBy("anio")
           .agg(F.avg(F.when(genero == MAN, F.col(INCOME))).alias("mean_men"),
                F.avg(F.when(genero == WOMAN, F.col(INCOME))).alias("mean_women")))
    gap = F.try_divide(F.lit(100.0) * (F.col("mean_men") - F.col("mean_women")), F.col("mean_men"))
    return out.withColumn("gap_pct", gap)


GENDER_INCOME_GAP_BY_YEAR_SQL = f"""
SELECT anio, mean_men, mean_women,
       100.0::DOUBLE * (mean_men - mean_women) / NULLIF(mean_men, 0) AS gap_pct
FROM (SELECT anio,
             avg(ingreso_laboral) FILTER (WHERE genero = {quote(MAN)}) AS mean_men,
             avg(ingreso_laboral) FILTER (WHERE genero = {quote(WOMAN)}) AS mean_women
      FROM survey_records GROUP BY 1)
"""


def income_deciles_by_year(survey: DataFrame) -> DataFrame:
    """Weighted income deciles of the employed per year (latest versions).

    Records in an employed status with a reported income (not NULL, below
    the not-reported code) and a positive weight count.  Decile k is the
    smallest income whose cumulative weight reaches k tenths of the year's
    weight.  Weights are first summed per (year, income), a table bounded
    by the distinct incomes rather than the rows, and the running total is
    a window over that small table.
    """
    latest = latest_versions(survey.select("id", "received_at", "anio", STATUS, INCOME, "factor_expansion"))
    used = latest.where(F.col(STATUS).isin(EMPLOYED_STATUSES) & F.col(INCOME).isNotNull()
                        & (F.col(INCOME) < NOT_REPORTED_INCOME) & (F.col("factor_expansion") > 0))
    cells = used.groupBy("anio", INCOME).agg(F.sum("factor_expansion").alias("w"),
                                             F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("anio").orderBy(INCOME).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("anio")
    cum = (cells.withColumn("cum", F.sum("w").over(running))
           .withColumn("total", F.sum("w").over(whole)))
    per_year = cum.groupBy("anio").agg(
        F.sum("n").alias("records"),
        *[F.min(F.when(F.col("cum") * 10 >= F.col("total") * k, F.col(INCOME))).alias(f"d{k}")
          for k in range(1, 10)])
    deciles = F.array(*[F.struct(F.lit(k).alias("decile"), F.col(f"d{k}").alias("income"))
                        for k in range(1, 10)])
    return per_year.select("anio", F.inline(deciles), "records")


INCOME_DECILES_BY_YEAR_SQL = f"""
WITH l AS ({LATEST_SQL}),
cells AS (
  SELECT anio, ingreso_laboral, sum(factor_expansion) AS w, count(*) AS n FROM l
  WHERE condicion_actividad IN {in_list(EMPLOYED_STATUSES)} AND ingreso_laboral IS NOT NULL
    AND ingreso_laboral < {NOT_REPORTED_INCOME} AND factor_expansion > 0
  GROUP BY 1, 2),
cum AS (
  SELECT *, sum(w) OVER (PARTITION BY anio ORDER BY ingreso_laboral
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
         sum(w) OVER (PARTITION BY anio) AS total FROM cells),
deciles AS (SELECT range AS decile FROM range(1, 10))
SELECT y.anio, CAST(d.decile AS INTEGER) AS decile,
       (SELECT min(ingreso_laboral) FROM cum WHERE cum.anio = y.anio AND c * 10 >= total * d.decile) AS income,
       y.records
FROM (SELECT anio, sum(n) AS records FROM cells GROUP BY 1) y, deciles d
"""
