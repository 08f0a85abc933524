"""Employment cohorts: statuses, cohort sizes, education rankings, incomes.

Every delivered row counts (repeats and revisions included) and labels are
compared exactly.  Figures are unweighted sample counts and means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborpulse.operators.cohorts import cohort_sizes as _cohort_sizes
from laborpulse.operators.cohorts import shares, summarize
from laborpulse.functions.columns import percent
from laborpulse.operators.frequencies import distinct_values, frequencies
from laborpulse.operators.summaries import mean, row_count
from laborpulse.plans.sqltext import in_list, quote
from laborpulse.schema import ADEQUATE, COHORTS, HIDDEN_UNEMPLOYED, INCOME_BANDS, OTHER_NOT_FULL

STATUS = "condicion_actividad"
EDUCATION = "nivel_de_instruccion"
INCOME = "ingreso_laboral"


def status_values(survey: DataFrame) -> DataFrame:
    """Distinct employment statuses, NULL and spelling variants included."""
    return distinct_values(survey, STATUS)


STATUS_VALUES_SQL = "SELECT DISTINCT condicion_actividad FROM survey_records"


def cohort_sizes(survey: DataFrame) -> DataFrame:
    """Rows in each of the six named cohorts; an empty cohort gives 0."""
    return _cohort_sizes(survey, STATUS, COHORTS)


COHORT_SIZES_SQL = f"""
WITH cohorts(condicion_actividad) AS (VALUES {", ".join(f"({quote(c)})" for c in COHORTS)})
SELECT c.condicion_actividad, count(s.condicion_actividad) AS count
FROM cohorts c LEFT JOIN survey_records s ON s.condicion_actividad = c.condicion_actividad
GROUP BY c.condicion_actividad
"""


def education_values(survey: DataFrame) -> DataFrame:
    """Distinct education levels, NULL included."""
    return distinct_values(survey, EDUCATION)


EDUCATION_VALUES_SQL = "SELECT DISTINCT nivel_de_instruccion FROM survey_records"


def education_by_cohort(survey: DataFrame, ordered: bool = True) -> DataFrame:
    """Education levels ranked by rows within each of the six cohorts.

    One two-key aggregate serves all six cohorts.  Ordered by cohort, count
    descending, then level ascending with NULL first.
    """
    counts = frequencies(survey.where(F.col(STATUS).isin(COHORTS)), [STATUS, EDUCATION])
    if not ordered:
        return counts
    return counts.orderBy(F.col(STATUS).asc_nulls_first(), F.col("count").desc(),
                          F.col(EDUCATION).asc_nulls_first())


EDUCATION_BY_COHORT_SQL = f"""
SELECT condicion_actividad, nivel_de_instruccion, count(*) AS count
FROM survey_records WHERE condicion_actividad IN {in_list(COHORTS)}
GROUP BY condicion_actividad, nivel_de_instruccion
ORDER BY condicion_actividad NULLS FIRST, count DESC, nivel_de_instruccion NULLS FIRST
"""


def adequate_min_income(survey: DataFrame) -> DataFrame:
    """Lowest income among the adequately employed (NULL if none)."""
    return summarize(survey, F.col(STATUS) == ADEQUATE, min_income=F.min(INCOME))


ADEQUATE_MIN_INCOME_SQL = f"""
SELECT min(ingreso_laboral) AS min_income FROM survey_records
WHERE condicion_actividad = {quote(ADEQUATE)}
"""


def adequate_max_income(survey: DataFrame) -> DataFrame:
    """Highest income among the adequately employed (NULL if none)."""
    return summarize(survey, F.col(STATUS) == ADEQUATE, max_income=F.max(INCOME))


ADEQUATE_MAX_INCOME_SQL = f"""
SELECT max(ingreso_laboral) AS max_income FROM survey_records
WHERE condicion_actividad = {quote(ADEQUATE)}
"""


def other_max_income(survey: DataFrame) -> DataFrame:
    """Highest income in the other-non-full-employment cohort."""
    return summarize(survey, F.col(STATUS) == OTHER_NOT_FULL, max_income=F.max(INCOME))


OTHER_MAX_INCOME_SQL = f"""
SELECT max(ingreso_laboral) AS max_income FROM survey_records
WHERE condicion_actividad = {quote(OTHER_NOT_FULL)}
"""


def adequate_avg_income(survey: DataFrame) -> DataFrame:
    """Unweighted mean income of the adequately employed (NULL if none)."""
    return summarize(survey, F.col(STATUS) == ADEQUATE, avg_income=mean(survey, INCOME))


ADEQUATE_AVG_INCOME_SQL = f"""
SELECT avg(ingreso_laboral) AS avg_income FROM survey_records
WHERE condicion_actividad = {quote(ADEQUATE)}
"""


def adequate_income_shares(survey: DataFrame) -> DataFrame:
    """Percentages of the adequately employed by income band.

    The denominator is every adequate row, missing income included, and
    exactly 1000 is in neither of the first two bands, so the shares need
    not add to 100.  ``pct_eq_null`` compares income with NULL using ``=``,
    which is never true, and is therefore always 0; ``pct_missing`` is the
    share with no income.  An empty cohort gives NULL everywhere.
    """
    income = F.col(INCOME)
    low, high, outlier = INCOME_BANDS
    return shares(survey, F.col(STATUS) == ADEQUATE, {
        "pct_gt_1000": income > low,
        "pct_lt_1000": income < low,
        "pct_eq_null": income == F.lit(None),
        "pct_gt_10000": income > high,
        "pct_gt_147000": income > outlier,
        "pct_missing": income.isNull(),
    })


def _pct(cond: str, den: str = "count(*)") -> str:
    flt = f" FILTER (WHERE {cond})" if cond else ""
    return f"100.0::DOUBLE * count(*){flt} / NULLIF({den}, 0)"


ADEQUATE_INCOME_SHARES_SQL = f"""
SELECT {_pct("ingreso_laboral > 1000")} AS pct_gt_1000,
       {_pct("ingreso_laboral < 1000")} AS pct_lt_1000,
       {_pct("ingreso_laboral = NULL")} AS pct_eq_null,
       {_pct("ingreso_laboral > 10000")} AS pct_gt_10000,
       {_pct("ingreso_laboral > 147000")} AS pct_gt_147000,
       {_pct("ingreso_laboral IS NULL")} AS pct_missing
FROM survey_records WHERE condicion_actividad = {quote(ADEQUATE)}
"""


def hidden_missing_share(survey: DataFrame) -> DataFrame:
    """Missing-income share of the hidden unemployed, two ways.

    ``pct_as_written`` compares income with NULL using ``=``, which is never
    true, and divides by the size of the adequate cohort, so it is always 0
    (or NULL without adequate rows); ``pct_missing`` uses ``IS NULL`` and
    divides by the hidden cohort itself.
    """
    hidden = F.col(STATUS) == HIDDEN_UNEMPLOYED
    adequate = F.col(STATUS) == ADEQUATE
    income = F.col(INCOME)
    return survey.where(hidden | adequate).agg(
        percent(row_count(survey, hidden & (income == F.lit(None))), row_count(survey, adequate)).alias("pct_as_written"),
        percent(row_count(survey, hidden & income.isNull()), row_count(survey, hidden)).alias("pct_missing"),
    )


HIDDEN_MISSING_SHARE_SQL = f"""
SELECT 100.0::DOUBLE * count(*) FILTER (WHERE condicion_actividad = {quote(HIDDEN_UNEMPLOYED)} AND ingreso_laboral = NULL)
         / NULLIF(count(*) FILTER (WHERE condicion_actividad = {quote(ADEQUATE)}), 0) AS pct_as_written,
       100.0::DOUBLE * count(*) FILTER (WHERE condicion_actividad = {quote(HIDDEN_UNEMPLOYED)} AND ingreso_laboral IS NULL)
         / NULLIF(count(*) FILTER (WHERE condicion_actividad = {quote(HIDDEN_UNEMPLOYED)}), 0) AS pct_missing
FROM survey_records
"""
