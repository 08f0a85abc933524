"""How income is spread, and how far estimates from a sample can be trusted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborpulse.operators.distributions import gini, lorenz, median, median_deviation, value_steps
from laborpulse.operators.learning import NOT_REPORTED_INCOME
from laborpulse.operators.versions import latest_versions
from laborpulse.plans.decoding import LATEST_SQL
from laborpulse.plans.sqltext import in_list
from laborpulse.schema import UNEMPLOYED_STATUSES

STATUS, INCOME, WEIGHT = "condicion_actividad", "ingreso_laboral", "factor_expansion"
PLACE = ["anio", "provincia"]
RURAL, YOUNG = "2 - Rural", 30


def _unemployed():
    return F.trim(STATUS).isin(UNEMPLOYED_STATUSES)


def income_inequality_by_province(survey: DataFrame) -> DataFrame:
    """Gini coefficient of labour income, and the shares of the lowest 40% and the top 10%, per year and province.

    Uses latest versions with a province, a weight and a reported income of at
    least 0.  All three figures are NULL where nobody has an income above 0.
    """
    latest = latest_versions(survey.select("id", "received_at", *PLACE, INCOME, WEIGHT))
    kept = latest.where(F.col("provincia").isNotNull() & (F.col(WEIGHT) > 0) & (F.col(INCOME) >= 0) & (F.col(INCOME) != NOT_REPORTED_INCOME))
    return value_steps(kept, PLACE, INCOME, WEIGHT).groupBy(*PLACE).agg(
        F.sum("records").alias("records"), gini().alias("gini"), (100 * lorenz(0.4)).alias("bottom40_pct"), (100 * (1 - lorenz(0.9))).alias("top10_pct"))


INCOME_INEQUALITY_BY_PROVINCE_SQL = f"""
WITH kept AS (
  SELECT id, anio, provincia, ingreso_laboral::DOUBLE AS x, factor_expansion AS w FROM ({LATEST_SQL})
  WHERE provincia IS NOT NULL AND factor_expansion > 0 AND ingreso_laboral >= 0 AND ingreso_laboral <> {NOT_REPORTED_INCOME}),
pairs AS (
  SELECT a.anio, a.provincia, sum(a.w * b.w * abs(a.x - b.x)) AS apart
  FROM kept a JOIN kept b ON a.anio = b.anio AND a.provincia = b.provincia GROUP BY 1, 2),
points AS (
  SELECT anio, provincia, x, w, sum(w) OVER o AS weight, sum(w * x) OVER o AS amount, sum(w) OVER g AS total, sum(w * x) OVER g AS all_amount
  FROM kept WINDOW g AS (PARTITION BY anio, provincia), o AS (PARTITION BY anio, provincia ORDER BY x, id ROWS UNBOUNDED PRECEDING)),
heights AS (
  SELECT anio, provincia, count(*) AS records, max(total) AS total, max(all_amount) AS all_amount,
    arg_min(amount - (weight - 0.4 * total) * x, weight) FILTER (WHERE weight >= 0.4 * total) AS low,
    arg_min(amount - (weight - 0.9 * total) * x, weight) FILTER (WHERE weight >= 0.9 * total) AS high
  FROM points GROUP BY 1, 2)
SELECT anio, provincia, records, apart / NULLIF(2 * total * all_amount, 0) AS gini, 100 * low / NULLIF(all_amount, 0) AS bottom40_pct,
  100 * (1 - high / NULLIF(all_amount, 0)) AS top10_pct
FROM heights JOIN pairs USING (anio, provincia)
"""


def survey_sampling_errors(survey: DataFrame) -> DataFrame:
    """Unemployment, mean income and median income per year and province, each with its standard error.

    Uses latest versions with a province and a weight; incomes that weren't
    reported are left out.  The standard error is the spread of the estimate
    over samples of as many records drawn from these with replacement.  It is
    computed from sums of weights, not by drawing, so it is the same in every
    run.
    """
    latest = latest_versions(survey.select("id", "received_at", *PLACE, STATUS, INCOME, WEIGHT))
    kept = latest.where(F.col("provincia").isNotNull() & (F.col(WEIGHT) > 0))
    earners = kept.where(F.col(INCOME) != NOT_REPORTED_INCOME)

    def ratio(rows: DataFrame, value, measure: str) -> DataFrame:
        w, y = F.col(WEIGHT), value.cast("double")
        sums = rows.groupBy(*PLACE).agg(F.count("*").alias("records"), F.sum(w).alias("w"), F.sum(w * y).alias("wy"), F.sum(w * w).alias("ww"),
                                        F.sum(w * w * y).alias("wwy"), F.sum(w * w * y * y).alias("wwyy"))
        mean = F.col("wy") / F.col("w")
        square = F.col("wwyy") - 2 * mean * F.col("wwy") + mean * mean * F.col("ww")
        return sums.select(*PLACE, F.lit(measure).alias("measure"), "records", mean.alias("estimate"),
                           (F.sqrt(F.greatest(square, F.lit(0.0))) / F.col("w")).alias("standard_error"))

    steps = value_steps(earners, PLACE, INCOME, WEIGHT)
    middle = steps.groupBy(*PLACE).agg(F.sum("records").alias("records"), median().alias("estimate")).join(median_deviation(steps, PLACE), PLACE)
    out = (ratio(kept, F.when(_unemployed(), 100.0).otherwise(0.0), "unemployment_pct").union(ratio(earners, F.col(INCOME), "mean_income"))
           .union(middle.select(*PLACE, F.lit("median_income"), "records", "estimate", "deviation")))
    # Sums may differ in their last digits with the order of rows.
    return out.withColumn("standard_error", F.round("standard_error", 9))


SURVEY_ESTIMATES_SQL = f"""
WITH kept AS (
  SELECT *, factor_expansion AS w FROM ({LATEST_SQL}) WHERE provincia IS NOT NULL AND factor_expansion > 0),
earners AS (
  SELECT *, sum(w) OVER (PARTITION BY anio, provincia ORDER BY ingreso_laboral) / sum(w) OVER (PARTITION BY anio, provincia) AS reached
  FROM kept WHERE ingreso_laboral <> {NOT_REPORTED_INCOME})
SELECT anio, provincia, 'unemployment_pct' AS measure, count(*) AS records,
  100 * coalesce(sum(w) FILTER (WHERE trim(condicion_actividad) IN {in_list(UNEMPLOYED_STATUSES)}), 0) / sum(w) AS estimate FROM kept GROUP BY 1, 2
UNION ALL SELECT anio, provincia, 'mean_income', count(*), sum(w * ingreso_laboral) / sum(w) FROM earners GROUP BY 1, 2
UNION ALL SELECT anio, provincia, 'median_income', count(*), min(ingreso_laboral) FILTER (WHERE reached >= 0.5 - 1e-12) FROM earners GROUP BY 1, 2
"""


def _regress(y: np.ndarray, x: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, float]:
    """Fitted values of a regression with variances ``v``, and its sum of squared, scaled errors."""
    scale = 1 / np.sqrt(v)
    fitted = x @ np.linalg.lstsq(x * scale[:, None], y * scale, rcond=None)[0]
    return fitted, float((((y - fitted) * scale) ** 2).sum())


def borrow_strength(y: np.ndarray, x: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Areas' own values ``y``, with sampling variances ``v``, drawn towards a regression on ``x``.

    The areas' true values are taken to scatter around the regression with a
    variance s, so that the errors are as large as s and ``v`` together
    explain (Fay and Herriot's model).  The less certain an area's own value,
    the further it moves.
    """
    free = len(y) - x.shape[1]
    low, high = 0.0, 0.0
    if _regress(y, x, v)[1] > free:
        high = float(v.max())
        while _regress(y, x, v + high)[1] > free:
            low, high = high, 2 * high
        for _ in range(200):
            middle = (low + high) / 2
            if not low < middle < high:
                break
            low, high = (middle, high) if _regress(y, x, v + middle)[1] > free else (low, middle)
    return (high * y + v * _regress(y, x, v + high)[0]) / (high + v)


def canton_unemployment_estimates(survey: DataFrame) -> DataFrame:
    """Unemployment per canton and year, small samples supported by cantons of similar make-up.

    ``direct_pct`` is the canton's own weighted share.  ``estimate_pct`` draws
    it towards what the shares of rural and of young respondents suggest, the
    more so the smaller the sample.  Uses latest versions with a canton and a
    weight.  Both are equal in years with fewer than 4 cantons, or where all
    or none are unemployed.
    """
    latest = latest_versions(survey.select("id", "received_at", "anio", "canton", "area", "edad", STATUS, WEIGHT))
    w = F.col(WEIGHT)

    def weight(cond):
        return F.sum(F.when(cond, w).otherwise(0.0))

    cells = latest.where(F.col("canton").isNotNull() & (w > 0)).groupBy("anio", "canton").agg(
        F.count("*").alias("records"), F.sum(w).alias("total"), F.sum(w * w).alias("squares"), weight(_unemployed()).alias("out"),
        weight(F.col("area") == RURAL).alias("rural"), weight(F.col("edad") < YOUNG).alias("young"))

    def estimate(year: pd.DataFrame) -> pd.DataFrame:
        year = year.sort_values("canton")
        total = year["total"].to_numpy()
        y, share = year["out"].to_numpy() / total, year["out"].sum() / total.sum()
        found = y
        if len(year) >= 4 and 0 < share < 1:
            x = np.stack([np.ones(len(year)), year["rural"] / total, year["young"] / total], axis=1)
            found = borrow_strength(y, x, share * (1 - share) * year["squares"].to_numpy() / total**2)
        return year[["anio", "canton", "records"]].assign(direct_pct=100 * y, estimate_pct=100 * found)

    # A year has one row for each canton.
    return cells.groupBy("anio").applyInPandas(estimate, "anio int, canton int, records bigint, direct_pct double, estimate_pct double")


MIN_MONTHS, NEAREST = 24, 19


def _smoother(n: int) -> np.ndarray:
    """The matrix that turns n months into the values of lines fitted to the months around each."""
    out = np.zeros((n, n))
    for i in range(n):
        start = min(max(i - NEAREST // 2, 0), n - NEAREST)
        away = np.arange(start, start + NEAREST) - i
        weight = (1 - (np.abs(away) / np.abs(away).max()) ** 3) ** 3
        x = np.stack([np.ones(NEAREST), away], axis=1)
        out[i, start:start + NEAREST] = np.linalg.solve(x.T @ (x * weight[:, None]), (x * weight[:, None]).T)[0]
    return out


def seasonal_parts(y: np.ndarray, month: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Yearly pattern and trend of a monthly series of at least 24 months without gaps.

    The pattern is the mean of each calendar month after the trend is taken
    out, and the trend is a local line through the series after the pattern is
    taken out.  As both rules are linear, they are solved together.
    """
    same = (month[:, None] == month[None, :]).astype(float)
    same /= same.sum(axis=1, keepdims=True)
    first = np.unique(month, return_index=True)[1]
    pattern, trend = same - same[first].mean(axis=0), _smoother(len(y))
    season = np.linalg.solve(np.eye(len(y)) - pattern @ trend, pattern @ (y - trend @ y))
    return season, trend @ (y - season)


def seasonally_adjusted_unemployment(survey: DataFrame) -> DataFrame:
    """Monthly unemployment per province, also without its yearly pattern, and its trend.

    Uses latest versions with a province, a month and a weight.  Months
    without records are filled by a straight line for the computation and not
    returned.  Provinces with fewer than 24 months are left out.
    """
    latest = latest_versions(survey.select("id", "received_at", "anio", "mes", "provincia", STATUS, WEIGHT))
    w = F.col(WEIGHT)
    months = latest.where(F.col("mes").between(1, 12) & F.col("provincia").isNotNull() & (w > 0)).groupBy("provincia", "anio", "mes").agg(
        (100 * F.sum(F.when(_unemployed(), w).otherwise(0.0)) / F.sum(w)).alias("unemployment_pct"))

    def adjust(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["anio", "mes"])
        at, y = (12 * rows["anio"] + rows["mes"] - 1).to_numpy(), rows["unemployment_pct"].to_numpy()
        every = np.arange(at[0], at[-1] + 1)
        if len(every) < MIN_MONTHS:
            return rows.head(0).assign(adjusted_pct=0.0, trend_pct=0.0)
        season, trend = seasonal_parts(np.interp(every, at, y), every % 12)
        return rows.assign(adjusted_pct=y - season[at - at[0]], trend_pct=trend[at - at[0]])

    # A province has one row for each month.
    return months.groupBy("provincia").applyInPandas(
        lambda rows: adjust(rows)[["provincia", "anio", "mes", "unemployment_pct", "adjusted_pct", "trend_pct"]],
        "provincia int, anio int, mes int, unemployment_pct double, adjusted_pct double, trend_pct double")
