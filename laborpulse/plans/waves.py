"""Survey waves (year and month): coverage, status shares, population
estimates, late deliveries and the province/canton roll-up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborpulse.functions.columns import percent
from laborpulse.operators.lookups import attach_names, sized_broadcast
from laborpulse.operators.versions import latest_versions
from laborpulse.plans.decoding import LATEST_SQL
from laborpulse.plans.sqltext import in_list, quote
from laborpulse.schema import ADEQUATE, EMPLOYED_STATUSES, UNDEREMPLOYED_STATUSES, UNEMPLOYED_STATUSES

STATUS = "condicion_actividad"


def wave_coverage(survey: DataFrame, months: DataFrame) -> DataFrame:
    """Per (anio, mes): rows, distinct records, provinces reported, month name."""
    # Rows are first reduced to one per record; its provinces are few, and so are a wave's.
    records = survey.groupBy("anio", "mes", "id").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("provincia").alias("seen"))
    counts = records.groupBy("anio", "mes").agg(
        F.sum("n").alias("rows"), F.count("id").alias("records"),
        F.size(F.array_distinct(F.flatten(F.collect_set("seen")))).cast("long").alias("provinces"))
    lk = sized_broadcast(months)
    joined = counts.join(lk, counts["mes"] == lk["idmes"], "left")
    return joined.select(counts["anio"], counts["mes"], lk["nombreMes"],
                         counts["rows"], counts["records"], counts["provinces"])


WAVE_COVERAGE_SQL = """
SELECT s.anio, s.mes, m.nombreMes, s.rows, s.records, s.provinces FROM (
  SELECT anio, mes, count(*) AS rows, count(DISTINCT id) AS records,
         count(DISTINCT provincia) AS provinces
  FROM survey_records GROUP BY 1, 2) s
LEFT JOIN months m ON s.mes = m.idmes
"""


def status_shares_by_wave(survey: DataFrame) -> DataFrame:
    """Share of each wave's records (latest versions) in each status.

    The window runs over the aggregated table (one row per wave and
    status), never over raw rows.
    """
    # Only the columns used travel through the shuffle of the latest-version step.
    latest = latest_versions(survey.select("id", "received_at", "anio", "mes", STATUS))
    counts = latest.groupBy("anio", "mes", STATUS).agg(F.count(F.lit(1)).alias("records"))
    wave_total = F.sum("records").over(Window.partitionBy("anio", "mes"))
    return counts.withColumn("pct", percent(F.col("records"), wave_total))


STATUS_SHARES_BY_WAVE_SQL = f"""
SELECT anio, mes, condicion_actividad, count(*) AS records,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY anio, mes) AS pct
FROM ({LATEST_SQL}) GROUP BY 1, 2, 3
"""


def weighted_status_totals(survey: DataFrame) -> DataFrame:
    """Population estimate per (anio, status): the sum of sampling weights.

    Uses the latest version of each record; NULL weights are ignored.
    """
    latest = latest_versions(survey.select("id", "received_at", "anio", STATUS, "factor_expansion"))
    return (latest.groupBy("anio", STATUS)
            .agg(F.sum("factor_expansion").alias("population"),
                 F.count(F.lit(1)).alias("records")))


WEIGHTED_STATUS_TOTALS_SQL = f"""
SELECT anio, condicion_actividad, sum(factor_expansion) AS population, count(*) AS records
FROM ({LATEST_SQL}) GROUP BY 1, 2
"""


def delivery_deadline(days: int) -> Column:
    """The instant ``days`` after a wave's month has ended.

    A month ends at the first instant (UTC) of the next one.  The deadline
    is computed from day numbers, so it does not depend on the session time zone.
    """
    month_end = F.add_months(F.make_date(F.col("anio"), F.col("mes"), F.lit(1)), 1)
    return F.timestamp_seconds((F.unix_date(month_end) + F.lit(int(days))).cast("bigint") * 86400)


def late_deliveries_by_wave(survey: DataFrame, grace_days: int = 60) -> DataFrame:
    """Rows per wave delivered more than ``grace_days`` after the month ended."""
    valid = survey.where(F.col("mes").between(1, 12))
    out = valid.groupBy("anio", "mes").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("received_at") > delivery_deadline(grace_days)).alias("late_rows"))
    return out.withColumn("late_pct", percent(F.col("late_rows"), F.col("rows")))


def late_deliveries_sql(grace_days: int = 60) -> str:
    return f"""
SELECT anio, mes, count(*) AS rows,
  count(*) FILTER (WHERE received_at > (make_date(anio, mes, 1) + INTERVAL 1 MONTH
                                        + INTERVAL {int(grace_days)} DAY)::TIMESTAMP AT TIME ZONE 'UTC') AS late_rows,
  100.0::DOUBLE * count(*) FILTER (WHERE received_at > (make_date(anio, mes, 1) + INTERVAL 1 MONTH
                                        + INTERVAL {int(grace_days)} DAY)::TIMESTAMP AT TIME ZONE 'UTC') / count(*) AS late_pct
FROM survey_records WHERE mes BETWEEN 1 AND 12 GROUP BY 1, 2
"""


LATE_DELIVERIES_BY_WAVE_SQL = late_deliveries_sql(60)


def province_canton_rollup(survey: DataFrame) -> DataFrame:
    """Rows per (province, canton), province subtotals and a grand total.

    Spark's ROLLUP computes all three levels from one partial aggregate;
    ``grouping()`` tells a subtotal apart from a NULL code.
    """
    out = survey.rollup("provincia", "canton").agg(
        F.count(F.lit(1)).alias("rows"),
        F.grouping("provincia").alias("_gp"), F.grouping("canton").alias("_gc"))
    level = (F.when(F.col("_gp") == 1, F.lit("total"))
             .when(F.col("_gc") == 1, F.lit("province"))
             .otherwise(F.lit("canton")))
    return out.select(level.alias("level"), "provincia", "canton", "rows")


PROVINCE_CANTON_ROLLUP_SQL = """
SELECT CASE WHEN grouping(provincia) = 1 THEN 'total'
            WHEN grouping(canton) = 1 THEN 'province' ELSE 'canton' END AS level,
       provincia, canton, count(*) AS rows
FROM survey_records GROUP BY ROLLUP (provincia, canton)
"""


def wave_status_counts(survey: DataFrame) -> DataFrame:
    """Records (latest versions) per wave and status."""
    latest = latest_versions(survey.select("id", "received_at", "anio", "mes", STATUS))
    return latest.groupBy("anio", "mes", STATUS).agg(F.count(F.lit(1)).alias("records"))


WAVE_STATUS_COUNTS_SQL = f"""
SELECT anio, mes, condicion_actividad, count(*) AS records
FROM ({LATEST_SQL}) GROUP BY 1, 2, 3
"""


def employment_rate_by_wave(survey: DataFrame) -> DataFrame:
    """The survey's headline rates per wave, weighted by the sampling weight.

    Every record (latest version) belongs to the labour force.  Employed
    means one of the six employed statuses, unemployed one of the two
    unemployed ones; status text is compared exactly, so a spelling variant
    counts in the labour force only.  Records without a weight are left
    out of the weighted figures; ``records`` counts every record.
    """
    latest = latest_versions(survey.select("id", "received_at", "anio", "mes", STATUS, "factor_expansion"))
    w = F.col("factor_expansion")
    status = F.col(STATUS)
    out = latest.groupBy("anio", "mes").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(w).alias("labour_force"),
        F.sum(F.when(status.isin(EMPLOYED_STATUSES), w)).alias("_employed"),
        F.sum(F.when(status == ADEQUATE, w)).alias("_adequate"),
        F.sum(F.when(status.isin(UNEMPLOYED_STATUSES), w)).alias("_unemployed"))
    return out.select(
        "anio", "mes", "records", "labour_force",
        percent(F.coalesce(F.col("_employed"), F.lit(0.0)), F.col("labour_force")).alias("employed_pct"),
        percent(F.coalesce(F.col("_adequate"), F.lit(0.0)), F.col("labour_force")).alias("adequate_pct"),
        percent(F.coalesce(F.col("_unemployed"), F.lit(0.0)), F.col("labour_force")).alias("unemployed_pct"))


EMPLOYMENT_RATE_BY_WAVE_SQL = f"""
SELECT anio, mes, count(*) AS records, sum(factor_expansion) AS labour_force,
  100.0::DOUBLE * coalesce(sum(factor_expansion) FILTER (WHERE condicion_actividad IN {in_list(EMPLOYED_STATUSES)}), 0)
    / NULLIF(sum(factor_expansion), 0) AS employed_pct,
  100.0::DOUBLE * coalesce(sum(factor_expansion) FILTER (WHERE condicion_actividad = {quote(ADEQUATE)}), 0)
    / NULLIF(sum(factor_expansion), 0) AS adequate_pct,
  100.0::DOUBLE * coalesce(sum(factor_expansion) FILTER (WHERE condicion_actividad IN {in_list(UNEMPLOYED_STATUSES)}), 0)
    / NULLIF(sum(factor_expansion), 0) AS unemployed_pct
FROM ({LATEST_SQL}) GROUP BY 1, 2
"""


def canton_ranking(survey: DataFrame, cantons: DataFrame) -> DataFrame:
    """Cantons ranked by rows within each province, with their names.

    Keyed by canton code, because several cantons share a name; a code with
    no lookup row keeps a NULL name.  The window runs over the aggregated
    (province, canton) counts, never over raw rows.
    """
    counts = survey.groupBy("provincia", "canton").agg(F.count(F.lit(1)).alias("rows"))
    named = attach_names(counts, cantons, "canton", "idcanton")
    w = Window.partitionBy("provincia").orderBy(F.col("rows").desc(), F.col("canton").asc_nulls_first())
    return named.select("provincia", "canton", "nombrecanton", "rows",
                        F.row_number().over(w).cast("int").alias("rank"))


CANTON_RANKING_SQL = """
SELECT s.provincia, s.canton, c.nombrecanton, s.rows,
       CAST(row_number() OVER (PARTITION BY s.provincia ORDER BY s.rows DESC, s.canton NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT provincia, canton, count(*) AS rows FROM survey_records GROUP BY 1, 2) s
LEFT JOIN cantons c ON s.canton = c.idcanton
"""


def underemployment_by_education(survey: DataFrame) -> DataFrame:
    """Weighted underemployment rate per year and education level.

    Underemployed means underemployed by working time or by income
    (statuses 2 and 3); the rate is their share of the weighted labour
    force (every latest record with a weight) in each cell.
    """
    latest = latest_versions(survey.select("id", "received_at", "anio", "nivel_de_instruccion", STATUS,
                                           "factor_expansion"))
    w = F.col("factor_expansion")
    out = latest.groupBy("anio", "nivel_de_instruccion").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(w).alias("labour_force"),
        F.sum(F.when(F.col(STATUS).isin(UNDEREMPLOYED_STATUSES), w)).alias("_under"))
    return out.select("anio", "nivel_de_instruccion", "records", "labour_force",
                      percent(F.coalesce(F.col("_under"), F.lit(0.0)), F.col("labour_force"))
                      .alias("underemployed_pct"))


UNDEREMPLOYMENT_BY_EDUCATION_SQL = f"""
SELECT anio, nivel_de_instruccion, count(*) AS records, sum(factor_expansion) AS labour_force,
  100.0::DOUBLE * coalesce(sum(factor_expansion) FILTER (WHERE condicion_actividad IN {in_list(UNDEREMPLOYED_STATUSES)}), 0)
    / NULLIF(sum(factor_expansion), 0) AS underemployed_pct
FROM ({LATEST_SQL}) GROUP BY 1, 2
"""


def status_change_by_wave(survey: DataFrame) -> DataFrame:
    """Each status's weighted share of a wave and its change since the
    status's previous wave (latest versions; months 1 to 12 only).

    Both windows run over the aggregated (wave, status) table, never over
    records: one sums each wave's weight, the other looks back one wave per
    status in calendar order.
    """
    latest = latest_versions(survey.select("id", "received_at", "anio", "mes", STATUS, "factor_expansion"))
    cells = (latest.where(F.col("mes").between(1, 12) & F.col("factor_expansion").isNotNull())
             .groupBy("anio", "mes", STATUS).agg(F.sum("factor_expansion").alias("w")))
    share = percent(F.col("w"), F.sum("w").over(Window.partitionBy("anio", "mes")))
    shares = cells.withColumn("share_pct", share)
    previous = F.lag("share_pct").over(Window.partitionBy(STATUS).orderBy("anio", "mes"))
    return (shares.withColumn("prev_share_pct", previous)
            .select("anio", "mes", STATUS, "share_pct", "prev_share_pct",
                    (F.col("share_pct") - F.col("prev_share_pct")).alias("change_pts")))


STATUS_CHANGE_BY_WAVE_SQL = f"""
WITH cells AS (
  SELECT anio, mes, condicion_actividad, sum(factor_expansion) AS w FROM ({LATEST_SQL})
  WHERE mes BETWEEN 1 AND 12 AND factor_expansion IS NOT NULL GROUP BY 1, 2, 3),
shares AS (
  SELECT *, 100.0::DOUBLE * w / NULLIF(sum(w) OVER (PARTITION BY anio, mes), 0) AS share_pct FROM cells)
SELECT anio, mes, condicion_actividad, share_pct,
       lag(share_pct) OVER (PARTITION BY condicion_actividad ORDER BY anio, mes) AS prev_share_pct,
       share_pct - lag(share_pct) OVER (PARTITION BY condicion_actividad ORDER BY anio, mes) AS change_pts
FROM shares
"""


def province_labour_force_trend(survey: DataFrame, provinces: DataFrame) -> DataFrame:
    """Weighted labour force per province and year, with the change in
    percent since the province's previous year (latest versions).

    Provinces are kept by code, named through a left join (NULL name for a
    code without lookup row); the look-back window runs over the
    aggregated (province, year) table.
    """
    latest = latest_versions(survey.select("id", "received_at", "anio", "provincia", "factor_expansion"))
    cells = latest.groupBy("provincia", "anio").agg(
        F.count(F.lit(1)).alias("records"), F.sum("factor_expansion").alias("labour_force"))
    previous = F.lag("labour_force").over(Window.partitionBy("provincia").orderBy("anio"))
    trend = cells.withColumn("prev_labour_force", previous)
    change = F.try_divide(F.lit(100.0) * (F.col("labour_force") - F.col("prev_labour_force")),
                          F.col("prev_labour_force"))
    named = attach_names(trend.withColumn("change_pct", change), provinces, "provincia", "codigoprov")
    return named.select("provincia", "nombreprov", "anio", "records", "labour_force", "prev_labour_force",
                        "change_pct")


PROVINCE_LABOUR_FORCE_TREND_SQL = f"""
WITH cells AS (
  SELECT provincia, anio, count(*) AS records, sum(factor_expansion) AS labour_force
  FROM ({LATEST_SQL}) GROUP BY 1, 2),
trend AS (
  SELECT *, lag(labour_force) OVER (PARTITION BY provincia ORDER BY anio) AS prev_labour_force FROM cells)
SELECT t.provincia, p.nombreprov, t.anio, t.records, t.labour_force, t.prev_labour_force,
       100.0::DOUBLE * (t.labour_force - t.prev_labour_force) / NULLIF(t.prev_labour_force, 0) AS change_pct
FROM trend t LEFT JOIN provinces p ON t.provincia = p.codigoprov
"""
