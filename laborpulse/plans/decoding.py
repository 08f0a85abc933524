"""Decoding survey codes with the province, canton and month lookups,
the matched-code listings, and the checks that guard those joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborpulse.operators.lookups import (
    attach_names,
    decode,
    key_duplicates,
    name_collisions,
    observed_mapping,
    unmatched_codes as _unmatched_codes,
)
from laborpulse.operators.versions import latest_versions


def decode_provinces(survey: DataFrame, provinces: DataFrame) -> DataFrame:
    """Replace ``provincia`` by ``nombreprov``; unmatched rows drop out."""
    return decode(survey, provinces, "provincia", "codigoprov")


DECODE_PROVINCES_SQL = """
SELECT s.* EXCLUDE (provincia), p.nombreprov
FROM survey_records s JOIN provinces p ON s.provincia = p.codigoprov
"""


def province_mapping(survey: DataFrame, provinces: DataFrame) -> DataFrame:
    """Province codes seen in the survey with the name each matched."""
    return observed_mapping(survey, provinces, "provincia", "codigoprov", "nombreprov")


PROVINCE_MAPPING_SQL = """
SELECT DISTINCT s.provincia, p.codigoprov, p.nombreprov
FROM survey_records s JOIN provinces p ON s.provincia = p.codigoprov
ORDER BY 1
"""


def decode_cantons(survey: DataFrame, cantons: DataFrame) -> DataFrame:
    """Replace ``canton`` by ``nombrecanton``; unmatched rows drop out."""
    return decode(survey, cantons, "canton", "idcanton")


DECODE_CANTONS_SQL = """
SELECT s.* EXCLUDE (canton), c.nombrecanton
FROM survey_records s JOIN cantons c ON s.canton = c.idcanton
"""


def canton_mapping(survey: DataFrame, cantons: DataFrame) -> DataFrame:
    """Canton codes seen in the survey with the name each matched."""
    return observed_mapping(survey, cantons, "canton", "idcanton", "nombrecanton")


CANTON_MAPPING_SQL = """
SELECT DISTINCT s.canton, c.idcanton, c.nombrecanton
FROM survey_records s JOIN cantons c ON s.canton = c.idcanton
ORDER BY 1
"""


def decode_months(survey: DataFrame, months: DataFrame) -> DataFrame:
    """Replace ``mes`` by ``nombreMes``; unmatched rows drop out."""
    return decode(survey, months, "mes", "idmes")


DECODE_MONTHS_SQL = """
SELECT s.* EXCLUDE (mes), m.nombreMes
FROM survey_records s JOIN months m ON s.mes = m.idmes
"""


def month_mapping(survey: DataFrame, months: DataFrame) -> DataFrame:
    """Month codes seen in the survey with the name each matched."""
    return observed_mapping(survey, months, "mes", "idmes", "nombreMes")


MONTH_MAPPING_SQL = """
SELECT DISTINCT s.mes, m.idmes, m.nombreMes
FROM survey_records s JOIN months m ON s.mes = m.idmes
ORDER BY 1
"""


def unmatched_codes(survey: DataFrame, provinces: DataFrame, cantons: DataFrame,
                    months: DataFrame) -> DataFrame:
    """Survey codes the decode joins would drop, with their row counts."""
    return _unmatched_codes(survey, [
        ("provincia", provinces, "codigoprov"),
        ("canton", cantons, "idcanton"),
        ("mes", months, "idmes"),
    ])


UNMATCHED_CODES_SQL = """
SELECT 'provincia' AS code_kind, provincia AS code, count(*) AS rows FROM survey_records
WHERE provincia IS NULL OR provincia NOT IN (SELECT codigoprov FROM provinces) GROUP BY 2
UNION ALL
SELECT 'canton', canton, count(*) FROM survey_records
WHERE canton IS NULL OR canton NOT IN (SELECT idcanton FROM cantons) GROUP BY 2
UNION ALL
SELECT 'mes', mes, count(*) FROM survey_records
WHERE mes IS NULL OR mes NOT IN (SELECT idmes FROM months) GROUP BY 2
"""


def lookup_key_duplicates(provinces: DataFrame, cantons: DataFrame, months: DataFrame) -> DataFrame:
    """Lookup codes held by more than one row; empty when all keys are unique."""
    return key_duplicates([
        ("provinces", provinces, "codigoprov"),
        ("cantons", cantons, "idcanton"),
        ("months", months, "idmes"),
    ])


LOOKUP_KEY_DUPLICATES_SQL = """
SELECT 'provinces' AS lookup, codigoprov AS code, count(*) AS rows FROM provinces GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'cantons', idcanton, count(*) FROM cantons GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'months', idmes, count(*) FROM months GROUP BY 2 HAVING count(*) > 1
"""


def canton_name_collisions(cantons: DataFrame) -> DataFrame:
    """Canton names held by two or more codes, with those codes."""
    return name_collisions(cantons, "idcanton", "nombrecanton")


CANTON_NAME_COLLISIONS_SQL = """
SELECT nombrecanton, list(idcanton ORDER BY idcanton) AS codes, count(*) AS n
FROM cantons GROUP BY 1 HAVING count(*) >= 2
"""


def canton_province_mismatch(survey: DataFrame) -> DataFrame:
    """Rows whose canton code does not belong to their province code."""
    bad = survey.where(F.col("provincia").isNotNull() & F.col("canton").isNotNull()
                       & (F.floor(F.col("canton") / 100) != F.col("provincia")))
    return bad.groupBy("provincia", "canton").agg(F.count(F.lit(1)).alias("rows"))


CANTON_PROVINCE_MISMATCH_SQL = """
SELECT provincia, canton, count(*) AS rows FROM survey_records
WHERE provincia IS NOT NULL AND canton IS NOT NULL AND floor(canton / 100.0) <> provincia
GROUP BY 1, 2
"""


def curate_decoded_survey(survey: DataFrame, provinces: DataFrame, cantons: DataFrame,
                          months: DataFrame) -> DataFrame:
    """Latest version per record with province, canton and month names added.

    Names are added with left joins, so NULL or unknown codes keep the row
    and get a NULL name.
    """
    latest = latest_versions(survey)
    out = attach_names(latest, provinces, "provincia", "codigoprov")
    out = attach_names(out, cantons, "canton", "idcanton")
    return attach_names(out, months, "mes", "idmes")


LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC) AS rn FROM survey_records)
WHERE rn = 1
"""

CURATE_DECODED_SURVEY_SQL = f"""
SELECT l.*, p.nombreprov, c.nombrecanton, m.nombreMes
FROM ({LATEST_SQL}) l
LEFT JOIN provinces p ON l.provincia = p.codigoprov
LEFT JOIN cantons c ON l.canton = c.idcanton
LEFT JOIN months m ON l.mes = m.idmes
"""
