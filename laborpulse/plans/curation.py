"""Curated survey tables: latest versions, repeat removal, revisions, and
the first rows for a quick look.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from laborpulse.operators.frequencies import preview
from laborpulse.operators.versions import drop_repeats, latest_versions, revisions
from laborpulse.plans.decoding import LATEST_SQL


def upsert_survey_records(survey: DataFrame) -> DataFrame:
    """One row per record id: its latest delivered version, all columns."""
    return latest_versions(survey)


UPSERT_SURVEY_RECORDS_SQL = LATEST_SQL


def drop_repeated_records(survey: DataFrame) -> DataFrame:
    """One copy of every exact repeat; revisions stay as separate rows."""
    return drop_repeats(survey)


DROP_REPEATED_RECORDS_SQL = "SELECT DISTINCT * FROM survey_records"


def revised_records_report(survey: DataFrame) -> DataFrame:
    """Records delivered in two or more versions, and whether income changed."""
    return revisions(survey)


REVISED_RECORDS_REPORT_SQL = """
WITH v AS (SELECT DISTINCT id, received_at, ingreso_laboral FROM survey_records),
a AS (SELECT id, count(*) AS versions, min(received_at) AS first_received,
             max(received_at) AS last_received
      FROM v GROUP BY id HAVING count(*) >= 2)
SELECT a.id, a.versions, a.first_received, a.last_received,
       f.ingreso_laboral IS DISTINCT FROM l.ingreso_laboral AS income_changed
FROM a JOIN v f ON f.id = a.id AND f.received_at = a.first_received
       JOIN v l ON l.id = a.id AND l.received_at = a.last_received
"""


def preview_survey_rows(survey: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows by id, then received_at; repeats are separate rows."""
    return preview(survey, ["id", "received_at"], n)


PREVIEW_SURVEY_ROWS_SQL = """
SELECT * FROM survey_records ORDER BY id, received_at LIMIT 20
"""
