"""Plan shapes: lookups are broadcast, families of numbers cost one scan,
pivots need no discovery pass, filters and column pruning reach the scan,
and no query runs Python per row."""

from __future__ import annotations

import re

import pytest

from laborpulse import jobs
from tests.helpers import data_dir, plan_text

SQL_LIKE = [
    "cohort_sizes", "education_by_cohort", "adequate_income_shares", "hidden_missing_share",
    "status_gender_crosstab", "status_by_province", "avg_age_status_ethnicity", "decode_provinces",
    "minors_status_by_age", "unmatched_codes", "upsert_survey_records", "wave_coverage",
    "ingest_survey_lines", "quarantine_survey_lines", "infer_survey_schema", "province_canton_rollup",
]


def _scans(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", text, re.M))


@pytest.mark.parametrize("name", SQL_LIKE)
def test_no_python_per_row(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("name", ["cohort_sizes", "education_by_cohort", "adequate_income_shares",
                                  "hidden_missing_share", "status_by_province", "marital_by_year"])
def test_one_scan(spark, name):
    assert _scans(plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))) == 1


@pytest.mark.parametrize("name", ["decode_provinces", "decode_cantons", "decode_months", "top_province_name",
                                  "wave_coverage", "canton_ranking"])
def test_lookups_are_broadcast(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_filters_and_pruning_reach_the_scan(spark):
    text = plan_text(jobs.adequate_max_income(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(condicion_actividad), EqualTo(condicion_actividad," in text
    assert "ReadSchema: struct<ingreso_laboral:int,condicion_actividad:string>" in text


def test_latest_versions_aggregate_partially(spark):
    from laborpulse.plans import curation
    from laborpulse.sources import read_survey

    text = plan_text(curation.upsert_survey_records(read_survey(spark, data_dir("sf0.01"))))
    assert "partial_max" in text
    assert "Window" not in text


def test_sql_jobs_leave_no_temporary_views(spark):
    before = {t.name for t in spark.catalog.listTables()}
    for name in ["sql_province_count", "sql_agri_count", "sql_minors_by_age", "sql_temp_view",
                 "sql_group_count", "sql_then_filter"]:
        getattr(jobs, name)(spark, data_dir("sf0.01")).collect()
    assert {t.name for t in spark.catalog.listTables()} == before
