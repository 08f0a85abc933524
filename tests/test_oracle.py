"""Each analysis against its reference SQL run in DuckDB on the same tables.

Runs on the sf0.01 tables and on the small odd tables, which carry NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from laborpulse import jobs
from laborpulse.plans import building_blocks, cohorts, curation, decoding, income, research, tables, waves
from laborpulse.sources import lines
from tests.helpers import assert_same_rows, data_dir, duckdb_frame

CASES = {
    "status_values": (jobs.status_values, cohorts.STATUS_VALUES_SQL),
    "cohort_sizes": (jobs.cohort_sizes, cohorts.COHORT_SIZES_SQL),
    "education_values": (jobs.education_values, cohorts.EDUCATION_VALUES_SQL),
    "education_by_cohort": (jobs.education_by_cohort, cohorts.EDUCATION_BY_COHORT_SQL),
    "adequate_min_income": (jobs.adequate_min_income, cohorts.ADEQUATE_MIN_INCOME_SQL),
    "adequate_max_income": (jobs.adequate_max_income, cohorts.ADEQUATE_MAX_INCOME_SQL),
    "other_max_income": (jobs.other_max_income, cohorts.OTHER_MAX_INCOME_SQL),
    "adequate_avg_income": (jobs.adequate_avg_income, cohorts.ADEQUATE_AVG_INCOME_SQL),
    "adequate_income_shares": (jobs.adequate_income_shares, cohorts.ADEQUATE_INCOME_SHARES_SQL),
    "hidden_missing_share": (jobs.hidden_missing_share, cohorts.HIDDEN_MISSING_SHARE_SQL),
    "status_gender_crosstab": (jobs.status_gender_crosstab, tables.STATUS_GENDER_CROSSTAB_SQL),
    "min_age_status_gender": (jobs.min_age_status_gender, tables.MIN_AGE_STATUS_GENDER_SQL),
    "max_age_status_gender": (jobs.max_age_status_gender, tables.MAX_AGE_STATUS_GENDER_SQL),
    "max_income_status_ethnicity": (jobs.max_income_status_ethnicity, tables.MAX_INCOME_STATUS_ETHNICITY_SQL),
    "status_by_province": (jobs.status_by_province, tables.STATUS_BY_PROVINCE_SQL),
    "status_by_marital": (jobs.status_by_marital, tables.STATUS_BY_MARITAL_SQL),
    "avg_age_status_ethnicity": (jobs.avg_age_status_ethnicity, tables.AVG_AGE_STATUS_ETHNICITY_SQL),
    "gender_by_ethnicity_province": (jobs.gender_by_ethnicity_province, tables.GENDER_BY_ETHNICITY_PROVINCE_SQL),
    "avg_income_status_education_gender": (jobs.avg_income_status_education_gender,
                                           tables.AVG_INCOME_STATUS_EDUCATION_GENDER_SQL),
    "status_ranking": (jobs.status_ranking, tables.STATUS_RANKING_SQL),
    "top_province_code": (jobs.top_province_code, tables.TOP_PROVINCE_CODE_SQL),
    "province_code_ranking": (jobs.province_code_ranking, tables.PROVINCE_CODE_RANKING_SQL),
    "marital_by_year": (jobs.marital_by_year, tables.MARITAL_BY_YEAR_SQL),
    "top_education_per_cohort": (jobs.top_education_per_cohort, tables.TOP_EDUCATION_PER_COHORT_SQL),
    "forces_with_secondary": (jobs.forces_with_secondary, research.FORCES_WITH_SECONDARY_SQL),
    "forces_education_ranking": (jobs.forces_education_ranking, research.FORCES_EDUCATION_RANKING_SQL),
    "forces_education_pivot": (jobs.forces_education_pivot, research.FORCES_EDUCATION_PIVOT_SQL),
    "agri_at_least_basic_wage": (jobs.agri_at_least_basic_wage, research.AGRI_AT_LEAST_BASIC_WAGE_SQL),
    "agri_below_basic_wage": (jobs.agri_below_basic_wage, research.AGRI_BELOW_BASIC_WAGE_SQL),
    "agri_missing_income": (jobs.agri_missing_income, research.AGRI_MISSING_INCOME_SQL),
    "agri_missing_income_by_year": (jobs.agri_missing_income_by_year, research.AGRI_MISSING_INCOME_BY_YEAR_SQL),
    "agri_income_bands_by_year": (jobs.agri_income_bands_by_year, research.AGRI_INCOME_BANDS_BY_YEAR_SQL),
    "top_province_name": (jobs.top_province_name, research.TOP_PROVINCE_NAME_SQL),
    "selected_provinces_ranking": (jobs.selected_provinces_ranking, research.SELECTED_PROVINCES_RANKING_SQL),
    "minors_count": (jobs.minors_count, research.MINORS_COUNT_SQL),
    "minors_by_age": (jobs.minors_by_age, research.MINORS_BY_AGE_SQL),
    "minors_status_by_age": (jobs.minors_status_by_age, research.MINORS_STATUS_BY_AGE_SQL),
    "minors_share_by_province": (jobs.minors_share_by_province, research.MINORS_SHARE_BY_PROVINCE_SQL),
    "sql_province_count": (jobs.sql_province_count, research.SQL_PROVINCE_COUNT_SQL),
    "sql_agri_count": (jobs.sql_agri_count, research.SQL_AGRI_COUNT_SQL),
    "sql_minors_by_age": (jobs.sql_minors_by_age, research.SQL_MINORS_BY_AGE_SQL),
    "decode_provinces": (jobs.decode_provinces, decoding.DECODE_PROVINCES_SQL),
    "province_mapping": (jobs.province_mapping, decoding.PROVINCE_MAPPING_SQL),
    "decode_cantons": (jobs.decode_cantons, decoding.DECODE_CANTONS_SQL),
    "canton_mapping": (jobs.canton_mapping, decoding.CANTON_MAPPING_SQL),
    "decode_months": (jobs.decode_months, decoding.DECODE_MONTHS_SQL),
    "month_mapping": (jobs.month_mapping, decoding.MONTH_MAPPING_SQL),
    "unmatched_codes": (jobs.unmatched_codes, decoding.UNMATCHED_CODES_SQL),
    "lookup_key_duplicates": (jobs.lookup_key_duplicates, decoding.LOOKUP_KEY_DUPLICATES_SQL),
    "canton_name_collisions": (jobs.canton_name_collisions, decoding.CANTON_NAME_COLLISIONS_SQL),
    "canton_province_mismatch": (jobs.canton_province_mismatch, decoding.CANTON_PROVINCE_MISMATCH_SQL),
    "curate_decoded_survey": (jobs.curate_decoded_survey, decoding.CURATE_DECODED_SURVEY_SQL),
    "wave_coverage": (jobs.wave_coverage, waves.WAVE_COVERAGE_SQL),
    "status_shares_by_wave": (jobs.status_shares_by_wave, waves.STATUS_SHARES_BY_WAVE_SQL),
    "weighted_status_totals": (jobs.weighted_status_totals, waves.WEIGHTED_STATUS_TOTALS_SQL),
    "late_deliveries_by_wave": (jobs.late_deliveries_by_wave, waves.LATE_DELIVERIES_BY_WAVE_SQL),
    "province_canton_rollup": (jobs.province_canton_rollup, waves.PROVINCE_CANTON_ROLLUP_SQL),
    "employment_rate_by_wave": (jobs.employment_rate_by_wave, waves.EMPLOYMENT_RATE_BY_WAVE_SQL),
    "canton_ranking": (jobs.canton_ranking, waves.CANTON_RANKING_SQL),
    "income_deciles_by_year": (jobs.income_deciles_by_year, income.INCOME_DECILES_BY_YEAR_SQL),
    "underemployment_by_education": (jobs.underemployment_by_education, waves.UNDEREMPLOYMENT_BY_EDUCATION_SQL),
    "status_change_by_wave": (jobs.status_change_by_wave, waves.STATUS_CHANGE_BY_WAVE_SQL),
    "province_labour_force_trend": (jobs.province_labour_force_trend, waves.PROVINCE_LABOUR_FORCE_TREND_SQL),
    "income_outlier_records": (jobs.income_outlier_records, income.INCOME_OUTLIER_RECORDS_SQL),
    "weighted_mean_income_by_province": (jobs.weighted_mean_income_by_province,
                                         income.WEIGHTED_MEAN_INCOME_BY_PROVINCE_SQL),
    "gender_income_gap_by_year": (jobs.gender_income_gap_by_year, income.GENDER_INCOME_GAP_BY_YEAR_SQL),
    "upsert_survey_records": (jobs.upsert_survey_records, curation.UPSERT_SURVEY_RECORDS_SQL),
    "drop_repeated_records": (jobs.drop_repeated_records, curation.DROP_REPEATED_RECORDS_SQL),
    "revised_records_report": (jobs.revised_records_report, curation.REVISED_RECORDS_REPORT_SQL),
    "preview_survey_rows": (jobs.preview_survey_rows, curation.PREVIEW_SURVEY_ROWS_SQL),
}

ORDERED = {"education_by_cohort", "status_gender_crosstab", "status_ranking", "province_code_ranking",
           "forces_education_ranking", "preview_survey_rows"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    actual = job(spark, folder).toPandas()
    expected = duckdb_frame(sql, folder)
    assert_same_rows(actual, expected, ordered=name in ORDERED, rel=1e-9)


LINE_CASES = {
    "ingest_survey_lines": (jobs.ingest_survey_lines, lines.INGEST_SURVEY_LINES_SQL),
    "quarantine_survey_lines": (jobs.quarantine_survey_lines, lines.QUARANTINE_SURVEY_LINES_SQL),
    "infer_survey_schema": (jobs.infer_survey_schema, lines.INFER_SURVEY_SCHEMA_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(LINE_CASES))
def test_line_jobs_match_reference_sql(spark, name, scale):
    job, sql = LINE_CASES[name]
    folder = data_dir(scale)
    actual = job(spark, folder).toPandas()
    expected = duckdb_frame(sql, folder)
    assert_same_rows(actual, expected)


BLOCK_CASES = {
    name: (getattr(jobs, name), getattr(building_blocks, f"{name.upper()}_SQL"))
    for name in ["project_columns", "drop_columns", "filter_equals", "filter_threshold", "filter_and",
                 "filter_is_null", "filter_equals_null", "join_lookup", "count_rows", "share_within_cohort",
                 "share_across_cohorts", "sort_ascending", "group_count", "frequency_ranking", "sql_temp_view",
                 "sql_group_count", "sql_then_filter", "filter_like", "filter_any_of", "filter_sql_text"]
}
BLOCK_CASES["round_half_up"] = (jobs.round_half_up, building_blocks.ROUND_HALF_UP_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BLOCK_CASES))
def test_building_blocks_match_reference_sql(spark, name, scale):
    job, sql = BLOCK_CASES[name]
    folder = data_dir(scale)
    actual = job(spark, folder).toPandas()
    expected = duckdb_frame(sql, folder)
    assert_same_rows(actual, expected, ordered=name in {"sort_ascending", "frequency_ranking"})
