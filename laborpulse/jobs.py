"""Runnable jobs: one function per analysis, taking a session and a folder.

Each job reads the Parquet tables it needs from ``data_dir`` (see
``laborpulse.sources``) and returns the analysis as a lazy DataFrame; the
caller decides whether to show, collect or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborpulse.operators.learning import classify_status, impute_income
from laborpulse.operators.lookups import attach_names
from laborpulse.operators.versions import latest_versions
from laborpulse.plans import (building_blocks, cohorts, curation, decoding, disclosure, estimates, income, inference, labels, population,
                              publishing, reports, research, tables, waves)
from laborpulse.schema import SELECTED_PROVINCE_CODES
from laborpulse.session import new_work_dir
from laborpulse.sources import lines, read_cantons, read_months, read_provinces, read_survey, read_survey_lines
from laborpulse.sources.curated import CuratedTable
from laborpulse.sources.history import VersionHistory
from laborpulse.sources.tables import read_table, table_path
from laborpulse.streaming.deliveries import start_delivery_stream

def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_survey(spark, data_dir)


def _named(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.with_province_names(_survey(spark, data_dir), read_provinces(spark, data_dir))


# Employment cohorts and income.

def status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.status_values(_survey(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_sizes(_survey(spark, data_dir))


def education_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.education_values(_survey(spark, data_dir))


def education_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.education_by_cohort(_survey(spark, data_dir))


def adequate_min_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.adequate_min_income(_survey(spark, data_dir))


def adequate_max_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.adequate_max_income(_survey(spark, data_dir))


def other_max_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.other_max_income(_survey(spark, data_dir))


def adequate_avg_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.adequate_avg_income(_survey(spark, data_dir))


def adequate_income_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.adequate_income_shares(_survey(spark, data_dir))


def hidden_missing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.hidden_missing_share(_survey(spark, data_dir))


# Demographic tables.

def status_gender_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.status_gender_crosstab(_survey(spark, data_dir))


def min_age_status_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.min_age_status_gender(_survey(spark, data_dir))


def max_age_status_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.max_age_status_gender(_survey(spark, data_dir))


def max_income_status_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.max_income_status_ethnicity(_survey(spark, data_dir))


def status_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.status_by_province(_survey(spark, data_dir))


def status_by_marital(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.status_by_marital(_survey(spark, data_dir))


def avg_age_status_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.avg_age_status_ethnicity(_survey(spark, data_dir))


def gender_by_ethnicity_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.gender_by_ethnicity_province(_survey(spark, data_dir))


def avg_income_status_education_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.avg_income_status_education_gender(_survey(spark, data_dir))


def status_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.status_ranking(_survey(spark, data_dir))


def top_province_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.top_province_code(_survey(spark, data_dir))


def province_code_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.province_code_ranking(_survey(spark, data_dir))


def marital_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.marital_by_year(_survey(spark, data_dir))


def top_education_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.top_education_per_cohort(_survey(spark, data_dir))


# Research questions.

def forces_with_secondary(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.forces_with_secondary(_survey(spark, data_dir))


def forces_education_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.forces_education_ranking(_survey(spark, data_dir))


def forces_education_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.forces_education_pivot(_survey(spark, data_dir))


def agri_at_least_basic_wage(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.agri_at_least_basic_wage(_survey(spark, data_dir))


def agri_below_basic_wage(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.agri_below_basic_wage(_survey(spark, data_dir))


def agri_missing_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.agri_missing_income(_survey(spark, data_dir))


def agri_missing_income_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.agri_missing_income_by_year(_named(spark, data_dir))


def agri_income_bands_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.agri_income_bands_by_year(_survey(spark, data_dir))


def top_province_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.top_province_name(_named(spark, data_dir))


def selected_provinces_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    provinces = read_provinces(spark, data_dir)
    names = provinces.where(F.col("codigoprov").isin(SELECTED_PROVINCE_CODES)).select("nombreprov")
    return research.selected_provinces_ranking(_named(spark, data_dir), names)


def minors_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.minors_count(_named(spark, data_dir))


def minors_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.minors_by_age(_named(spark, data_dir))


def minors_status_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.minors_status_by_age(_named(spark, data_dir))


def minors_share_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.minors_share_by_province(_named(spark, data_dir))


def sql_province_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.sql_province_count(spark, _named(spark, data_dir), read_provinces(spark, data_dir))


def sql_agri_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.sql_agri_count(spark, _named(spark, data_dir))


def sql_minors_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.sql_minors_by_age(spark, _named(spark, data_dir))


# Decoding and lookup checks.

def decode_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoding.decode_provinces(_survey(spark, data_dir), read_provinces(spark, data_dir))


def province_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoding.province_mapping(_survey(spark, data_dir), read_provinces(spark, data_dir))


def decode_cantons(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoding.decode_cantons(_survey(spark, data_dir), read_cantons(spark, data_dir))


def canton_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoding.canton_mapping(_survey(spark, data_dir), read_cantons(spark, data_dir))


def decode_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoding.decode_months(_survey(spark, data_dir), read_months(spark, data_dir))


def month_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoding.month_mapping(_survey(spark, data_dir), read_months(spark, data_dir))


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoding.unmatched_codes(_survey(spark, data_dir), read_provinces(spark, data_dir),
                                    read_cantons(spark, data_dir), read_months(spark, data_dir))


def lookup_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoding.lookup_key_duplicates(read_provinces(spark, data_dir), read_cantons(spark, data_dir),
                                          read_months(spark, data_dir))


def canton_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoding.canton_name_collisions(read_cantons(spark, data_dir))


def canton_province_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoding.canton_province_mismatch(_survey(spark, data_dir))


def curate_decoded_survey(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the deliveries, with names beside codes, into the curated table
    at ``table_root``, partitioned by wave (by default a new one under the
    shared work folder), and return it."""
    root = table_root or f"{new_work_dir(spark, 'curate_decoded_survey')}/table"
    merge_decoded_deliveries(spark, root, _survey(spark, data_dir), read_provinces(spark, data_dir),
                             read_cantons(spark, data_dir), read_months(spark, data_dir))
    return _read_curated(spark, root, lambda: decoding.curate_decoded_survey(
        _survey(spark, data_dir), read_provinces(spark, data_dir), read_cantons(spark, data_dir),
        read_months(spark, data_dir)).schema)


# Waves.

def wave_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return waves.wave_coverage(_survey(spark, data_dir), read_months(spark, data_dir))


def status_shares_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    return waves.status_shares_by_wave(_survey(spark, data_dir))


def weighted_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return waves.weighted_status_totals(_survey(spark, data_dir))


def late_deliveries_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    return waves.late_deliveries_by_wave(_survey(spark, data_dir))


def province_canton_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return waves.province_canton_rollup(_survey(spark, data_dir))


# Income distribution.

def income_quantiles_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.income_quantiles_by_status(_survey(spark, data_dir))


def median_income_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.median_income_by_province(_survey(spark, data_dir), read_provinces(spark, data_dir))


def approx_distinct_ids_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.approx_distinct_ids_by_province(_survey(spark, data_dir))


def income_outlier_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.income_outlier_records(_survey(spark, data_dir))


def weighted_mean_income_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.weighted_mean_income_by_province(_survey(spark, data_dir), read_provinces(spark, data_dir))


def gender_income_gap_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.gender_income_gap_by_year(_survey(spark, data_dir))


def rake_weights_to_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.rake_to_population(_survey(spark, data_dir), read_table(spark, data_dir, "population_margins"))


# Curated tables.

def upsert_survey_records(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the deliveries into the curated latest-version table at
    ``table_root`` (by default a new one under the shared work folder) and
    return it."""
    root = table_root or f"{new_work_dir(spark, 'upsert_survey_records')}/table"
    survey = _survey(spark, data_dir)
    merge_deliveries(spark, root, survey)
    return _read_curated(spark, root, lambda: survey.schema)


def drop_repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.drop_repeated_records(_survey(spark, data_dir))


def revised_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.revised_records_report(_survey(spark, data_dir))


def preview_survey_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.preview_survey_rows(_survey(spark, data_dir))


# Delivered raw lines.

def _ingest(spark: SparkSession, data_dir: str, purpose: str) -> tuple[str, str]:
    work = new_work_dir(spark, purpose)
    typed, quarantined = f"{work}/typed", f"{work}/quarantine"
    lines.ingest_lines(read_survey_lines(spark, data_dir), typed, quarantined)
    return typed, quarantined


def ingest_survey_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed rows and quarantined lines as tables; return the typed rows."""
    typed, _ = _ingest(spark, data_dir, "ingest_survey_lines")
    return spark.read.parquet(typed)


def infer_survey_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.infer_survey_schema(read_survey_lines(spark, data_dir))


def quarantine_survey_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table (failing lines with their text) and the
    number of failing lines per file; return the table's rows without the text."""
    work = new_work_dir(spark, "quarantine_survey_lines")
    lines.quarantine_lines(read_survey_lines(spark, data_dir), f"{work}/quarantine", f"{work}/failures_per_file")
    return spark.read.parquet(f"{work}/quarantine").drop("line")


# Curated tables kept on shared storage.

def merge_deliveries(spark: SparkSession, table_root: str, deliveries: DataFrame) -> list[tuple]:
    """Merge delivered rows into the latest-version table at ``table_root``."""
    return CuratedTable(spark, table_root).merge(deliveries)


def merge_decoded_deliveries(spark: SparkSession, table_root: str, deliveries: DataFrame,
                             provinces: DataFrame, cantons: DataFrame, months: DataFrame) -> list[tuple]:
    """Merge delivered rows, with names beside their codes, into the curated
    decoded table at ``table_root``; only waves that received rows are
    rewritten."""
    named = attach_names(deliveries, provinces, "provincia", "codigoprov")
    named = attach_names(named, cantons, "canton", "idcanton")
    named = attach_names(named, months, "mes", "idmes")
    return CuratedTable(spark, table_root).merge(named)


def _read_curated(spark: SparkSession, root: str, schema) -> DataFrame:
    """The curated table at ``root``; an empty one (``schema()``) before any rows."""
    table = CuratedTable(spark, root).read()
    return table if table is not None else spark.createDataFrame([], schema())


def _run_delivery_stream(spark: SparkSession, data_dir: str, purpose: str,
                         with_counts: bool) -> tuple[str, DataFrame]:
    survey = read_survey(spark, data_dir)
    work = new_work_dir(spark, purpose)
    source = table_path(spark, data_dir, "survey_records")
    query = start_delivery_stream(
        spark, source, survey.schema, f"{work}/table", f"{work}/checkpoint",
        counts_root=f"{work}/counts" if with_counts else None, name=purpose)
    query.awaitTermination()
    return work, survey


def stream_survey_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the delivery stream over the survey and return the curated table."""
    work, survey = _run_delivery_stream(spark, data_dir, "stream_survey_upsert", False)
    return _read_curated(spark, f"{work}/table", lambda: survey.schema)


def stream_wave_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the delivery stream and return records per wave and status."""
    work, _ = _run_delivery_stream(spark, data_dir, "stream_wave_status_counts", True)
    counts = CuratedTable(spark, f"{work}/counts").read()
    if counts is None:
        return spark.createDataFrame([], "anio int, mes int, condicion_actividad string, records bigint")
    return counts


# Models.

def classify_employment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the status of held-out records (id divisible by 5) from the rest."""
    latest = latest_versions(read_survey(spark, data_dir))
    return classify_status(latest, F.col("id") % 5 == 0)


def impute_missing_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employed records (latest versions) with missing income filled in."""
    return impute_income(latest_versions(read_survey(spark, data_dir)))


# End-to-end reports.

def _stored(summary: DataFrame, purpose: str) -> DataFrame:
    """A summary of the survey, stored once for all tables of a report."""
    path = new_work_dir(summary.sparkSession, purpose)
    summary.write.parquet(path)
    return summary.sparkSession.read.parquet(path)


def survey_cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employment-cohort report as (section, row_key, column, value), from one scan of the survey."""
    return reports.as_long(reports.cohort_tables(
        _stored(reports.cohort_summary(read_survey(spark, data_dir)), "cohort_summary")))


def survey_tables_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demographic tables report as (section, row_key, column, value), from one scan of the survey."""
    return reports.as_long(reports.demographic_tables(
        _stored(reports.demographic_summary(read_survey(spark, data_dir)), "demographic_summary")))


def survey_research_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The research-question report as (section, row_key, column, value), from one scan of the survey."""
    summed = _stored(reports.research_summary(read_survey(spark, data_dir)), "research_summary")
    return reports.as_long(reports.research_tables(spark, summed, read_provinces(spark, data_dir)))


# General operators with the literals of their first use.

def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.project_columns(_survey(spark, data_dir))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.drop_columns(_survey(spark, data_dir))


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.filter_equals(_survey(spark, data_dir))


def filter_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.filter_threshold(_survey(spark, data_dir))


def filter_and(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.filter_and(_survey(spark, data_dir))


def filter_any_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.filter_any_of(_named(spark, data_dir), read_provinces(spark, data_dir))


def filter_is_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.filter_is_null(_survey(spark, data_dir))


def filter_equals_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.filter_equals_null(_survey(spark, data_dir))


def filter_like(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.filter_like(spark, _named(spark, data_dir), read_provinces(spark, data_dir))


def filter_sql_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.filter_sql_text(_named(spark, data_dir))


def join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.join_lookup(_survey(spark, data_dir), read_provinces(spark, data_dir))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.count_rows(_survey(spark, data_dir))


def share_within_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.share_within_cohort(_survey(spark, data_dir))


def share_across_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.share_across_cohorts(_survey(spark, data_dir))


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.crosstab(_survey(spark, data_dir))


def pivot_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.pivot_count(_survey(spark, data_dir))


def pivot_count_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.pivot_count_numeric(_survey(spark, data_dir))


def pivot_min(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.pivot_min(_survey(spark, data_dir))


def pivot_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.pivot_max(_survey(spark, data_dir))


def pivot_rounded_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.pivot_rounded_avg(_survey(spark, data_dir))


def pivot_multikey_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.pivot_multikey_count(_survey(spark, data_dir))


def pivot_multikey_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.pivot_multikey_avg(_survey(spark, data_dir))


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.sort_ascending(_survey(spark, data_dir))


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.group_count(_survey(spark, data_dir))


def frequency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.frequency_ranking(_survey(spark, data_dir))


def round_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.round_half_up_income(_survey(spark, data_dir))


def sql_temp_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.sql_temp_view(spark, _named(spark, data_dir))


def sql_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.sql_group_count(spark, _named(spark, data_dir))


def sql_then_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_blocks.sql_then_filter(spark, _named(spark, data_dir), read_provinces(spark, data_dir))


# Headline rates and canton rankings.

def employment_rate_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    return waves.employment_rate_by_wave(_survey(spark, data_dir))


def canton_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return waves.canton_ranking(_survey(spark, data_dir), read_cantons(spark, data_dir))


def income_deciles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.income_deciles_by_year(_survey(spark, data_dir))


def underemployment_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    return waves.underemployment_by_education(_survey(spark, data_dir))


def status_change_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    return waves.status_change_by_wave(_survey(spark, data_dir))


def province_labour_force_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return waves.province_labour_force_trend(_survey(spark, data_dir), read_provinces(spark, data_dir))


# Estimates and files for publication.

def unemployment_rate_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.unemployment_rate_vintages(_survey(spark, data_dir))


def informal_sector_share_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.informal_sector_share_by_province(_survey(spark, data_dir), read_provinces(spark, data_dir))


def earnings_equation(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.earnings_equation(latest_versions(_survey(spark, data_dir)))


def publish_survey_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the wide tables, keep the decoded survey open to SQL as ``SQL_TABLE``, and list the tables' columns."""
    work = new_work_dir(spark, "survey_tables")
    publishing.survey_summary(_survey(spark, data_dir)).write.parquet(f"{work}/summary")
    publishing.register_survey(spark, _named(spark, data_dir))
    return publishing.save_wide_tables(spark.read.parquet(f"{work}/summary"), f"{work}/tables")


def release_public_microdata(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Write the public-use file and the number of withheld records per year; return the file's rows."""
    work = new_work_dir(spark, "public_microdata")
    publishing.public_fields(_survey(spark, data_dir)).write.parquet(f"{work}/internal/records")
    records = spark.read.parquet(f"{work}/internal/records")
    publishing.release_rounds(records, k).write.parquet(f"{work}/internal/rounds")
    rounds = spark.read.parquet(f"{work}/internal/rounds")
    publishing.withheld_per_year(rounds).write.parquet(f"{work}/withheld_per_year")
    publishing.released_records(records, rounds).write.parquet(f"{work}/public")
    return spark.read.parquet(f"{work}/public")


# How income is spread, and how far estimates can be trusted.

def income_inequality_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.income_inequality_by_province(_survey(spark, data_dir))


def survey_sampling_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.survey_sampling_errors(_survey(spark, data_dir))


def canton_unemployment_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.canton_unemployment_estimates(_survey(spark, data_dir))


def seasonally_adjusted_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.seasonally_adjusted_unemployment(_survey(spark, data_dir))


# Versions, labels and counts for publication.

def survey_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries into a new history and return every version with the time it was current."""
    history = VersionHistory(spark, new_work_dir(spark, "version_history"))
    history.merge(_survey(spark, data_dir))
    return history.history()


def standardize_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the survey with standard labels, and return the label of every spelling."""
    work = new_work_dir(spark, "standard_labels")
    survey = _survey(spark, data_dir)
    labels.category_labels(survey).write.parquet(f"{work}/labels")
    found = spark.read.parquet(f"{work}/labels")
    labels.with_standard_labels(survey, found).write.parquet(f"{work}/survey_records.parquet")
    return found


def withhold_small_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return disclosure.withhold_small_counts(_survey(spark, data_dir))
