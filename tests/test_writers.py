"""Jobs that write tables: line ingestion with quarantine, decoded curation."""

from __future__ import annotations

import os
import tempfile

from laborpulse import jobs
from laborpulse.sources import read_cantons, read_months, read_provinces, read_survey, read_survey_lines
from laborpulse.sources.curated import CuratedTable
from laborpulse.sources.lines import ingest_lines, parse_survey_lines, quarantine_survey_lines
from tests.helpers import data_dir


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_writes_typed_rows_and_quarantine(spark):
    lines = read_survey_lines(spark, data_dir("odd"))
    work = tempfile.mkdtemp(prefix="laborpulse-ingest-", dir="/tmp")
    typed, bad = os.path.join(work, "typed"), os.path.join(work, "quarantine")
    per_file = ingest_lines(lines, typed, bad).collect()
    _same(spark.read.parquet(typed), parse_survey_lines(lines))
    stored = spark.read.parquet(bad)
    _same(stored, quarantine_survey_lines(lines))
    assert "line" in stored.columns
    assert sum(r.lines for r in per_file) == stored.count()


def test_decoded_merge_equals_batch_curation(spark):
    folder = data_dir("sf0.001")
    survey = read_survey(spark, folder)
    root = os.path.join(tempfile.mkdtemp(prefix="laborpulse-curated-", dir="/tmp"), "table")
    lookups = (read_provinces(spark, folder), read_cantons(spark, folder), read_months(spark, folder))
    for part in survey.randomSplit([1.0, 1.0, 1.0], seed=2):
        jobs.merge_decoded_deliveries(spark, root, part, *lookups)
    _same(CuratedTable(spark, root).read(), jobs.curate_decoded_survey(spark, folder))


def test_report_tables_are_written(spark):
    from laborpulse.plans import reports

    survey = read_survey(spark, data_dir("sf0.001"))
    report = reports.cohort_tables(survey)
    out = os.path.join(tempfile.mkdtemp(prefix="laborpulse-report-", dir="/tmp"), "cohorts")
    paths = reports.write_tables(report, out)
    assert len(paths) == len(report)
    sizes = spark.read.parquet(os.path.join(out, "cohort_sizes")).collect()
    assert len(sizes) == 6
