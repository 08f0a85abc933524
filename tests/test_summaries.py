"""Tables made from a summary equal those made from the survey's rows."""

import pytest

from laborpulse import jobs
from laborpulse.plans import reports
from laborpulse.sources import read_provinces, read_survey
from tests.helpers import assert_same_rows, data_dir, plan_text


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["cohort", "demographic", "research"])
def test_report_tables(spark, name, scale):
    survey = read_survey(spark, data_dir(scale))
    summed = getattr(reports, f"{name}_summary")(survey).cache()

    def tables(rows):
        if name == "research":
            return reports.research_tables(spark, rows, read_provinces(spark, data_dir(scale)))
        return getattr(reports, f"{name}_tables")(rows)

    found = tables(summed)
    for section, (table, _) in tables(survey).items():
        assert_same_rows(found[section][0].toPandas(), table.toPandas())


@pytest.mark.parametrize("report, summary", [
    (jobs.survey_cohort_report, "cohort_summary"), (jobs.survey_tables_report, "demographic_summary"),
    (jobs.survey_research_report, "research_summary")])
def test_reports_read_the_summary_only(spark, report, summary):
    plan = plan_text(report(spark, data_dir("sf0.01")))
    assert "survey_records" not in plan and summary in plan
