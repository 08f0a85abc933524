"""Streams, curated tables, saved pivots, the classifier and raking on awkward input."""

import os

import pytest
from pyspark.sql import functions as F

from laborpulse import jobs
from laborpulse.operators.learning import classify_status
from laborpulse.operators import versions
from laborpulse.operators.versions import latest_versions
from laborpulse.sources.curated import CuratedTable
from laborpulse.streaming.deliveries import DeliverySink, wave_status_counts
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def survey(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.001"), "survey_records.parquet"))


@pytest.mark.parametrize("layout", ["file", "folder", "partitioned"])
def test_stream_reads_the_whole_table_and_nothing_else(spark, survey, tmp_path, layout):
    table = tmp_path / "survey_records.parquet"
    if layout == "file":
        survey.coalesce(1).write.parquet(str(tmp_path / "part"))
        part = next(f for f in os.listdir(tmp_path / "part") if f.endswith(".parquet"))
        content = (tmp_path / "part" / part).read_bytes()
        table.write_bytes(content)
        survey.withColumn("id", -F.col("id")).coalesce(1).write.parquet(str(tmp_path / "other"))
        other = next(f for f in os.listdir(tmp_path / "other") if f.endswith(".parquet"))
        (tmp_path / "survey_records.parquet.old").write_bytes((tmp_path / "other" / other).read_bytes())
    elif layout == "folder":
        survey.repartition(3).write.parquet(str(table))
    else:
        survey.write.partitionBy("anio").parquet(str(table))
    ids = [r["id"] for r in jobs.stream_survey_upsert(spark, str(tmp_path)).select("id").collect()]
    assert sorted(ids) == sorted(r["id"] for r in survey.select("id").distinct().collect())


@pytest.mark.parametrize("name", ["crosstab", "pivot_count", "pivot_count_numeric", "pivot_min", "pivot_max",
                                  "pivot_rounded_avg", "pivot_multikey_count", "pivot_multikey_avg"])
def test_pivots_can_be_saved(spark, tmp_path, name):
    wide = getattr(jobs, name)(spark, data_dir("sf0.01"))
    wide.write.parquet(str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.columns == wide.columns and back.count() == wide.count()


def test_counts_survive_a_stop_and_a_compaction(spark, survey, tmp_path):
    DeliverySink(str(tmp_path / "table"), None, name="s")(survey, 0)  # stopped before the counts
    CuratedTable(spark, str(tmp_path / "table")).compact()
    DeliverySink(str(tmp_path / "table"), str(tmp_path / "counts"), name="s")(survey, 0)
    found = CuratedTable(spark, str(tmp_path / "counts")).read()
    expected = wave_status_counts(latest_versions(survey))
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_heavy_wave_is_written_by_several_tasks(spark, survey, tmp_path):
    heavy = survey.withColumn("anio", F.lit(2015)).withColumn("mes", F.lit(1))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        CuratedTable(spark, str(tmp_path / "t"), rows_per_writer=300).merge(heavy)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(f.endswith(".parquet") for _, _, files in os.walk(tmp_path / "t" / "data") for f in files) > 2


@pytest.mark.parametrize("name", ["upsert_survey_records", "curate_decoded_survey"])
def test_curating_twice_changes_nothing(spark, tmp_path, name):
    job, folder, root = getattr(jobs, name), data_dir("sf0.001"), str(tmp_path / "table")
    first = job(spark, folder, root).count()
    again = job(spark, folder, root)
    assert again.count() == first == again.select("id").distinct().count()


def test_classifier_takes_many_categories(spark, survey):
    # Invented industries, more than a tree has bins by default.
    wide = latest_versions(survey).withColumn("rama_actividad", F.concat(F.lit("industry "), F.col("id") % 40))
    found = classify_status(wide, F.col("id") % 5 == 0, num_trees=2, max_depth=3)
    assert found.count() == wide.where("id % 5 = 0").count()


def test_raked_totals_match_the_population(spark):
    folder = data_dir("sf0.01")
    found = jobs.rake_weights_to_margins(spark, folder).where("margin_gap IS NOT NULL AND raked_weight IS NOT NULL").cache()
    assert found.agg(F.max("margin_gap")).first()[0] < 0.001
    margins = spark.read.parquet(f"{folder}/population_margins.parquet")
    wanted = {(r[0], r[1]): r[2] for r in margins.groupBy("anio", "genero").agg(F.sum("population")).collect()}
    own = found.groupBy("anio", F.initcap(F.trim("genero")).alias("g")).agg(F.sum("raked_weight").alias("w")).collect()
    for r in own:
        assert r["w"] == pytest.approx(wanted[r["anio"], r["g"]], rel=0.01)


@pytest.fixture(scope="module")
def deliveries(spark):
    """Made-up rows: single ones, exact repeats, revisions, and some without an id."""
    return spark.range(2000).selectExpr(
        "if(id % 500 = 3, NULL, if(id % 40 = 1, id - 1, id)) AS id", "if(id % 80 = 1, id - 1, id) AS received_at",
        "if(id % 3 = 0, NULL, 'x') AS `a.b`", "if(id % 2 = 0, 0.0D, double('NaN')) * if(id % 80 = 1, 0, 1) AS weight").union(
        spark.range(0, 2000, 50).selectExpr("id", "id", "if(id % 3 = 0, NULL, 'x')", "0.0D"))


def test_latest_whole_rows(deliveries):
    found, expected = versions.latest_whole_rows(deliveries.withColumnRenamed("a.b", "a")), latest_versions(deliveries.withColumnRenamed("a.b", "a"))
    assert found.columns == expected.columns and found.count() == expected.count()
    assert found.exceptAll(expected).isEmpty()


def test_repeats_are_dropped_and_single_rows_are_not_aggregated(deliveries):
    found, expected = versions.drop_repeats(deliveries), deliveries.distinct()
    assert found.columns == expected.columns and found.count() == expected.count() < deliveries.count()
    assert found.exceptAll(expected).isEmpty()
    assert "Union" in found._jdf.queryExecution().optimizedPlan().toString()


def test_many_waves_are_written_by_several_tasks(spark, survey, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        CuratedTable(spark, str(tmp_path / "t"), rows_per_writer=survey.count() // 4).merge(survey)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    tasks = {f.name.split("-")[1] for f in tmp_path.rglob("part-*.parquet")}
    assert len(tasks) > 4
    table = CuratedTable(spark, str(tmp_path / "t")).read()
    assert table.exceptAll(latest_versions(survey)).isEmpty() and table.count() == survey.select("id").distinct().count()
