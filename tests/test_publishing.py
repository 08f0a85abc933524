"""Published tables and estimates, and loading of delivered files."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from laborpulse import jobs
from laborpulse.__main__ import main
from laborpulse.plans import estimates, publishing
from laborpulse.sources.files import load_files
from tests.helpers import assert_same_rows, data_dir, duckdb_frame

CASES = {
    "unemployment_rate_vintages": estimates.UNEMPLOYMENT_RATE_VINTAGES_SQL,
    "informal_sector_share_by_province": estimates.INFORMAL_SECTOR_SHARE_BY_PROVINCE_SQL,
    "release_public_microdata": publishing.RELEASE_PUBLIC_MICRODATA_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    found = getattr(jobs, name)(spark, data_dir(scale)).toPandas()
    assert_same_rows(found, duckdb_frame(CASES[name], data_dir(scale)))


def test_earnings_equation_solves_least_squares(spark):
    folder = data_dir("sf0.01")
    found = {(r["term"], r["value"]): r for r in jobs.earnings_equation(spark, folder).collect()}
    data = jobs.upsert_survey_records(spark, folder).toPandas()
    data = data[(data.ingreso_laboral > 0) & (data.ingreso_laboral != 999999) & (data.factor_expansion > 0)]
    data = data.dropna(subset=["edad", "genero", "nivel_de_instruccion", "rama_actividad"])
    age = data.edad.to_numpy(float)
    columns = {("constante", None): np.ones(len(data)), ("edad", None): age, ("edad2", None): age**2,
               ("mujer", None): (data.genero.str.strip(" ").str.lower() == "2 - mujer").to_numpy(float)}
    for c in ("anio", "nivel_de_instruccion", "rama_actividad"):
        for v in sorted(data[c].unique())[1:]:
            columns[c, str(v)] = (data[c] == v).to_numpy(float)
    assert set(found) == set(columns)
    x, w = np.stack(list(columns.values()), axis=1), np.sqrt(data.factor_expansion.to_numpy(float))
    y = np.log(data.ingreso_laboral.to_numpy(float))
    best = np.linalg.lstsq(x * w[:, None], y * w, rcond=None)[0]
    own = np.array([found[k]["coefficient"] for k in columns])
    assert np.abs(x @ own - x @ best).max() < 1e-5
    assert [found[k]["records"] for k in columns] == [int((v != 0).sum()) for v in columns.values()]


def test_wide_tables_have_a_column_for_every_value(spark):
    folder = data_dir("odd")
    listed = jobs.publish_survey_tables(spark, folder).collect()
    survey = spark.read.parquet(os.path.join(folder, "survey_records.parquet"))
    assert {r["table_name"] for r in listed} == set(publishing.WIDE_TABLES)
    for name, (keys, column, _) in publishing.WIDE_TABLES.items():
        own = [r for r in listed if r["table_name"] == name]
        assert {r["source_value"] for r in own} == {r[0] for r in survey.select(F.col(column).cast("string")).distinct().collect()}
        assert len({r["column_name"].lower() for r in own} | set(keys)) == len(own) + len(keys)
    counts = {r["source_value"]: r["cells"] for r in listed if r["table_name"] == "status_by_province"}
    pairs = survey.select("condicion_actividad", F.col("provincia").cast("string").alias("p")).distinct()
    assert counts == {r["p"]: r["count"] for r in pairs.groupBy("p").count().collect()}
    assert spark.sql("SELECT nombreprov FROM SQL_TABLE").count() == jobs.decode_provinces(spark, folder).count()


def test_wide_tables_hold_the_fixed_tables_values(spark, tmp_path):
    survey = spark.read.parquet(os.path.join(data_dir("sf0.01"), "survey_records.parquet"))
    publishing.save_wide_tables(publishing.survey_summary(survey), str(tmp_path))
    for name in publishing.WIDE_TABLES:
        fixed, keys = getattr(jobs, name)(spark, data_dir("sf0.01")), publishing.WIDE_TABLES[name][0]
        wide = spark.read.parquet(str(tmp_path / name))
        first = {"hombre": "1 - Hombre", "etnia_1": "1 - Indigena", "p1": "1", "estado_1": "1 - Casado(a)"}
        own = next(c for c in fixed.columns if c in first)
        a, b = ({tuple(r)[:-1]: r[-1] for r in t.collect()} for t in (fixed.select(*keys, own), wide.select(*keys, f"`{first[own]}`")))
        assert a == pytest.approx(b)


@pytest.fixture
def delivered(tmp_path):
    """Two small files, made up for the test, with a repeated line, a bad value and an unknown province."""
    def line(i, province="1", age="30"):
        return "\t".join([str(i), "2015", "1", province, "101", "Urbana", "1 - Hombre", age, "", "", "", "400",
                          "1 - Empleo Adecuado/Pleno" if i % 2 else "5 - Desempleo abierto", "", "", "", "1.5"])
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "a.tsv").write_text("id\tanio\n" + "\n".join([line(1), line(1) + "\r", line(2, age="x"), line(3, province="99")]) + "\n", newline="")
    (folder / "b.tsv").write_text("﻿" + line(1) + "\n", newline="")
    (folder / "empty.tsv").write_text("id\tanio\n")
    return folder


def test_loading_files_twice_changes_nothing(spark, delivered, tmp_path):
    provinces = spark.read.parquet(os.path.join(data_dir("sf0.01"), "provinces.parquet"))
    for _ in range(2):
        receipts = load_files(spark, str(delivered), str(tmp_path / "root"), provinces).collect()
        assert sorted(map(tuple, receipts)) == [("a.tsv", 4, 1, 3, 1), ("b.tsv", 1, 0, 1, 0), ("empty.tsv", 0, 0, 0, 0)]
    bad = spark.read.parquet(str(tmp_path / "root" / "quarantine")).collect()
    assert [(r["file_name"], r["reason"]) for r in bad] == [("a.tsv", "bad_value:edad")]


def test_command_line_starts_from_delivered_files(spark, delivered, tmp_path):
    out = str(tmp_path / "ranking")
    assert main(["status_ranking", data_dir("sf0.01"), "--files", str(delivered), "--out", out]) == 0
    found = {r[0]: r[1] for r in spark.read.parquet(out).collect()}
    assert found == {"1 - Empleo Adecuado/Pleno": 3, "5 - Desempleo abierto": 1}
