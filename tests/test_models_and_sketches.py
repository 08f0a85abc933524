"""Approximate and learned results, checked against brute force or held-out data."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laborpulse import jobs
from laborpulse.operators.learning import impute_income
from laborpulse.operators.versions import latest_versions
from laborpulse.operators.weighting import rake_weights
from tests.helpers import data_dir


def _rank_ok(values: list[int], q: float, got: int) -> bool:
    """``got`` equals an income whose rank lies within 0.01 n of q n."""
    n = len(values)
    s = sorted(values)
    lo, hi = q * n - 0.01 * n, q * n + 0.01 * n
    return any(v == got and lo - 1 <= r <= hi + 1 for r, v in enumerate(s, start=1))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_income_quantiles_by_status(spark, scale):
    folder = data_dir(scale)
    got = jobs.income_quantiles_by_status(spark, folder).toPandas()
    raw = spark.read.parquet(os.path.join(folder, "survey_records.parquet")).select(
        "condicion_actividad", "ingreso_laboral").where("ingreso_laboral IS NOT NULL").toPandas()
    groups = {k: g["ingreso_laboral"].astype(int).tolist() for k, g in raw.groupby("condicion_actividad", dropna=False)}
    assert len(got) == len(groups)
    for row in got.itertuples(index=False):
        values = groups[row.condicion_actividad]
        assert row.n == len(values)
        for q, v in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
            assert _rank_ok(values, q, int(v)), (row, q)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_median_income_by_province(spark, scale):
    folder = data_dir(scale)
    got = jobs.median_income_by_province(spark, folder).toPandas()
    named = jobs.decode_provinces(spark, folder).where("ingreso_laboral IS NOT NULL").select(
        "nombreprov", "ingreso_laboral").toPandas()
    groups = {k: g["ingreso_laboral"].astype(int).tolist() for k, g in named.groupby("nombreprov")}
    assert len(got) == len(groups)
    for row in got.itertuples(index=False):
        assert row.n == len(groups[row.nombreprov])
        assert _rank_ok(groups[row.nombreprov], 0.5, int(row.median))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_ids_by_province(spark, scale):
    folder = data_dir(scale)
    got = {r.provincia: r for r in jobs.approx_distinct_ids_by_province(spark, folder).collect()}
    exact = (spark.read.parquet(os.path.join(folder, "survey_records.parquet"))
             .groupBy("provincia").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids"))
             .collect())
    assert len(got) == len(exact)
    for r in exact:
        g = got[r.provincia]
        assert g.rows == r.rows
        assert abs(g.distinct_ids - r.ids) <= 0.05 * r.ids


def test_classifier_beats_majority_on_held_out(spark):
    folder = data_dir("sf0.01")
    predicted = jobs.classify_employment_status(spark, folder)
    latest = latest_versions(spark.read.parquet(os.path.join(folder, "survey_records.parquet")))
    held = latest.where(F.col("id") % 5 == 0).select("id", "condicion_actividad")
    joined = held.join(predicted, "id", "left").toPandas()
    assert len(joined) == held.count()
    assert joined["predicted_status"].notna().all()
    accuracy = (joined["predicted_status"] == joined["condicion_actividad"]).mean()
    majority = joined["condicion_actividad"].value_counts(normalize=True).iloc[0]
    assert accuracy >= majority + 0.02, (accuracy, majority)
    seen = set(latest.where(F.col("id") % 5 != 0).select("condicion_actividad").distinct().toPandas()
               ["condicion_actividad"])
    assert set(joined["predicted_status"]) <= seen


def test_income_imputation_beats_mean_on_held_out(spark):
    folder = data_dir("sf0.01")
    latest = latest_versions(spark.read.parquet(os.path.join(folder, "survey_records.parquet")))
    # Hide every fifth record's income from training and score the model on it.
    out = impute_income(latest, train_filter=F.col("id") % 5 != 1).toPandas()
    known = out[~out["imputed"]]
    train, test = known[known["id"] % 5 != 1], known[known["id"] % 5 == 1]
    truth = np.log1p(test["ingreso_laboral"].astype(float))
    model_err = np.sqrt(np.mean((np.log1p(test["ingreso_predicho"]) - truth) ** 2))
    base_err = np.sqrt(np.mean((np.log1p(train["ingreso_laboral"].astype(float)).mean() - truth) ** 2))
    assert model_err < base_err
    missing = out[out["imputed"]]
    assert len(missing) > 0 and missing["ingreso_imputado"].notna().all()
    assert (missing["ingreso_imputado"] >= 0).all()


def test_rake_meets_consistent_margins(spark):
    rows = [(g, p, s, w) for g in (1, 2) for p in (1, 2, 3) for s in ("m", "f")
            for w in [1.0 + p + (s == "m") * g, 2.0]]
    rows.append((1, None, "m", 3.0))
    rows.append((2, 1, "f", None))
    df = spark.createDataFrame(rows, "g int, provincia int, genero string, w double")
    # Margins agree on the total within each group (80); group 2 has no
    # record with a NULL province, so it has no target for one.
    targets = {1: {"1": 30.0, "2": 20.0, "3": 25.0, "<null>": 5.0}, 2: {"1": 30.0, "2": 20.0, "3": 30.0}}
    margins_rows = []
    for g in (1, 2):
        prov = targets[g]
        gen = {"m": 40.0, "f": 40.0}
        margins_rows += [(g, "provincia", k, v) for k, v in prov.items()]
        margins_rows += [(g, "genero", k, v) for k, v in gen.items()]
    margins = spark.createDataFrame(margins_rows, "g int, dimension string, category string, target double")
    out = rake_weights(df, "w", ["provincia", "genero"], margins, group=["g"]).toPandas()
    assert len(out) == len(rows)
    assert out.loc[out["w"].isna(), "raked_weight"].isna().all()
    for g in (1, 2):
        part = out[(out["g"] == g) & out["w"].notna()]
        by_p = part.groupby(part["provincia"].map(lambda v: "<null>" if v != v or v is None else str(int(v))))
        for k, v in by_p["raked_weight"].sum().items():
            assert math.isclose(v, targets[g][k], rel_tol=1e-6)
        for k, v in part.groupby("genero")["raked_weight"].sum().items():
            assert math.isclose(v, 40.0, rel_tol=1e-6)


def test_rake_keeps_schema(spark):
    schema = T.StructType([T.StructField("provincia", T.IntegerType()), T.StructField("w", T.DoubleType())])
    df = spark.createDataFrame([(1, 1.0), (2, 3.0)], schema)
    margins = spark.createDataFrame([("provincia", "1", 2.0), ("provincia", "2", 2.0)],
                                    "dimension string, category string, target double")
    out = rake_weights(df, "w", ["provincia"], margins)
    assert out.columns == ["provincia", "w", "raked_weight"]
    assert sorted(r.raked_weight for r in out.collect()) == [2.0, 2.0]
