"""Spread of income, standard errors, small areas and seasons, against plain computations."""

import numpy as np
import pytest

from laborpulse import jobs
from laborpulse.plans import inference
from tests.helpers import assert_same_rows, data_dir, duckdb_frame


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_inequality_matches_all_pairs(spark, scale):
    found = jobs.income_inequality_by_province(spark, data_dir(scale)).toPandas()
    assert_same_rows(found, duckdb_frame(inference.INCOME_INEQUALITY_BY_PROVINCE_SQL, data_dir(scale)))


def test_inequality_of_equal_and_missing_incomes(spark):
    rows = [(i, 2015, 1 + i % 3, [0, 500, 999999][i % 3], 1.0 + i % 2) for i in range(12)]
    survey = spark.createDataFrame(rows, "id long, anio int, provincia int, ingreso_laboral int, factor_expansion double").selectExpr("*", "now() AS received_at")
    found = {r["provincia"]: r for r in inference.income_inequality_by_province(survey).collect()}
    assert set(found) == {1, 2} and tuple(found[1])[3:] == (None, None, None)
    assert tuple(found[2])[3:] == pytest.approx((0, 40, 10))


def test_estimates_and_their_errors(spark):
    found = jobs.survey_sampling_errors(spark, data_dir("sf0.1")).toPandas()
    assert_same_rows(found.drop(columns="standard_error"), duckdb_frame(inference.SURVEY_ESTIMATES_SQL, data_dir("sf0.1")))
    records = jobs.upsert_survey_records(spark, data_dir("sf0.1")).toPandas()
    records = records[(records.factor_expansion > 0) & records.provincia.notna()]
    groups = dict(list(records.groupby(["anio", "provincia"])))
    rng, near = np.random.default_rng(8), []
    for row in found[found.records >= 100].sample(90, random_state=2).itertuples():
        own = groups[row.anio, row.provincia]
        if row.measure != "unemployment_pct":
            own = own[own.ingreso_laboral.notna() & (own.ingreso_laboral != 999999)].sort_values("ingreso_laboral")
        w = own.factor_expansion.to_numpy() * rng.multinomial(len(own), np.full(len(own), 1 / len(own)), 3000)
        if row.measure == "median_income":
            reached = np.cumsum(w, axis=1)
            drawn = own.ingreso_laboral.to_numpy()[(reached >= reached[:, -1:] * (0.5 - 1e-12)).argmax(axis=1)]
        else:
            y = own.ingreso_laboral if row.measure == "mean_income" else 100 * own.condicion_actividad.str.strip(" ").isin(inference.UNEMPLOYED_STATUSES)
            drawn = w @ y.to_numpy(float) / w.sum(axis=1)
        near.append((row.measure, abs(row.standard_error - drawn.std()) <= 0.2 * drawn.std()))
    assert np.mean([ok for _, ok in near]) >= 0.95, near


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_canton_estimates(spark, scale):
    found = jobs.canton_unemployment_estimates(spark, data_dir(scale)).toPandas()
    direct = duckdb_frame(f"""
        SELECT anio, canton, count(*) AS records, 100 * coalesce(sum(factor_expansion) FILTER (
          WHERE trim(condicion_actividad) IN {inference.in_list(inference.UNEMPLOYED_STATUSES)}), 0) / sum(factor_expansion) AS direct_pct
        FROM ({inference.LATEST_SQL}) WHERE canton IS NOT NULL AND factor_expansion > 0 GROUP BY 1, 2""", data_dir(scale))
    assert_same_rows(found.drop(columns="estimate_pct"), direct)
    assert (found.groupby("anio").estimate_pct.std() < found.groupby("anio").direct_pct.std()).all()


def test_strength_is_borrowed_as_far_as_errors_need():
    rng = np.random.default_rng(2)
    x = np.stack([np.ones(60), rng.random(60), rng.random(60)], axis=1)
    v, truth = rng.uniform(0.001, 0.02, 60), x @ [0.1, 0.2, 0.1] + rng.normal(0, 0.05, 60)
    y = truth + rng.normal(0, np.sqrt(v))
    found = inference.borrow_strength(y, x, v)
    assert ((found - truth) ** 2).mean() < 0.7 * ((y - truth) ** 2).mean()
    # The variance that explains the errors can be read off any area that moved.
    fits = []
    for s in np.linspace(1e-6, 0.02, 20001):
        w = 1 / (v + s)
        b = np.linalg.solve(x.T @ (x * w[:, None]), x.T @ (w * y))
        fits.append((abs((w * (y - x @ b) ** 2).sum() - 57), s, b))
    _, s, b = min(fits, key=lambda f: f[0])
    assert found == pytest.approx((s * y + v * (x @ b)) / (s + v), abs=1e-4)
    assert inference.borrow_strength(x @ [0.1, 0.2, 0.1], x, v) == pytest.approx(x @ [0.1, 0.2, 0.1])


@pytest.mark.parametrize("n", [24, 37, 96])
def test_seasonal_parts_fulfil_both_rules(n):
    rng, month = np.random.default_rng(n), (np.arange(n) + 5) % 12
    y = 5 + 0.05 * np.arange(n) + np.sin(month / 12 * 2 * np.pi) + rng.normal(0, 0.3, n)
    season, trend = inference.seasonal_parts(y, month)
    means = np.array([(y - trend)[month == m].mean() for m in range(12)])
    assert season == pytest.approx(means[month] - means.mean())
    for i in range(n):
        near = np.argsort(np.abs(np.arange(n) - i), kind="stable")[:19]
        d = np.abs(near - i)
        line = np.polyfit(near - i, (y - season)[near], 1, w=np.sqrt((1 - (d / d.max()) ** 3) ** 3))
        assert trend[i] == pytest.approx(line[1])


def test_seasonal_adjustment(spark):
    found = jobs.seasonally_adjusted_unemployment(spark, data_dir("sf0.1")).toPandas()
    assert len(found) > 1000 and not found.duplicated(["provincia", "anio", "mes"]).any()
    season = (found.unemployment_pct - found.adjusted_pct).groupby([found.provincia, found.mes])
    assert season.std().max() < 1e-9
    assert jobs.seasonally_adjusted_unemployment(spark, data_dir("sf0.001")).columns == list(found.columns)
