"""Withheld counts, standard labels and the history of versions."""

import itertools
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from laborpulse import jobs
from laborpulse.operators.suppression import uncertain, withheld_cells
from laborpulse.operators.versions import latest_versions
from laborpulse.plans import cohorts, labels
from laborpulse.sources import read_survey
from laborpulse.sources.history import VersionHistory
from tests.helpers import assert_same_rows, data_dir, duckdb_frame


def possible(counts, withheld):
    """All tables of whole numbers that fit what is shown, by trying them out."""
    cells = np.argwhere(withheld)
    out = []
    for values in itertools.product(*(range(min(counts[i].sum(), counts[:, j].sum()) + 1) for i, j in cells)):
        table = counts.copy()
        table[tuple(cells.T)] = values
        if (table.sum(0) == counts.sum(0)).all() and (table.sum(1) == counts.sum(1)).all():
            out.append(table)
    return np.array(out)


@pytest.mark.parametrize("shape", [(2, 2), (2, 3), (3, 2), (3, 3)])
def test_small_counts_stay_uncertain_and_nothing_else_is_withheld(shape):
    rng, k, checked = np.random.default_rng(sum(shape)), 2, 0
    while checked < 25:
        counts = rng.choice([0, 0, 1, 1, 2, 3], shape)
        if not counts.any(axis=0).all() or not counts.any(axis=1).all():
            continue
        checked += 1
        small, withheld = (counts > 0) & (counts < k), withheld_cells(counts, k)
        if withheld.sum() > 7:
            continue

        def safe(hidden):
            tables = possible(counts, hidden)
            return all(len(set(tables[:, i, j])) > 1 for i, j in np.argwhere(small))

        assert withheld[small].all() and safe(withheld)
        for i, j in np.argwhere(withheld & ~small):
            less = withheld.copy()
            less[i, j] = False
            assert not safe(less)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_published_counts(spark, scale):
    found = jobs.withhold_small_counts(spark, data_dir(scale)).toPandas()
    true = latest_versions(read_survey(spark, data_dir(scale))).groupBy("anio", "canton", "etnia").count().toPandas()
    true = {(r.anio, None if r.canton != r.canton else int(r.canton), r.etnia): r["count"] for _, r in true.iterrows()}
    key = [(a, None if c != c else int(c), e) for a, c, e in zip(found.anio, found.canton, found.etnia)]
    found["true"] = [true.pop(k, 0) for k in key]
    assert not true and (found.records.isna() | (found.records == found.true)).all()
    assert found.records[(found.true > 0) & (found.true < 5)].isna().all()
    for total, by in (("canton_total", "canton"), ("etnia_total", "etnia")):
        assert (found.groupby(["anio", by], dropna=False).true.transform("sum") == found[total]).all()
    year = found[found.anio == found.anio.min()]
    counts, shown = (year.pivot(index="canton", columns="etnia", values=c).to_numpy() for c in ("true", "records"))
    assert uncertain(counts, np.isnan(shown), (counts > 0) & (counts < 5))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_labels_match_reference_sql(spark, scale):
    found = jobs.standardize_category_labels(spark, data_dir(scale)).toPandas()
    assert_same_rows(found, duckdb_frame(labels.CATEGORY_LABELS_SQL, data_dir(scale)))


def test_cleaned_survey(spark):
    survey = read_survey(spark, data_dir("odd"))
    cleaned = labels.with_standard_labels(survey, labels.category_labels(survey))
    assert cleaned.columns == survey.columns and cleaned.count() == survey.count()
    again = labels.category_labels(cleaned)
    assert again.where("spelling <> label").isEmpty()
    others = [c for c in survey.columns if c not in labels.LABEL_COLUMNS]
    assert cleaned.select(*others).exceptAll(survey.select(*others)).isEmpty()
    before, after = (dict(map(tuple, cohorts.cohort_sizes(s).collect())) for s in (survey, cleaned))
    expected = survey.groupBy(F.lower(F.trim("condicion_actividad"))).count().collect()
    assert after == {c: dict(map(tuple, expected)).get(c.lower(), 0) for c in before} and sum(after.values()) > sum(before.values())


def test_history_in_any_order_of_merges(spark, tmp_path):
    survey = read_survey(spark, data_dir("odd"))
    parts = [survey.where(F.pmod(F.xxhash64("id", "received_at"), F.lit(3)) == i) for i in (2, 0, 1)]
    whole, pieces = VersionHistory(spark, str(tmp_path / "a")), VersionHistory(spark, str(tmp_path / "b"))
    whole.merge(survey)
    for part in [*parts, parts[0]]:
        pieces.merge(part)
    (tmp_path / "b" / "versions-stopped").mkdir()
    a, b = whole.history(), pieces.history()
    assert a.columns == [*survey.columns, "valid_to"] and a.count() == survey.select("id", "received_at").distinct().count()
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty() and a.where("valid_to <= received_at").isEmpty()
    middle = survey.agg(F.median(F.unix_timestamp("received_at"))).first()[0]
    time = datetime(1970, 1, 1) + timedelta(seconds=int(middle))
    instant = F.timestamp_seconds(F.lit(int(middle)))
    then = latest_versions(survey.where(F.col("received_at") <= instant))
    current = b.where((F.col("received_at") <= instant) & (F.col("valid_to").isNull() | (F.col("valid_to") > instant))).drop("valid_to")
    assert then.count() > 100 and then.exceptAll(current).isEmpty() and current.exceptAll(then).isEmpty()
    assert pieces.as_of(time).exceptAll(then).isEmpty() and pieces.as_of(time).count() == then.count()


def test_history_shuffles_only_records_that_came_several_times(spark, tmp_path):
    # Made-up deliveries: single rows, copies, rows that differ under one id and time, later versions, and rows without an id.
    rows = spark.range(600).selectExpr(
        "if(id % 100 = 7, NULL, if(id % 20 = 1, id - 1, id)) AS id", "timestamp_seconds(if(id % 40 = 1, id - 1, id)) AS received_at",
        "if(id % 3 = 0, NULL, concat('label ', id % 5)) AS label")
    rows = rows.union(rows.where("id % 50 = 0"))
    once = rows.groupBy("id", "received_at").agg(F.max(F.struct(*rows.columns)).alias("row")).select("row.*")
    expected = once.withColumn("valid_to", F.lead("received_at").over(Window.partitionBy("id").orderBy("received_at")))
    history = VersionHistory(spark, str(tmp_path / "history"))
    for part in (rows.limit(0), rows.where("id < 300 OR id IS NULL"), rows.where("id >= 200")):
        history.merge(part)
    found = history.history()
    assert found.columns == expected.columns and found.count() == expected.count() < rows.count()
    assert found.exceptAll(expected).isEmpty() and found.where("valid_to IS NOT NULL").count() > 10
    several, single = (found._jdf.queryExecution().optimizedPlan().children().apply(i).toString() for i in (0, 1))
    assert "Window" in several and "Window" not in single
    several, single = (history.new_versions(rows)._jdf.queryExecution().optimizedPlan().children().apply(i).toString() for i in (0, 1))
    assert "max(struct" in several and "max(struct" not in single
