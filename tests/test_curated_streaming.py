"""Curated-table merges and the delivery stream: order, batching, restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from laborpulse.operators.versions import latest_versions
from laborpulse.sources.curated import CuratedTable
from laborpulse.streaming.deliveries import DeliverySink, start_delivery_stream, wave_status_counts
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def survey(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.001"), "survey_records.parquet"))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="laborpulse-test-", dir="/tmp")


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def _split_files(survey, folder, parts, seed):
    """Write the rows in random order as ``parts`` files, named in arrival order."""
    os.makedirs(folder, exist_ok=True)
    shuffled = survey.withColumn("_r", F.rand(seed)).withColumn("_p", F.floor(F.col("_r") * parts))
    staging = folder + "_staging"
    shuffled.repartition(parts, "_p").drop("_r", "_p").write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    return staging, files


def test_merge_in_any_batches_equals_latest_versions(spark, survey, work):
    expected = latest_versions(survey)
    one = CuratedTable(spark, os.path.join(work, "one"))
    one.merge(survey)
    _same(one.read(), expected)
    split = CuratedTable(spark, os.path.join(work, "split"))
    for part in survey.randomSplit([1.0, 1.0, 1.0], seed=7):
        split.merge(part)
    _same(split.read(), expected)
    # Merging rows already merged changes nothing.
    split.merge(survey.limit(500))
    _same(split.read(), expected)


def test_merge_moves_record_to_new_wave(spark, survey, work):
    table = CuratedTable(spark, os.path.join(work, "t"))
    row = survey.where(F.col("mes").isNotNull()).orderBy("id", "received_at").limit(1)
    table.merge(row)
    moved = row.select(*[
        (F.col("received_at") + F.expr("INTERVAL 1 DAY")).alias(c) if c == "received_at"
        else ((F.col("mes") % 12) + 1).alias(c) if c == "mes" else F.col(c)
        for c in row.columns])
    table.merge(moved)
    out = table.read()
    assert out.count() == 1
    _same(out, moved)


def test_batch_name_makes_merge_exactly_once(spark, survey, work):
    table_root = os.path.join(work, "table")
    counts_root = os.path.join(work, "counts")
    sink = DeliverySink(table_root, counts_root, name="s")
    sink(survey, 0)
    sink(survey, 0)
    table = CuratedTable(spark, table_root)
    assert len(table.commits()) == 1
    _same(table.read(), latest_versions(survey))
    _same(CuratedTable(spark, counts_root).read(), wave_status_counts(latest_versions(survey)))


def test_stream_restart_neither_loses_nor_repeats(spark, survey, work):
    staging, files = _split_files(survey, os.path.join(work, "in"), 6, seed=3)
    source = os.path.join(work, "source")
    os.makedirs(source)
    table_root, counts_root = os.path.join(work, "table"), os.path.join(work, "counts")
    checkpoint = os.path.join(work, "checkpoint")

    def run():
        q = start_delivery_stream(spark, source, survey.schema, table_root, checkpoint,
                                  counts_root=counts_root, max_files_per_trigger=1)
        q.awaitTermination()

    for f in files[:2]:
        shutil.copy(os.path.join(staging, f), source)
    run()
    first = CuratedTable(spark, table_root).read().count()
    assert first > 0
    for f in files[2:]:
        shutil.copy(os.path.join(staging, f), source)
    run()
    # A restart with nothing new changes nothing.
    run()
    expected = latest_versions(survey)
    _same(CuratedTable(spark, table_root).read(), expected)
    _same(CuratedTable(spark, counts_root).read(), wave_status_counts(expected))


def test_merge_with_waves_kept_equals_exact_merge(spark, survey, work):
    exact = CuratedTable(spark, os.path.join(work, "exact"))
    kept = CuratedTable(spark, os.path.join(work, "kept"))
    parts = survey.randomSplit([1.0, 1.0], seed=11)
    for part in parts:
        exact.merge(part)
        kept.merge(part, ids_keep_wave=True)
    _same(kept.read(), exact.read())


def test_compact_keeps_content_and_batches(spark, survey, work):
    table = CuratedTable(spark, os.path.join(work, "t"))
    parts = survey.randomSplit([1.0, 1.0], seed=5)
    table.merge(parts[0], batch="s:0")
    table.compact()
    assert len(table.commits()) == 1
    _same(table.read(), latest_versions(parts[0]))
    assert table.merge(parts[0], batch="s:0") == []
    table.merge(parts[1], batch="s:1")
    _same(table.read(), latest_versions(survey))
    assert table.committed_batches() == {"s:0", "s:1"}


def test_spread_waves_over_several_writers(spark, survey, work):
    # Small pieces are normally merged by adaptive execution; keep them apart
    # here to see each wave written by several tasks.
    table = CuratedTable(spark, os.path.join(work, "t"), files_per_wave=3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table.merge(survey)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    _same(table.read(), latest_versions(survey))
    files = [f for r, _, fs in os.walk(os.path.join(work, "t", "data")) for f in fs if f.endswith(".parquet")]
    waves = latest_versions(survey).select("anio", "mes").distinct().count()
    assert len(files) > waves


def test_uncommitted_write_is_ignored_and_rerun_completes(spark, survey, work):
    root = os.path.join(work, "t")
    table = CuratedTable(spark, root)
    first, second = survey.randomSplit([1.0, 1.0], seed=9)
    table.merge(first)
    # A merge that stopped after writing its data but before its marker.
    (second.withColumn("token", F.lit("99999999999999999999-stopped"))
     .write.partitionBy("token", "anio", "mes").mode("append").parquet(os.path.join(root, "data")))
    _same(table.read(), latest_versions(first))
    table.merge(second)
    _same(table.read(), latest_versions(survey))
