"""Every corpus operation on an empty table, and on rows with nulls, copies and column names that the operations use inside.

All texts are made up for the tests.
"""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from laborpulse.llm import lines, mixing, near_duplicates, order_minhash, packing, passages, personal_data, quality, secrets

SCHEMA = "doc_id long, text string, source string"
FURTHER = ["row", "copy", "node", "key", "key_1", "size", "band", "bands", "a", "b", "group", "line", "label", "offset", "finish",
           "_copy", "_doc", "_gone", "_text", "_key", "_order", "_size", "_time", "_number", "_source", "_target", "_sent", "_hash"]
REPORTS = {
    "quality": quality.quality_report,
    "passages": passages.repeated_passage_digests,
    "fingerprints": lambda docs: order_minhash.fingerprint_texts(docs, {"text": "fingerprint", "source": "other"}, {"alike": ("text", "source")}).select(
        "doc_id", "fingerprint", "other", "alike"),
    "personal data": personal_data.find_personal_data,
    "secrets": secrets.find_secrets,
    "lines": lines.line_report,
    "mix": mixing.mix_schedule,
    "near-duplicates": near_duplicates.near_duplicates,
    "packing": lambda docs: packing.pack(docs, os.environ["TOKENIZER_DIR"]).drop("sequence_id", "offset"),
}
STAGES = dict(corpus_pipeline.STAGES[:-1])


def text(seed, n=80):
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 900, n))


def rows():
    long = text(1) + "\n" + text(2) + " password=Zk81hTq0PwLx77 +44 20 7946 0958"
    one = [(1, long, "a"), (1, long, "a"), (2, long, "b"), (3, text(3), None), (None, text(4), "a"), (None, text(4), "a"),
           (None, None, None), (4, None, "b"), (5, "", "b"), (6, " \n\t", "a"), (7, text(5), "b")]
    return one


def counted(frame):
    return Counter(tuple(map(repr, r)) for r in frame.collect())


@pytest.fixture(scope="module")
def plain(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def wide(plain):
    return plain.select("*", *(F.lit(None if i % 2 else name).cast("string").alias(name) for i, name in enumerate(FURTHER)))


@pytest.mark.parametrize("name", REPORTS)
def test_reports(spark, plain, wide, name):
    assert REPORTS[name](spark.createDataFrame([], SCHEMA)).count() == 0
    found = counted(REPORTS[name](plain))
    assert found and found == counted(REPORTS[name](wide))


@pytest.mark.parametrize("name", STAGES)
def test_stages(spark, plain, wide, name):
    none = STAGES[name](spark, spark.createDataFrame([], SCHEMA), "")
    assert none.columns == plain.columns and none.count() == 0
    found = STAGES[name](spark, wide, "")
    assert found.columns == wide.columns
    kept = counted(found.select(plain.columns))
    assert kept and kept == counted(STAGES[name](spark, plain, ""))


def test_pipeline_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
