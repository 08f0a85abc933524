"""Prepare a text corpus for training: filter, deduplicate, mix and pack.

``run`` reads the table ``documents`` (doc_id, text, lang, source, n_chars) and
applies the stages in turn.  Each stage's result is written as Parquet and read
back, so a lost executor or a stopped job never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborpulse.llm.lines import remove_repeated_lines
from laborpulse.llm.mixing import mix
from laborpulse.llm.near_duplicates import near_duplicates
from laborpulse.llm.packing import pack
from laborpulse.llm.quality import keep_good
from laborpulse.llm.tables import written


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are very short or repeat themselves."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that resemble an earlier line, and documents that held nothing else."""
    return remove_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each group of near-duplicates.

    Rows that repeat a doc_id are deliveries of one document, of which one stays.
    """
    kept = near_duplicates(docs, percent=80).where("kept").select("doc_id").distinct()
    rows = docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
    # Rows without a doc_id all stay; their texts' hashes only spread them over tasks.
    same = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).orderBy(F.xxhash64(*docs.columns))
    copy = "_copy"
    while copy in map(str.lower, docs.columns):
        copy += "_"
    return rows.withColumn(copy, F.row_number().over(same)).where(f"{copy} = 1 OR doc_id IS NULL").drop(copy)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring sources to their target weights; documents of scarce sources may stand there up to three times."""
    return mix(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens, with the vocabulary in ``TOKENIZER_DIR``."""
    return pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_dedup),
    ("source mixing", mix_sources),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; returns the places of all pieces in the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
