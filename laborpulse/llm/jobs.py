"""Runnable corpus jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the Parquet tables ``documents`` (doc_id, text, source, ...)
and ``pages`` (page_id, url, html), as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from laborpulse.llm import archives, lines, mixing, near_duplicates, packing, passages, personal_data, quality, secrets
from laborpulse.llm.spans import span_digests
from laborpulse.session import new_work_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and index the captures in the order of their histories."""
    path = new_work_dir(spark, "archives")
    name = archives.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return archives.capture_index(archives.read_archives(spark, path, name)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure repetition in every document and decide which documents to keep."""
    return quality.quality_report(_documents(spark, data_dir))


def remove_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 35 words that occur more than once; report what is left of each document."""
    return passages.repeated_passage_digests(_documents(spark, data_dir))


def list_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find e-mail and IP addresses, cards, phone numbers, bank accounts and social security numbers."""
    return span_digests(personal_data.find_personal_data(_documents(spark, data_dir)), personal_data.BASE_KINDS)


def list_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passwords, keys and tokens by patterns and by a trained network."""
    return span_digests(secrets.find_secrets(_documents(spark, data_dir)), secrets.KINDS[:3])


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, with the vocabulary in ``TOKENIZER_DIR``."""
    return packing.pack(_documents(spark, data_dir), os.environ["TOKENIZER_DIR"])


def list_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, for each document, the lines that share 80% of their words with an earlier line of the corpus."""
    return lines.line_report(_documents(spark, data_dir))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with source weights 1, 2, 3 in turns takes from each document."""
    return mixing.mix_schedule(_documents(spark, data_dir))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85% of their 5-word shingles, directly or through others."""
    return near_duplicates.near_duplicates(_documents(spark, data_dir), percent=85)
