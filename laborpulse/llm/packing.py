"""Packing documents into sequences of a fixed number of tokens by best fit."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborpulse.llm.best_fit import place
from laborpulse.llm.tables import Scratch, written
from laborpulse.llm.tokens import token_ids
from laborpulse.llm.words import small_slices

END_OF_DOCUMENT = 2


def cut(documents: DataFrame, tokenizer_dir: str, capacity: int) -> DataFrame:
    """The pieces of all documents: those longer than ``capacity`` are cut, the others stay whole.

    A document is its token ids and an end mark.  All of its pieces but the
    first are full.
    """
    def pieces(batches):
        for part in small_slices(batches):
            rows = []
            for i, text in enumerate(part["text"].to_pylist()):
                ids = np.append(token_ids(text, tokenizer_dir), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            own, piece, start, length, check = map(np.array, zip(*rows))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"].take(pa.array(own)), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(check, pa.int64())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(documents: DataFrame, tokenizer_dir: str, capacity: int = 1024) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens
    of its document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` in the
    sequence; sequences have no gaps but at their ends.  ``tokenizer_dir``
    must be readable on every executor.

    A null or empty text is its end mark alone.  Rows that repeat a ``doc_id``
    are packed as documents of their own; further columns are ignored; an
    empty table gives an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1 token")
    with Scratch(documents.sparkSession) as scratch:
        pieces = scratch.written(cut(documents, tokenizer_dir, capacity).withColumn("key", F.monotonically_increasing_id()), "pieces")
        whole = F.col("length") == capacity
        places = place(pieces.where(~whole).select("key", F.col("length").alias("size")), capacity, scratch)
        columns = ("doc_id", "piece", "start", "length", "ids_crc32")
        full = pieces.where(whole).select(*columns, F.col("key").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
        return written(full.union(pieces.join(places, "key").select(*columns, "sequence_id", "offset")), "packed")
