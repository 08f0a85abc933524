"""Repair of conversations whose turns are missing, empty, repeated, cut off or given to the wrong speaker.

A conversation is well formed if it is empty or has user and assistant in
turns, after at most one system message.  Rows of a conversation are sorted
and pass through one task as a stream: what is kept of them is one letter
each, so a very long conversation needs little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from laborpulse.llm.repair_search import RepairSearch
from laborpulse.llm.words import small_slices

_SPACE = " \t\n\x0b\x0c\r"
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_FOLLOWS = {"su", "ua", "au"}


def _order() -> list[Column]:
    """Rows of a conversation by turn, nulls first; rows of one turn by role and text, so that copies are neighbours."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def _rows(conversations: DataFrame) -> DataFrame:
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, bool, dict]]:
    """Each row of a sorted stream, with its conversation and whether that is a new one."""
    last: list = []
    for batch in batches:
        for row in batch.to_pylist():
            yield row["conv_id"], [row["conv_id"]] != last, row
            last = [row["conv_id"]]


class _Report:
    """Counts of faults, and the search for the cheapest repair, of one conversation."""

    def __init__(self):
        self.counts = dict.fromkeys(_COUNTS, 0)
        self.search, self.initial, self.first, self.last = RepairSearch(), None, None, None

    def add(self, row: dict) -> None:
        initial, turn, fault = row["role"][:1], row["turn"], row["fault"]
        if turn is not None and turn != self.last:
            self.counts["gaps"] += 0 if self.last is None else turn - self.last - 1
            self.last = turn
        if fault:
            self.counts[fault] += 1
        if self.initial is not None and self.initial + initial not in _FOLLOWS:
            self.counts["illegal"] += 1
        self.initial = initial
        self.search.add(initial, fault in ("blank", "duplicate"), fault == "truncated")

    def row(self, conv_id) -> dict:
        self.counts["cost"], audit = self.search.result()
        return {"conv_id": conv_id, **self.counts, "audit": audit}


def repair_plans(conversations: DataFrame) -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    ``conversations`` has ``conv_id``, ``turn`` (a whole number), ``role`` and
    ``text``.  Returns one row per conversation: ``gaps`` (turn numbers that
    are missing between the first and the last), ``blank`` (rows without text),
    ``duplicate`` (role and text as in an earlier row), ``truncated`` (rows that
    don't end in ``.``, ``!`` or ``?``), ``illegal`` (neighbours whose roles may
    not follow each other), ``cost`` and ``audit``.  Each row counts for its
    first fault only.

    ``audit`` has a letter for each edit: K keeps a row, R gives it to the
    speaker whose turn it is (cost 1), D deletes it (2), I inserts an empty
    message (5).  Blank and duplicate rows must be deleted; truncated rows that
    stay cost 5 more.  Of equally cheap repairs the first in the alphabet is
    taken.

    Null roles and texts count as empty, null turns come first and leave no
    gaps, and rows with a null ``conv_id`` form one conversation.  Repeated
    rows are duplicates.  Further columns are ignored; an empty table gives an
    empty result.
    """
    trimmed = F.rtrim("text", F.lit(_SPACE))
    rows = _rows(conversations).select(
        "conv_id", "turn", "role", F.sha2("text", 256).alias("digest"), (trimmed == "").alias("blank"),
        (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(F.col("blank"), "blank").when(again, "duplicate").when(F.col("cut"), "truncated")
    # The window finds the rows of a conversation together and moves nothing.
    sorted_rows = rows.repartition("conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", *_order())

    def plan(batches):
        own, report, out = None, None, []
        for conv_id, new, row in _by_conversation(batches):
            if new:
                if report:
                    out.append(report.row(own))
                own, report = conv_id, _Report()
            report.add(row)
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if report:
            yield pa.RecordBatch.from_pylist([*out, report.row(own)], schema)

    kind = conversations.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string())])
    return sorted_rows.select("conv_id", "turn", "role", "fault").mapInArrow(
        plan, f"conv_id {kind.simpleString()}, {', '.join(f'{c} long' for c in _COUNTS)}, audit string")


def repaired_conversations(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages that ``plans``, made by ``repair_plans`` from the same rows, leave: ``conv_id``, ``place`` (from 0), ``role``, ``text``.

    Rows of a conversation stand together and in order in one partition.  Kept
    rows have their role and text unchanged, with nulls as empty.
    """
    texts = _rows(conversations).withColumn("audit", F.lit(None).cast("string"))
    audits = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    stream = texts.union(audits).repartition("conv_id").withColumn("digest", F.sha2("text", 256)).sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), *_order()).drop("digest")

    def apply(batches):
        edits, speaker, place = iter(()), "user", 0
        for part in small_slices(batches):
            out = []

            def say(conv_id, role, text):
                nonlocal speaker, place
                out.append({"conv_id": conv_id, "place": place, "role": role, "text": text})
                speaker, place = "assistant" if role[:1] == "u" else "user", place + 1

            for row in part.to_pylist():
                conv_id = row["conv_id"]
                if row["audit"] is not None:
                    edits, speaker, place = iter(row["audit"]), "user", 0
                    edit = next(edits, None)
                else:
                    if edit == "K":
                        say(conv_id, row["role"], row["text"])
                    elif edit == "R":
                        say(conv_id, speaker, row["text"])
                    edit = next(edits, None)
                while edit == "I":
                    say(conv_id, speaker, "")
                    edit = next(edits, None)
            yield pa.RecordBatch.from_pylist(out, schema)

    kind = conversations.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return stream.mapInArrow(apply, f"conv_id {kind.simpleString()}, place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the SHA-256 of the lines ``role:text`` of each conversation.

    Takes the result of ``repaired_conversations`` as it is, in its order.
    Conversations without messages have no row.
    """
    def digest(batches):
        own, total, out = None, None, []
        for conv_id, new, row in _by_conversation(batches):
            if new:
                if total:
                    out.append({"conv_id": own, "repaired_sha256": total.hexdigest()})
                own, total = conv_id, hashlib.sha256()
            else:
                total.update(b"\n")
            total.update(f"{row['role']}:{row['text']}".encode())
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if total:
            yield pa.RecordBatch.from_pylist([*out, {"conv_id": own, "repaired_sha256": total.hexdigest()}], schema)

    kind = repaired.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("repaired_sha256", pa.string())])
    return repaired.mapInArrow(digest, f"conv_id {kind.simpleString()}, repaired_sha256 string")
