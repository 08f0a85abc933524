"""Removal of lines that resemble an earlier line, by an exact set-similarity join.

A line is the set of its words.  Words are ordered from rare to common, so two
similar lines share one of their first few words (the prefix filter).  Lines
that share a prefix word are compared by length, by the place of the word, and
by 128 parity bits of their words, of which each word that differs flips one.  What passes is verified on the full sets.

Lines with equal sets are joined first.  Of very many similar lines, each is
checked against the earliest 8 that pass the filters; only if all of these
fail is it compared with the rest.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborpulse.llm.pairs import similar_pairs
from laborpulse.llm.shingles import shingle_sets
from laborpulse.llm.tables import Scratch, written
from laborpulse.llm.words import mix, small_slices, span_fingerprints, text_bytes, word_spans, words_of

#: Words are counted in a table of fixed size; words that share a slot count as equally frequent.
SLOTS = 1 << 18
FIRST_TRIES = 8
#: Bits of the map that tells which lines are needed for verification.
MAP_BITS = 1 << 23
SHELF_LINES = 25_000
RUN_LINES = 1 << 20
_POSTING = ("token", "doc", "line", "size", "place", "even", "odd", "open")


def _word_levels(documents: DataFrame) -> np.ndarray:
    """For each slot, how common its words are in the corpus, on a scale of 0 to 63."""
    width = SLOTS // 16

    def count(batches):
        total = np.zeros(SLOTS, np.int64)
        for part in small_slices(batches):
            words, _ = words_of(part["text"])
            total += np.bincount((words % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        for k in range(16):
            own = total[k * width:(k + 1) * width]
            if own.any():
                yield pa.RecordBatch.from_pydict({"block": [k], "counts": [own.tobytes()]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.int64) for c in table["counts"].to_pylist())
        return pa.table({"block": table["block"][:1], "counts": [total.tobytes()]})

    total = np.zeros(SLOTS, np.int64)
    counted = documents.select("text").mapInArrow(count, "block long, counts binary")
    for row in counted.groupBy("block").applyInArrow(add, "block long, counts binary").collect():  # 16 rows of fixed size
        total[row["block"] * width:(row["block"] + 1) * width] = np.frombuffer(row["counts"], np.int64)
    return np.minimum(np.floor(2 * np.log2(total + 1)), 63).astype(np.uint64)


def _prefix(size: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's first words must be looked up; none for a set so small that only an equal one is similar."""
    return np.where(100 * size < percent * (size + 1), 0, size - -(-percent * size // 100) + 1)


def _describe(part: pa.RecordBatch, levels: np.ndarray, percent: int, min_words: int) -> pa.RecordBatch:
    """One row for each line of enough words: its place, size, set key, parity bits and prefix words."""
    data, offsets = text_bytes(part["text"])
    starts = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    starts = starts[starts <= len(data)]
    begin, end, bounds = word_spans(data, starts)
    words = span_fingerprints(data, begin, end)
    line = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    # One sort key holds the line, how common the word is, and 38 bits of the word.
    level = levels[(words % np.uint64(SLOTS)).astype(np.int64)]
    keys = (line << np.uint64(44)) | (level << np.uint64(38)) | (mix(words, 51) >> np.uint64(26))
    # The key has room for 2**20 lines, so longer texts are sorted in runs of that many.
    runs = []
    for start in range(0, len(bounds) - 1, RUN_LINES):
        own = np.sort(keys[bounds[start]:bounds[min(start + RUN_LINES, len(bounds) - 1)]])
        own = own[np.concatenate([np.ones(min(len(own), 1), bool), own[1:] != own[:-1]])]
        runs.append((start + (own >> np.uint64(44)).astype(np.int64), own & np.uint64(2**44 - 1)))
    line, token = (np.concatenate(column) for column in zip((np.zeros(0, np.int64), np.zeros(0, np.uint64)), *runs))
    first = np.flatnonzero(np.concatenate([np.ones(min(len(line), 1), bool), line[1:] != line[:-1]]))
    size = np.diff(np.append(first, len(line)))
    if len(first):
        code = mix(token, 52)
        set_keys = [np.add.reduceat(mix(token, 53 + k), first).view(np.int64) for k in (0, 1)]
        bit, half = np.uint64(1) << (code & np.uint64(63)), (code >> np.uint64(6)) & np.uint64(1)
        even, odd = (np.bitwise_xor.reduceat(bit * (half == k), first).view(np.int64) for k in (0, 1))
    else:
        set_keys, even, odd = [np.zeros(0, np.int64)] * 2, np.zeros(0, np.int64), np.zeros(0, np.int64)
    lines = line[first]
    text = np.searchsorted(offsets, starts[lines], side="right") - 1
    number = lines - np.searchsorted(starts, offsets[text])
    long_enough = np.flatnonzero(size >= min_words)
    depth = _prefix(size, percent)[long_enough]
    ends = np.cumsum(depth)
    at = np.repeat(first[long_enough] - (ends - depth), depth) + np.arange(int(depth.sum()))
    prefix = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(token[at].view(np.int64)))
    return pa.RecordBatch.from_pydict({
        "key_1": set_keys[0][long_enough], "key_2": set_keys[1][long_enough],
        "doc_id": part["doc_id"].cast(pa.int64()).take(pa.array(text[long_enough])), "line": pa.array(number[long_enough], pa.int32()),
        "size": pa.array(size[long_enough], pa.int32()), "even": even[long_enough], "odd": odd[long_enough], "prefix": prefix})


def _post(batches, shelves: int):
    """Deal out the prefix words of lines to shelves, in packed columns."""
    for b in batches:
        if b.num_rows:
            prefix = b["prefix"]
            depth = np.diff(prefix.offsets.to_numpy())
            token = prefix.flatten().to_numpy().view(np.uint64)
            at = np.repeat(np.arange(b.num_rows), depth)
            columns = {
                "token": token, "doc": b["doc_id"].to_numpy()[at], "line": b["line"].to_numpy()[at], "size": b["size"].to_numpy()[at],
                "place": (np.arange(len(at)) - np.repeat(np.cumsum(depth) - depth, depth)).astype(np.int32),
                "even": b["even"].to_numpy()[at], "odd": b["odd"].to_numpy()[at], "open": b["open"].to_numpy(zero_copy_only=False)[at]}
            shelf = (mix(token, 55) % np.uint64(shelves)).astype(np.int64)
            order = np.argsort(shelf, kind="stable")
            cuts = np.searchsorted(shelf[order], np.arange(shelves + 1))
            some = np.flatnonzero(np.diff(cuts))
            packed = {c: [v[order[cuts[k]:cuts[k + 1]]].tobytes() for k in some] for c, v in columns.items()}
            yield pa.RecordBatch.from_pydict({"shelf": pa.array(some, pa.int64()), **{c: pa.array(v, pa.binary()) for c, v in packed.items()}})


def _match(rows: pa.Table, percent: int, tries: int | None) -> pa.Table:
    """For each open line, earlier lines that pass all filters: the first ``tries`` for each prefix word, or all."""
    kinds = dict(zip(_POSTING, (np.uint64, np.int64, np.int32, np.int32, np.int32, np.uint64, np.uint64, np.bool_)))
    p = {c: np.frombuffer(b"".join(rows[c].to_pylist()), kind) for c, kind in kinds.items()}
    order = np.lexsort((p["line"], p["doc"], p["token"]))
    p = {c: v[order] for c, v in p.items()}
    new = np.ones(len(order), dtype=bool)
    new[1:] = p["token"][1:] != p["token"][:-1]
    start = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    rank = np.arange(len(order)) - start
    found, passed = [], np.zeros(len(order), np.int64)
    waiting, k = np.flatnonzero(p["open"] & (rank > 0)), 0
    while len(waiting):
        a, b = start[waiting] + k, waiting
        size_a, size_b = p["size"][a].astype(np.int64), p["size"][b].astype(np.int64)
        shared = -(-percent * (size_a + size_b) // (100 + percent))
        fits = np.minimum(size_a - p["place"][a], size_b - p["place"][b]) >= shared
        apart = sum(np.bitwise_count(p[c][a] ^ p[c][b]).astype(np.int64) for c in ("even", "odd"))
        fits &= apart <= size_a + size_b - 2 * shared
        found.append(np.stack([a[fits], b[fits]]))
        passed[b[fits]] += 1
        k += 1
        waiting = waiting[(rank[waiting] > k) & (True if tries is None else passed[waiting] < tries)]
    a, b = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
    return pa.table({"doc_a": p["doc"][a], "line_a": p["line"][a], "doc_b": p["doc"][b], "line_b": p["line"][b],
                     "more": passed[b] == (tries or -1)})


def _slots(doc: np.ndarray, line: np.ndarray) -> np.ndarray:
    """The place of each line in the map of needed lines."""
    return (mix(doc.astype(np.int64).view(np.uint64) ^ mix(line.astype(np.uint64), 56), 57) % np.uint64(MAP_BITS)).astype(np.int64)


def _needed(found: DataFrame) -> np.ndarray:
    """A map of fixed size of all lines in candidate pairs.

    It only spares the shuffle lines that nobody asks for; with more
    candidates than bits it lets all lines through.
    """
    def mark(batches):
        total = np.zeros(MAP_BITS, bool)
        for b in batches:
            for side in "ab":
                total[_slots(b[f"doc_{side}"].to_numpy(), b[f"line_{side}"].to_numpy())] = True
        for k, part in enumerate(np.packbits(total).reshape(16, -1)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"block": [k], "bits": [part.tobytes()]})

    def join(table: pa.Table) -> pa.Table:
        bits = np.bitwise_or.reduce([np.frombuffer(b, np.uint8) for b in table["bits"].to_pylist()])
        return pa.table({"block": table["block"][:1], "bits": [bits.tobytes()]})

    total = np.zeros((16, MAP_BITS // 128), np.uint8)
    marked = found.select("doc_a", "line_a", "doc_b", "line_b").mapInArrow(mark, "block long, bits binary")
    for row in marked.groupBy("block").applyInArrow(join, "block long, bits binary").collect():  # 16 rows of fixed size
        total[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return total.reshape(-1)


def _needed_lines(documents: DataFrame, needed: np.ndarray) -> DataFrame:
    """The lines on the map, as ``doc_id`` (the line's name) and ``text``."""
    def pick(batches):
        for part in small_slices(batches):
            texts = [(t or "").split("\n") for t in part["text"].to_pylist()]
            counts = np.array([len(t) for t in texts])
            doc = np.repeat(part["doc_id"].to_numpy(), counts)
            line = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            slot = _slots(doc, line)
            own = np.flatnonzero((needed[slot >> 3] >> (7 - (slot & 7))) & 1).tolist()
            lines = [t for text in texts for t in text]
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array([f"{doc[i]}:{line[i]}" for i in own], pa.string()),
                                              "text": pa.array([lines[i] for i in own], pa.string())})

    return documents.mapInArrow(pick, "doc_id string, text string")


def _line_id(doc: str, line: str):
    return F.concat_ws(":", doc, line)


def repeated_lines(documents: DataFrame, percent: int = 80, min_words: int = 1) -> DataFrame:
    """The lines (``doc_id``, ``line`` from 0) that resemble an earlier line of the corpus.

    Two lines are similar if they share ``percent`` of their distinct words.
    Earlier means a smaller ``doc_id``, which must be a whole number, or a
    smaller line number in the same document.  A line is removed if any
    earlier line is similar, removed or not, so the result doesn't depend on
    an order of removal.  Lines without words, and those of fewer than
    ``min_words`` distinct words, stay.

    Null texts have no lines; lines of rows with a null ``doc_id`` stay.  Rows
    that repeat a ``doc_id`` count as one document.  Further columns are
    ignored; an empty table gives an empty result.
    """
    documents = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with Scratch(documents.sparkSession) as scratch:
        return written(_later_lines(documents, percent, min_words, scratch), "repeated-lines")


def _later_lines(documents: DataFrame, percent: int, min_words: int, scratch: Scratch) -> DataFrame:
    levels = _word_levels(documents)

    def describe(batches):
        for part in small_slices(batches):
            yield _describe(part, levels, percent, min_words)

    lines = scratch.written(documents.mapInArrow(
        describe, "key_1 long, key_2 long, doc_id long, line int, size int, even long, odd long, prefix array<long>"), "lines")
    # Of equal sets the earliest line stands for all; a struct's minimum is that of its first fields.
    first = F.min(F.struct("doc_id", "line", "size", "even", "odd", "prefix")).alias("first")
    sets = scratch.written(lines.groupBy("key_1", "key_2").agg(first).select("first.*"), "sets")
    copies = lines.select("doc_id", "line").join(sets.select("doc_id", "line"), ["doc_id", "line"], "left_anti")
    sets = sets.where(F.size("prefix") > 0)
    shelves = sets.count() // SHELF_LINES + 1
    words = partial(shingle_sets, size=1, lower=False)

    def similar(sets: DataFrame, tries: int | None) -> tuple[DataFrame, DataFrame]:
        packed = sets.mapInArrow(lambda batches: _post(batches, shelves), "shelf long, " + ", ".join(f"{c} binary" for c in _POSTING))
        found = scratch.written(packed.groupBy("shelf").applyInArrow(
            lambda t: _match(t, percent, tries), "doc_a long, line_a int, doc_b long, line_b int, more boolean"), "candidates")
        pairs = found.select(_line_id("doc_a", "line_a").alias("a"), _line_id("doc_b", "line_b").alias("b")).distinct()
        texts = _needed_lines(documents, _needed(found))
        links = scratch.written(similar_pairs(pairs, texts, words, percent, scratch), "links")
        later = links.select(F.split("b", ":").alias("b")).select(
            F.col("b")[0].cast("long").alias("doc_id"), F.col("b")[1].cast("int").alias("line")).distinct()
        left = found.where("more").select(F.col("doc_b").alias("doc_id"), F.col("line_b").alias("line")).distinct()
        return later, left.join(later, ["doc_id", "line"], "left_anti")

    later, left = similar(sets.withColumn("open", F.lit(True)), FIRST_TRIES)
    removed = copies.union(later)
    if not left.isEmpty():
        again = sets.join(left.withColumn("open", F.lit(True)), ["doc_id", "line"], "left").withColumn("open", F.coalesce("open", F.lit(False)))
        removed = removed.union(similar(again, None)[0])
    return removed.distinct()


def line_report(documents: DataFrame, percent: int = 80, min_words: int = 1) -> DataFrame:
    """One row per document: ``doc_id``, ``n_lines`` and ``removed_lines``, the numbers of the lines that ``repeated_lines`` finds."""
    gone = repeated_lines(documents, percent, min_words).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.sort_array(F.collect_set("line")).alias("_gone"))
    counted = documents.select("doc_id", F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0)).alias("n_lines"))
    counted = counted.withColumn("n_lines", F.greatest("n_lines", F.lit(0)))
    return counted.join(gone, F.col("doc_id") == F.col("_doc"), "left").select(
        "doc_id", "n_lines", F.coalesce("_gone", F.array().cast("array<int>")).alias("removed_lines"))


def remove_repeated_lines(documents: DataFrame, percent: int = 80, min_words: int = 1) -> DataFrame:
    """The documents without the lines that ``repeated_lines`` finds, with all of their columns.

    A document of which no word is left is a copy of earlier lines and goes.
    """
    gone = repeated_lines(documents, percent, min_words).groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_gone"))
    kept = F.array_join(F.filter(F.split("row.text", "\n", -1), lambda _, i: ~F.array_contains("_gone", i)), "\n")
    rows = documents.select(F.struct("*").alias("row")).join(gone, F.col("row.doc_id") == F.col("_doc"), "left")
    rows = rows.select("row", "_gone", F.when(F.col("_gone").isNull(), F.col("row.text")).otherwise(kept).alias("_text"))
    return (rows.where(F.col("_gone").isNull() | F.col("_text").rlike(r"[^\x20\x09-\x0D]"))
            .select(*(F.col("_text").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns)))
