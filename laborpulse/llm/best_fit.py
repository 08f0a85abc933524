"""Best-fit packing in synchronous rounds.

In each round, items and the gaps of open sequences are sorted together by
size, in ranges over all tasks.  A sweep upwards then gives each gap the
largest waiting item that fits it, as a closing bracket takes the last open
one: an item and a gap belong together if they stand next to each other among
all rows of the same bracket depth.  So the depth, a running total over the
ranges, ranks the items that compete for the same gaps, and no two get one.
Gaps shrink by what they took, and the next round follows.  New sequences are
opened when nothing fits any more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborpulse.llm.tables import Scratch

ROWS_PER_RANGE = 100_000
#: Sequences opened at a time, as a share of those that the waiting items would fill.
OPENED = 0.7
_STATE = "size long, is_gap boolean, key long"


def _new_sequences(total: int, capacity: int) -> int:
    return int(OPENED * total / capacity) + 1


def _sweep(state: DataFrame, rows: int, scratch: Scratch) -> DataFrame:
    """``state`` with ``mate`` and ``mate_size``: the gap that an item gets, or the item that a gap gets, or null."""
    def depth(batches):
        total, part = 0, TaskContext.get().partitionId()
        for b in batches:
            step = 1 - 2 * b["is_gap"].to_numpy(zero_copy_only=False).astype(np.int64)
            own = total + np.cumsum(step)
            total = int(own[-1]) if len(own) else total
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(own), pa.array(np.full(len(own), part))], [*b.schema.names, "depth", "part"])

    order = ["size", "is_gap", "key"]
    ranged = state.repartitionByRange(rows // ROWS_PER_RANGE + 1, *order).sortWithinPartitions(*order)
    swept = scratch.written(ranged.mapInArrow(depth, f"{_STATE}, depth long, part long"), "swept")
    step, before, starts = F.when(F.col("is_gap"), -1).otherwise(1), 0, []
    for part, change in sorted(swept.groupBy("part").agg(F.sum(step)).collect()):  # one row for each range
        starts.append((part, before))
        before += change
    starts = state.sparkSession.createDataFrame(starts, "part long, before long")
    level = F.col("before") + F.col("depth") + F.col("is_gap").cast("int")
    row = F.struct("is_gap", "key", "size")
    beside = Window.partitionBy("level").orderBy(*order)
    paired = swept.join(F.broadcast(starts), "part").withColumn("level", level).select(
        *order, F.when(F.col("is_gap"), F.lag(row).over(beside)).otherwise(F.lead(row).over(beside)).alias("other"))
    mate = F.when(F.col("other.is_gap") != F.col("is_gap"), F.col("other"))
    return paired.select(*order, mate["key"].alias("mate"), mate["size"].alias("mate_size"))


def _finish(sizes: np.ndarray, keys: np.ndarray, gaps: np.ndarray, sequences: np.ndarray, opened: int, capacity: int):
    """The same rounds in memory, for the last ``ROWS_PER_RANGE`` rows; yields items, their sequences and their gaps' sizes."""
    while len(sizes):
        size, is_gap, key = np.concatenate([sizes, gaps]), np.repeat([0, 1], [len(sizes), len(gaps)]), np.concatenate([keys, sequences])
        order = np.lexsort((key, is_gap, size))
        level = np.cumsum(1 - 2 * is_gap[order]) + is_gap[order]
        order = order[np.argsort(level, kind="stable")]
        level = np.sort(level)
        at = np.flatnonzero((level[1:] == level[:-1]) & (is_gap[order][:-1] == 0) & (is_gap[order][1:] == 1))
        item, gap = order[at], order[at + 1] - len(sizes)
        if len(item):
            yield keys[item], sequences[gap], gaps[gap]
            gaps = gaps.copy()
            gaps[gap] -= sizes[item]
            left = np.delete(np.arange(len(sizes)), item)
            sizes, keys = sizes[left], keys[left]
            useful = gaps >= sizes.min(initial=capacity)
            gaps, sequences = gaps[useful], sequences[useful]
        else:
            new = _new_sequences(int(sizes.sum()), capacity)
            gaps, sequences = np.append(gaps, np.full(new, capacity)), np.append(sequences, -1 - opened - np.arange(new))
            opened += new


def place(items: DataFrame, capacity: int, scratch: Scratch) -> DataFrame:
    """Places for ``items`` (``key``, distinct, and ``size``, 1 to ``capacity`` - 1): ``key``, ``sequence_id`` (below 0), ``offset``."""
    spark = items.sparkSession
    state = items.select(F.col("size").cast("long"), F.lit(False).alias("is_gap"), "key")
    placed, opened, found = [], 0, 0
    while True:
        left = state.agg(F.count("*").alias("rows"), F.count_if(~F.col("is_gap")).alias("items"),
                         F.sum(F.when(~F.col("is_gap"), F.col("size"))).alias("total"), F.min(F.when(~F.col("is_gap"), F.col("size"))).alias("least")).first()
        if left["rows"] <= ROWS_PER_RANGE:
            break
        if not found:
            new = _new_sequences(left["total"], capacity)
            state = state.union(spark.range(new).select(F.lit(capacity).cast("long"), F.lit(True), -1 - opened - F.col("id")))
            opened += new
        matched = scratch.written(_sweep(state.where(~F.col("is_gap") | (F.col("size") >= left["least"])), left["rows"], scratch), "round")
        taken = matched.where("NOT is_gap AND mate IS NOT NULL")
        placed.append(taken.select("key", F.col("mate").alias("sequence_id"), (capacity - F.col("mate_size")).alias("offset")))
        found = taken.count()
        state = matched.where("is_gap OR mate IS NULL").select((F.col("size") - F.coalesce("mate_size", F.lit(0))).alias("size"), "is_gap", "key")

    def finish(batches):
        rows = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches if b.num_rows]
        if not rows:
            return
        size, is_gap, key = (np.concatenate(c) for c in zip(*rows))
        for keys, sequences, sizes in _finish(size[~is_gap], key[~is_gap], size[is_gap], key[is_gap], opened, capacity):
            yield pa.RecordBatch.from_pydict({"key": keys, "sequence_id": sequences, "offset": capacity - sizes})

    out = scratch.written(state.coalesce(1).mapInArrow(finish, "key long, sequence_id long, offset long"), "last")
    for part in placed:
        out = out.union(part)
    return out
