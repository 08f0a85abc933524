"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Rows are dealt out to blocks by a hash of their id.  Each block is packed into
an R-tree, through which all anchors pass as a stream, so a task holds one
block and one batch of anchors.  The best rows of all blocks are then merged
for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborpulse.llm.vector_tree import VectorTree

ROWS_PER_BLOCK = 1 << 17
SCALE = 256
_LONG = 2**63 - 1
_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of whole numbers, floor(256 * x); those shorter than ``width`` end in zeros."""
    offsets = column.offsets.to_numpy()
    values, lengths = column.flatten().to_numpy(zero_copy_only=False), np.diff(offsets)
    row, place = np.repeat(np.arange(len(lengths)), lengths), np.arange(len(values)) - np.repeat(offsets[:-1] - offsets[0], lengths)
    out = np.zeros((len(column), width or max(int(lengths.max(initial=0)), 1)))
    fits = place < out.shape[1]
    out[row[fits], place[fits]] = np.floor(values[fits].astype(np.float64) * SCALE)
    return out


def _tree(rows: list[pa.RecordBatch]) -> VectorTree:
    """The tree of one block; of rows with the same id, that with the smallest label and vector stays."""
    table = pa.Table.from_batches(rows).combine_chunks()
    ids = table["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    again = np.flatnonzero(np.diff(ids[order]) == 0)
    if len(again):
        best: dict[int, tuple] = {}
        for i in np.flatnonzero(np.isin(ids, ids[order[again]])).tolist():
            own = (table["label"][i].as_py(), table["vector"][i].as_py(), i)
            best[ids[i]] = min(best.get(ids[i], own), own)
        drop = set(np.flatnonzero(np.isin(ids, list(best))).tolist()) - {i for *_, i in best.values()}
        table = table.take([i for i in range(len(ids)) if i not in drop]).combine_chunks()
    return VectorTree(_matrix(table["vector"].combine_chunks()), table["vec_id"].to_numpy(), table["label"].to_numpy())


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Sorted batches cut where the block or the role of the rows changes."""
    for batch in batches:
        key = 2 * batch["block"].to_numpy() + batch["is_anchor"].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                yield int(key[a]) >> 1, bool(key[a] & 1), batch.slice(a, b - a)


def _best(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int, percent: tuple[int, int]) -> DataFrame:
    """For each anchor and each of its positives, the best ``k`` rows whose scores are within ``percent`` of the positive's.

    An anchor whose ``positives`` are null has one search without bounds.
    """
    def search(batches):
        block, data, tree = -1, [], None
        for own, is_anchor, part in _runs(batches):
            if own != block:
                block, data, tree = own, [], None
            if not is_anchor:
                data.append(part)
                continue
            if tree is None:
                if not data:
                    continue
                tree, data = _tree(data), []
            out = []
            vectors = _matrix(part["vector"], tree.vectors.shape[1])
            for anchor, label, query, positives in zip(part["vec_id"].to_pylist(), part["label"].to_pylist(), vectors, part["positives"].to_pylist()):
                marks = [(None, None)] if positives is None else [(p["id"], p["score"]) for p in positives]
                bounds = [(-np.inf, np.inf) if s is None else (-(-percent[0] * s // 100), percent[1] * s // 100) for _, s in marks]
                for mark, found in zip(marks, tree.search(query, label, same_label, anchor, bounds, k)):
                    out += [(anchor, *mark, i, max(-_LONG, min(score, _LONG))) for score, i in found]
            names = [column.split()[0] for column in _FOUND.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(5)], names)

    spark = rows.sparkSession
    blocks = max(rows.count() // ROWS_PER_BLOCK + 1, spark.sparkContext.defaultParallelism)
    none = F.lit(None).cast("array<struct<id:bigint,score:bigint>>")
    dealt = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("is_anchor"),
                        "vec_id", "label", "vector", none.alias("positives"))
    visits = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("is_anchor"),
                            "vec_id", "label", "vector", "positives")
    found = (dealt.union(visits).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "is_anchor").mapInArrow(search, _FOUND))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """Rows of another label that score between ``percent`` of what a positive scores.

    ``embeddings`` has ``vec_id`` and ``label``, whole numbers, and
    ``embedding``, an array of numbers.  Each component x counts as
    floor(256 * x), and the score of two rows is their inner product, computed
    exactly.  For each row that fulfils ``anchors``, its positives are the
    first ``positives`` other rows of its label; for each of these come the
    first ``negatives`` rows of other labels within the bounds.  Higher scores
    come first, then smaller ids.  Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null id, label or vector, or with a component that is null or
    not finite, take no part.  Of rows that repeat a ``vec_id``, the one with
    the smallest label and vector does.  Shorter vectors count as ending in
    zeros, and scores beyond 64 bits as the nearest 64-bit number.  Further
    columns are ignored; an empty table gives an empty result.
    """
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("chosen")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        & F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < float("inf"), F.lit(False))))
    chosen = rows.where("chosen").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    near = _best(rows, chosen.withColumn("positives", F.lit(None).cast("array<struct<id:bigint,score:bigint>>")), True, positives, percent)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))  # at most ``positives`` each
    found = _best(rows, chosen.join(near, F.col("vec_id") == F.col("anchor_id")), False, negatives, percent)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
