"""Near-duplicate documents by SetSketch registers and exact verification.

Each document is the set of its distinct 5-word shingles.  A sketch keeps, for
each of 128 hash functions, the smallest hash of the set on an exponentially
spaced scale of whole numbers.  Sketches of two sets merge by taking maxima,
and similar sets agree in many registers.  Bands of four registers propose
candidates, the likelihood of both sketches discards hopeless ones, and the
full shingle sets decide.

Equal sets are one node from the start.  Within a band, documents are compared
with a few of them only; other pairs follow just where that leaves a band in
several components.  So the comparisons within a group of thousands of copies
grow with its members, not with their pairs, and no link is lost.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborpulse.llm.components import components
from laborpulse.llm.membership import that_may_match
from laborpulse.llm.pairs import Sets, similar_pairs
from laborpulse.llm.shingles import shingle_sets
from laborpulse.llm.tables import Scratch, written
from laborpulse.llm.words import is_among, mix, small_slices

REGISTERS, ROWS = 128, 4
BASE = 1.02
LEVELS = 2**13
#: Documents of each band with which all others are compared.
PIVOTS = 4
_ODD = mix(np.arange(REGISTERS, dtype=np.uint64), 11) | np.uint64(1)
#: A pair is discarded where a similarity at or above the threshold is this
#: much less likely (in log units) than the best estimate: about five standard deviations.
DOUBT = 12.5


def registers(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SetSketch registers of non-empty sets, one row each."""
    starts, low = bounds[:-1], np.empty((len(bounds) - 1, REGISTERS), dtype=np.uint64)
    cuts = np.unique(np.searchsorted(bounds, np.arange(0, int(bounds[-1]) + 32768, 32768)))
    cuts = np.unique(np.concatenate([[0], cuts[cuts < len(bounds)], [len(starts)]]))
    for first, last in zip(cuts[:-1], cuts[1:]):
        own, at = shingles[bounds[first]:bounds[last]], starts[first:last] - starts[first]
        for i in range(REGISTERS):
            low[first:last, i] = np.minimum.reduceat(own * _ODD[i], at)
    exponential = -np.log1p(-np.maximum(low.astype(np.float64), 0.5) / 2.0**64)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LEVELS).astype(np.uint16)


def _sketch(documents: pa.RecordBatch, shingle_words: int) -> pa.RecordBatch:
    sets, bounds = shingle_sets(documents["text"], shingle_words)
    sizes = np.diff(bounds)
    some = np.flatnonzero(sizes)
    at = np.concatenate([bounds[some], bounds[-1:]])
    bands, levels = [None] * len(sizes), [None] * len(sizes)
    keys = np.zeros((len(sizes), 2), np.int64)
    if len(some):
        level = registers(sets, at)
        for k in (0, 1):
            keys[some, k] = np.add.reduceat(mix(sets, 21 + k), at[:-1]).view(np.int64)
        band = np.zeros((len(some), REGISTERS // ROWS), np.uint64) + np.arange(REGISTERS // ROWS, dtype=np.uint64)
        for k in range(ROWS):
            band = mix(band ^ mix(level[:, k::ROWS].astype(np.uint64), 31 + k), k)
        for i, b, own in zip(some.tolist(), band.view(np.int64), level):
            bands[i], levels[i] = b, own.tobytes()
    return pa.RecordBatch.from_pydict({
        "doc_id": documents["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
        "key_1": keys[:, 0], "key_2": keys[:, 1],
        "levels": pa.array(levels, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64()))})


def may_reach(levels_a: np.ndarray, levels_b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray,
              threshold: float) -> np.ndarray:
    """Whether the joint likelihood of two sketches leaves room for a similarity of ``threshold``."""
    above = (levels_a > levels_b).sum(axis=1)[:, None]
    below = (levels_a < levels_b).sum(axis=1)[:, None]
    share_a = (size_a / (size_a + size_b))[:, None]
    share_b = 1 - share_a
    similarity = np.append(np.linspace(0, 0.995, 200), threshold)[None, :]
    similarity = np.minimum(similarity, np.minimum(share_a, share_b) / np.maximum(share_a, share_b))

    def chance(x):
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    p, q = chance(share_a - share_b * similarity), chance(share_b - share_a * similarity)
    fit = above * np.log(p) + below * np.log(q) + (levels_a.shape[1] - above - below) * np.log(np.clip(1 - p - q, 1e-9, 1))
    enough = np.where(similarity >= threshold - 1e-9, fit, -np.inf).max(axis=1)
    return enough >= fit.max(axis=1) - DOUBT


def _likely(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose sketches may belong to similar sets."""
    for side in ("a", "b"):
        own = sketches.select(F.col("node").alias(side), F.col("levels").alias(f"levels_{side}"),
                              F.col("n_shingles").alias(f"size_{side}"))
        pairs = pairs.join(own, side)

    def check(batches):
        for t in batches:
            if t.num_rows:
                a, b = (np.frombuffer(b"".join(t[f"levels_{s}"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
                        for s in "ab")
                sizes = [t[f"size_{s}"].to_numpy(zero_copy_only=False) for s in "ab"]
                yield t.select(["a", "b"]).filter(pa.array(may_reach(a, b, *sizes, threshold)))

    kind = sketches.schema["node"].dataType.simpleString()
    return pairs.select("a", "b", "levels_a", "levels_b", "size_a", "size_b").mapInArrow(check, f"a {kind}, b {kind}")


def _compare(rows: pa.Table, sets_of: Sets, percent: int) -> pa.Table:
    """Links between the components within each pair of blocks."""
    sets, bounds = sets_of(rows["text"].combine_chunks())
    levels = np.frombuffer(b"".join(rows["levels"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
    sizes = np.diff(bounds)
    component = np.unique(rows["component"].to_numpy(), return_inverse=True)[1]
    block = rows["block"].to_numpy()
    groups: dict[tuple, list[int]] = {}
    for i, key in enumerate(zip(*(rows[c].to_pylist() for c in ("cluster", "one", "two")))):
        groups.setdefault(key, []).append(i)
    # At the threshold, fewer equal registers than this are five standard deviations away.
    least = REGISTERS * percent / 100 - 5 * (REGISTERS * percent / 100 * (1 - percent / 100)) ** 0.5
    found = []
    for (_, one, two), own in groups.items():
        own = np.array(own)
        left, right = own[block[own] == one], own[block[own] == two]
        for k, a in enumerate(left.tolist()):
            b = right[k + 1:] if one == two else right
            b = b[(component[b] != component[a]) & (100 * np.minimum(sizes[b], sizes[a]) >= percent * np.maximum(sizes[b], sizes[a]))]
            b = b[(levels[b] == levels[a]).sum(axis=1) >= least]
            if len(b):
                b = b[may_reach(np.broadcast_to(levels[a], (len(b), REGISTERS)), levels[b], np.full(len(b), sizes[a]), sizes[b], percent / 100)]
            x = sets[bounds[a]:bounds[a + 1]]
            for i in b.tolist():
                shared = int(is_among(sets[bounds[i]:bounds[i + 1]], x).sum())
                if 100 * shared >= percent * (sizes[a] + sizes[i] - shared):
                    found.append((a, i))
    a, b = (pa.array([f[k] for f in found], pa.int64()) for k in (0, 1))
    return pa.table({"a": rows["node"].take(a), "b": rows["node"].take(b)})


def _across(mixed: DataFrame, nodes: DataFrame, texts: DataFrame, sets_of: Sets, percent: int, scratch: Scratch) -> DataFrame:
    """Links between documents of different components that bands hold together.

    Documents connected by such bands form a cluster.  It is cut into blocks
    of about 512 documents, and every two blocks meet in one task, which
    returns links only: rows grow with the documents times the blocks, and no
    pair is written down that isn't a link.
    """
    links = mixed.select(F.col("low").alias("a"), F.col("node").alias("b"))
    clusters = components(links, scratch).select("node", F.col("component").alias("cluster"))
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / 512).cast("int").alias("blocks"))
    blocked = (mixed.select("node", "component").distinct().join(clusters, "node").join(sizes, "cluster")
               .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")))
    met = blocked.select("cluster", "node", "component", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    met = met.select("cluster", "node", "component", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    met = scratch.written(met, "met")
    groups = met.count() // 1024 + 1
    kind = mixed.schema["node"].dataType.simpleString()
    return (met.join(nodes.select("node", "levels"), "node").join(texts.withColumnRenamed("doc_id", "node"), "node")
            .withColumn("group", F.pmod(F.xxhash64("cluster", "one", "two"), F.lit(groups)))
            .groupBy("group").applyInArrow(lambda t: _compare(t, sets_of, percent), f"a {kind}, b {kind}"))


def _grouped(documents: DataFrame, percent: int, shingle_words: int, scratch: Scratch) -> DataFrame:
    sets = partial(shingle_sets, size=shingle_words)
    id_kind = documents.schema["doc_id"].dataType.simpleString()
    sketches = scratch.written(documents.mapInArrow(
        lambda batches: (_sketch(part, shingle_words) for part in small_slices(batches)),
        f"doc_id {id_kind}, n_shingles long, key_1 long, key_2 long, "
        "levels binary, bands array<long>"), "sketches")
    some = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = some.groupBy("key_1", "key_2").agg(F.min("doc_id").alias("node"))
    nodes = sketches.join(firsts.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    nodes = nodes.withColumnRenamed("doc_id", "node")

    banded = nodes.select("node", F.explode("bands").alias("band"))
    repeated = scratch.written(banded.groupBy("band").count().where("count > 1").select("band"), "repeated")
    shared = that_may_match(banded, repeated, "band")
    pivots = F.array(F.min("node"), *(F.min_by("node", F.xxhash64("node", F.lit(k))) for k in range(1, PIVOTS)))
    chosen = shared.groupBy("band").agg(pivots.alias("pivots"), F.count("*").alias("n")).where("n > 1")
    members = scratch.written(shared.join(chosen, "band"), "bands")
    # Most texts have no candidate; only the others move from here on.
    texts = scratch.written(that_may_match(documents.withColumnRenamed("doc_id", "node"), members, "node").withColumnRenamed("node", "doc_id"), "texts")
    near = members.select(F.explode("pivots").alias("pivot"), "node").where("pivot <> node").select(
        F.least("pivot", "node").alias("a"), F.greatest("pivot", "node").alias("b")).distinct()
    links = scratch.written(similar_pairs(_likely(near, nodes, percent / 100), texts, sets, percent, scratch), "links")
    grouped = components(links, scratch)

    # Bands that still hold several components: compare across them.
    labelled = members.where("n > 2").select("band", "pivots", "node").join(grouped, "node", "left").select(
        "band", F.col("pivots")[0].alias("low"), "node", F.coalesce("component", "node").alias("component"))
    mixed = labelled.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    mixed = scratch.written(labelled.join(mixed.select("band"), "band", "left_semi").select("low", "node", "component").distinct(), "mixed")
    more = scratch.written(_across(mixed, nodes, texts, sets, percent, scratch), "links")
    if not more.isEmpty():
        grouped = components(links.union(more), scratch)

    named = firsts.join(grouped, "node", "left").select("key_1", "key_2", F.coalesce("component", "node").alias("component"))
    found = (some.join(named, ["key_1", "key_2"])
             .select("doc_id", "n_shingles", F.col("component").alias("component_id")))
    alone = sketches.where("n_shingles = 0 OR doc_id IS NULL").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates(documents: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Two documents are linked if 100 * shared shingles >= ``percent`` * all
    shingles of both.  A-Z count as a-z.  Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that
    links lead to) and ``kept`` (whether it is that document).

    Documents without words, null texts included, are linked with nothing.
    Rows with a null ``doc_id`` are linked with nothing and kept.  Rows that
    repeat a ``doc_id`` share its component.  Further columns are ignored; an
    empty table gives an empty result.
    """
    with Scratch(documents.sparkSession) as scratch:
        return written(_grouped(documents.select("doc_id", "text"), percent, shingle_words, scratch), "near-duplicates")
