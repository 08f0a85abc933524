"""Exact similarity of given pairs of texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborpulse.llm.tables import Scratch
from laborpulse.llm.words import sorted_unique

Sets = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _verify(rows: pa.Table, sets_of: Sets, percent: int) -> pa.Table:
    """The similar pairs of one group, whose texts lie beside them."""
    sets, bounds = sets_of(rows["text"].combine_chunks())
    at = {key: i for i, key in enumerate(zip(*(rows[c].to_pylist() for c in ("a", "part", "b"))))}
    out = []
    for (a, part, b), i in at.items():
        if a != b and (k := at.get((a, part, a))) is not None:
            x, y = sets[bounds[i]:bounds[i + 1]], sets[bounds[k]:bounds[k + 1]]
            _, counts = sorted_unique(np.concatenate([x, y]))
            if 100 * (len(x) + len(y) - len(counts)) >= percent * len(counts):
                out.append((a, b))
    kind = rows["a"].type
    return pa.table({"a": pa.array([a for a, _ in out], kind), "b": pa.array([b for _, b in out], kind)})


def similar_pairs(pairs: DataFrame, texts: DataFrame, sets_of: Sets, percent: int, scratch: Scratch) -> DataFrame:
    """Those of the distinct pairs (a, b) whose sets share ``percent`` of their union.

    ``texts`` (doc_id, text) holds the texts of all a and b, and ``sets_of``
    turns texts into sets of fingerprints.  The texts of all b travel to their
    a.  An a with many partners is dealt out in parts of about 256, each with
    the text of a.
    """
    pairs = scratch.written(pairs, "pairs")
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / 256).alias("parts"))
    dealt = (pairs.join(parts, "a").select("a", F.pmod(F.xxhash64("b"), "parts").alias("part"), "b")
             .union(parts.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                                 F.col("a").alias("b"))))
    groups = pairs.count() // 1024 + 1
    kind = pairs.schema["a"].dataType.simpleString()
    return (dealt.join(texts.select(F.col("doc_id").alias("b"), "text"), "b")
            .select(F.pmod(F.xxhash64("a", "part"), F.lit(groups)).alias("group"), "a", "part", "b", "text")
            .groupBy("group").applyInArrow(lambda t: _verify(t, sets_of, percent), f"a {kind}, b {kind}"))
