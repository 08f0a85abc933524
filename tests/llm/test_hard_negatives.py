"""Hard negatives against a search through all rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from laborpulse.llm import vector_tree
from laborpulse.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, block string, positives long"


def brute(rows, anchor):
    """All hard negatives; on repeated ids, the smallest label and vector counts."""
    own = {}
    for i, label, v, *_ in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x * 256) for x in v):
            own[i] = min(own.get(i, (label, v)), (label, v))
    own = {i: (label, [math.floor(x * 256) for x in v]) for i, (label, v) in own.items()}
    out = []
    for a in filter(anchor, own):
        scores = sorted((-sum(x * y for x, y in zip(own[a][1], v)), i) for i, (_, v) in own.items() if i != a)
        for p, positive in [s for s in scores if own[s[1]][0] == own[a][0]][:5]:
            fits = [(s, i) for s, i in scores if own[i][0] != own[a][0] and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out += [(a, positive, k + 1, i, -p, -s) for k, (s, i) in enumerate(fits)]
    return sorted(out)


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(vector_tree, "LEAF", 8)
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(4)), rng.normal(0, 1, 6).round(2).tolist()) for i in range(300)]
    rows += [(300 + i, i % 3, rows[10][2]) for i in range(60)]  # a large group of equal vectors
    rows += [(400, None, [1.0] * 6), (410, 1, None), (420, 1, [1.0, None]), (430, 1, [float("nan")] * 6), (440, 1, [float("inf")]),
             (450, 1, []), (460, 2, [1.5, 2.0]), (470, 3, [1e9, 2.0, 1.0]), (480, 3, [3e-3] * 9), (20, 0, [0.5] * 6), (20, 0, [0.5] * 6), (None, 1, [1.0] * 6)]
    frame = spark.createDataFrame([(*r, "b", 1) for r in rows], SCHEMA).repartition(5)
    found = sorted(tuple(r) for r in hard_negatives(frame, F.col("vec_id") % 10 == 0).collect())
    assert found == brute(rows, lambda i: i % 10 == 0) and len(found) > 1000
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_search_skips_boxes_that_cannot_matter():
    """On rows along a line, a tree looks at few pages."""
    vectors = np.arange(4096.0)[:, None] * np.ones(3)
    tree = vector_tree.VectorTree(vectors, np.arange(4096), np.zeros(4096, np.int64))
    assert tree.search(np.ones(3), 0, True, 4095, [(-np.inf, np.inf), (30, 300)], 2) == [[(12282, 4094), (12279, 4093)], [(300, 100), (297, 99)]]
    assert tree.leaves == 16 and len(tree.children) == 19
