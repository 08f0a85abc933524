"""An R-tree over whole-number vectors, packed by sort-tile-recursive, for inner-product search."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

LEAF, FANOUT = 256, 8
_whole = np.frompyfunc(int, 1, 1)


def _tile(rows: np.ndarray, vectors: np.ndarray, axes: list[int]) -> list[np.ndarray]:
    """Cut rows into pages: sort by the first axis, slice into slabs, go on within each with the next axis."""
    pages = -(-len(rows) // LEAF)
    if pages <= 1 or not axes:
        return [rows[i:i + LEAF] for i in range(0, len(rows), LEAF)]
    slabs = max(2, int(np.ceil(pages ** (1 / len(axes)))))
    rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
    step = -(-pages // slabs) * LEAF
    return [page for i in range(0, len(rows), step) for page in _tile(rows[i:i + step], vectors, axes[1:])]


@dataclass
class VectorTree:
    """Vectors with their ids and labels, in pages of ``LEAF`` under minimum bounding boxes."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray

    def __post_init__(self):
        axes = np.argsort(-self.vectors.var(axis=0), kind="stable").tolist() if len(self.ids) else []
        pages = _tile(np.arange(len(self.ids)), self.vectors, axes)
        order = np.concatenate([np.zeros(0, np.int64), *pages])
        self.vectors, self.ids, self.labels = self.vectors[order], self.ids[order], self.labels[order]
        ends = np.cumsum([len(p) for p in pages]).tolist()
        # A node is a run of children: rows for a leaf, nodes for the others.
        self.children = list(zip([0, *ends], ends))
        self.leaves = len(pages)
        low = [self.vectors[a:b].min(axis=0) for a, b in self.children]
        high = [self.vectors[a:b].max(axis=0) for a, b in self.children]
        level = range(self.leaves)
        while len(level) > 1:
            start = len(self.children)
            for a in range(level.start, level.stop, FANOUT):
                b = min(a + FANOUT, level.stop)
                self.children.append((a, b))
                low.append(np.min(low[a:b], axis=0))
                high.append(np.max(high[a:b], axis=0))
            level = range(start, len(self.children))
        width = self.vectors.shape[1]
        self.low, self.high = (np.array(x).reshape(-1, width) for x in (low, high))
        self.size = 2 * width * max(np.abs(self.vectors).max(initial=0), 1)

    def search(self, query: np.ndarray, label: int, same_label: bool, skip: int | None, windows: list[tuple[int, int]],
               k: int) -> list[list[tuple[int, int]]]:
        """For each window of scores (least, most), the first ``k`` rows (score, id) within it.

        Higher scores come first, then smaller ids.  Rows count that have the
        given label, or another one if ``same_label`` is false, and not the id
        ``skip``.  A queue yields boxes from the highest possible score down; a
        box is left out if its scores lie outside every window or strictly
        below the k-th score found there.
        """
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        if not len(self.ids):
            return found
        low, high, vectors = self.low, self.high, self.vectors
        if self.size * np.abs(query).max() >= 2**53:  # sums of floats might be rounded; Python's numbers never are
            low, high, vectors, query = (_whole(x) for x in (low, high, vectors, query))
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        most, least = high @ up + low @ down, low @ up + high @ down
        kth = [w[0] for w in windows]  # the least score that can still enter

        def useful(node: int) -> bool:
            return any(most[node] >= kth[i] and least[node] <= w[1] for i, w in enumerate(windows))

        root = len(self.children) - 1
        queue = [(-most[root], root)]
        while queue:
            _, node = heapq.heappop(queue)
            if not useful(node):
                continue
            a, b = self.children[node]
            if node >= self.leaves:
                for child in range(a, b):
                    if useful(child):
                        heapq.heappush(queue, (-most[child], child))
                continue
            scores = vectors[a:b] @ query
            counts = (self.labels[a:b] == label) == same_label
            if skip is not None:
                counts &= self.ids[a:b] != skip
            for i, (_, top) in enumerate(windows):
                own = np.flatnonzero(counts & (scores >= kth[i]) & (scores <= top))
                if len(own):
                    if len(own) > k:  # only ties with the page's k-th score can matter
                        own = own[scores[own] >= np.sort(scores[own])[-k]]
                    rows = found[i] + [(int(scores[j]), int(self.ids[a + j])) for j in own.tolist()]
                    found[i] = sorted(rows, key=lambda r: (-r[0], r[1]))[:k]
                    if len(found[i]) == k:
                        kth[i] = found[i][-1][0]
        return found
