"""Sets of word shingles of whole texts, as sorted 64-bit fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from laborpulse.llm.words import inside_text, windows, words_of


def shingle_sets(texts: pa.Array, size: int = 5, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and the n + 1 offsets of the texts.

    A text with fewer words than ``size`` has its whole word sequence as its
    only shingle; one without words has none.
    """
    words, bounds = words_of(texts, lower)
    full = windows(words, size)[inside_text(bounds, size)]
    lengths = np.diff(bounds)
    counts = np.maximum(lengths - size + 1, 0)
    ends = np.cumsum(counts)
    sets = [np.zeros(0, np.uint64)] * len(lengths)
    for i in np.flatnonzero(counts).tolist():
        own = np.sort(full[ends[i] - counts[i]:ends[i]])
        sets[i] = own[np.concatenate([[True], own[1:] != own[:-1]])]
    for n in range(1, size):
        short = np.flatnonzero(lengths == n)
        if len(short):
            runs = windows(words, n, size + n)[bounds[short]]
            for i, run in zip(short.tolist(), runs):
                sets[i] = np.array([run], np.uint64)
    return (np.concatenate([np.zeros(0, np.uint64), *sets]),
            np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)]).astype(np.int64))
