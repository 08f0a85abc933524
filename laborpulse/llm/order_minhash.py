"""Document fingerprints that follow edit distance: Order MinHash.

The three-word runs of a text are numbered by occurrence, so that a run that
stands there twice counts as two.  For each of 64 hash functions the two
smallest are selected, put back into the order in which they stand in the text
and hashed together.  Two texts agree in an entry if they share both runs and
their order, so moved passages lower the likeness, as they raise the edit
distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from laborpulse.llm.words import (inside_text, is_among, mix, small_slices, sorted_unique, windows, words_of)

ENTRIES = 64
RUN = 3
_ODD = mix(np.arange(ENTRIES, dtype=np.uint64), 41) | np.uint64(1)
#: The low half of a hash holds the run's place in its text.
_PLACE = np.uint64(2**32 - 1)


def _numbered_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the runs of each text with their occurrence numbers, in text order, and offsets."""
    words, bounds = words_of(texts)
    lengths = np.diff(bounds)
    counts = np.where(lengths > 0, np.maximum(lengths - RUN + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(counts)), counts)
    runs = np.zeros(int(offsets[-1]), np.uint64)
    runs[(lengths >= RUN)[text]] = windows(words, RUN)[inside_text(bounds, RUN)]
    for n in range(1, RUN):
        short = lengths == n
        if short.any():
            runs[offsets[:-1][short]] = windows(words, n, RUN + n)[bounds[:-1][short]]
    own = mix(runs ^ mix(text.astype(np.uint64), 42))
    found, times = sorted_unique(own)
    again = np.flatnonzero(is_among(own, found[times > 1]))
    again = again[np.argsort(own[again], kind="stable")]
    first = np.ones(len(again), dtype=bool)
    first[1:] = own[again][1:] != own[again][:-1]
    place = np.arange(len(again))
    number = place - np.maximum.accumulate(np.where(first, place, 0))
    runs[again] ^= mix(number.astype(np.uint64), 43) * (number > 0).astype(np.uint64)
    return mix(runs, 44), offsets


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of 64 16-bit entries for each text; all 0 for a text without words."""
    runs, offsets = _numbered_runs(texts)
    out = np.zeros((len(texts), ENTRIES), np.uint16)
    some = np.flatnonzero(np.diff(offsets))
    if not len(some):
        return out
    starts, counts = offsets[some], np.diff(offsets)[some]
    place = (np.arange(len(runs)) - np.repeat(starts, counts)).astype(np.uint64)

    def lowest(hashes: np.ndarray) -> np.ndarray:
        return starts + (np.minimum.reduceat(hashes, starts) & _PLACE).astype(np.int64)

    for i in range(ENTRIES):
        hashes = ((runs * _ODD[i]) & ~_PLACE) | place
        one = lowest(hashes)
        hashes[one] = np.uint64(2**64 - 1)
        two = np.where(counts == 1, one, lowest(hashes))
        pair = mix(runs[np.minimum(one, two)], 45) ^ runs[np.maximum(one, two)]
        out[some, i] = mix(pair, i).astype(np.uint16)
    return out


def fingerprint_texts(rows: DataFrame, texts: dict[str, str], likeness: dict[str, tuple[str, str]]) -> DataFrame:
    """Replace text columns by fingerprints and compare them.

    ``texts`` maps each text column to the name of its fingerprint, a string
    of 256 hexadecimal digits.  ``likeness`` maps the name of a new column to
    two of the text columns; it holds the share of equal entries, from 0 to 1.
    All other columns stay.  Equal texts have equal fingerprints.  Null and
    empty texts and texts without words have a fingerprint of zeros, so they
    are alike.
    """
    kept = [c for c in rows.columns if c not in texts]

    def compute(batches):
        for part in small_slices(batches, next(iter(texts)), 1 << 18):
            prints = {c: fingerprints(part[c]) for c in texts}
            columns = {c: part[c] for c in kept}
            for c, name in texts.items():
                columns[name] = pa.array([row.astype(">u2").tobytes().hex() for row in prints[c]], pa.string())
            for name, (a, b) in likeness.items():
                columns[name] = (prints[a] == prints[b]).mean(axis=1)
            yield pa.RecordBatch.from_pydict(columns)

    schema = ", ".join([f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept]
                       + [f"`{name}` string" for name in texts.values()] + [f"`{name}` double" for name in likeness])
    return rows.mapInArrow(compute, schema)
