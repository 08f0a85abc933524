"""Words of whole texts as NumPy arrays of 64-bit fingerprints.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).  A batch of
texts is read as one buffer of UTF-8 bytes, so the cost per word is a few
vector operations and no Python object is made for it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_rng = np.random.default_rng(20240607)
_BYTE_CODE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_cache: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """Cached powers of an odd base, at least ``n`` of them."""
    if base not in _cache or len(_cache[base]) < n:
        _cache[base] = _powers(base, 1 << max(12, int(n - 1).bit_length()))
    return _cache[base]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values (a bijection for each seed)."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and n + 1 offsets; null is empty."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.null_count:  # a null may still span bytes of the buffer
        texts = texts.fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(offsets) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; every other byte as it is."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and the n + 1 word offsets of the texts."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = offsets[1:-1]
    starts[cuts] = inside[cuts]
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    ends[cuts[cuts > 0]] = inside[cuts[cuts > 0] - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return begin, end, np.searchsorted(begin, offsets)


def span_fingerprints(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each byte span, the same wherever the span stands."""
    if not len(begin):
        return np.zeros(0, np.uint64)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[data] * powers(_BASE, len(data))[:len(data)], out=total[1:])
    return mix((total[end] - total[begin]) * powers(_BASE_INVERSE, len(data))[begin])


def _blocks(offsets: np.ndarray, size: int = 1 << 17) -> list[tuple[int, int]]:
    """Runs of whole texts of about ``size`` bytes, so that temporary arrays stay in the CPU's cache."""
    cuts = np.unique(np.searchsorted(offsets, np.arange(0, int(offsets[-1]) + size, size)))
    cuts = np.unique(np.concatenate([[0], cuts[cuts < len(offsets)], [len(offsets) - 1]]))
    return list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))


def words_of(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of all texts, and the n + 1 word offsets of the texts."""
    data, offsets = text_bytes(texts)
    words, bounds, n = [], [np.zeros(1, np.int64)], 0
    for first, last in _blocks(offsets):
        part = data[offsets[first]:offsets[last]]
        begin, end, cuts = word_spans(part, offsets[first:last + 1] - offsets[first])
        words.append(span_fingerprints(lower_ascii(part) if lower else part, begin, end))
        bounds.append(cuts[1:] + n)
        n += len(begin)
    return np.concatenate([np.zeros(0, np.uint64), *words]), np.concatenate(bounds)


def windows(words: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """A 64-bit fingerprint of each run of ``size`` words: one for each start, across texts too."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    base = (_BASE * (2 * seed + 1)) % 2**64
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(mix(words, seed) * powers(base, len(words))[:len(words)], out=total[1:])
    return mix((total[size:] - total[:-size]) * powers(pow(base, -1, 2**64), n)[:n], seed)


def inside_text(bounds: np.ndarray, size: int) -> np.ndarray:
    """Which of the windows from ``windows`` lie within one text."""
    n = int(bounds[-1]) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=bool)
    bad = np.zeros(int(bounds[-1]) + 1, dtype=np.int32)
    cuts = bounds[1:-1]
    np.add.at(bad, np.maximum(cuts - size + 1, 0), 1)
    np.add.at(bad, cuts, -1)
    return np.cumsum(bad[:-1])[:n] == 0


def sorted_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]))
    return values[first], np.diff(np.append(first, len(values)))


def is_among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted table."""
    if not len(table):
        return np.zeros(len(values), dtype=bool)
    at = np.searchsorted(table, values)
    return table[np.minimum(at, len(table) - 1)] == values


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n places lie within ``length`` places from any start."""
    change = np.zeros(n + 1, dtype=np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, n), -1)
    return np.cumsum(change[:-1]) > 0


def small_slices(batches, column: str = "text", size: int = 1 << 19):
    """The rows of Arrow batches, in slices whose texts have about ``size`` bytes; at least one row each."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = text_bytes(batch[column])
            for first, last in _blocks(offsets, size):
                if last > first:
                    yield batch.slice(first, last - first)
