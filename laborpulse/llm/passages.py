"""Removal of passages that occur more than once in a corpus, word for word.

Every document is cut into non-overlapping blocks of about half a passage.
A repeated passage holds at least one whole block of each document it stands
in, so blocks are the index, and every rolling window of the same length, of
every document, probes it.  A block that is found elsewhere is an anchor; it
is extended to all passages around it, of which those that occur twice remain.
Overlapping passages join into maximal repeats.

No pair of documents is ever formed.  Documents are grouped into batches of
some megabytes, and batches exchange sorted arrays of distinct fingerprints
with the groups ("shelves") that count them, so a passage that a third of the
corpus shares costs each batch one entry.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborpulse.llm.words import covered, inside_text, is_among, sorted_unique, text_bytes, windows, words_of

BATCH_BYTES = 8 << 20
SHELF_BYTES = 32 << 20

_MESSAGE = "shelf long, batch long, kind string, entries binary, marks binary"


def _shelf(hashes: np.ndarray, shelves: int) -> np.ndarray:
    """The shelf of each fingerprint; it ascends with the fingerprint."""
    return ((hashes >> np.uint64(32)) * np.uint64(shelves)) >> np.uint64(32)


def _slices(shelf: np.ndarray) -> list[tuple[int, int, int]]:
    """(shelf, first, last) of each run in a sorted array of shelves."""
    cuts = np.flatnonzero(np.concatenate([np.ones(min(len(shelf), 1), bool), shelf[1:] != shelf[:-1]]))
    return [(int(shelf[a]), int(a), int(b)) for a, b in zip(cuts, np.append(cuts[1:], len(shelf)))]


def _table(rows: list[tuple]) -> pa.Table:
    shelf, batch, kind, entries, marks = zip(*rows) if rows else ((),) * 5
    return pa.table({"shelf": pa.array(shelf, pa.int64()), "batch": pa.array(batch, pa.int64()),
                     "kind": pa.array(kind, pa.string()), "entries": pa.array(entries, pa.binary()),
                     "marks": pa.array(marks, pa.binary())})


def _block_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Starts of the whole non-overlapping blocks of every text."""
    counts = np.diff(bounds) // size
    first = np.repeat(bounds[:-1] - size * (np.cumsum(counts) - counts), counts)
    return first + size * np.arange(int(counts.sum()))


def _probe(batch: int, texts: pa.Array, block: int, shelves: int) -> pa.Table:
    """Distinct rolling windows and blocks of a batch, for each shelf.

    A shelf holds 32 bits of each fingerprint beside its own number.  A chance
    match only makes an anchor that no passage confirms.
    """
    words, bounds = words_of(texts)
    rolling = windows(words, block)
    found, counts = sorted_unique(rolling[inside_text(bounds, block)])
    blocks, _ = sorted_unique(rolling[_block_starts(bounds, block)])
    shelf = _shelf(found, shelves)
    at = np.searchsorted(_shelf(blocks, shelves), np.arange(shelves + 1))
    rows = []
    for k, a, b in _slices(shelf):
        rows.append((k, batch, "probe", found[a:b].astype(np.uint32).tobytes(), np.packbits(counts[a:b] > 1).tobytes()))
        if at[k + 1] > at[k]:
            rows.append((k, batch, "block", blocks[at[k]:at[k + 1]].astype(np.uint32).tobytes(), None))
    return _table(rows)


def _repeated(rows: list[dict], kind: np.dtype) -> np.ndarray:
    """Sorted entries that two batches hold or one batch holds twice."""
    entries = [np.frombuffer(r["entries"], kind) for r in rows]
    twice = [e[np.unpackbits(np.frombuffer(r["marks"], np.uint8), count=len(e)).astype(bool)]
             for e, r in zip(entries, rows)]
    found, counts = sorted_unique(np.concatenate([np.zeros(0, kind), *entries, *twice]))
    return found[counts > 1]


def _find_anchors(shelf: int, messages: pa.Table) -> pa.Table:
    """For each batch, those of its blocks that occur elsewhere too."""
    rows = messages.to_pylist()
    repeated = _repeated([r for r in rows if r["kind"] == "probe"], np.uint32)
    out = []
    for r in rows:
        if r["kind"] == "block":
            own = np.frombuffer(r["entries"], np.uint32)
            if len(own := own[is_among(own, repeated)]):
                out.append((shelf, r["batch"], "anchor", own.tobytes(), None))
    return _table(out)


def _passages(texts: pa.Array, messages: list[dict], window: int, block: int,
              shelves: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word bounds of the texts and, for passages around anchors: start, fingerprint, shelf and order by the two."""
    words, bounds = words_of(texts)
    anchors = [np.frombuffer(m["entries"], np.uint32).astype(np.uint64) | np.uint64(m["shelf"] << 32)
               for m in messages if m["kind"] == "anchor"]
    anchors = np.sort(np.concatenate([np.zeros(0, np.uint64), *anchors]))
    starts = _block_starts(bounds, block)
    blocks = windows(words, block)[starts]
    low = blocks & np.uint64(0xFFFFFFFF)
    starts = starts[is_among(low | (_shelf(blocks, shelves) << np.uint64(32)), anchors)]
    inside = inside_text(bounds, window)
    # Places are counted from window - block before the first word.  Cutting the
    # reach of a block off there instead would make the passages of a text
    # depend on its place in the batch, which differs from one pass to the next.
    reach = window - block
    near = covered(starts, reach + 1, len(words) + reach)[reach:][:len(inside)]
    near = np.flatnonzero(near & inside)
    # The shelf comes from another fingerprint than the entry, which adds bits to it.
    value = windows(words, window, 2)[near]
    shelf = _shelf(windows(words, window, 3)[near], shelves)
    return bounds, near, value, shelf, np.lexsort((value, shelf))


def _distinct(value: np.ndarray, shelf: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each entry, in order, differs from the one before it, and the number of the distinct entry."""
    value, shelf = value[order], shelf[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (shelf[1:] != shelf[:-1])
    return new, np.cumsum(new) - 1


def _extend(batch: int, texts: pa.Array, messages: pa.Table, window: int, block: int, shelves: int) -> pa.Table:
    """Distinct passages around the anchors of a batch; the anchors travel along, for the batch to find them again."""
    anchors = messages.to_pylist()
    _, _, value, shelf, order = _passages(texts, anchors, window, block, shelves)
    new, number = _distinct(value, shelf, order)
    more = np.bincount(number, minlength=0) > 1
    value, shelf = value[order][new], shelf[order][new]
    rows = [(k, batch, "passage", value[a:b].tobytes(), np.packbits(more[a:b]).tobytes()) for k, a, b in _slices(shelf)]
    return _table(rows + [(m["shelf"], batch, "anchor", m["entries"], None) for m in anchors])


def _confirm(shelf: int, messages: pa.Table) -> pa.Table:
    """For each batch, marks on those of its passages that occur more than once."""
    rows = messages.to_pylist()
    passages = [r for r in rows if r["kind"] == "passage"]
    repeated = _repeated(passages, np.uint64)
    out = [(shelf, r["batch"], "passage", None,
            np.packbits(is_among(np.frombuffer(r["entries"], np.uint64), repeated)).tobytes()) for r in passages]
    return _table(out + [(shelf, r["batch"], "anchor", r["entries"], None) for r in rows if r["kind"] == "anchor"])


def _remove(documents: pa.Table, messages: pa.Table, window: int, block: int, shelves: int) -> pa.Table:
    """Each document without the words that repeated passages cover."""
    rows, texts = messages.to_pylist(), documents["text"].combine_chunks()
    bounds, near, value, shelf, order = _passages(texts, rows, window, block, shelves)
    new, number = _distinct(value, shelf, order)
    marks = {r["shelf"]: r["marks"] for r in rows if r["kind"] == "passage"}
    repeated = [np.unpackbits(np.frombuffer(marks[k], np.uint8), count=b - a).astype(bool)
                for k, a, b in _slices(shelf[order][new])]
    repeated = np.concatenate([np.zeros(0, bool), *repeated])
    gone = covered(near[order][repeated[number]], window, int(bounds[-1]))
    removed = np.concatenate([[0], np.cumsum(gone)])[bounds]
    data, offsets = text_bytes(texts)
    kept, spans = [], []
    for i in range(len(texts)):
        words = data[offsets[i]:offsets[i + 1]].tobytes().split()
        own = gone[bounds[i]:bounds[i + 1]]
        if removed[i + 1] > removed[i]:
            edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]))).reshape(-1, 2)
            spans.append(edges.tolist())
            words = [w for w, cut in zip(words, own.tolist()) if not cut]
        else:
            spans.append([])
        kept.append(b" ".join(words))
    return pa.table({"doc_id": documents["doc_id"], "text": pa.array(kept, pa.binary()).cast(pa.string()),
                     "n_words": pa.array(np.diff(bounds), pa.int64()),
                     "n_removed": pa.array(np.diff(removed), pa.int64()),
                     "removed_spans": pa.array(spans, pa.list_(pa.list_(pa.int32())))})


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that lies in a passage which also starts elsewhere.

    A passage is ``window`` consecutive words of one document, compared
    unchanged; all of its occurrences go, the first too, and also those within
    one document.  Passages are judged on the input, not on what is left.

    Returns one row per input row: ``doc_id``, ``text`` (the kept words,
    joined by one space), ``n_words``, ``n_removed`` and ``removed_spans``
    (first word and the one after the last of each maximal repeat).  A null
    text has no words and gives an empty text; repeated rows count as
    occurrences of their own; a null ``doc_id`` is kept as it is; further
    columns are ignored.  An empty table gives an empty result.
    """
    if window < 2:
        raise ValueError("window must be at least 2 words")
    block = (window + 1) // 2
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches, shelves = total // BATCH_BYTES + 1, total // SHELF_BYTES + 1
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)).alias("batch"), "doc_id", "text").groupBy("batch")

    def probe(key, t):
        return _probe(key[0].as_py(), t["text"].combine_chunks(), block, shelves)

    def extend(key, t, m):
        return _extend(key[0].as_py(), t["text"].combine_chunks(), m, window, block, shelves)

    anchors = (texts.applyInArrow(probe, _MESSAGE)
               .groupBy("shelf").applyInArrow(lambda key, m: _find_anchors(key[0].as_py(), m), _MESSAGE))
    passages = (texts.cogroup(anchors.groupBy("batch")).applyInArrow(extend, _MESSAGE)
                .groupBy("shelf").applyInArrow(lambda key, m: _confirm(key[0].as_py(), m), _MESSAGE))
    return texts.cogroup(passages.groupBy("batch")).applyInArrow(
        lambda t, m: _remove(t, m, window, block, shelves),
        f"doc_id {kind}, text string, n_words long, n_removed long, removed_spans array<array<int>>")


def repeated_passage_digests(documents: DataFrame, window: int = 35) -> DataFrame:
    """Per document, how many words repeated passages cover, and a SHA-256 of the words kept."""
    return remove_repeated_passages(documents, window).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
