"""Quality rules for documents, based on repeated substrings.

The words of a document form a suffix array.  Neighbouring suffixes share a
longest common prefix, and runs of neighbours with a prefix of at least some
length are the intervals of its repeated substrings.  Each suffix lies in a
deepest interval, whose prefix is the longest repeat that starts there, so
the union of these prefixes is the union of all maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from laborpulse.llm.words import small_slices, text_bytes, words_of

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Repeats of this many words or more count towards the verdict.
REPEAT_WORDS = 8
MAX_COVERED_PERCENT = 30
MAX_LONGEST_PERCENT = 25

_REPORT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "covered_words long, longest_repeat long, base_failed boolean, kept boolean")


def longest_repeats(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest substring that starts there and occurs again in its text.

    The suffixes of all texts are sorted at once by prefix doubling: suffixes
    that still tie on 2**k words are told apart by the ranks 2**k words on.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = np.repeat(bounds[1:], np.diff(bounds))
    order = np.lexsort((words, text))
    new = np.ones(n, dtype=bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks, step = [rank], 1
    while True:
        tied = np.zeros(n, dtype=bool)
        tied[1:] = ~new[1:]
        tied[:-1] |= ~new[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            break
        own = order[places]
        ahead = np.where(own + step < end[own], rank[np.minimum(own + step, n - 1)] + 1, 0)
        key = rank[own] * (n + 1) + ahead
        by = np.argsort(key, kind="stable")
        order[places] = own[by]
        key = key[by]
        new[places[1:]] |= key[1:] != key[:-1]
        rank = rank.copy()
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        ranks.append(rank)
        step *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n + 1, np.int64)
    same = text[a] == text[b]
    for k in range(len(ranks) - 1, -1, -1):
        equal = same & (a < n) & (b < n)
        equal &= ranks[k][np.minimum(a, n - 1)] == ranks[k][np.minimum(b, n - 1)]
        a += equal << k
        b += equal << k
        common[1:-1] += equal << k
    out = np.empty(n, np.int64)
    out[order] = np.maximum(common[:-1], common[1:])
    return out


def _covered_words(longest: np.ndarray, bounds: np.ndarray, least: int) -> np.ndarray:
    """Words of each text within a repeat of at least ``least`` words."""
    starts = np.flatnonzero(longest >= least)
    change = np.zeros(len(longest) + 1, np.int64)
    change[starts] += 1
    np.add.at(change, starts + longest[starts], -1)
    return np.diff(np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])[bounds])


_KIND = np.zeros(256, np.int64)
_KIND[0x00:0x80] = _KIND[0xC0:] = 1
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[ord(c) for c in SYMBOLS]] += 1 << 32


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def report(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures and the verdict for each text."""
    words, bounds = words_of(texts)
    n_words = np.diff(bounds)
    data, offsets = text_bytes(texts)
    counts = np.diff(np.concatenate([[0], np.cumsum(_KIND[data])])[offsets])
    longest = longest_repeats(words, bounds)
    top = np.zeros(len(n_words), np.int64)
    some = n_words > 0
    if some.any():
        top[some] = np.maximum.reduceat(longest, bounds[:-1][some])
    repeated, covered = _covered_words(longest, bounds, 3), _covered_words(longest, bounds, REPEAT_WORDS)
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    fine = (100 * covered <= MAX_COVERED_PERCENT * n_words) & (100 * top <= MAX_LONGEST_PERCENT * n_words)
    return {"n_words": n_words, "word_chars": counts & 0xFFFFFFFF, "n_symbols": counts >> 32,
            "n_dup_lines": np.array([_repeated_lines(t) for t in texts.to_pylist()], np.int64),
            "n_repeat_words": repeated, "covered_words": covered, "longest_repeat": top,
            "base_failed": failed, "kept": ~failed & fine}


def quality_report(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, counts, ``base_failed`` and ``kept``.

    ``n_repeat_words`` are the words inside repeats of 3 words or more, and
    ``covered_words`` those inside repeats of 8 or more.  A document fails the
    base rules with fewer than 50 words or more than half of them repeated.
    It is kept if, besides, long repeats cover at most 30% of it and the
    longest repeat is at most 25% of its length.

    A null text has no words and fails.  Repeated rows are judged alike;
    further columns are ignored; an empty table gives an empty result.
    """
    def judge(batches):
        for part in small_slices(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], **report(part["text"])})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, {_REPORT}")


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that ``quality_report`` keeps, with all of their columns."""
    def judge(batches):
        for part in small_slices(batches):
            yield part.filter(pa.array(report(part["text"])["kept"]))

    return documents.mapInArrow(judge, documents.schema)
