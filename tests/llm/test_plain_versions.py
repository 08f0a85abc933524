"""Counts and mixes against plain Python.  All texts are made up for the tests."""

import re

import numpy as np
import pytest

from laborpulse.llm import mixing, quality


def test_quality_counts(spark):
    rng = np.random.default_rng(9)
    parts = ["é#1", "a*b", "\U0001f600", "<p>", "word", "x&y|z", "\n", "\n", "\r\n", "\t", "same line", "$5 %", " "]
    texts = [None, "", "\n\n", *("".join(str(p) + " " * int(rng.integers(2)) for p in rng.choice(parts, 80)) for _ in range(20))]
    found = {r["doc_id"]: r for r in quality.quality_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words, seen, again = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set(), 0
        for line in (text or "").split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                again += line in seen
                seen.add(line)
        row = found[i]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert (row["n_symbols"], row["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text or "")), again)


def test_mix_takes_what_a_plain_queue_takes(spark):
    rng = np.random.default_rng(10)
    sources = ["a", "b", None, "c", "a", "a"]
    rows = [(i, " ".join("w" * int(rng.integers(0, 40))), sources[rng.integers(6)]) for i in range(300)]
    found = mixing.mix_schedule(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source = {i: s for i, _, s in rows}
    for s in set(sources):
        queue = [r for r in found if source[r["doc_id"]] == s]
        target, sent, taken = queue[0]["target"], 0, dict.fromkeys((r["doc_id"] for r in queue), 0)
        for r in queue * 3:
            sent += r["size"]
            if sent - r["size"] / 2 <= target + 1e-6:  # more than half of it fits
                taken[r["doc_id"]] += r["size"]
        assert {r["doc_id"]: r["taken"] for r in queue} == taken
        assert sum(taken.values()) == pytest.approx(target, abs=40)
