"""Repairs of conversations against a search through all edits.  All turns are made up for the tests."""

import hashlib
import itertools
import re

import numpy as np
import pytest

from laborpulse.llm import repair_search
from laborpulse.llm.conversations import conversation_digests, repair_plans, repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, fault string"


def brute(rows):
    """All ways to edit rows of (role, must go, truncated), one insertion or two before each and at the end."""
    best = None
    for edits in itertools.product("DKR", repeat=len(rows)):
        if any(e != "D" and gone for e, (_, gone, _) in zip(edits, rows)):
            continue
        for inserts in itertools.product(range(3), repeat=len(rows) + 1):
            audit = "".join("I" * n + e for n, e in zip(inserts, edits)) + "I" * inserts[-1]
            cost = 5 * sum(inserts) + sum({"D": 2, "K": 0, "R": 1}[e] + 5 * (cut and e != "D") for e, (_, _, cut) in zip(edits, rows))
            if best and (cost, audit) >= best:
                continue
            fixed = "".join("_" * n + {"D": "", "R": "_"}.get(e, r[0] or "?") for n, e, (r, _, _) in zip(inserts, edits, rows)) + "_" * inserts[-1]
            if any(re.fullmatch("(s?(ua)+)?", "".join(x if x != "_" else y for x, y in zip(fixed, fill)))
                   for fill in ("ua" * 9, "au" * 9)):
                best = (cost, audit)
    return best


@pytest.mark.parametrize("block", [1, 2, 32])
def test_search_finds_the_cheapest_and_first_edits(block, monkeypatch):
    monkeypatch.setattr(repair_search, "BLOCK", block)
    rng = np.random.default_rng(block)
    for n in [0, 1, 2, 3, 4] * 12:
        rows = [(str(rng.choice(["system", "user", "user", "assistant", "assistant", "other"])), bool(rng.random() < 0.2), bool(rng.random() < 0.2))
                for _ in range(n)]
        search = repair_search.RepairSearch()
        for role, gone, cut in rows:
            search.add(role[0], gone, cut and not gone)
        assert search.result() == brute([(r, g, c and not g) for r, g, c in rows]), rows


def expected(rows):
    """The report of one conversation, and its repaired lines, in plain Python."""
    rows = sorted(((t, r or "", x or "") for _, t, r, x, *_ in rows), key=lambda r: (
        r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).hexdigest()))
    turns = {t for t, *_ in rows if t is not None}
    counts, seen, faults = dict.fromkeys(["blank", "duplicate", "truncated"], 0), set(), []
    for _, role, text in rows:
        rest = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not rest else "duplicate" if (role, text) in seen else "truncated" if rest[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        if fault:
            counts[fault] += 1
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    search = repair_search.RepairSearch()
    for (_, role, _), fault in zip(rows, faults):
        search.add(role[:1], fault in ("blank", "duplicate"), fault == "truncated")
    cost, audit = search.result()
    lines, left = [], iter(rows)
    for edit in audit:
        role, text = next(left)[1:] if edit != "I" else ("", "")
        speaker = "assistant" if lines and lines[-1][0] == "u" else "user"
        lines += [] if edit == "D" else [f"{role if edit == 'K' else speaker}:{text}"]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *counts.values(), illegal, cost, audit), lines


def test_repairs(spark):
    rng = np.random.default_rng(1)
    texts = ["Yes.", "No!", "Why?", "Because", "", " \n", "é .", "Well. \n\t", None, "long " * 20000 + "."]
    rows = [(c, None if rng.random() < 0.1 else int(rng.integers(9)), [None, "system", "user", "assistant", "user", "assistant", ""][rng.integers(7)],
             texts[rng.integers(len(texts))], "K", "blank") for c in [*range(40), None] for _ in range(rng.integers(1, 8))]
    rows += [(50, t, "user" if t % 2 == 0 else "assistant", f"Line {t}.", "K", None) for t in range(0, 3000) if t % 97]
    frame = spark.createDataFrame(rows + rows[:3], SCHEMA).repartition(4)
    plans = repair_plans(frame)
    repaired = repaired_conversations(frame, plans)
    found = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    digests = dict(tuple(r) for r in conversation_digests(repaired).collect())
    messages = sorted(repaired.collect(), key=lambda r: r["place"])
    for conv_id in {r[0] for r in rows}:
        report, lines = expected([r for r in rows + rows[:3] if r[0] == conv_id])
        assert found[conv_id] == report
        assert [f"{r['role']}:{r['text']}" for r in messages if r["conv_id"] == conv_id] == lines
        assert digests.get(conv_id, "") == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else "")
    assert len(found) == len({r[0] for r in rows}) and repair_plans(frame.limit(0)).count() == 0
