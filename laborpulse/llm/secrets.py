"""Secrets in documents: fixed patterns, and a trained network for what they miss."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from laborpulse.llm.secret_model import SecretModel, made_up_findings, train
from laborpulse.llm.words import small_slices

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
KINDS = ("assign", "access", "hex", "model")


def token_strings(text: str) -> list[tuple[int, int]]:
    """Places of the strings of 12 or more token characters."""
    return [m.span() for m in _CANDIDATE.finditer(text)]


def pattern_spans(text: str, strings: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of each match of the fixed patterns.

    ``strings`` are the text's token strings; a long hexadecimal number lies wholly inside one.
    """
    found = []
    small = text.lower()
    if any(name in small for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    return sorted(found + [(m.start(), 2, m.end()) for a, b in strings for m in _HEX.finditer(text, a, b)])


def _candidates(strings: list[tuple[int, int]], known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """The token strings that don't lie wholly inside a known span."""
    out, k, reach = [], 0, 0
    for a, b in strings:
        while k < len(known) and known[k][0] <= a:
            reach = max(reach, known[k][2])
            k += 1
        if reach < b:
            out.append((a, b))
    return out


def find_secrets(documents: DataFrame, model: SecretModel | None = None) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of (kind, start, end, probability).

    Matches of the fixed patterns (assigned values, access keys, long
    hexadecimal numbers) are always reported, with a null probability.  Every
    string of 12 or more token characters is scored with its surroundings by
    ``model``, by default one trained on made-up findings, and reported as kind
    ``model`` if it reaches the model's threshold.  Such a string may hold a
    match of a fixed pattern; only strings wholly inside a match are left out.

    Places count characters from 0, ends excluded; spans are ordered by start
    and then by kind.  A null or empty text has no spans; repeated rows are
    scanned alike; further columns are ignored.
    """
    model = model or train(made_up_findings())

    def scan(batches):
        for part in small_slices(batches):
            texts = [t or "" for t in part["text"].to_pylist()]
            strings = [token_strings(t) for t in texts]
            known = [pattern_spans(t, own) for t, own in zip(texts, strings)]
            places = [(i, a, b) for i, own in enumerate(strings) for a, b in _candidates(own, known[i])]
            found = [[(a, k, b, None) for a, k, b in own] for own in known]
            for (i, a, b), p in zip(places, model.judge([(texts[i], a, b) for i, a, b in places]).tolist()):
                if p >= model.threshold:
                    found[i].append((a, 3, b, p))
            spans = [[{"kind": KINDS[k], "start": a, "end": b, "probability": p} for a, k, b, p in sorted(own, key=lambda x: x[:2])]
                     for own in found]
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "spans": pa.array(spans, pa.list_(pa.struct(
                [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint,probability:double>>")
