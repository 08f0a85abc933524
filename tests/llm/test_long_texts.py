"""Very long texts, all made up for the tests."""

import os
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from laborpulse.llm import personal_data
from laborpulse.llm.order_minhash import fingerprints
from laborpulse.llm.tokens import token_ids


def test_fingerprints_do_not_depend_on_the_place_in_a_batch():
    text = ("ab cd ef gh " * 2**22)[:-1] + " end"  # over 2**24 words
    alone, short = fingerprints(pa.array([text])), fingerprints(pa.array(["one two three four", "one"]))
    together = fingerprints(pa.array(["one two three four", text, "one"]))
    assert (together[1] == alone[0]).all() and (together[[0, 2]] == short).all()


@pytest.mark.parametrize("text", [" " * 3_000_000, "a" + "\n" * 1_500_000 + " b" + " " * 1_500_000 + "c", "a" * 3_000_000, "-" * 3_000_000])
def test_token_ids_of_long_runs(text):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = pytest.importorskip("tokenizers")
    expected = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert np.array_equal(token_ids(text, folder), expected)


def luhn(value):
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= sum(c.isdigit() for c in v) <= 19 and luhn(v)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= sum(c.isdigit() for c in v) <= 15),
}


def base_spans(text):
    return sorted((m.start(), k, m.end()) for k, (kind, (pattern, holds)) in enumerate(BASE.items())
                  for m in re.finditer(pattern, text or "") if holds(m[0]))


def test_personal_data_equals_plain_patterns(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    found = 0
    for row in personal_data.find_personal_data(documents).collect():
        own = [(s["start"], s["order"], s["end"]) for s in row["spans"] if s["order"] < 4]
        assert own == base_spans(texts[row["doc_id"]])
        found += len(own)
    assert found > 50


def test_personal_data_in_a_text_with_very_many_numbers(spark):
    text = "é call " + " x ".join(f"+1 555 {i:07d}" for i in range(100_000)) + " ssn " + "y" * 30 + " 123-45-6789, ssn " + "z" * 50 + " 123-45-6789"
    frame = spark.createDataFrame([(1, text), (2, "z" * 990 + " ssn " + "1" + "23-45-6789")], "doc_id long, text string")
    start = time.time()
    rows = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(frame).collect()}
    assert time.time() - start < 60
    assert [(s["start"], s["order"], s["end"]) for s in rows[1] if s["order"] < 4] == base_spans(text)
    assert [(s["kind"], s["start"]) for s in rows[1] if s["order"] > 3] == [("ssn", text.index("123-45-6789"))]
    assert rows[1][0]["score"] == 1.0 and rows[1][5]["score"] == 0.7 and [s["kind"] for s in rows[2]] == ["ssn"]
