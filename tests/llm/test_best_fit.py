"""Best-fit packing in rounds: valid, close to full, and alike in ranges and in memory."""

import numpy as np
import pytest

from laborpulse.llm import best_fit
from laborpulse.llm.tables import Scratch


@pytest.mark.parametrize("rows", [100_000, 500])
def test_places(spark, monkeypatch, rows):
    monkeypatch.setattr(best_fit, "ROWS_PER_RANGE", rows)
    rng = np.random.default_rng(4)
    sizes = [*rng.integers(1, 100, 900).tolist(), *[7] * 400, *[50] * 60, 99, 1]
    items = spark.createDataFrame(list(enumerate(sizes)), "key long, size int")
    with Scratch(spark) as scratch:
        found = best_fit.place(items, 100, scratch).toPandas()
    assert sorted(found["key"]) == list(range(len(sizes)))
    found["size"] = found["key"].map(dict(enumerate(sizes)))
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        ends = own["size"].cumsum()
        assert own["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 100
    assert found["sequence_id"].nunique() <= 1.01 * sum(sizes) / 100 + 1 and found["sequence_id"].max() < 0
    with Scratch(spark) as scratch:
        assert best_fit.place(items.limit(0), 100, scratch).count() == 0
