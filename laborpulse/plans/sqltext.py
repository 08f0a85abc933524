"""Small helpers for writing the reference SQL of the analyses."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import contextmanager


def quote(value) -> str:
    """A SQL literal for ``value``."""
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def in_list(values: Sequence) -> str:
    return "(" + ", ".join(quote(v) for v in values) + ")"


def cells(aggregate: str, column: str, buckets: Sequence[tuple[str, object]],
          other: str | None = None) -> str:
    """Select-list items for one pivot: one filtered aggregate per bucket.

    ``aggregate`` is SQL with ``{cond}`` where the bucket's condition goes,
    for example ``NULLIF(count(*) FILTER (WHERE {cond}), 0)``.
    """
    items = [f"{aggregate.format(cond=f'{column} = {quote(v)}')} AS {name}" for name, v in buckets]
    if other is not None:
        cond = f"({column} IS NULL OR {column} NOT IN {in_list([v for _, v in buckets])})"
        items.append(f"{aggregate.format(cond=cond)} AS {other}")
    return ",\n  ".join(items)


@contextmanager
def temp_views(spark, **frames):
    """Register DataFrames under fresh temporary view names; drop them on exit.

    Yields a dict from the given keyword to the view name.  Queries built
    inside the block are analysed there, so they keep working after the
    views are dropped.
    """
    names = {}
    try:
        for key, df in frames.items():
            names[key] = f"{key}_{uuid.uuid4().hex[:12]}"
            df.createOrReplaceTempView(names[key])
        yield names
    finally:
        for name in names.values():
            spark.catalog.dropTempView(name)
