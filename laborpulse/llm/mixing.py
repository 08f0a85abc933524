"""Mixing sources to target weights by weighted fair queueing.

Documents of each source are shuffled and queue up.  A document's virtual
finish time is the number of tokens that its source has sent by then, divided
by the source's target.  Time runs alike for all sources, so in the order of
finish times every stretch of the mix has the target proportions, and the
total budget is reached at time 1, where the mix is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborpulse.llm.running import running_totals

MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Tokens to take from each source: shares of the total size by weight.

    Sources, ordered by name with null last, take the weights in turns.  No
    source gives more than three times its size; what it can't give is shared
    among the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    out, left, free = {}, float(sum(sizes.values())), list(names)
    while free:
        unit = left / sum(weight[n] for n in free)
        full = [n for n in free if unit * weight[n] > MAX_REPEATS * sizes[n]]
        if not full:
            return out | {n: unit * weight[n] for n in free}
        for n in full:
            out[n] = float(MAX_REPEATS * sizes[n])
            left -= out[n]
            free.remove(n)
    return out


def _queued(documents: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``documents`` (with _size) and, for each, its source's size and target and the tokens sent before it."""
    spark = documents.sparkSession
    # Sources are the entries of the mix's recipe: few, whatever the number of documents.
    sizes = {r["source"]: int(r["size"]) for r in documents.groupBy("source").agg(F.sum("_size").alias("size")).collect()}
    recipe = spark.createDataFrame([(n, sizes[n], t) for n, t in targets(sizes, weights).items()],
                                   "_source string, _source_size long, _target double")
    queued = running_totals(documents, "source", "_size", F.col("doc_id"), "_sent")
    return queued.join(recipe, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _repeats() -> Column:
    """Rounds of its source in which a document is sent before time 1; the last one counts if more than half of it fits."""
    sent = [(2 * (F.col("_source_size") * k + F.col("_sent")) - F.col("_size") <= 2 * F.col("_target") + 1e-6).cast("int")
            for k in range(MAX_REPEATS)]
    return sum(sent[1:], sent[0])


def _finish(k: Column | int) -> Column:
    """Virtual time at which a document has been sent in round ``k`` of its source, from 0."""
    return (F.col("_source_size") * k + F.col("_sent")) / F.greatest("_target", F.lit(1.0))


def mix_schedule(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``taken`` and ``finish``.

    ``taken`` is the number of words that the mix takes from the document,
    repeats counted.  ``finish`` is the virtual finish time of its first round,
    and rows are in the order of it, also those that the mix doesn't reach.  Null texts have size 0; a null source is a source of its
    own; repeated rows queue separately; further columns are ignored.
    """
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("_size"))
    return _queued(sized, weights).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), (F.col("_size") * _repeats()).alias("taken"),
        _finish(0).alias("finish")).repartitionByRange("finish", "doc_id").sortWithinPartitions("finish", "doc_id")


def mix(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """The mixed corpus, in the order in which to read it, with the columns of ``documents``.

    A document that the mix takes several times stands there several times.
    The schedule is made from sizes alone; texts move to it once and then into
    the order of finish times.  Null texts take no room and stay.  Rows that
    repeat a ``doc_id``, null included, queue separately.
    """
    # Rows with equal keys are told apart by number, so a null id has a key too.
    copies = F.row_number().over(Window.partitionBy("_key").orderBy("_order")).alias("_copy")
    keys = [F.xxhash64("doc_id").alias("_key"), F.xxhash64("source", "text").alias("_order")]
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("_size"), *keys)
    taken = _queued(sized.select("doc_id", "source", "_size", "_key", copies), weights)
    finish = F.transform(F.sequence(F.lit(0), _repeats() - 1), _finish)
    times = taken.where(_repeats() > 0).select(
        F.col("_key").alias("_doc"), F.col("_copy").alias("_number"), F.explode(finish).alias("_time"))
    # Texts are dealt out by key once, for the numbering and the join.
    return (documents.select(F.struct("*").alias("row"), *keys).select("row", "_key", copies)
            .join(times, (F.col("_key") == F.col("_doc")) & (F.col("_copy") - F.col("_number") == 0))
            .repartitionByRange("_time", "_key").sortWithinPartitions("_time", "_key").select("row.*"))
