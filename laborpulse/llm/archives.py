"""WARC archives of captured pages, and an index of capture histories merged from them.

Archives are written and read by Spark's text source, one record for each
line that ends in WARC's own record mark, so they can lie in any store that
Spark reaches.  They are compressed, and each task writes one of its own.  Each
archive names itself in every record; that name is part of the mark by which
records are told apart, so no payload can contain it.

The index is built as an external merge: each run of captures is sorted where
it was read, sorted runs are dealt out by ranges of URL key and time, and the
runs of each range are merged by a loser tree.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base 32, as archives write it."""
    sha = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(sha, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z") -> str:
    """Write one record for each page (``page_id``, ``url``, ``html``) to new archives in the folder ``path``.

    Of pages with equal payloads the one with the largest ``page_id`` is a
    response; the others are revisits that refer to it and hold the HTTP header
    only.  ``captured`` is the time of all captures.  A null ``html`` is an
    empty payload, and a null ``url`` an empty address.

    Returns the archives' name, by which ``read_archives`` finds the records.
    """
    name = f"urn:uuid:{uuid.uuid4()}"
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
                         payload.alias("payload"), payload_digest(payload).alias("digest"))
    kept = pages.groupBy("digest").agg(F.max("page_id").alias("original"))
    http = F.concat(F.lit(_HTTP), F.octet_length("payload"), F.lit(MARK))
    revisit = ~F.col("page_id").eqNullSafe(F.col("original"))
    body = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    record = F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Warcinfo-ID: <{name}>\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">\r\n"),
        F.when(revisit, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
                                       "WARC-Refers-To: <urn:page:"), F.col("original"), F.lit(">\r\n"))).otherwise(""),
        F.lit("WARC-Target-URI: "), F.col("url"), F.lit(f"\r\nWARC-Date: {captured}\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(body), F.lit(MARK), body)
    pages.join(kept, "digest").select(record.alias("value")).write.option("lineSep", MARK).option("compression", "gzip").text(path)
    return name


def read_archives(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The records of the archives called ``name`` in the folder ``path``.

    Columns: ``page_id``, ``url``, ``captured``, ``record_type``,
    ``payload_bytes``, ``payload_digest``, ``refers_to`` and ``payload``.  For
    revisits, size and digest are those of the full payload and ``payload`` is
    null.  A response whose payload doesn't have the length and digest that its
    header states ends the job with an error.
    """
    mark = f"WARC/1.1\r\nWARC-Warcinfo-ID: <{name}>\r\n"
    value = F.col("value")
    split = F.instr(value, MARK)
    records = spark.read.option("lineSep", mark).text(path).where(F.length(value) > 0).select(
        F.substring(value, F.lit(1), split + 1).alias("header"), F.substring(value, split + 4, F.length(value)).alias("block"))

    def field(key: str) -> Column:
        return F.regexp_extract("header", rf"(?:^|\n){key}: ?([^\r]*)", 1)

    start = F.instr("block", MARK)
    size = F.regexp_extract(F.substring(F.col("block"), F.lit(1), start + 1), r"\nContent-Length: ?([0-9]+)", 1).cast("long")
    # What follows the payload is the record's own end mark.
    body = F.substring(F.col("block"), start + 4, F.length("block") - start - 7)
    read = records.select(
        field("WARC-Record-ID").alias("record"), field("WARC-Target-URI").alias("url"),
        F.to_timestamp(field("WARC-Date")).alias("captured"), field("WARC-Type").alias("record_type"),
        size.alias("payload_bytes"), F.substring(field("WARC-Payload-Digest"), 6, 32).alias("payload_digest"),
        field("WARC-Refers-To").alias("refers"), F.when(field("WARC-Type") == "response", body).alias("payload"))
    right = F.col("payload").isNull() | ((F.octet_length("payload") == F.col("payload_bytes"))
                                         & (payload_digest(F.col("payload")) == F.col("payload_digest")))

    def number(column: str) -> Column:
        return F.regexp_extract(column, r"^<urn:page:(-?[0-9]*)>$", 1).try_cast("long")

    return read.select(
        number("record").alias("page_id"),
        "url", "captured", "record_type",
        F.when(right, F.col("payload_bytes")).otherwise(F.raise_error(F.concat(F.lit("damaged record "), "record")).cast("long")).alias("payload_bytes"),
        "payload_digest", number("refers").alias("refers_to"), "payload")


def url_key(url: Column) -> Column:
    """The address with its host reversed, so that pages of a domain sort together: ``org,example)/path``."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    path = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(F.regexp_replace(host, r"^www\.", ""), r"\.")), ","), F.lit(")"), path)


def merge_runs(runs: list[list]) -> list:
    """Merge sorted runs with a loser tree: each match is replayed only on the way from its leaf to the root."""
    k = len(runs)
    heads, at = [run[0] if run else None for run in runs], [0] * k
    losers = [-1] * k

    def beats(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and (heads[a], a) < (heads[b], b))

    def replay(run: int) -> int:
        node = (run + k) // 2
        while node:
            if losers[node] < 0:  # while the tree is filled, the first to arrive waits
                losers[node] = run
                return -1
            if beats(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for i in range(k):
        winner = max(winner, replay(i))
    out = []
    while k and heads[winner] is not None:
        out.append(heads[winner])
        at[winner] += 1
        heads[winner] = runs[winner][at[winner]] if at[winner] < len(runs[winner]) else None
        winner = replay(winner)
    return out


def capture_index(captures: DataFrame) -> DataFrame:
    """Captures in the order of URL key, time and ``page_id``, with the columns ``url_key`` and ``run`` added.

    Every partition of ``captures`` is a run that is sorted where it lies.
    Ranges are cut by all three keys, so the history of one URL may span
    several; each range is merged in a task of its own.  Nulls sort first.
    The payload, if any, is left out of the index.
    """
    keys = ["url_key", "captured", "page_id"]
    index = captures.drop("payload").withColumn("url_key", url_key(F.coalesce("url", F.lit("")))).withColumn("run", F.spark_partition_id())
    runs = index.sortWithinPartitions(*keys)
    names = runs.columns
    places = [names.index(c) for c in keys]

    def merge(batches):
        tables = [b for b in batches if b.num_rows]
        if tables:
            rows = pa.Table.from_batches(tables)
            columns = [rows[c].to_pylist() for c in keys]
            own: dict[int, list] = {}
            for i, run in enumerate(rows["run"].to_pylist()):
                own.setdefault(run, []).append((*((c[i] is not None, c[i]) for c in columns), i))
            # The parts of a run arrive in order, unless a task was repeated; sorting them is then one pass.
            order = [entry[-1] for entry in merge_runs([sorted(run) for run in own.values()])]
            yield from rows.take(pa.array(order, pa.int64())).combine_chunks().to_batches()

    return runs.repartitionByRange(*keys).mapInArrow(merge, runs.schema)
