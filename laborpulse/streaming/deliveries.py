"""Keep curated tables up to date from the stream of survey deliveries.

Deliveries arrive as Parquet files in a folder.  A Structured Streaming
query reads them as they land and, in ``foreachBatch``, merges each
micro-batch into the wave-partitioned latest-version table
(``laborpulse.sources.curated``).  Late rows, however late, are merged into
their own wave; repeats change nothing because every wave keeps the latest
version of each id.

Exactly-once across restarts comes from two pieces: the stream checkpoint
records which files each batch read, and each merge commits under the
batch's name, so a batch that Spark replays after a failure is recognised
and skipped.  Per-wave status counts are recomputed from the merged content
of the touched waves (never incremented), so a replay cannot count twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laborpulse.sources.curated import WAVE, CuratedTable
from laborpulse.sources.tables import file_status

STATUS = "condicion_actividad"
# Commits after which the stream folds the table into one folder and marker.
COMPACT_AFTER = 50


def delivery_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet deliveries at ``path``.

    ``path`` is a folder of delivered files or a single file.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    status = file_status(spark, path)
    if status is not None and status.isFile():
        # A stream reads folders; the filter leaves this file alone, whatever lies beside it.
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def wave_status_counts(latest: DataFrame) -> DataFrame:
    """Records per (anio, mes, status) in a latest-version table."""
    return latest.groupBy(*WAVE, STATUS).agg(F.count(F.lit(1)).alias("records"))


class DeliverySink:
    """``foreachBatch`` target: merge a batch, then refresh touched wave counts."""

    def __init__(self, table_root: str, counts_root: str | None = None, name: str = "deliveries"):
        self.table_root = table_root
        self.counts_root = counts_root
        self.name = name

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_name = f"{self.name}:{batch_id}"
        table = CuratedTable(spark, self.table_root)
        waves = table.merge(batch, batch=batch_name)
        if not waves:
            waves = table.waves_of_batch(batch_name)
        if self.counts_root is not None and waves:
            self._count(spark, table, waves, batch_name)
        if len(table.commits()) > COMPACT_AFTER:
            table.compact()

    def _count(self, spark: SparkSession, table: CuratedTable, waves: list[tuple], batch_name: str) -> None:
        counts_table = CuratedTable(spark, self.counts_root)
        if batch_name in counts_table.committed_batches():
            return
        latest = table.read()
        # The touched waves: at most the survey calendar (years x months).
        wave_df = F.broadcast(spark.createDataFrame(waves, "anio int, mes int"))
        touched = latest.join(wave_df, [latest[c].eqNullSafe(wave_df[c]) for c in WAVE], "left_semi")
        counts_table.replace_waves(wave_status_counts(touched), waves, batch=batch_name, spread=None)


def start_delivery_stream(spark: SparkSession, source: str, schema, table_root: str,
                          checkpoint: str, counts_root: str | None = None,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True, name: str = "deliveries") -> StreamingQuery:
    """Start the stream that keeps the curated table (and counts) current.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    stream = delivery_stream(spark, source, schema, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(DeliverySink(table_root, counts_root, name))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
