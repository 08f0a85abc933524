"""A curated survey table, partitioned by wave, kept up to date by merges.

The table holds one row per record id (its latest version), stored under
``<root>/data/token=<t>/anio=<y>/mes=<m>/``.  A merge never modifies or
deletes files: it writes the full new content of every wave it touches into
a fresh ``token`` folder and then commits by writing one small marker file
under ``<root>/_commits/``.  Readers take, for each wave, the folder of the
latest committed token that wrote it, so

* a merge that stops before its marker is written leaves the table as it
  was (its folder is never read), and running it again neither loses nor
  repeats rows;
* re-merging rows already merged changes nothing, because each wave's
  content is the latest version of each id among old and new rows;
* only the waves that received rows (plus any wave an updated id moves out
  of) are rewritten.

Markers may carry a batch name; ``merge`` skips a batch whose name is
already committed, which makes a streaming sink exactly-once across
restarts.  One writer at a time is assumed per table.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborpulse.operators.versions import latest_whole_rows

WAVE = ["anio", "mes"]
# Rows that one task sorts and writes when waves are rewritten (some 50 MB of
# Parquet, about 1 GB in memory).
ROWS_PER_WRITER = 1_000_000


class CuratedTable:
    """A wave-partitioned latest-version table at ``root`` (a shared folder)."""

    def __init__(self, spark: SparkSession, root: str, files_per_wave: int | None = None,
                 rows_per_writer: int = ROWS_PER_WRITER):
        self.spark = spark
        self.root = root.rstrip("/")
        # Writers per rewritten wave; by default as many as its rows need, so
        # that no single task writes a whole month of a large survey.
        self.files_per_wave = files_per_wave
        self.rows_per_writer = rows_per_writer
        self._jvm_fs = None

    # File-system access goes through Hadoop, so any shared storage works.
    def _fs(self):
        if self._jvm_fs is None:
            jvm = self.spark.sparkContext._jvm
            conf = self.spark.sparkContext._jsc.hadoopConfiguration()
            self._jpath = jvm.org.apache.hadoop.fs.Path
            self._jvm_fs = self._jpath(self.root).getFileSystem(conf)
        return self._jvm_fs

    def _list(self, folder: str) -> list[str]:
        fs = self._fs()
        p = self._jpath(folder)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def _read_text(self, path: str) -> str:
        stream = self._fs().open(self._jpath(path))
        try:
            jvm = self.spark.sparkContext._jvm
            return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _write_text(self, path: str, text: str) -> None:
        """Write a file atomically: a unique temporary name, then a rename."""
        fs = self._fs()
        tmp = self._jpath(path + ".tmp-" + uuid.uuid4().hex)
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp, self._jpath(path)):
            raise RuntimeError(f"could not commit {path}")

    def commits(self) -> list[dict]:
        """Committed merges since the latest snapshot (inclusive), oldest first.

        A snapshot marker (written by ``compact``) states the whole live
        table, so older markers need not be read.
        """
        names = [n for n in self._list(f"{self.root}/_commits") if n.endswith(".json")]
        snapshots = [i for i, n in enumerate(names) if n.endswith(".snapshot.json")]
        if snapshots:
            names = names[snapshots[-1]:]
        return [json.loads(self._read_text(f"{self.root}/_commits/{n}")) for n in names]

    def committed_batches(self, commits: list[dict] | None = None) -> set[str]:
        commits = self.commits() if commits is None else commits
        done = set(commits[0].get("batches", [])) if commits and commits[0].get("snapshot") else set()
        return done | {c["batch"] for c in commits if c.get("batch")}

    def waves_of_batch(self, batch: str) -> list[tuple]:
        """The waves a committed batch rewrote; all waves if a snapshot has replaced its marker."""
        commits = self.commits()
        for c in commits:
            if c.get("batch") == batch:
                return [tuple(w) for w in c["waves"]]
        return list(self._live(commits)) if batch in self.committed_batches(commits) else []

    @staticmethod
    def _live(commits: list[dict]) -> dict[tuple, str]:
        """Wave -> token of the latest commit that wrote it."""
        live: dict[tuple, str] = {}
        for c in commits:
            for y, m in c["waves"]:
                live[(y, m)] = c["token"]
        return live

    def read(self, commits: list[dict] | None = None) -> DataFrame | None:
        """The current table, or None before the first merge.

        Only the folders of live tokens are listed, and a filter on the
        partition columns prunes waves a later commit replaced, so no data
        file outside the current content is opened.
        """
        commits = self.commits() if commits is None else commits
        live = self._live(commits)
        if not live:
            return None
        tokens = sorted(set(live.values()))
        df = (self.spark.read.option("basePath", f"{self.root}/data")
              .parquet(*[f"{self.root}/data/token={t}" for t in tokens]))
        wave_key = F.concat_ws("/", F.col("token").cast("string"),
                               *[F.coalesce(F.col(c).cast("string"), F.lit("~")) for c in WAVE])
        keys = [f"{t}/{'~' if y is None else y}/{'~' if m is None else m}" for (y, m), t in live.items()]
        columns = commits[-1]["columns"]
        return (df.where(wave_key.isin(keys))
                .select(*[F.col(c).cast("int").alias(c) if c in WAVE else F.col(c) for c in columns]))

    def replace_waves(self, content: DataFrame, waves: list[tuple], batch: str | None = None,
                      spread: str | None = "id", snapshot: dict | None = None,
                      wave_rows: dict[tuple, int] | None = None) -> None:
        """Make ``content`` the whole content of ``waves``, in one commit.

        ``content`` must only hold rows of those waves.  Each wave is spread
        over writers by the hash of ``spread``, as many as its rows
        (``wave_rows``) need, so a wave holding a large share of the data is
        written by many tasks and a small one by one.
        """
        token = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        staged = content.withColumn("token", F.lit(token))
        keys = list(WAVE)
        if spread is not None:
            rows = wave_rows or {}
            if self.files_per_wave is not None:
                writers = {w: self.files_per_wave for w in waves}
            else:
                writers = {w: max(1, -(-rows.get(w, 0) // self.rows_per_writer)) for w in waves}
            if max(writers.values()) > 1:
                wave_key = F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("~")) for c in WAVE])
                counts = F.create_map(*[x for w, n in writers.items()
                                        for x in (F.lit(f"{'~' if w[0] is None else w[0]}/"
                                                        f"{'~' if w[1] is None else w[1]}"), F.lit(n))])
                staged = staged.withColumn(
                    "_writer", F.pmod(F.xxhash64(spread), F.coalesce(counts[wave_key], F.lit(1))))
                keys.append("_writer")
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if "_writer" in keys or sum((wave_rows or {}).values()) > partitions * self.rows_per_writer:
            # About one (wave, writer) key per task, with its share of the wave.
            total = sum(writers.values()) if spread is not None else len(waves)
            staged = staged.repartition(max(total, partitions), *keys).drop("_writer")
        else:
            staged = staged.repartition(*keys)
        staged.write.partitionBy("token", *WAVE).mode("append").parquet(f"{self.root}/data")
        marker = {"token": token, "waves": [list(w) for w in waves], "batch": batch,
                  "columns": content.columns}
        suffix = ".json"
        if snapshot is not None:
            marker.update(snapshot)
            suffix = ".snapshot.json"
        seq = len([n for n in self._list(f"{self.root}/_commits") if n.endswith(".json")])
        self._write_text(f"{self.root}/_commits/{seq:012d}-{token}{suffix}", json.dumps(marker))

    def merge(self, updates: DataFrame, batch: str | None = None,
              ids_keep_wave: bool = False) -> list[tuple]:
        """Merge delivered rows by record id; return the waves rewritten.

        ``updates`` has the table's columns.  When ``batch`` names a batch
        already committed, nothing happens and no wave is returned.

        Finding ids whose new version moved to another wave reads the id and
        wave columns of the whole table.  When deliveries guarantee that a
        revision keeps its wave, ``ids_keep_wave=True`` skips that read and
        only the delivered waves are read and rewritten.
        """
        commits = self.commits()
        if batch is not None and batch in self.committed_batches(commits):
            return []
        columns = updates.columns
        current = self.read(commits)
        if current is not None:
            current = current.select(*columns)
        # Waves of every delivered row (a wave holding only an older version
        # of an id is rewritten with unchanged content), and waves holding a
        # stored version of a delivered id, which must drop it if it moved.
        touched = updates.select(*WAVE)
        if current is not None and not ids_keep_wave:
            moved = current.join(updates.select("id"), "id", "left_semi").select(*WAVE)
            touched = touched.union(moved)
        # The touched waves are bounded by the survey calendar (years x months).
        rows = {(r["anio"], r["mes"]): r["count"] for r in touched.groupBy(*WAVE).count().collect()}
        waves = list(rows)
        if not waves:
            return []
        if current is not None:
            # At most the survey calendar (years x months).
            wave_df = F.broadcast(self.spark.createDataFrame(waves, "anio int, mes int"))
            keep = current.join(wave_df, [current[c].eqNullSafe(wave_df[c]) for c in WAVE], "left_semi")
            merged = latest_whole_rows(keep.unionByName(updates))
        else:
            merged = latest_whole_rows(updates)
        stored = self._wave_rows(current) if current is not None else {}
        self.replace_waves(merged, waves, batch, wave_rows={w: n + stored.get(w, 0) for w, n in rows.items()})
        return waves

    @staticmethod
    def _wave_rows(table: DataFrame) -> dict[tuple, int]:
        """Rows of each wave; reads partition values and row counts only."""
        return {(r["anio"], r["mes"]): r["count"] for r in table.groupBy(*WAVE).count().collect()}

    def compact(self) -> None:
        """Rewrite the live table into one fresh folder and commit a snapshot.

        Afterwards readers list one folder and read only the markers from the
        snapshot on.  Folders of earlier commits are left in place (the
        library never deletes table files); once no reader uses them they can
        be removed by whoever manages the storage.
        """
        commits = self.commits()
        live = self._live(commits)
        if not live:
            return
        batches = sorted(self.committed_batches(commits))
        table = self.read(commits)
        self.replace_waves(table, list(live), snapshot={"snapshot": True, "batches": batches},
                           wave_rows=self._wave_rows(table))
