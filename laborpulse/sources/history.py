"""Every version of every survey record, with the time it was current.

The table is a log: a merge adds a folder with the versions that it brings and
leaves what is there as it is.  When a version was replaced follows from the
log on reading, so a version that arrives after a newer one falls into its
place by itself.  Spark writes the file ``_SUCCESS`` once a folder is
complete; readers ignore folders without it, so a merge that stops half-way
changes nothing and can be run again.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborpulse.llm.membership import that_cannot_match, that_may_match
from laborpulse.operators.versions import latest_versions

VERSION = ["id", "received_at"]


class VersionHistory:
    """The history kept under ``root``, a folder that all executors reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _folders(self) -> list[str]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/versions-*/_SUCCESS")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(s.getPath().getParent().toString() for s in found)

    def versions(self) -> DataFrame | None:
        """All versions, each once; None before the first merge."""
        folders = self._folders()
        return self.spark.read.parquet(*folders) if folders else None

    def new_versions(self, deliveries: DataFrame) -> DataFrame:
        """The versions among ``deliveries`` that aren't there yet, each once.

        Rows of one ``id`` and ``received_at`` are copies of one version.  Only
        versions that came several times, or may be there already, are compared
        and so shuffled; all others pass as they are.
        """
        version = F.xxhash64(*VERSION).alias("_version")
        rows, known = deliveries.select("*", version), self.versions()
        keys = rows.select("_version")
        if known is not None:
            known = known.select(*VERSION, version)
            keys = keys.union(known.select("_version"))
        repeated = keys.groupBy("_version").count().where("count > 1")
        new = (that_may_match(rows, repeated, "_version").groupBy(*VERSION)
               .agg(F.max(F.struct(*deliveries.columns)).alias("row")))
        if known is not None:
            new = new.join(that_may_match(known, repeated, "_version"), VERSION, "left_anti")
        return new.select("row.*").union(that_cannot_match(rows, repeated, "_version").drop("_version"))

    def merge(self, deliveries: DataFrame) -> None:
        """Add the versions among ``deliveries`` that aren't there yet."""
        self.new_versions(deliveries).write.parquet(f"{self.root}/versions-{uuid.uuid4().hex}")

    def history(self) -> DataFrame:
        """One row per version, with ``valid_to``: when the next version of its record came, or NULL.

        Only records that may have several versions are shuffled to find the next one.
        """
        versions = self.versions()
        repeated = versions.groupBy("id").count().where("count > 1")
        later = Window.partitionBy("id").orderBy("received_at")
        never = F.lit(None).cast(versions.schema["received_at"].dataType)
        return (that_may_match(versions, repeated, "id").withColumn("valid_to", F.lead("received_at").over(later))
                .union(that_cannot_match(versions, repeated, "id").withColumn("valid_to", never)))

    def as_of(self, time: datetime) -> DataFrame:
        """The survey as it stood at ``time``: the latest version of each record received by then."""
        return latest_versions(self.versions().where(F.col("received_at") <= F.lit(time)))
