"""Tables written in the middle of a job, so that lost executors cost little."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laborpulse.session import new_work_dir


def written(table: DataFrame, purpose: str) -> DataFrame:
    """The table, stored once under the shared checkpoint folder and read back from there."""
    return _stored(table, new_work_dir(table.sparkSession, purpose))


def _stored(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


class Scratch:
    """A new folder for tables that a job needs only until its result is written.

    Used in a ``with`` statement, at the end of which the folder, made here
    and holding nothing else, is deleted.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._folder, self._count = spark, new_work_dir(spark, "scratch"), 0

    def written(self, table: DataFrame, name: str) -> DataFrame:
        self._count += 1
        return _stored(table, f"{self._folder}/{self._count}-{name}")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
