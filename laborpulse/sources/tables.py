"""Batch readers.

Parquet tables are read by name from a data folder; column pruning and
filter pushdown reach the Parquet scan because every analysis is a
declarative plan on top of these readers.  Tab-separated deliveries can be
read with an inferred or a declared schema, as the survey office ships them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from laborpulse.schema import SURVEY_SCHEMA


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``.

    A table is either ``<name>.parquet`` (a file or a folder of part files)
    or a folder called ``<name>``.
    """
    return spark.read.parquet(table_path(spark, data_dir, name))


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the Parquet table ``name`` lies in ``data_dir``, on any storage that Spark reaches."""
    path = os.path.join(data_dir, f"{name}.parquet")
    plain = os.path.join(data_dir, name)
    return plain if file_status(spark, path) is None and file_status(spark, plain) is not None else path


def file_status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder; None if there is none."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(target) if fs.exists(target) else None


def read_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered survey rows: the 17 survey columns, source_file, received_at."""
    return read_table(spark, data_dir, "survey_records")


def read_survey_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of delivered survey files: line_id, file_name, line_no, line."""
    return read_table(spark, data_dir, "survey_lines")


def read_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province lookup: codigoprov, nombreprov."""
    return read_table(spark, data_dir, "provinces")


def read_cantons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canton lookup: idcanton, nombrecanton."""
    return read_table(spark, data_dir, "cantons")


def read_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month lookup: idmes, nombreMes."""
    return read_table(spark, data_dir, "months")


def read_tsv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             rename: dict[str, str] | None = None) -> DataFrame:
    """Read a tab-separated file that has a header line.

    Without ``schema`` the column types are inferred, which costs an extra
    pass over the data; with ``schema`` the columns bind by position and a
    value that does not fit its type (``12.5`` or an overflow in an int
    column) becomes NULL.  ``rename`` maps header names to wanted names, for
    example ``{"estado_civil": "estado"}`` after an inferred read.
    """
    reader = spark.read.option("header", True).option("sep", "\t").option("mode", "PERMISSIVE")
    if schema is None:
        df = reader.option("inferSchema", True).csv(path)
    else:
        df = reader.schema(schema).csv(path)
    for old, new in (rename or {}).items():
        if old in df.columns:
            df = df.withColumnRenamed(old, new)
    return df


def read_survey_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered survey TSV files under the declared 17-column schema."""
    return read_tsv(spark, path, schema=SURVEY_SCHEMA)


def read_lookup_tsv(spark: SparkSession, path: str, key: str, name: str) -> DataFrame:
    """Read a code/name lookup delivered as TSV (UTF-8, CRLF line ends).

    Names keep their exact text, trailing spaces included; the reader strips
    only the line end.
    """
    schema = T.StructType([
        T.StructField(key, T.IntegerType(), True),
        T.StructField(name, T.StringType(), True),
    ])
    return (spark.read.option("header", True).option("sep", "\t")
            .option("ignoreTrailingWhiteSpace", False)
            .option("ignoreLeadingWhiteSpace", False)
            .schema(schema).csv(path))
