"""Loading folders of delivered tab-separated survey files into a table.

``load_files`` appends the rows of new files to ``<root>/survey_records`` and
their flawed lines to ``<root>/quarantine``.  Files are known by name: one that
a table already holds is not added to it again, so a load can be repeated at
any time, also after it stopped halfway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborpulse.operators.lookups import attach_names
from laborpulse.session import new_work_dir
from laborpulse.sources.lines import clean_lines, flaw, is_data_line, typed_columns
from laborpulse.sources.tables import file_status, read_cantons, read_months, read_provinces


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the files in ``folder``: ``file_name`` and ``line``.

    A delivery is a file, or a folder ``file_name=<name>`` of part files.
    """
    lines = spark.read.option("lineSep", "\n").text(folder)
    name = F.col("file_name").cast("string") if "file_name" in lines.columns else F.col("_metadata.file_name")
    return lines.select(name.alias("file_name"), F.col("value").alias("line"))


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if file_status(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def load_files(spark: SparkSession, folder: str, root: str, provinces: DataFrame) -> DataFrame:
    """Load the delivered files in ``folder`` into the tables under ``root``; returns a receipt per file.

    The survey table has the 17 survey columns, ``file_name`` and the
    province's name.  A line that a file repeats is loaded once.  Flawed
    lines are loaded with NULL for bad values, and kept in quarantine with
    their text and the reason.  Receipts count a file's ``data_lines``,
    ``flawed_lines``, ``loaded_rows`` and, of these, those with an
    ``unknown_province``.
    """
    survey, quarantine = f"{root}/survey_records", f"{root}/quarantine"
    lines = read_file_lines(spark, folder)

    def new_lines(path: str) -> DataFrame:
        return clean_lines(lines.join(_table(spark, path, "file_name string").distinct(), "file_name", "left_anti"))

    flawed = new_lines(quarantine).withColumn("reason", flaw()).where("reason IS NOT NULL")
    flawed.select("file_name", "reason", "line").write.mode("append").parquet(quarantine)
    rows = new_lines(survey).select("file_name", "fields").distinct().select(*typed_columns(), "file_name")
    attach_names(rows, provinces, "provincia", "codigoprov").write.mode("append").parquet(survey)

    receipts = lines.groupBy("file_name").agg(F.count_if(is_data_line(F.col("line"))).alias("data_lines"))
    bad = _table(spark, quarantine, "file_name string").groupBy("file_name").agg(F.count("*").alias("flawed_lines"))
    loaded = _table(spark, survey, "file_name string, nombreprov string").groupBy("file_name").agg(
        F.count("*").alias("loaded_rows"), F.count_if(F.col("nombreprov").isNull()).alias("unknown_province"))
    return receipts.join(bad, "file_name", "left").join(loaded, "file_name", "left").na.fill(0).select(
        "file_name", "data_lines", "flawed_lines", "loaded_rows", "unknown_province")


def data_folder_from_files(spark: SparkSession, folder: str, lookup_dir: str) -> str:
    """A new data folder with the survey from delivered files and the lookups of ``lookup_dir``.

    Analyses of record versions don't run on it: files don't say when a row was received.
    """
    root = new_work_dir(spark, "delivered")
    provinces = read_provinces(spark, lookup_dir)
    load_files(spark, folder, root, provinces)
    provinces.write.parquet(f"{root}/provinces")
    read_cantons(spark, lookup_dir).write.parquet(f"{root}/cantons")
    read_months(spark, lookup_dir).write.parquet(f"{root}/months")
    return root
