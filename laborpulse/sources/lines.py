"""Raw delivered survey lines: parsing, type inference and validation.

Delivered files arrive as text.  Each line is cleaned (a trailing CR and a
leading byte-order mark are removed) and split on tabs without quoting.
Header lines (first field exactly ``id``) and empty lines are not data.
Fields bind by position to the declared survey schema.  Everything is done
with built-in string and cast expressions, one pass per output, so a file
of any size is parsed in parallel by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laborpulse.functions.columns import (
    is_decimal_number,
    strict_double,
    strict_int,
    strict_long,
)
from laborpulse.schema import SURVEY_FIELDS

N_FIELDS = len(SURVEY_FIELDS)


def clean_text(line: Column) -> Column:
    """The line without one trailing CR and without a leading U+FEFF."""
    no_cr = F.when(line.endswith("\r"), F.expr("substr(line, 1, length(line) - 1)")).otherwise(line)
    return F.when(no_cr.startswith("\ufeff"), F.substring(no_cr, 2, 1 << 30)).otherwise(no_cr)


def is_data_line(line: Column) -> Column:
    """Whether a line is neither empty nor a header (first field exactly ``id``).

    Plain string tests, so a filter never has to split a line.
    """
    text = clean_text(line)
    return (text != "") & (text != "id") & ~text.startswith("id\t")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields``: the cleaned line split on tabs; keep only data lines."""
    return lines.where(is_data_line(F.col("line"))).withColumn("fields", F.split(clean_text(F.col("line")), "\t", -1))


def _field(i: int) -> Column:
    """The i-th field (1-based), NULL when missing or empty."""
    return F.nullif(F.try_element_at(F.col("fields"), F.lit(i)), F.lit(""))


def _typed(i: int, dtype: T.DataType) -> Column:
    f = _field(i)
    if isinstance(dtype, T.LongType):
        return strict_long(f)
    if isinstance(dtype, T.IntegerType):
        return strict_int(f)
    if isinstance(dtype, T.DoubleType):
        return strict_double(f)
    return f


# One letter per declared column: L bigint, I int, D double, S string.
_TYPE_CODES = "".join(
    "L" if isinstance(t, T.LongType) else "I" if isinstance(t, T.IntegerType)
    else "D" if isinstance(t, T.DoubleType) else "S" for _, t in SURVEY_FIELDS)


def _bad_value(field: Column, code: Column) -> Column:
    """True when a present field is not a valid value of its type code."""
    valid = (F.when(code == "L", strict_long(field).isNotNull())
             .when(code == "I", strict_int(field).isNotNull())
             .when(code == "D", strict_double(field).isNotNull())
             .otherwise(F.lit(True)))
    return (field != "") & ~valid


def typed_columns() -> list[Column]:
    """The 17 survey columns from ``fields``; empty, invalid and missing fields are NULL."""
    return [_typed(i, dtype).alias(name) for i, (name, dtype) in enumerate(SURVEY_FIELDS, start=1)]


def parse_survey_lines(lines: DataFrame) -> DataFrame:
    """Typed survey rows from raw lines, one per data line (repeats kept).

    Empty and invalid fields become NULL, missing trailing fields are NULL
    and fields after the 17th are ignored; ``file_name`` and ``line_no``
    identify each row's source line.
    """
    return clean_lines(lines).select(*typed_columns(), "file_name", "line_no")


def flaw() -> Column:
    """The first reason why ``fields`` fail the declared schema; NULL if they don't.

    ``field_count`` when a line does not have exactly 17 fields, otherwise
    ``bad_value:<column>`` for the first field (in position order) that is
    not a valid value of its type.  The fields are checked in one array
    expression that reads the split line once.
    """
    codes = F.split(F.lit(_TYPE_CODES), "")
    names = F.array(*[F.lit(n) for n, _ in SURVEY_FIELDS])
    bad = F.zip_with(F.slice("fields", 1, N_FIELDS), codes, _bad_value)
    first_bad = F.array_position(bad, True)
    return (F.when(F.size("fields") != N_FIELDS, F.lit("field_count"))
            .when(first_bad > 0, F.concat(F.lit("bad_value:"), F.element_at(names, first_bad.cast("int")))))


def quarantine_survey_lines(lines: DataFrame) -> DataFrame:
    """Data lines that fail the declared schema, with the first reason (see ``flaw``) and their text."""
    return (clean_lines(lines).withColumn("reason", flaw()).where(F.col("reason").isNotNull())
            .select("line_id", "file_name", "line_no", "reason", "line"))


def failures_per_file(quarantined: DataFrame) -> DataFrame:
    """Failing lines per delivered file and reason."""
    return quarantined.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))


# Inferred type classes, from narrowest to widest.  Every 32-bit whole
# number is also a 64-bit one and every whole number is also a decimal, so
# the type of a column is the widest class of any of its fields.
_TYPE_CLASSES = ["string", "int", "bigint", "double", "string"]


def _type_class(field: Column) -> Column:
    """0 for an empty field, then 1 int, 2 bigint, 3 double, 4 string."""
    return (F.when(field.isNull() | (field == ""), F.lit(0))
            .when(strict_int(field).isNotNull(), F.lit(1))
            .when(strict_long(field).isNotNull(), F.lit(2))
            .when(is_decimal_number(field), F.lit(3))
            .otherwise(F.lit(4)))


def infer_survey_schema(lines: DataFrame) -> DataFrame:
    """The type a header-and-data read would infer for each of the 17 columns.

    Fields are exploded with their position, each is mapped to a type class
    by one small expression, and the widest class per position is kept by
    an aggregate whose partial phase runs inside each task (so the 17-fold
    fan-out never reaches the shuffle).  A position with no non-empty field
    is ``string``.
    """
    data = clean_lines(lines)
    fields = data.select(F.posexplode(F.slice("fields", 1, N_FIELDS)).alias("pos", "field"))
    widest = fields.groupBy("pos").agg(F.max(_type_class(F.col("field"))).alias("k"))
    declared = lines.sparkSession.createDataFrame(
        [(i, name) for i, (name, _) in enumerate(SURVEY_FIELDS, start=1)],
        "position int, column_name string")
    names = F.array(*[F.lit(c) for c in _TYPE_CLASSES])
    # ``widest`` has one row per field position, 17 at most.
    joined = declared.join(F.broadcast(widest), declared["position"] == widest["pos"] + 1, "left")
    return joined.select("position", "column_name",
                         F.element_at(names, F.coalesce(F.col("k"), F.lit(0)) + 1).alias("inferred_type"))


def ingest_lines(lines: DataFrame, typed_path: str, quarantine_path: str) -> DataFrame:
    """Write typed rows and quarantined lines as Parquet tables.

    Both paths must not exist yet; the job never replaces existing data.
    Returns the failing-line counts per file.
    """
    parse_survey_lines(lines).write.mode("errorifexists").parquet(typed_path)
    quarantine_survey_lines(lines).write.mode("errorifexists").parquet(quarantine_path)
    return failures_per_file(lines.sparkSession.read.parquet(quarantine_path))


def quarantine_lines(lines: DataFrame, quarantine_path: str, counts_path: str) -> None:
    """Write the failing lines, and how many there are in each file, as new Parquet tables."""
    quarantine_survey_lines(lines).write.mode("errorifexists").parquet(quarantine_path)
    failures_per_file(lines.sparkSession.read.parquet(quarantine_path)).write.mode("errorifexists").parquet(counts_path)


__all__ = [
    "clean_lines",
    "failures_per_file",
    "infer_survey_schema",
    "ingest_lines",
    "parse_survey_lines",
    "quarantine_lines",
    "quarantine_survey_lines",
]


# Reference SQL for the line jobs, over a table named survey_lines.
_CLEAN_SQL = r"""
WITH c AS (
  SELECT line_id, file_name, line_no, line,
         regexp_replace(regexp_replace(line, '\r$', ''), '^\x{{FEFF}}', '') AS t
  FROM survey_lines),
d AS (SELECT *, string_split(t, chr(9)) AS f FROM c WHERE t <> '' AND string_split(t, chr(9))[1] <> 'id'),
v AS (SELECT *, {fields} FROM d)
"""


def _sql_field(i: int) -> str:
    return f"NULLIF(f[{i}], '')"


def _sql_typed(i: int, dtype: T.DataType) -> str:
    f = _sql_field(i)
    if isinstance(dtype, T.LongType):
        return f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS BIGINT) END"
    if isinstance(dtype, T.IntegerType):
        return f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS INTEGER) END"
    if isinstance(dtype, T.DoubleType):
        return (f"CASE WHEN regexp_full_match({f}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                f"THEN TRY_CAST({f} AS DOUBLE) END")
    return f


_FIELDS_SQL = ", ".join(f"{_sql_field(i)} AS raw_{i}, {_sql_typed(i, t)} AS {n}"
                        for i, (n, t) in enumerate(SURVEY_FIELDS, start=1))

INGEST_SURVEY_LINES_SQL = _CLEAN_SQL.format(fields=_FIELDS_SQL) + (
    "SELECT " + ", ".join(n for n, _ in SURVEY_FIELDS) + ", file_name, line_no FROM v")

QUARANTINE_SURVEY_LINES_SQL = _CLEAN_SQL.format(fields=_FIELDS_SQL) + (
    "SELECT line_id, file_name, line_no, reason FROM (SELECT *, CASE WHEN len(f) <> 17 THEN 'field_count' "
    + " ".join(f"WHEN raw_{i} IS NOT NULL AND {n} IS NULL THEN 'bad_value:{n}'"
               for i, (n, t) in enumerate(SURVEY_FIELDS, start=1) if not isinstance(t, T.StringType))
    + " END AS reason FROM v) WHERE reason IS NOT NULL")

_INFER_CASES = " UNION ALL ".join(
    f"""SELECT {i} AS position, '{n}' AS column_name,
  CASE WHEN count(raw_{i}) = 0 THEN 'string'
       WHEN bool_and(raw_{i} IS NULL OR (regexp_full_match(raw_{i}, '[+-]?[0-9]+') AND TRY_CAST(raw_{i} AS INTEGER) IS NOT NULL)) THEN 'int'
       WHEN bool_and(raw_{i} IS NULL OR (regexp_full_match(raw_{i}, '[+-]?[0-9]+') AND TRY_CAST(raw_{i} AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(raw_{i} IS NULL OR regexp_full_match(raw_{i}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
       ELSE 'string' END AS inferred_type FROM v"""
    for i, (n, _) in enumerate(SURVEY_FIELDS, start=1))

INFER_SURVEY_SCHEMA_SQL = _CLEAN_SQL.format(fields=_FIELDS_SQL) + _INFER_CASES
