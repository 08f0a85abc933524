"""Operators on small hand-made inputs, including the odd cases: NULL keys,
ties, empty inputs, dotted names, duplicate and clashing lookup keys."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from laborpulse.operators.cohorts import cohort_sizes, shares
from laborpulse.operators.frequencies import ranking, top_k_per_group
from laborpulse.operators.lookups import decode, observed_mapping, sized_broadcast, unmatched_codes
from laborpulse.operators.pivots import crosstab, pivot_table, spark_pivot
from laborpulse.operators.versions import drop_repeats, latest_versions, revisions
from laborpulse.sources.lines import infer_survey_schema, parse_survey_lines, quarantine_survey_lines
from laborpulse.sources.tables import read_lookup_tsv, read_tsv
from tests.helpers import plan_text

PIVOT_ROWS = [("a", "x", 2, 1), ("a", "x", 10, 4), ("a", "y", 1, None), ("b", "x", 2, 5),
              ("b", None, None, 7), (None, "y", 10, 9)]


@pytest.fixture(scope="module")
def pivot_input(spark):
    return spark.createDataFrame(PIVOT_ROWS, "g string, k string, n int, v int")


def test_count_pivot_leaves_empty_cells_null(spark, pivot_input):
    out = pivot_table(pivot_input, "g", "k", [("x", "x"), ("y", "y")], "count", other="otro", order=True)
    rows = [tuple(r) for r in out.collect()]
    assert out.columns == ["g", "x", "y", "otro"]
    assert rows == [(None, None, 1, None), ("a", 2, 1, None), ("b", 1, None, 1)]


def test_crosstab_fills_zero_and_names_null(spark, pivot_input):
    out = crosstab(pivot_input, "g", "k", [("x", "x"), ("y", "y")], other="otro")
    assert out.columns == ["g_k", "x", "y", "otro"]
    assert [tuple(r) for r in out.collect()] == [("a", 2, 1, 0), ("b", 1, 0, 1), ("null", 0, 1, 0)]


def test_rounded_mean_rounds_half_up(spark, pivot_input):
    out = pivot_table(pivot_input, "g", "k", [("x", "x"), ("y", "y")], "round_avg", "v")
    got = {r.g: (r.x, r.y) for r in out.collect()}
    assert got["a"] == (3.0, None)


def test_pivot_of_nothing_has_no_rows(spark, pivot_input):
    empty = pivot_input.where("n > 100")
    assert pivot_table(empty, "g", "k", [("x", "x")], "count").count() == 0
    assert crosstab(empty, "g", "k", [("x", "x")]).count() == 0


def test_dotted_values_never_become_column_names(spark):
    df = spark.createDataFrame([("1. uno", "a.b"), ("1. uno", "c")], "s string, k string")
    out = pivot_table(df, "s", "k", [("dotted", "a.b")], "count", other="rest")
    assert out.columns == ["s", "dotted", "rest"]
    assert [tuple(r) for r in out.collect()] == [("1. uno", 1, 1)]
    sizes = cohort_sizes(df, "s", ["1. uno", "2. dos"])
    assert [tuple(r) for r in sizes.collect()] == [("1. uno", 2), ("2. dos", 0)]


def test_spark_pivot_discovers_numeric_columns_in_order(spark, pivot_input):
    out = spark_pivot(pivot_input, "g", "n", F.count(F.lit(1)))
    assert out.columns == ["g", "null", "1", "2", "10"]


def test_ranking_breaks_ties_by_key_null_first(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",), ("a",), (None,), ("c",)], "k string")
    assert [tuple(r) for r in ranking(df, "k").collect()] == [(None, 2), ("a", 2), ("b", 2), ("c", 1)]
    assert [tuple(r) for r in ranking(df, "k", top=1).collect()] == [(None, 2)]


def test_top_k_per_group(spark):
    counts = spark.createDataFrame([("s", "a", 3), ("s", "b", 3), ("s", None, 3), ("s", "c", 1), ("t", "a", 1)],
                                   "g string, item string, count long")
    out = top_k_per_group(counts, "g", "item", 2).orderBy("g", "rank")
    assert [(r.g, r.item, r.rank) for r in out.collect()] == [("s", None, 1), ("s", "a", 2), ("t", "a", 1)]


def test_shares_of_empty_cohort_are_null(spark):
    df = spark.createDataFrame([("x", 5)], "s string, v int")
    out = shares(df, F.col("s") == "missing", {"high": F.col("v") > 1})
    assert out.collect()[0].high is None


def test_equal_null_comparison_counts_nothing(spark):
    df = spark.createDataFrame([("x", None), ("x", 3)], "s string, v int")
    out = shares(df, F.col("s") == "x", {"eq_null": F.col("v") == F.lit(None), "is_null": F.col("v").isNull()})
    r = out.collect()[0]
    assert (r.eq_null, r.is_null) == (0.0, 50.0)


def test_decode_drops_by_reference_even_when_lookup_uses_id(spark):
    df = spark.createDataFrame([(1, 10, "p"), (2, 99, "q"), (3, None, "r")], "id int, code int, other string")
    lookup = spark.createDataFrame([(10, "diez")], "id int, name string")
    out = decode(df, lookup, "code", "id")
    assert out.columns == ["id", "other", "name"]
    assert [tuple(r) for r in out.collect()] == [(1, "p", "diez")]


def test_duplicate_lookup_key_multiplies_rows(spark):
    df = spark.createDataFrame([(1,)], "code int")
    lookup = spark.createDataFrame([(1, "a"), (1, "b")], "key int, name string")
    assert decode(df, lookup, "code", "key").count() == 2


def test_observed_mapping_sorted_after_distinct(spark):
    df = spark.createDataFrame([(3,), (1,), (3,), (None,), (7,)], "code int")
    lookup = spark.createDataFrame([(1, "uno"), (3, "tres")], "key int, name string")
    out = observed_mapping(df, lookup, "code", "key", "name")
    assert [tuple(r) for r in out.collect()] == [(1, 1, "uno"), (3, 3, "tres")]


def test_unmatched_codes_reports_null_and_unknown(spark):
    df = spark.createDataFrame([(1, 5), (None, 5), (2, 6), (2, None)], "a int, b int")
    la = spark.createDataFrame([(1, "x")], "k int, n string")
    lb = spark.createDataFrame([(5, "y")], "k int, n string")
    out = unmatched_codes(df, [("a", la, "k"), ("b", lb, "k")])
    got = sorted((r.code_kind, r.code if r.code is not None else -1, r.rows) for r in out.collect())
    assert got == [("a", -1, 1), ("a", 2, 2), ("b", -1, 1), ("b", 6, 1)]


def test_sized_broadcast_only_marks_small_sides(spark):
    small = spark.createDataFrame([(1,)], "k int")
    big = spark.range(0, 50).withColumnRenamed("id", "k")
    probe = spark.range(0, 100).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in plan_text(probe.join(sized_broadcast(small, max_rows=10), "k"))
    assert sized_broadcast(big, max_rows=10) is big


def test_latest_versions_and_revisions(spark):
    rows = [(1, "2020-01-01 00:00:00", 100), (1, "2020-02-01 00:00:00", 150), (1, "2020-02-01 00:00:00", 150),
            (2, "2020-01-05 00:00:00", None), (2, "2020-03-05 00:00:00", None), (3, "2020-01-01 00:00:00", 7)]
    df = (spark.createDataFrame(rows, "id int, t string, v int")
          .withColumn("received_at", F.to_timestamp("t")).drop("t"))
    latest = {r.id: r.v for r in latest_versions(df).collect()}
    assert latest == {1: 150, 2: None, 3: 7}
    assert drop_repeats(df).count() == 5
    rev = {r.id: (r.versions, r.income_changed) for r in revisions(df, value="v").collect()}
    assert rev == {1: (2, True), 2: (2, False)}


# Made-up raw delivery lines for the test: a header with a byte-order mark,
# CR line ends, a blank line, a short line, an extra field and bad values.
HEADER = "\ufeffid\tanio\tmes\tprovincia\tcanton\tarea\tgenero\tedad\testado_civil\tnivel\tetnia\tingreso\tcond\tsec\tgrupo\trama\tfactor"
GOOD = "7\t2020\t3\t9\t901\t1 - Urbana\t1 - Hombre\t30\te\tn\tt\t500\tc\ts\tg\tr\t1.5"
LINES = [
    (1, "f", 1, HEADER + "\r"),
    (2, "f", 2, GOOD + "\r"),
    (3, "f", 3, "\r"),
    (4, "f", 4, "8\t2020\t3"),
    (5, "f", 5, GOOD.replace("\t30\t", "\t12.5\t") + "\textra"),
    (6, "f", 6, GOOD.replace("\t1.5", "\t1,5e2")),
    (7, "f", 7, GOOD.replace("7\t2020", "99999999999\t2020")),
    (8, "f", 8, "id\tanio"),
    (9, "f", 9, GOOD.replace("\t500\t", "\tNA\t")),
]


def test_line_parsing(spark):
    lines = spark.createDataFrame(LINES, "line_id long, file_name string, line_no int, line string")
    parsed = {r.line_no: r for r in parse_survey_lines(lines).collect()}
    assert sorted(parsed) == [2, 4, 5, 6, 7, 9]
    assert parsed[2].id == 7 and parsed[2].factor_expansion == 1.5 and parsed[2].area == "1 - Urbana"
    assert parsed[4].anio == 2020 and parsed[4].provincia is None
    assert parsed[5].edad is None and parsed[5].factor_expansion == 1.5
    assert parsed[6].factor_expansion is None
    assert parsed[7].id == 99999999999
    assert parsed[9].ingreso_laboral is None
    bad = {r.line_no: r.reason for r in quarantine_survey_lines(lines).collect()}
    assert bad == {4: "field_count", 5: "field_count", 6: "bad_value:factor_expansion",
                   9: "bad_value:ingreso_laboral"}
    types = {r.column_name: r.inferred_type for r in infer_survey_schema(lines).collect()}
    assert types["id"] == "bigint" and types["anio"] == "int" and types["edad"] == "double"
    assert types["factor_expansion"] == "string" and types["estado"] == "string"


def test_tsv_readers(spark):
    folder = tempfile.mkdtemp(prefix="laborpulse-tsv-", dir="/tmp")
    path = os.path.join(folder, "dirty.tsv")
    # A made-up dirty delivery: CRLF ends, a decimal and an overflow in an
    # int column, an empty field and a short row.
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("k\tlong_name\tv\r\n01\tñu \t12.5\r\n99999999999\tb\t\r\n3\t\t7\r\n4\tshort\r\n")
    inferred = read_tsv(spark, path)
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["bigint", "string", "double"]
    rows = inferred.orderBy("k").collect()
    assert rows[0].k == 1 and rows[0].long_name == "ñu "
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("nm", T.StringType()),
                           T.StructField("v", T.IntegerType())])
    declared = read_tsv(spark, path, schema=schema).collect()
    assert [r.k for r in declared] == [1, None, 3, 4]
    assert declared[0].v is None and declared[3].v is None
    lookup_path = os.path.join(folder, "lookup.tsv")
    with open(lookup_path, "w", encoding="utf-8", newline="") as fh:
        fh.write("codigoprov\tnombreprov\r\n1\tAzuay \r\n10\tImbabura\r\n")
    lookup = read_lookup_tsv(spark, lookup_path, "codigoprov", "nombreprov").orderBy("codigoprov").collect()
    assert [(r.codigoprov, r.nombreprov) for r in lookup] == [(1, "Azuay "), (10, "Imbabura")]
