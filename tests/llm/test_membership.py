"""The map that spares rows a shuffle lets every needed row through."""

from laborpulse.llm import membership


def test_needed_rows_pass(spark, monkeypatch):
    table = spark.range(-500, 5000).selectExpr("id", "id * 7 AS `a.b`")
    keys = table.where("id % 50 = 0").select("id")
    wanted = {r["id"] for r in keys.collect()}
    found = {r["id"] for r in membership.that_may_match(table, keys, "id").collect()}
    assert wanted <= found and len(found) < len(wanted) + 20
    assert membership.that_may_match(table, keys.limit(0), "id").count() == 0
    monkeypatch.setattr(membership, "BITS", 64)
    crowded = membership.that_may_match(table, keys, "id")
    assert wanted <= {r["id"] for r in crowded.collect()} and crowded.columns == ["id", "a.b"]


def test_the_other_rows_hold_no_needed_row(spark, monkeypatch):
    table = spark.range(-500, 5000).selectExpr("if(id % 9 = 0, NULL, id) AS id", "id * 7 AS `a.b`")
    keys = table.where("id % 50 = 0 OR id IS NULL").select("id")
    for bits in (membership.BITS, 64):
        monkeypatch.setattr(membership, "BITS", bits)
        may, cannot = (f(table, keys, "id").collect() for f in (membership.that_may_match, membership.that_cannot_match))
        assert sorted(r["a.b"] for r in may + cannot) == [7 * i for i in range(-500, 5000)]
        assert not {r["id"] for r in cannot} & {r["id"] for r in keys.collect()}
    assert membership.that_cannot_match(table, keys.limit(0), "id").count() == 5500


def test_a_row_reads_one_number_of_the_map(spark, monkeypatch):
    monkeypatch.setattr(membership, "BITS", 128)
    table = spark.range(3000)
    for keys in (table, table.limit(40)):  # all bits set, and some
        may, cannot = (f(table, keys, "id") for f in (membership.that_may_match, membership.that_cannot_match))
        slots = {r[0] for r in keys.selectExpr("pmod(xxhash64(id), 128)").collect()}
        assert {r[0] for r in may.selectExpr("pmod(xxhash64(id), 128)").collect()} == slots
        assert may.count() + cannot.count() == 3000
    tested = next(x for x in may._jdf.queryExecution().optimizedPlan().toString().splitlines() if "getbit" in x)
    assert "_words" in tested and "_bits" not in tested
