"""Keys, versions, lookups and constraint checks."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import (
    LookupMissError,
    TableConstraints,
    assign_keys,
    constraint_violations,
    continue_keys,
    latest_per_key,
    lookup_key,
    lookup_or_drop,
    require_found,
)
from ledgerloom.operators.calendar import dates_from_keys
from ledgerloom.operators.keys import in_order, number_rows

from .conftest import rows


def test_assign_keys_dense_and_independent_of_partitioning(spark):
    ids = [(i * 7919) % 10007 for i in range(3000)]
    expected = {v: k + 1 for k, v in enumerate(sorted(ids))}
    for parts in (1, 5, 37):
        df = spark.createDataFrame([(v,) for v in ids], "id long").repartition(parts)
        got = {r["id"]: r["k"] for r in assign_keys(df, "k", "id").collect()}
        assert got == expected


def test_assign_keys_with_start_and_strings(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), ("é",)], "name string")
    got = [tuple(r) for r in assign_keys(df, "k", "name", start=10).orderBy("k").collect()]
    # Code-point order: upper case before lower case, accented letters last.
    assert got == [(11, "B"), (12, "a"), (13, "b"), (14, "é")]


def test_assign_keys_empty(spark):
    df = spark.createDataFrame([], "id long")
    assert assign_keys(df, "k", "id").count() == 0


def test_continue_keys_derives_the_new_rows_once(spark):
    derived = spark.sparkContext.accumulator(0)

    def seen(name):
        derived.add(1)
        return name

    stored = spark.createDataFrame([(1, 10), (2, 11)], "id long, k long")
    ids = spark.createDataFrame([(i,) for i in range(1, 6)], "id long")
    new = ids.select("id", F.udf(seen)(F.col("id").cast("string")).alias("name"))
    got = sorted(tuple(r) for r in continue_keys(new, stored, "id", "k").collect())
    assert got == [(10, 1, "1"), (11, 2, "2"), (12, 3, "3"), (13, 4, "4"), (14, 5, "5")]
    assert derived.value == 5


def test_dates_are_parsed_once_per_key(spark):
    facts = spark.createDataFrame([(20200101, 20200102), (20200101, None), (20200101, 20191231)], "a int, b int")
    dates = dates_from_keys([(facts, "a"), (facts, "b")])
    assert sorted(str(r[0]) for r in dates.collect()) == ["2019-12-31", "2020-01-01", "2020-01-02"]
    plan = dates._jdf.queryExecution().optimizedPlan().toString()
    assert "yyyyMMdd" in plan
    assert "yyyyMMdd" not in plan[plan.index("Aggregate [DateKey"):]


def test_continue_keys_keeps_stored_keys(spark):
    stored = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "k long, id long")
    new = spark.createDataFrame([(20,), (5,), (40,), (30,)], "id long")
    got = sorted(tuple(r) for r in continue_keys(new, stored, "id", "k").collect())
    assert got == [(2, 20), (3, 30), (4, 5), (5, 40)]
    again = continue_keys(new, continue_keys(new, stored, "id", "k"), "id", "k")
    assert sorted(tuple(r) for r in again.collect()) == got


def test_latest_per_key_prefers_later_then_greater_non_null(spark):
    df = spark.createDataFrame(
        [(1, 1, None, "x"), (1, 2, None, "y"), (1, 2, "a@b.c", "z"), (2, 1, None, "w")],
        "id int, ts int, email string, v string",
    )
    got = sorted(tuple(r) for r in latest_per_key(df, "id", ["ts", "email"]).collect())
    assert got == [(1, 2, "a@b.c", "z"), (2, 1, None, "w")]


def test_lookup_policies(spark):
    fact = spark.createDataFrame([(1,), (2,), (None,)], "nk long")
    dim = spark.createDataFrame([(1, 100)], "id long, key long")
    left = sorted(lookup_key(fact, dim, "nk", "id", "key").collect(), key=repr)
    assert [r["key"] for r in left].count(None) == 2 and len(left) == 3
    assert lookup_or_drop(fact, dim, "nk", "id", "key").count() == 1
    with pytest.raises(LookupMissError):
        require_found(lookup_key(fact, dim, "nk", "id", "key"), ["key"], "test")


def test_lookup_never_multiplies_rows_with_unique_dimension(spark):
    fact = spark.range(1000).select((F.col("id") % 3).alias("nk"))
    dim = spark.createDataFrame([(0, 1), (1, 2), (2, 3)], "id long, key long")
    assert lookup_key(fact, dim, "nk", "id", "key").count() == 1000


def test_constraint_violations(spark):
    # Made-up renter rows for the test.
    rows = spark.createDataFrame(
        [(1, "A", "B", 10), (1, "A", "C", 10), (2, None, "B", 99), (3, "x" * 51, "B", None), (3, "x" * 51, "B", None)],
        "customer_id long, first_name string, last_name string, address_id long",
    )
    address = spark.createDataFrame([(10,)], "address_id long")
    cons = TableConstraints(
        primary_key=["customer_id"], not_null=["first_name", "last_name"], max_lengths={"first_name": 50},
        foreign_keys={"address_id": (address, "address_id")},
    )
    got = sorted(tuple(r) for r in constraint_violations(rows, cons, ["customer_id"]).collect())
    assert got == [("foreign_key", 2), ("foreign_key", 3), ("length", 3), ("not_null", 2), ("primary_key", 1)]


def test_summarize_constraints_one_pass(spark):
    from ledgerloom.operators.constraints import summarize_constraints

    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, "x" * 60)], "k long, v string")
    s = summarize_constraints(df, TableConstraints(primary_key=["k"], not_null=["v"], max_lengths={"v": 50}))
    assert (s.rows, s.duplicate_keys, s.null_rows, s.over_length_rows, s.ok) == (4, 1, 1, 1, False)


def test_assign_keys_over_many_partitions_matches_row_number(spark, sf001, duck):
    from ledgerloom.sources.tables import scan_table

    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                             "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ids = scan_table(spark, sf001, "payment").select("payment_id").distinct()
        got = sorted(tuple(r) for r in assign_keys(ids, "k", "payment_id").collect())
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    expected = duck.execute(
        "SELECT row_number() OVER (ORDER BY payment_id), payment_id FROM (SELECT DISTINCT payment_id FROM payment)"
    ).fetchall()
    assert got == sorted(expected)


def test_rows_are_numbered_after_a_filter(spark):
    ordered = in_order(spark.range(1000).repartition(7), "id")
    got = number_rows(ordered.where("id % 3 = 1 AND id > 500"), "k", start=5)
    assert rows(got) == rows(assign_keys(spark.range(1000).where("id % 3 = 1 AND id > 500"), "k", "id", start=5))
    assert rows(number_rows(ordered.where("id < 0"), "k")) == []
