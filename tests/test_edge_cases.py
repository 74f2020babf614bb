"""Small hand-built inputs with known answers (rows are made up for the tests)."""

import datetime as dt
import json
from decimal import Decimal


from ledgerloom.plans import exploration as ex
from ledgerloom.plans import stars as st
from ledgerloom.plans import warehouse as wh
from ledgerloom.plans.staging import split_incomplete
from ledgerloom.sources.documents import scan_documents, to_documents, write_documents
from ledgerloom.sources.tables import FILM, FILM_ACTOR, INVENTORY, PAYMENT, RENTAL

T = dt.datetime(2020, 1, 1)


def test_binary_bytes_become_text_without_invalid_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"a\xffb"), Decimal("1.50"))], "b binary, d decimal(10,2)")
    row = to_documents(df).first()
    assert row["b"] == "ab" and row["d"] == 1.5


def test_collections_keep_nulls_and_clear_on_empty_input(spark, scratch):
    path = f"{scratch}/renter"
    df = spark.createDataFrame([(1, None), (1, None)], "id long, email string")
    assert write_documents(df, path) == 2
    lines = [json.loads(r[0]) for r in spark.read.text(path).collect()]
    assert lines == [{"id": 1, "email": None}, {"id": 1, "email": None}]
    assert write_documents(spark.createDataFrame([], df.schema), path) == 0
    assert scan_documents(spark, path, df.schema).count() == 0


def test_quarantine_names_first_missing_field(spark):
    rows = [
        (1, T, 10, 5, None, 1, None, T),
        (2, T, None, None, None, 1, None, T),
        (2, T, None, None, None, 1, None, T),
        (3, T, 11, 6, None, None, None, T),
    ]
    complete, quarantined = split_incomplete(spark.createDataFrame(rows, RENTAL))
    assert [r["rental_id"] for r in complete.collect()] == [1]
    got = sorted((r["rental_id"], r["missing_field"]) for r in quarantined.collect())
    assert got == [(2, "inventory_id"), (3, "staff_id")]


def test_namesakes_merge_per_category(spark):
    credits = spark.createDataFrame([(1, "Ann", "Lee", 10, T), (2, "Ann", "Lee", 11, T)], FILM_ACTOR)
    films = spark.createDataFrame(
        [(10, "A", None, 2000, "G", 90, 1.0, ["Drama"], T), (11, "B", None, 2000, "G", 90, 1.0, ["Drama", "Drama"], T)],
        FILM,
    )
    assert [tuple(r) for r in ex.actor_category_counts(credits, films).collect()] == [("Ann", "Lee", "Drama", 2)]


def test_actor_category_pairs(spark):
    films = spark.createDataFrame(
        [(1, "A", None, 2000, "G", 90, 1.0, ["X", "Y"], T), (2, "B", None, 2000, "G", 90, 1.0, ["X"], T)], FILM
    )
    credits = spark.createDataFrame([(a, "F", "L", 1, T) for a in (7, 8, 9)] + [(7, "F", "L", 1, T)], FILM_ACTOR)
    dims = st.StarDims(
        date=None, store=None, store_rentals=None, customer=None, film=None, inventory=None,
        actor=st.star_dim_actor(credits), category=st.star_dim_category(films), film_actor=st.star_dim_film_actor(films),
    )
    fact = st.fact_actor_category(films, credits, dims)
    assert fact.count() == 6
    assert fact.select("DateKey").distinct().collect()[0][0] == 20050101
    assert sorted(r[0] for r in fact.select("ActorCategoryKey").collect()) == list(range(1, 7))


def test_rental_amount_sums_payments(spark):
    rentals = spark.createDataFrame([(1, T, 5, 1, None, 1, None, T), (2, T, 5, 1, None, 1, None, T)], RENTAL)
    payments = spark.createDataFrame(
        [(1, 1, 1, 1, 2.99, T, T), (2, 1, 1, 1, 1.00, T, T), (2, 1, 1, 1, 1.00, T, T)], PAYMENT
    )
    inventory = spark.createDataFrame([(5, 3, 1, T)], INVENTORY)
    empty = spark.createDataFrame([], "SourceSystem string, SourceCustomerId string, CustomerKey long, "
                                      "SourceEmployeeId string, EmployeeKey long, SourceOrgId string, "
                                      "StoreDeptKey long, SourceProductId string, ProductKey long")
    fact = wh.fact_rental(rentals, payments, inventory, empty, empty, empty, empty)
    got = sorted((r["SourceRentalId"], r["Amount"], r["CustomerKey"]) for r in fact.collect())
    assert got == [(1, Decimal("3.99"), None), (2, Decimal("0.00"), None)]


def test_hot_copy_groups_and_hot_keys_stay_exact(spark):
    # Made-up skew: one payment copied 5,000 times and one renter on most rentals.
    rentals = spark.createDataFrame(
        [(i, T, 5, 1 if i % 10 else i, None, 1, None, T) for i in range(1, 2001)], RENTAL
    )
    payments = spark.createDataFrame(
        [(1, 1, 1, 1, 2.50, T, T)] * 5000 + [(i, i, 1, 1, 1.00, T, T) for i in range(2, 2001)], PAYMENT
    ).repartition(16)
    per_rental = {r["rental_id"]: r["amount"] for r in ex.payments_per_rental(payments).collect()}
    assert per_rental[1] == Decimal("2.50") and len(per_rental) == 2000
    assert sum(per_rental.values()) == Decimal("2.50") + Decimal("1999.00")
    inventory = spark.createDataFrame([(5, 3, 1, T)], INVENTORY)
    empty = spark.createDataFrame([], "SourceSystem string, SourceCustomerId string, CustomerKey long, "
                                      "SourceEmployeeId string, EmployeeKey long, SourceOrgId string, "
                                      "StoreDeptKey long, SourceProductId string, ProductKey long")
    fact = wh.fact_rental(rentals, payments, inventory, empty, empty, empty, empty)
    assert fact.count() == 2000
    assert fact.agg({"Amount": "sum"}).first()[0] == Decimal("2001.50")
