"""Drift between loads, stream matching over restarts, and constraints that a
load obeys, on rows that are made up for the tests."""

import datetime as dt
import random
from bisect import bisect_right

import pytest

from ledgerloom.operators.constraints import TableConstraints
from ledgerloom.plans import drift, load_checks, warehouse
from ledgerloom.plans.warehouse_load import load_warehouse
from ledgerloom.sources.storage import TableStore
from ledgerloom.sources.tables import PAYMENT, RENTAL, Sources
from ledgerloom.streaming import matching

from .conftest import rows

DAY = dt.datetime(2024, 1, 1)


def test_drift_stays_within_its_error_of_the_exact_figures(spark, scratch):
    rng = random.Random(1)
    months = [dt.date(2024, m, 1) for m in range(1, 6)]
    loads = {m: [round(rng.gauss(10 + (m.month == 4) * 5, 3), 1) for _ in range(3000)] for m in months}
    store = TableStore(spark, scratch)
    for part in (months[:3], months[3:]):  # two runs, of which the second sees no rows of the first
        values = [("m", m, v) for m in part for v in loads[m]]
        drift.store_sketches(store, spark.createDataFrame(values, "measure string, load_month date, value double"))
    found = {r.load_month: r for r in drift.drift_between_loads(store).collect()}
    assert found[months[0]].drift is None and found[months[0]].earlier_p50 is None

    def share(values, v):
        return bisect_right(values, v) / len(values)

    for i, m in enumerate(months):
        new, old = sorted(loads[m]), sorted(v for before in months[:i] for v in loads[before])
        checks = [(new, found[m].p50, 0.5), (new, found[m].p95, 0.95)]
        if old:
            checks += [(old, found[m].earlier_p50, 0.5), (old, found[m].earlier_p95, 0.95)]
            exact = max(abs(share(new, v) - share(old, v)) for v in {*new, *old})
            assert abs(found[m].drift - exact) < 0.03
        for values, got, q in checks:
            assert share(values, got - 1e-9) <= q + 0.01 and share(values, got) >= q - 0.01
        assert found[m].value_count == 3000
    assert found[months[3]].drift > 0.4 > found[months[2]].drift


def test_matches_survive_restarts_and_count_every_row_once(spark, scratch):
    def rental(id, day):
        return (id, DAY, 1, 1, None, 1, None, DAY + dt.timedelta(day))

    def payment(id, of, day, amount=1.005):
        return (id, of, 1, 1, amount, DAY, DAY + dt.timedelta(day))

    # Two deliveries; the second brings payments of rentals in the first.
    deliveries = [
        ([rental(1, 0), rental(1, 0), rental(2, 1), rental(3, 20)], [payment(1, 1, 7), payment(2, 9, 2), payment(3, None, 3)]),
        ([rental(4, 30), rental(5, 31)], [payment(4, 3, 27), payment(5, 4, 38, None), payment(6, 5, 38.5), payment(7, 1, 22), payment(6, 5, 38.5)]),
    ]
    for rentals, payments in deliveries:
        spark.createDataFrame(rentals, RENTAL).write.mode("append").parquet(f"{scratch}/rental")
        spark.createDataFrame(payments, PAYMENT).write.mode("append").parquet(f"{scratch}/payment")
        matching.match_payments(spark, f"{scratch}/rental", f"{scratch}/payment", f"{scratch}/work").awaitTermination()
    found = matching.match_whole_tables(spark, f"{scratch}/rental", f"{scratch}/payment", f"{scratch}/work")
    got = sorted(((r.rental_id, r.payment_id, r.status, r.amount and float(r.amount)) for r in found.collect()), key=repr)
    assert got == sorted([
        (1, 1, "paid", 1.01), (2, None, "unpaid", None), (3, 4, "paid", 1.01), (4, None, "unpaid", None), (5, None, "unpaid", None),
        (9, 2, "unmatched", 1.01), (None, 3, "unmatched", 1.01), (4, 5, "unmatched", None), (5, 6, "unmatched", 1.01), (1, 7, "unmatched", 1.01),
    ], key=repr)


def test_a_failed_load_leaves_the_violations_it_found(spark, sf0001, scratch, monkeypatch):
    def fail(*_):
        raise RuntimeError("no rentals today")

    monkeypatch.setattr(warehouse, "fact_rental", fail)
    monkeypatch.setitem(load_checks.DECLARED, "dim_address", TableConstraints(["AddressKey"], max_lengths={"City": 3}))
    store = TableStore(spark, scratch)
    with pytest.raises(RuntimeError):
        load_warehouse(spark, Sources(spark, sf0001), store, sources=["SAKILA"])
    assert not TableStore(spark, scratch).exists("DimCustomer")
    found = TableStore(spark, scratch).read(load_checks.VIOLATIONS)
    assert {r[:3] for r in rows(found)} == {("dim_address", "City", "length")}
