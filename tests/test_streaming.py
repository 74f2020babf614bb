"""The streaming jobs over small arrival files written by the test."""

import datetime as dt
from decimal import Decimal

from ledgerloom.sources.storage import TableStore
from ledgerloom.sources.tables import PAYMENT, RENTAL
from ledgerloom.streaming import rentals as streams

T = dt.datetime


def _land(spark, rows, schema, landing, seq):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/arrival-{seq:03d}")


def test_rental_ingest_dedupes_and_survives_restart(spark, scratch):
    landing, table, cp = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/cp"
    r1 = (1, T(2020, 1, 1), 10, 5, None, 1, None, T(2020, 1, 1))
    r2 = (2, T(2020, 1, 2), 11, 6, T(2020, 1, 3), 2, 1, T(2020, 1, 2))
    late = (3, T(2019, 6, 1), 12, 7, None, 1, None, T(2020, 5, 1))
    _land(spark, [r1, r2, r1], RENTAL, f"{landing}", 0)
    streams.ingest_rentals(spark, f"{landing}/arrival-*", table, cp).awaitTermination()
    assert streams.read_ingested_rentals(spark, table).count() == 2
    # Restart from the same checkpoint: repeats of earlier rows and a row
    # arriving a year late.
    _land(spark, [r2, late, late], RENTAL, f"{landing}", 1)
    streams.ingest_rentals(spark, f"{landing}/arrival-*", table, cp).awaitTermination()
    got = sorted(tuple(r) for r in streams.read_ingested_rentals(spark, table).collect())
    assert got == sorted([r1, r2, late])
    # Running again with nothing new changes nothing.
    streams.ingest_rentals(spark, f"{landing}/arrival-*", table, cp).awaitTermination()
    assert streams.read_ingested_rentals(spark, table).count() == 3


def test_monthly_revenue_takes_late_payments(spark, scratch):
    landing, cp = f"{scratch}/landing", f"{scratch}/cp"
    store = TableStore(spark, f"{scratch}/tables")
    p1 = (1, 1, 5, 1, 2.99, T(2020, 1, 5), T(2020, 1, 5))
    p2 = (2, 1, 5, 1, None, T(2020, 1, 6), T(2020, 1, 6))
    p3 = (3, 2, 6, 1, -1.00, T(2020, 2, 1), T(2020, 2, 1))
    late = (4, 3, 6, 1, 1.00, T(2020, 1, 20), T(2021, 1, 1))
    _land(spark, [p1, p2, p3, p1], PAYMENT, landing, 0)
    streams.stream_monthly_revenue(spark, f"{landing}/arrival-*", store, cp).awaitTermination()
    _land(spark, [late, p3], PAYMENT, landing, 1)
    streams.stream_monthly_revenue(spark, f"{landing}/arrival-*", store, cp).awaitTermination()
    got = sorted(tuple(r) for r in streams.read_monthly_revenue(store).collect())
    assert got == [(2020, 1, 3, Decimal("3.99")), (2020, 2, 1, Decimal("-1.00"))]


def test_bounded_dedupe_keeps_late_events(spark, scratch):
    landing, table, cp = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/cp"
    r1 = (1, T(2020, 1, 1), 10, 5, None, 1, None, T(2020, 1, 1))
    copy_soon = (1, T(2020, 1, 1), 10, 5, None, 1, None, T(2020, 1, 1))
    late_event = (2, T(2018, 1, 1), 11, 6, None, 1, None, T(2020, 1, 2))
    _land(spark, [r1], RENTAL, landing, 0)
    streams.ingest_rentals(spark, f"{landing}/arrival-*", table, cp, dedupe_within="30 days").awaitTermination()
    _land(spark, [copy_soon, late_event], RENTAL, landing, 1)
    streams.ingest_rentals(spark, f"{landing}/arrival-*", table, cp, dedupe_within="30 days").awaitTermination()
    got = sorted(tuple(r) for r in streams.read_ingested_rentals(spark, table).collect())
    assert got == sorted([r1, late_event])


def test_bounded_dedupe_revenue_counts_late_payments(spark, scratch):
    landing, cp = f"{scratch}/landing", f"{scratch}/cp"
    store = TableStore(spark, f"{scratch}/tables")
    p1 = (1, 1, 5, 1, 2.00, T(2020, 1, 5), T(2020, 1, 5))
    late = (2, 2, 5, 1, 3.00, T(2019, 12, 1), T(2020, 1, 6))
    _land(spark, [p1, p1], PAYMENT, landing, 0)
    streams.stream_monthly_revenue(spark, f"{landing}/arrival-*", store, cp, dedupe_within="7 days").awaitTermination()
    _land(spark, [late, p1], PAYMENT, landing, 1)
    streams.stream_monthly_revenue(spark, f"{landing}/arrival-*", store, cp, dedupe_within="7 days").awaitTermination()
    got = sorted(tuple(r) for r in streams.read_monthly_revenue(store).collect())
    assert got == [(2019, 12, 1, Decimal("3.00")), (2020, 1, 1, Decimal("2.00"))]
