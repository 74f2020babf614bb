"""Laws of the writing jobs: reruns, failures, source replacement, plans."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans import governance
from ledgerloom.plans import warehouse as wh
from ledgerloom.plans.star_load import build_star_schema
from ledgerloom.plans.warehouse_load import Warehouse, load_warehouse
from ledgerloom.sources.storage import TableStore
from ledgerloom.sources.tables import Sources

from .conftest import rows


def test_star_rebuild_is_repeatable(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    first = build_star_schema(spark, Sources(spark, sf0001), store)
    counts1 = rows(first.counts)
    tables1 = {t: rows(store.read(t)) for t in ("star_dim_customer", "fact_store_revenue", "fact_actor_category")}
    second = build_star_schema(spark, Sources(spark, sf0001), store)
    assert rows(second.counts) == counts1
    assert {t: rows(store.read(t)) for t in tables1} == tables1


def test_warehouse_rerun_and_failed_source(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    src = Sources(spark, sf0001)
    counts1 = rows(load_warehouse(spark, src, store).counts)
    w = Warehouse(store)
    before = {t: rows(w.table(t)) for t in ("DimCustomer", "DimEmployee", "FactSales", "DimDate")}
    assert rows(load_warehouse(spark, src, store).counts) == counts1
    assert {t: rows(w.table(t)) for t in before} == before

    class Broken(Sources):
        def table(self, name):
            if name == "hr_history":
                raise RuntimeError("source unavailable")
            return super().table(name)

    with pytest.raises(RuntimeError):
        load_warehouse(spark, Broken(spark, sf0001), store)
    assert {t: rows(w.table(t)) for t in before} == before


def test_replace_source_with_empty_input_clears_only_that_source(spark, scratch):
    store = TableStore(spark, scratch)
    a = spark.createDataFrame([(1, "SAKILA")], "k long, SourceSystem string")
    b = spark.createDataFrame([(2, "NORTHWIND")], "k long, SourceSystem string")
    store.replace(a, "T", "SAKILA")
    store.replace(b, "T", "NORTHWIND")
    store.replace(spark.createDataFrame([], a.schema), "T", "SAKILA")
    assert rows(store.read("T")) == [(2, "NORTHWIND")]


def test_date_dimension_append_is_idempotent(spark, sf0001, scratch):
    first = jobs.ensure_date_dimension(spark, sf0001, target=scratch).count()
    again = jobs.ensure_date_dimension(spark, sf0001, target=scratch)
    assert again.count() == first
    assert again.select("DateKey").distinct().count() == first


def test_fact_rental_amounts_sum_to_matching_payments(spark, sf0001, duck):
    total = jobs.fact_rental(spark, sf0001).agg(F.sum("Amount")).first()[0]
    s = Sources(spark, sf0001)
    pay = s.payment.dropDuplicates(["payment_id"]).join(s.rental.select("rental_id").distinct(), "rental_id")
    expected = pay.agg(F.sum(F.coalesce(F.col("amount").cast("decimal(18,2)"), F.lit(0)))).first()[0]
    assert total == expected


def test_rate_revenue_plus_discount_equals_gross(spark, sf0001):
    rate = jobs.sales_monthly_rate(spark, sf0001)
    gross = jobs.sales_monthly_gross(spark, sf0001)
    joined = rate.alias("r").join(gross.alias("g"), ["ProductKey", "Year", "Month"])
    off = joined.filter(F.abs(F.col("r.TotalRevenue") + F.col("r.TotalDiscountAmount") - F.col("g.TotalRevenue"))
                        > 0.011).count()
    assert off == 0 and joined.count() == gross.count()


def test_governed_refresh_records_run_and_crash(spark, sf0001, scratch):
    row = jobs.governed_mart_refresh(spark, sf0001, target=scratch).first()
    assert row["Status"] == "Failed" and row["Run_ID"] == 1
    assert row["Records_Processed"] > 0 and row["Records_Rejected"] > 0
    store = TableStore(spark, scratch)
    tables = {n: Warehouse(store).table(n) for n in ("FactSales", "DimDate", "DimProduct")}
    with pytest.raises(KeyError):
        governance.governed_refresh(spark, lambda: tables, store)
    history = {r["Run_ID"]: r["Status"] for r in governance.RunLedger(store).history().collect()}
    assert history == {1: "Failed", 2: "Failed"}
    notes = governance.RunLedger(store).history().filter("Run_ID = 2").first()["Notes"]
    assert "FactSalary" in notes


def test_plans_have_no_python_udf_or_cartesian_product(spark, sf0001):
    for name in ("sales_per_store", "revenue_per_category", "fact_rental", "fact_sales", "sales_monthly_rate",
                 "fact_actor_category"):
        plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_normalized_dates_on_odd_rows(spark):
    odd = spark.createDataFrame(
        [(1, "A", "B", "F", '{"$date": "1983-08-27T00:00:00Z"}', "20200102"), (2, "C", "D", None, "2020", None)],
        "emp_no long, first_name string, last_name string, gender string, birth_date string, hire_date string",
    )
    got = [tuple(r) for r in wh.normalize_hr_dates(odd).orderBy("emp_no").collect()]
    assert got == [(1, "A", "B", "F", dt.date(1983, 8, 27), dt.date(2020, 1, 2)), (2, "C", "D", None, None, None)]


def test_literal_keys_reproduce_original_lookups(spark, sf0001):
    from ledgerloom.plans.warehouse_load import BuiltWarehouse

    w = BuiltWarehouse(Sources(spark, sf0001))
    args = (w.src.rental, w.src.payment, w.src.inventory, w.dim_customer_renter, w.dim_employee_staff,
            w.dim_store_dept, w.dim_product_film)
    plain = wh.fact_rental(*args)
    literal = wh.fact_rental(*args, literal_keys=True)
    assert plain.count() == literal.count()
    # A rental's own store column is often empty, so fewer store keys resolve.
    assert literal.filter("StoreDeptKey IS NULL").count() > plain.filter("StoreDeptKey IS NULL").count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_broadcast_small_dimensions(spark, sf0001):
    plan = _plan(jobs.fact_rental(spark, sf0001))
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 4


def test_large_dimension_falls_back_to_shuffle_join(spark):
    from ledgerloom.operators.lookups import BROADCAST_MAX_ROWS_CONF, lookup_key

    fact = spark.range(200).select(F.col("id").alias("nk"))
    dim = spark.range(100).select(F.col("id").alias("id"), (F.col("id") + 1000).alias("key"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set(BROADCAST_MAX_ROWS_CONF, "10")
    try:
        joined = lookup_key(fact, dim, "nk", "id", "key")
        assert "BroadcastHashJoin" not in _plan(joined)
        assert joined.filter("key IS NOT NULL").count() == 100
    finally:
        spark.conf.unset(BROADCAST_MAX_ROWS_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_payments_aggregate_map_side_before_every_shuffle(spark, sf0001):
    from ledgerloom.plans.exploration import payments_per_rental

    plan = payments_per_rental(Sources(spark, sf0001).payment)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    # Each exchange is fed by a partial aggregate, so copies collapse per task.
    lines = [ln.strip() for ln in text.splitlines()]
    exchanges = [i for i, ln in enumerate(lines) if "Exchange hashpartitioning" in ln]
    assert exchanges
    assert all("HashAggregate" in lines[i + 1] and "partial_" in lines[i + 1] for i in exchanges)


def test_refresh_reports_counts(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.refresh(spark.range(5), "T") == (0, 5)
    assert store.refresh(spark.range(2), "T") == (5, 2)


def test_strict_star_rebuild_publishes_no_fact(spark, sf0001, scratch):
    from ledgerloom.operators.lookups import LookupMissError
    from ledgerloom.plans.stars import STAR_FACTS

    store = TableStore(spark, scratch)
    with pytest.raises(LookupMissError, match="payments miss"):
        build_star_schema(spark, Sources(spark, sf0001), store, on_lookup_miss="raise")
    fresh = TableStore(spark, scratch)
    assert not any(fresh.exists(t) for t in STAR_FACTS)
    assert fresh.exists("star_dim_customer")
