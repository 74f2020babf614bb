"""Reports, the run ledger and strict star facts on small hand-worked rows."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerloom.operators.lookups import LookupMissError
from ledgerloom.plans import marts, reports
from ledgerloom.plans.governance import RunLedger, governed_refresh
from ledgerloom.plans.stars import fact_film_rentals
from ledgerloom.sources.storage import TableStore
from ledgerloom.sources.tables import HR_EMPLOYEE, HR_HISTORY

DAY = dt.date


def test_rule_history_names_what_got_worse(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, 1, t, 5), (1, 2, t, 0), (2, 1, t, -1), (2, 2, t, 3), (2, 2, t, 3), (3, 1, t, 6), (4, 1, t, 6), (4, 2, t, 2)]
    table = spark.createDataFrame(rows, "run_id long, rule_id int, validation_datetime timestamp_ntz, records_failed long")
    got = {r.run_id: (r.rule_1, r.rule_2, r.rule_3, r.degraded_rules) for r in reports.rule_results_history(table).collect()}
    assert got == {1: (5, 0, None, []), 2: (-1, 3, None, [2]), 3: (6, None, None, [1]), 4: (6, 2, None, [])}


def test_department_payroll_at_month_ends(spark):
    def dept(emp, no, a, b):
        return (emp, "dept", None, None, no, "Sales", a, b)

    def pay(emp, amount, a, b):
        return (emp, "salary", amount, None, None, None, a, b)

    end = DAY(9999, 1, 1)
    history = [
        dept(1, "d1", DAY(2020, 1, 15), DAY(2020, 3, 31)), dept(1, "d1", DAY(2020, 2, 1), DAY(2020, 3, 10)),
        dept(1, "d2", DAY(2020, 3, 31), end), dept(2, "d1", DAY(2020, 2, 29), end), dept(9, "d1", DAY(2019, 1, 1), end),
        dept(2, "d2", DAY(2020, 5, 1), DAY(2020, 4, 1)),
        pay(1, 100.0, DAY(2020, 1, 15), DAY(2020, 2, 29)), pay(1, 200.5, DAY(2020, 2, 29), end), pay(2, None, DAY(2020, 1, 1), end),
    ]
    people = [(n, "a", "b", None, None, None) for n in (1, 2)]
    got = reports.department_payroll(spark.createDataFrame(history, HR_HISTORY), spark.createDataFrame(people, HR_EMPLOYEE))
    assert {(r.MonthEnd, r.DepartmentId): (r.Headcount, r.AnnualPayroll) for r in got.collect()} == {
        (DAY(2020, 1, 31), "d1"): (1, D("100.00")), (DAY(2020, 2, 29), "d1"): (2, D("200.50")),
        (DAY(2020, 3, 31), "d1"): (1, D("0.00")), (DAY(2020, 3, 31), "d2"): (1, D("200.50")),
        (DAY(2020, 4, 30), "d1"): (1, D("0.00")), (DAY(2020, 4, 30), "d2"): (1, D("200.50")),
        (DAY(2020, 5, 31), "d1"): (1, D("0.00")), (DAY(2020, 5, 31), "d2"): (1, D("200.50")),
    }


def test_sales_cube_tells_subtotals_from_missing_names(spark):
    sales = spark.createDataFrame(
        [("A", 1, 20200101, D("10.00"), 2, D("0.1")), ("B", 1, 20200601, D("1.00"), 1, D("0")), ("A", 2, 20210101, D("5.00"), 1, None), (None, 1, None, D("9"), 9, D("0"))],
        "customer_id string, ProductKey long, OrderDateKey int, UnitPrice decimal(18,2), Quantity int, Discount decimal(9,4)")
    product = spark.createDataFrame([(1, 7, 8), (2, None, None)], "ProductKey long, CategoryKey long, SupplierKey long")
    got = reports.sales_cube(sales, product, spark.createDataFrame([(7, "Tea")], "CategoryKey long, CategoryName string"),
                             spark.createDataFrame([(8, "India")], "SupplierKey long, CountryName string"))
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in got.collect()}
    assert len(rows) == 15
    assert rows[(0, 2020, "Tea", "India")] == (D("19.00"), 3, 2) and rows[(0, 2021, None, None)] == (D("0.00"), 1, 1)
    assert rows[(7, None, None, None)] == (D("19.00"), 4, 2) and rows[(4, None, None, None)] == (D("0.00"), 1, 1)


def test_profit_agrees_with_its_rounded_terms(spark):
    sales = spark.createDataFrame([(20200101, D("0.15"), 1, D("0.1"))],
                                  "OrderDateKey int, UnitPrice decimal(18,2), Quantity int, Discount decimal(9,4)")
    salary = spark.createDataFrame([(20200105, D("1.00"))], "ValidFromDateKey int, SalaryAmount decimal(18,2)")
    row = marts.finance_monthly(sales, salary, None, "rate").first()
    assert (row.TotalRevenue, row.TotalPayroll, row.Profit) == (D("0.14"), D("1.00"), D("-0.86"))


def test_unknown_store_fails_the_film_rentals_fact(spark):
    rows = spark.createDataFrame([(1, 20200101, 1, 1, 1, 120), (2, 20200101, 1, None, 1, 120)],
                                 "payment_id long, DateKey int, FilmKey long, StoreKey long, InventoryKey long, RentalDurationMinutes int")
    with pytest.raises(LookupMissError, match="1 payments name an unknown store"):
        fact_film_rentals(rows)


def test_a_crash_in_the_load_is_recorded_and_ids_are_never_reused(spark, scratch):
    first, second = (RunLedger(TableStore(spark, scratch)) for _ in range(2))
    first.history().count(), second.history().count()
    assert (first.open()[0], second.open()[0]) == (1, 2)
    long_text = "no such table " * 500

    def load():
        raise RuntimeError(long_text)

    before = dt.datetime.now()
    with pytest.raises(RuntimeError):
        governed_refresh(spark, load, TableStore(spark, scratch))
    run = RunLedger(TableStore(spark, scratch)).history().where("Run_ID = 3").first()
    assert (run.Status, run.Notes) == ("Failed", long_text)
    assert abs((run.Start_DateTime - before).total_seconds()) < 60
