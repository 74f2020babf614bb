"""Reports over the warehouse, the HR history and the governed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import MONEY, to_money
from ledgerloom.plans.warehouse import hr_departments

RULES = range(1, 13)


def sales_cube(sales: DataFrame, dim_product: DataFrame, dim_category: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Revenue, units and customers by year, category and supplier country,
    with a subtotal for each of the three that is left out.

    ``Level`` adds 4, 2 and 1 for a left-out year, category and country, which
    tells subtotals from products without a category or country.
    """
    products = dim_product.select("ProductKey", "CategoryKey", "SupplierKey")
    products = products.join(dim_category.select("CategoryKey", "CategoryName"), "CategoryKey", "left")
    products = products.join(dim_supplier.select("SupplierKey", "CountryName"), "SupplierKey", "left")
    dated = sales.where("OrderDateKey IS NOT NULL").withColumn("Year", (F.col("OrderDateKey") / 10000).cast("int"))
    revenue = F.col("UnitPrice") * F.col("Quantity") * (F.lit(1) - F.col("Discount"))
    # One row per customer and finest cell, so that the cube expands few rows.
    cells = dated.join(products, "ProductKey").groupBy("Year", "CategoryName", "CountryName", "customer_id").agg(
        F.sum(revenue).alias("revenue"), F.sum("Quantity").alias("units")
    )
    return cells.cube("Year", "CategoryName", "CountryName").agg(
        F.grouping_id().cast("int").alias("Level"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("TotalRevenue"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("TotalUnitsSold"),
        F.count_distinct("customer_id").alias("Customers"),
    ).select("Level", "Year", "CategoryName", "CountryName", "TotalRevenue", "TotalUnitsSold", "Customers")


def department_payroll(hr_history: DataFrame, hr_employee: DataFrame) -> DataFrame:
    """Employees and yearly salaries of every department at each month's end.

    A period covers a day from ``from_date`` up to, but not including,
    ``to_date``.  Rather than a row for every month of every period, each
    period adds its employee or salary in the month it starts in and takes it
    away in the month it ends in; running totals over the months do the rest.
    """
    rows = hr_history.where("record_type IN ('dept', 'salary')").distinct()
    rows = rows.join(hr_employee.select("emp_no"), "emp_no", "left_semi")
    covering = rows.where("from_date < to_date")
    by_start = Window.partitionBy("emp_no", "dept_no").orderBy("from_date", "to_date")
    so_far = by_start.rowsBetween(Window.unboundedPreceding, -1)
    # Overlapping periods of an employee in one department become one stay.
    stays = covering.where("record_type = 'dept' AND dept_no IS NOT NULL").select("emp_no", "dept_no", "from_date", "to_date")
    stays = stays.withColumn("new", F.coalesce(F.col("from_date") > F.max("to_date").over(so_far), F.lit(True)).cast("int"))
    stays = stays.withColumn("stay", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    stays = stays.groupBy("emp_no", "dept_no", "stay").agg(F.min("from_date").alias("start"), F.max("to_date").alias("end"))
    pay = covering.where("record_type = 'salary'").select(
        "emp_no", F.col("from_date").alias("paid_from"), F.col("to_date").alias("paid_to"),
        to_money("amount", null_as_zero=True).alias("amount"),
    )
    paid = stays.join(pay, "emp_no").select(
        "dept_no", F.greatest("start", "paid_from").alias("start"), F.least("end", "paid_to").alias("end"),
        F.lit(0).alias("people"), "amount",
    ).where("start < end")
    people = stays.select("dept_no", "start", "end", F.lit(1).alias("people"), F.lit(0).cast(MONEY).alias("amount"))
    changes = people.union(paid).select("dept_no", F.explode(F.array(
        F.struct(F.last_day("start").alias("MonthEnd"), F.col("people"), F.col("amount")),
        F.struct(F.last_day("end").alias("MonthEnd"), (-F.col("people")).alias("people"), (-F.col("amount")).cast(MONEY).alias("amount")),
    )).alias("c")).groupBy("dept_no", "c.MonthEnd").agg(F.sum("c.people").alias("people"), F.sum("c.amount").alias("amount"))
    span = rows.agg(F.trunc(F.min("from_date"), "month").alias("a"), F.trunc(F.max("from_date"), "month").alias("b"))
    months = span.where("a IS NOT NULL").select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("m"))
    departments = hr_departments(hr_history).select(F.col("SourceDepartmentId").alias("dept_no"), "DepartmentName")
    # Few departments and months exist: one row for each pair.
    grid = departments.join(months.select(F.last_day("m").alias("MonthEnd")))
    upto = Window.partitionBy("dept_no").orderBy("MonthEnd")
    totals = grid.join(changes, ["dept_no", "MonthEnd"], "left").select(
        "MonthEnd", F.col("dept_no").alias("DepartmentId"), "DepartmentName",
        F.sum("people").over(upto).alias("Headcount"), F.coalesce(F.sum("amount").over(upto), F.lit(0)).cast(MONEY).alias("AnnualPayroll"),
    )
    return totals.where("Headcount > 0")


def rule_results_history(results: DataFrame) -> DataFrame:
    """One row per governed run: the failures each rule counted, and the rules
    whose count rose since the last earlier run that could count them.

    ``results`` is what the rule runs append: -1 where a rule could not run.
    Exact repeats count once, and later runs never change earlier rows.
    """
    names = {c: c.lower() for c in results.columns}
    rows = results.select(*[F.col(c).alias(n) for c, n in names.items()])
    counts = rows.groupBy("run_id", "rule_id").agg(
        F.max("records_failed").alias("failed"), F.min("validation_datetime").alias("at")
    )
    earlier = Window.partitionBy("rule_id").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    counted = F.when(F.col("failed") >= 0, F.col("failed"))
    compared = counts.withColumn("worse", counted > F.last(counted, ignorenulls=True).over(earlier))
    return compared.groupBy("run_id").agg(
        F.min("at").alias("run_datetime"),
        *[F.max(F.when(F.col("rule_id") == n, F.col("failed"))).cast("long").alias(f"rule_{n}") for n in RULES],
        F.sort_array(F.collect_list(F.when(F.col("worse"), F.col("rule_id").cast("int")))).alias("degraded_rules"),
    )
