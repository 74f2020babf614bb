"""Hand-built cases for the marts, the rule runner and its summary."""

import datetime as dt
from decimal import Decimal


from ledgerloom.plans import marts, quality
from ledgerloom.plans import warehouse as wh

D = Decimal


def _sales(spark, rows):
    return spark.createDataFrame(rows, wh.FACT_SALES)


def _dates(spark, *days):
    return wh.date_dimension(spark.createDataFrame([(d,) for d in days], "FullDate date"))


def _products(spark):
    return spark.createDataFrame([(1, None), (2, 7)], "ProductKey long, CategoryKey long")


def test_three_revenue_modes(spark):
    sales = _sales(spark, [(1, 1, 1, 20200115, D("10.00"), 3, D("0.10"))])
    dates = _dates(spark, dt.date(2020, 1, 15))
    got = {}
    for mode in marts.MODES:
        r = marts.sales_monthly(sales, dates, _products(spark), mode).first()
        got[mode] = (r["TotalRevenue"], r["TotalDiscountAmount"], r["TotalUnitsSold"], r["AvgPrice"], r["MonthName"])
    assert got["rate"] == (D("27.00"), D("3.00"), 3, D("10.00"), "January")
    assert got["amount"] == (D("29.90"), D("0.10"), 3, D("10.00"), "January")
    assert got["gross"] == (D("30.00"), D("0.10"), 3, D("10.00"), "January")


def test_sales_mart_drops_missing_date_or_product_and_keeps_null_category(spark):
    sales = _sales(spark, [
        (1, 1, 1, 20200115, D("1.00"), 1, D("0")),
        (1, 1, None, 20200115, D("1.00"), 1, D("0")),
        (1, 1, 2, None, D("1.00"), 1, D("0")),
        (1, 1, 2, 20200116, D("2.00"), 2, D("0")),
    ])
    dates = _dates(spark, dt.date(2020, 1, 15), dt.date(2020, 1, 16))
    got = sorted((r["ProductKey"], r["CategoryKey"], r["SalesMonthlyKey"])
                 for r in marts.sales_monthly(sales, dates, _products(spark)).collect())
    assert got == [(1, None, 1), (2, 7, 2)]


def test_average_price_is_exact_half_up(spark):
    sales = _sales(spark, [(1, 1, 1, 20200115, D("8.16"), 1, D("0")), (1, 1, 1, 20200115, D("8.17"), 1, D("0"))])
    r = marts.sales_monthly(sales, _dates(spark, dt.date(2020, 1, 15)), _products(spark)).first()
    assert r["AvgPrice"] == D("8.17")


def test_finance_month_with_payroll_only(spark):
    sales = _sales(spark, [(1, 1, 1, 20200115, D("10.00"), 1, D("0"))])
    salary = spark.createDataFrame([(1, D("100.00"), 20200301, 99990101, "EMPLOYEES", "1")], wh.FACT_SALARY)
    dates = _dates(spark, dt.date(2020, 1, 15), dt.date(2020, 3, 1), dt.date(9999, 1, 1))
    got = {(r["Year"], r["Month"]): (r["TotalRevenue"], r["TotalPayroll"], r["Profit"])
           for r in marts.finance_monthly(sales, salary, dates).collect()}
    assert got == {(2020, 1): (D("10.00"), D("0.00"), D("10.00")), (2020, 3): (D("0.00"), D("100.00"), D("-100.00"))}


def test_finance_calendar_sums_each_side_alone(spark):
    sales = _sales(spark, [(1, 1, 1, 20200115, D("10.00"), 1, D("0")), (1, 1, 1, 20200115, D("20.00"), 1, D("0"))])
    salary = spark.createDataFrame([(i, D("100.00"), 20200115, 20201231, "EMPLOYEES", str(i)) for i in range(3)],
                                   wh.FACT_SALARY)
    dates = _dates(spark, dt.date(2020, 1, 15), dt.date(2020, 12, 31), dt.date(2021, 6, 1))
    plain = {(r["Year"], r["Month"]): (r["TotalRevenue"], r["TotalPayroll"])
             for r in marts.finance_calendar(sales, salary, dates).collect()}
    assert plain[(2020, 1)] == (D("30.00"), D("300.00"))
    assert plain[(2021, 6)] == (D("0.00"), D("0.00"))
    fan = {(r["Year"], r["Month"]): (r["TotalRevenue"], r["TotalPayroll"])
           for r in marts.finance_calendar(sales, salary, dates, fan_out=True).collect()}
    assert fan[(2020, 1)] == (D("90.00"), D("600.00"))


def _damaged_warehouse(spark):
    # Made-up warehouse rows that break each rule a known number of times.
    customers = spark.createDataFrame(
        [(1, "SAKILA", "CUST:1", None, 1, "a@b.c"), (2, "Other", "CUST:2", None, 99, "nope"),
         (3, None, "X", None, None, "@."), (4, "sakila", "CUST:4", None, 1, None)],
        "CustomerKey long, SourceSystem string, SourceCustomerId string, CustomerType string, AddressKey long, "
        "Email string",
    )
    tables = {
        "DimCustomer": wh.conform(customers, wh.DIM_CUSTOMER),
        "DimAddress": wh.conform(spark.createDataFrame([(1,)], "AddressKey long"), wh.DIM_ADDRESS),
        "DimProduct": wh.conform(spark.createDataFrame(
            [(1, "NORTHWIND", 1, 1), (2, "SAKILA", 1, None), (3, None, None, 5)],
            "ProductKey long, SourceSystem string, SupplierKey long, CategoryKey long"), wh.DIM_PRODUCT),
        "DimSupplier": wh.conform(spark.createDataFrame([(1, "Northwind")], "SupplierKey long, SourceSystem string"),
                                  wh.DIM_SUPPLIER),
        "DimCategory": wh.conform(spark.createDataFrame([(1,)], "CategoryKey long"), wh.DIM_CATEGORY),
        "DimEmployee": wh.conform(spark.createDataFrame([(1, 1), (1, None), (1, 1), (2, 1)],
                                                        "EmployeeKey long, AddressKey long"), wh.DIM_EMPLOYEE),
        "DimDate": wh.date_dimension(spark.createDataFrame([(dt.date(2020, 1, 1),)], "FullDate date")),
        "FactSales": spark.createDataFrame(
            [(1, 1, 1, 20200101, D("1.00"), -1, D("0")), (1, 1, 1, 20200101, D("1.00"), 0, D("0")),
             (None, 1, 1, 20200101, D("1.00"), 1, D("0")), (1, 1, 1, 20200102, D("1.00"), 1, None)],
            wh.FACT_SALES),
        "FactSalary": spark.createDataFrame([(1, D("1"), 20200102, 20200101, "EMPLOYEES", "1"),
                                             (1, D("1"), 20200101, 20200101, "EMPLOYEES", "1")], wh.FACT_SALARY),
        "FactRental": spark.createDataFrame([(1, 20200102, 20200101, None, None, None, None, 1, D("0")),
                                             (2, 20200101, None, None, None, None, None, 1, D("0"))],
                                            wh.FACT_RENTAL),
    }
    return tables


def test_each_rule_fires_on_damaged_rows(spark):
    quality.register_views(_damaged_warehouse(spark))
    got = {r.name: int(quality.rule_result(spark, r).first()[0]) for r in quality.RULES}
    assert got == {
        "Customer_Address_Exists": 2,
        "Product_Supplier_Exists": 1,
        "Product_Category_Exists": 2,
        "FactSales_Dimension_Integrity": 2,
        "FactSales_Positive_Values": 1,
        "FactSalary_Valid_DateRange": 1,
        "Employee_Address_Exists": 1,
        "Customer_Email_Format": 1,
        "EmployeeKey_No_Duplicates": 1,
        "Customer_SourceSystem_Valid": 1,
        "Product_Supplier_Source_Match": 1,
        "FactRental_Valid_Dates": 1,
    }


def test_runner_records_errors_and_refuses_commands(spark):
    quality.register_views(_damaged_warehouse(spark))
    rules = [
        quality.Rule(1, "missing column", "", "Business Logic", "Critical",
                     "SELECT count_if(FromDateKey > ToDateKey) AS failed_count FROM FactSalary"),
        quality.Rule(2, "email", "", "Format Validation", "warning", quality.RULES[7].logic),
        quality.Rule(3, "command", "", "Business Logic", "Critical", "DROP VIEW FactSalary"),
        quality.Rule(4, "inactive", "", "Business Logic", "Critical", "SELECT 99", is_active=0),
        quality.Rule(5, "no row", "", "Business Logic", "CRITICAL",
                     "SELECT 1 AS failed_count FROM FactSalary WHERE 1 = 0", is_active=None),
    ]
    catalogue = quality.rule_catalogue(spark, rules)
    results = quality.run_rules(spark, catalogue, run_id=7)
    got = {r["Rule_ID"]: r["Records_Failed"] for r in results.collect()}
    assert got == {1: -1, 2: 1, 3: -1, 5: 0}
    assert spark.table("FactSalary").count() == 2
    summary = quality.summarize_results(results, catalogue).first()
    assert (summary["total_failed"], summary["critical_failed"], summary["rule_errors"], summary["status"]) == \
        (1, 0, 2, "Success")
    assert summary["notes"] == "ETL and validations completed successfully."


def test_active_rules_keeps_one_and_null(spark):
    rules = [quality.Rule(i, str(i), "", "c", "Critical", "SELECT 0", is_active=a)
             for i, a in [(1, 1), (2, 0), (3, None)]]
    got = sorted(r["Rule_ID"] for r in quality.active_rules(quality.rule_catalogue(spark, rules)).collect())
    assert got == [1, 3]


def test_summary_fails_on_critical_failures(spark):
    results = spark.createDataFrame([(1, 1, None, None, None, 4), (1, 8, None, None, None, 5)],
                                    quality.RESULTS_SCHEMA)
    s = quality.summarize_results(results, quality.rule_catalogue(spark)).first()
    assert (s["total_failed"], s["critical_failed"], s["status"]) == (9, 4, "Failed")
    assert s["notes"] == "ETL completed but 4 critical validation failures were detected."


def test_predicate_rules_share_a_scan_and_isolate_errors(spark):
    quality.register_views(_damaged_warehouse(spark))
    rules = [
        quality.predicate_rule(1, "email", "", "Format Validation", "Warning", "DimCustomer",
                               "Email IS NOT NULL AND NOT (lower(Email) LIKE '%@%.%')"),
        quality.predicate_rule(2, "source", "", "Merger Logic", "Critical", "DimCustomer",
                               "SourceSystem IS NOT NULL AND upper(SourceSystem) NOT IN ('SAKILA')"),
        quality.predicate_rule(3, "broken", "", "Merger Logic", "Critical", "DimCustomer", "NoSuchColumn > 0"),
        quality.predicate_rule(4, "salary", "", "Business Logic", "Critical", "FactSalary",
                               "ValidFromDateKey > ValidToDateKey"),
    ]
    results = quality.run_rules(spark, quality.rule_catalogue(spark, rules), run_id=3)
    assert {r["Rule_ID"]: r["Records_Failed"] for r in results.collect()} == {1: 1, 2: 1, 3: -1, 4: 1}
