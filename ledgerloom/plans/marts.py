"""Monthly sales and finance marts over the merged warehouse.

Revenue is defined three ways (``mode``): ``rate`` treats the discount as a
fraction of the line (P*Q*(1-D)), ``amount`` as an amount per line (P*Q - D),
and ``gross`` ignores it (P*Q).  Money stays exact decimal through the sums
and is rounded half-up to cents once, at the end.

Plans aggregate *before* they join: sales are summed per product and month
map-side (the date dimension is calendar-bounded and broadcast), and only the
aggregated rows meet the product dimension.  Finance sums each fact on its
own per month and joins the two small monthly series, so neither side
multiplies the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import MONEY
from ledgerloom.operators.keys import assign_keys

MODES = ("rate", "amount", "gross")


def _revenue_terms(mode: str) -> tuple[Column, Column]:
    p, q, d = F.col("UnitPrice"), F.col("Quantity"), F.col("Discount")
    if mode == "rate":
        return p * q * (F.lit(1) - d), p * q * d
    if mode == "amount":
        return p * q - d, d
    if mode == "gross":
        return p * q, d
    raise ValueError(f"mode must be one of {MODES}, got {mode!r}")


def _money_sum(c: Column) -> Column:
    """Exact sum rounded half-up to cents; an all-NULL sum is 0."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _exact_avg(c: Column) -> Column:
    """Average of exact decimals, rounded half-up to cents; NULL when none."""
    return (F.sum(c) / F.count(c)).cast(MONEY)


def _dated(fact_sales: DataFrame, dim_date: DataFrame | None) -> DataFrame:
    """Sales with their Year and Month, looked up in the date dimension or,
    without one, read off the date key."""
    if dim_date is None:
        k = F.col("OrderDateKey")
        return fact_sales.filter(k.isNotNull()).withColumns({"Year": _key_year(k), "Month": _key_month(k)})
    months = F.broadcast(dim_date.select("DateKey", "Year", "Month"))
    return fact_sales.join(months, F.col("OrderDateKey") == F.col("DateKey"))


def month_name_of(year: Column, month: Column) -> Column:
    return F.date_format(F.make_date(year, month, F.lit(1)), "MMMM")


def sales_monthly(fact_sales: DataFrame, dim_date: DataFrame | None, dim_product: DataFrame, mode: str = "rate") -> DataFrame:
    """One row per (product, category, year, month) with revenue, units,
    unweighted average price and discount, keyed by (Year, Month, ProductKey)."""
    revenue, discount = _revenue_terms(mode)
    dated = _dated(fact_sales, dim_date)
    per_month = dated.filter(F.col("ProductKey").isNotNull()).groupBy("ProductKey", "Year", "Month").agg(
        _money_sum(revenue).alias("TotalRevenue"),
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("int").alias("TotalUnitsSold"),
        _exact_avg(F.col("UnitPrice")).alias("AvgPrice"),
        _money_sum(discount).alias("TotalDiscountAmount"),
    )
    products = dim_product.select("ProductKey", "CategoryKey")
    rows = per_month.join(products, "ProductKey").select(
        "ProductKey",
        "CategoryKey",
        F.col("Year").cast("int").alias("Year"),
        F.col("Month").cast("int").alias("Month"),
        month_name_of(F.col("Year"), F.col("Month")).alias("MonthName"),
        "TotalRevenue",
        "TotalUnitsSold",
        "AvgPrice",
        "TotalDiscountAmount",
    )
    return assign_keys(rows, "SalesMonthlyKey", ["Year", "Month", "ProductKey"])


def _key_year(c: Column) -> Column:
    return (c / 10000).cast("int")


def _key_month(c: Column) -> Column:
    return ((c / 100).cast("int") % 100).cast("int")


def monthly_revenue(fact_sales: DataFrame, dim_date: DataFrame | None, mode: str) -> DataFrame:
    """(Year, Month, revenue): sales with a date in the date dimension."""
    revenue, _ = _revenue_terms(mode)
    dated = _dated(fact_sales, dim_date)
    return dated.groupBy("Year", "Month").agg(F.sum(revenue).alias("revenue"))


def monthly_payroll(fact_salary: DataFrame) -> DataFrame:
    """(Year, Month, payroll): each salary's whole amount in its start month."""
    k = F.col("ValidFromDateKey")
    return (
        fact_salary.filter(k.isNotNull())
        .groupBy(_key_year(k).alias("Year"), _key_month(k).alias("Month"))
        .agg(F.sum("SalaryAmount").alias("payroll"))
    )


def _finance_rows(months: DataFrame) -> DataFrame:
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY)
    payroll = F.coalesce(F.col("payroll"), F.lit(0)).cast(MONEY)
    rows = months.select(
        F.col("Year").cast("int").alias("Year"),
        F.col("Month").cast("int").alias("Month"),
        month_name_of(F.col("Year"), F.col("Month")).alias("MonthName"),
        revenue.alias("TotalRevenue"),
        payroll.alias("TotalPayroll"),
        # Of the rounded columns, so that the three agree to the cent.
        (revenue - payroll).cast(MONEY).alias("Profit"),
    )
    return assign_keys(rows, "FinanceMonthlyKey", ["Year", "Month"])


def finance_monthly(fact_sales: DataFrame, fact_salary: DataFrame, dim_date: DataFrame | None,
                    mode: str = "rate") -> DataFrame:
    """Monthly revenue, payroll and profit for every month on either side."""
    joined = monthly_revenue(fact_sales, dim_date, mode).join(monthly_payroll(fact_salary), ["Year", "Month"], "full")
    return _finance_rows(joined)


def finance_calendar(fact_sales: DataFrame, fact_salary: DataFrame, dim_date: DataFrame,
                     fan_out: bool = False) -> DataFrame:
    """Gross revenue and payroll for every month the date dimension holds.

    Each fact is summed per day on its own, so neither multiplies the other.
    ``fan_out=True`` instead reproduces a day-level join of the two raw facts,
    where each day's sum is multiplied by the other fact's row count that day.
    """
    p, q = F.col("UnitPrice"), F.col("Quantity")
    sales_day = fact_sales.filter(F.col("OrderDateKey").isNotNull()).groupBy(
        F.col("OrderDateKey").alias("DateKey")
    ).agg(F.sum(p * q).alias("revenue"), F.count(F.lit(1)).alias("sales_rows"))
    pay_day = fact_salary.filter(F.col("ValidFromDateKey").isNotNull()).groupBy(
        F.col("ValidFromDateKey").alias("DateKey")
    ).agg(F.sum("SalaryAmount").alias("payroll"), F.count(F.lit(1)).alias("salary_rows"))
    days = sales_day.join(pay_day, "DateKey", "full")
    if fan_out:
        days = days.select(
            "DateKey",
            (F.col("revenue") * F.greatest(F.coalesce(F.col("salary_rows"), F.lit(1)), F.lit(1))).alias("revenue"),
            (F.col("payroll") * F.greatest(F.coalesce(F.col("sales_rows"), F.lit(1)), F.lit(1))).alias("payroll"),
        )
    per_month = days.groupBy(_key_year(F.col("DateKey")).alias("Year"), _key_month(F.col("DateKey")).alias("Month")).agg(
        F.sum("revenue").alias("revenue"), F.sum("payroll").alias("payroll")
    )
    months = dim_date.select("Year", "Month").distinct()
    return _finance_rows(months.join(per_month, ["Year", "Month"], "left"))


def mart_row_counts(sales_mart: DataFrame, finance_mart: DataFrame) -> DataFrame:
    """Rows per governed mart and their total (the run's processed records)."""
    s = sales_mart.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("sales_monthly").alias("mart"), "row_count")
    f = finance_mart.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("finance_monthly").alias("mart"), "row_count"
    )
    both = s.unionByName(f)
    total = both.agg(F.sum("row_count").cast("long").alias("row_count")).select(F.lit("total").alias("mart"), "row_count")
    return both.unionByName(total)


def mart_preview(mart: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of a monthly mart (a top-k): by year and month,
    and by product where the mart has products."""
    order = [c for c in ("Year", "Month", "ProductKey") if c in mart.columns]
    return mart.orderBy(*order).limit(n)


# Plain-SQL statements over the warehouse tables (DuckDB), for the tests.

def sales_monthly_sql(mode: str) -> str:
    revenue, discount = {
        "rate": ("f.UnitPrice * f.Quantity * (1 - f.Discount)", "f.UnitPrice * f.Quantity * f.Discount"),
        "amount": ("f.UnitPrice * f.Quantity - f.Discount", "f.Discount"),
        "gross": ("f.UnitPrice * f.Quantity", "f.Discount"),
    }[mode]
    return f"""
SELECT row_number() OVER (ORDER BY d.Year, d.Month, f.ProductKey) AS SalesMonthlyKey, f.ProductKey, p.CategoryKey,
       d.Year, d.Month, monthname(make_date(d.Year, d.Month, 1)) AS MonthName,
       CAST(coalesce(sum({revenue}), 0) AS DECIMAL(18,2)) AS TotalRevenue,
       CAST(coalesce(sum(f.Quantity), 0) AS INTEGER) AS TotalUnitsSold,
       CAST(sign(sum(CAST(f.UnitPrice * 100 AS HUGEINT)))
                     * ((2 * abs(sum(CAST(f.UnitPrice * 100 AS HUGEINT))) + count(f.UnitPrice))
                        // (2 * count(f.UnitPrice))) / 100 AS DECIMAL(18,2)) AS AvgPrice,
       CAST(coalesce(sum({discount}), 0) AS DECIMAL(18,2)) AS TotalDiscountAmount
FROM FactSales f JOIN DimDate d ON d.DateKey = f.OrderDateKey JOIN DimProduct p ON p.ProductKey = f.ProductKey
GROUP BY f.ProductKey, p.CategoryKey, d.Year, d.Month
"""


def finance_monthly_sql(mode: str) -> str:
    revenue = {"rate": "f.UnitPrice * f.Quantity * (1 - f.Discount)",
               "amount": "f.UnitPrice * f.Quantity - f.Discount"}[mode]
    return f"""
WITH r AS (SELECT d.Year, d.Month, sum({revenue}) AS rev FROM FactSales f
           JOIN DimDate d ON d.DateKey = f.OrderDateKey GROUP BY 1, 2),
     s AS (SELECT CAST(ValidFromDateKey // 10000 AS INTEGER) AS Year,
                  CAST((ValidFromDateKey // 100) % 100 AS INTEGER) AS Month, sum(SalaryAmount) AS pay
           FROM FactSalary GROUP BY 1, 2),
     m AS (SELECT coalesce(r.Year, s.Year) AS Year, coalesce(r.Month, s.Month) AS Month,
                  coalesce(r.rev, 0) AS rev, coalesce(s.pay, 0) AS pay
           FROM r FULL OUTER JOIN s ON r.Year = s.Year AND r.Month = s.Month)
SELECT row_number() OVER (ORDER BY Year, Month) AS FinanceMonthlyKey, Year, Month,
       monthname(make_date(Year, Month, 1)) AS MonthName, CAST(rev AS DECIMAL(18,2)) AS TotalRevenue,
       CAST(pay AS DECIMAL(18,2)) AS TotalPayroll, CAST(rev AS DECIMAL(18,2)) - CAST(pay AS DECIMAL(18,2)) AS Profit
FROM m
"""


def over_raw_tables(mart_sql: str) -> str:
    """Wrap mart SQL with the warehouse tables it reads, derived from the raw tables."""
    from ledgerloom.plans import warehouse as wh

    return f"""
WITH FactSales AS ({wh.FACT_SALES_SQL}),
     DimDate AS ({wh.DIM_DATE_WAREHOUSE_SQL}),
     DimProduct AS (SELECT * FROM ({wh.DIM_PRODUCT_FILM_SQL}) UNION ALL SELECT * FROM ({wh.DIM_PRODUCT_TRADE_SQL})),
     FactSalary AS ({wh.FACT_SALARY_SQL})
SELECT * FROM ({mart_sql})
"""


_FINANCE_CALENDAR_WAREHOUSE_SQL = """
WITH months AS (SELECT DISTINCT Year, Month FROM DimDate),
     r AS (SELECT CAST(OrderDateKey // 10000 AS INTEGER) AS Year, CAST((OrderDateKey // 100) % 100 AS INTEGER) AS Month,
                  sum(UnitPrice * Quantity) AS rev FROM FactSales WHERE OrderDateKey IS NOT NULL GROUP BY 1, 2),
     s AS (SELECT CAST(ValidFromDateKey // 10000 AS INTEGER) AS Year,
                  CAST((ValidFromDateKey // 100) % 100 AS INTEGER) AS Month, sum(SalaryAmount) AS pay
           FROM FactSalary GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY m.Year, m.Month) AS FinanceMonthlyKey, m.Year, m.Month,
       monthname(make_date(m.Year, m.Month, 1)) AS MonthName,
       CAST(coalesce(r.rev, 0) AS DECIMAL(18,2)) AS TotalRevenue, CAST(coalesce(s.pay, 0) AS DECIMAL(18,2)) AS TotalPayroll,
       CAST(coalesce(r.rev, 0) AS DECIMAL(18,2)) - CAST(coalesce(s.pay, 0) AS DECIMAL(18,2)) AS Profit
FROM months m LEFT JOIN r ON r.Year = m.Year AND r.Month = m.Month LEFT JOIN s ON s.Year = m.Year AND s.Month = m.Month
"""


SALES_MONTHLY_RATE_SQL = over_raw_tables(sales_monthly_sql("rate"))
SALES_MONTHLY_AMOUNT_SQL = over_raw_tables(sales_monthly_sql("amount"))
SALES_MONTHLY_GROSS_SQL = over_raw_tables(sales_monthly_sql("gross"))
FINANCE_MONTHLY_RATE_SQL = over_raw_tables(finance_monthly_sql("rate"))
FINANCE_MONTHLY_AMOUNT_SQL = over_raw_tables(finance_monthly_sql("amount"))
FINANCE_CALENDAR_SQL = over_raw_tables(_FINANCE_CALENDAR_WAREHOUSE_SQL)
MART_PREVIEW_SQL = f"SELECT * FROM ({SALES_MONTHLY_RATE_SQL}) ORDER BY Year, Month, ProductKey LIMIT 10"
MART_ROW_COUNTS_SQL = f"""
WITH s AS (SELECT count(*) AS n FROM ({SALES_MONTHLY_AMOUNT_SQL})),
     f AS (SELECT count(*) AS n FROM ({FINANCE_MONTHLY_AMOUNT_SQL}))
SELECT 'sales_monthly' AS mart, (SELECT n FROM s) AS row_count
UNION ALL SELECT 'finance_monthly', (SELECT n FROM f)
UNION ALL SELECT 'total', (SELECT n FROM s) + (SELECT n FROM f)
"""
