"""Reports on how revenue, renters and orders develop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import MONEY
from ledgerloom.operators.versions import distinct_by
from ledgerloom.plans.marts import monthly_revenue as trade_revenue
from ledgerloom.plans.reloads import rental_amounts
from ledgerloom.streaming.rentals import monthly_revenue as rental_revenue


def executive_kpis(payment: DataFrame, sales: DataFrame) -> DataFrame:
    """Revenue of each month, of the year to date and of the same month a year
    before, for the rental and the trade business and both together."""
    rented = rental_revenue(payment).select(F.lit("RENTAL").alias("line"), F.make_date("year", "month", F.lit(1)).alias("month"), "revenue")
    sold = trade_revenue(sales, None, "rate").select(
        F.lit("TRADE").alias("line"), F.make_date("Year", "Month", F.lit(1)).alias("month"), F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))
    by_month = rented.union(sold).where("month IS NOT NULL").groupBy("month").agg(
        *[F.sum(F.when(F.col("line") == line, F.col("revenue"))).alias(line) for line in ("RENTAL", "TRADE")])
    span = by_month.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a IS NOT NULL")
    months = span.select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month")).join(by_month, "month", "left").fillna(0)
    lines = F.array(*[F.struct(F.lit(name).alias("BusinessLine"), amount.cast(MONEY).alias("Revenue")) for name, amount in (
        ("RENTAL", F.col("RENTAL")), ("TRADE", F.col("TRADE")), ("ALL", F.col("RENTAL") + F.col("TRADE")))])
    rows = months.select("month", F.inline(lines)).withColumns({"Year": F.year("month"), "Month": F.month("month")})
    this_year = Window.partitionBy("BusinessLine", "Year").orderBy("Month")
    rows = rows.withColumn("RevenueYearToDate", F.sum("Revenue").over(this_year).cast(MONEY))
    in_order = Window.partitionBy("BusinessLine").orderBy("Year", "Month")
    before = F.lag("Revenue", 12).over(in_order)
    return rows.select("BusinessLine", "Year", "Month", "Revenue", "RevenueYearToDate", before.alias("RevenueYearBefore"),
                       F.lag("RevenueYearToDate", 12).over(in_order).alias("YearToDateBefore")).withColumn(
        "Growth", F.expr("IF(RevenueYearBefore <> 0, CAST(Revenue - RevenueYearBefore AS double) / CAST(RevenueYearBefore AS double), NULL)"))


def renter_cohorts(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """How many of the renters who began in a month rent again in each later
    one, and what they pay."""
    rentals = distinct_by(rental, "rental_id").where("customer_id IS NOT NULL")
    paid = rentals.join(rental_amounts(rental, payment).withColumnRenamed("SourceRentalId", "rental_id"), "rental_id")
    # One row for each renter and month, however often they rented.
    active = paid.groupBy("customer_id", F.trunc("rental_date", "month").alias("month")).agg(F.sum("Amount").alias("Revenue"))
    active = active.withColumn("CohortMonth", F.min("month").over(Window.partitionBy("customer_id")))
    later = F.months_between("month", "CohortMonth").cast("int")
    cells = active.groupBy("CohortMonth", later.alias("MonthsLater")).agg(F.count("*").alias("ActiveRenters"), F.sum("Revenue").alias("Revenue"))
    sizes = cells.where("MonthsLater = 0").select("CohortMonth", F.col("ActiveRenters").alias("CohortSize"))
    last = F.broadcast(active.agg(F.max("month").alias("last")))
    upto = F.expr("sequence(0, CAST(months_between(last, CohortMonth) AS int))")
    grid = sizes.join(last).select("CohortMonth", "CohortSize", F.explode(upto).alias("MonthsLater"))
    return grid.join(cells, ["CohortMonth", "MonthsLater"], "left").select(
        "CohortMonth", "MonthsLater", "CohortSize", F.coalesce("ActiveRenters", F.lit(0)).alias("ActiveRenters"),
        (F.coalesce("ActiveRenters", F.lit(0)) / F.col("CohortSize")).alias("Retention"), F.coalesce("Revenue", F.lit(0)).cast(MONEY).alias("Revenue"),
    )


def bought_together(order_line: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by
    chance they do."""
    held = order_line.where("product_id IS NOT NULL").select("order_id", "product_id").distinct()
    orders = F.broadcast(held.agg(F.count_distinct("order_id").alias("n")))
    each = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    a = held.withColumnRenamed("product_id", "ProductA")
    b = held.withColumnRenamed("product_id", "ProductB")
    pairs = a.join(b, "order_id").where("ProductA < ProductB").groupBy("ProductA", "ProductB").agg(F.count("*").alias("Orders"))
    for side in "AB":
        pairs = pairs.join(each.select(F.col("product_id").alias(f"Product{side}"), F.col("orders").alias(f"Orders{side}")), f"Product{side}")
    lift = F.col("Orders") * F.col("n") / (F.col("OrdersA") * F.col("OrdersB"))
    return pairs.join(orders).select("ProductA", "ProductB", "Orders", "OrdersA", "OrdersB", lift.cast("double").alias("Lift"))


# Plain-SQL statements of the same results (DuckDB), for the tests.

RENTER_COHORTS_SQL = """
WITH p AS (SELECT rental_id, sum(coalesce(CAST(amount AS DECIMAL(18,2)), 0)) AS paid FROM (SELECT DISTINCT * FROM payment) GROUP BY ALL),
     r AS (SELECT customer_id, date_trunc('month', rental_date)::DATE AS m, coalesce(paid, 0) AS paid
           FROM (SELECT DISTINCT * FROM rental WHERE customer_id IS NOT NULL) LEFT JOIN p USING (rental_id)),
     c AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS c FROM r),
     s AS (SELECT c, count(DISTINCT customer_id) AS n FROM c GROUP BY ALL),
     g AS (SELECT c, n, unnest(range(0, date_diff('month', c, (SELECT max(m) FROM r)) + 1)) AS k FROM s)
SELECT g.c AS CohortMonth, CAST(k AS INTEGER) AS MonthsLater, n AS CohortSize, count(DISTINCT customer_id) AS ActiveRenters,
       count(DISTINCT customer_id) / max(n) AS Retention, CAST(coalesce(sum(paid), 0) AS DECIMAL(18,2)) AS Revenue
FROM g LEFT JOIN c ON c.c = g.c AND date_diff('month', c.c, c.m) = k GROUP BY ALL
"""

BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM order_line WHERE product_id IS NOT NULL),
     e AS (SELECT product_id, count(*) AS n FROM h GROUP BY ALL)
SELECT a.product_id AS ProductA, b.product_id AS ProductB, count(*) AS Orders, x.n AS OrdersA, y.n AS OrdersB,
       count(*) * max((SELECT count(DISTINCT order_id) FROM h)) / (max(x.n) * max(y.n)) AS Lift
FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN e x ON x.product_id = a.product_id JOIN e y ON y.product_id = b.product_id GROUP BY ALL
"""


def _executive_kpis_sql() -> str:
    from ledgerloom.plans.marts import FINANCE_MONTHLY_RATE_SQL
    from ledgerloom.plans.warehouse import FACT_SALES_SQL

    return f"""
WITH r AS (SELECT date_trunc('month', payment_date)::DATE AS m, sum(coalesce(CAST(amount AS DECIMAL(18,2)), 0)) AS v
           FROM (SELECT DISTINCT * FROM payment) GROUP BY ALL),
     t AS (SELECT make_date(Year, Month, 1) AS m, TotalRevenue AS v FROM ({FINANCE_MONTHLY_RATE_SQL})),
     d AS (SELECT m FROM r UNION ALL SELECT strptime(CAST(OrderDateKey AS VARCHAR), '%Y%m%d')::DATE FROM ({FACT_SALES_SQL}) WHERE OrderDateKey IS NOT NULL),
     g AS (SELECT unnest(generate_series(date_trunc('month', min(m)), date_trunc('month', max(m)), INTERVAL 1 MONTH))::DATE AS m FROM d),
     b AS (SELECT g.m, coalesce(r.v, 0) AS r, coalesce(t.v, 0) AS t FROM g LEFT JOIN r USING (m) LEFT JOIN t USING (m)),
     l AS (SELECT 'RENTAL' AS line, m, r AS v FROM b UNION ALL SELECT 'TRADE', m, t FROM b UNION ALL SELECT 'ALL', m, r + t FROM b),
     y AS (SELECT *, sum(v) OVER (PARTITION BY line, year(m) ORDER BY m) AS ytd FROM l)
SELECT a.line AS BusinessLine, CAST(year(a.m) AS INTEGER) AS Year, CAST(month(a.m) AS INTEGER) AS Month, CAST(a.v AS DECIMAL(18,2)) AS Revenue,
       CAST(a.ytd AS DECIMAL(18,2)) AS RevenueYearToDate, CAST(b.v AS DECIMAL(18,2)) AS RevenueYearBefore,
       CAST(b.ytd AS DECIMAL(18,2)) AS YearToDateBefore,
       CASE WHEN b.v <> 0 THEN CAST(a.v - b.v AS DOUBLE) / CAST(b.v AS DOUBLE) END AS Growth
FROM y a LEFT JOIN y b ON a.line = b.line AND b.m = a.m - INTERVAL 1 YEAR
"""


EXECUTIVE_KPIS_SQL = _executive_kpis_sql()
