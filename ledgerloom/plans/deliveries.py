"""Keeps the monthly sales mart up to date from changed order lines alone.

The mart is stored by month as sums that can be added to and taken from, so a
new delivery costs as much as it changes.  Only months with changed lines are
written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import MONEY
from ledgerloom.plans.warehouse import sales_lines, with_product_key
from ledgerloom.session import checkpoint_dir

LINE_KEY = ("order_id", "product_id")
ROW = ["ProductKey", "Year", "Month"]
EXACT = "decimal(38,4)"


def _signed_sums(order_line: DataFrame, dim_product: DataFrame, sign: int) -> DataFrame:
    """What distinct order lines add to the mart, or take from it."""
    sales = with_product_key(sales_lines(order_line), dim_product).where("ProductKey IS NOT NULL AND OrderDateKey IS NOT NULL")
    price, units, discount = F.col("UnitPrice"), F.col("Quantity"), F.col("Discount")

    def exact(c: Column) -> Column:
        return F.coalesce(c, F.lit(0)).cast("decimal(28,4)") * sign

    return sales.select(
        "ProductKey", (F.col("OrderDateKey") / 10000).cast("int").alias("Year"),
        ((F.col("OrderDateKey") / 100).cast("int") % 100).alias("Month"), F.lit(sign).alias("lines"),
        exact(price * units - discount).alias("revenue"), (F.coalesce(units, F.lit(0)) * sign).alias("units"),
        exact(price).alias("prices"), (price.isNotNull().cast("int") * sign).alias("priced"), exact(discount).alias("discounts"),
    )


SUMS = {"lines": "long", "revenue": EXACT, "units": "long", "prices": EXACT, "priced": "long", "discounts": EXACT}


def _added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ROW).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in SUMS.items()])


def _measures(prefix: str = "") -> Column:
    """The mart's measures, or NULL if no line is left."""
    c = {name: F.col(prefix + name) for name in SUMS}
    return F.when(c["lines"] > 0, F.struct(
        c["revenue"].cast(MONEY).alias("TotalRevenue"), c["units"].cast("int").alias("TotalUnitsSold"),
        F.when(c["priced"] > 0, c["prices"] / c["priced"]).cast(MONEY).alias("AvgPrice"),
        c["discounts"].cast(MONEY).alias("TotalDiscountAmount"),
    ))


def build_sales_mart(path: str, order_line: DataFrame, dim_product: DataFrame, delivery: int) -> None:
    """Store the mart of a whole delivery, in which repeated lines count once."""
    rows = _added_up(_signed_sums(order_line, dim_product, 1)).withColumn("Delivery", F.lit(delivery))
    rows.repartition("Year", "Month").write.partitionBy("Year", "Month").parquet(path)


def read_sales_mart(spark: SparkSession, path: str) -> DataFrame:
    """The stored mart's rows: revenue less discount amounts, units, average price and discount."""
    rows = spark.read.parquet(path).where("lines > 0")
    return rows.withColumn("m", _measures()).select(*ROW, "m.*")


def update_sales_mart(path: str, changes: DataFrame, dim_product: DataFrame, delivery: int) -> DataFrame:
    """Bring the stored mart to the next delivery; every row it held or holds,
    and what became of it.

    ``changes`` comes from ``compare_deliveries``.  A line enters with its first
    copy and leaves with its last.  Deliveries are numbered upwards, and each
    month notes the last one it has seen: applying a delivery again, or going on
    after a crash half-way, changes only the months that still lack it.
    """
    spark = changes.sparkSession
    checkpoint_dir(spark)
    stored = spark.read.parquet(path)
    entered, left = changes.where("EarlierCopies = 0"), changes.where("LaterCopies = 0")
    delta = _added_up(_signed_sums(entered, dim_product, 1).union(_signed_sums(left, dim_product, -1)))
    done = F.broadcast(stored.where(F.col("Delivery") >= delivery).select("Year", "Month").distinct())
    delta = delta.join(done, ["Year", "Month"], "left_anti").checkpoint()
    months = F.broadcast(delta.select("Year", "Month").distinct())

    old = stored.join(months, ["Year", "Month"], "left_semi").select(*ROW, *[F.col(c).alias(f"old_{c}") for c in SUMS])
    merged = old.join(delta, ROW, "full").select(
        *ROW, *[f"old_{c}" for c in SUMS],
        *[(F.coalesce(f"old_{c}", F.lit(0)) + F.coalesce(c, F.lit(0))).cast(kind).alias(c) for c, kind in SUMS.items()],
    ).checkpoint()
    # A row whose last line left stays with no lines, so that its month is written even if empty.
    rewritten = merged.select(*ROW, *SUMS, F.lit(delivery).alias("Delivery")).repartition("Year", "Month")
    others = stored.join(months, ["Year", "Month"], "left_anti").select(*ROW, _measures().alias("was"), _measures().alias("now")).checkpoint()
    rewritten.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("Year", "Month").parquet(path)

    change = F.when(F.col("was").isNull(), "inserted").when(F.col("now").isNull(), "deleted").when(
        F.col("was") != F.col("now"), "updated").when(F.col("was").eqNullSafe(F.col("now")), "unchanged").otherwise("updated")
    both = merged.select(*ROW, _measures("old_").alias("was"), _measures().alias("now")).union(others)
    return both.where("was IS NOT NULL OR now IS NOT NULL").select(*ROW, "now.*", change.alias("Change"))
