"""Whether a new load looks unlike all earlier ones, from quantile sketches.

Each load leaves a sketch of a few kilobytes for every measure.  A new load is
compared with the sketches of the earlier ones; their rows are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.versions import distinct_by
from ledgerloom.sources.storage import TableStore

SKETCHES = "Load_Sketches"
# Ranks are right to about 0.3% with sketches of this size.
SKETCH_SIZE = 1000
GRID = 400


def load_values(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Payment amounts and rental hours with the month in which they arrived."""
    hours = F.expr("timestampdiff(MICROSECOND, rental_date, return_date) / 3600000000D")
    month = F.trunc("last_update", "month").alias("load_month")
    paid = distinct_by(payment, "payment_id").select(F.lit("payment_amount").alias("measure"), month, F.col("amount").alias("value"))
    rented = distinct_by(rental, "rental_id").select(F.lit("rental_hours").alias("measure"), month, hours.alias("value"))
    return paid.union(rented).where("value IS NOT NULL")


def store_sketches(store: TableStore, values: DataFrame) -> None:
    """Add the sketch of every load in ``values`` to those already stored."""
    sketch = F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE))
    store.append(values.groupBy("measure", "load_month").agg(F.count("*").alias("value_count"), sketch.alias("sketch")), SKETCHES)


def drift_between_loads(store: TableStore) -> DataFrame:
    """Median and 95% quantile of every stored load and of all earlier ones
    together, and the greatest difference between their distributions."""
    earlier = Window.partitionBy("measure").orderBy("load_month").rowsBetween(Window.unboundedPreceding, -1)
    loads = store.read(SKETCHES).withColumn("before", F.collect_list("sketch").over(earlier))
    merged = F.aggregate(F.slice("before", 2, F.greatest(F.size("before"), F.lit(1))), F.get("before", F.lit(0)), F.kll_sketch_merge_double)
    loads = loads.withColumn("before", F.when(F.size("before") > 0, merged))
    ranks = F.array(*[F.lit(i / GRID) for i in range(1, GRID + 1)])

    def steps(sketch: str, new: int):
        """Values at which the share of values up to there grows by 1 / GRID."""
        values = F.kll_sketch_get_quantile_double(sketch, ranks)
        return F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(new).alias("new")))

    load = ["measure", "load_month"]
    both = loads.select(*load, F.inline(F.concat(steps("sketch", 1), steps("before", -1))))
    apart = F.abs(F.sum("new").over(Window.partitionBy(*load).orderBy("value"))) / GRID
    drifts = both.select(*load, apart.alias("apart")).groupBy(*load).agg(F.max("apart").alias("drift"))

    def quantile(sketch: str, q: float, name: str):
        return F.kll_sketch_get_quantile_double(sketch, F.lit(q)).alias(name)

    return loads.join(drifts, load, "left").select(
        *load, "value_count", quantile("sketch", 0.5, "p50"), quantile("sketch", 0.95, "p95"),
        quantile("before", 0.5, "earlier_p50"), quantile("before", 0.95, "earlier_p95"), "drift",
    )
