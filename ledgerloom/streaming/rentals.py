"""Structured Streaming jobs over arriving rental-source files.

Files land in a folder in arrival order; each job reads it as a stream with
the declared schema and keeps its progress in a checkpoint location, so a
stopped job resumes where it left off with no row lost or doubled.

* ``ingest_rentals``: exact repeats (equal ``rental_id``) collapse through a
  stateful ``dropDuplicates``; the file sink commits each micro-batch in its
  metadata log, so readers only ever see whole batches.  Late rows, however
  late, are kept: no watermark bounds the key state.
* ``stream_monthly_revenue``: distinct payments summed per payment month.
  The result is bounded by the number of months, so every micro-batch emits
  the complete result (``outputMode('complete')``) and ``foreachBatch``
  publishes it atomically as a new table version - replaying a batch after a
  crash rewrites the same rows.

Key state grows with distinct ids; on a cluster, configure the RocksDB state
store provider so it lives on local disk with checkpoints on shared storage.
When copies are known to arrive within a horizon of the original, pass
``dedupe_within`` (e.g. ``"30 days"``): de-duplication then keys on a
watermark over the arrival time ``last_update`` and forgets ids older than
the horizon, bounding the state.  Late *events* (an old ``rental_date`` or
``payment_date`` arriving now) are unaffected, because the watermark follows
arrival, not event time; only a copy arriving after the horizon would pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.text import MONEY, to_money
from ledgerloom.sources.storage import TableStore
from ledgerloom.sources.tables import PAYMENT, RENTAL

MONTHLY_REVENUE = "payment_monthly_revenue"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def arrival_stream(spark: SparkSession, landing_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def deduplicate(stream: DataFrame, key: str, dedupe_within: str | None = None) -> DataFrame:
    """Drop repeated ``key`` values: exactly (unbounded state) or, with a
    horizon, within a watermark on the arrival time ``last_update``."""
    if dedupe_within is None:
        return stream.dropDuplicates([key])
    # Watermarks need a zoned timestamp; arrival order is all that matters.
    arrived = stream.withColumn("_ll_arrival", F.col("last_update").cast("timestamp"))
    kept = arrived.withWatermark("_ll_arrival", dedupe_within).dropDuplicatesWithinWatermark([key])
    return kept.drop("_ll_arrival")


def ingest_rentals(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_location: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    dedupe_within: str | None = None,
) -> StreamingQuery:
    """Start the deduplicating rental ingest; returns the running query."""
    rentals = deduplicate(arrival_stream(spark, landing_dir, RENTAL, max_files_per_trigger), "rental_id",
                          dedupe_within)
    writer = (
        rentals.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_location)
        .option("path", table_dir)
    )
    return _trigger(writer, available_now, interval).start()


def read_ingested_rentals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed rows of the ingested rental table."""
    return spark.read.schema(RENTAL).parquet(table_dir)


def monthly_revenue(payments: DataFrame, dedupe_within: str | None = None) -> DataFrame:
    """Distinct payments per (year, month) of payment_date: count and exact sum."""
    if payments.isStreaming:
        distinct = deduplicate(payments, "payment_id", dedupe_within)
    else:
        distinct = payments.dropDuplicates(["payment_id"])
    return distinct.groupBy(
        F.year("payment_date").cast("int").alias("year"), F.month("payment_date").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum(to_money("amount", null_as_zero=True)).cast(MONEY).alias("revenue"),
    )


def stream_monthly_revenue(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    checkpoint_location: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    dedupe_within: str | None = None,
) -> StreamingQuery:
    """Start the monthly revenue stream; each batch republishes the result."""
    payments = arrival_stream(spark, landing_dir, PAYMENT, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.replace(batch.select("year", "month", "payment_count", "revenue"), MONTHLY_REVENUE)

    writer = (
        monthly_revenue(payments, dedupe_within).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(publish)
    )
    return _trigger(writer, available_now, interval).start()


def read_monthly_revenue(store: TableStore) -> DataFrame:
    return store.read(MONTHLY_REVENUE)


# Plain-SQL statements of the same results (DuckDB), for the tests.

RENTAL_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM rental"

PAYMENT_STREAM_MONTHLY_REVENUE_SQL = """
SELECT CAST(year(payment_date) AS INTEGER) AS year, CAST(month(payment_date) AS INTEGER) AS month,
       count(*) AS payment_count,
       CAST(sum(coalesce(CAST(amount AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS revenue
FROM (SELECT DISTINCT * FROM payment) GROUP BY 1, 2
"""
