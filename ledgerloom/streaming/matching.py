"""Matches the stream of rentals with the stream of payments as both arrive."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.text import to_money
from ledgerloom.sources.tables import PAYMENT, RENTAL
from ledgerloom.streaming.rentals import arrival_stream

log = logging.getLogger(__name__)

CLOSING = "closing"


def _arrivals(spark: SparkSession, landing_dir: str, schema, id: str, closing_dir: str, lateness: str, files: int | None) -> DataFrame:
    """Rows in order of arrival, exact repeats once, and after them the closing
    marks, which have no id."""
    rows = arrival_stream(spark, landing_dir, schema, files).unionByName(arrival_stream(spark, closing_dir, schema))
    arrived = rows.withColumn("at", F.col("last_update").cast("timestamp")).withWatermark("at", lateness)
    return arrived.dropDuplicates([id, "at"])


def match_payments(
    spark: SparkSession, rentals_dir: str, payments_dir: str, work_dir: str, within: str = "7 days",
    lateness: str = "1 day", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start matching what has arrived; returns the running query.

    A payment matches the rental it names if both arrived ``within`` that time
    of each other, whichever came first.  Once the watermark, which trails the
    slower stream by ``lateness``, rules out further matches, a row leaves the
    state, and an unmatched one is written then.  ``work_dir`` keeps the result
    and the progress, so a later run goes on where this one stopped.
    """
    for table, schema in (("rental", RENTAL), ("payment", PAYMENT)):
        # The folders must exist before anything closes the streams.
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{work_dir}/{CLOSING}/{table}")
    rentals = _arrivals(spark, rentals_dir, RENTAL, "rental_id", f"{work_dir}/{CLOSING}/rental", lateness, max_files_per_trigger)
    payments = _arrivals(spark, payments_dir, PAYMENT, "payment_id", f"{work_dir}/{CLOSING}/payment", lateness, max_files_per_trigger)
    r = rentals.select(F.col("rental_id").alias("rented"), F.col("at").alias("rented_at"))
    p = payments.select("payment_id", "rental_id", to_money("amount").alias("amount"), F.col("at").alias("paid_at"))
    same = F.expr(f"rented = rental_id AND paid_at BETWEEN rented_at - INTERVAL {within} AND rented_at + INTERVAL {within}")
    status = F.when(F.col("payment_id").isNull(), "unpaid").when(F.col("rented").isNull(), "unmatched").otherwise("paid")
    matched = r.join(p, same, "full").where("rented IS NOT NULL OR payment_id IS NOT NULL")
    return matched.select(
        F.coalesce("rented", "rental_id").alias("rental_id"), "payment_id", status.alias("status"), "amount"
    ).writeStream.format("parquet").option("checkpointLocation", f"{work_dir}/progress").option(
        "path", f"{work_dir}/matches").trigger(availableNow=True).start()


def close_streams(spark: SparkSession, work_dir: str, day: dt.datetime) -> None:
    """Say that nothing more arrives before ``day``; the next run of
    ``match_payments`` then writes the rows that still wait for a match."""
    for table, schema in (("rental", RENTAL), ("payment", PAYMENT)):
        mark = [tuple(day if field.name == "last_update" else None for field in schema)]
        spark.createDataFrame(mark, schema).write.mode("append").parquet(f"{work_dir}/{CLOSING}/{table}")


def read_matches(spark: SparkSession, work_dir: str) -> DataFrame:
    """The pairs, unpaid rentals and unmatched payments written so far."""
    return spark.read.parquet(f"{work_dir}/matches")


def match_whole_tables(spark: SparkSession, rentals_dir: str, payments_dir: str, work_dir: str) -> DataFrame:
    """Match both streams to their end, and log how many payments have no rental."""
    match_payments(spark, rentals_dir, payments_dir, work_dir).awaitTermination()
    close_streams(spark, work_dir, dt.datetime(9000, 1, 1))
    match_payments(spark, rentals_dir, payments_dir, work_dir).awaitTermination()
    matches = read_matches(spark, work_dir)
    log.info("%d payments match no rental", matches.where("status = 'unmatched'").count())
    return matches


# A plain-SQL statement of the same result (DuckDB), for the tests.

RENTAL_PAYMENT_MATCH_SQL = """
SELECT coalesce(r.rental_id, p.rental_id) AS rental_id, payment_id,
       CASE WHEN payment_id IS NULL THEN 'unpaid' WHEN r.rental_id IS NULL THEN 'unmatched' ELSE 'paid' END AS status,
       CAST(amount AS DECIMAL(18,2)) AS amount
FROM (SELECT DISTINCT rental_id, last_update FROM rental) r FULL JOIN (SELECT DISTINCT * FROM payment) p
  ON r.rental_id = p.rental_id AND p.last_update BETWEEN r.last_update - INTERVAL 7 DAY AND r.last_update + INTERVAL 7 DAY
"""
