"""Staging and source-level jobs: collections, quarantine, renter keys and
versions, pre-write constraint checks, capped extracts and the date
dimension built from source events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.calendar import new_dates
from ledgerloom.operators.constraints import TableConstraints, constraint_violations
from ledgerloom.operators.keys import assign_keys, continue_keys
from ledgerloom.plans import warehouse as wh
from ledgerloom.plans.exploration import latest_renters
from ledgerloom.sources.documents import StageReport
from ledgerloom.sources.storage import TableStore

RENTAL_REQUIRED = ("rental_id", "rental_date", "inventory_id", "customer_id", "staff_id")


def stage_report(spark: SparkSession, reports: list[StageReport]) -> DataFrame:
    """(collection, rows_written, status) - one row per staged table."""
    rows = [(r.collection, r.rows_written, r.status) for r in reports]
    return spark.createDataFrame(rows, "collection string, rows_written bigint, status string")


def split_incomplete(docs: DataFrame, required: tuple[str, ...] = RENTAL_REQUIRED) -> tuple[DataFrame, DataFrame]:
    """(complete distinct rows, quarantined distinct rows with ``missing_field``).

    ``missing_field`` names the first required field, in ``required`` order,
    that is NULL.
    """
    rows = docs.distinct()
    missing = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    tagged = rows.withColumn("missing_field", missing)
    complete = tagged.filter(F.col("missing_field").isNull()).drop("missing_field")
    quarantined = tagged.filter(F.col("missing_field").isNotNull())
    return complete, quarantined


def renter_surrogate_keys(renter: DataFrame) -> DataFrame:
    ids = renter.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return assign_keys(ids, "customer_key", "customer_id")


def continue_renter_keys(renter: DataFrame, stored_before: dt.datetime = dt.datetime(2017, 7, 1)) -> DataFrame:
    """Keys for a reload over a dimension stored from renters created before
    ``stored_before``: stored ids keep their key, new ids follow the maximum."""
    stored_ids = renter.filter(F.col("create_date") < F.lit(stored_before)).select("customer_id").distinct()
    stored = assign_keys(stored_ids, "customer_key", "customer_id")
    new_load = renter.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return continue_keys(new_load, stored, "customer_id", "customer_key").select("customer_key", "customer_id")


CUSTOMER_DIM_LENGTHS = {"first_name": 50, "last_name": 50, "email": 100}


def renter_constraint_violations(renter: DataFrame, address: DataFrame) -> DataFrame:
    """Every violation of the customer dimension's declared constraints."""
    cons = TableConstraints(
        primary_key=["customer_id"],
        not_null=["first_name", "last_name"],
        max_lengths=CUSTOMER_DIM_LENGTHS,
        foreign_keys={"address_id": (address, "address_id")},
    )
    return constraint_violations(renter, cons, ["customer_id"])


def capped_extract(df: DataFrame, order_by: str, n: int = 1000) -> DataFrame:
    """At most ``n`` rows, the smallest by ``order_by`` (a distributed top-k)."""
    return df.orderBy(order_by).limit(n)


def latest_renter_version(renter: DataFrame) -> DataFrame:
    return latest_renters(renter)


def ensure_date_dimension(store: TableStore, dates: DataFrame) -> DataFrame:
    """Append the dates not yet held to ``DimDate`` and return the dimension."""
    existing = store.read("DimDate", wh.DIM_DATE) if store.exists("DimDate") else None
    store.append(wh.date_dimension(new_dates(existing, dates)), "DimDate")
    return store.read("DimDate", wh.DIM_DATE)


def replace_source_rows(store: TableStore, table: str, source: str, rows: DataFrame) -> DataFrame:
    """Replace one source system's rows of a shared table; others stay."""
    store.replace(rows, table, source)
    return store.read(table)


# Plain-SQL statements over the raw tables (DuckDB), for the tests.

LATEST_RENTER_VERSION_SQL = """
SELECT customer_id, store_id, first_name, last_name, email, address_id, active, create_date, last_update
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                   ORDER BY last_update DESC, email DESC NULLS LAST) AS rn
      FROM renter) WHERE rn = 1
"""

RENTER_SURROGATE_KEYS_SQL = """
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id
FROM (SELECT DISTINCT customer_id FROM renter)
"""

CONTINUE_RENTER_KEYS_SQL = """
WITH stored AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS k
                FROM (SELECT DISTINCT customer_id FROM renter WHERE create_date < TIMESTAMP '2017-07-01')),
     top AS (SELECT coalesce(max(k), 0) AS m FROM stored),
     fresh AS (SELECT customer_id FROM (SELECT DISTINCT customer_id FROM renter)
               WHERE customer_id NOT IN (SELECT customer_id FROM stored))
SELECT k AS customer_key, customer_id FROM stored
UNION ALL
SELECT (SELECT m FROM top) + row_number() OVER (ORDER BY customer_id), customer_id FROM fresh
"""

RENTER_CONSTRAINT_VIOLATIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM renter)
SELECT DISTINCT check_name, customer_id FROM (
  SELECT 'primary_key' AS check_name, customer_id FROM r GROUP BY customer_id HAVING count(*) > 1
  UNION ALL SELECT 'not_null', customer_id FROM r WHERE first_name IS NULL OR last_name IS NULL
  UNION ALL SELECT 'length', customer_id FROM r
            WHERE length(first_name) > 50 OR length(last_name) > 50 OR length(email) > 100
  UNION ALL SELECT 'foreign_key', customer_id FROM r
            WHERE address_id IS NULL OR address_id NOT IN (SELECT address_id FROM address))
"""

CAPPED_HR_EXTRACT_SQL = "SELECT * FROM hr_employee ORDER BY emp_no LIMIT 1000"

QUARANTINE_INCOMPLETE_RENTALS_SQL = """
SELECT DISTINCT * FROM rental
WHERE rental_id IS NOT NULL AND rental_date IS NOT NULL AND inventory_id IS NOT NULL
  AND customer_id IS NOT NULL AND staff_id IS NOT NULL
"""
