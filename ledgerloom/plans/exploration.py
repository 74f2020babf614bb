"""Exploratory business queries over the rental source.

Every query reads whole tables.  Exact repeats are collapsed on the key the
source promises identifies a copy (``payment_id``, ``rental_id``), and money
is summed as exact decimal cents.  Payments are pre-aggregated per rental
before they meet the rental and inventory tables, so the wide joins carry at
most one row per rental.

Each ``*_SQL`` constant states the same result in plain SQL over the raw
tables (DuckDB dialect); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import MONEY, to_money
from ledgerloom.operators.versions import distinct_by, latest_per_key


def latest_renters(renter: DataFrame) -> DataFrame:
    """One renter row per customer_id: greatest last_update, then greatest email."""
    return latest_per_key(renter, "customer_id", ["last_update", "email"])


def distinct_payments(payment: DataFrame) -> DataFrame:
    return distinct_by(payment, "payment_id")


def distinct_rentals(rental: DataFrame) -> DataFrame:
    return distinct_by(rental, "rental_id")


def payments_per_rental(payment: DataFrame) -> DataFrame:
    """(rental_id, amount): exact sum of a rental's distinct payments.

    ``amount`` is NULL when every payment of the rental lacks an amount, so
    later sums skip it exactly as they would skip the raw rows.
    """
    # Both steps aggregate map-side before they shuffle: a payment copied a
    # million times leaves each task as one row, and a rental's payments as
    # one partial sum, so no group of copies can pile into a single task.
    pay = distinct_payments(payment.select("payment_id", "rental_id", "amount"))
    return (
        pay.filter(F.col("rental_id").isNotNull())
        .groupBy("rental_id")
        .agg(F.sum(to_money("amount")).alias("amount"))
    )


def payments_per_copy(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """(inventory_id, film_id, store_id, amount) for the copies that were paid for."""
    per_rental = payments_per_rental(payment)
    rentals = distinct_rentals(rental.select("rental_id", "inventory_id"))
    per_copy = (
        per_rental.join(rentals, "rental_id")
        .groupBy("inventory_id")
        .agg(F.sum("amount").alias("amount"))
    )
    return per_copy.join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")


def total_customers(renter: DataFrame) -> DataFrame:
    return renter.agg(F.count_distinct("customer_id").alias("total_customers"))


def total_films(film: DataFrame) -> DataFrame:
    return film.agg(F.count_distinct("film_id").alias("total_films"))


def films_per_actor(film_actor: DataFrame) -> DataFrame:
    """Distinct films per actor id (unknown film ids included), highest first."""
    per_actor = film_actor.groupBy("actor_id").agg(
        F.max_by(F.struct("first_name", "last_name"), F.struct("last_update", "film_id")).alias("n"),
        F.count_distinct("film_id").alias("film_count"),
    )
    return per_actor.select(
        "actor_id", F.col("n.first_name").alias("first_name"), F.col("n.last_name").alias("last_name"), "film_count"
    ).orderBy(F.desc("film_count"), "actor_id")


def customers_per_country(renter: DataFrame, address: DataFrame) -> DataFrame:
    current = latest_renters(renter.select("customer_id", "address_id", "last_update", "email"))
    located = current.join(address.select("address_id", "country"), "address_id").filter(
        F.col("country").isNotNull()
    )
    return (
        located.groupBy(F.col("country").alias("Country"))
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy(F.desc("customer_count"), "Country")
    )


def stores(staff: DataFrame) -> DataFrame:
    """(store_id, store_address_id): one row per store named by any staff row."""
    return staff.groupBy("store_id").agg(F.max("store_address_id").alias("store_address_id"))


def store_locations(staff: DataFrame, address: DataFrame) -> DataFrame:
    addr = address.select(
        F.col("address_id").alias("store_address_id"), "address", "district", "city", "country"
    )
    return (
        stores(staff)
        .join(addr, "store_address_id")
        .filter(F.col("city").isNotNull() & F.col("country").isNotNull())
        .select("store_id", "address", "district", "city", "country")
    )


def sales_per_store(payment: DataFrame, rental: DataFrame, inventory: DataFrame, staff: DataFrame) -> DataFrame:
    """Payments credited to the store that owns the rented copy."""
    known_stores = staff.select("store_id").distinct()
    per_copy = payments_per_copy(payment, rental, inventory).join(known_stores, "store_id", "left_semi")
    return (
        per_copy.groupBy("store_id")
        .agg(F.sum("amount").cast(MONEY).alias("total_sales"))
        .orderBy(F.desc("total_sales"), "store_id")
    )


def rental_period(rental: DataFrame) -> DataFrame:
    return rental.agg(F.min("rental_date").alias("earliest_rental"), F.max("rental_date").alias("latest_rental"))


def rentals_per_month(rental: DataFrame) -> DataFrame:
    r = distinct_rentals(rental.select("rental_id", "rental_date"))
    return (
        r.groupBy(F.year("rental_date").alias("year"), F.month("rental_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("rental_count"))
        .orderBy("year", "month")
    )


def total_revenue(payment: DataFrame) -> DataFrame:
    pay = distinct_payments(payment.select("payment_id", "amount"))
    return pay.agg(F.sum(to_money("amount")).cast(MONEY).alias("total_revenue"))


def film_categories(film: DataFrame) -> DataFrame:
    """(film_id, category_name): each distinct non-NULL category a film lists."""
    return film.select("film_id", F.explode(F.array_distinct("categories")).alias("category_name")).filter(
        F.col("category_name").isNotNull()
    )


def revenue_per_category(payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Payments per film category; a film in two categories counts in both.

    Payments are summed per film first, so the category explode multiplies
    films, not payments.
    """
    per_film = payments_per_copy(payment, rental, inventory).groupBy("film_id").agg(F.sum("amount").alias("amount"))
    return (
        per_film.join(film_categories(film), "film_id")
        .groupBy("category_name")
        .agg(F.sum("amount").cast(MONEY).alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), "category_name")
    )


def actor_category_counts(film_actor: DataFrame, film: DataFrame) -> DataFrame:
    """Films per actor name and category; namesakes merge into one row."""
    credits = distinct_by(film_actor.select("actor_id", "film_id", "first_name", "last_name"), ["actor_id", "film_id"])
    pairs = credits.join(film_categories(film), "film_id")
    return (
        pairs.groupBy("first_name", "last_name", "category_name")
        .agg(F.count(F.lit(1)).alias("film_count"))
        .orderBy("first_name", "last_name", F.desc("film_count"), "category_name")
    )


def approx_renters_per_month(rental: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Distinct renters per rental month from a HyperLogLog++ sketch.

    With ``relative_error`` 0.01 (the sketch's relative standard deviation)
    an estimate beyond 5% of the truth is a five-sigma event; the sketch is
    merged map-side, so a month with a billion rentals ships a few KB.
    """
    return rental.groupBy(F.year("rental_date").alias("year"), F.month("rental_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", relative_error).cast("double").alias("renters")
    )


# Plain-SQL statements of the same results over the raw tables.

TOTAL_CUSTOMERS_SQL = "SELECT count(DISTINCT customer_id) AS total_customers FROM renter"

TOTAL_FILMS_SQL = "SELECT count(DISTINCT film_id) AS total_films FROM film"

FILMS_PER_ACTOR_SQL = """
SELECT actor_id,
       arg_max(first_name, (last_update, film_id)) AS first_name,
       arg_max(last_name, (last_update, film_id)) AS last_name,
       count(DISTINCT film_id) AS film_count
FROM film_actor GROUP BY actor_id ORDER BY film_count DESC
"""

LATEST_RENTER_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY last_update DESC, email DESC NULLS LAST) AS rn
  FROM renter) WHERE rn = 1
"""

CUSTOMERS_PER_COUNTRY_SQL = f"""
SELECT a.country AS Country, count(*) AS customer_count
FROM ({LATEST_RENTER_SQL}) r JOIN address a ON a.address_id = r.address_id
WHERE a.country IS NOT NULL
GROUP BY a.country ORDER BY customer_count DESC
"""

STORE_LOCATIONS_SQL = """
SELECT s.store_id, a.address, a.district, a.city, a.country
FROM (SELECT store_id, max(store_address_id) AS store_address_id FROM staff GROUP BY store_id) s
JOIN address a ON a.address_id = s.store_address_id
WHERE a.city IS NOT NULL AND a.country IS NOT NULL
"""

_DISTINCT_PAYMENTS_SQL = "SELECT DISTINCT * FROM payment"
_DISTINCT_RENTALS_SQL = "SELECT DISTINCT * FROM rental"

SALES_PER_STORE_SQL = f"""
SELECT i.store_id, CAST(sum(CAST(p.amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_sales
FROM ({_DISTINCT_PAYMENTS_SQL}) p
JOIN ({_DISTINCT_RENTALS_SQL}) r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
WHERE i.store_id IN (SELECT store_id FROM staff)
GROUP BY i.store_id ORDER BY total_sales DESC
"""

RENTAL_PERIOD_SQL = "SELECT min(rental_date) AS earliest_rental, max(rental_date) AS latest_rental FROM rental"

RENTALS_PER_MONTH_SQL = f"""
SELECT CAST(year(rental_date) AS INTEGER) AS year, CAST(month(rental_date) AS INTEGER) AS month,
       count(*) AS rental_count
FROM ({_DISTINCT_RENTALS_SQL}) GROUP BY 1, 2 ORDER BY 1, 2
"""

TOTAL_REVENUE_SQL = f"""
SELECT CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_revenue
FROM ({_DISTINCT_PAYMENTS_SQL})
"""

REVENUE_PER_CATEGORY_SQL = f"""
WITH fc AS (SELECT DISTINCT film_id, unnest(categories) AS category_name FROM film)
SELECT fc.category_name, CAST(sum(CAST(p.amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_revenue
FROM ({_DISTINCT_PAYMENTS_SQL}) p
JOIN ({_DISTINCT_RENTALS_SQL}) r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN fc ON fc.film_id = i.film_id
WHERE fc.category_name IS NOT NULL
GROUP BY fc.category_name ORDER BY total_revenue DESC
"""

ACTOR_CATEGORY_COUNTS_SQL = """
WITH fc AS (SELECT DISTINCT film_id, unnest(categories) AS category_name FROM film),
     fa AS (SELECT DISTINCT actor_id, film_id, first_name, last_name FROM film_actor)
SELECT fa.first_name, fa.last_name, fc.category_name, count(*) AS film_count
FROM fa JOIN fc ON fc.film_id = fa.film_id
WHERE fc.category_name IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY first_name, last_name, film_count DESC
"""

EXACT_RENTERS_PER_MONTH_SQL = """
SELECT CAST(year(rental_date) AS INTEGER) AS year, CAST(month(rental_date) AS INTEGER) AS month,
       CAST(count(DISTINCT customer_id) AS DOUBLE) AS renters
FROM rental GROUP BY 1, 2
"""
