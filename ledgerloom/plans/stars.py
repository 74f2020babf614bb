"""Three star schemas over the rental source: store revenue, film rentals and
the factless actor-category bridge.

Dimensions take dense surrogate keys in natural-key order; facts resolve their
keys against the *stored* dimensions.  Strict lookups (a miss must abort the
load) are counted in the same pass that resolves them; the caller decides to
fail or set the rows aside before anything is written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import date_key
from ledgerloom.functions.text import to_money
from ledgerloom.operators.calendar import distinct_dates, star_calendar
from ledgerloom.operators.constraints import TableConstraints
from ledgerloom.operators.keys import assign_keys, in_order, number_rows
from ledgerloom.operators.lookups import LookupMissError, lookup_key, lookup_or_drop
from ledgerloom.operators.versions import distinct_by, latest_per_key
from ledgerloom.plans.exploration import film_categories, latest_renters, stores

# The bridge fact's fixed date and the film-rental fact's fixed duration.
BRIDGE_DATE = dt.date(2005, 1, 1)
RENTAL_DURATION_MINUTES = 120


def star_dim_date(payment: DataFrame, bridge_date: dt.date = BRIDGE_DATE) -> DataFrame:
    spark = payment.sparkSession
    bridge = spark.createDataFrame([(bridge_date,)], "FullDate date")
    dates = distinct_dates([(payment, "payment_date")]).unionByName(bridge).distinct()
    return star_calendar(dates)


def _store_addresses(staff: DataFrame, address: DataFrame) -> DataFrame:
    addr = address.select(
        F.col("address_id").alias("store_address_id"),
        F.col("address").alias("Address"),
        F.col("city").alias("City"),
        F.col("country").alias("Country"),
    )
    return stores(staff).join(addr, "store_address_id", "left").withColumnRenamed("store_id", "StoreID")


def star_dim_store(staff: DataFrame, address: DataFrame) -> DataFrame:
    rows = _store_addresses(staff, address).select("StoreID", "Address", "City", "Country")
    return assign_keys(rows, "StoreKey", "StoreID")


def star_dim_store_rentals(staff: DataFrame, address: DataFrame) -> DataFrame:
    rows = _store_addresses(staff, address).select("StoreID", "City", "Country")
    return assign_keys(rows, "StoreKey", "StoreID")


def star_dim_customer(renter: DataFrame) -> DataFrame:
    current = latest_renters(renter.select("customer_id", "first_name", "last_name", "email", "last_update"))
    rows = current.select(
        F.col("customer_id").alias("CustomerID"),
        F.col("first_name").alias("FirstName"),
        F.col("last_name").alias("LastName"),
        F.col("email").alias("Email"),
    )
    return assign_keys(rows, "CustomerKey", "CustomerID")


def star_dim_film(film: DataFrame) -> DataFrame:
    rows = distinct_by(film, "film_id").select(
        F.col("film_id").alias("FilmID"),
        F.col("title").alias("Title"),
        F.col("release_year").alias("ReleaseYear"),
        F.col("rating").alias("Rating"),
    )
    return assign_keys(rows, "FilmKey", "FilmID")


def star_dim_film_actor(film: DataFrame) -> DataFrame:
    rows = distinct_by(film, "film_id").select(
        F.col("film_id").alias("FilmID"), F.col("title").alias("Title"), F.col("release_year").alias("ReleaseYear")
    )
    return assign_keys(rows, "FilmKey", "FilmID")


def star_dim_inventory(inventory: DataFrame) -> DataFrame:
    rows = distinct_by(inventory, "inventory_id").select(
        F.col("inventory_id").alias("InventoryID"), F.col("film_id").alias("FilmID"), F.col("store_id").alias("StoreID")
    )
    return assign_keys(rows, "InventoryKey", "InventoryID")


def actors(film_actor: DataFrame) -> DataFrame:
    """(actor_id, first_name, last_name) from each actor's latest credit."""
    return latest_per_key(
        film_actor.select("actor_id", "first_name", "last_name", "last_update", "film_id"),
        "actor_id",
        ["last_update", "film_id"],
    ).select("actor_id", "first_name", "last_name")


def star_dim_actor(film_actor: DataFrame) -> DataFrame:
    rows = actors(film_actor).select(
        F.col("actor_id").alias("ActorID"), F.col("first_name").alias("FirstName"), F.col("last_name").alias("LastName")
    )
    return assign_keys(rows, "ActorKey", "ActorID")


def star_dim_category(film: DataFrame) -> DataFrame:
    names = film_categories(film).select(F.col("category_name").alias("CategoryName")).distinct()
    numbered = assign_keys(names, "CategoryID", "CategoryName")
    return numbered.select(F.col("CategoryID").alias("CategoryKey"), "CategoryID", "CategoryName")


@dataclass
class StarDims:
    date: DataFrame
    store: DataFrame
    store_rentals: DataFrame
    customer: DataFrame
    film: DataFrame
    inventory: DataFrame
    actor: DataFrame
    category: DataFrame
    film_actor: DataFrame


def store_revenue_resolved(payment: DataFrame, staff: DataFrame, dims: StarDims) -> DataFrame:
    """Distinct payments with their store, customer and date keys (NULL on a
    miss), stored in the order of their ids."""
    pay = distinct_by(payment, "payment_id").select(
        "payment_id", "customer_id", "staff_id", "payment_date", "amount"
    )
    staff_store = distinct_by(staff.select("staff_id", "store_id"), "staff_id")
    with_store = pay.join(staff_store, "staff_id", "left")
    r = lookup_key(with_store, dims.store, "store_id", "StoreID", "StoreKey")
    r = lookup_key(r, dims.customer, "customer_id", "CustomerID", "CustomerKey")
    r = lookup_key(r.withColumn("_dk", date_key("payment_date")), dims.date, "_dk", "DateKey", "DateKey")
    return in_order(r.select(
        "payment_id",
        "DateKey",
        "StoreKey",
        "CustomerKey",
        to_money("amount", null_as_zero=True).cast("decimal(10,2)").alias("Amount"),
    ), "payment_id")


def fact_store_revenue(resolved: DataFrame) -> DataFrame:
    """The payments of ``store_revenue_resolved`` whose lookups all succeeded, keyed 1..n."""
    ok = resolved.filter(
        F.col("DateKey").isNotNull() & F.col("StoreKey").isNotNull() & F.col("CustomerKey").isNotNull()
    )
    return number_rows(ok, "StoreRevenueKey").select(
        "StoreRevenueKey", "DateKey", "StoreKey", "CustomerKey", "Amount"
    )


def film_rentals_resolved(payment: DataFrame, rental: DataFrame, dims: StarDims) -> DataFrame:
    """Payments that reach a rental, a copy and a film, stored in the order of
    their ids; StoreKey NULL on a miss."""
    pay = distinct_by(payment.select("payment_id", "rental_id", "payment_date"), "payment_id")
    rentals = distinct_by(rental.select("rental_id", "inventory_id"), "rental_id")
    copies = dims.inventory.select(
        F.col("InventoryID").alias("inventory_id"), F.col("FilmID").alias("film_id"),
        F.col("StoreID").alias("store_id"), "InventoryKey",
    )
    r = pay.join(rentals, "rental_id").join(copies, "inventory_id")
    r = lookup_or_drop(r, dims.film, "film_id", "FilmID", "FilmKey")
    r = lookup_key(r, dims.store_rentals, "store_id", "StoreID", "StoreKey")
    return in_order(r.select(
        "payment_id",
        date_key("payment_date").alias("DateKey"),
        "FilmKey",
        "StoreKey",
        "InventoryKey",
        F.lit(RENTAL_DURATION_MINUTES).cast("int").alias("RentalDurationMinutes"),
    ), "payment_id")


def fact_film_rentals(resolved: DataFrame) -> DataFrame:
    """The payments of ``film_rentals_resolved``, keyed 1..n; fails if any names
    an unknown store."""
    unknown = resolved.filter(F.col("StoreKey").isNull()).count()
    if unknown:
        raise LookupMissError(f"fact_film_rentals: {unknown} payments name an unknown store")
    return number_rows(resolved, "FilmRentalKey").select(
        "FilmRentalKey", "DateKey", "FilmKey", "StoreKey", "InventoryKey", "RentalDurationMinutes"
    )


def fact_actor_category(film: DataFrame, film_actor: DataFrame, dims: StarDims,
                        bridge_date: dt.date = BRIDGE_DATE) -> DataFrame:
    """Every (category, actor) pair of each film: a many-to-many join on film_id.

    Both sides are de-duplicated to one row per (film, category) and
    (film, actor) before the join, so a film yields exactly
    categories x actors rows.
    """
    cats = film_categories(distinct_by(film.select("film_id", "categories"), "film_id"))
    credited = film_actor.select("film_id", "actor_id").distinct()
    pairs = cats.join(credited, "film_id")
    r = lookup_or_drop(pairs, dims.film_actor, "film_id", "FilmID", "FilmKey")
    r = lookup_or_drop(r, dims.category, "category_name", "CategoryName", "CategoryKey")
    r = lookup_or_drop(r, dims.actor, "actor_id", "ActorID", "ActorKey")
    keyed = assign_keys(
        r.select("FilmKey", "CategoryKey", "ActorKey"), "ActorCategoryKey", ["FilmKey", "CategoryKey", "ActorKey"]
    )
    dk = bridge_date.year * 10000 + bridge_date.month * 100 + bridge_date.day
    return keyed.select("ActorCategoryKey", "ActorKey", "CategoryKey", "FilmKey", F.lit(dk).cast("int").alias("DateKey"))


# Declared constraints of the star tables, checked before each write.
STAR_CONSTRAINTS: dict[str, TableConstraints] = {
    "star_dim_date": TableConstraints(primary_key=["DateKey"], not_null=["DateKey"], max_lengths={"MonthName": 20}),
    "star_dim_store": TableConstraints(
        primary_key=["StoreKey"], not_null=["StoreKey", "StoreID"],
        max_lengths={"Address": 100, "City": 50, "Country": 50},
    ),
    "star_dim_store_rentals": TableConstraints(
        primary_key=["StoreKey"], not_null=["StoreKey", "StoreID"], max_lengths={"City": 50, "Country": 50}
    ),
    "star_dim_customer": TableConstraints(
        primary_key=["CustomerKey"], not_null=["CustomerKey", "CustomerID"],
        max_lengths={"FirstName": 50, "LastName": 50, "Email": 100},
    ),
    "star_dim_film": TableConstraints(
        primary_key=["FilmKey"], not_null=["FilmKey", "FilmID"], max_lengths={"Title": 100, "Rating": 10}
    ),
    "star_dim_inventory": TableConstraints(primary_key=["InventoryKey"], not_null=["InventoryKey", "InventoryID"]),
    "star_dim_actor": TableConstraints(
        primary_key=["ActorKey"], not_null=["ActorKey", "ActorID"], max_lengths={"FirstName": 50, "LastName": 50}
    ),
    "star_dim_category": TableConstraints(
        primary_key=["CategoryKey"], not_null=["CategoryKey", "CategoryID"], max_lengths={"CategoryName": 50}
    ),
    "star_dim_film_actor": TableConstraints(
        primary_key=["FilmKey"], not_null=["FilmKey", "FilmID"], max_lengths={"Title": 100}
    ),
    "fact_store_revenue": TableConstraints(
        primary_key=["StoreRevenueKey"], not_null=["StoreRevenueKey", "DateKey", "StoreKey", "CustomerKey", "Amount"]
    ),
    "fact_film_rentals": TableConstraints(
        primary_key=["FilmRentalKey"], not_null=["FilmRentalKey", "DateKey", "FilmKey", "StoreKey", "InventoryKey"]
    ),
    "fact_actor_category": TableConstraints(
        primary_key=["ActorCategoryKey"], not_null=["ActorCategoryKey", "ActorKey", "CategoryKey", "FilmKey", "DateKey"]
    ),
}

STAR_DIMENSIONS = [
    "star_dim_date", "star_dim_store", "star_dim_store_rentals", "star_dim_customer", "star_dim_film",
    "star_dim_inventory", "star_dim_actor", "star_dim_category", "star_dim_film_actor",
]
STAR_FACTS = ["fact_store_revenue", "fact_film_rentals", "fact_actor_category"]


# Plain-SQL statements of the same results over the raw tables (DuckDB).

_LATEST_RENTER_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY last_update DESC, email DESC NULLS LAST) AS rn
  FROM renter) WHERE rn = 1
"""

STAR_DIM_DATE_SQL = """
WITH d AS (SELECT DISTINCT CAST(payment_date AS DATE) AS d FROM payment
           UNION SELECT DATE '2005-01-01')
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS DateKey, CAST(year(d) AS INTEGER) AS Year,
       CAST(quarter(d) AS TINYINT) AS Quarter, CAST(month(d) AS TINYINT) AS Month,
       monthname(d) AS MonthName, CAST(day(d) AS TINYINT) AS Day
FROM d
"""

_STORES_SQL = "SELECT store_id, max(store_address_id) AS sa FROM staff GROUP BY store_id"

STAR_DIM_STORE_SQL = f"""
SELECT row_number() OVER (ORDER BY s.store_id) AS StoreKey, s.store_id AS StoreID,
       a.address AS Address, a.city AS City, a.country AS Country
FROM ({_STORES_SQL}) s LEFT JOIN address a ON a.address_id = s.sa
"""

STAR_DIM_STORE_RENTALS_SQL = f"""
SELECT row_number() OVER (ORDER BY s.store_id) AS StoreKey, s.store_id AS StoreID,
       a.city AS City, a.country AS Country
FROM ({_STORES_SQL}) s LEFT JOIN address a ON a.address_id = s.sa
"""

STAR_DIM_CUSTOMER_SQL = f"""
SELECT row_number() OVER (ORDER BY customer_id) AS CustomerKey, customer_id AS CustomerID,
       first_name AS FirstName, last_name AS LastName, email AS Email
FROM ({_LATEST_RENTER_SQL})
"""

STAR_DIM_FILM_SQL = """
SELECT row_number() OVER (ORDER BY film_id) AS FilmKey, film_id AS FilmID, title AS Title,
       release_year AS ReleaseYear, rating AS Rating
FROM film
"""

STAR_DIM_FILM_ACTOR_SQL = """
SELECT row_number() OVER (ORDER BY film_id) AS FilmKey, film_id AS FilmID, title AS Title,
       release_year AS ReleaseYear
FROM film
"""

STAR_DIM_INVENTORY_SQL = """
SELECT row_number() OVER (ORDER BY inventory_id) AS InventoryKey, inventory_id AS InventoryID,
       film_id AS FilmID, store_id AS StoreID
FROM inventory
"""

_ACTORS_SQL = """
SELECT actor_id, arg_max(first_name, (last_update, film_id)) AS first_name,
       arg_max(last_name, (last_update, film_id)) AS last_name
FROM film_actor GROUP BY actor_id
"""

STAR_DIM_ACTOR_SQL = f"""
SELECT row_number() OVER (ORDER BY actor_id) AS ActorKey, actor_id AS ActorID,
       first_name AS FirstName, last_name AS LastName
FROM ({_ACTORS_SQL})
"""

_CATEGORIES_SQL = """
SELECT DISTINCT c AS CategoryName FROM (SELECT unnest(categories) AS c FROM film) WHERE c IS NOT NULL
"""

STAR_DIM_CATEGORY_SQL = f"""
SELECT row_number() OVER (ORDER BY CategoryName COLLATE "binary") AS CategoryKey,
       row_number() OVER (ORDER BY CategoryName COLLATE "binary") AS CategoryID, CategoryName
FROM ({_CATEGORIES_SQL})
"""

FACT_STORE_REVENUE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payment),
     st AS ({STAR_DIM_STORE_SQL}),
     cu AS ({STAR_DIM_CUSTOMER_SQL}),
     ok AS (
       SELECT p.payment_id, CAST(strftime(CAST(p.payment_date AS DATE), '%Y%m%d') AS INTEGER) AS DateKey,
              st.StoreKey, cu.CustomerKey,
              CAST(coalesce(CAST(p.amount AS DECIMAL(18,2)), 0) AS DECIMAL(10,2)) AS Amount
       FROM p JOIN staff s ON s.staff_id = p.staff_id
              JOIN st ON st.StoreID = s.store_id
              JOIN cu ON cu.CustomerID = p.customer_id)
SELECT row_number() OVER (ORDER BY payment_id) AS StoreRevenueKey, DateKey, StoreKey, CustomerKey, Amount FROM ok
"""

FACT_FILM_RENTALS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payment),
     r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
     fi AS ({STAR_DIM_FILM_SQL}),
     sr AS ({STAR_DIM_STORE_RENTALS_SQL}),
     iv AS ({STAR_DIM_INVENTORY_SQL}),
     ok AS (
       SELECT p.payment_id, CAST(strftime(CAST(p.payment_date AS DATE), '%Y%m%d') AS INTEGER) AS DateKey,
              fi.FilmKey, sr.StoreKey, iv.InventoryKey
       FROM p JOIN r ON r.rental_id = p.rental_id
              JOIN inventory i ON i.inventory_id = r.inventory_id
              JOIN fi ON fi.FilmID = i.film_id
              JOIN sr ON sr.StoreID = i.store_id
              JOIN iv ON iv.InventoryID = i.inventory_id)
SELECT row_number() OVER (ORDER BY payment_id) AS FilmRentalKey, DateKey, FilmKey, StoreKey, InventoryKey,
       120 AS RentalDurationMinutes
FROM ok
"""

FACT_ACTOR_CATEGORY_SQL = f"""
WITH fc AS (SELECT DISTINCT film_id, c AS CategoryName
            FROM (SELECT film_id, unnest(categories) AS c FROM film) WHERE c IS NOT NULL),
     fa AS (SELECT DISTINCT film_id, actor_id FROM film_actor),
     f AS ({STAR_DIM_FILM_ACTOR_SQL}),
     c AS ({STAR_DIM_CATEGORY_SQL}),
     a AS ({STAR_DIM_ACTOR_SQL}),
     pairs AS (
       SELECT f.FilmKey, c.CategoryKey, a.ActorKey
       FROM fc JOIN fa ON fa.film_id = fc.film_id
               JOIN f ON f.FilmID = fc.film_id
               JOIN c ON c.CategoryName = fc.CategoryName
               JOIN a ON a.ActorID = fa.actor_id)
SELECT row_number() OVER (ORDER BY FilmKey, CategoryKey, ActorKey) AS ActorCategoryKey,
       ActorKey, CategoryKey, FilmKey, 20050101 AS DateKey
FROM pairs
"""

BUILD_STAR_SCHEMA_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
    for name, sql in [
        ("star_dim_date", STAR_DIM_DATE_SQL), ("star_dim_store", STAR_DIM_STORE_SQL),
        ("star_dim_store_rentals", STAR_DIM_STORE_RENTALS_SQL), ("star_dim_customer", STAR_DIM_CUSTOMER_SQL),
        ("star_dim_film", STAR_DIM_FILM_SQL), ("star_dim_inventory", STAR_DIM_INVENTORY_SQL),
        ("star_dim_actor", STAR_DIM_ACTOR_SQL), ("star_dim_category", STAR_DIM_CATEGORY_SQL),
        ("star_dim_film_actor", STAR_DIM_FILM_ACTOR_SQL), ("fact_store_revenue", FACT_STORE_REVENUE_SQL),
        ("fact_film_rentals", FACT_FILM_RENTALS_SQL), ("fact_actor_category", FACT_ACTOR_CATEGORY_SQL),
    ]
)
