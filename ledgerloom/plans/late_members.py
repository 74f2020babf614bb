"""Renters who are named by rentals before their own row arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import label
from ledgerloom.operators.keys import continue_keys
from ledgerloom.operators.versions import distinct_by, latest_per_key
from ledgerloom.session import checkpoint_dir
from ledgerloom.sources.storage import TableStore

MEMBERS, RENTALS = "Renters", "RenterRentals"


def load_renters(store: TableStore, renter: DataFrame, rental: DataFrame) -> DataFrame:
    """Load the renters delivered so far, and the rentals that name them.

    A renter known only from rentals becomes a placeholder: a member with a key
    but no name.  A later load completes it under the same key, so rentals
    stored with the key stay as they are, and only new ones are added.  Loading
    the same rows again changes nothing.  Returns the stored members.
    """
    checkpoint_dir(store.spark)
    latest = latest_per_key(renter.where("customer_id IS NOT NULL"), "customer_id", ["last_update", "email"])
    named = rental.where("customer_id IS NOT NULL").select("customer_id").distinct()
    ids = latest.select("customer_id").union(named).distinct()
    stored = store.read(MEMBERS) if store.exists(MEMBERS) else None
    keyed = continue_keys(ids, stored, "customer_id", "CustomerKey")
    if stored is not None:  # members of earlier loads stay, delivered again or not
        keyed = keyed.join(stored, "CustomerKey", "left_anti").unionByName(stored.select("CustomerKey", "customer_id"))
    was = None if stored is None else stored.select("CustomerKey", F.col("Status").alias("was"))
    details = keyed.join(latest.select("customer_id", "first_name", "last_name", "email", F.lit(True).alias("known")), "customer_id", "left")
    details = details.withColumn("was", F.lit(None).cast("string")) if was is None else details.join(was, "CustomerKey", "left")
    completed = F.col("was").isin("placeholder", "completed")
    members = details.select(
        "CustomerKey", "customer_id", label("CUST:", "customer_id").alias("SourceCustomerId"), F.col("first_name").alias("FirstName"),
        F.col("last_name").alias("LastName"), F.col("email").alias("Email"),
        F.when(F.col("known").isNull(), "placeholder").when(completed, "completed").otherwise("regular").alias("Status"),
    ).checkpoint()

    new = distinct_by(rental, "rental_id").select("rental_id", "customer_id")
    if store.exists(RENTALS):
        new = new.join(store.read(RENTALS), "rental_id", "left_anti")
    store.append(new.join(members.select("customer_id", "CustomerKey"), "customer_id", "left").select("rental_id", "CustomerKey"), RENTALS)
    store.replace(members, MEMBERS)
    return store.read(MEMBERS)
