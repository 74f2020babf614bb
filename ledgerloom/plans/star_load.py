"""Rebuild of the three star schemas from the rental collections.

Order of work, each step a Spark job:

1. clear the facts, then the dimensions (facts reference dimensions);
2. build each dimension, check its declared constraints, write it;
3. read the *stored* dimensions back and build the facts against them;
   strict lookups are counted before any fact is written;
4. report rows per table.

A second run produces identical tables: keys are a pure function of the
natural keys, and every table is fully replaced.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.constraints import summarize_constraints
from ledgerloom.operators.lookups import LookupMissError
from ledgerloom.parallel import run_concurrently
from ledgerloom.plans import stars as st
from ledgerloom.sources.storage import ALL, TableStore
from ledgerloom.sources.tables import Sources

log = logging.getLogger(__name__)


class ConstraintError(ValueError):
    """A table failed its declared key or NOT NULL constraints."""


class BuiltStarDims:
    """The nine star dimensions built from the raw tables on first use.

    Each dimension is numbered (and so materialised) only when a fact or a
    caller asks for it.
    """

    def __init__(self, src: Sources):
        self.src = src

    @cached_property
    def date(self) -> DataFrame:
        return st.star_dim_date(self.src.payment)

    @cached_property
    def store(self) -> DataFrame:
        return st.star_dim_store(self.src.staff, self.src.address)

    @cached_property
    def store_rentals(self) -> DataFrame:
        return st.star_dim_store_rentals(self.src.staff, self.src.address)

    @cached_property
    def customer(self) -> DataFrame:
        return st.star_dim_customer(self.src.renter)

    @cached_property
    def film(self) -> DataFrame:
        return st.star_dim_film(self.src.film)

    @cached_property
    def inventory(self) -> DataFrame:
        return st.star_dim_inventory(self.src.inventory)

    @cached_property
    def actor(self) -> DataFrame:
        return st.star_dim_actor(self.src.film_actor)

    @cached_property
    def category(self) -> DataFrame:
        return st.star_dim_category(self.src.film)

    @cached_property
    def film_actor(self) -> DataFrame:
        return st.star_dim_film_actor(self.src.film)


def star_dims_from_sources(src: Sources) -> BuiltStarDims:
    return BuiltStarDims(src)


def check_before_write(df: DataFrame, table: str) -> DataFrame:
    """Fail on key / NOT NULL violations; report over-length values and keep them."""
    constraints = st.STAR_CONSTRAINTS[table]
    if table in st.STAR_FACTS:  # numbered just now, so their keys are unique
        constraints = replace(constraints, primary_key=())
    summary = summarize_constraints(df, constraints)
    if not summary.ok:
        raise ConstraintError(
            f"{table}: {summary.duplicate_keys} duplicate keys, {summary.null_rows} rows with NULL in NOT NULL columns"
        )
    if summary.over_length_rows:
        log.warning("%s: %d rows hold values longer than their declared lengths (kept)", table,
                    summary.over_length_rows)
    return df


@dataclass
class StarBuildResult:
    counts: DataFrame
    store: TableStore
    rejected_payments: int


def build_star_schema(
    spark: SparkSession,
    src: Sources,
    store: TableStore,
    on_lookup_miss: str = "set_aside",
) -> StarBuildResult:
    """Clear and rebuild all twelve star tables; report rows per table.

    ``on_lookup_miss`` governs the store-revenue fact, whose payments must
    resolve a store, a customer and a date: ``"raise"`` aborts before any
    fact is written and reports how many missed; ``"set_aside"`` writes the
    resolvable rows and the misses to ``rejects_store_revenue``.
    """
    # 1. Clear facts, then dimensions.
    for table in st.STAR_FACTS + st.STAR_DIMENSIONS:
        if store.exists(table):
            existing = store.read(table)
            store.clear(table, existing.schema)

    # 2. Dimensions: build, check, write.  They are independent, so their
    # jobs are submitted concurrently and share the cluster.
    built = star_dims_from_sources(src)
    dim_builders = {
        "star_dim_date": lambda: built.date,
        "star_dim_store": lambda: built.store,
        "star_dim_store_rentals": lambda: built.store_rentals,
        "star_dim_customer": lambda: built.customer,
        "star_dim_film": lambda: built.film,
        "star_dim_inventory": lambda: built.inventory,
        "star_dim_actor": lambda: built.actor,
        "star_dim_category": lambda: built.category,
        "star_dim_film_actor": lambda: built.film_actor,
    }
    versions = run_concurrently({
        table: (lambda t=table, b=build: store.write_version(check_before_write(b(), t), t))
        for table, build in dim_builders.items()
    })
    store.publish(ALL, replace=versions)

    # 3. Facts against the stored dimensions.
    stored = st.StarDims(
        date=store.read("star_dim_date"),
        store=store.read("star_dim_store"),
        store_rentals=store.read("star_dim_store_rentals"),
        customer=store.read("star_dim_customer"),
        film=store.read("star_dim_film"),
        inventory=store.read("star_dim_inventory"),
        actor=store.read("star_dim_actor"),
        category=store.read("star_dim_category"),
        film_actor=store.read("star_dim_film_actor"),
    )
    # Each fact resolves its keys, checks its strict lookups, numbers and
    # checks its rows and writes an unpublished version; the three run
    # concurrently and are published together, and a failed check publishes
    # none of them.
    missed_count: dict[str, int] = {}

    def store_revenue() -> str:
        revenue = st.store_revenue_resolved(src.payment, src.staff, stored)
        missed = revenue.filter(
            F.col("DateKey").isNull() | F.col("StoreKey").isNull() | F.col("CustomerKey").isNull()
        )
        n_missed = missed.count()
        missed_count["fact_store_revenue"] = n_missed
        if n_missed and on_lookup_miss == "raise":
            raise LookupMissError(f"fact_store_revenue: {n_missed} payments miss a store, customer or date")
        if n_missed:
            log.warning("fact_store_revenue: %d payments miss a store, customer or date (set aside)", n_missed)
        # Written even when empty, so that no earlier load's misses remain.
        rejects["rejects_store_revenue"] = store.write_version(missed, "rejects_store_revenue")
        fact = st.fact_store_revenue(revenue)
        return store.write_version(check_before_write(fact, "fact_store_revenue"), "fact_store_revenue")

    def film_rentals() -> str:
        rentals = st.film_rentals_resolved(src.payment, src.rental, stored)
        fact = st.fact_film_rentals(rentals)
        return store.write_version(check_before_write(fact, "fact_film_rentals"), "fact_film_rentals")

    def actor_category() -> str:
        fact = st.fact_actor_category(src.film, src.film_actor, stored)
        return store.write_version(check_before_write(fact, "fact_actor_category"), "fact_actor_category")

    rejects: dict[str, str] = {}
    versions = run_concurrently({
        "fact_store_revenue": store_revenue,
        "fact_film_rentals": film_rentals,
        "fact_actor_category": actor_category,
    })
    store.publish(ALL, replace={**versions, **rejects})
    n_missed = missed_count.get("fact_store_revenue", 0)

    # 4. Rows per table, from the stored tables.
    counts = None
    for table in st.STAR_DIMENSIONS + st.STAR_FACTS:
        c = store.read(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return StarBuildResult(counts=counts, store=store, rejected_payments=n_missed)
