"""As-of joins: for every fact, the version of its key that held at its time.

The facts of a key are cut into blocks of time, so that a key with a third of
all facts is spread over many tasks.  Each block is one sorted sweep that keeps
the last version it met; the version that was still valid when a block began is
carried into it from the blocks before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of(
    facts: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str, block: Callable[[Column], Column]
) -> DataFrame:
    """Add ``version``: the row of ``versions`` with the same ``key`` and the
    latest ``valid_from`` that is not after ``at``, as a struct, or NULL.

    A key has at most one version for each ``valid_from``.  ``block`` gives the
    block of a time; later times must have equal or greater blocks.  Facts
    without a key or time keep a NULL version and are not shuffled.
    """
    findable = F.col(key).isNotNull() & F.col(at).isNotNull()
    fact, version = F.struct(*facts.columns), F.struct(*versions.columns)
    no_fact, no_version = (F.lit(None).cast(df.schema) for df in (facts, versions))

    def events(rows: DataFrame, time: str, fact: Column, version: Column) -> DataFrame:
        return rows.select(F.col(key).alias("key"), block(F.col(time)).alias("block"), F.col(time).alias("at"),
                           fact.alias("fact"), version.alias("version"))

    asked = events(facts.where(findable), at, fact, no_version)
    known = events(versions.where(F.col(key).isNotNull()), valid_from, no_fact, version)
    # One row for each key and block, however many facts there are.
    last = asked.select("key", "block", F.lit(None).cast(known.schema["at"].dataType).alias("at"), "version").union(
        known.select("key", "block", "at", "version")
    ).groupBy("key", "block").agg(F.max_by("version", "at").alias("version"))
    before = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.withColumn("version", F.last("version", ignorenulls=True).over(before)).where("version IS NOT NULL")
    carried = carried.select("key", "block", F.lit(None).cast(known.schema["at"].dataType).alias("at"), no_fact.alias("fact"), "version")

    sweep = Window.partitionBy("key", "block").orderBy(F.col("at").asc_nulls_first(), F.col("fact").isNotNull())
    held = F.last("version", ignorenulls=True).over(sweep.rowsBetween(Window.unboundedPreceding, 0))
    found = carried.union(known).union(asked).withColumn("version", held).where("fact IS NOT NULL").select("fact.*", "version")
    return found.union(facts.where(~findable).withColumn("version", no_version))
