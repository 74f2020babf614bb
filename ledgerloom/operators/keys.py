"""Dense, repeatable surrogate keys without a single-partition sort.

A global ``row_number()`` over an un-partitioned window pulls every row into
one task, and ``monotonically_increasing_id`` is neither dense nor stable.
``assign_keys`` instead

1. range-partitions the rows on the ordering columns and sorts each partition
   (a distributed sort: each task holds one key range); the input is
   persisted meanwhile, so the range sampler and the shuffle do not both
   recompute its upstream joins,
2. checkpoints that result to the shared checkpoint folder, so the partition
   boundaries and row order are fixed even if tasks are retried later,
3. counts rows per partition - one small number per partition reaches the
   driver, never the rows - and turns the counts into running offsets,
4. numbers each row as ``start + offset(partition) + position in partition``.

The result equals ``row_number() over (order by cols)`` (+ ``start``) for any
split of the input, provided the ordering columns are unique per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_dir

_PART = "_ll_part"
_MID = "_ll_mid"
# monotonically_increasing_id puts the partition index in the upper 31 bits.
_ROW_BITS = 33


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def assign_keys(df: DataFrame, key: str, order_by: str | Sequence[str], start: int = 0) -> DataFrame:
    """Add ``key`` = start + 1, start + 2, ... in ascending ``order_by`` order.

    ``order_by`` must identify rows (it is a natural key, or a key of the
    fact).  The key column comes first in the result.
    """
    return number_rows(in_order(df, order_by), key, start)


def in_order(df: DataFrame, order_by: str | Sequence[str]) -> DataFrame:
    """The rows sorted over all partitions and stored that way, so that they can
    be checked and filtered before ``number_rows`` without storing them again."""
    order = _as_list(order_by)
    checkpoint_dir(df.sparkSession)
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return source.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    finally:
        source.unpersist()


def number_rows(ordered: DataFrame, key: str, start: int = 0) -> DataFrame:
    """Add ``key`` = start + 1, start + 2, ... to rows of ``in_order``, or to
    those of them that a filter left."""
    tagged = ordered.select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_MID))
    counts = dict(
        (r[_PART], r["n"]) for r in tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], int(start)
    for p in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(p, 0)
    if not offsets:
        return ordered.select(F.lit(None).cast("long").alias(key), *[c for c in ordered.columns if c != key])
    # One offset per partition.  Constant folding turns the array into a
    # single literal value, so the lookup stays one expression however many
    # partitions there are.
    offset_of = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_PART) + 1)
    position = F.col(_MID) - F.shiftleft(F.col(_PART).cast("long"), _ROW_BITS)
    numbered = tagged.withColumn(key, (offset_of + position + 1).cast("long"))
    return numbered.select(key, *[c for c in ordered.columns if c != key])


def continue_keys(
    new_rows: DataFrame,
    stored: DataFrame | None,
    natural_key: str | Sequence[str],
    key: str,
    order_by: str | Sequence[str] | None = None,
) -> DataFrame:
    """Keep the stored key of every known natural key; number new ones after
    the stored maximum in ``order_by`` (default: the natural key) order.

    ``new_rows`` must hold one row per natural key.  Stored keys absent from
    the new load do not appear.  Reloading the same input changes nothing.
    """
    nk = _as_list(natural_key)
    order = _as_list(order_by) if order_by else nk
    if stored is None:
        return assign_keys(new_rows, key, order, start=0)
    known_keys = stored.select(*nk, key)
    joined = new_rows.drop(key) if key in new_rows.columns else new_rows
    joined = joined.join(known_keys, nk, "left")
    max_row = stored.agg(F.max(key).alias("m")).first()
    top = int(max_row["m"]) if max_row and max_row["m"] is not None else 0
    rows = in_order(joined, order)  # stored once: both parts below read it
    known = rows.filter(F.col(key).isNotNull())
    fresh = number_rows(rows.filter(F.col(key).isNull()).drop(key), key, start=top)
    cols = [key] + [c for c in new_rows.columns if c != key]
    return known.select(*cols).unionByName(fresh.select(*cols))
