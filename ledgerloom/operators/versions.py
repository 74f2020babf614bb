"""One row per natural key, so that later lookups never multiply rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep, per ``key``, the row whose ``order_by`` tuple is greatest.

    NULL sorts lowest inside the tuple.  This is one grouped ``max_by`` with
    map-side partial aggregation: each task forwards at most one candidate
    row per key it saw, so a key repeated millions of times costs no more
    shuffle than a key seen once.  Columns and their order are preserved.
    """
    keys = _as_list(key)
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*[F.col(c) for c in order_by])).alias("_ll_row")
    )
    return picked.select(*keys, *[F.col("_ll_row")[c].alias(c) for c in others]).select(*df.columns)


def first_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep, per ``key``, the row whose ``order_by`` tuple is smallest."""
    keys = _as_list(key)
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*others), F.struct(*[F.col(c) for c in order_by])).alias("_ll_row")
    )
    return picked.select(*keys, *[F.col("_ll_row")[c].alias(c) for c in others]).select(*df.columns)


def distinct_by(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Drop exact repeats whose rows are known to be equal whenever ``key`` is.

    Hashing on the key alone is cheaper than comparing whole rows and gives
    the same result for sources that promise repeated keys are copies.
    """
    return df.dropDuplicates(_as_list(key))
