"""Natural-key to surrogate-key lookups against a dimension.

Three miss policies: keep the row with a NULL key (``lookup_key``), drop it
(``lookup_or_drop``) or fail the load (``require_found``).  Every lookup is a
single equi-join against a two-column (natural key, surrogate key) side.

The side is broadcast only after a size check: its row count (one partial
count per partition, so nothing large moves) proves it holds at most
``ledgerloom.lookup.broadcastMaxRows`` rows (default 1,000,000, roughly
50 MB of hashed keys).  Then the fact is never shuffled for the lookup, and a
hot key (one customer holding a tenth of all rentals) costs nothing extra.
A larger side falls back to a shuffle join, where AQE splits partitions that
a hot key makes skewed.  Catalyst's own estimate cannot make this call for
derived dimensions: without column statistics it multiplies join input
sizes, so it would shuffle the fact even for a dimension of a few rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class LookupMissError(ValueError):
    """A strict lookup found rows with no dimension match."""


BROADCAST_MAX_ROWS_CONF = "ledgerloom.lookup.broadcastMaxRows"
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when its row count proves it has at most ``max_rows``
    rows (session setting by default); ``df`` unchanged otherwise."""
    if max_rows is None:
        max_rows = int(df.sparkSession.conf.get(BROADCAST_MAX_ROWS_CONF, str(DEFAULT_BROADCAST_MAX_ROWS)))
    if max_rows <= 0:
        return df
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def _dim_side(dim: DataFrame, dim_key: str, surrogate: str, alias: str) -> DataFrame:
    side = dim.select(F.col(dim_key).alias(f"_ll_nk_{alias}"), F.col(surrogate).alias(alias))
    return broadcast_if_bounded(side)


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: str | Column,
    dim_key: str,
    surrogate: str,
    alias: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Add ``alias`` (default ``surrogate``) = the dimension key of ``on``.

    ``on`` is the fact column (or expression) holding the natural key; the
    dimension must hold one row per ``dim_key``.  With ``how='left'`` a miss
    (or a NULL natural key) gives NULL; ``how='inner'`` drops the row.
    """
    alias = alias or surrogate
    nk = F.col(on) if isinstance(on, str) else on
    side = _dim_side(dim, dim_key, surrogate, alias)
    joined = df.join(side, nk == F.col(f"_ll_nk_{alias}"), how)
    return joined.drop(f"_ll_nk_{alias}")


def lookup_or_drop(df: DataFrame, dim: DataFrame, on: str | Column, dim_key: str, surrogate: str,
                   alias: str | None = None) -> DataFrame:
    """As ``lookup_key`` but a row whose key is not found is dropped."""
    return lookup_key(df, dim, on, dim_key, surrogate, alias, how="inner")


def count_misses(df: DataFrame, key_cols: Mapping[str, str | Column]) -> dict[str, int]:
    """Rows per looked-up key column that came back NULL (one pass)."""
    exprs = [F.count_if(F.col(c).isNull()).alias(c) for c in key_cols]
    row = df.agg(*exprs).first()
    return {c: int(row[c]) for c in key_cols}


def require_found(df: DataFrame, key_cols: list[str], what: str) -> DataFrame:
    """Fail before writing when any looked-up key is NULL; report how many."""
    misses = count_misses(df, {c: c for c in key_cols})
    total = sum(misses.values())
    if total:
        detail = ", ".join(f"{c}: {n}" for c, n in misses.items() if n)
        raise LookupMissError(f"{what}: {total} unresolved lookups ({detail})")
    return df
