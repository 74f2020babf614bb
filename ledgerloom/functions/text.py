"""Text, flag and money expressions used while conforming source rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RATE = "decimal(5,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_first_space(c: str | Column) -> tuple[Column, Column]:
    """Split a name at its first space.

    Returns (first, rest): 'Ana de la Cruz' gives ('Ana', 'de la Cruz'); one
    word gives (word, NULL); NULL or '' gives ('', NULL).
    """
    parts = F.split(F.coalesce(_col(c), F.lit("")), " ", 2)
    return F.get(parts, 0), F.get(parts, 1)


def join_names(*cols: str | Column) -> Column:
    """Join the non-NULL parts with one space; NULL when every part is NULL."""
    cs = [_col(c) for c in cols]
    return F.when(F.coalesce(*cs).isNull(), F.lit(None).cast("string")).otherwise(F.concat_ws(" ", *cs))


def label(prefix: str, c: str | Column) -> Column:
    """'<prefix><value>' with the value as decimal text; NULL stays NULL."""
    return F.concat(F.lit(prefix), _col(c).cast("string"))


def active_flag(c: str | Column) -> Column:
    """Text '1' is 1, any other text 0, NULL stays NULL."""
    v = _col(c)
    return F.when(v.isNull(), F.lit(None).cast("int")).when(v == "1", 1).otherwise(0).cast("int")


def present_flag(c: str | Column) -> Column:
    """1 when the text is present and non-empty (so '0' and 'false' give 1),
    else 0 - the truthiness the trade source's discontinued flag was read with."""
    v = _col(c)
    return F.when(v.isNotNull() & (v != ""), 1).otherwise(0).cast("int")


def to_money(c: str | Column, null_as_zero: bool = False) -> Column:
    """Exact cents from a staged floating amount, rounded half-up."""
    m = _col(c).cast(MONEY)
    return F.coalesce(m, F.lit(0).cast(MONEY)) if null_as_zero else m


def to_rate(c: str | Column) -> Column:
    """Exact two-place fraction (discounts), rounded half-up."""
    return _col(c).cast(RATE)


def round_money(c: Column) -> Column:
    """Round an exact decimal aggregate half-up to cents, once, at the end."""
    return c.cast(MONEY)
