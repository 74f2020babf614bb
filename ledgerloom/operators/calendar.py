"""Date dimensions built from the dates that facts actually mention.

A date dimension here holds only dates that were seen, so it has gaps.  New
dates are found with ``distinct`` + ``left_anti`` against the stored rows and
appended; adding the same dates again changes nothing.  A date dimension is
bounded by the calendar (about 365 rows a year), never by the fact size, which
is why joins against it may be broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import date_key, day_name, is_weekend, month_name, sunday_week_of_year

WAREHOUSE_DATE_COLUMNS = [
    "DateKey", "FullDate", "Year", "Quarter", "Month", "Day", "DayName", "MonthName", "WeekOfYear", "IsWeekend",
]


def distinct_dates(frames: Iterable[tuple[DataFrame, str | Column]]) -> DataFrame:
    """Distinct non-NULL calendar dates (as ``FullDate``) of several columns.

    Each input is projected to one date column and the union is de-duplicated
    once: the partial aggregate runs inside every partition of every input,
    so only each task's distinct dates cross the single shuffle.
    """
    out = None
    for df, c in frames:
        col = F.col(c) if isinstance(c, str) else c
        d = df.select(F.to_date(col).alias("FullDate")).filter(F.col("FullDate").isNotNull())
        out = d if out is None else out.unionByName(d)
    if out is None:
        raise ValueError("no date columns given")
    return out.distinct()


def dates_from_keys(frames: Iterable[tuple[DataFrame, str]]) -> DataFrame:
    """Distinct dates behind yyyyMMdd key columns of several tables.

    The keys are made distinct first, so that each is parsed once instead of
    once per row that holds it.
    """
    keys = None
    for df, k in frames:
        held = df.select(F.col(k).alias("DateKey"))
        keys = held if keys is None else keys.unionByName(held)
    if keys is None:
        raise ValueError("no date columns given")
    # A filter on the grouping column itself would be moved below the grouping,
    # and parse every row after all; one on an aggregate stays above it.
    distinct = keys.groupBy("DateKey").agg(F.max("DateKey").alias("Held"))
    return distinct_dates([(distinct, F.to_date(F.col("Held").cast("string"), "yyyyMMdd"))])


def warehouse_calendar(dates: DataFrame) -> DataFrame:
    """Warehouse date rows (10 columns) for a frame with a ``FullDate`` column."""
    d = F.col("FullDate")
    return dates.select(
        date_key(d).alias("DateKey"),
        d.alias("FullDate"),
        F.year(d).alias("Year"),
        F.quarter(d).alias("Quarter"),
        F.month(d).alias("Month"),
        F.dayofmonth(d).alias("Day"),
        day_name(d).alias("DayName"),
        month_name(d).alias("MonthName"),
        sunday_week_of_year(d).alias("WeekOfYear"),
        is_weekend(d).alias("IsWeekend"),
    )


def star_calendar(dates: DataFrame) -> DataFrame:
    """Star-schema date rows (6 columns, byte-sized parts)."""
    d = F.col("FullDate")
    return dates.select(
        date_key(d).alias("DateKey"),
        F.year(d).alias("Year"),
        F.quarter(d).cast("tinyint").alias("Quarter"),
        F.month(d).cast("tinyint").alias("Month"),
        month_name(d).alias("MonthName"),
        F.dayofmonth(d).cast("tinyint").alias("Day"),
    )


def new_dates(existing: DataFrame | None, dates: DataFrame) -> DataFrame:
    """Dates of ``dates`` (column ``FullDate``) that ``existing`` lacks."""
    if existing is None:
        return dates
    have = existing.select(F.col("FullDate").alias("_ll_have"))
    return dates.join(have, F.col("FullDate") == F.col("_ll_have"), "left_anti")


def ensure_dates(existing: DataFrame | None, dates: DataFrame) -> DataFrame:
    """Warehouse date rows to append so that every date in ``dates`` is held."""
    return warehouse_calendar(new_dates(existing, dates))
