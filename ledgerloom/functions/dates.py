"""Date expressions: text-date parsing, yyyyMMdd keys and calendar attributes.

All are built-in Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD' alone, or followed by 'T' or one space and a time of day with
# an optional offset or 'Z'.
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
# Compact 'YYYYMMDD'.
_COMPACT_DATE = r"^\d{8}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_text_date(c: str | Column) -> Column:
    """Turn text such as '2020-01-01', '20200102', '2020-01-01T23:30:00-05:00'
    or '{"$date": "2020-01-01T00:00:00Z"}' into a date; anything else is NULL.

    The written calendar date is kept and any offset ignored.  Impossible
    dates ('2020-02-30'), bare years, empty text and NULL give NULL.  A pattern
    guards the cast, because a plain cast accepts a bare year or trailing junk.
    """
    raw = F.trim(_col(c))
    wrapped = F.when(raw.contains("{"), F.get_json_object(raw, "$['$date']"))  # plain text is not parsed as JSON
    v = F.trim(F.coalesce(wrapped, raw))
    iso = F.substring(v, 1, 10).try_cast("date")
    compact = F.concat_ws("-", F.substring(v, 1, 4), F.substring(v, 5, 2), F.substring(v, 7, 2)).try_cast("date")
    return F.when(v.rlike(_ISO_DATE), iso).when(v.rlike(_COMPACT_DATE), compact)


def to_calendar_date(c: str | Column) -> Column:
    """Calendar date of a date, timestamp or timestamp_ntz column."""
    return F.to_date(_col(c))


def date_key(c: str | Column) -> Column:
    """Integer yyyyMMdd key of a date or timestamp; NULL stays NULL."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(c: str | Column) -> Column:
    """The date a yyyyMMdd key stands for."""
    return F.to_date(_col(c).cast("string"), "yyyyMMdd")


def sunday_week_of_year(d: Column) -> Column:
    """Week of the year counted from Sundays, 0-53: days before the year's
    first Sunday are week 0 (the strftime ``%U`` convention, not ISO weeks)."""
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def is_weekend(d: Column) -> Column:
    return F.when(F.dayofweek(d).isin(1, 7), 1).otherwise(0).cast("int")


def month_name(d: Column) -> Column:
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")
