"""Column expressions: text dates, calendars, names, flags and money."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions import (
    active_flag,
    date_key,
    is_weekend,
    join_names,
    parse_text_date,
    present_flag,
    split_first_space,
    sunday_week_of_year,
    to_money,
)


def test_parse_text_date_spellings(spark):
    values = [
        ("2020-01-01T23:30:00-05:00", dt.date(2020, 1, 1)),
        ("20200102", dt.date(2020, 1, 2)),
        ("2020", None),
        ("2020-02-30", None),
        (None, None),
        ("", None),
        ("n/a", None),
        ("unknown", None),
        ('{"$date": "1983-08-27T00:00:00Z"}', dt.date(1983, 8, 27)),
        ("2021-03-04 00:00:00", dt.date(2021, 3, 4)),
        ("  2021-03-05  ", dt.date(2021, 3, 5)),
        ("2021-03-05junk", None),
        ("2020W011", None),
    ]
    df = spark.createDataFrame([(v,) for v, _ in values], "t string")
    got = [r[0] for r in df.select(parse_text_date("t")).collect()]
    assert got == [e for _, e in values]


def test_sunday_weeks_and_weekend(spark):
    df = spark.createDataFrame([(dt.date(2022, 1, 1),), (dt.date(2023, 1, 1),), (dt.date(2023, 1, 4),)], "d date")
    got = df.select(sunday_week_of_year(F.col("d")), is_weekend(F.col("d")), date_key("d")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 20220101), (1, 1, 20230101), (1, 0, 20230104)]


def test_sunday_weeks_match_strftime_over_many_years(spark):
    start = dt.date(1990, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(0, 365 * 40, 3)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(sunday_week_of_year(F.col("d"))).collect()]
    assert got == [int(d.strftime("%U")) for d in days]


def test_split_first_space(spark):
    df = spark.createDataFrame([("Ana de la Cruz",), ("Ana",), (None,), ("",)], "n string")
    first, rest = split_first_space("n")
    got = [tuple(r) for r in df.select(first, rest).collect()]
    assert got == [("Ana", "de la Cruz"), ("Ana", None), ("", None), ("", None)]


def test_flags(spark):
    df = spark.createDataFrame([("1",), ("true",), (None,), (" 1",), ("0",), ("",), ("false",)], "a string")
    got = [tuple(r) for r in df.select(active_flag("a"), present_flag("a")).collect()]
    assert got == [(1, 1), (0, 1), (None, 0), (0, 1), (0, 1), (0, 0), (0, 1)]


def test_join_names(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None), (None, None)], "f string, l string")
    assert [r[0] for r in df.select(join_names("f", "l")).collect()] == ["A B", "A", None]


def test_money_rounds_half_up(spark):
    df = spark.createDataFrame([(2.675,), (None,), (-1.005,)], "x double")
    got = [tuple(r) for r in df.select(to_money("x"), to_money("x", null_as_zero=True)).collect()]
    assert got == [(Decimal("2.68"), Decimal("2.68")), (None, Decimal("0.00")), (Decimal("-1.01"), Decimal("-1.01"))]
