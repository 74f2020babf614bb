"""Column expressions shared by the jobs."""

from ledgerloom.functions.dates import (
    date_from_key,
    date_key,
    day_name,
    is_weekend,
    month_name,
    parse_text_date,
    sunday_week_of_year,
    to_calendar_date,
)
from ledgerloom.functions.text import (
    MONEY,
    RATE,
    active_flag,
    join_names,
    label,
    present_flag,
    round_money,
    split_first_space,
    to_money,
    to_rate,
)

__all__ = [
    "MONEY",
    "RATE",
    "active_flag",
    "date_from_key",
    "date_key",
    "day_name",
    "is_weekend",
    "join_names",
    "label",
    "month_name",
    "parse_text_date",
    "present_flag",
    "round_money",
    "split_first_space",
    "sunday_week_of_year",
    "to_calendar_date",
    "to_money",
    "to_rate",
]
