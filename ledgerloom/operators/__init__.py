"""Reusable DataFrame operators: keys, lookups, versions, constraints, dates."""

from ledgerloom.operators.calendar import (
    distinct_dates,
    ensure_dates,
    star_calendar,
    warehouse_calendar,
)
from ledgerloom.operators.constraints import TableConstraints, constraint_violations
from ledgerloom.operators.keys import assign_keys, continue_keys
from ledgerloom.operators.lookups import LookupMissError, lookup_key, lookup_or_drop, require_found
from ledgerloom.operators.versions import distinct_by, first_per_key, latest_per_key

__all__ = [
    "LookupMissError",
    "TableConstraints",
    "assign_keys",
    "constraint_violations",
    "continue_keys",
    "distinct_by",
    "distinct_dates",
    "ensure_dates",
    "first_per_key",
    "latest_per_key",
    "lookup_key",
    "lookup_or_drop",
    "require_found",
    "star_calendar",
    "warehouse_calendar",
]
