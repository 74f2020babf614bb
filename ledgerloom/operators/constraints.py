"""Declared-constraint checks run before a table is written.

Parquet has no primary keys, foreign keys or column lengths, so a load checks
them as a job: each check is one aggregation or anti join over the whole
input, and the result lists every violating row's id.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class TableConstraints:
    """Constraints declared for one target table."""

    primary_key: Sequence[str] = ()
    not_null: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    # column -> (referenced table, referenced column)
    foreign_keys: Mapping[str, tuple[DataFrame, str]] = field(default_factory=dict)


def constraint_violations(df: DataFrame, constraints: TableConstraints, report_by: Sequence[str]) -> DataFrame:
    """One row per (check_name, *report_by) violation, without duplicates.

    * ``primary_key``: each key value held by more than one distinct row;
    * ``not_null``: rows with any listed column NULL;
    * ``length``: rows with a text value longer than its declared length
      (in characters, not bytes);
    * ``foreign_key``: rows whose reference is NULL or matches nothing.
    """
    ids = list(report_by)
    rows = df.distinct()
    parts: list[DataFrame] = []
    if constraints.primary_key:
        pk = list(constraints.primary_key)
        dup = rows.groupBy(*pk).count().filter(F.col("count") > 1).select(*pk)
        parts.append(dup.join(rows.select(*dict.fromkeys(pk + ids)), pk).select(F.lit("primary_key").alias("check_name"), *ids))
    if constraints.not_null:
        cond = None
        for c in constraints.not_null:
            cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
        parts.append(rows.filter(cond).select(F.lit("not_null").alias("check_name"), *ids))
    if constraints.max_lengths:
        cond = None
        for c, n in constraints.max_lengths.items():
            over = F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))
            cond = over if cond is None else cond | over
        parts.append(rows.filter(cond).select(F.lit("length").alias("check_name"), *ids))
    for c, (ref, ref_col) in constraints.foreign_keys.items():
        targets = ref.select(F.col(ref_col).alias("_ll_ref")).distinct()
        missing = rows.join(targets, F.col(c) == F.col("_ll_ref"), "left_anti")
        parts.append(missing.select(F.lit("foreign_key").alias("check_name"), *ids))
    if not parts:
        return df.sparkSession.createDataFrame([], f"check_name string, {', '.join(f'{i} string' for i in ids)}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def over_length(df: DataFrame, max_lengths: Mapping[str, int], report_by: Sequence[str]) -> DataFrame:
    """Rows holding a value longer than its declared length; values are kept."""
    return constraint_violations(df, TableConstraints(max_lengths=max_lengths), report_by)


@dataclass
class ConstraintSummary:
    rows: int
    duplicate_keys: int
    null_rows: int
    over_length_rows: int

    @property
    def ok(self) -> bool:
        return self.duplicate_keys == 0 and self.null_rows == 0


def summarize_constraints(df: DataFrame, constraints: TableConstraints) -> ConstraintSummary:
    """Key, NOT NULL and length checks of a table about to be written, in one
    aggregation pass (foreign keys need joins; use ``constraint_violations``).

    ``duplicate_keys`` is rows minus distinct primary keys, so it also counts
    exact repeats, which a keyed table cannot hold either.
    """
    exprs = [F.count(F.lit(1)).alias("rows")]
    if constraints.primary_key:
        exprs.append(F.count_distinct(*[F.col(c) for c in constraints.primary_key]).alias("keys"))
    null_cond = F.lit(False)
    for c in constraints.not_null:
        null_cond = null_cond | F.col(c).isNull()
    exprs.append(F.count_if(null_cond).alias("nulls"))
    long_cond = F.lit(False)
    for c, n in constraints.max_lengths.items():
        long_cond = long_cond | F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))
    exprs.append(F.count_if(long_cond).alias("long"))
    r = df.agg(*exprs).first()
    keys = r["keys"] if constraints.primary_key else r["rows"]
    return ConstraintSummary(int(r["rows"]), int(r["rows"] - keys), int(r["nulls"]), int(r["long"]))
