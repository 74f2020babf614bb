"""People whom several of the merged sources list under slightly different names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.components import connected_components

NODE = ["name", "SourceSystem"]


def person_records(members: DataFrame, kind: str, id: str) -> DataFrame:
    """Dimension rows as records: an id that is unique over all sources, and
    the full name in lower case with single spaces."""
    name = F.lower(F.concat_ws(" ", F.coalesce("FirstName", F.lit("")), F.coalesce("LastName", F.lit(""))))
    return members.select(
        F.concat_ws(":", F.lit(kind), "SourceSystem", id).alias("record_id"), "SourceSystem",
        F.trim(F.regexp_replace(name, r"\s+", " ")).alias("name"),
    )


def near_names(names: DataFrame) -> DataFrame:
    """Pairs (``name``, ``near``) of different names that one inserted, deleted
    or replaced character separates, each once.

    Two such names become equal when at most one character is left out of each.
    So every name is filed under itself and itself without each character, and
    a file holds few names, however common one of them is.
    """
    without = F.expr("transform(sequence(1, length(name)), i -> xxhash64(concat(left(name, i - 1), substring(name, i + 1))))")
    filed = names.select("name", F.explode(F.array_distinct(F.array_append(without, F.xxhash64("name")))).alias("file"))
    others = filed.select(F.col("name").alias("near"), "file")
    close = (F.col("name") < F.col("near")) & (F.levenshtein("name", "near", 1) >= 0)
    return filed.join(others, "file").where(close).select("name", "near").distinct()


def match_people(records: DataFrame) -> DataFrame:
    """The records in groups of two or more, with the smallest id of each group.

    Records of different source systems match if their names differ by one
    character at most, and chains of matches form a group.  All records of one
    name and system match the same others, so they are one node of the graph:
    a name shared by a third of all records costs no more than a rare one.
    """
    named = records.where("name <> ''")
    nodes = named.groupBy(*NODE).agg(F.min("record_id").alias("node")).checkpoint()
    pairs = near_names(nodes.select("name").distinct())
    alike = pairs.union(nodes.select("name", F.col("name").alias("near")).distinct())
    others = nodes.select(F.col("name").alias("near"), F.col("SourceSystem").alias("system"), F.col("node").alias("b"))
    edges = nodes.join(alike, "name").join(others, "near").where("SourceSystem <> system").select(F.col("node").alias("a"), "b")
    groups = nodes.join(connected_components(edges), "node").select(*NODE, F.col("root").alias("group_id"))
    return named.join(groups, NODE).select("record_id", "name", "group_id")


def warehouse_people(customers: DataFrame, employees: DataFrame) -> DataFrame:
    """The records of the merged customer and employee dimensions."""
    return person_records(customers, "customer", "SourceCustomerId").union(
        person_records(employees, "employee", "SourceEmployeeId"))
