"""Allow and block rules for URLs, matched by a sorted sweep.

A rule names a host and a path prefix and fits that host with all its
subdomains.  Every URL host is probed once for each of its parent domains.
The key of a rule is its host's labels in reverse order followed by its path,
and the key of a probe is made alike, so that a rule covers exactly the keys
that begin with its own: an interval.  Such intervals nest or lie apart.

Rules and probes are sorted together by key over range partitions.  The sweep
carries the stack of rules open at the last rule passed; the rules open at a
probe are those of the stack that its key begins with.  What is open at the
start of a partition comes from the partitions before it, by a window over one
row for each partition.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_dir

# Orders before every character that a host or path can hold, so that the key
# of a domain never runs into that of a longer label.
END = "\x01"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty where it is NULL
    or has no ``://``.  The path begins with its ``/`` and leaves out the
    query and the fragment."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(F.regexp_extract(rest, r"(?s)^[^?#]*", 0), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^[^/]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(rest, r"(?s)/.*$", 0)


def _key(labels: Column, path: Column) -> Column:
    """Sort key of a host (its labels in reading order) and a path."""
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit(END), path)


def open_rules(rules: DataFrame) -> DataFrame:
    """Each distinct rule with the stack of rules that enclose it, itself
    included: structs of length, rule, key and verdict."""
    host = F.lower(F.coalesce("host", F.lit("")))
    path = F.coalesce("path", F.lit(""))
    named = rules.select(
        _key(F.split(host, r"\."), path).alias("key"), F.concat(host, path).alias("rule"), "verdict"
    ).groupBy("key").agg(F.first("rule").alias("rule"), F.max("verdict").alias("verdict"))
    entry = F.struct(F.length("rule").alias("length"), "rule", F.col("key").alias("open"), "verdict")
    ends = F.sequence(F.instr("key", END), F.length("key"))
    outer = named.select("key", F.explode(F.transform(ends, lambda n: F.col("key").substr(F.lit(1), n))).alias("open"))
    return outer.join(named.select(F.col("key").alias("open"), entry.alias("entry")), "open").groupBy("key").agg(
        F.collect_list("entry").alias("stack")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    The longest fitting rule decides; if one rule is listed with both verdicts
    it blocks.  Without one, ``rule`` is NULL and the verdict is ``default``.
    Columns of ``pages`` with these four names are replaced; all others and
    all repeated rows stay.  NULL urls and urls without ``://`` have an empty
    host and path.  Either table may be empty.
    """
    spark = pages.sparkSession
    checkpoint_dir(spark)
    host, path = url_parts(F.col(url))
    judged = pages.withColumns({"host": host, "path": path})
    urls = judged.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.slice(labels, n, F.size(labels)))
    probes = urls.select("host", "path", F.explode(parents).alias("labels")).select(
        _key(F.col("labels"), F.col("path")).alias("key"), F.lit(1).alias("kind"), "host", "path"
    )
    events = probes.unionByName(open_rules(rules).withColumn("kind", F.lit(0)), allowMissingColumns=True)
    order = ["key", "kind", "host", "path"]
    # Written once: partition numbers must not change between the two reads.
    events = events.repartitionByRange(*order).withColumn("block", F.spark_partition_id()).checkpoint()

    last = events.groupBy("block").agg(F.max_by("stack", F.when(F.col("kind") == 0, F.col("key"))).alias("last"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("block", F.last("last", ignorenulls=True).over(before).alias("carried"))
    sweep = Window.partitionBy("block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = events.withColumn("passed", F.last("stack", ignorenulls=True).over(sweep)).where("kind = 1")
    stack = F.coalesce("passed", "carried")
    fits = F.filter(stack, lambda r: F.col("key").startswith(r["open"]))
    best = swept.join(carried, "block").select("host", "path", F.array_max(fits).alias("best"))
    decided = best.groupBy("host", "path").agg(F.max("best").alias("best"))
    return judged.join(decided, ["host", "path"], "left").select(
        *[c for c in judged.columns if c not in ("rule", "verdict", "host", "path")], "host", "path",
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
