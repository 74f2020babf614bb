"""What changed between two full deliveries of a table.

Sources deliver whole tables, repeated rows included, and most rows are the
same as last time.  Rows are first compared by fingerprint and number of
copies, so only the rows that differ are shuffled whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.lookups import broadcast_if_bounded
from ledgerloom.session import checkpoint_dir


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Equality in all columns, where NULL equals NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def compare_deliveries(earlier: DataFrame, later: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row for each distinct row that the deliveries hold a different number
    of times, with ``EarlierCopies``, ``LaterCopies`` and ``Change``.

    ``Change`` is ``inserted`` if the earlier delivery has no row of that key,
    ``deleted`` if the later one has none, else ``changed``.  So a corrected
    row appears twice, as it was and as it is.
    """
    checkpoint_dir(earlier.sparkSession)
    columns = earlier.columns
    # Hashes skip NULLs, so where they are is hashed too.
    nulls = F.concat(*[F.col(c).isNull().cast("string") for c in columns])
    both = earlier.withColumns({"_e": F.lit(1), "_l": F.lit(0)}).unionByName(later.withColumns({"_e": F.lit(0), "_l": F.lit(1)}))
    both = both.withColumns({"_h": F.xxhash64(nulls, *columns), "_g": F.hash(nulls, *columns)})
    differing = both.groupBy("_h", "_g").agg(F.sum("_e").alias("e"), F.sum("_l").alias("l")).where("e <> l")
    differing = broadcast_if_bounded(differing.select("_h", "_g").checkpoint())
    changes = both.join(differing, ["_h", "_g"], "left_semi").groupBy(*columns).agg(
        F.sum("_e").alias("EarlierCopies"), F.sum("_l").alias("LaterCopies")
    ).where("EarlierCopies <> LaterCopies").checkpoint()
    keys = broadcast_if_bounded(changes.select(*key).distinct())
    held = both.join(keys, _same(both, keys, key), "left_semi").groupBy(*key).agg(
        F.max("_e").alias("was"), F.max("_l").alias("is")
    )
    change = F.when(held["was"] == 0, "inserted").when(held["is"] == 0, "deleted").otherwise("changed")
    return changes.join(held, _same(changes, held, key)).select(
        change.alias("Change"), "EarlierCopies", "LaterCopies", *[changes[c] for c in columns]
    )


def apply_changes(earlier: DataFrame, changes: DataFrame) -> DataFrame:
    """The later delivery: each listed row gets its number of later copies."""
    columns = earlier.columns
    kept = earlier.join(changes, _same(earlier, changes, columns), "left_anti")
    copies = changes.where("LaterCopies > 0").withColumn("_copy", F.explode(F.expr("sequence(1, LaterCopies)")))
    return kept.union(copies.select(*columns))
