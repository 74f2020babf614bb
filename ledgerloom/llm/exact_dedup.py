"""Exact duplicates: documents whose texts are equal but for white space.

Most texts have few copies and meet in an ordinary shuffle.  A few boilerplate
texts can fill a large share of a crawl; a Misra-Gries sketch finds them first,
their surviving rows are worked out from partial results, and as these are few
they are broadcast, so that the copies are judged where they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import work_path

# Every text with a larger share of the rows than this is found by the sketch,
# which tracks at most 1 / SHARE texts.
SHARE = 0.001


def normalised(text: str):
    """The text without its ASCII white space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def find_copies(documents: DataFrame, id: str = "doc_id", text: str = "text", share: float = SHARE) -> DataFrame:
    """For every row, the row of the same text that stays.

    Of equal texts the row with the most characters in its original text stays,
    then the one with the smallest id.  Rows without an id come last, and of
    rows that repeat an id and a text exactly one stays.  NULL texts are equal
    to empty ones.  Returns ``id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``; other columns are ignored, and an empty table gives an
    empty result.
    """
    spark = documents.sparkSession
    # Stored, as texts are read once and row numbers must not change.
    path = work_path(spark, "digests")
    documents.select(
        F.col(id).alias("id"), F.sha2(normalised(text), 256).alias("digest"),
        F.struct(
            (-F.length(F.coalesce(text, F.lit("")))).alias("shorter"), F.col(id).isNull().alias("no_id"),
            F.col(id).alias("id"), F.monotonically_increasing_id().alias("row"),
        ).alias("rank"),
    ).write.parquet(path)
    rows = spark.read.parquet(path)

    frequent = rows.stat.freqItems(["digest"], share).first()[0]
    is_frequent = F.col("digest").isin(frequent)
    # The sketch may name rare texts too; their winners are exact all the same.
    hot, cold = rows.where(is_frequent), rows.where(~is_frequent)
    judged = hot.join(F.broadcast(_winners(hot)), "digest").unionByName(cold.join(_winners(cold), "digest"))
    return judged.select(
        F.col("id").alias(id), F.col("best.id").alias("keep_id"), "group_size",
        (F.col("rank.row") == F.col("best.row")).alias("kept"), F.col("digest").alias("text_sha256"),
    )


def _winners(rows: DataFrame) -> DataFrame:
    """Each text's number of rows and the row that stays; every task sends on
    one row for each text it read, however many copies it held."""
    return rows.groupBy("digest").agg(F.count("*").alias("group_size"), F.min("rank").alias("best"))
