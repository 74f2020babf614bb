"""From raw documents to a training mixture, in five stages.

Each stage takes (spark, docs, source_dir) and returns a DataFrame.  ``run``
writes the result of each stage as Parquet in the session's shared work folder
and hands it to the next one, so a lost executor never costs earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import decontaminate, mixing, quality, secrets, simhash
from ledgerloom.session import work_path
from ledgerloom.sources.tables import table_path


def _held(docs: DataFrame) -> DataFrame:
    """Id and text of every row for an operator to read, and the whole row in
    one column, where nothing that an operator adds can replace its values."""
    return docs.select("doc_id", "text", F.struct("*").alias("held"))


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Texts that are NULL or empty are scored like any other; repeated rows share
    their fate, and all columns keep their values.
    """
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    return quality.score_quality(_held(docs), labels).where("predicted = 1").select("held.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id,
    the first of them if several rows have it, and one without an id only if no
    row of the group has any.

    NULL texts count as empty, and texts without words are one group.  All
    columns keep their values.
    """
    # Row numbers are stored, as a second reading could number the rows anew.
    path = work_path(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("held")).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = simhash.near_duplicates(numbered.select("row", "held.text"), id="row", shingle_words=3, max_bits=3)
    ids = numbered.select("row", "held.doc_id")
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = members.groupBy("component_id").agg(F.min_by("row", rank).alias("row")).select("row")
    return numbered.join(first, "row", "left_semi").select("held.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item.

    NULL and empty texts contain none and stay, as do repeated rows; all
    columns keep their values.
    """
    items = spark.read.parquet(table_path(source_dir, "benchmark"))
    return decontaminate.find_leaks(_held(docs), items).where(F.size("leaks") == 0).select("held.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask, and ``n_chars`` by the new length.

    Every row stays; a NULL text stays NULL, and so do the values of all other
    columns.
    """
    found = secrets.scan_secrets(_held(docs))
    new = {"text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}
    return found.select(*(new.get(c, F.col("held")[c]).alias(c) for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Draw the training mixture; adds the topics, token counts and
    probabilities it was drawn by, in place of columns of those names.

    Documents without words are drawn like others, repeated rows one by one.
    """
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("secret scan", redact_secrets),
    ("source mixing", mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``source_dir``."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"corpus-{number}")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
