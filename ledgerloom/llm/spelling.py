"""Groups spelling variants: words that differ by one character, and the
frequent form that each probably stands for.

Words are cut into grams of variable length.  A gram that many words share is
too common to tell them apart, so the gram dictionary extends it by a character.
One edit can only affect the grams near it.  For every place of an edit, a word
is filed under all its other grams together, which merges their lists at once:
two words one edit apart share at least one such entry, and few others do.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_dir, work_path

LETTERS = r"[A-Za-zÀ-ÿ]+"
# With these lengths, any edit leaves a word of five letters one whole gram.
SHORTEST_GRAM, LONGEST_GRAM, SHORTEST_WORD = 2, 3, 5
# A gram is common if its share of all grams is larger; so at most 2,000 are.
COMMON_GRAM = 0.0005


def split_words(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every run of Latin letters in every text, with A-Z in lower case."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LETTERS), F.lit(0))
    words = documents.select(F.col(id).alias("doc_id"), F.explode(runs).alias("word"))
    ascii_only = F.length("word") == F.octet_length("word")
    return words.withColumn("word", F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", ascii_uppercase, ascii_lowercase)))


def gram_ends(word: str, common: frozenset[str]) -> list[tuple[int, int]]:
    """The (first, last) places of a word's grams: from each place on the
    shortest gram that isn't common, unless the gram before it covers it."""
    grams, last = [], -1
    for start in range(len(word) - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end < len(word) and end - start < LONGEST_GRAM and word[start:end] in common:
            end += 1
        if end - 1 > last:
            last = end - 1
            grams.append((start, last))
    return grams


def entries(word: str, common: frozenset[str]) -> set[str]:
    """The index entries of a word: for every place of an edit, the grams that
    the edit can't affect, as the text they cover on its left and right.

    A gram depends on its own characters and the one before it.
    """
    word = f"<{word}>"
    size, grams = len(word), gram_ends(word, common)
    lefts, rights = [0] * size, [size] * (size + 2)
    for _, end in grams:  # in ascending order, so the nearest gram stays
        lefts[end + 1 :] = [end + 1] * (size - end - 1)
    for start, _ in reversed(grams):
        rights[: start + 1] = [start] * (start + 1)
    return {
        f"{word[: lefts[place]]} {word[right:]}"
        for place in range(1, size)
        for right in (rights[place + 1], rights[place + 2])  # a character comes in, or one goes or changes
    }


def common_grams(words: DataFrame) -> frozenset[str]:
    """The grams that the dictionary extends; their number is bounded by the
    share of all grams that each of them must have."""
    padded = words.select(F.concat(F.lit("<"), "word", F.lit(">")).alias("w"))
    grams = padded.select(F.explode(F.expr(
        f"transform(sequence(1, length(w) - {SHORTEST_GRAM - 1}), i -> substring(w, i, {SHORTEST_GRAM}))"
    )).alias("gram"))
    counts = grams.groupBy("gram").count()
    least = COMMON_GRAM * (counts.agg(F.sum("count")).first()[0] or 0)
    return frozenset(row.gram for row in counts.where(F.col("count") > least).collect())


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (``word``, ``near``) of different words that one inserted,
    deleted or replaced character separates, in both directions.

    ``words`` holds distinct words of at least five characters in ``word``.
    """
    common = common_grams(words)

    def file_under(column: pa.Array) -> pa.Array:
        return pa.array([sorted(entries(w, common)) for w in column.to_pylist()], pa.list_(pa.string()))

    entry = F.arrow_udf(file_under, "array<string>")
    path = work_path(words.sparkSession, "grams")
    words.select("word", F.explode(entry("word")).alias("entry")).write.parquet(path)
    index = words.sparkSession.read.parquet(path)
    others = index.select(F.col("word").alias("near"), "entry")
    close = (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    pairs = index.join(others, "entry").where(close).select("word", "near").distinct()
    return pairs.select("word", "near", F.explode(F.array(F.lit(True), F.lit(False))).alias("ahead")).select(
        F.when(F.col("ahead"), F.col("word")).otherwise(F.col("near")).alias("word"),
        F.when(F.col("ahead"), F.col("near")).otherwise(F.col("word")).alias("near"),
    )


def group_variants(words: DataFrame, least_count: int = 3, times: int = 2) -> DataFrame:
    """One row for each frequent word, with the form it is a variant of.

    ``words`` holds one row per occurrence in ``word``; NULLs, words under five
    characters and words with under ``least_count`` occurrences take no part.
    ``form`` is the most frequent of the near words (ties: the first in
    code-point order) if it occurs at least ``times`` as often, else NULL;
    ``root`` is the last form reached from a word, or the word itself.  Also
    returns the counts ``n``, ``n_near`` and ``form_n``.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    spark = words.sparkSession
    checkpoint_dir(spark)
    path = work_path(spark, "words")
    counted = words.where(F.length("word") >= SHORTEST_WORD).groupBy("word").agg(F.count("*").alias("n"))
    counted.where(F.col("n") >= least_count).write.parquet(path)
    counts = spark.read.parquet(path)

    pairs = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("fewer"), F.col("near").alias("word"))).alias("best")
    found = counts.join(pairs.groupBy("word").agg(F.count("*").alias("n_near"), best), "word", "left")
    chosen = -F.col("best.fewer") >= times * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, F.col("best.word")).alias("form"),
        F.when(chosen, -F.col("best.fewer")).alias("form_n"),
    ).checkpoint()

    # Counts grow by ``times`` with every form, which bounds a chain's length;
    # each round doubles the steps that ``root`` has taken.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most = counts.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(most, times)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
