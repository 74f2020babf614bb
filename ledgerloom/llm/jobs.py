"""Corpus jobs over a folder of tables, each taking (spark, source_dir).

The folder holds ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality), ``benchmark`` (item_id, text), ``pages``
(page_id, url, html), ``conversations`` (conv_id, turn, role, text) and
``embeddings`` (vec_id, embedding).  Every job reads whole tables.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import chat, chat_repair, decontaminate, exact_dedup, html_text, mixing, neighbours, quality, repeats, secrets, simhash, url_rules
from ledgerloom.sources.tables import table_path

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def mixed_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics have their target
    shares of the tokens, with the probability each was drawn by."""
    return mixing.mix_sources(_table(spark, source_dir, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability"
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    documents, items = (_table(spark, source_dir, t) for t in ("documents", "benchmark"))
    found = decontaminate.find_leaks(documents.select("doc_id", "text"), items)
    return found.select("doc_id", F.inline("leaks"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deciding rule and the verdict for the URL of every page."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    pages = _table(spark, source_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document; a quarter of the ids is held out of
    training, so that the scores there show the accuracy."""
    documents, labels = (_table(spark, source_dir, t) for t in ("documents", "labels"))

    def held_out(id: str):
        return F.crc32(F.col(id).cast("string").cast("binary")) % 4 == 2

    scored = quality.score_quality(documents.select("doc_id", "text"), labels, learn_from=~held_out("doc_id"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def _read_back(formatted: pa.Array, loss_runs: pa.Array) -> pa.Array:
    turns = [chat.read_turns(text) for text in formatted.to_pylist()]
    said = ["".join(f"{role}\n{text}\n" for role, text in own) for own in turns]
    loss = [chat.read_loss(text, runs) for text, runs in zip(formatted.to_pylist(), loss_runs.to_pylist())]
    columns = [pa.array(map(len, turns), pa.int64()), pa.array(said, pa.string()), pa.array(loss, pa.string())]
    return pa.StructArray.from_arrays(columns, ["n_turns", "turns", "loss"])


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and digest the turns and the
    text under the loss mask, to compare with the rows it came from."""
    chats = chat.format_chats(conversations)
    read = F.arrow_udf(_read_back, "struct<n_turns: long, turns: string, loss: string>")
    found = chats.select("conv_id", "formatted", read("formatted", "loss_runs").alias("r"))
    return found.select(
        "conv_id", F.col("r.n_turns").alias("n_turns"), F.sha2("r.turns", 256).alias("turns_sha256"),
        F.length("r.loss").cast("long").alias("loss_chars"), F.sha2("r.loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = secrets.scan_secrets(_table(spark, source_dir, "documents").select("doc_id", "text"))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(written(known), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(_table(spark, source_dir, "pages"))


def repeat_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document an earlier one already holds, and a
    digest of the words that are left."""
    kept = repeats.remove_repeats(_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = _table(spark, source_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the document of the same text that stays."""
    return exact_dedup.find_copies(_table(spark, source_dir, "documents"))


def repair_digests(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, the edits that repair it, and a
    digest of the repaired turns."""
    report, repaired = chat_repair.repair_chats(turns)
    lines = F.collect_list(F.struct("place", F.concat_ws(":", "role", "text").alias("line")))
    whole = F.array_join(F.transform(F.sort_array(lines), lambda t: t["line"]), "\n")
    digests = repaired.groupBy("conv_id").agg(F.sha2(whole, 256).alias("repaired_sha256"))
    return report.join(digests, "conv_id", "left").fillna(EMPTY_SHA256, "repaired_sha256")
