"""Mixing sources to target weights by raking.

Token counts are totalled by source, language and topic.  Iterative
proportional fitting scales those cells until each of the three margins has
its target shares; what a cell was scaled by is the probability with which its
documents are drawn, so the expected tokens of the sample have those shares.
There may be as many sources as web hosts, so each round scales them in tasks,
and only totals by language and topic, which are few, come to the driver.

Topics are clusters of word profiles, set against the profile that is usual in
the document's language, so that a topic can occur in all languages.  Both are
means over all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import Words, ranges
from ledgerloom.session import checkpoint_dir

BUCKETS = 64  # word buckets of a profile
TOPIC_SAMPLE = 5_000  # documents, about, that give the centres from which the rounds over all start
SMALL = 100_000  # sources whose factors are sent to every task
ROUNDS = 50  # of raking at most; where no exact answer exists, the last one counts
OTHER = "(other)"


def profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word count and word profile (a unit vector; zero without words) of
    each text."""
    words = Words(texts, plain=True)
    count = np.diff(words.first)
    place = words.text_of_word() * BUCKETS + (words.names() % np.uint64(BUCKETS)).astype(np.int64)
    shares = np.sqrt(np.bincount(place, minlength=len(count) * BUCKETS).reshape(-1, BUCKETS) / np.maximum(count, 1)[:, None])
    return count, shares


@dataclass(frozen=True)
class TopicModel:
    usual: dict[str, np.ndarray]  # mean profile of each language
    centres: np.ndarray

    def topics(self, profile: np.ndarray, langs: list[str]) -> np.ndarray:
        """The nearest centre of each profile."""
        own = self.against_usual(profile, langs)
        # Rounded, so that ties are settled alike whatever rows stand together.
        return np.argmax(np.round(own @ self.centres.T - (self.centres**2).sum(axis=1) / 2, 9), axis=1)

    def against_usual(self, profile: np.ndarray, langs: list[str]) -> np.ndarray:
        return profile - np.array([self.usual[lang] for lang in langs]).reshape(-1, BUCKETS)


def first_centres(profile: np.ndarray, langs: list[str], usual: dict, topics: int, rounds: int = 15) -> TopicModel:
    """k-means over a sample of profiles, started from evenly spaced rows."""
    own = TopicModel(usual, np.zeros((topics, BUCKETS))).against_usual(profile, langs)
    centres = own[np.linspace(0, len(own) - 1, topics).astype(int)] if len(own) else np.zeros((topics, BUCKETS))
    for _ in range(rounds):
        nearest = TopicModel(usual, centres).topics(profile, langs)
        centres = np.array([own[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k] for k in range(topics)])
    return TopicModel(usual, centres)


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, BUCKETS)


def _means(measured: DataFrame, grouped) -> dict[str, np.ndarray]:
    """The mean vector of each group over all rows; ``grouped`` gives the
    vectors and the group names of some profiles and their languages."""

    def task(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            vectors, names = grouped(_matrix(batch.column("profile")), batch.column("l").to_pylist())
            known, code = np.unique(np.array(names, object), return_inverse=True)
            for k, name in enumerate(known):
                own = vectors[code == k]
                sums[name] = sums.get(name, 0) + np.append(own.sum(axis=0), len(own))
        for name, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(total), pa.string()), pa.array(range(len(total)), pa.int32()), pa.array(total)], ["name", "at", "total"]
            )

    parts = measured.select("l", "profile").mapInArrow(task, "name string, at int, total double")
    found: dict[str, np.ndarray] = {}
    for name, at, total in parts.groupBy("name", "at").agg(F.sum("total")).collect():
        found.setdefault(name, np.zeros(BUCKETS + 1))[at] = total
    return {name: total[:-1] / total[-1] for name, total in found.items()}


def learn_topics(measured: DataFrame, topics: int, seed: int, rounds: int = 15) -> TopicModel:
    """The usual profile of every language and k-means centres, over all rows."""
    usual = _means(measured, lambda profile, langs: (profile, langs))
    rate = min(1.0, TOPIC_SAMPLE / max(1, measured.count()))
    known = measured.select("l", "profile").sample(rate, seed=seed).limit(2 * TOPIC_SAMPLE).toArrow()
    model = first_centres(_matrix(known["profile"].combine_chunks()), known["l"].to_pylist(), usual, topics)
    for _ in range(rounds):
        sent = measured.sparkSession.sparkContext.broadcast(model)

        def nearest(profile, langs, sent=sent):
            return sent.value.against_usual(profile, langs), [str(k) for k in sent.value.topics(profile, langs)]

        found = _means(measured, nearest)
        centres = np.array([found.get(str(k), model.centres[k]) for k in range(topics)])
        moved = np.abs(centres - model.centres).max(initial=0.0)
        model = TopicModel(usual, centres)
        if moved < 1e-3:
            break
    return model


def rake(
    tokens: np.ndarray, targets: list[np.ndarray], part: float, rounds: int = 500, tolerance: float = 1e-6,
    start: np.ndarray | None = None,
) -> np.ndarray:
    """Scale a table of token counts to a ``part`` of its total, so that each
    axis has its target shares and no cell exceeds what it holds.

    Targets of levels without tokens are dealt out among the others.  Where
    empty or full cells leave no exact answer, the compromise reached in the
    last round is returned.  ``start`` is the table to scale, if not ``tokens``.
    """
    start = tokens if start is None else start
    most = tokens / max(tokens.sum() * part, 1)
    fitted = start / max(start.sum(), 1e-300)
    for _ in range(rounds):
        worst = 0.0
        for axis, target in enumerate(targets):
            others = tuple(a for a in range(tokens.ndim) if a != axis)
            now = fitted.sum(axis=others)
            wanted = np.where(now > 0, target, 0.0)
            wanted = wanted / max(wanted.sum(), 1e-300)
            worst = max(worst, float(np.abs(wanted - now).max(initial=0.0)))
            factor = np.divide(wanted, now, out=np.ones_like(now), where=now > 0)
            fitted = np.minimum(fitted * np.expand_dims(factor, others), most)
        if worst < tolerance:
            break
    return fitted * tokens.sum() * part


def fill(tokens: np.ndarray, weight: np.ndarray, group: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The factor of each group with which its ``tokens * min(1, factor *
    weight)`` add up to what is wanted, or to all it has."""
    factor, full = np.zeros(len(wanted)), np.zeros(len(tokens), bool)
    while True:
        rest = np.bincount(group, np.where(full, 0.0, tokens * weight), len(wanted))
        left = wanted - np.bincount(group, np.where(full, tokens, 0.0), len(wanted))
        factor = np.maximum(factor, np.divide(left, rest, out=np.zeros(len(rest)), where=rest > 0))
        now = full | (factor[group] * weight >= 1)
        if (now == full).all():
            return factor
        full = now


def _level(column: str, target: dict[str, float] | float):
    """The level a value belongs to: its own, or OTHER if shares are named
    and it is not among them."""
    value = F.coalesce(column, F.lit(""))
    return F.when(value.isin(list(target)), value).otherwise(OTHER) if isinstance(target, dict) else value


def _share(level: str, total: float, target: dict[str, float] | float) -> float:
    """The target share of a level, in proportion to those of the others."""
    if total <= 0:
        return 0.0
    return float(target.get(level, max(0.0, 1 - sum(target.values())))) if isinstance(target, dict) else float(total) ** target


def _margin(levels: list[str], totals: np.ndarray, target: dict[str, float] | float, part: float) -> np.ndarray:
    """Target shares of a margin; levels with too few tokens are kept whole."""
    shares = np.array([_share(v, n, target) for v, n in zip(levels, totals)])
    weight = np.divide(shares, totals, out=np.zeros_like(shares), where=totals > 0)
    factor = fill(totals, weight, np.zeros(len(levels), int), np.array([totals.sum() * part]))
    return totals * np.minimum(1, factor * weight) / max(totals.sum() * part, 1e-300)


def _fit_sources(cells: pa.RecordBatch, weight: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The factor of each source, and place and drawn tokens of its cells."""
    places, tokens = (cells.column(c).flatten().to_numpy() for c in ("places", "tokens"))
    group = np.repeat(np.arange(cells.num_rows), cells.column("places").value_lengths().to_numpy())
    total, share = (cells.column(c).to_numpy() for c in ("total", "share"))
    factor = fill(tokens, weight[places], group, np.minimum(total, scale * share))
    return factor, places, tokens * np.minimum(1, factor[group] * weight[places])


def _scale(cells: DataFrame, wanted: float) -> float:
    """The number by which shares of sources become tokens, ``wanted`` in all."""
    scale = 0.0
    while True:
        full = F.col("share") * F.lit(scale) >= F.col("total")
        rest, whole = cells.where("total > 0").agg(
            F.sum(F.when(~full, F.col("share")).otherwise(0.0)), F.sum(F.when(full, F.col("total")).otherwise(0.0))
        ).first()
        now = (wanted - whole) / rest if rest else scale
        if now <= scale * (1 + 1e-9):
            return scale
        scale = now


def mix_sources(
    documents: DataFrame, source: dict[str, float] | float = 0.7, lang: dict[str, float] | float = 0.8,
    topic: dict[str, float] | float = 0.5, part: float = 0.5, topics: int = 8, id: str = "doc_id", text: str = "text", seed: int = 0,
) -> DataFrame:
    """A sample of ``documents`` that holds about ``part`` of all tokens in the
    target shares, with ``n_tokens``, ``topic`` and ``probability``.

    Each of ``source``, ``lang`` and ``topic`` (named "0", "1", ...) is a map
    of shares, what is missing from 1 going to all values not named, or an
    exponent: shares in proportion to the observed ones raised to it, 1
    leaving them and 0 making them equal.  No document is drawn twice, so a
    level with too few tokens for its share is kept whole.  NULL sources and languages count as empty strings;
    texts without words are drawn as their cell is.  Rows with one id are drawn
    together.  Columns named like the new ones are replaced, others stay, and
    an empty table gives an empty result.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    language = F.coalesce("lang", F.lit(""))

    def measure(texts: pa.Array) -> pa.Array:
        found = [profiles(texts.slice(*block)) for block in ranges(texts)] or [(np.zeros(0, np.int64), np.zeros((0, BUCKETS)))]
        count, profile = (np.concatenate(x) for x in zip(*found))
        lists = pa.ListArray.from_arrays(np.arange(len(count) + 1, dtype=np.int32) * BUCKETS, profile.astype(np.float32).ravel())
        return pa.StructArray.from_arrays([pa.array(count, pa.int64()), lists], ["n_tokens", "profile"])

    measured = documents.select(
        _level("source", source).alias("s"), language.alias("l"), _level("lang", lang).alias("level"),
        F.arrow_udf(measure, "struct<n_tokens: long, profile: array<float>>")(text).alias("m"),
    ).select("s", "l", "level", "m.*").checkpoint()
    model = spark.sparkContext.broadcast(learn_topics(measured, topics, seed))

    def find_topics(profile: pa.Array, langs: pa.Array) -> pa.Array:
        return pa.array(model.value.topics(_matrix(profile), langs.to_pylist()), pa.int32())

    totals = measured.select("s", "level", F.arrow_udf(find_topics, "int")("profile", "l").alias("t"), "n_tokens")
    totals = totals.groupBy("s", "level", "t").agg(F.sum("n_tokens").cast("double").alias("n")).checkpoint()
    by_place = totals.groupBy("level", "t").agg(F.sum("n")).collect()
    levels = sorted({level for level, _, _ in by_place})
    tokens = np.zeros((len(levels), topics))
    for level, t, n in by_place:
        tokens[levels.index(level), t] = n
    margins = [_margin(levels, tokens.sum(axis=1), lang, part), _margin([str(t) for t in range(topics)], tokens.sum(axis=0), topic, part)]

    # One row for each source, with its tokens by language and topic.
    place = F.array_position(F.lit(levels), F.col("level")).cast("int") * topics - topics + F.col("t")
    cells = totals.groupBy("s").agg(F.collect_list(F.struct(place.alias("place"), "n")).alias("c"), F.sum("n").alias("total"))
    if isinstance(source, dict):
        share = F.lit(_share(OTHER, 1, source))
        for name, wanted in source.items():
            share = F.when(F.col("s") == name, F.lit(float(wanted))).otherwise(share)
    else:
        share = F.pow("total", F.lit(float(source)))
    cells = cells.select(
        "s", F.col("c.place").alias("places"), F.col("c.n").alias("tokens"), "total", F.when(F.col("total") > 0, share).otherwise(0.0).alias("share")
    ).checkpoint()
    scale = _scale(cells, float(tokens.sum()) * part)

    weight, before = np.ones(tokens.size), np.inf
    for _ in range(ROUNDS):

        def drawn(batches, weight=weight):
            sums = np.zeros(len(weight))
            for batch in batches:
                _, places, fitted = _fit_sources(batch, weight, scale)
                sums += np.bincount(places, fitted, len(weight))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums)], ["place", "n"])

        now = np.zeros(tokens.size)
        for at, n in cells.mapInArrow(drawn, "place int, n double").groupBy("place").agg(F.sum("n")).collect():
            now[at] = n
        now = now.reshape(tokens.shape)
        shares = now / max(now.sum(), 1e-300)
        off = max(np.abs(shares.sum(axis=1 - axis) - margins[axis]).max(initial=0.0) for axis in (0, 1))
        if off < 1e-4 or off > 0.99 * before:  # reached, or as near as full cells let it come
            break
        before = off
        fitted = rake(tokens, margins, part, start=now)
        weight = (weight * np.divide(fitted, now, out=np.ones_like(now), where=now > 0).ravel()).clip(1e-9, 1e9)

    def factors(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("s"), pa.array(_fit_sources(batch, weight, scale)[0])], ["s", "factor"])

    table = cells.where("total > 0").mapInArrow(factors, "s string, factor double")
    table = F.broadcast(table) if cells.count() <= SMALL else table
    row_of = {level: n * topics for n, level in enumerate(levels)}

    def judge(texts: pa.Array, langs: pa.Array, own: pa.Array) -> pa.Array:
        found = measure(texts)
        t = model.value.topics(_matrix(found.field("profile")), langs.to_pylist())
        at = np.array([row_of[level] for level in own.to_pylist()], int) + t
        return pa.StructArray.from_arrays(
            [found.field("n_tokens"), pa.array(t).cast(pa.string()), pa.array(weight[at])], ["n_tokens", "topic", "weight"]
        )

    kept = [c for c in documents.columns if c not in ("n_tokens", "topic", "probability")]
    judged = documents.select(
        F.struct(*kept).alias("row"), _level("source", source).alias("s"),
        F.arrow_udf(judge, "struct<n_tokens: long, topic: string, weight: double>")(F.col(text), language, _level("lang", lang)).alias("m"),
    )
    # Sources without any words have no factor.
    chance = F.coalesce(F.least(F.lit(1.0), F.col("factor") * F.col("m.weight")), F.lit(float(part)))
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"row.{id}")), 11) / F.lit(float(1 << 53))
    drawn_rows = judged.join(table, "s", "left").withColumn("probability", chance).where(uniform < F.col("probability"))
    return drawn_rows.select("row.*", "m.n_tokens", "m.topic", "probability")
