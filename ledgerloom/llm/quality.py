"""A quality classifier made of readable rules.

Statistics of the whole text go in: no label, language, source or id.  Small
decision trees propose rules - each path from a root is a conjunction such as
``upper > 0.6 and repeated > 0.1`` - and a logistic regression with a lasso
penalty keeps the few that matter.  The kept rules and their weights compile
to one Spark column expression, so scoring is a plain projection.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import Words, ranges, whole_windows, window_names
from ledgerloom.session import checkpoint_dir

# Labelled documents that a fit uses at most.
TRAINING_ROWS = 20_000

_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digits": b"0123456789",
    "points": b".,;:",
    "marks": b"!?",
    "symbols": b"#$%&*+/<=>@\\^_`{|}~",
    "lines": b"\n",
}
STATISTICS = ("words", "word_length", *_KINDS, "other", "repeated", "distinct")


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; all zero for a text without words.

    ``words`` is the logarithm of the word count; character kinds are shares
    of the bytes in words; ``repeated`` is the share of 4-word runs that occur
    earlier in the text and ``distinct`` that of different words, set against
    what texts of that length have.
    """
    words = Words(texts)
    names = words.names()
    text = words.text_of_word()
    count = np.diff(words.first)
    size = np.bincount(text, words.ends - words.starts, len(count))
    kind = np.full(256, len(_KINDS), np.uint8)
    for k, chars in enumerate(_KINDS.values()):
        kind[list(chars)] = k
    kinds = kind[words.data]
    columns = [np.log1p(count), size / np.maximum(count, 1)]
    for k in range(len(_KINDS) + 1):
        upto = np.concatenate(([0], np.cumsum(kinds == k)))
        columns.append((upto[words.offsets[1:]] - upto[words.offsets[:-1]]) / np.maximum(size, 1))
    at = np.flatnonzero(whole_windows(words.first, 4))
    runs = np.bincount(text[at], minlength=len(count))
    different = _distinct(text[at], window_names(names, 4)[at], len(count))
    columns.append(1 - different / np.maximum(runs, 1) * (runs > 0) - (runs == 0))
    columns.append(_distinct(text, names, len(count)) / np.maximum(count, 1) ** 0.8)
    return np.where((count > 0)[:, None], np.stack(columns, axis=1), 0.0)


def _distinct(text: np.ndarray, names: np.ndarray, texts: int) -> np.ndarray:
    """How many different names each text has (told apart by 40 bits)."""
    keys = np.sort(text.astype(np.uint64) << np.uint64(40) | names >> np.uint64(24))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=texts)


def text_statistics(text: str) -> Column:
    """STATISTICS of a text column, as a struct."""
    return F.arrow_udf(_measure, "struct<" + ", ".join(f"{s}: double" for s in STATISTICS) + ">")(text)


def _measure(texts: pa.Array) -> pa.Array:
    parts = [np.zeros((0, len(STATISTICS)))] + [statistics(texts.slice(*block)) for block in ranges(texts)]
    return pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(parts).T)), STATISTICS)


Rule = tuple[tuple[str, bool, float], ...]  # (statistic, whether above, threshold), all of them


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules with their weights; the score is the logistic of their sum."""

    intercept: float
    rules: tuple[tuple[float, Rule], ...]

    def score(self) -> Column:
        """The probability of label 1 as an expression over STATISTICS."""
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total += F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule) -> Column:
    out = F.lit(True)
    for name, above, threshold in rule:
        out = out & (F.col(name) > threshold if above else F.col(name) <= threshold)
    return out


def tree_paths(node, path: Rule = ()) -> list[Rule]:
    """The path to every node below the root of a fitted tree."""
    if node.subtreeDepth() == 0:
        return []
    split, found = node.split(), []
    for above, child in ((False, node.leftChild()), (True, node.rightChild())):
        rule = path + ((STATISTICS[split.featureIndex()], above, split.threshold()),)
        found += [rule, *tree_paths(child, rule)]
    return found


def fit_rules(
    rows: DataFrame, label: str = "label", trees: int = 10, depth: int = 3, penalty: float = 0.003
) -> RuleEnsemble:
    """Fit the ensemble to rows of STATISTICS and a 0/1 label.

    With one class only every text scores that class's share, without rows 0.5.
    """
    count, good = rows.agg(F.count("*"), F.sum("label")).first()
    if not count or good in (0, count):
        share = min(max(good / count, 1e-3), 1 - 1e-3) if count else 0.5
        return RuleEnsemble(float(np.log(share / (1 - share))), ())
    featured = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, subsamplingRate=0.7).fit(featured)
    rules = sorted({rule for tree in forest.trees for rule in tree_paths(tree._java_obj.rootNode())})
    hits = rows.select("label", F.array(*[holds(r).cast("double") for r in rules]).alias("hits"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(
        hits.select("label", array_to_vector("hits").alias("features"))
    )
    kept = tuple((float(w), r) for w, r in zip(model.coefficients.toArray(), rules) if w)
    return RuleEnsemble(float(model.intercept), kept)


def score_quality(
    documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", quality: str = "quality",
    learn_from: Column | None = None, threshold: float = 0.7, max_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Every row of ``documents`` with ``score`` (0 to 1, higher: better) and
    ``predicted`` (1 if the score reaches ``threshold``, else 0).

    The ensemble learns from the documents that ``labels`` (``id`` and
    ``quality``) marks 0 or 1 and for which ``learn_from``, an expression over
    the id, holds; all by default.  At most ``max_rows`` are used, those whose
    ids hash lowest; an id on many rows counts as one document.  NULL and empty texts have all statistics zero and are
    scored like any other.  Repeated rows and other columns stay, columns named
    like the two new ones are replaced, and both tables may be empty.
    """
    checkpoint_dir(documents.sparkSession)
    known = labels.where(F.col(quality).isin(0, 1))
    if learn_from is not None:
        known = known.where(learn_from)
    known = known.groupBy(F.col(id).cast("long").alias("id")).agg(F.max(quality).cast("double").alias("label"))
    known = known.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    # ``max_rows`` bounds what is broadcast.
    marked = texts.join(F.broadcast(known), "id").select("id", "label", text_statistics("text").alias("s"))
    sample = marked.groupBy("id", "label").agg(F.min("s").alias("s"))
    ensemble = fit_rules(sample.select("label", "s.*").checkpoint())
    kept = [c for c in documents.columns if c not in ("score", "predicted")]
    measured = documents.select(F.struct(*kept).alias("row"), text_statistics(text).alias("s")).select("row", "s.*")
    scored = measured.select("row.*", ensemble.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
