"""Benchmark decontamination by BM25 retrieval and overlap checks.

The test items are indexed: for each term a posting list with the term's BM25
impact in every item, as a share of what the item scores against itself, and
the largest impact in each block of items.  Every training document is cut into
overlapping passages, and each passage queries the index for all items that
score above a threshold.  Block-max WAND skips items that cannot reach it.  An
item can only reach its threshold in a passage that holds one of its key terms
- so few that the others together fall short - and passages without any are
not searched at all.  Retrieved items are then verified: most of their words
must stand in the document in runs of up to five, and part of the answer too.

The index is shipped to the tasks in shards of about ``SHARD_ITEMS`` items, all
searched in one pass over the documents, so a task needs memory for all items.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import Words, blocks, ranges

SHARD_ITEMS = 20_000
PASSAGE_WORDS = 128
PART_WORDS = PASSAGE_WORDS // 2  # longer items are indexed in parts of this length
BLOCK = 32
SAMPLE_ROWS = 5_000  # documents whose word frequencies choose the key terms
LEAST_WORDS = 5  # shorter items stand in ordinary texts by chance
ANSWER_OVERLAP = 0.5  # of the answer's words, in pairs: one changed word leaves at least that
K1, B = 1.2, 0.75


def split_item(words: list) -> tuple[list, list]:
    """Question and answer of an item without a marked answer: its last
    quarter, five words at least, is the answer; a short item is both."""
    cut = len(words) - max(5, len(words) // 4)
    return (words[:cut], words[cut:]) if cut >= 5 else (words, words)


def run_length(count: int) -> int:
    """How long the runs are by which an item of ``count`` words is verified.

    One changed word leaves fewer than a run's length of words beside it
    uncovered, so with a fifth of the item 0.8 of it stays covered.  Items of
    under ten words are too short for that and need longer runs.
    """
    return min(5, count // 5 if count >= 10 else count)


def covered(words: list, near: list, size: int) -> list[bool]:
    """Which words stand in a run of ``size`` words that ``near`` holds too."""
    held = set(zip(*(near[k:] for k in range(size))))
    found = [False] * len(words)
    for i, run in enumerate(zip(*(words[k:] for k in range(size)))):
        if run in held:
            found[i : i + size] = [True] * size
    return found


class ItemIndex:
    """A BM25 inverted index of test items with block maxima."""

    def __init__(self, items: list[tuple[int, list[int]]], share: float):
        self.items = items
        self.parts = [
            (n, words[at : at + PART_WORDS])
            for n, (_, words) in enumerate(self.items)
            for at in range(0, max(1, len(words) - PART_WORDS // 2), PART_WORDS)
        ]
        count = len(self.parts)
        mean = sum(len(words) for _, words in self.parts) / max(1, count)
        seen = Counter(term for _, words in self.parts for term in set(words))
        self.postings: dict[int, dict[int, float]] = defaultdict(dict)
        self.block_most: dict[int, dict[int, float]] = defaultdict(dict)
        for part, (_, words) in enumerate(self.parts):
            impacts = {}
            for term, n in Counter(words).items():
                idf = math.log(1 + (count - seen[term] + 0.5) / (seen[term] + 0.5))
                impacts[term] = idf * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / mean))
            whole = sum(impacts.values())
            for term, impact in impacts.items():
                self.postings[term][part] = impact / whole
                blocks_of_term = self.block_most[term]
                blocks_of_term[part // BLOCK] = max(blocks_of_term.get(part // BLOCK, 0.0), impact / whole)
        self.share = share
        self.choose_keys({})

    def choose_keys(self, frequency: dict[int, int]) -> None:
        """Pick each part's key terms, those that are rarest in the documents
        first.  Any frequencies give right results; good ones save searches."""
        self.key_parts = defaultdict(list)
        for part, (_, words) in enumerate(self.parts):
            rest = 1.0
            for term in sorted(set(words), key=lambda t: (frequency.get(t, 0), -self.postings[t][part], t)):
                if rest < self.share - 1e-9:
                    break
                self.key_parts[term].append(part)
                rest -= self.postings[term][part]
        self.keys = np.array(sorted(self.key_parts), np.uint64)
        self.maybe = np.zeros(1 << 20, bool)  # quick test before the search for a term
        self.maybe[self.keys & np.uint64(len(self.maybe) - 1)] = True

    def key_terms(self, names: np.ndarray) -> np.ndarray:
        """The positions at which a key term of any item stands."""
        at = np.flatnonzero(self.maybe[names & np.uint64(len(self.maybe) - 1)])
        if not len(self.keys) or not len(at):
            return at[:0]
        return at[self.keys[np.searchsorted(self.keys, names[at]).clip(0, len(self.keys) - 1)] == names[at]]

    def search(self, passage: set[int]) -> dict[int, float]:
        """Every item part that scores at least ``share`` in the passage.

        The pivots of the WAND search are the parts on the lists of key terms;
        no other part can reach the threshold.  A pivot is scored only if the
        largest impacts within its block could lift it that far.
        """
        found, bounds = {}, {}
        for pivot in sorted({part for term in passage & self.key_parts.keys() for part in self.key_parts[term]}):
            block = pivot // BLOCK
            if block not in bounds:
                bounds[block] = sum(self.block_most[t].get(block, 0.0) for t in passage if t in self.block_most)
            if bounds[block] >= self.share - 1e-9:
                score = sum(self.postings[t].get(pivot, 0.0) for t in passage if t in self.postings)
                if score >= self.share - 1e-9:
                    found[pivot] = score
        return found


def _matches(index: ItemIndex, names: np.ndarray, keys: np.ndarray, overlap: float) -> list[tuple]:
    """(item, score, question share, answer share) of one document's leaks;
    ``keys`` are the positions of key terms."""
    step = PASSAGE_WORDS // 2
    last = max(0, -(-len(names) // step) - 2)
    begins = np.unique(np.concatenate((keys // step, keys // step - 1)).clip(0, last)) * step
    best: dict[int, tuple] = {}
    for begin in begins.tolist():
        for part, score in index.search(set(names[begin : begin + PASSAGE_WORDS].tolist())).items():
            n = index.parts[part][0]
            item, words = index.items[n]
            near = names[max(0, begin - len(words)) : begin + PASSAGE_WORDS + len(words)].tolist()
            whole = covered(words, near, run_length(len(words)))
            if sum(whole) / len(words) < overlap:
                continue
            question, answer = map(len, split_item(words))
            in_answer = sum(covered(words, near, min(2, len(words)))[-answer:]) / answer
            if in_answer >= ANSWER_OVERLAP:
                best[item] = max(best.get(item, (0.0,)), (float(score), sum(whole[:question]) / question, in_answer))
    return [(item, *found) for item, found in sorted(best.items())]


def index_items(ids: list[int], texts: pa.ChunkedArray, share: float) -> ItemIndex:
    words = Words(texts.combine_chunks(), plain=True)
    names = words.names().tolist()
    long_enough = [(i, names[a:b]) for i, a, b in zip(ids, words.first, words.first[1:]) if b - a >= LEAST_WORDS]
    return ItemIndex(long_enough, share)


def term_frequencies(rows: DataFrame, terms: np.ndarray) -> dict[int, int]:
    """How often each of the ordered ``terms`` occurs in the texts."""

    def task(batches):
        for block in blocks(batches):
            names, counts = np.unique(Words(block.column("text"), plain=True).names(), return_counts=True)
            known = np.isin(names, terms)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[known].view(np.int64)), pa.array(counts[known])], ["term", "count"]
            )

    counted = rows.mapInArrow(task, "term long, count long").groupBy("term").agg(F.sum("count").alias("count")).toArrow()
    return dict(zip(counted["term"].to_numpy().view(np.uint64).tolist(), counted["count"].to_pylist()))


LEAKS = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"
_LEAK = pa.struct([("item_id", pa.int64())] + [(n, pa.float64()) for n in ("score", "question_overlap", "answer_overlap")])


def leaks_in(texts: pa.Array, index: ItemIndex, overlap: float) -> pa.Array:
    """The leaks of each text."""
    leaks: list[list] = [[] for _ in range(len(texts))]
    for start, length in ranges(texts):
        words = Words(texts.slice(start, length), plain=True)
        names = words.names()
        keys = index.key_terms(names)
        owner = np.searchsorted(words.first, keys, side="right") - 1
        for n in np.unique(owner):
            a, b = words.first[n : n + 2]
            found = _matches(index, names[a:b], keys[owner == n] - a, overlap)
            leaks[start + n] = [dict(zip(_LEAK.names, match)) for match in found]
    return pa.array(leaks, pa.list_(_LEAK))


def _searcher(index: Broadcast, overlap: float):
    def search(texts: pa.Array) -> pa.Array:
        return leaks_in(texts, index.value, overlap)

    return search


def find_leaks(
    documents: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    share: float = 0.75, overlap: float = 0.8,
) -> DataFrame:
    """Every row of ``documents`` with ``leaks``: the test items found in it,
    each with its score and the overlap of question and answer.

    ``share`` is the part of an item's score against itself from which it is
    retrieved, ``overlap`` the part of its words that must stand near the
    passage in the same runs of two to five words; half of the answer's words
    must stand there in pairs.  An item of ten words or more is so found with
    any one word changed, unless that word carries over ``1 - share`` of its
    score.  Items of fewer than five words are not sought: ordinary texts hold
    them by chance.  Words are compared without regard to ASCII punctuation and
    to case.  NULL and empty texts on either side match nothing, and items
    without an id are left out; repeated items count once.  Repeated rows and other columns of
    ``documents`` stay, a column named ``leaks`` is replaced, and either table
    may be empty.
    """
    spark = documents.sparkSession
    listed = items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text"))
    listed = listed.where("id is not null and text is not null").distinct()
    shards = -(-listed.count() // SHARD_ITEMS)
    # The sample only steers which terms trigger a search; every text is searched.
    sample = documents.select(F.col(text).alias("text")).sample(min(1.0, SAMPLE_ROWS / max(1, documents.count())), seed=1)
    leaks = F.array().cast(LEAKS)
    for shard in range(shards):
        own = listed.where(F.pmod(F.xxhash64("id"), F.lit(shards)) == shard).orderBy("id", "text").toArrow()
        own_index = index_items(own.column("id").to_pylist(), own.column("text"), share)
        own_index.choose_keys(term_frequencies(sample, np.array(sorted(own_index.postings), np.uint64)))
        search = _searcher(spark.sparkContext.broadcast(own_index), overlap)
        leaks = F.concat(leaks, F.arrow_udf(search, LEAKS)(text))
    return documents.withColumn("leaks", leaks)
