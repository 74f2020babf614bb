"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most ``max_bits`` places.  Of two such fingerprints, one 32-bit half differs
in at most half that many places (one at most).  So every fingerprint emits
both of its halves and their variants with one flipped bit, the variants are
shuffled, and fingerprints that meet on one are compared in full.  Two halves
one bit apart differ in parity, so only halves with an odd number of ones
need to emit their flips.

Copies share a fingerprint and are folded before that, and each task returns
a spanning forest of the links it finds rather than every pair, so a large
group of copies or near copies stays linear in rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.components import connected_components
from ledgerloom.session import checkpoint_dir

# Variants that one task compares at a time.
VARIANTS_PER_TASK = 100_000


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included.

    A-Z is lower-cased.  A text of fewer words than a shingle is one shingle;
    a text without words (or NULL) has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at : at + (1 << 15)].astype(">u8")
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id`` and the fingerprint (a long with the 64 bits) of every row."""

    def task(batches):
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "print"]
            )

    rows = documents.select(F.col(id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(task, "id long, print long")


def variants(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and fingerprints: each half as it is, and odd halves also with
    each single bit flipped.  Keys of upper and lower halves never meet."""
    keys, owners = [], []
    for side, shift in ((0, 0), (1, 32)):
        half = (prints >> np.uint64(shift)) & np.uint64(0xFFFFFFFF)
        tag = np.uint64(side << 32)
        keys.append(half | tag)
        owners.append(prints)
        odd = np.bitwise_count(half) % 2 == 1
        for bit in range(32):
            keys.append((half[odd] ^ np.uint64(1 << bit)) | tag)
            owners.append(prints[odd])
    return np.concatenate(keys), np.concatenate(owners)


def smallest_reachable(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..count-1 and links a-b: the smallest node each reaches."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, label[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all fingerprints that share a key; return the links as a
    spanning forest (fingerprint, smallest fingerprint of its tree)."""
    order = np.lexsort((prints, keys))
    keys, prints = keys[order], prints[order]
    names, node = np.unique(prints, return_inverse=True)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    waiting, lag = 0, 1
    alive = np.arange(len(keys) - 1)
    while len(alive):
        alive = alive[alive + lag < len(keys)]
        alive = alive[keys[alive] == keys[alive + lag]]
        close = alive[np.bitwise_count(prints[alive] ^ prints[alive + lag]) <= max_bits]
        found.append((node[close], node[close + lag]))
        waiting += len(close)
        if waiting > 1_000_000:
            found, waiting = [_forest(len(names), found)], 0
        lag += 1
    tree, root = _forest(len(names), found)
    return names[tree], names[root]


def _forest(count: int, found: list) -> tuple[np.ndarray, np.ndarray]:
    label = smallest_reachable(count, *(np.concatenate(side) for side in zip(*found)))
    tree = np.flatnonzero(label != np.arange(count))
    return tree, label[tree]


def near_duplicates(
    documents: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of
    every row of ``documents``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` (0 to 3) differing bits, the row's own included.  NULL texts
    count as empty; documents without words share fingerprint 0 and so form
    one group with whatever lies near it.  Repeated rows stay, an empty table
    gives an empty result, and other columns are not read.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3: one flipped bit per half finds no more")
    checkpoint_dir(documents.sparkSession)
    prints = fingerprints(documents, id, text, shingle_words).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("id").alias("first")).checkpoint()
    tasks = 1 + distinct.count() * 34 // VARIANTS_PER_TASK

    def emit(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                own = batch.column(0).slice(at, 4096).to_numpy().view(np.uint64)
                keys, owners = variants(own)
                part = (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(tasks)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.astype(np.int32)), pa.array(keys.view(np.int64)), pa.array(owners.view(np.int64))],
                    ["part", "key", "print"],
                )

    def compare(table: pa.Table) -> pa.Table:
        a, b = links(
            table.column("key").to_numpy().view(np.uint64), table.column("print").to_numpy().view(np.uint64), max_bits
        )
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    emitted = distinct.select("print").mapInArrow(emit, "part int, key long, print long")
    found = emitted.groupBy("part").applyInArrow(compare, "a long, b long")
    groups = connected_components(found).select(F.col("node").alias("print"), "root")
    rooted = distinct.join(groups, "print", "left").withColumn("root", F.coalesce("root", "print"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(lowest, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
