"""Removal of long word passages that an earlier document already holds.

A passage is a window of 13 consecutive words.  Every word covered by a window
whose words also occur in a row in a document with a smaller id is removed.

Sending every window through a shuffle would move more bytes than the corpus
holds, so windows are first grouped under symbols of a recompressed text:
rounds over the words name runs of equal words and then adjacent pairs,
choosing pairs by a coin that depends on the symbols alone.  Equal passages
thereby get equal symbols except near their ends, and every window holds at
least one whole symbol that does not depend on what surrounds the window.
Names are 64-bit hashes of what they stand for, so all tasks name alike
without exchanging a dictionary.

1. Each chunk of documents sends the symbols of its windows, once each; a
   symbol that only one document holds rules out all its windows.
2. For the rest, chunks send the names of the windows themselves with the
   smallest id that holds each; those an earlier document holds come back.
3. Each chunk removes the words that such windows cover.

Answers travel back as one bit per name sent.  A passage shared by a third of
all documents costs one entry per chunk, however often it occurs there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import Words, blocks, mix, whole_windows, window_names

WINDOW = 13
CHUNK_BYTES = 1_000_000  # of text, about; a longer document has a chunk to itself or nearly so
CHUNKS_PER_PART = 16
NONE = np.uint64(2**64 - 1)
LAST = 2**63 - 1  # stands for a NULL id, which so comes after all others

# A symbol of the second round spans at most 4 words and depends on 3 words
# before and 2 after it.  A window of 13 words therefore settles all symbols
# that start at its words 3 to 7, and one starts within any 4 of them.
BEFORE, STARTS = 3, 5
CONTEXT = WINDOW - STARTS + 1


def recompress(words: Words, names: np.ndarray, rounds: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Symbols after naming runs and pairs: their names and first words."""
    text = words.text_of_word()
    symbols = names.copy()
    again = np.flatnonzero((names[1:] == names[:-1]) & (text[1:] == text[:-1])) + 1
    symbols[again] = mix(names[again])
    starts = np.arange(len(names))
    for turn in range(rounds):
        coin = (mix(symbols + np.uint64(turn)) & np.uint64(1)).astype(bool)
        pair = np.flatnonzero(coin[:-1] & ~coin[1:] & (text[starts[:-1]] == text[starts[1:]]))
        symbols[pair] = mix(symbols[pair] * np.uint64(3) + symbols[pair + 1])
        keep = np.ones(len(symbols), bool)
        keep[pair + 1] = False
        symbols, starts = symbols[keep], starts[keep]
    return symbols, starts


def anchors(words: Words, names: np.ndarray) -> np.ndarray:
    """For each window, the name of the symbol that stands for it.

    Of the symbols a window settles, the longest is taken, ties by name; the
    nine words around it, which lie in the window too, complete its name.
    """
    n = max(0, len(names) - WINDOW + 1)
    if not n:
        return np.zeros(0, np.uint64)
    symbols, starts = recompress(words, names)
    length = np.diff(starts, append=len(names)).clip(1, 4).astype(np.uint64)
    around = window_names(names, CONTEXT)
    near = around[(starts - BEFORE).clip(0, len(around) - 1)]
    best = np.full(len(names), NONE)
    rank = (np.uint64(4) - length) << np.uint64(62) | (symbols >> np.uint64(42)) << np.uint64(40)
    best[starts] = rank | near >> np.uint64(24)
    low = best[BEFORE : BEFORE + n].copy()
    for k in range(1, STARTS):
        np.minimum(low, best[BEFORE + k : BEFORE + k + n], out=low)
    return low


class Chunk:
    """The windows of some documents: anchor, name and document id of each."""

    def __init__(self, documents: pa.Table):
        self.blocks = []
        for block in blocks(documents.combine_chunks().to_batches()):
            words = Words(block.column("text"))
            names = words.names()
            at = np.flatnonzero(whole_windows(words.first, WINDOW))
            ids = pc.fill_null(block.column("id"), LAST).to_numpy(zero_copy_only=False)[words.text_of_word()[at]]
            self.blocks.append((block, words, at, anchors(words, names)[at], window_names(names, WINDOW)[at], ids))

    def symbols(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct anchors, and whether several documents here hold each."""
        names, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, _, _, anchor, _, owner in self.blocks:
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
            names.append(anchor[new])
            ids.append(owner[new])
        names, low, high = _extremes(np.concatenate(names), np.concatenate(ids))
        order = np.argsort(names & np.uint64(0xFFFFFFFF), kind="stable")
        return names[order], (low != high)[order]

    def suspects(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct windows under shared anchors, with their smallest id."""
        shared = np.sort(shared)
        names, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, _, _, anchor, window, owner in self.blocks:
            held = _among(anchor, shared)
            names.append(window[held])
            ids.append(owner[held])
        names, low, _ = _extremes(np.concatenate(names), np.concatenate(ids))
        order = np.argsort(low, kind="stable")  # runs of equal ids take next to no room in a shuffle
        return names[order], low[order]

    def without(self, names: np.ndarray, low: np.ndarray, earlier: np.ndarray) -> pa.Table:
        """The documents without the words of windows held earlier."""
        order = np.argsort(names)
        names, low = names[order], np.where(earlier, np.iinfo(np.int64).min, low)[order]
        out = []
        for block, words, at, _, window, owner in self.blocks:
            covered = np.zeros(len(words.starts) + 1, np.int64)
            if len(names):
                place = np.searchsorted(names, window).clip(0, len(names) - 1)
                held = at[(names[place] == window) & (low[place] < owner)]
                covered[held] += 1
                np.subtract.at(covered, held + WINDOW, 1)
            keep = np.cumsum(covered)[:-1] == 0
            kept = np.concatenate(([0], np.cumsum(keep)))
            texts = []
            raw = words.data.tobytes()
            for a, b, start, end in zip(words.first, words.first[1:], words.offsets, words.offsets[1:]):
                parts = raw[start:end].split()
                if kept[b] - kept[a] < b - a:
                    parts = [parts[k] for k in np.flatnonzero(keep[a:b])]
                texts.append(b" ".join(parts).decode())
            total = np.diff(words.first)
            removed = total - np.diff(kept[words.first])
            out.append(pa.table({
                "doc_id": block.column("id"), "text": pa.array(texts, pa.string()),
                "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            }))
        return pa.concat_tables(out)


def _extremes(names: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct names in order, with the smallest and largest id of each."""
    if not len(names):
        return names, ids, ids
    order = np.argsort(names)
    names, ids = names[order], ids[order]
    begin = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
    return names[begin], np.minimum.reduceat(ids, begin), np.maximum.reduceat(ids, begin)


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.searchsorted(ordered, values).clip(0, len(ordered) - 1)] == values


def _parcels(chunk: int, names: np.ndarray, notes: np.ndarray, parts: int) -> pa.Table:
    """One row for each part of the names; the notes go with their names."""
    part = (names & np.uint64(0xFFFFFFFF)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    present, begin = np.unique(part[order], return_index=True)
    rows = list(zip(present.tolist(), np.split(order, begin[1:]))) if len(names) else []
    return pa.table({
        "part": pa.array([p for p, _ in rows], pa.int32()),
        "chunk": pa.array([chunk] * len(rows), pa.int64()),
        "names": pa.array([names[own].tobytes() for _, own in rows], pa.binary()),
        "notes": pa.array([notes[own].tobytes() for _, own in rows], pa.binary()),
    })


def _answers(parcels: pa.Table, answer, note_type) -> pa.Table:
    """Apply ``answer`` to all names and notes of a part; one bit per name."""
    names = [np.frombuffer(x.as_py(), np.uint64) for x in parcels.column("names")]
    notes = [np.frombuffer(x.as_py(), note_type) for x in parcels.column("notes")]
    said = answer(np.concatenate(names), np.concatenate(notes))
    bits = [np.packbits(x).tobytes() for x in np.split(said, np.cumsum([len(x) for x in names])[:-1])]
    return pa.table({"chunk": parcels.column("chunk"), "part": parcels.column("part"), "bits": pa.array(bits, pa.binary())})


def _is_shared(names: np.ndarray, several: np.ndarray) -> np.ndarray:
    _, which, count = np.unique(names, return_inverse=True, return_counts=True)
    return ((count > 1) | (np.bincount(which, several) > 0))[which]


def _is_earlier(names: np.ndarray, ids: np.ndarray) -> np.ndarray:
    known, low, _ = _extremes(names, ids)
    return low[np.searchsorted(known, names)] < ids


def _told(names: np.ndarray, parts: int, answers: pa.Table) -> np.ndarray:
    """Answers in the order of the names that were sent."""
    said = np.zeros(len(names), bool)
    part = (names & np.uint64(0xFFFFFFFF)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    present = answers.column("part").to_numpy().astype(np.uint64)
    begin, end = (np.searchsorted(part[order], present, side=side) for side in ("left", "right"))
    for a, b, bits in zip(begin, end, answers.column("bits").to_pylist()):
        own = order[a:b]
        said[own] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own)).astype(bool)
    return said


def remove_repeats(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's ``doc_id``, ``text`` without repeated passages (the kept
    words joined by one space), ``n_words`` and ``n_removed``.

    Words are told apart as they are written.  A NULL text counts as empty;
    texts of fewer than 13 words stay whole; rows that repeat an id are one
    document for the question which came first, and so are rows without an id,
    which come last and keep their NULL; an empty table gives an empty result.
    Other columns are not read.  Windows are matched by 64-bit names.
    """
    total = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = 1 + total // CHUNK_BYTES
    parts = 1 + chunks // CHUNKS_PER_PART
    rows = documents.select(
        # By id and text, so that an id on many rows does not fill one chunk.
        F.pmod(F.xxhash64(F.col(id).cast("long"), text), F.lit(chunks)).alias("chunk"),
        F.col(id).cast("long").alias("id"), F.col(text).alias("text"),
    )
    parcel, answer = "part int, chunk long, names binary, notes binary", "chunk long, part int, bits binary"

    def send_symbols(key, table):
        return _parcels(key[0].as_py(), *Chunk(table).symbols(), parts)

    def answer_symbols(table: pa.Table) -> pa.Table:
        return _answers(table, _is_shared, np.bool_)

    def suspects(chunk: Chunk, answers: pa.Table):
        names = chunk.symbols()[0]
        return chunk.suspects(names[_told(names, parts, answers)])

    def send_windows(key, table, answers):
        return _parcels(key[0].as_py(), *suspects(Chunk(table), answers), parts)

    def answer_windows(table: pa.Table) -> pa.Table:
        return _answers(table, _is_earlier, np.int64)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, of_windows = Chunk(table), answers.column("of_windows").to_numpy()
        names, low = suspects(chunk, answers.filter(pa.array(~of_windows)))
        return chunk.without(names, low, _told(names, parts, answers.filter(pa.array(of_windows))))

    by_chunk = rows.groupBy("chunk")
    symbols = by_chunk.applyInArrow(send_symbols, parcel).groupBy("part").applyInArrow(answer_symbols, answer)
    windows = by_chunk.cogroup(symbols.groupBy("chunk")).applyInArrow(send_windows, parcel)
    windows = windows.groupBy("part").applyInArrow(answer_windows, answer)
    answers = symbols.withColumn("of_windows", F.lit(False)).union(windows.withColumn("of_windows", F.lit(True)))
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(
        remove, "doc_id long, text string, n_words long, n_removed long"
    )
