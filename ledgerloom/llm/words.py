"""Words of whole texts as numpy arrays, for tasks that read Arrow batches.

A word is a run of bytes other than space and the control characters 9 to 13.
``Words`` splits all texts of a batch at once and gives each word a 64-bit
name that depends on its bytes alone, so equal words get equal names in every
task without an exchanged dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# Everything in ASCII but letters and digits, for comparisons that look past
# punctuation.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

# Texts are cut into blocks of about this many bytes, which bounds the memory
# of a task: numpy needs some 60 bytes for each byte of text.
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finalizer: spreads every input bit over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        size = 1 << n.bit_length()
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            both.append(np.cumprod(factors, dtype=np.uint64))
        _powers = (both[0], both[1])
    return _powers


class Words:
    """The words of a block of texts (NULL counts as empty).

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text
    ``i`` are those from ``first[i]`` up to ``first[i + 1]``.  With ``plain``,
    ASCII punctuation separates words too and case makes no difference.
    """

    def __init__(self, texts: pa.Array, plain: bool = False):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if plain:
            texts = pc.utf8_lower(texts)
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = whole[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        solid = ~(NOT_ALPHANUMERIC if plain else SPACE)[self.data]
        begins, stops = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        stops[:-1] &= ~solid[1:]
        filled = np.flatnonzero(np.diff(self.offsets))
        edge = self.offsets[filled]
        begins[edge] = solid[edge]
        edge = self.offsets[filled + 1] - 1
        stops[edge] = solid[edge]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def names(self) -> np.ndarray:
        """A 64-bit name for each word."""
        power, inverse = _powers_up_to(len(self.data))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * power[: len(self.data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])

    def text_of_word(self) -> np.ndarray:
        """The index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def window_names(names: np.ndarray, size: int) -> np.ndarray:
    """A name for each run of ``size`` consecutive words, by its first word.

    Runs that cross from one text into the next are included; callers mask
    them with ``whole_windows``.
    """
    n = max(0, len(names) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + names[k : k + n]
    return mix(total)


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Which of ``window_names``'s windows lie within one text."""
    n = max(0, int(first[-1]) - size + 1)
    left = np.repeat(first[1:], np.diff(first))[:n] - np.arange(n)
    return left >= size


def blocks(batches, text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into row ranges of about ``size`` bytes of text.

    A text longer than ``size`` gets a block of its own; it is never cut.
    """
    for batch in batches:
        for start, count in ranges(batch.column(text), size):
            yield batch.slice(start, count)


def ranges(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """First row and row count of each block of ``texts``."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = upto[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(upto, before + size, side="right")))
        yield start, end - start
        start = end
