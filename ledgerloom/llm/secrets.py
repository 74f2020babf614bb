"""Secrets in texts: known credential shapes and random-looking strings.

Known shapes are regular expressions.  Beyond those, windows slide over every
long candidate string; the Shannon entropy of each is kept up to date from the
counts of the character that enters and the one that leaves, and a string is
reported when a window is as random as its character class allows.  Few
letters in a row look alike whether drawn at random or taken from words, so
longer windows, which tell them apart, are tried too.  An
allow-list silences placeholders, public constants and names made of words,
such as paths, slugs and identifiers; it never silences a known shape.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHAPES = (
    ("assign", re.compile(
        r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII), 12),
    ("access", re.compile(r"(AKIA[A-Z0-9]{14,})"), 18),
    ("hex", re.compile(r"([0-9a-f]{16,})"), 16),
)
KINDS = [kind for kind, _, _ in SHAPES] + ["random"]

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Character classes, narrowest first, with the entropy in bits per character
# from which a window of each length counts as random.  The longer windows take
# at most three in a hundred strings of up to 70 characters of joined words.
CLASSES = (
    ("digits", re.compile(r"[0-9]+"), {}),
    ("hex", re.compile(r"[0-9a-f]+|[0-9A-F]+"), {WINDOW: 3.1}),
    ("letters of one case", re.compile(r"[a-z_=-]+|[A-Z_=-]+"), {WINDOW: 4.1, 32: 4.1, 64: 4.2}),
    ("letters", re.compile(r"[A-Za-z_=/-]+"), {WINDOW: 4.0, 32: 4.4, 64: 4.7}),
    ("base32", re.compile(r"[a-z2-7=]+|[A-Z2-7=]+"), {WINDOW: 3.7, 32: 4.0, 64: 4.4}),
    ("base64", re.compile(r"[A-Za-z0-9+/_=-]+"), {WINDOW: 3.7}),
)
# Placeholders, alphabets written out and identifiers that are not secret.
ALLOWED = (
    re.compile(r"(?i:example|sample|placeholder|changeme|dummy|xxxx)"),
    re.compile(r"(?i:abcdefghij|0123456789|1234567890)"),
    re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"),
)

# A string changes between words, capitals and numbers at every other character
# when it is drawn at random, and after five or six when it is made of words.
RUN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
NAME_RUN = 3.5  # characters a run on average, from which a string is a name

_PLOGP = [0.0] + [n * math.log2(n) for n in range(1, 65)]


def is_random(candidate: str, threshold: float, window: int = WINDOW) -> bool:
    """Whether some window of the string reaches the entropy threshold."""
    counts = dict.fromkeys(candidate, 0)
    total, limit = 0.0, window * (math.log2(window) - threshold) + 1e-9
    for i, char in enumerate(candidate):
        if i >= window:
            old = candidate[i - window]
            n = counts[old]
            total += _PLOGP[n - 1] - _PLOGP[n]
            counts[old] = n - 1
        n = counts[char]
        total += _PLOGP[n + 1] - _PLOGP[n]
        counts[char] = n + 1
        if i >= window - 1 and total <= limit:
            return True
    return False


def is_name(candidate: str) -> bool:
    """Whether the string is words and numbers that separators or capitals
    join.  No part as long as a key may look random within a longer name."""
    if candidate in (candidate.lower(), candidate.upper()) and not re.search("[/_-]", candidate):
        return False
    for part in (candidate, *re.split("[/_-]+", candidate)):
        runs = RUN.findall(part)
        if len(part) >= WINDOW and sum(map(len, runs)) < NAME_RUN * len(runs):
            return False
    return True


def find_secrets(text: str | None, allowed=ALLOWED) -> list[tuple[int, int, int]]:
    """(start, end, index into KINDS) of every secret, in that order of
    start and kind.  Positions count code points; ``end`` is exclusive."""
    if not text:
        return []
    found = []
    for kind, (_, pattern, least) in enumerate(SHAPES):
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if m.end(1) - m.start(1) >= least]
    known = sorted(found)
    for m in CANDIDATE.finditer(text):
        value = m.group()
        thresholds = next(least for _, shape, least in CLASSES if shape.fullmatch(value))
        if not any(len(value) >= window and is_random(value, least, window) for window, least in thresholds.items()):
            continue
        if any(a <= m.start() and m.end() <= b for a, b, _ in known):
            continue
        if is_name(value) or any(p.search(value) for p in allowed):
            continue
        found.append((m.start(), m.end(), len(SHAPES)))
    return sorted(found)


def redact(text: str | None, spans: list[tuple[int, int, int]], mask: str = "[REDACTED]") -> str | None:
    """The text with every span, overlapping ones merged, replaced by a mask."""
    if not spans:
        return text
    parts, done = [], 0
    for start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join(parts) + text[done:]


SECRETS = "struct<secrets: array<struct<kind: string, start: long, end: long>>, redacted: string>"


def _scan(texts: pa.Array) -> pa.Array:
    values = texts.to_pylist()
    spans = [find_secrets(t) for t in values]
    named = [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in own] for own in spans]
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    redacted = [redact(t, own) for t, own in zip(values, spans)]
    return pa.StructArray.from_arrays([pa.array(named, pa.list_(span)), pa.array(redacted, pa.string())], ["secrets", "redacted"])


def scan_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``documents`` with ``secrets`` (an array of kind, start
    and end) and the ``redacted`` text.

    A NULL text has no secrets and stays NULL.  Texts are scanned whole.
    Repeated rows and other columns stay, columns named like the two new ones
    are replaced, and an empty table gives an empty result.
    """
    kept = [c for c in documents.columns if c not in ("secrets", "redacted")]
    found = documents.select(F.struct(*kept).alias("row"), F.arrow_udf(_scan, SECRETS)(text).alias("found"))
    return found.select("row.*", "found.*")
