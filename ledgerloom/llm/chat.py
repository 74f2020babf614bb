"""Chat transcripts as training strings with a loss mask.

A transcript is ``<|im_start|>role``, a newline, the text and ``<|im_end|>``
with a newline, for each speaker's go.  Adjacent turns of one role share such
a block, with ``<|im_next|>`` between their texts, so the turns can be read
back.  Inside roles and texts ``&`` and ``<|`` are written ``&amp;`` and
``&lt;|`` (and newlines of a role ``&nl;``), so no text can end its own turn.

The mask is a run-length list: lengths in code points, alternately outside and
under the loss, beginning outside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def format_chats(
    turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    learn: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_runs``.

    Turns are ordered by ``turn`` (NULL first), ties by role and text; repeated
    rows are turns of their own.  NULL roles and texts count as empty, and the
    texts of role ``learn`` lie under the loss.  A conversation is one string,
    so its turns meet in one row; nothing else does.  An empty table gives an
    empty result; other columns are not read.
    """
    row = F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )
    chats = turns.groupBy(F.col(id).alias("conv_id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def around(t: Column, i: Column) -> Column:
        first = (i == 0) | (F.get("turns", i - 1)["role"] != t["role"])
        last = (i == F.size("turns") - 1) | (F.get("turns", i + 1)["role"] != t["role"])
        name = F.replace(escape(t["role"]), F.lit("\n"), F.lit("&nl;"))
        return F.struct(
            F.when(first, F.concat(F.lit(START), name, F.lit("\n"))).otherwise(NEXT).alias("head"),
            escape(t["text"]).alias("body"),
            F.when(last, F.lit(END)).otherwise("").alias("tail"),
            (t["role"] == learn).alias("learn"),
        )

    pieces = chats.select("conv_id", F.transform("turns", around).alias("pieces"))
    runs = F.transform("pieces", lambda p: F.when(
        p["learn"], F.array(F.length(p["head"]), F.length(p["body"]), F.length(p["tail"]), F.lit(0))
    ).otherwise(F.array(F.length(p["head"]) + F.length(p["body"]) + F.length(p["tail"]), F.lit(0))))
    return pieces.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], p["tail"])), "").alias("formatted"),
        F.flatten(runs).alias("loss_runs"),
    )


def unescape(text: str) -> str:
    return text.replace("&nl;", "\n").replace("&lt;|", "<|").replace("&amp;", "&")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = []
    for block in formatted.split(END)[:-1]:
        role, _, texts = block.removeprefix(START).partition("\n")
        turns += [(unescape(role), unescape(text)) for text in texts.split(NEXT)]
    return turns


def read_loss(formatted: str, loss_runs: list[int]) -> str:
    """All text under the loss mask, in order."""
    parts, at = [], 0
    for i, length in enumerate(loss_runs):
        if i % 2:
            parts.append(unescape(formatted[at : at + length]))
        at += length
    return "".join(parts)
