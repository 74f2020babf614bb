"""Repairs the structure of conversations: an optional system turn, then user
and assistant turns in alternation, none blank, repeated or cut off.

The cheapest edits are found by shortest paths.  The weight of a path is one
integer: its high digits hold the cost, its low digits spell the edits from the
first on, padded with zeros at the end.  So the smaller integer is the cheaper
path, or at equal cost the one whose edits come first in the alphabet.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LETTERS = " DIKR"  # Delete, Insert, Keep, Rerole; a letter's place is its digit
BITS = 3
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
# What a conversation may go on with, by what it has so far.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER}, AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT}, AFTER_ASSISTANT: {"u": AFTER_USER},
}
ROLES = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}
# The role that an added or changed turn gets is the one that may follow.
FORCED = {state: next(after for after in ways.values() if after in ROLES) for state, ways in NEXT.items()}


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits.

    ``turns`` has two characters for each turn: the initial of its role, and
    ``x`` if it must go, ``t`` if it is cut off, else a space.  Between two turns
    at most one is inserted, as two would cost more than deleting the turn that
    asks for them.
    """
    width = BITS * (len(turns) + 1)
    letters, never = (1 << width) - 1, 1 << (width + 64)

    def before(letter: str, cost: int, rest: int) -> int:
        """The weight of an edit followed by a path."""
        spelled = LETTERS.index(letter) << (width - BITS) | (rest & letters) >> BITS
        return ((rest >> width) + cost) << width | spelled

    def with_insert(best: list[int]) -> list[int]:
        return [min(best[s], before("I", INSERT, best[FORCED[s]])) for s in NEXT]

    best = with_insert([0, never, never, 0])
    for at in range(len(turns) - 2, -2, -2):
        role, fault = turns[at], turns[at + 1]
        extra = CUT_OFF if fault == "t" else 0
        now = []
        for state, ways in NEXT.items():
            options = [before("D", DELETE, best[state])]
            if fault != "x":
                options.append(before("R", REROLE + extra, best[FORCED[state]]))
                if role in ways:
                    options.append(before("K", extra, best[ways[role]]))
            now.append(min(options))
        best = with_insert(now)
    low = best[START] & letters
    digits = (low >> shift & (1 << BITS) - 1 for shift in range(width - BITS, -1, -BITS))
    return best[START] >> width, "".join(LETTERS[d] for d in digits if d)


def edited_turns(turns: str, edits: str) -> list[dict]:
    """The turns that the edits leave: ``n`` is the number of the original one
    (None if inserted), ``role`` its new role (None if kept)."""
    state, n, out = START, 0, []
    for edit in edits:
        n += edit != "I"
        if edit == "D":
            continue
        state = NEXT[state][turns[2 * n - 2]] if edit == "K" else FORCED[state]
        out.append({"n": None if edit == "I" else n, "role": None if edit == "K" else ROLES[state]})
    return out


_PLAN = pa.struct([("cost", pa.int64()), ("edits", pa.string()),
                   ("turns", pa.list_(pa.struct([("n", pa.int32()), ("role", pa.string())])))])


def _plan(column: pa.Array) -> pa.Array:
    out = []
    for turns in column.to_pylist():
        cost, edits = cheapest_edits(turns)
        out.append({"cost": cost, "edits": edits, "turns": edited_turns(turns, edits)})
    return pa.array(out, _PLAN)


def judge_turns(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name the first fault of each:
    ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated`` (no
    full stop, exclamation or question mark at the end), else NULL.

    Turns are in the order of ``turn``, NULLs first; ties go by role and text.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.withColumns({"n": F.row_number().over(in_order), "initial": F.substring("role", 1, 1)})
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("n")) > 1
    last = F.substring(F.rtrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    fault = F.when(last == "", "blank").when(seen, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    follows = F.concat(F.lag("initial").over(Window.partitionBy("conv_id").orderBy("n")), "initial")
    return rows.withColumns({"fault": fault, "illegal": ~follows.isin("su", "ua", "au")})


def repair_chats(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report for each conversation, and its repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  A NULL role or text counts as one space, and rows without a
    ``conv_id`` belong to no conversation.  The report has ``gaps`` (missing turn
    numbers), the numbers of ``blank``, ``duplicate``, ``truncated`` and
    ``illegal`` turns, ``cost`` and ``audit``, the initials of the edits.  The
    repaired turns have ``conv_id``, ``place``, ``role`` and ``text``; texts
    never meet in one row.
    """
    judged = judge_turns(turns)
    code = F.concat(
        F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-"),
        F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise(" "),
    )
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    planned = judged.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("n", code.alias("code")))), lambda t: t["code"]), "").alias("codes"),
    ).withColumn("plan", F.arrow_udf(_plan, "struct<cost: long, edits: string, turns: array<struct<n: int, role: string>>>")("codes"))
    report = planned.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.cost", F.col("plan.edits").alias("audit"))
    left = planned.select("conv_id", F.posexplode("plan.turns").alias("place", "t")).select("conv_id", "place", "t.n", F.col("t.role").alias("new_role"))
    repaired = left.join(judged.select("conv_id", "n", "role", "text"), ["conv_id", "n"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    return report, repaired
