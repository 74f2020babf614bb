"""Spelling variants, chat repair and exact copies against brute force, on
rows that are made up for the tests."""

import datetime as dt
import hashlib
import itertools
import random
import re

import pytest

from ledgerloom.llm import chat_repair, exact_dedup, jobs, spelling

WHITE = re.compile(r"[\x20\x09-\x0D]+")


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character separates two words."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(words):
    counts = {w: words.count(w) for w in set(words) if w and len(w) >= 5}
    counts = {w: n for w, n in counts.items() if n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


@pytest.mark.parametrize("letters", ["ab", "abcdeé"])
def test_variants_equal_a_comparison_of_all_words(spark, letters):
    rng = random.Random(len(letters))
    words = ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(60)]
    for w in list(words):
        at = rng.randrange(len(w))
        words += [w[:at] + w[at + 1 :], w[:at] + "x" + w[at:], w[:at] + "y" + w[at + 1 :]]
    used = [w for w in words for _ in range(rng.choice([1, 3, 3, 4, 8, 20]))] + [None, "", "ab"] * 3
    table = spark.createDataFrame([(w, 1) for w in used], "word string, n int")
    got = {tuple(r) for r in spelling.group_variants(table).collect()}
    assert got == plain_variants(used) and any(r[1] for r in got) and any(r[1] != r[2] for r in got if r[1])


def test_any_edit_leaves_a_shared_entry():
    rng = random.Random(1)
    grams = ["".join(p) for p in itertools.product("<ab>", repeat=2)]
    for _ in range(3000):
        # Longer grams of a common one are rarer, as in real counts.
        common = frozenset(rng.sample(grams, rng.randint(0, len(grams))))
        word = "".join(rng.choices("ab", k=rng.randint(5, 9)))
        at = rng.randrange(len(word) + 1)
        edits = [word[:at] + "b" + word[at:], word[:at] + "a" + word[at + 1 :]]
        for other in edits:
            if other != word and len(other) >= 5:
                assert spelling.entries(word, common) & spelling.entries(other, common)
        assert " " not in spelling.entries(word, common)


def test_words_are_runs_of_latin_letters(spark):
    table = spark.createDataFrame([(1, "Él ÉTÉ x-Ray×2"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.split_words(table).collect()] == ["Él", "ÉtÉ", "x", "ray×"]


def plain_repair(turns):
    """The cheapest edits of (role, text) turns, by trying them all."""
    marks = ".!?"
    faults, seen = [], set()
    for role, text in turns:
        last = WHITE.sub("", text)[-1:]
        faults.append("x" if not last or (role, text) in seen else "" if last in marks else "t")
        seen.add((role, text))
    best = []

    def go(at, cost, audit, out, inserts):
        if at == len(turns):
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in out)):
                best.append((cost, audit, out))
        else:
            role, text = turns[at]
            go(at + 1, cost + 4, audit + "D", out, inserts)
            if faults[at] != "x":
                more = 3 * (faults[at] == "t")
                go(at + 1, cost + more, audit + "K", out + [(role, text)], inserts)
                for new in ("user", "assistant"):
                    go(at + 1, cost + 3 + more, audit + "R", out + [(new, text)], inserts)
        if inserts:
            for new in ("user", "assistant"):
                go(at, cost + 3, audit + "I", out + [(new, "")], inserts - 1)

    go(0, 0, "", [], 3)
    cost, audit, out = min(best, key=lambda b: b[:2])
    return faults, cost, audit, out


def test_repairs_equal_the_cheapest_of_all_edits(spark):
    rng = random.Random(3)
    chats = {}
    for c in range(80):
        chats[c] = [(t, rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]),
                     rng.choice(["Hello.", "Well?", "Yes!\n", "cut", " ", "", "So.  ", "Ünd."])) for t in range(rng.randint(1, 4))]
    rows = [(c, t, role, text, 0) for c, turns in chats.items() for t, role, text in turns]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 1, "user", "x.", 0)], "conv_id long, turn long, role string, text string, n int")
    got = {r.conv_id: r for r in jobs.repair_digests(table).collect()}
    assert got.keys() == chats.keys()
    for c, turns in chats.items():
        said = [(role, text) for _, role, text in turns]
        faults, cost, audit, out = plain_repair(said)
        first = "".join(role[:1] or "?" for role, _ in said)
        illegal = sum(first[i : i + 2] not in ("su", "ua", "au") for i in range(len(first) - 1))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        assert (got[c].cost, got[c].audit, got[c].repaired_sha256) == (cost, audit, digest), said
        assert (got[c].gaps, got[c].illegal, got[c].truncated) == (0, illegal, faults.count("t"))
        assert got[c].blank + got[c].duplicate == faults.count("x")


def test_missing_and_null_turns(spark):
    rows = [(1, 5, "user", "Hi."), (1, 2, "user", "Oh."), (1, None, "system", "Be kind."), (2, None, None, None), (3, 1, "user", "Hi."), (3, 1, "user", "Hi.")]
    report, repaired = chat_repair.repair_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert sorted(tuple(r) for r in report.collect()) == [
        (1, 2, 0, 0, 0, 1, 3, "KKR"), (2, 0, 1, 0, 0, 0, 4, "D"), (3, 0, 0, 1, 0, 1, 7, "KDI"),
    ]
    assert [tuple(r)[2:] for r in repaired.where("conv_id = 1").orderBy("place").collect()] == [
        ("system", "Be kind."), ("user", "Oh."), ("assistant", "Hi.")]


def test_a_long_conversation_is_repaired_in_time():
    started = dt.datetime.now()
    cost, audit = chat_repair.cheapest_edits("u a " * 5000 + "u ")
    assert (cost, audit) == (3, "K" * 10001 + "I") and dt.datetime.now() - started < dt.timedelta(seconds=30)


def test_one_row_of_every_text_stays(spark):
    rng = random.Random(4)
    texts = ["a b", "ab", " a\tb\x0b ", "", None, " \r\n", "a b", "é" * 5, "word " * 50_000]
    rows = [(rng.choice([None, *range(40)]), rng.choice(texts), i) for i in range(300)]
    rows += [(50 + i, "boiler plate", 0) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, rank int")
    for share in (0.001, 0.2):
        got = exact_dedup.find_copies(table, share=share).collect()
        groups = {}
        for id, text, _ in rows:
            plain = WHITE.sub("", text or "")
            groups.setdefault(hashlib.sha256(plain.encode()).hexdigest(), []).append((-len(text or ""), id is None, id or 0, id))
        assert len(got) == len(rows) and sum(r.kept for r in got) == len(groups)
        for r in got:
            group = groups[r.text_sha256]
            assert (r.keep_id, r.group_size) == (min(group)[3], len(group))
            assert not r.kept or r.doc_id == r.keep_id
    assert exact_dedup.find_copies(table.limit(0)).collect() == []


def test_empty_tables(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).collect() == []
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert jobs.repair_digests(none).collect() == []
