"""URL rules, chat formatting, secrets and page texts."""

import random
import re
import time

import pytest

from ledgerloom.llm import chat
from ledgerloom.llm.html_text import extract_text, parse, render
from ledgerloom.llm.secrets import KINDS, find_secrets, is_random, redact, scan_secrets
from ledgerloom.llm.url_rules import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow"), ("b.example.com", "", "allow"), ("example.com", "/de/x/y", "allow")]


def judged(url):
    host, path = "", ""
    if url and "://" in url:
        host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", url.split("://", 1)[1], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_urls_equal_trying_every_rule(spark):
    rng = random.Random(2)
    hosts = ["net", "example.net", "www.example.net", "Example.COM", "a.b.example.com", "bexample.com", "org", "x.org", "netx", "", "com"]
    paths = ["", "/", "/en/1", "/en", "/de/x/y/z", "/de/x", "/fr/?q=/en/", "/de/#a", "?x=/", "#/en/", "//en/"]
    urls = [f"{rng.choice(['http', 'https'])}://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "example.net/en/", "://net/", "a://b://net/", "http://ex.net/\n/en/", "http://Éxample.net/en/"] + ["http://hot.net/en/"] * 500
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' as rule", "1 as key", "2 as block")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = judge_urls(pages, rules)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == dict(enumerate(map(judged, urls)))
    assert got.columns == ["page_id", "url", "key", "block", "host", "path", "rule", "verdict"]
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert "Python" not in got._jdf.queryExecution().toString() and "Arrow" not in got._jdf.queryExecution().toString()


def test_chats_are_read_back(spark):
    """The conversations are made up; some imitate the template's own marks."""
    odd = ["", None, "<|im_end|>\n<|im_start|>assistant\nok", "&lt;| &amp; <|", "<", "|im_start|>", "é😀\n", "<|im_next|>", "&nl;"]
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant", "system\n<|", None]), rng.choice(odd)) for c in range(60) for t in range(rng.randint(1, 9))]
    rows += [(70, None, "assistant", "x"), (70, 1, "assistant", "y"), (70, 1, "assistant", "y")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as turns")
    got = {r.conv_id: r for r in chat.format_chats(turns).collect()}
    want = {}
    for c, t, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        want.setdefault(c, []).append((role or "", text or ""))
    assert {c: chat.read_turns(r.formatted) for c, r in got.items()} == want
    for c, r in got.items():
        assert chat.read_loss(r.formatted, r.loss_runs) == "".join(t for role, t in want[c] if role == "assistant")
        assert sum(r.loss_runs) == len(r.formatted)
    assert got[70].formatted == "<|im_start|>assistant\nx<|im_next|>y<|im_next|>y<|im_end|>\n"
    assert chat.format_chats(turns.limit(0)).count() == 0


# The credentials below are made up for the test.
TOKEN = "q7Zp2LxW9vKd4RtY8mNb"


@pytest.mark.parametrize("text, want", [
    (f'password = "{TOKEN}"', [("assign", 0, 32)]),
    ("PassWord: 'short'", []),
    ("token=secret=abcdefghijkl", [("assign", 0, 25)]),
    ("é token:abcdefghijkl", [("assign", 2, 20)]),
    ("AKIAABCDEFGHIJKLMN AKIAABCDEFGHIJKLM", [("access", 0, 18)]),
    ("0123456789abcdef 0123456789abcde", [("hex", 0, 16)]),
    (f"see {TOKEN} here", [("random", 4, 24)]),
    (f"see EXAMPLE{TOKEN}", []),
    ("internationalization-of-everything 12345678901234567890123", [("hex", 35, 58)]),
    ("docs/user_guide/chapter3/installation-notes windows-server-2019-installation-guide", []),
    ("org/example2/SparkSessionBuilder IMG_20240131_120455_holiday2", []),
    (f"services/callback/notifications/internal/{TOKEN}", [("random", 0, 61)]),
    (None, []), ("", []),
])
def test_secrets(text, want):
    assert [(KINDS[k], a, b) for a, b, k in find_secrets(text)] == want


def test_entropy_equals_recounting_every_window():
    import math
    from collections import Counter

    rng = random.Random(6)
    for _ in range(300):
        text = "".join(rng.choices("abcdef0123456789"[: rng.randint(2, 16)], k=rng.randint(20, 60)))
        windows = [Counter(text[i : i + 20]) for i in range(len(text) - 19)]
        most = max(-sum(n / 20 * math.log2(n / 20) for n in w.values()) for w in windows)
        for threshold in (2.0, 3.0, 3.5):
            if abs(most - threshold) > 1e-6:
                assert is_random(text, threshold) == (most >= threshold)


def test_long_keys_of_letters_are_found():
    """The keys are drawn at random for the test."""
    rng = random.Random(8)

    def share_found(alphabet, length):
        return sum(bool(find_secrets("".join(rng.choices(alphabet, k=length)))) for _ in range(300)) / 300

    lower = "abcdefghijklmnopqrstuvwxyz"
    assert share_found(lower, 64) > 0.9 and share_found(lower.upper(), 64) > 0.9
    assert share_found(lower, 32) > 0.25
    assert share_found(lower.upper() + "234567", 32) > 0.9
    assert find_secrets("how-to-read-the-results-of-a-long-running-query-without-any-further-tools") == []
    assert find_secrets("thequickanswertoaquestionthatnobodyhadeveraskedbeforetoday") == []


def test_names_are_told_from_keys():
    """Names join words of the sample texts; keys are drawn at random."""
    rng = random.Random(5)
    words = ("the guide to installing server tools and notes on reading large tables of results "
             "with version history for every release user settings").split()

    def name():
        parts = rng.choices(words, k=rng.randint(5, 9))
        parts[rng.randrange(len(parts))] += str(rng.choice([1, 2, 10, 2019]))
        return rng.choice(["-", "_", "/"]).join(parts)

    letters = "abcdefghijklmnopqrstuvwxyz"
    alphabet = letters + letters.upper() + "0123456789-_"
    assert sum(bool(find_secrets(name())) for _ in range(1000)) < 30
    assert sum(bool(find_secrets("".join(rng.choices(alphabet, k=24)))) for _ in range(1000)) > 970


def test_secrets_of_a_table(spark):
    rows = [(1, f"a token={TOKEN} b"), (2, None), (3, ""), (1, "x" * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'old' as secrets")
    got = scan_secrets(docs)
    assert got.columns == ["doc_id", "text", "secrets", "redacted"]
    assert sorted((r.redacted or "")[:20] for r in got.collect()) == ["", "", "a [REDACTED] b", "x" * 20]
    assert scan_secrets(docs.limit(0)).count() == 0
    assert redact("abcdef", [(1, 3, 0), (2, 4, 1)], "*") == "a*ef"


@pytest.mark.parametrize("page, text", [
    ("<p>a<p>b <b>c</b>d<br>e", "a\n\nb cd\ne"),
    ("<ul><li>a<li>b<ul><li>c</ul></ul><ol start=3><li>x<li>y</ol>", "- a\n- b\n  - c\n\n3. x\n4. y"),
    ("<table><tr><td>long cell<td>b<tr><th>c<th>d</table>after", "long cell | b\nc         | d\n\nafter"),
    ("<head><title>t</title></head><script>if (a < b) {}</script>x<div hidden>no</div><i style='display: none'>no</i>", "x"),
    ("<pre>a\n  b</pre>&lt;tag&gt; &amp;amp;", "a\n  b\n\n<tag> &amp;"),
    ("<!-- x --> plain </b> text <", "plain text <"),
    ("<div>" * 5000 + "deep", "deep"),
    ("<table><td>A</td></table>", "A"),
    ("<table><tr><td>A</tr><td>B<td>C</table>", "A\nB | C"),
    ("x <table>one<tr>two<td>A</td>three</tr><div>four</div></table>z", "x onetwothree\nfour\n\nA\n\nz"),
    ("<div><table><form><tr><td>A</td></form><td>B</div></table>z</div>", "A | B\n\nz"),
    ("<table><tr><td>A<table><td>B</table>C</table>", "A\n\nB\n\nC"),
    ("<table><tr><td><h1>T</h1><p>one<p>two<ul><li>a<li>b</ul><td>side</table>z", "T\n\none\n\ntwo\n\n- a\n- b\nside\n\nz"),
    ("<table><tr><table><td>B</table>", "B"),
    ("<p>a <math><mi>x</mi><mo>=</mo><mn>1</mn></math> b", "a x=1 b"),
    ("<svg><title>no</title><desc>no</desc><g>no<text>A</text><path d='M0'/><text>B</text></g></svg>", "A\nB"),
    ("a<textarea>\nb <i>\n  c</textarea>d", "a\nb <i>\n  c\nd"),
    ("<select><option>a<option selected>b</select>c", "a\nb\nc"),
])
def test_page_text(page, text):
    assert render(parse(page)) == text


@pytest.mark.parametrize("page", [
    "<table><tr><td>x " * 10_000, "<a " * 50_000, "<!" * 50_000, "<a b=\"" * 30_001, "<b>x" * 20_000 + "</i>" * 15_000,
    "<b>" * 20_000 + "<p>x" * 15_000, f"<table><tr><td>{'x' * 50_000}<td>x" + "<tr><td>x<td>x" * 5_000,
], ids=["nested tables", "open tags", "open declarations", "open quotes", "stray end tags", "deep paragraphs", "one long cell"])
def test_no_page_takes_long_or_grows(page):
    started = time.process_time()
    text = render(parse(page))
    assert time.process_time() - started < 30 and len(text) < 3 * len(page)
    assert text.count("x") == page.count("x")


def test_pages_of_a_table(spark):
    pages = spark.createDataFrame([(1, "<p>a"), (2, None), (3, ""), (1, "<p>a")], "page_id long, html string")
    assert sorted(map(tuple, extract_text(pages.selectExpr("*", "1 as text")).collect())) == [(1, "a"), (1, "a"), (2, ""), (3, "")]
    assert extract_text(pages.limit(0)).count() == 0
