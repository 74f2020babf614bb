"""Near duplicates, repeated passages and benchmark leaks against brute force."""

import random

import pytest
import xxhash

from ledgerloom.llm.decontaminate import find_leaks
from ledgerloom.llm.repeats import remove_repeats
from ledgerloom.llm.simhash import near_duplicates
from ledgerloom.operators.components import connected_components

DOCS = "doc_id long, text string, id string, chunk int, print int"  # the last three clash with inner names


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest(ids, linked):
    """The smallest id each id reaches, by trying all pairs."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if label[a] < label[b] and linked(a, b):
                    label[b], changed = label[a], True
    return label


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(300)]
    passage = rng.choices(words, k=60)
    rows = {}
    for i in range(60):
        own = rng.choices(words, k=rng.choice([2, 12, 13, 14, 80, 400]))
        if i % 3 == 0:
            at = rng.randint(0, 45)
            own[5:5] = passage[at : at + rng.choice([12, 13, 15, 40])]
        if i % 7 == 0 and i:
            own = (rows[i - 7] or "").split()
            own[len(own) // 2 :][:1] = ["changed"]
        if i % 5 == 0:
            own += ["ha"] * rng.choice([5, 20, 40])
        rows[i] = rng.choice([" ", "\n", "\t "]).join(own)
    rows |= {100: None, 101: "", 102: " \n", 103: "one", 104: "ONE", 105: "é\u00a0ü \u2003x", 106: "a\x0bb\x0cc\x1fd",
             107: rows[3], 108: rows[3], 109: "Word " * 30_000}
    return rows


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in texts.items()], DOCS)


def test_near_duplicates_equal_all_pairs(spark, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    want = smallest(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(table(spark, texts)).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in texts}
    assert want[108] == want[3] and len(set(want.values())) > 10


def test_near_duplicates_of_repeated_and_no_rows(spark):
    docs = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (2, "a b c d")], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates(docs).collect()] == [2, 2, 2]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_fingerprints_one_to_four_bits_apart(spark):
    """Chains of fingerprints link over steps of 3 bits, not of 4."""
    import numpy as np

    from ledgerloom.llm.simhash import links, variants

    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**63, 40).astype(np.uint64)
    near = [p ^ np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, n, replace=False).astype(np.uint64))
            for p in prints for n in (1, 2, 3, 4)]
    every = np.unique(np.concatenate((prints, near)))
    a, b = links(*variants(every), 3)
    label = {int(x): int(x) for x in every} | dict(zip(a.tolist(), b.tolist()))
    want = smallest([int(x) for x in every], lambda x, y: (x ^ y).bit_count() <= 3)
    assert label == want


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}


def test_repeats_equal_brute_force(spark, texts):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    want = {}
    for i, own in words.items():
        covered = {j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < i for j in range(k, k + 13)}
        want[i] = (b" ".join(w for j, w in enumerate(own) if j not in covered).decode(), len(own), len(covered))
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeats(table(spark, texts)).collect()}
    assert got == want
    assert 0 < sum(removed for _, _, removed in want.values())


def test_repeats_between_many_chunks(spark, monkeypatch, texts):
    from ledgerloom.llm import repeats

    docs = table(spark, texts)
    whole = {tuple(r) for r in remove_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 500)
    monkeypatch.setattr(repeats, "CHUNKS_PER_PART", 4)
    assert {tuple(r) for r in remove_repeats(docs).collect()} == whole
    assert remove_repeats(docs.limit(0)).count() == 0


def test_repeats_of_rows_without_an_id(spark, monkeypatch):
    from ledgerloom.llm import repeats

    monkeypatch.setattr(repeats, "CHUNK_BYTES", 500)
    passages = [" ".join(f"w{p}-{k}" for k in range(20)) for p in range(20)]
    rows = [(i, f"a{i} {passages[i % 20]}") for i in range(40)] + [(None, f"none {passages[0]}"), (None, None)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = rows[:20] + [(i, f"a{i}") for i in range(20, 40)] + [(None, "none"), (None, "")]
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(want, key=str)


def test_repeats_of_one_id_on_a_third_of_the_rows(spark, monkeypatch):
    from ledgerloom.llm import repeats

    monkeypatch.setattr(repeats, "CHUNK_BYTES", 2_000)
    passages = [" ".join(f"w{p}-{k}" for k in range(20)) for p in range(30)]
    long = " ".join(f"v{k}" for k in range(50_000))
    rows = [(7, f"b{p} {passage}") for p, passage in enumerate(passages)]  # one document, as they share an id
    rows += [(100 + p, f"c{p} {passage}") for p, passage in enumerate(passages)] + [(p - 40, "few words") for p in range(30)]
    rows += [(900, long), (901, "x " + long[-500:])]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = rows[:30] + [(100 + p, f"c{p}") for p in range(30)] + rows[60:91] + [(901, "x " + long[-500:].split()[0])]
    assert sorted((r.doc_id, r.text) for r in got) == sorted(want)


def test_leaks_with_one_changed_word():
    import pyarrow as pa

    from ledgerloom.llm.decontaminate import index_items, leaks_in

    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(2000)]
    items = [rng.sample(words, n) for n in (10, 12, 15, 20, 24, 40, 60, 150)]
    index = index_items(list(range(len(items))), pa.chunked_array([[" ".join(i) for i in items]]), 0.75)
    texts, want = [], []
    for n, item in enumerate(items):
        for at in range(len(item)):
            texts.append(" ".join(rng.choices(words, k=90) + item[:at] + ["changed"] + item[at + 1 :] + rng.choices(words, k=90)))
            want.append([n])
        texts.append(" ".join(item[: len(item) - max(5, len(item) // 4)]))  # the question alone is no leak
        want.append([])
    assert [[leak["item_id"] for leak in own] for own in leaks_in(pa.array(texts), index, 0.8).to_pylist()] == want


def test_leaks_are_found_and_nothing_else(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdéfgñijкl", k=rng.randint(2, 8))) for _ in range(3000)]
    items = {i: " ".join(rng.choices(words, k=rng.choice([8, 20, 40, 150]))) for i in range(80)}
    docs, want = {}, set()
    for d in range(200):
        own = rng.choices(words, k=rng.choice([5, 100, 700]))
        if d % 4 == 0:
            leaked = rng.randrange(80)
            own.insert(rng.randrange(len(own)), items[leaked].upper() + "!!")
            want.add((d, leaked))
        if d % 4 == 1:  # half an item is no leak
            half = items[d % 80].split()
            own += half[: len(half) // 2]
        docs[d] = " ".join(own)
    docs |= {900: None, 901: ""}
    items |= {900: None, 901: "", 902: "...", 903: words[0], 904: " ".join(docs[0].split()[:4])}  # too short to judge
    left = spark.createDataFrame(list(docs.items()), "doc_id long, text string").withColumnRenamed("doc_id", "leaks")
    left = left.selectExpr("leaks as doc_id", "text", "'x' as leaks", "1 as item_id")
    right = spark.createDataFrame([*items.items(), *items.items()], "item_id long, text string")
    found = find_leaks(left, right)
    assert found.columns == ["doc_id", "text", "leaks", "item_id"]
    assert {(r.doc_id, leak.item_id) for r in found.collect() for leak in r.leaks} == want
    assert found.count() == len(docs)
    assert find_leaks(left, right.limit(0)).where("size(leaks) > 0").count() == 0
    assert find_leaks(left.limit(0), right).count() == 0
