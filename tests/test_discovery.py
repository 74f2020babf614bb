"""Fields, keys and references that nobody declared, on rows that are made up
for the tests."""

import itertools
import json
import random

from pyspark.sql import functions as F

from ledgerloom.plans import discovery

from .conftest import rows


def test_every_field_is_found_with_all_its_types(spark, scratch):
    documents = [
        {"a": 1, "b": None, "c": {"d": "x", "e": [1, "two", 3, None, [4]]}}, {"a": "1", "c": {"D": 2.5}}, {"a": True, "c": []},
        {"a": 12345678901234567890123, "deep": {"in": {"a": [{"list": [{"of": "objects"}]}, {"list": 1}]}}}, {}, {"a": 1},
    ]
    spark.sparkContext.parallelize([json.dumps(d) for d in documents], 3).map(lambda d: (d,)).toDF("value string").write.text(scratch)
    found = {}

    def walk(number, path, value):
        kind = {bool: "boolean", str: "string", dict: "object", list: "array", type(None): "null"}.get(type(value), "number")
        found.setdefault(("t", path, kind), set()).add(number)
        for key, inner in value.items() if kind == "object" else [("[]", v) for v in value] if kind == "array" else []:
            walk(number, f"{path}[]" if kind == "array" else f"{path}.{key}", inner)

    for number, document in enumerate(documents):
        for key, value in document.items():
            walk(number, key, value)
    got = discovery.field_types({"t": discovery.read_undeclared(spark, scratch)})
    assert rows(got) == sorted(((*k, len(v)) for k, v in found.items()), key=repr)


def test_deep_documents_are_read_no_more_often_than_flat_ones(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    texts = spark.createDataFrame([('{"a": {"b": {"c": [1, {"d": {"e": 2}}]}}}',)] * 5, "text string").mapInArrow(counted, "text string")
    found = discovery.field_types({"t": texts.select(F.parse_json("text").alias("document"))}).collect()
    assert {(r.field_path, r.documents) for r in found} >= {("a.b.c[]", 5), ("a.b.c[].d.e", 5)}
    assert read.value == 10  # once to count the fields, once to keep what is inside them


def test_keys_are_the_smallest_sets_that_tell_rows_apart(spark):
    rng = random.Random(2)
    table = sorted({(a, b, a + b if a < 4 else rng.randint(0, 9), rng.randint(0, 2)) for a in range(6) for b in range(5)})
    columns = ["w", "x", "y", "z"]

    def unique(places):
        return len({tuple(r[p] for p in places) for r in table}) == len(table)

    sets = [s for n in range(1, 5) for s in itertools.combinations(range(4), n) if unique(s)]
    smallest = {tuple(columns[p] for p in s) for s in sets if not any(set(t) < set(s) for t in sets)}
    frame = spark.createDataFrame([(*r, None) for r in table], "w long, x long, y long, z long, empty long")
    assert set(discovery.minimal_keys(frame)) == smallest and len(smallest) > 0
    assert set(discovery.minimal_keys(frame.union(frame.where("w < 3")))) == smallest  # repeats don't count


def test_references_follow_the_names_of_keys(spark):
    people = spark.createDataFrame([(1, "a"), (2, "a"), (2, "a"), (3, "b")], "person_id long, name string")
    pets = spark.createDataFrame([(7, 1, 2), (8, 9, None), (9, 9, 2), (9, 9, 2)], "pet_id long, person_id long, old_person_id long")
    got = {r[:5] for r in rows(discovery.keys_and_references({"people": people, "pets": pets}))}
    assert got == {
        ("people", "key", "person_id", None, 0), ("pets", "key", "pet_id", None, 0),
        ("pets", "reference", "person_id", "people.person_id", 2), ("pets", "reference", "old_person_id", "people.person_id", 0),
    }
