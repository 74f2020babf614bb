"""Reloads over stored state, and the checks around a load, on small rows."""

import datetime as dt
import os

import pytest

from ledgerloom import jobs
from ledgerloom.operators.constraints import TableConstraints
from ledgerloom.plans import governance, load_checks
from ledgerloom.plans.governance import RunLedger
from ledgerloom.plans.warehouse_load import load_warehouse
from ledgerloom.sources.storage import TableStore
from ledgerloom.sources.tables import  Sources

from .conftest import rows

JAN, FEB, MAR = (dt.datetime(2024, m, 1, 9) for m in (1, 2, 3))


def test_a_second_reload_gives_out_no_new_keys(spark, sf0001, scratch):
    first = {r[:3]: r for r in rows(jobs.warehouse_reload_keys(spark, sf0001, scratch))}
    again = {r[:3]: r for r in rows(jobs.warehouse_reload_keys(spark, sf0001, scratch))}
    assert {m: r[3] for m, r in first.items()} == {m: r[3] for m, r in again.items()}
    assert any(r[4] for r in first.values()) and not any(r[4] for r in again.values())


def test_violating_rows_are_stored_with_the_check_they_fail(spark, scratch):
    table = spark.createDataFrame([(1, "é" * 3), (2, "long"), (2, None), (None, "a")], "k long, name string")
    declared = {"t": TableConstraints(["k"], ["name"], {"name": 3}), "u": TableConstraints(["k"])}
    store = TableStore(spark, scratch)
    counts = load_checks.check_constraints(store, {"t": table, "u": table.where("k = 1")}, declared)
    assert rows(counts) == [
        ("t", "k", "primary_key", 3), ("t", "name", "length", 1), ("t", "name", "not_null", 1), ("u", "k", "primary_key", 0),
    ]
    assert ("t", "name", "length", '{"k":2,"name":"long"}') in rows(store.read(load_checks.VIOLATIONS))


def test_a_load_stores_the_violations_of_its_renters(spark, sf0001, scratch):
    load_warehouse(spark, Sources(spark, sf0001), TableStore(spark, scratch), sources=["SAKILA"])
    stored = TableStore(spark, scratch).read("RenterViolations")
    assert rows(stored) == rows(jobs.renter_constraint_violations(spark, sf0001)) != []


def test_a_missing_source_table_costs_only_the_rules_that_read_it(spark, sf0001, tmp_path):
    for name in os.listdir(sf0001):
        if name != "hr_history.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    failed = {r.Rule_ID: r.Records_Failed for r in jobs.run_quality_rules(spark, str(tmp_path)).collect()}
    whole = {r.Rule_ID: r.Records_Failed for r in jobs.run_quality_rules(spark, sf0001).collect()}
    # Salaries come from the missing table, and the date dimension partly does.
    assert failed == {**whole, 4: -1, 6: -1}


def test_manifests_appear_whole_and_never_replace_another(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace(spark.range(3), "t")
    folder = f"{scratch}/_manifests/ALL"
    store.fs.create_text(f"{folder}/.000000000009.json.half", '{"t": [')
    assert TableStore(spark, scratch).read("t").count() == 3
    with pytest.raises(Exception, match="exists"):
        store.fs.create_text(f"{folder}/000000000001.json", "{}")
    assert TableStore(spark, scratch).read("t").count() == 3


def test_runs_opened_at_once_get_different_ids(spark, scratch):
    class Slow(TableStore):
        """Lets another run open between reading the last id and publishing."""

        def write_version(self, df, table, partition="ALL"):
            path = super().write_version(df, table, partition)
            if others:
                others.pop().open()
            return path

    others = []
    first, second = RunLedger(TableStore(spark, scratch)), RunLedger(TableStore(spark, scratch))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(governance, "TableStore", Slow)
        others.append(second)
        assert first.open()[0] == 2
        others.append(second)
        assert first.open()[0] == 4
    assert [r[0] for r in rows(first.history())] == [1, 2, 3, 4]


@pytest.mark.parametrize("name", ["sales_monthly_rate", "sales_monthly_gross", "finance_monthly_rate", "finance_calendar"])
def test_storing_a_mart_again_restarts_its_keys(spark, sf0001, scratch, name):
    job = getattr(jobs, name)
    first = rows(job(spark, sf0001, scratch))
    assert first == rows(job(spark, sf0001, scratch)) and sorted(r[0] for r in first) == list(range(1, len(first) + 1))
