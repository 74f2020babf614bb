"""Queries without a SQL statement, checked by round trips and brute force."""

import duckdb
import pytest

from ledgerloom import jobs
from ledgerloom.plans import quality
from ledgerloom.sources.documents import scan_documents
from ledgerloom.sources.tables import SOURCE_SCHEMAS, scan_table

from .conftest import TABLES, rows


def test_collections_round_trip_exactly(spark, sf0001, scratch):
    report = {r["collection"]: (r["rows_written"], r["status"])
              for r in jobs.stage_collections(spark, sf0001, target=scratch).collect()}
    for name, schema in SOURCE_SCHEMAS.items():
        source = scan_table(spark, sf0001, name)
        assert report[name] == (source.count(), "ok")
        staged = scan_documents(spark, f"{scratch}/{name}", schema)
        assert staged.exceptAll(source).count() == 0 and source.exceptAll(staged).count() == 0, name


@pytest.fixture(scope="module")
def small_duck(sf0001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf0001}/{t}.parquet')")
    return con


RULE_SQL = {
    1: quality.RULE_CUSTOMER_ADDRESS_EXISTS_SQL, 2: quality.RULE_PRODUCT_SUPPLIER_EXISTS_SQL,
    3: quality.RULE_PRODUCT_CATEGORY_EXISTS_SQL, 4: quality.RULE_FACTSALES_DIMENSION_INTEGRITY_SQL,
    5: quality.RULE_FACTSALES_POSITIVE_VALUES_SQL, 6: quality.RULE_FACTSALARY_VALID_DATERANGE_SQL,
    7: quality.RULE_EMPLOYEE_ADDRESS_EXISTS_SQL, 8: quality.RULE_CUSTOMER_EMAIL_FORMAT_SQL,
    9: quality.RULE_EMPLOYEEKEY_NO_DUPLICATES_SQL, 10: quality.RULE_CUSTOMER_SOURCESYSTEM_VALID_SQL,
    11: quality.RULE_PRODUCT_SUPPLIER_SOURCE_MATCH_SQL, 12: quality.RULE_FACTRENTAL_VALID_DATES_SQL,
}


def test_rule_run_and_summary_by_brute_force(spark, sf0001, small_duck, scratch):
    results = jobs.run_quality_rules(spark, sf0001, run_id=42, target=scratch).collect()
    got = {r["Rule_ID"]: r["Records_Failed"] for r in results}
    expected = {rid: small_duck.execute(sql).fetchone()[0] for rid, sql in RULE_SQL.items()}
    assert got == expected
    assert {r["Run_ID"] for r in results} == {42}
    assert all(r["Records_Checked"] is None and r["Records_Passed"] is None for r in results)

    critical = {r.rule_id for r in quality.RULES if r.severity.lower() == "critical"}
    total = sum(n for n in got.values() if n > 0)
    crit = sum(n for rid, n in got.items() if n > 0 and rid in critical)
    summary = rows(jobs.summarize_rule_results(spark, sf0001))
    status = "Failed" if crit > 0 else "Success"
    note = (f"ETL completed but {crit} critical validation failures were detected." if crit
            else "ETL and validations completed successfully.")
    assert summary == [(total, crit, 0, status, note)]
