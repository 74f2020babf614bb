"""Every query with a plain-SQL statement of its result matches it (DuckDB over the same tables)."""

import duckdb
import pytest

from ledgerloom import jobs
from ledgerloom.plans import exploration as ex

from .conftest import TABLES, rows


@pytest.fixture(scope="module")
def small_duck(sf0001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf0001}/{t}.parquet')")
    return con


def test_approx_renters_within_five_percent(spark, sf001, duck):
    est = {(r["year"], r["month"]): r["renters"] for r in jobs.approx_renters_per_month(spark, sf001).collect()}
    exact = {(y, m): n for y, m, n in duck.execute(ex.EXACT_RENTERS_PER_MONTH_SQL).fetchall()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


ODD_CASES = [
    "customers_per_country", "sales_per_store", "revenue_per_category", "actor_category_counts",
    "films_per_actor", "rentals_per_month", "total_revenue", "latest_renter_version",
    "renter_constraint_violations", "quarantine_incomplete_rentals", "normalize_hr_dates", "star_dim_customer",
    "fact_store_revenue", "fact_actor_category", "dim_customer_renter", "fact_rental", "dim_customer_trade",
    "dim_employee_trade", "fact_sales", "dim_department", "fact_salary", "fact_dept_manager",
    "odd_rows_warehouse", "warehouse_constraint_violations", "renter_history_dimension",
]


@pytest.fixture(scope="module")
def odd_dir():
    import os

    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    return con
