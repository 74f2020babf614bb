"""Runnable jobs: one function per query, each taking (spark, source_dir).

``source_dir`` is a folder holding one Parquet table per raw source table
(``rental.parquet``, ``payment.parquet``, ...).  Each job reads whole tables
and returns a DataFrame; jobs that write (stars, warehouse, marts, runs,
collections, streams) take an optional target folder and default to a fresh
folder under the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans import exploration as ex
from ledgerloom.plans import discovery, drift, load_checks, marts, quality, reloads, reports, staging, star_load, timelines, trends, warehouse_load
from ledgerloom.plans import stars as st
from ledgerloom.plans import warehouse as wh
from ledgerloom.plans.governance import RunLedger, governed_refresh
from ledgerloom.session import work_path
from ledgerloom.sources.documents import replicate, scan_documents
from ledgerloom.sources.storage import TableStore
from ledgerloom.sources.tables import RENTAL, SOURCE_SCHEMAS, Sources, table_path
from ledgerloom.streaming import matching, rentals

log = logging.getLogger(__name__)


# Exploratory queries.

def total_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of distinct rental customers."""
    return ex.total_customers(Sources(spark, source_dir).renter)


def total_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of distinct films in the catalogue."""
    return ex.total_films(Sources(spark, source_dir).film)


def films_per_actor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct films credited to each actor, highest first."""
    return ex.films_per_actor(Sources(spark, source_dir).film_actor)


def customers_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rental customers per country of their address, highest first."""
    s = Sources(spark, source_dir)
    return ex.customers_per_country(s.renter, s.address)


def store_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store with its address, district, city and country."""
    s = Sources(spark, source_dir)
    return ex.store_locations(s.staff, s.address)


def sales_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments per store that owns the rented copy, highest first."""
    s = Sources(spark, source_dir)
    return ex.sales_per_store(s.payment, s.rental, s.inventory, s.staff)


def rental_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last rental times."""
    return ex.rental_period(Sources(spark, source_dir).rental)


def rentals_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct rentals per calendar month, in date order."""
    return ex.rentals_per_month(Sources(spark, source_dir).rental)


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact sum of all distinct payments."""
    return ex.total_revenue(Sources(spark, source_dir).payment)


def revenue_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments per film category (a film in two categories counts in both)."""
    s = Sources(spark, source_dir)
    return ex.revenue_per_category(s.payment, s.rental, s.inventory, s.film)


def actor_category_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films per actor name and category; namesakes merge."""
    s = Sources(spark, source_dir)
    return ex.actor_category_counts(s.film_actor, s.film)


def approx_renters_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct renters per rental month (HyperLogLog++, 1% RSD)."""
    return ex.approx_renters_per_month(Sources(spark, source_dir).rental)


# Star schemas.

def _star_dims(spark: SparkSession, source_dir: str):
    return star_load.star_dims_from_sources(Sources(spark, source_dir))


def star_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star date dimension: payment dates plus the bridge date."""
    return st.star_dim_date(Sources(spark, source_dir).payment)


def star_dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star store dimension with address, city and country."""
    s = Sources(spark, source_dir)
    return st.star_dim_store(s.staff, s.address)


def star_dim_store_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second store dimension (city and country) for the film-rental fact."""
    s = Sources(spark, source_dir)
    return st.star_dim_store_rentals(s.staff, s.address)


def star_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star customer dimension from each renter's latest version."""
    return st.star_dim_customer(Sources(spark, source_dir).renter)


def star_dim_film(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star film dimension with title, year and rating."""
    return st.star_dim_film(Sources(spark, source_dir).film)


def star_dim_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory dimension keeping each copy's film and store ids."""
    return st.star_dim_inventory(Sources(spark, source_dir).inventory)


def star_dim_actor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actor dimension from film credits."""
    return st.star_dim_actor(Sources(spark, source_dir).film_actor)


def star_dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category dimension from the category names films list."""
    return st.star_dim_category(Sources(spark, source_dir).film)


def star_dim_film_actor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second film dimension (no rating) for the actor-category fact."""
    return st.star_dim_film_actor(Sources(spark, source_dir).film)


def fact_store_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store revenue fact: payments whose store, customer and date resolve.

    How many do not is logged."""
    s = Sources(spark, source_dir)
    resolved = st.store_revenue_resolved(s.payment, s.staff, _star_dims(spark, source_dir))
    missed = resolved.where("DateKey IS NULL OR StoreKey IS NULL OR CustomerKey IS NULL").count()
    if missed:
        log.warning("fact_store_revenue: %d payments miss a store, customer or date", missed)
    return st.fact_store_revenue(resolved)


def fact_film_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Film rentals fact: one row per payment reaching a rental, copy and film.

    Fails if such a copy names an unknown store."""
    s = Sources(spark, source_dir)
    return st.fact_film_rentals(st.film_rentals_resolved(s.payment, s.rental, _star_dims(spark, source_dir)))


def fact_actor_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Factless actor-category bridge: every category and actor pair per film."""
    s = Sources(spark, source_dir)
    return st.fact_actor_category(s.film, s.film_actor, _star_dims(spark, source_dir))


def build_star_schema(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild all twelve star tables under ``target``; rows per table."""
    store = TableStore(spark, target or work_path(spark, "stars"))
    return star_load.build_star_schema(spark, Sources(spark, source_dir), store).counts


# Merged warehouse: each load, derived in memory as a first load numbers it.

def _wh(spark: SparkSession, source_dir: str):
    return warehouse_load.BuiltWarehouse(Sources(spark, source_dir))


def dim_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse address rows loaded from the rental source."""
    return _wh(spark, source_dir).dim_address


def dim_store_dept(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rental stores as organisation units."""
    return _wh(spark, source_dir).dim_store_dept


def dim_employee_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rental staff rows of the conformed employee dimension."""
    return _wh(spark, source_dir).dim_employee_staff


def dim_product_film(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films as products of type FILM."""
    return _wh(spark, source_dir).dim_product_film


def dim_customer_renter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renters as private (B2C) customers."""
    return _wh(spark, source_dir).dim_customer_renter


def fact_rental(spark: SparkSession, source_dir: str) -> DataFrame:
    """One warehouse row per rental with its payments' total."""
    return _wh(spark, source_dir).fact_rental


def dim_category_trade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade product categories."""
    return _wh(spark, source_dir).dim_category_trade


def dim_supplier_trade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade suppliers with their inline address and phone."""
    return _wh(spark, source_dir).dim_supplier_trade


def dim_product_trade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade products with category and supplier keys, price and flag."""
    return _wh(spark, source_dir).dim_product_trade


def dim_employee_trade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade employees of the conformed employee dimension."""
    return _wh(spark, source_dir).dim_employee_trade


def dim_customer_trade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade customers as business (B2B) customers."""
    return _wh(spark, source_dir).dim_customer_trade


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """One sales fact row per distinct trade order line with a header."""
    return _wh(spark, source_dir).fact_sales


def dim_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """HR departments."""
    return _wh(spark, source_dir).dim_department


def dim_employee_hr(spark: SparkSession, source_dir: str) -> DataFrame:
    """HR employees, valid from their hire date."""
    return _wh(spark, source_dir).dim_employee_hr


def fact_salary(spark: SparkSession, source_dir: str) -> DataFrame:
    """HR salary periods of known employees with an amount."""
    return _wh(spark, source_dir).fact_salary


def fact_employee_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """HR title periods of known employees."""
    return _wh(spark, source_dir).fact_employee_titles


def fact_dept_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """HR department assignments of known employees and departments."""
    return _wh(spark, source_dir).fact_dept_assignment


def fact_dept_manager(spark: SparkSession, source_dir: str) -> DataFrame:
    """HR department manager periods of known employees and departments."""
    return _wh(spark, source_dir).fact_dept_manager


def dim_date_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse date dimension of every date key the loads write."""
    return _wh(spark, source_dir).dim_date


def normalize_hr_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """HR employees with text birth and hire dates read as dates."""
    return wh.normalize_hr_dates(Sources(spark, source_dir).hr_employee)


def load_warehouse(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load all three sources into the warehouse at ``target``; rows per table and source."""
    store = TableStore(spark, target or work_path(spark, "warehouse"))
    return warehouse_load.load_warehouse(spark, Sources(spark, source_dir), store).counts


def warehouse_constraint_violations(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Violations of every declared constraint in the rows a warehouse load would write.

    The violating rows and the counts are stored under ``target``."""
    w = _wh(spark, source_dir).prefetch(*[d for deps in _NEEDS.values() for d in deps if d != "dim_supplier_trade"])
    tables = {name: getattr(w, name) for name in load_checks.DECLARED}
    return load_checks.check_constraints(TableStore(spark, target or work_path(spark, "checks")), tables)


def odd_rows_warehouse(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load the warehouse and account for the source rows of every load."""
    return load_checks.account_for_rows(spark, Sources(spark, source_dir), load_warehouse(spark, source_dir, target))


def warehouse_reload_keys(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Surrogate keys of today's customers, products and employees, given the
    keys of earlier loads (table ``stored_key``, and those stored at ``target``)."""
    store = TableStore(spark, target or work_path(spark, "keys"))
    earlier = spark.read.parquet(table_path(source_dir, "stored_key"))
    return reloads.reload_stored_keys(store, reloads.delivered_members(Sources(spark, source_dir)), earlier)


def renter_history_dimension(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Every version of every renter, with the days between which it held.

    Stored under ``target`` with the dates it names."""
    store = TableStore(spark, target or work_path(spark, "renter-history"))
    store.replace(reloads.renter_history(Sources(spark, source_dir).renter), "DimCustomerHistory", wh.SAKILA)
    history = store.read("DimCustomerHistory")
    warehouse_load.extend_date_dimension(store, {"DimCustomerHistory": history})
    return history


def rental_renter_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rental with the renter version that was valid on its day."""
    s = Sources(spark, source_dir)
    return timelines.rental_renter_versions(s.rental, reloads.renter_history(s.renter))


# Marts.

# Keyed dimensions each warehouse table needs, for concurrent prefetching.
_NEEDS = {
    "DimCustomer": ("dim_customer_renter", "dim_customer_trade"),
    "DimAddress": ("dim_address",),
    "DimProduct": ("dim_product_film", "dim_product_trade"),
    "DimSupplier": ("dim_supplier_trade",),
    "DimCategory": ("dim_category_trade",),
    "DimEmployee": ("dim_employee_staff", "dim_employee_trade", "dim_employee_hr"),
    "DimDate": (),
    "FactSales": ("dim_customer_trade", "dim_employee_trade", "dim_product_trade"),
    "FactSalary": ("dim_employee_hr",),
    "FactRental": ("dim_customer_renter", "dim_employee_staff", "dim_store_dept", "dim_product_film"),
}


def _warehouse_views(spark: SparkSession, source_dir: str,
                     names: set[str] | None = None) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the warehouse tables the rules read, by warehouse name."""
    w = _wh(spark, source_dir)
    try:
        w.prefetch(*[d for n, deps in _NEEDS.items() if names is None or n in names for d in deps])
    except Exception as error:  # the tables that need it will raise it again
        log.warning("a warehouse table cannot be built: %s", error)
    return {
        "DimCustomer": lambda: w.dim_customer,
        "DimAddress": lambda: w.dim_address,
        "DimProduct": lambda: w.dim_product,
        "DimSupplier": lambda: w.dim_supplier_trade,
        "DimCategory": lambda: w.dim_category_trade,
        "DimEmployee": lambda: w.dim_employee,
        "DimDate": lambda: w.dim_date,
        "FactSales": lambda: w.fact_sales,
        "FactSalary": lambda: w.fact_salary,
        "FactRental": lambda: w.fact_rental,
    }


def _warehouse_tables(spark: SparkSession, source_dir: str, names: set[str] | None = None) -> dict[str, DataFrame]:
    views = _warehouse_views(spark, source_dir, names)
    return {n: build() for n, build in views.items() if names is None or n in names}


def _stored(spark: SparkSession, mart: DataFrame, name: str, target: str | None) -> DataFrame:
    """The mart, overwriting table ``name`` under ``target`` if one is given."""
    if target is None:
        return mart
    store = TableStore(spark, target)
    store.replace(mart, name)
    return store.read(name)


def _sales_mart(spark: SparkSession, source_dir: str, mode: str) -> DataFrame:
    """Only the product key is looked up; dates are read off their keys."""
    w = _wh(spark, source_dir).prefetch(*_NEEDS["DimProduct"])
    sales = wh.with_product_key(wh.sales_lines(Sources(spark, source_dir).order_line), w.dim_product_trade)
    return marts.sales_monthly(sales, None, w.dim_product_trade, mode)


def _finance_facts(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Sales and salaries without any key lookup: monthly sums need none."""
    s = Sources(spark, source_dir)
    return wh.sales_lines(s.order_line), wh.salary_lines(s.hr_history, s.hr_employee)


def _finance_mart(spark: SparkSession, source_dir: str, mode: str) -> DataFrame:
    return marts.finance_monthly(*_finance_facts(spark, source_dir), None, mode)


def sales_monthly_rate(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Monthly sales mart, revenue net of fractional discounts."""
    return _stored(spark, _sales_mart(spark, source_dir, "rate"), "FactSalesMonthly", target)


def sales_monthly_amount(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Monthly sales mart, discount taken as an amount per line."""
    return _stored(spark, _sales_mart(spark, source_dir, "amount"), "FactSalesMonthly", target)


def sales_monthly_gross(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Monthly sales mart, gross revenue."""
    return _stored(spark, _sales_mart(spark, source_dir, "gross"), "FactSalesMonthly", target)


def finance_monthly_rate(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Monthly revenue, payroll and profit (fractional discounts)."""
    return _stored(spark, _finance_mart(spark, source_dir, "rate"), "FactFinanceMonthly", target)


def finance_monthly_amount(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Monthly revenue, payroll and profit (amount discounts)."""
    return _stored(spark, _finance_mart(spark, source_dir, "amount"), "FactFinanceMonthly", target)


def finance_calendar(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Zero-filled monthly gross revenue and payroll over the date dimension."""
    mart = marts.finance_calendar(*_finance_facts(spark, source_dir), _wh(spark, source_dir).dim_date)
    return _stored(spark, mart, "FactFinanceMonthly", target)


def mart_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the two governed marts and their total."""
    return marts.mart_row_counts(_sales_mart(spark, source_dir, "amount"), _finance_mart(spark, source_dir, "amount"))


def mart_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """First ten rows of the monthly sales mart."""
    return marts.mart_preview(sales_monthly_rate(spark, source_dir))


def finance_mart_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """First ten months of the monthly finance mart."""
    return marts.mart_preview(finance_monthly_rate(spark, source_dir))


# Reports.

def sales_dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade sales by year, category and supplier country, with every subtotal."""
    w = _wh(spark, source_dir).prefetch("dim_product_trade", "dim_category_trade", "dim_supplier_trade")
    sales = wh.with_product_key(wh.sales_lines(Sources(spark, source_dir).order_line), w.dim_product_trade)
    return reports.sales_cube(sales, w.dim_product_trade, w.dim_category_trade, w.dim_supplier_trade)


def department_payroll_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount and yearly payroll of every department at each month's end."""
    s = Sources(spark, source_dir)
    return reports.department_payroll(s.hr_history, s.hr_employee)


def executive_kpi_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by month, year to date and a year before, for each business and both."""
    s = Sources(spark, source_dir)
    return trends.executive_kpis(s.payment, wh.sales_lines(s.order_line))


def renter_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renters who come back in each month after their first, and what they pay."""
    s = Sources(spark, source_dir)
    return trends.renter_cohorts(s.rental, s.payment)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of trade products that share orders, against chance."""
    return trends.bought_together(Sources(spark, source_dir).order_line)


def load_drift(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """How far each month's delivery differs from all earlier ones, from
    sketches of the loads that are kept at ``target``."""
    s, store = Sources(spark, source_dir), TableStore(spark, target or work_path(spark, "drift"))
    drift.store_sketches(store, drift.load_values(s.rental, s.payment))
    return drift.drift_between_loads(store)


def discover_keys_and_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """The keys of the raw tables, the references between them, and how many lead nowhere."""
    s = Sources(spark, source_dir)
    tables = {name: s.table(name) for name in SOURCE_SCHEMAS}
    return discovery.keys_and_references({**tables, "renter": staging.latest_renter_version(s.renter)})


def employee_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee's title, salary and department from day to day."""
    s = Sources(spark, source_dir)
    return timelines.employee_timeline(s.hr_history, s.hr_employee)


def rule_results_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each governed run's rule counts side by side, with the rules that got worse."""
    return reports.rule_results_history(spark.read.parquet(table_path(source_dir, "rule_result")))


# Quality rules and governance.

def _rule(spark: SparkSession, source_dir: str, name: str, views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run one rule over the warehouse tables it reads, or over ``views``
    where the rule needs no looked-up keys."""
    rule = quality.rule_by_name(name)
    quality.register_views(views or _warehouse_tables(spark, source_dir, quality.views_read_by(rule.logic)))
    return quality.rule_result(spark, rule)


def rule_customer_address_exists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure count of one quality rule over the warehouse."""
    return _rule(spark, source_dir, "Customer_Address_Exists")


def rule_product_supplier_exists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure count of one quality rule over the warehouse."""
    return _rule(spark, source_dir, "Product_Supplier_Exists")


def rule_product_category_exists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure count of one quality rule over the warehouse."""
    return _rule(spark, source_dir, "Product_Category_Exists")


def rule_factsales_dimension_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure count of one quality rule over the warehouse."""
    return _rule(spark, source_dir, "FactSales_Dimension_Integrity")


def rule_factsales_positive_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure count of one quality rule over the warehouse."""
    return _rule(spark, source_dir, "FactSales_Positive_Values", {"FactSales": _finance_facts(spark, source_dir)[0]})


def rule_factsalary_valid_daterange(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure count of one quality rule over the warehouse."""
    return _rule(spark, source_dir, "FactSalary_Valid_DateRange", {"FactSalary": _finance_facts(spark, source_dir)[1]})


def rule_employee_address_exists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure count of one quality rule over the warehouse."""
    return _rule(spark, source_dir, "Employee_Address_Exists")


def rule_customer_email_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure count of one quality rule over the warehouse."""
    return _rule(spark, source_dir, "Customer_Email_Format")


def rule_employeekey_no_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure count of one quality rule over the warehouse."""
    return _rule(spark, source_dir, "EmployeeKey_No_Duplicates")


def rule_customer_sourcesystem_valid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure count of one quality rule over the warehouse."""
    return _rule(spark, source_dir, "Customer_SourceSystem_Valid")


def rule_product_supplier_source_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure count of one quality rule over the warehouse."""
    return _rule(spark, source_dir, "Product_Supplier_Source_Match")


def rule_factrental_valid_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure count of one quality rule over the warehouse."""
    dates = wh.rental_dates(Sources(spark, source_dir).rental)
    return _rule(spark, source_dir, "FactRental_Valid_Dates", {"FactRental": dates})


def run_quality_rules(spark: SparkSession, source_dir: str, run_id: int = 1, target: str | None = None) -> DataFrame:
    """Run all active rules for run ``run_id``; append and return the results.

    A source table that cannot be read costs only the rules that need it."""
    store = TableStore(spark, target or work_path(spark, "quality"))
    views = _warehouse_views(spark, source_dir)
    derive_sales = views["FactSales"]
    views["FactSales"] = lambda: derive_sales().checkpoint()  # two rules read it
    quality.register_buildable(spark, views)
    results = quality.run_rules(spark, quality.rule_catalogue(spark), run_id)
    store.append(results, "Validation_Results")
    return store.read("Validation_Results", quality.RESULTS_SCHEMA).filter(f"Run_ID = {int(run_id)}")


def summarize_rule_results(spark: SparkSession, source_dir: str, run_id: int = 1) -> DataFrame:
    """Totals, status and note of one run's rule results."""
    catalogue = quality.rule_catalogue(spark)
    return quality.summarize_results(run_quality_rules(spark, source_dir, run_id), catalogue)


def quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows checked, passed and failed for every quality rule and source system."""
    tables = _warehouse_tables(spark, source_dir)
    # The rules on facts other than sales compare columns of the source rows.
    s = Sources(spark, source_dir)
    salaries = wh.salary_lines(s.hr_history, s.hr_employee).withColumn("SourceSystem", F.lit(wh.EMPLOYEES))
    return quality.scorecard({**tables, "FactSalary": salaries, "FactRental": wh.rental_dates(s.rental)})


def governed_mart_refresh(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load the warehouse at ``target``, then run one governed mart refresh."""
    store = TableStore(spark, target or work_path(spark, "governed"))
    names = ("DimCustomer", "DimAddress", "DimProduct", "DimSupplier", "DimCategory", "DimEmployee", "DimDate",
             "FactSales", "FactSalary", "FactRental")

    def tables() -> dict[str, DataFrame]:
        warehouse = warehouse_load.load_warehouse(spark, Sources(spark, source_dir), store).warehouse
        return {n: warehouse.table(n) for n in names}

    return governed_refresh(spark, tables, store)


def etl_run_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The run ledger after a governed refresh: one row per run."""
    store = TableStore(spark, target or work_path(spark, "runs"))
    governed_mart_refresh(spark, source_dir, target=store.root)
    return RunLedger(store).history()


# Staging and source-level jobs.

def stage_collections(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Copy every raw table into a JSON-lines collection under ``target``."""
    return staging.stage_report(spark, replicate(spark, source_dir, target or work_path(spark, "collections")))


def quarantine_incomplete_rentals(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Complete rentals read back from the staged collection; others quarantined.

    The rental collection is staged, read with the declared schema, and rows
    missing a required field are written aside with the field's name."""
    root = target or work_path(spark, "rental-quarantine")
    replicate(spark, source_dir, f"{root}/collections", tables=["rental"])
    docs = scan_documents(spark, f"{root}/collections/rental", RENTAL)
    complete, quarantined = staging.split_incomplete(docs)
    TableStore(spark, root).replace(quarantined, "rental_quarantine")
    return complete


def latest_renter_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each renter's most recently updated row."""
    return staging.latest_renter_version(Sources(spark, source_dir).renter)


def renter_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense surrogate keys for renter ids on a first load."""
    return staging.renter_surrogate_keys(Sources(spark, source_dir).renter)


def continue_renter_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renter keys on a reload: stored keys kept, new ids numbered after them."""
    return staging.continue_renter_keys(Sources(spark, source_dir).renter)


def renter_constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every key, NOT NULL, length and foreign-key violation of renters."""
    s = Sources(spark, source_dir)
    return staging.renter_constraint_violations(s.renter, s.address)


def capped_hr_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """At most 1,000 HR employees, lowest employee numbers first."""
    return staging.capped_extract(Sources(spark, source_dir).hr_employee, "emp_no", 1000)


def ensure_date_dimension(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Extend the date dimension at ``target`` with every source event date."""
    s = Sources(spark, source_dir)
    store = TableStore(spark, target or work_path(spark, "dates"))
    return staging.ensure_date_dimension(store, wh.source_event_dates(s.rental, s.payment, s.order_line, s.hr_history))


def replace_source_rows(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Replace the rental source's customer rows; the trade rows stay untouched.

    The customer dimension is loaded from both sources, then the rental
    source's rows are replaced with a fresh load."""
    w = _wh(spark, source_dir)
    store = TableStore(spark, target or work_path(spark, "customers"))
    store.replace(w.dim_customer_renter, "DimCustomer", wh.SAKILA)
    store.replace(w.dim_customer_trade, "DimCustomer", wh.NORTHWIND)
    return staging.replace_source_rows(store, "DimCustomer", wh.SAKILA, w.dim_customer_renter)


# Streams.

def rental_stream_ingest(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Ingest delivered rentals as a stream into a deduplicated table.

    Run again with the same ``target``, it takes in only files it has not seen."""
    root = target or work_path(spark, "rental-stream")
    # The pattern finds the table whether it is one file or a folder of files.
    delivered = f"{table_path(source_dir, 'rental')}*"
    rentals.ingest_rentals(spark, delivered, f"{root}/rental", f"{root}/progress").awaitTermination()
    return rentals.read_ingested_rentals(spark, f"{root}/rental")


def payment_stream_monthly_revenue(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Monthly rental revenue, kept up to date from the stream of payments."""
    root = target or work_path(spark, "payment-stream")
    store = TableStore(spark, f"{root}/tables")
    delivered = f"{table_path(source_dir, 'payment')}*"
    rentals.stream_monthly_revenue(spark, delivered, store, f"{root}/progress").awaitTermination()
    return rentals.read_monthly_revenue(store)


def rental_payment_stream_match(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Rentals matched with their payments as both arrive, with what stays unmatched."""
    delivered = (f"{table_path(source_dir, name)}*" for name in ("rental", "payment"))
    return matching.match_whole_tables(spark, *delivered, target or work_path(spark, "payment-match"))
