"""Loading the merged warehouse, source by source, all-or-nothing.

``BuiltWarehouse`` derives every warehouse table from the raw tables in
memory (each keyed dimension is materialised once, on first use), numbering
keys as a first load does: rental rows first, then trade, then HR.

``load_warehouse`` is the production load into a ``TableStore``: for each
source it builds the dimensions (keeping stored keys of known natural keys),
then the facts against those dimensions, writes every table to a fresh
version and publishes the source's tables with one manifest.  A failing
source therefore leaves its previous rows in place, a rerun yields identical
tables, and dates written by the facts are appended to ``DimDate``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.calendar import new_dates
from ledgerloom.parallel import run_concurrently
from ledgerloom.plans import warehouse as wh
from ledgerloom.plans.load_checks import STORED_AS, store_violations
from ledgerloom.plans.staging import renter_constraint_violations
from ledgerloom.sources.storage import ALL, TableStore
from ledgerloom.sources.tables import Sources


def _distinct(df: DataFrame, col: str) -> int:
    return df.select(col).dropna().distinct().count()


class BuiltWarehouse:
    """Every warehouse table derived in memory, keyed as on a first load."""

    def __init__(self, src: Sources):
        self.src = src

    # On a first load each source's keys follow the rows of the sources
    # loaded before it, so the offsets are distinct counts of their ids.
    @cached_property
    def film_count(self) -> int:
        return _distinct(self.src.film, "film_id")

    @cached_property
    def staff_count(self) -> int:
        return _distinct(self.src.staff, "staff_id")

    @cached_property
    def renter_count(self) -> int:
        return _distinct(self.src.renter, "customer_id")

    @cached_property
    def trade_employee_count(self) -> int:
        return wh.trade_employees(self.src.order_line).count()

    # Rental source.
    @cached_property
    def dim_address(self) -> DataFrame:
        return wh.key_rows(wh.rental_addresses(self.src.address), "DimAddress")

    @cached_property
    def dim_store_dept(self) -> DataFrame:
        return wh.key_rows(wh.rental_stores(self.src.staff, self.dim_address), "DimStoreDept")

    @cached_property
    def dim_employee_staff(self) -> DataFrame:
        rows = wh.rental_staff(self.src.staff, self.dim_address, self.dim_store_dept)
        return wh.key_rows(rows, "DimEmployee")

    @cached_property
    def dim_product_film(self) -> DataFrame:
        return wh.key_rows(wh.rental_films(self.src.film), "DimProduct")

    @cached_property
    def dim_customer_renter(self) -> DataFrame:
        rows = wh.rental_customers(self.src.renter, self.src.address, self.dim_address)
        return wh.key_rows(rows, "DimCustomer")

    @cached_property
    def fact_rental(self) -> DataFrame:
        return wh.fact_rental(
            self.src.rental, self.src.payment, self.src.inventory, self.dim_customer_renter,
            self.dim_employee_staff, self.dim_store_dept, self.dim_product_film,
        )

    # Trade source.
    @cached_property
    def dim_category_trade(self) -> DataFrame:
        return wh.key_rows(wh.trade_categories(self.src.product), "DimCategory")

    @cached_property
    def dim_supplier_trade(self) -> DataFrame:
        return wh.key_rows(wh.trade_suppliers(self.src.product), "DimSupplier")

    @cached_property
    def dim_product_trade(self) -> DataFrame:
        rows = wh.trade_products(self.src.product, self.dim_category_trade, self.dim_supplier_trade)
        return wh.key_rows(rows, "DimProduct", start=self.film_count)

    @cached_property
    def dim_employee_trade(self) -> DataFrame:
        rows = wh.trade_employees(self.src.order_line)
        return wh.key_rows(rows, "DimEmployee", start=self.staff_count)

    @cached_property
    def dim_customer_trade(self) -> DataFrame:
        rows = wh.trade_customers(self.src.order_line)
        return wh.key_rows(rows, "DimCustomer", start=self.renter_count)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return wh.fact_sales(self.src.order_line, self.dim_customer_trade, self.dim_employee_trade,
                             self.dim_product_trade)

    # HR source.
    @cached_property
    def dim_department(self) -> DataFrame:
        return wh.key_rows(wh.hr_departments(self.src.hr_history), "DimDepartment")

    @cached_property
    def dim_employee_hr(self) -> DataFrame:
        start = self.staff_count + self.trade_employee_count
        return wh.key_rows(wh.hr_employees(self.src.hr_employee), "DimEmployee", start=start)

    @cached_property
    def _salary(self) -> tuple[DataFrame, DataFrame]:
        return wh.fact_salary(self.src.hr_history, self.dim_employee_hr)

    @property
    def fact_salary(self) -> DataFrame:
        return self._salary[0]

    @property
    def rejected_salary(self) -> DataFrame:
        return self._salary[1]

    @cached_property
    def fact_employee_titles(self) -> DataFrame:
        return wh.fact_employee_titles(self.src.hr_history, self.dim_employee_hr)

    @cached_property
    def fact_dept_assignment(self) -> DataFrame:
        return wh.fact_dept_assignment(self.src.hr_history, self.dim_employee_hr, self.dim_department)

    @cached_property
    def fact_dept_manager(self) -> DataFrame:
        return wh.fact_dept_manager(self.src.hr_history, self.dim_employee_hr, self.dim_department)

    def prefetch(self, *names: str) -> BuiltWarehouse:
        """Materialise the named tables, independent ones concurrently.

        Names are taken in dependency stages so no table is computed twice.
        """
        order = [
            {"film_count", "staff_count", "renter_count", "trade_employee_count"},
            {"dim_address", "dim_product_film", "dim_category_trade", "dim_supplier_trade", "dim_employee_trade",
             "dim_customer_trade", "dim_department", "dim_employee_hr"},
            {"dim_store_dept", "dim_customer_renter", "dim_product_trade"},
            {"dim_employee_staff"},
        ]
        wanted = set(names)
        counts_needed = {
            "dim_product_trade": {"film_count"},
            "dim_employee_trade": {"staff_count"},
            "dim_customer_trade": {"renter_count"},
            "dim_employee_hr": {"staff_count", "trade_employee_count"},
        }
        for n in list(wanted):
            wanted |= counts_needed.get(n, set())
        for stage in order:
            todo = {n: (lambda n=n: getattr(self, n)) for n in stage & wanted}
            if todo:
                run_concurrently(todo)
        return self

    # Conformed views.
    @property
    def dim_customer(self) -> DataFrame:
        return wh.merge_sources([self.dim_customer_renter, self.dim_customer_trade], wh.DIM_CUSTOMER)

    @property
    def dim_employee(self) -> DataFrame:
        return wh.merge_sources([self.dim_employee_staff, self.dim_employee_trade, self.dim_employee_hr],
                                wh.DIM_EMPLOYEE)

    @property
    def dim_product(self) -> DataFrame:
        return wh.merge_sources([self.dim_product_film, self.dim_product_trade], wh.DIM_PRODUCT)

    @cached_property
    def dim_date(self) -> DataFrame:
        dates = wh.written_dates_from_sources(self.src.rental, self.src.order_line, self.src.hr_employee,
                                              self.src.hr_history)
        return wh.date_dimension(dates)


# Load name -> (warehouse table, source system), in load order per source.
LOADS: dict[str, list[tuple[str, str]]] = {
    wh.SAKILA: [
        ("dim_address", "DimAddress"), ("dim_store_dept", "DimStoreDept"), ("dim_employee_staff", "DimEmployee"),
        ("dim_product_film", "DimProduct"), ("dim_customer_renter", "DimCustomer"), ("fact_rental", "FactRental"),
    ],
    wh.NORTHWIND: [
        ("dim_category_trade", "DimCategory"), ("dim_supplier_trade", "DimSupplier"),
        ("dim_product_trade", "DimProduct"), ("dim_employee_trade", "DimEmployee"),
        ("dim_customer_trade", "DimCustomer"), ("fact_sales", "FactSales"),
    ],
    wh.EMPLOYEES: [
        ("dim_department", "DimDepartment"), ("dim_employee_hr", "DimEmployee"), ("fact_salary", "FactSalary"),
        ("fact_employee_titles", "FactEmployeeTitles"), ("fact_dept_assignment", "FactDeptAssignment"),
        ("fact_dept_manager", "FactDeptManager"),
    ],
}
SOURCE_ORDER = [wh.SAKILA, wh.NORTHWIND, wh.EMPLOYEES]


def _schema_of(table: str):
    if table in wh.DIMENSIONS:
        return wh.DIMENSIONS[table][0]
    if table == "DimDate":
        return wh.DIM_DATE
    return wh.FACTS[table]


class Warehouse:
    """The stored warehouse: current rows of each table across sources."""

    def __init__(self, store: TableStore):
        self.store = store

    def table(self, name: str) -> DataFrame:
        return self.store.read(name, _schema_of(name))

    def stored_or_none(self, name: str) -> DataFrame | None:
        return self.store.read(name, _schema_of(name)) if self.store.exists(name) else None


def _load_source(source: str, src: Sources, store: TableStore) -> dict[str, str]:
    """Build and write (unpublished) every table of one source; return versions.

    Tables are built in stages; the tables of one stage depend only on earlier
    stages, so their jobs are submitted concurrently.
    """
    spark = src.spark
    written: dict[str, str] = {}
    current = Warehouse(store)

    def stored(table: str) -> DataFrame | None:
        return current.stored_or_none(table)

    def staged(table: str) -> DataFrame:
        # A table written earlier in this source's load, not yet published.
        return spark.read.schema(_schema_of(table)).parquet(written[table])

    def dim(table: str, rows: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
        return lambda: wh.key_rows(rows(), table, stored=stored(table))

    if source == wh.SAKILA:
        # Visible at once, so that they can be read even if the load then fails.
        store.replace(renter_constraint_violations(src.renter, src.address), "RenterViolations", source)
        stages = [
            {"DimAddress": dim("DimAddress", lambda: wh.rental_addresses(src.address)),
             "DimProduct": dim("DimProduct", lambda: wh.rental_films(src.film))},
            {"DimStoreDept": dim("DimStoreDept", lambda: wh.rental_stores(src.staff, staged("DimAddress"))),
             "DimCustomer": dim("DimCustomer", lambda: wh.rental_customers(src.renter, src.address,
                                                                          staged("DimAddress")))},
            {"DimEmployee": dim("DimEmployee", lambda: wh.rental_staff(src.staff, staged("DimAddress"),
                                                                      staged("DimStoreDept")))},
            {"FactRental": lambda: wh.fact_rental(src.rental, src.payment, src.inventory, staged("DimCustomer"),
                                                  staged("DimEmployee"), staged("DimStoreDept"),
                                                  staged("DimProduct"))},
        ]
    elif source == wh.NORTHWIND:
        stages = [
            {"DimCategory": dim("DimCategory", lambda: wh.trade_categories(src.product)),
             "DimSupplier": dim("DimSupplier", lambda: wh.trade_suppliers(src.product)),
             "DimEmployee": dim("DimEmployee", lambda: wh.trade_employees(src.order_line)),
             "DimCustomer": dim("DimCustomer", lambda: wh.trade_customers(src.order_line))},
            {"DimProduct": dim("DimProduct", lambda: wh.trade_products(src.product, staged("DimCategory"),
                                                                      staged("DimSupplier")))},
            {"FactSales": lambda: wh.fact_sales(src.order_line, staged("DimCustomer"), staged("DimEmployee"),
                                                staged("DimProduct"))},
        ]
    elif source == wh.EMPLOYEES:
        def salary() -> DataFrame:
            loaded, rejected = wh.fact_salary(src.hr_history, staged("DimEmployee"))
            written["RejectedSalary"] = store.write_version(rejected, "RejectedSalary", source)
            return loaded

        stages = [
            {"DimDepartment": dim("DimDepartment", lambda: wh.hr_departments(src.hr_history)),
             "DimEmployee": dim("DimEmployee", lambda: wh.hr_employees(src.hr_employee))},
            {"FactSalary": salary,
             "FactEmployeeTitles": lambda: wh.fact_employee_titles(src.hr_history, staged("DimEmployee")),
             "FactDeptAssignment": lambda: wh.fact_dept_assignment(src.hr_history, staged("DimEmployee"),
                                                                   staged("DimDepartment")),
             "FactDeptManager": lambda: wh.fact_dept_manager(src.hr_history, staged("DimEmployee"),
                                                             staged("DimDepartment"))},
        ]
    else:
        raise ValueError(f"unknown source system {source!r}")

    try:
        for stage in stages:
            tasks = {t: (lambda t=t, build=build: store.write_version(build(), t, source)) for t, build in stage.items()}
            written.update(run_concurrently(tasks))
    finally:  # also if a later table failed, to show what may be wrong with it
        store_violations(store, {t: staged(t) for t in written if t in STORED_AS}, source)
    return written


@dataclass
class WarehouseLoad:
    warehouse: Warehouse
    counts: DataFrame


def extend_date_dimension(store: TableStore, tables: dict[str, DataFrame]) -> None:
    """Append to DimDate every written date it does not hold yet."""
    existing = store.read("DimDate", wh.DIM_DATE) if store.exists("DimDate") else None
    missing = new_dates(existing, wh.written_dates(tables))
    store.append(wh.date_dimension(missing), "DimDate", ALL)


def load_warehouse(
    spark: SparkSession,
    src: Sources,
    store: TableStore,
    sources: list[str] | None = None,
    on_source_error: Callable[[str, Exception], None] | None = None,
) -> WarehouseLoad:
    """Load each source (dimensions before facts) and publish it atomically.

    Rows that violate a declared constraint are stored before that, in
    ``Constraint_Violations``.

    A source that fails keeps its previous rows; by default the error is
    raised after the remaining sources have loaded.
    """
    errors: list[tuple[str, Exception]] = []
    for source in sources or SOURCE_ORDER:
        try:
            written = _load_source(source, src, store)
            # Dates first, so that no published fact ever lacks its date.
            extend_date_dimension(store, {t: spark.read.schema(_schema_of(t)).parquet(p)
                                          for t, p in written.items() if t in wh.WRITTEN_DATE_KEYS})
            store.publish(source, replace=written)
        except Exception as exc:  # keep the other sources loading
            if on_source_error:
                on_source_error(source, exc)
            errors.append((source, exc))
    if errors and on_source_error is None:
        source, exc = errors[0]
        raise RuntimeError(f"warehouse load of {source} failed; its previous rows are kept") from exc
    return WarehouseLoad(Warehouse(store), warehouse_counts(Warehouse(store)))


def warehouse_counts(w: Warehouse) -> DataFrame:
    """Rows per load name and source system, plus dim_date for ALL."""
    parts = []
    for source, loads in LOADS.items():
        for name, table in loads:
            t = w.stored_or_none(table)
            if t is None:
                continue
            if "SourceSystem" in t.columns and table not in wh.FACTS:
                t = t.filter(F.col("SourceSystem") == source)
            elif table in ("FactSalary", "FactEmployeeTitles", "FactDeptAssignment", "FactDeptManager"):
                t = t.filter(F.col("SourceSystem") == source)
            parts.append(t.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(source).alias("source_system"), "row_count"))
    d = w.stored_or_none("DimDate")
    if d is not None:
        parts.append(d.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("dim_date").alias("table_name"), F.lit(ALL).alias("source_system"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
