"""Checks around a warehouse load: declared constraints before it writes, and
an account of every source row after it."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.constraints import TableConstraints
from ledgerloom.plans import warehouse as wh
from ledgerloom.sources.storage import TableStore
from ledgerloom.sources.tables import Sources

# What the warehouse tables declare; text lengths are in characters.
DECLARED = {
    "dim_address": TableConstraints(["AddressKey"], max_lengths={"AddressLine1": 100, "City": 50, "Country": 50}),
    "dim_customer": TableConstraints(["CustomerKey"], max_lengths={"FirstName": 50, "LastName": 50, "Email": 100}),
    "dim_product": TableConstraints(["ProductKey"], max_lengths={"FilmTitle": 100, "Rating": 10}),
    "dim_employee": TableConstraints(["EmployeeKey"]),
    "dim_category_trade": TableConstraints(max_lengths={"CategoryName": 50}),
    "fact_rental": TableConstraints(not_null=["RentalDateKey", "CustomerKey", "StoreDeptKey", "ProductKey"]),
    "fact_sales": TableConstraints(not_null=["OrderDateKey", "CustomerKey", "ProductKey"]),
}
# The warehouse tables that hold those rows.
STORED_AS = {
    "DimAddress": "dim_address", "DimCustomer": "dim_customer", "DimProduct": "dim_product", "DimEmployee": "dim_employee",
    "DimCategory": "dim_category_trade", "FactRental": "fact_rental", "FactSales": "fact_sales",
}
CHECK = ["table_name", "column_name", "check_name"]
VIOLATIONS, COUNTS = "Constraint_Violations", "Constraint_Counts"


def declared_checks(declared: dict[str, TableConstraints] = DECLARED) -> list[tuple[str, str, str]]:
    """(table, column, check) of every declared constraint."""
    return [
        (table, column, check)
        for table, c in declared.items()
        for check, columns in (("primary_key", c.primary_key), ("not_null", c.not_null), ("length", c.max_lengths))
        for column in columns
    ]


def violating_rows(table: str, rows: DataFrame, constraints: TableConstraints) -> DataFrame:
    """Each violating row as JSON in ``row``, once for every check it fails.

    A row violates its one-column primary key if the key is NULL or another
    row holds it too.
    """
    failed = [(c, "not_null", F.col(c).isNull()) for c in constraints.not_null]
    failed += [(c, "length", F.char_length(c) > most) for c, most in constraints.max_lengths.items()]
    json = F.to_json(F.struct("*")).alias("row")

    def named(column: str, check: str):
        return F.struct(F.lit(column).alias("column_name"), F.lit(check).alias("check_name"))

    parts = []
    if failed:
        found = F.array(*[F.when(condition, named(column, check)) for column, check, condition in failed])
        violating = rows.where(reduce(or_, [condition for _, _, condition in failed]))
        parts.append(violating.select(json, F.explode(F.array_compact(found)).alias("f")))
    for key in constraints.primary_key:
        repeated = rows.groupBy(F.col(key).alias("_key")).count().where("_key IS NULL OR count > 1")
        held = rows.join(repeated, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
        parts.append(held.select(json, named(key, "primary_key").alias("f")))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out.select(F.lit(table).alias("table_name"), "f.*", "row")


def check_constraints(
    store: TableStore, tables: dict[str, DataFrame], declared: dict[str, TableConstraints] = DECLARED
) -> DataFrame:
    """Store the violating rows and their number for every declared check;
    return the numbers, zeros included."""
    out = None
    for name, constraints in declared.items():
        rows = violating_rows(name, tables[name], constraints)
        out = rows if out is None else out.union(rows)
    store.replace(out, VIOLATIONS)
    counts = store.read(VIOLATIONS).groupBy(*CHECK).agg(F.count("*").alias("violations"))
    checks = store.spark.createDataFrame(declared_checks(declared), ", ".join(f"{c} string" for c in CHECK))
    store.replace(checks.join(counts, CHECK, "left").fillna(0, "violations"), COUNTS)
    return store.read(COUNTS)


def store_violations(store: TableStore, tables: dict[str, DataFrame], source: str) -> None:
    """Store the violating rows of one source's tables, which its load has
    prepared but not published yet.

    A key must differ from those of the other sources' stored rows too.
    """
    out = None
    for table in tables.keys() & STORED_AS.keys():
        name = STORED_AS[table]
        rows = violating_rows(name, tables[table], DECLARED[name])
        for key in DECLARED[name].primary_key:
            others = [p for part in store.partitions() if part != source for p in store.versions(table, part)]
            if others:
                held = store.spark.read.parquet(*others).select(key).distinct()
                shared = tables[table].join(held, key, "left_semi").select(F.to_json(F.struct("*")).alias("row"))
                rows = rows.union(shared.select(F.lit(name), F.lit(key), F.lit("primary_key"), "row")).distinct()
        out = rows if out is None else out.union(rows)
    if out is not None:
        store.replace(out, VIOLATIONS, source)


# The source table, and the kinds of its records, that each load draws from.
DRAWN_FROM: dict[str, tuple[str, tuple[str, ...]]] = {
    "dim_address": ("address", ()), "dim_store_dept": ("staff", ()), "dim_employee_staff": ("staff", ()),
    "dim_product_film": ("film", ()), "dim_customer_renter": ("renter", ()), "fact_rental": ("rental", ()),
    "dim_category_trade": ("product", ()), "dim_supplier_trade": ("product", ()), "dim_product_trade": ("product", ()),
    "dim_employee_trade": ("order_line", ()), "dim_customer_trade": ("order_line", ()), "fact_sales": ("order_line", ()),
    "dim_department": ("hr_history", ("dept", "manager")), "dim_employee_hr": ("hr_employee", ()),
    "fact_salary": ("hr_history", ("salary",)), "fact_employee_titles": ("hr_history", ("title",)),
    "fact_dept_assignment": ("hr_history", ("dept",)), "fact_dept_manager": ("hr_history", ("manager",)),
}


def account_for_rows(spark: SparkSession, src: Sources, loaded: DataFrame) -> DataFrame:
    """What became of the source rows of every load: repeats, rows loaded, and
    the others, which were merged by key, dropped or set aside.

    ``loaded`` holds the ``row_count`` of each load, read from the stored tables.
    """
    from ledgerloom.plans.warehouse_load import LOADS  # which itself runs the checks above

    sizes = None
    for name in sorted({table for table, _ in DRAWN_FROM.values()}):
        rows = src.table(name)
        kind = F.col("record_type") if name == "hr_history" else F.lit(None).cast("string")
        size = rows.groupBy(*rows.columns).agg(F.count("*").alias("n")).groupBy(kind.alias("kind")).agg(
            F.sum("n").alias("rows"), F.count("*").alias("different")
        ).select(F.lit(name).alias("source"), "*")
        sizes = size if sizes is None else sizes.union(size)
    system = {name: source for source, loads in LOADS.items() for name, _ in loads}
    draws = [(load, system[load], table, k) for load, (table, kinds) in DRAWN_FROM.items() for k in kinds or (None,)]
    drawn = spark.createDataFrame(draws, "table_name string, source_system string, source string, kind string")
    same = (drawn["source"] == sizes["source"]) & drawn["kind"].eqNullSafe(sizes["kind"])
    per_load = drawn.join(sizes, same, "left").groupBy("table_name", "source_system").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("source_rows"),
        F.coalesce(F.sum("different"), F.lit(0)).alias("different"),
    )
    return per_load.join(loaded.select("table_name", F.col("row_count").alias("loaded_rows")), "table_name").select(
        "table_name", "source_system", "source_rows", (F.col("source_rows") - F.col("different")).alias("repeated_rows"),
        "loaded_rows", (F.col("different") - F.col("loaded_rows")).alias("other_rows"),
    )


# Plain-SQL statements of the same results (DuckDB), for the tests.

_TABLES = {
    "dim_address": [wh.DIM_ADDRESS_SQL],
    "dim_customer": [wh.DIM_CUSTOMER_RENTER_SQL, wh.DIM_CUSTOMER_TRADE_SQL],
    "dim_product": [wh.DIM_PRODUCT_FILM_SQL, wh.DIM_PRODUCT_TRADE_SQL],
    "dim_employee": [wh.DIM_EMPLOYEE_STAFF_SQL, wh.DIM_EMPLOYEE_TRADE_SQL, wh.DIM_EMPLOYEE_HR_SQL],
    "dim_category_trade": [wh.DIM_CATEGORY_TRADE_SQL],
    "fact_rental": [wh.FACT_RENTAL_SQL],
    "fact_sales": [wh.FACT_SALES_SQL],
}


def _violations_sql(table: str, column: str, check: str) -> str:
    condition = {
        "length": f"length({column}) > {DECLARED[table].max_lengths.get(column)}",
        "not_null": f"{column} IS NULL",
        "primary_key": f"{column} IS NULL OR {column} IN (SELECT {column} FROM t_{table} GROUP BY 1 HAVING count(*) > 1)",
    }[check]
    return f"SELECT '{table}', '{column}', '{check}', count(*) FILTER (WHERE {condition}) FROM t_{table}"


CONSTRAINT_VIOLATIONS_SQL = (
    "WITH " + ", ".join(f"t_{t} AS (" + " UNION ALL ".join(f"SELECT * FROM ({p})" for p in parts) + ")"
                        for t, parts in _TABLES.items())
    + " SELECT * FROM (" + " UNION ALL ".join(_violations_sql(*check) for check in declared_checks())
    + ") AS v(table_name, column_name, check_name, violations)"
)


def _source_sql(load: str) -> str:
    table, kinds = DRAWN_FROM[load]
    return table if not kinds else f"{table} WHERE record_type IN ({', '.join(repr(k) for k in kinds)})"


ROW_ACCOUNT_SQL = f"WITH loads AS ({wh.LOAD_WAREHOUSE_SQL}), sizes AS (" + " UNION ALL ".join(
    f"SELECT '{load}' AS table_name, (SELECT count(*) FROM {_source_sql(load)}) AS source_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {_source_sql(load)})) AS different" for load in DRAWN_FROM
) + """)
SELECT table_name, source_system, source_rows, source_rows - different AS repeated_rows, row_count AS loaded_rows,
       different - row_count AS other_rows
FROM sizes JOIN loads USING (table_name)
"""
