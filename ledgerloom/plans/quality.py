"""The data-quality rule catalogue and its runner.

A rule is a row holding a name, category, severity and a Spark SQL query
that returns one failure count, written against the warehouse views
(``DimCustomer``, ``FactSales``, ...).  The runner accepts queries only: each
rule text is wrapped as a subquery before it is parsed, so DDL or DML text
cannot execute - it fails to parse and is recorded as an error (-1), and the
other rules still run.  Only the catalogue (a handful of rows) and one count
per rule ever reach the driver.

Anti joins are written as ``LEFT ANTI JOIN`` (Catalyst does not turn a left
join plus NULL test into one), and a NULL foreign key counts as a failure
because it matches nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rule:
    rule_id: int
    name: str
    description: str
    category: str
    severity: str
    logic: str
    is_active: int | None = 1
    # For a rule that counts rows of one view matching a predicate, the view
    # and predicate; rules sharing a view are then counted in one scan.
    check_table: str | None = None
    check_predicate: str | None = None


def predicate_rule(rule_id: int, name: str, description: str, category: str, severity: str,
                   table: str, predicate: str) -> Rule:
    """A rule counting the rows of ``table`` where ``predicate`` holds."""
    logic = f"SELECT count_if({predicate}) AS failed_count FROM {table}"
    return Rule(rule_id, name, description, category, severity, logic, 1, table, predicate)


RULES: list[Rule] = [
    Rule(1, "Customer_Address_Exists", "Customers must reference an existing address",
         "Referential Integrity", "Critical",
         "SELECT count(*) AS failed_count FROM DimCustomer c "
         "LEFT ANTI JOIN DimAddress a ON c.AddressKey = a.AddressKey"),
    Rule(2, "Product_Supplier_Exists", "Products must reference an existing supplier",
         "Referential Integrity", "Critical",
         "SELECT count(*) AS failed_count FROM DimProduct p "
         "LEFT ANTI JOIN DimSupplier s ON p.SupplierKey = s.SupplierKey"),
    Rule(3, "Product_Category_Exists", "Products must reference an existing category",
         "Referential Integrity", "Critical",
         "SELECT count(*) AS failed_count FROM DimProduct p "
         "LEFT ANTI JOIN DimCategory c ON p.CategoryKey = c.CategoryKey"),
    Rule(4, "FactSales_Dimension_Integrity", "Sales must reference a product, customer, employee and date",
         "Referential Integrity", "Critical",
         "SELECT count(*) AS failed_count FROM FactSales f "
         "LEFT JOIN (SELECT DISTINCT ProductKey AS k FROM DimProduct) p ON f.ProductKey = p.k "
         "LEFT JOIN (SELECT DISTINCT CustomerKey AS k FROM DimCustomer) c ON f.CustomerKey = c.k "
         "LEFT JOIN (SELECT DISTINCT EmployeeKey AS k FROM DimEmployee) e ON f.EmployeeKey = e.k "
         "LEFT JOIN (SELECT DISTINCT DateKey AS k FROM DimDate) d ON f.OrderDateKey = d.k "
         "WHERE p.k IS NULL OR c.k IS NULL OR e.k IS NULL OR d.k IS NULL"),
    predicate_rule(5, "FactSales_Positive_Values", "Quantity, price and discount must not be negative",
                   "Business Logic", "Critical", "FactSales", "Quantity < 0 OR UnitPrice < 0 OR Discount < 0"),
    predicate_rule(6, "FactSalary_Valid_DateRange", "A salary period must not start after it ends",
                   "Business Logic", "Critical", "FactSalary", "ValidFromDateKey > ValidToDateKey"),
    Rule(7, "Employee_Address_Exists", "Employees must reference an existing address",
         "Referential Integrity", "Critical",
         "SELECT count(*) AS failed_count FROM DimEmployee e "
         "LEFT ANTI JOIN DimAddress a ON e.AddressKey = a.AddressKey"),
    predicate_rule(8, "Customer_Email_Format", "Customer emails must look like an address",
                   "Format Validation", "Warning", "DimCustomer",
                   "Email IS NOT NULL AND NOT (lower(Email) LIKE '%@%.%')"),
    Rule(9, "EmployeeKey_No_Duplicates", "Employee keys must be unique",
         "Uniqueness", "Critical",
         "SELECT count(*) AS failed_count FROM (SELECT EmployeeKey FROM DimEmployee "
         "WHERE EmployeeKey IS NOT NULL GROUP BY EmployeeKey HAVING count(*) > 1) d"),
    predicate_rule(10, "Customer_SourceSystem_Valid", "Customers must come from a known source system",
                   "Merger Logic", "Critical", "DimCustomer",
                   "SourceSystem IS NOT NULL AND upper(SourceSystem) NOT IN ('SAKILA', 'NORTHWIND', 'EMPLOYEES')"),
    Rule(11, "Product_Supplier_Source_Match", "A product and its supplier must come from the same source",
         "Merger Logic", "Warning",
         "SELECT count_if(upper(p.SourceSystem) <> upper(s.SourceSystem)) AS failed_count "
         "FROM DimProduct p JOIN DimSupplier s ON p.SupplierKey = s.SupplierKey"),
    predicate_rule(12, "FactRental_Valid_Dates", "A rental must not be dated after its return",
                   "Business Logic", "Warning", "FactRental", "RentalDateKey > ReturnDateKey"),
]

RULES_SCHEMA = StructType([
    StructField("Rule_ID", IntegerType()),
    StructField("Rule_Name", StringType()),
    StructField("Rule_Description", StringType()),
    StructField("Rule_Category", StringType()),
    StructField("Severity_Level", StringType()),
    StructField("Rule_Logic", StringType()),
    StructField("Is_Active", IntegerType()),
    StructField("Check_Table", StringType()),
    StructField("Check_Predicate", StringType()),
])

RESULTS_SCHEMA = StructType([
    StructField("Run_ID", LongType()),
    StructField("Rule_ID", IntegerType()),
    StructField("Validation_DateTime", TimestampType()),
    StructField("Records_Checked", LongType()),
    StructField("Records_Passed", LongType()),
    StructField("Records_Failed", LongType()),
])

# Warehouse views the rule texts read.
RULE_VIEWS = (
    "DimCustomer", "DimAddress", "DimProduct", "DimSupplier", "DimCategory", "DimEmployee", "DimDate",
    "FactSales", "FactSalary", "FactRental",
)


def rule_catalogue(spark: SparkSession, rules: list[Rule] | None = None) -> DataFrame:
    rows = [(r.rule_id, r.name, r.description, r.category, r.severity, r.logic, r.is_active, r.check_table,
             r.check_predicate) for r in (rules or RULES)]
    return spark.createDataFrame(rows, RULES_SCHEMA)


def active_rules(catalogue: DataFrame) -> DataFrame:
    """Rules whose ``Is_Active`` is 1 or NULL."""
    return catalogue.filter(F.col("Is_Active").isNull() | (F.col("Is_Active") == 1))


def views_read_by(rule_sql: str) -> set[str]:
    """The warehouse views a rule's text names."""
    words = set(re.findall(r"[A-Za-z_][A-Za-z0-9_]*", rule_sql))
    return {v for v in RULE_VIEWS if v in words}


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose warehouse tables to rule SQL under their warehouse names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_buildable(spark: SparkSession, builders: dict[str, Callable[[], DataFrame]]) -> None:
    """Expose every table that can be built.  Rules that read one of the others
    find no such view and record an error; all the rest still count."""
    for name, build in builders.items():
        try:
            register_views({name: build()})
        except Exception as error:  # whatever a source table may raise
            log.error("%s cannot be built, the rules that read it will fail: %s", name, error)
            spark.catalog.dropTempView(name)


def as_query(rule_sql: str) -> str:
    """Wrap rule text so that only a query can parse."""
    body = rule_sql.strip().rstrip(";")
    return f"SELECT * FROM ({body}) AS rule_result LIMIT 1"


def rule_failures(spark: SparkSession, rule_sql: str) -> int:
    """The rule's first value: NULL or no row is 0; an error is -1."""
    try:
        row = spark.sql(as_query(rule_sql)).first()
    except Exception as error:  # any parse, analysis or run-time error
        log.error("a quality rule failed: %s", error)
        return -1
    if row is None or row[0] is None:
        return 0
    return int(row[0])


def _fused_counts(spark: SparkSession, table: str, rules: list) -> dict[int, int]:
    """Failure counts of several predicate rules over one view, one scan.

    If the fused query fails (one predicate may name a missing column), each
    rule runs alone so that only the faulty one records -1.
    """
    exprs = ", ".join(f"count_if({r['Check_Predicate']}) AS r{r['Rule_ID']}" for r in rules)
    try:
        row = spark.sql(as_query(f"SELECT {exprs} FROM {table}")).first()
    except Exception:  # isolate the faulty rule
        return {int(r["Rule_ID"]): rule_failures(spark, r["Rule_Logic"]) for r in rules}
    return {int(r["Rule_ID"]): int(row[f"r{r['Rule_ID']}"] or 0) for r in rules}


def run_rules(spark: SparkSession, catalogue: DataFrame, run_id: int, max_parallel: int = 4) -> DataFrame:
    """Run every active rule; one result row per rule (errors give -1).

    Predicate rules over the same view are counted in one scan; the scans and
    the other rules are independent queries, so up to ``max_parallel`` run at
    once.  Records_Checked and Records_Passed stay NULL.
    """
    from concurrent.futures import ThreadPoolExecutor

    rules = active_rules(catalogue).orderBy("Rule_ID").collect()
    by_table: dict[str, list] = {}
    single = []
    for r in rules:
        if r["Check_Table"] and r["Check_Predicate"]:
            by_table.setdefault(r["Check_Table"], []).append(r)
        else:
            single.append(r)

    def now() -> dt.datetime:
        return dt.datetime.now(dt.timezone.utc)  # with its zone: the driver may run in any

    def run_single(rule) -> list[tuple]:
        started = now()
        return [(int(run_id), int(rule["Rule_ID"]), started, None, None, rule_failures(spark, rule["Rule_Logic"]))]

    def run_group(table: str) -> list[tuple]:
        started = now()
        counts = _fused_counts(spark, table, by_table[table])
        return [(int(run_id), rid, started, None, None, n) for rid, n in counts.items()]

    tasks = [lambda r=r: run_single(r) for r in single] + [lambda t=t: run_group(t) for t in by_table]
    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        rows = [row for batch in pool.map(lambda task: task(), tasks) for row in batch]
    rows.sort(key=lambda row: row[1])
    return spark.createDataFrame(rows, RESULTS_SCHEMA)


def summarize_results(results: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row: totals of positive failure counts, overall and critical,
    the number of rule errors, the run status and its note."""
    joined = results.join(catalogue.select("Rule_ID", "Severity_Level"), "Rule_ID", "left")
    failed = F.col("Records_Failed")
    critical = F.lower(F.col("Severity_Level")) == "critical"
    agg = joined.agg(
        F.coalesce(F.sum(F.when(failed > 0, failed)), F.lit(0)).cast("long").alias("total_failed"),
        F.coalesce(F.sum(F.when((failed > 0) & critical, failed)), F.lit(0)).cast("long").alias("critical_failed"),
        F.count_if(failed == -1).cast("long").alias("rule_errors"),
    )
    status = F.when(F.col("critical_failed") > 0, "Failed").otherwise("Success")
    notes = F.when(
        F.col("critical_failed") > 0,
        F.format_string("ETL completed but %d critical validation failures were detected.", F.col("critical_failed")),
    ).otherwise("ETL and validations completed successfully.")
    return agg.select("total_failed", "critical_failed", "rule_errors", status.alias("status"), notes.alias("notes"))


def rule_by_name(name: str) -> Rule:
    for r in RULES:
        if r.name.lower() == name.lower():
            return r
    raise KeyError(name)


def rule_result(spark: SparkSession, rule: Rule) -> DataFrame:
    """One rule as a query: a one-row ``failed_count`` DataFrame."""
    return spark.sql(as_query(rule.logic)).select(F.col("failed_count").cast("long").alias("failed_count"))


# Facts that hold one source's rows do not name it.
FACT_SOURCES = {"FactSales": "NORTHWIND", "FactRental": "SAKILA"}


def scorecard(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows checked, passed and failed for every rule and source system.

    ``tables`` are the views the rules read.  Each judged table is read once:
    its rows are marked with the rules they fail and counted by source.  The
    uniqueness rule counts distinct keys instead of rows.
    """

    def marked(name: str, *references: tuple[str, str]) -> DataFrame:
        """The table with ``no_<Table>`` where a reference matches nothing."""
        rows = tables[name]
        if name in FACT_SOURCES:
            rows = rows.withColumn("SourceSystem", F.lit(FACT_SOURCES[name]))
        for key, other in references:
            target = {"OrderDateKey": "DateKey"}.get(key, key)
            known = tables[other].select(F.col(target).alias(key)).distinct().withColumn(f"has_{other}", F.lit(True))
            rows = rows.join(known, key, "left").withColumn(f"no_{other}", F.col(f"has_{other}").isNull())
        return rows

    suppliers = tables["DimSupplier"].select("SupplierKey", F.upper("SourceSystem").alias("supplier_source"))
    judged = {
        "DimCustomer": (marked("DimCustomer", ("AddressKey", "DimAddress")), {1: "no_DimAddress"}),
        "DimProduct": (
            marked("DimProduct", ("SupplierKey", "DimSupplier"), ("CategoryKey", "DimCategory")).join(
                suppliers, "SupplierKey", "left"),
            {2: "no_DimSupplier", 3: "no_DimCategory", 11: "upper(SourceSystem) <> supplier_source"},
        ),
        "DimEmployee": (marked("DimEmployee", ("AddressKey", "DimAddress")), {7: "no_DimAddress"}),
        "FactSales": (
            marked("FactSales", ("ProductKey", "DimProduct"), ("CustomerKey", "DimCustomer"),
                   ("EmployeeKey", "DimEmployee"), ("OrderDateKey", "DimDate")),
            {4: "no_DimProduct OR no_DimCustomer OR no_DimEmployee OR no_DimDate"},
        ),
        "FactSalary": (marked("FactSalary"), {}),
        "FactRental": (marked("FactRental"), {}),
    }
    parts = []
    for name, (rows, failures) in judged.items():
        failures |= {r.rule_id: r.check_predicate for r in RULES if r.check_table == name}
        counts = rows.groupBy("SourceSystem").agg(F.count("*").alias("checked"), *[
            F.count_if(F.expr(failed)).alias(f"failed_{rule}") for rule, failed in failures.items()
        ])
        each = F.array(*[
            F.struct(F.lit(rule).alias("Rule_ID"), F.col(f"failed_{rule}").alias("failed")) for rule in failures
        ])
        parts.append(counts.select("SourceSystem", "checked", F.inline(each)))
    holders = tables["DimEmployee"].where("EmployeeKey IS NOT NULL").groupBy("EmployeeKey").agg(
        F.count("*").alias("rows"), F.collect_set("SourceSystem").alias("sources")
    )
    parts.append(holders.select(F.explode("sources").alias("SourceSystem"), "rows").groupBy("SourceSystem").agg(
        F.count("*").alias("checked"), F.lit(9).alias("Rule_ID"), F.count_if(F.col("rows") > 1).alias("failed")
    ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(
        "Rule_ID", "SourceSystem", F.col("checked").alias("Records_Checked"),
        (F.col("checked") - F.col("failed")).alias("Records_Passed"), F.col("failed").alias("Records_Failed"),
    )


# Plain-SQL statements of each rule over the raw tables (DuckDB), for the tests.

def _over_warehouse(rule_sql: str) -> str:
    from ledgerloom.plans import warehouse as wh

    def union(*parts: str) -> str:
        return " UNION ALL ".join(f"SELECT * FROM ({p})" for p in parts)

    return f"""
WITH DimAddress AS ({wh.DIM_ADDRESS_SQL}),
     DimCustomer AS ({union(wh.DIM_CUSTOMER_RENTER_SQL, wh.DIM_CUSTOMER_TRADE_SQL)}),
     DimProduct AS ({union(wh.DIM_PRODUCT_FILM_SQL, wh.DIM_PRODUCT_TRADE_SQL)}),
     DimSupplier AS ({wh.DIM_SUPPLIER_TRADE_SQL}),
     DimCategory AS ({wh.DIM_CATEGORY_TRADE_SQL}),
     DimEmployee AS ({union(wh.DIM_EMPLOYEE_STAFF_SQL, wh.DIM_EMPLOYEE_TRADE_SQL, wh.DIM_EMPLOYEE_HR_SQL)}),
     DimDate AS ({wh.DIM_DATE_WAREHOUSE_SQL}),
     FactSales AS ({wh.FACT_SALES_SQL}),
     FactSalary AS ({wh.FACT_SALARY_SQL}),
     FactRental AS ({wh.FACT_RENTAL_SQL})
SELECT * FROM ({rule_sql})
"""


RULE_CUSTOMER_ADDRESS_EXISTS_SQL = _over_warehouse(
    "SELECT count(*) AS failed_count FROM DimCustomer c "
    "WHERE NOT EXISTS (SELECT 1 FROM DimAddress a WHERE a.AddressKey = c.AddressKey)")
RULE_PRODUCT_SUPPLIER_EXISTS_SQL = _over_warehouse(
    "SELECT count(*) AS failed_count FROM DimProduct p "
    "WHERE NOT EXISTS (SELECT 1 FROM DimSupplier s WHERE s.SupplierKey = p.SupplierKey)")
RULE_PRODUCT_CATEGORY_EXISTS_SQL = _over_warehouse(
    "SELECT count(*) AS failed_count FROM DimProduct p "
    "WHERE NOT EXISTS (SELECT 1 FROM DimCategory c WHERE c.CategoryKey = p.CategoryKey)")
RULE_FACTSALES_DIMENSION_INTEGRITY_SQL = _over_warehouse(
    "SELECT count(*) AS failed_count FROM FactSales f WHERE "
    "NOT EXISTS (SELECT 1 FROM DimProduct p WHERE p.ProductKey = f.ProductKey) OR "
    "NOT EXISTS (SELECT 1 FROM DimCustomer c WHERE c.CustomerKey = f.CustomerKey) OR "
    "NOT EXISTS (SELECT 1 FROM DimEmployee e WHERE e.EmployeeKey = f.EmployeeKey) OR "
    "NOT EXISTS (SELECT 1 FROM DimDate d WHERE d.DateKey = f.OrderDateKey)")
RULE_FACTSALES_POSITIVE_VALUES_SQL = _over_warehouse(
    "SELECT count(*) AS failed_count FROM FactSales WHERE Quantity < 0 OR UnitPrice < 0 OR Discount < 0")
RULE_FACTSALARY_VALID_DATERANGE_SQL = _over_warehouse(
    "SELECT count(*) AS failed_count FROM FactSalary WHERE ValidFromDateKey > ValidToDateKey")
RULE_EMPLOYEE_ADDRESS_EXISTS_SQL = _over_warehouse(
    "SELECT count(*) AS failed_count FROM DimEmployee e "
    "WHERE NOT EXISTS (SELECT 1 FROM DimAddress a WHERE a.AddressKey = e.AddressKey)")
RULE_CUSTOMER_EMAIL_FORMAT_SQL = _over_warehouse(
    "SELECT count(*) AS failed_count FROM DimCustomer WHERE Email IS NOT NULL AND lower(Email) NOT LIKE '%@%.%'")
RULE_EMPLOYEEKEY_NO_DUPLICATES_SQL = _over_warehouse(
    "SELECT count(*) AS failed_count FROM (SELECT EmployeeKey FROM DimEmployee WHERE EmployeeKey IS NOT NULL "
    "GROUP BY EmployeeKey HAVING count(*) > 1)")
RULE_CUSTOMER_SOURCESYSTEM_VALID_SQL = _over_warehouse(
    "SELECT count(*) AS failed_count FROM DimCustomer WHERE SourceSystem IS NOT NULL "
    "AND upper(SourceSystem) NOT IN ('SAKILA', 'NORTHWIND', 'EMPLOYEES')")
RULE_PRODUCT_SUPPLIER_SOURCE_MATCH_SQL = _over_warehouse(
    "SELECT count(*) AS failed_count FROM DimProduct p JOIN DimSupplier s ON p.SupplierKey = s.SupplierKey "
    "WHERE upper(p.SourceSystem) <> upper(s.SourceSystem)")
RULE_FACTRENTAL_VALID_DATES_SQL = _over_warehouse(
    "SELECT count(*) AS failed_count FROM FactRental WHERE RentalDateKey > ReturnDateKey")

# The table whose rows each rule judges.
_JUDGED = {
    1: "DimCustomer", 2: "DimProduct", 3: "DimProduct", 4: "FactSales", 5: "FactSales", 6: "FactSalary",
    7: "DimEmployee", 8: "DimCustomer", 9: "DimEmployee", 10: "DimCustomer", 11: "DimProduct", 12: "FactRental",
}
_SCORED = {
    1: "AddressKey IS NULL OR AddressKey NOT IN (SELECT AddressKey FROM DimAddress)",
    2: "SupplierKey IS NULL OR SupplierKey NOT IN (SELECT SupplierKey FROM DimSupplier)",
    3: "CategoryKey IS NULL OR CategoryKey NOT IN (SELECT CategoryKey FROM DimCategory)",
    4: "ProductKey IS NULL OR CustomerKey IS NULL OR EmployeeKey IS NULL OR OrderDateKey IS NULL",
    5: "Quantity < 0 OR UnitPrice < 0 OR Discount < 0",
    6: "ValidFromDateKey > ValidToDateKey",
    7: "AddressKey IS NULL OR AddressKey NOT IN (SELECT AddressKey FROM DimAddress)",
    8: "Email IS NOT NULL AND lower(Email) NOT LIKE '%@%.%'",
    9: "EmployeeKey IN (SELECT EmployeeKey FROM DimEmployee GROUP BY 1 HAVING count(*) > 1)",
    10: "upper(SourceSystem) NOT IN ('SAKILA', 'NORTHWIND', 'EMPLOYEES')",
    11: "SupplierKey IN (SELECT SupplierKey FROM DimSupplier s WHERE upper(s.SourceSystem) <> upper(t.SourceSystem))",
    12: "RentalDateKey > ReturnDateKey",
}


def _score_sql(rule: int, failed: str) -> str:
    source = f"'{FACT_SOURCES[_JUDGED[rule]]}'" if _JUDGED[rule] in FACT_SOURCES else "SourceSystem"
    return f"SELECT {rule} AS id, {source} AS source, count(*) AS n, count(*) FILTER (WHERE {failed}) AS bad FROM {_JUDGED[rule]} t GROUP BY 2"


SCORECARD_SQL = _over_warehouse(
    "SELECT id AS Rule_ID, source AS SourceSystem, n AS Records_Checked, n - bad AS Records_Passed, bad AS Records_Failed "
    f"FROM ({' UNION ALL '.join(_score_sql(*rule) for rule in _SCORED.items())})")
