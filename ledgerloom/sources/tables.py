"""Declared schemas of the raw source tables and the scan that reads them.

The three source systems arrive as one Parquet table per source table.  Each
is read with its declared schema, so a renamed or retyped column fails the
scan instead of silently flowing on; Catalyst still prunes columns and pushes
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, D, TS, DT = StringType(), LongType(), IntegerType(), DoubleType(), TimestampNTZType(), DateType()

# Rental source (SAKILA).
ADDRESS = _schema(
    ("address_id", L), ("address", S), ("address2", S), ("district", S), ("city_id", L), ("city", S),
    ("country_id", L), ("country", S), ("postal_code", S), ("phone", S), ("last_update", TS),
)
STAFF = _schema(
    ("staff_id", L), ("first_name", S), ("last_name", S), ("email", S), ("address_id", L),
    ("store_id", L), ("store_address_id", L),
)
RENTER = _schema(
    ("customer_id", L), ("store_id", L), ("first_name", S), ("last_name", S), ("email", S),
    ("address_id", L), ("active", S), ("create_date", TS), ("last_update", TS),
)
FILM = _schema(
    ("film_id", L), ("title", S), ("description", S), ("release_year", I), ("rating", S), ("length", I),
    ("rental_rate", D), ("categories", ArrayType(S, True)), ("last_update", TS),
)
FILM_ACTOR = _schema(("actor_id", L), ("first_name", S), ("last_name", S), ("film_id", L), ("last_update", TS))
INVENTORY = _schema(("inventory_id", L), ("film_id", L), ("store_id", L), ("last_update", TS))
RENTAL = _schema(
    ("rental_id", L), ("rental_date", TS), ("inventory_id", L), ("customer_id", L), ("return_date", TS),
    ("staff_id", L), ("store_id", L), ("last_update", TS),
)
PAYMENT = _schema(
    ("payment_id", L), ("rental_id", L), ("customer_id", L), ("staff_id", L), ("amount", D),
    ("payment_date", TS), ("last_update", TS),
)

# Trade source (NORTHWIND).
PRODUCT = _schema(
    ("product_id", L), ("product_name", S), ("category_id", L), ("category_name", S),
    ("category_description", S), ("supplier_id", L), ("supplier_company", S), ("supplier_contact", S),
    ("supplier_contact_title", S), ("supplier_address", S), ("supplier_city", S), ("supplier_region", S),
    ("supplier_postal_code", S), ("supplier_country", S), ("supplier_phone", S), ("unit_price", D),
    ("discontinued", S),
)
ORDER_LINE = _schema(
    ("order_id", L), ("product_id", L), ("unit_price", D), ("quantity", I), ("discount", D), ("order_date", TS),
    ("customer_id", S), ("company_name", S), ("contact_name", S), ("contact_title", S), ("employee_id", L),
    ("employee_first_name", S), ("employee_last_name", S), ("employee_title", S),
    ("employee_birth_date", TS), ("employee_hire_date", TS), ("employee_home_phone", S),
)

# HR source (EMPLOYEES).
HR_EMPLOYEE = _schema(
    ("emp_no", L), ("first_name", S), ("last_name", S), ("gender", S), ("birth_date", S), ("hire_date", S),
)
HR_HISTORY = _schema(
    ("emp_no", L), ("record_type", S), ("amount", D), ("title", S), ("dept_no", S), ("dept_name", S),
    ("from_date", DT), ("to_date", DT),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "address": ADDRESS,
    "staff": STAFF,
    "renter": RENTER,
    "film": FILM,
    "film_actor": FILM_ACTOR,
    "inventory": INVENTORY,
    "rental": RENTAL,
    "payment": PAYMENT,
    "product": PRODUCT,
    "order_line": ORDER_LINE,
    "hr_employee": HR_EMPLOYEE,
    "hr_history": HR_HISTORY,
}

# Which source system each raw table belongs to.
SOURCE_SYSTEM_TABLES: dict[str, tuple[str, ...]] = {
    "SAKILA": ("address", "staff", "renter", "film", "film_actor", "inventory", "rental", "payment"),
    "NORTHWIND": ("product", "order_line"),
    "EMPLOYEES": ("hr_employee", "hr_history"),
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read every row of one raw source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(source_dir, name))


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole database table, split into parallel range reads on a
    numeric column when one is given (one connection per partition)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    return reader.load()


class Sources:
    """Lazy accessor for the raw tables of one source folder.

    ``Sources(spark, path).rental`` is the rental table; nothing is read until
    an action runs, and each attribute is a fresh, prunable scan.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.source_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
