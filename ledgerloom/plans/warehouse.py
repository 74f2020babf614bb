"""The merged warehouse: conformed dimensions and facts from three sources.

Dimension rows carry ``SourceSystem`` ('SAKILA', 'NORTHWIND', 'EMPLOYEES')
and a text natural key.  Builders here return *unkeyed* rows plus a hidden
``_order`` column (the typed source id), and ``key_rows`` numbers them: on a
first load keys run 1..n per source after the sources loaded before it
(rental, then trade, then HR); on a reload a known natural key keeps its
stored key and only new ones are numbered after the stored maximum.

Facts resolve keys with one equi-join per dimension.  Payments are reduced
to one row per rental before they meet the rentals, and a hot key (the
walk-in renter, the best-selling product) only ever meets a dimension that
holds one row for it, which AQE either broadcasts or skew-splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ledgerloom.functions.dates import date_key, parse_text_date
from ledgerloom.functions.text import (
    MONEY,
    active_flag,
    join_names,
    label,
    present_flag,
    split_first_space,
    to_money,
    to_rate,
)
from ledgerloom.operators.calendar import dates_from_keys, distinct_dates, warehouse_calendar
from ledgerloom.operators.keys import continue_keys
from ledgerloom.operators.lookups import broadcast_if_bounded, lookup_key, lookup_or_drop
from ledgerloom.operators.versions import distinct_by, first_per_key
from ledgerloom.plans.exploration import latest_renters, payments_per_rental, stores

SAKILA, NORTHWIND, EMPLOYEES = "SAKILA", "NORTHWIND", "EMPLOYEES"
ORDER = "_order"

S, L, I, DT = StringType(), LongType(), IntegerType(), DateType()


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


DIM_ADDRESS = _schema(
    ("AddressKey", L), ("SourceSystem", S), ("SourceAddressId", S), ("AddressLine1", S), ("AddressLine2", S),
    ("City", S), ("Region", S), ("PostalCode", S), ("Country", S),
)
DIM_STORE_DEPT = _schema(
    ("StoreDeptKey", L), ("SourceSystem", S), ("SourceOrgId", S), ("OrgType", S), ("OrgName", S), ("AddressKey", L),
)
DIM_DEPARTMENT = _schema(("DepartmentKey", L), ("SourceSystem", S), ("SourceDepartmentId", S), ("DepartmentName", S))
DIM_CATEGORY = _schema(
    ("CategoryKey", L), ("SourceSystem", S), ("SourceCategoryId", S), ("CategoryName", S), ("Description", S),
)
DIM_SUPPLIER = _schema(
    ("SupplierKey", L), ("SourceSystem", S), ("SourceSupplierId", S), ("CompanyName", S), ("ContactName", S),
    ("ContactTitle", S), ("AddressLine", S), ("CityName", S), ("Region", S), ("PostalCode", S),
    ("CountryName", S), ("Phone", S),
)
DIM_PRODUCT = _schema(
    ("ProductKey", L), ("SourceSystem", S), ("SourceProductId", S), ("ProductType", S), ("ProductName", S),
    ("CategoryKey", L), ("SupplierKey", L), ("UnitPrice", DecimalType(18, 2)), ("Discontinued", I),
    ("FilmTitle", S), ("FilmDescription", S), ("ReleaseYear", I), ("Rating", S),
)
DIM_CUSTOMER = _schema(
    ("CustomerKey", L), ("SourceSystem", S), ("SourceCustomerId", S), ("CustomerType", S), ("CompanyName", S),
    ("FirstName", S), ("LastName", S), ("ContactName", S), ("ContactTitle", S), ("AddressKey", L), ("Email", S),
    ("Phone", S), ("Fax", S), ("IsActive", I), ("ValidFromDateKey", I), ("ValidToDateKey", I), ("IsCurrent", I),
)
DIM_EMPLOYEE = _schema(
    ("EmployeeKey", L), ("SourceSystem", S), ("SourceEmployeeId", S), ("EmpNo", S), ("NWEmployeeId", L),
    ("SakilaStaffId", L), ("FirstName", S), ("LastName", S), ("Title", S), ("Gender", S), ("BirthDate", DT),
    ("HireDate", DT), ("Email", S), ("Phone", S), ("Extension", S), ("AddressKey", L), ("ManagerKey", L),
    ("OrgUnitKey", L), ("ValidFromDateKey", I), ("ValidToDateKey", I), ("IsCurrent", I),
)
FACT_RENTAL = _schema(
    ("SourceRentalId", L), ("RentalDateKey", I), ("ReturnDateKey", I), ("CustomerKey", L), ("EmployeeKey", L),
    ("StoreDeptKey", L), ("ProductKey", L), ("InventoryId", L), ("Amount", DecimalType(18, 2)),
)
FACT_SALES = _schema(
    ("CustomerKey", L), ("EmployeeKey", L), ("ProductKey", L), ("OrderDateKey", I),
    ("UnitPrice", DecimalType(18, 2)), ("Quantity", I), ("Discount", DecimalType(5, 2)),
)
FACT_SALARY = _schema(
    ("EmployeeKey", L), ("SalaryAmount", DecimalType(18, 2)), ("ValidFromDateKey", I), ("ValidToDateKey", I),
    ("SourceSystem", S), ("SourceEmpNo", S),
)
FACT_TITLES = _schema(
    ("EmployeeKey", L), ("Title", S), ("ValidFromDateKey", I), ("ValidToDateKey", I), ("SourceSystem", S),
)
FACT_DEPT_ASSIGNMENT = _schema(
    ("EmployeeKey", L), ("DepartmentKey", L), ("ValidFromDateKey", I), ("ValidToDateKey", I), ("SourceSystem", S),
)
FACT_DEPT_MANAGER = _schema(
    ("EmployeeKey", L), ("DepartmentKey", L), ("ValidFromDateKey", I), ("ValidToDateKey", I), ("SourceSystem", S),
    ("SourceEmpNo", S),
)
DIM_DATE = _schema(
    ("DateKey", I), ("FullDate", DT), ("Year", I), ("Quarter", I), ("Month", I), ("Day", I), ("DayName", S),
    ("MonthName", S), ("WeekOfYear", I), ("IsWeekend", I),
)

# Warehouse table -> (schema, surrogate key, natural key) for conformed dimensions.
DIMENSIONS: dict[str, tuple[StructType, str, str]] = {
    "DimAddress": (DIM_ADDRESS, "AddressKey", "SourceAddressId"),
    "DimStoreDept": (DIM_STORE_DEPT, "StoreDeptKey", "SourceOrgId"),
    "DimDepartment": (DIM_DEPARTMENT, "DepartmentKey", "SourceDepartmentId"),
    "DimCategory": (DIM_CATEGORY, "CategoryKey", "SourceCategoryId"),
    "DimSupplier": (DIM_SUPPLIER, "SupplierKey", "SourceSupplierId"),
    "DimProduct": (DIM_PRODUCT, "ProductKey", "SourceProductId"),
    "DimCustomer": (DIM_CUSTOMER, "CustomerKey", "SourceCustomerId"),
    "DimEmployee": (DIM_EMPLOYEE, "EmployeeKey", "SourceEmployeeId"),
}
FACTS: dict[str, StructType] = {
    "FactRental": FACT_RENTAL,
    "FactSales": FACT_SALES,
    "FactSalary": FACT_SALARY,
    "FactEmployeeTitles": FACT_TITLES,
    "FactDeptAssignment": FACT_DEPT_ASSIGNMENT,
    "FactDeptManager": FACT_DEPT_MANAGER,
}


def conform(df: DataFrame, schema: StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select ``schema``'s columns in order, typed, with absent ones NULL."""
    cols: list[Column] = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols, *[F.col(k) for k in keep])


def merge_sources(frames: list[DataFrame], schema: StructType) -> DataFrame:
    """Stack several sources' rows of one conformed table.

    Each frame is conformed to ``schema`` (absent columns NULL, types cast)
    and the frames are unioned by name; no entity matching is attempted, so a
    person known to two sources stays two rows.
    """
    out = None
    for f in frames:
        c = conform(f, schema)
        out = c if out is None else out.unionByName(c)
    if out is None:
        raise ValueError("no frames to merge")
    return out


def key_rows(rows: DataFrame, table: str, start: int = 0, stored: DataFrame | None = None) -> DataFrame:
    """Number unkeyed dimension rows (with ``_order``) and conform them.

    Without ``stored`` keys run start+1, start+2, ... in ``_order``.  With the
    stored dimension, known natural keys keep their key and new ones follow
    the stored maximum over all sources.
    """
    schema, key, natural = DIMENSIONS[table]
    rows = rows.where(F.col(ORDER).isNotNull())  # a row without an id is no member
    unkeyed = conform(rows, StructType([f for f in schema.fields if f.name != key]), keep=(ORDER,))
    if stored is None:
        from ledgerloom.operators.keys import assign_keys

        keyed = assign_keys(unkeyed, key, ORDER, start=start)
    else:
        keyed = continue_keys(unkeyed, stored, ["SourceSystem", natural], key, order_by=ORDER)
    return conform(keyed, schema)


# Rental source.

def rental_addresses(address: DataFrame) -> DataFrame:
    a = distinct_by(address, "address_id")
    return a.select(
        F.col("address_id").alias(ORDER),
        F.lit(SAKILA).alias("SourceSystem"),
        F.col("address_id").cast("string").alias("SourceAddressId"),
        F.col("address").alias("AddressLine1"),
        F.col("address2").alias("AddressLine2"),
        F.col("city").alias("City"),
        F.col("district").alias("Region"),
        F.col("postal_code").alias("PostalCode"),
        F.col("country").alias("Country"),
    )


def _address_key(dim_address: DataFrame) -> DataFrame:
    return dim_address.filter(F.col("SourceSystem") == SAKILA).select("SourceAddressId", "AddressKey")


def rental_stores(staff: DataFrame, dim_address: DataFrame) -> DataFrame:
    s = stores(staff).withColumn("_addr", F.col("store_address_id").cast("string"))
    s = lookup_key(s, _address_key(dim_address), "_addr", "SourceAddressId", "AddressKey")
    return s.select(
        F.col("store_id").alias(ORDER),
        F.lit(SAKILA).alias("SourceSystem"),
        F.col("store_id").cast("string").alias("SourceOrgId"),
        F.lit("STORE").alias("OrgType"),
        label("Store ", "store_id").alias("OrgName"),
        "AddressKey",
    )


def rental_staff(staff: DataFrame, dim_address: DataFrame, dim_store_dept: DataFrame) -> DataFrame:
    s = distinct_by(staff, "staff_id").withColumn("_addr", F.col("address_id").cast("string"))
    s = lookup_key(s, _address_key(dim_address), "_addr", "SourceAddressId", "AddressKey")
    orgs = dim_store_dept.filter(F.col("SourceSystem") == SAKILA).select("SourceOrgId", "StoreDeptKey")
    s = lookup_key(s.withColumn("_org", F.col("store_id").cast("string")), orgs, "_org", "SourceOrgId", "StoreDeptKey",
                   alias="OrgUnitKey")
    return s.select(
        F.col("staff_id").alias(ORDER),
        F.lit(SAKILA).alias("SourceSystem"),
        label("STAFF:", "staff_id").alias("SourceEmployeeId"),
        F.col("staff_id").alias("SakilaStaffId"),
        F.col("first_name").alias("FirstName"),
        F.col("last_name").alias("LastName"),
        F.col("email").alias("Email"),
        "AddressKey",
        "OrgUnitKey",
        F.lit(1).alias("IsCurrent"),
    )


def rental_films(film: DataFrame) -> DataFrame:
    f = distinct_by(film, "film_id")
    return f.select(
        F.col("film_id").alias(ORDER),
        F.lit(SAKILA).alias("SourceSystem"),
        F.col("film_id").cast("string").alias("SourceProductId"),
        F.lit("FILM").alias("ProductType"),
        F.col("title").alias("FilmTitle"),
        F.col("description").alias("FilmDescription"),
        F.col("release_year").alias("ReleaseYear"),
        F.col("rating").alias("Rating"),
    )


def rental_customers(renter: DataFrame, address: DataFrame, dim_address: DataFrame) -> DataFrame:
    c = latest_renters(renter)
    phones = distinct_by(address.select("address_id", "phone"), "address_id")
    c = c.join(phones, "address_id", "left")
    c = lookup_key(c.withColumn("_addr", F.col("address_id").cast("string")), _address_key(dim_address),
                   "_addr", "SourceAddressId", "AddressKey")
    return c.select(
        F.col("customer_id").alias(ORDER),
        F.lit(SAKILA).alias("SourceSystem"),
        label("CUST:", "customer_id").alias("SourceCustomerId"),
        F.lit("B2C").alias("CustomerType"),
        F.col("first_name").alias("FirstName"),
        F.col("last_name").alias("LastName"),
        join_names("first_name", "last_name").alias("ContactName"),
        "AddressKey",
        F.col("email").alias("Email"),
        F.col("phone").alias("Phone"),
        active_flag("active").alias("IsActive"),
        F.lit(1).alias("IsCurrent"),
    )


def _source_keys(dim: DataFrame, source: str, natural: str, key: str) -> DataFrame:
    return dim.filter(F.col("SourceSystem") == source).select(natural, key)


def _source_ids(dim: DataFrame, source: str, natural: str, key: str, prefix: str = "") -> DataFrame:
    """As ``_source_keys``, with the natural key ('<prefix><id>') read back as
    the numeric source id, so that facts join on it without making text per row."""
    number = F.substr(F.col(natural), F.lit(len(prefix) + 1)).try_cast("long")
    ids = _source_keys(dim, source, natural, key).withColumn("_id", number)
    return ids.filter(label(prefix, "_id") == F.col(natural)).select(F.col("_id").alias(natural), key)


def rental_dates(rental: DataFrame) -> DataFrame:
    """The date keys of every distinct rental, before any key lookup."""
    r = distinct_by(rental.select("rental_id", "rental_date", "return_date"), "rental_id")
    return r.select(date_key("rental_date").alias("RentalDateKey"), date_key("return_date").alias("ReturnDateKey"))


def fact_rental(
    rental: DataFrame,
    payment: DataFrame,
    inventory: DataFrame,
    dim_customer: DataFrame,
    dim_employee: DataFrame,
    dim_store_dept: DataFrame,
    dim_product: DataFrame,
    literal_keys: bool = False,
) -> DataFrame:
    """One row per distinct rental; nothing is dropped, misses give NULL keys.

    The store and film come from the rented copy.  ``literal_keys=True``
    instead looks the product up by the inventory id and the store by the
    rental's own (optional) store column, as the original loader did.
    """
    r = distinct_by(rental, "rental_id")
    amounts = payments_per_rental(payment)
    r = r.join(amounts, "rental_id", "left")

    def with_store_and_film(rows: DataFrame, film_id: str) -> DataFrame:
        rows = lookup_key(rows, _source_ids(dim_store_dept, SAKILA, "SourceOrgId", "StoreDeptKey"),
                          "store_id", "SourceOrgId", "StoreDeptKey")
        return lookup_key(rows, _source_ids(dim_product, SAKILA, "SourceProductId", "ProductKey"),
                          film_id, "SourceProductId", "ProductKey")

    if literal_keys:
        r = with_store_and_film(r, "inventory_id")
    else:  # looked up once per copy, not once per rental
        copies = distinct_by(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
        keyed = with_store_and_film(copies, "film_id").select("inventory_id", "StoreDeptKey", "ProductKey")
        r = r.join(broadcast_if_bounded(keyed), "inventory_id", "left")
    r = lookup_key(r, _source_ids(dim_customer, SAKILA, "SourceCustomerId", "CustomerKey", "CUST:"),
                   "customer_id", "SourceCustomerId", "CustomerKey")
    r = lookup_key(r, _source_ids(dim_employee, SAKILA, "SourceEmployeeId", "EmployeeKey", "STAFF:"),
                   "staff_id", "SourceEmployeeId", "EmployeeKey")
    return conform(
        r.select(
            F.col("rental_id").alias("SourceRentalId"),
            date_key("rental_date").alias("RentalDateKey"),
            date_key("return_date").alias("ReturnDateKey"),
            "CustomerKey",
            "EmployeeKey",
            "StoreDeptKey",
            "ProductKey",
            F.col("inventory_id").alias("InventoryId"),
            F.coalesce(F.col("amount"), F.lit(0)).cast(MONEY).alias("Amount"),
        ),
        FACT_RENTAL,
    )


# Trade source.

def trade_categories(product: DataFrame) -> DataFrame:
    p = first_per_key(
        product.filter(F.col("category_id").isNotNull()).select(
            "category_id", "product_id", "category_name", "category_description"
        ),
        "category_id",
        ["product_id"],
    )
    return p.select(
        F.col("category_id").alias(ORDER),
        F.lit(NORTHWIND).alias("SourceSystem"),
        F.col("category_id").cast("string").alias("SourceCategoryId"),
        F.col("category_name").alias("CategoryName"),
        F.col("category_description").alias("Description"),
    )


_SUPPLIER_COLUMNS = {
    "supplier_company": "CompanyName",
    "supplier_contact": "ContactName",
    "supplier_contact_title": "ContactTitle",
    "supplier_address": "AddressLine",
    "supplier_city": "CityName",
    "supplier_region": "Region",
    "supplier_postal_code": "PostalCode",
    "supplier_country": "CountryName",
    "supplier_phone": "Phone",
}


def trade_suppliers(product: DataFrame) -> DataFrame:
    p = first_per_key(
        product.filter(F.col("supplier_id").isNotNull()).select("supplier_id", "product_id", *_SUPPLIER_COLUMNS),
        "supplier_id",
        ["product_id"],
    )
    return p.select(
        F.col("supplier_id").alias(ORDER),
        F.lit(NORTHWIND).alias("SourceSystem"),
        F.col("supplier_id").cast("string").alias("SourceSupplierId"),
        *[F.col(src).alias(dst) for src, dst in _SUPPLIER_COLUMNS.items()],
    )


def trade_products(product: DataFrame, dim_category: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    p = distinct_by(product, "product_id")
    p = lookup_key(p.withColumn("_c", F.col("category_id").cast("string")),
                   _source_keys(dim_category, NORTHWIND, "SourceCategoryId", "CategoryKey"),
                   "_c", "SourceCategoryId", "CategoryKey")
    p = lookup_key(p.withColumn("_s", F.col("supplier_id").cast("string")),
                   _source_keys(dim_supplier, NORTHWIND, "SourceSupplierId", "SupplierKey"),
                   "_s", "SourceSupplierId", "SupplierKey")
    return p.select(
        F.col("product_id").alias(ORDER),
        F.lit(NORTHWIND).alias("SourceSystem"),
        F.col("product_id").cast("string").alias("SourceProductId"),
        F.col("product_name").alias("ProductName"),
        "CategoryKey",
        "SupplierKey",
        to_money("unit_price").alias("UnitPrice"),
        present_flag("discontinued").alias("Discontinued"),
    )


_EMPLOYEE_LINE_COLUMNS = [
    "employee_first_name", "employee_last_name", "employee_title", "employee_birth_date",
    "employee_hire_date", "employee_home_phone",
]


def trade_employees(order_line: DataFrame) -> DataFrame:
    lines = order_line.filter(
        F.col("employee_id").isNotNull()
        & (F.col("employee_last_name").isNotNull() | F.col("employee_first_name").isNotNull())
    ).select("employee_id", "order_id", "product_id", *_EMPLOYEE_LINE_COLUMNS)
    e = first_per_key(lines, "employee_id", ["order_id", "product_id"])
    return e.select(
        F.col("employee_id").alias(ORDER),
        F.lit(NORTHWIND).alias("SourceSystem"),
        F.col("employee_id").cast("string").alias("SourceEmployeeId"),
        F.col("employee_id").alias("NWEmployeeId"),
        F.col("employee_first_name").alias("FirstName"),
        F.col("employee_last_name").alias("LastName"),
        F.col("employee_title").alias("Title"),
        F.to_date("employee_birth_date").alias("BirthDate"),
        F.to_date("employee_hire_date").alias("HireDate"),
        F.col("employee_home_phone").alias("Phone"),
        F.lit(1).alias("IsCurrent"),
    )


def trade_customers(order_line: DataFrame) -> DataFrame:
    lines = order_line.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "order_id", "product_id", "company_name", "contact_name", "contact_title"
    )
    c = first_per_key(lines, "customer_id", ["order_id", "product_id"])
    first, rest = split_first_space("contact_name")
    return c.select(
        F.col("customer_id").alias(ORDER),
        F.lit(NORTHWIND).alias("SourceSystem"),
        F.col("customer_id").alias("SourceCustomerId"),
        F.lit("B2B").alias("CustomerType"),
        F.col("company_name").alias("CompanyName"),
        first.alias("FirstName"),
        rest.alias("LastName"),
        F.col("contact_title").alias("ContactTitle"),
    )


def sales_lines(order_line: DataFrame) -> DataFrame:
    """Distinct order lines whose order header exists, with their source ids,
    date key and exact measures, before any key lookup."""
    lines = order_line.distinct().filter(
        F.col("order_date").isNotNull() | F.col("customer_id").isNotNull() | F.col("employee_id").isNotNull()
    )
    return lines.select(
        "customer_id",
        "employee_id",
        "product_id",
        date_key("order_date").alias("OrderDateKey"),
        to_money("unit_price").alias("UnitPrice"),
        F.col("quantity").alias("Quantity"),
        to_rate("discount").alias("Discount"),
    )


def with_product_key(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    return lookup_key(lines, _source_ids(dim_product, NORTHWIND, "SourceProductId", "ProductKey"),
                      "product_id", "SourceProductId", "ProductKey")


def salary_lines(hr_history: DataFrame, hr_employee: DataFrame) -> DataFrame:
    """Distinct salary periods of known employees, with date keys and exact
    amounts, before any key lookup; periods without an amount are left out."""
    rows = hr_history.filter("record_type = 'salary' AND amount IS NOT NULL").distinct()
    return rows.join(hr_employee.select("emp_no"), "emp_no", "left_semi").select(
        date_key("from_date").alias("ValidFromDateKey"), date_key("to_date").alias("ValidToDateKey"),
        to_money("amount").alias("SalaryAmount"),
    )


def fact_sales(
    order_line: DataFrame,
    dim_customer: DataFrame,
    dim_employee: DataFrame,
    dim_product: DataFrame,
) -> DataFrame:
    """One row per distinct order line whose order header exists."""
    r = lookup_key(sales_lines(order_line), _source_keys(dim_customer, NORTHWIND, "SourceCustomerId", "CustomerKey"),
                   "customer_id", "SourceCustomerId", "CustomerKey")
    r = lookup_key(r, _source_ids(dim_employee, NORTHWIND, "SourceEmployeeId", "EmployeeKey"),
                   "employee_id", "SourceEmployeeId", "EmployeeKey")
    r = with_product_key(r, dim_product)
    columns = ("CustomerKey", "EmployeeKey", "ProductKey", "OrderDateKey", "UnitPrice", "Quantity", "Discount")
    return conform(r.select(*columns), FACT_SALES)


# HR source.

def hr_departments(hr_history: DataFrame) -> DataFrame:
    d = (
        hr_history.filter(F.col("record_type").isin("dept", "manager") & F.col("dept_no").isNotNull())
        .groupBy("dept_no")
        .agg(F.min("dept_name").alias("dept_name"))
    )
    return d.select(
        F.col("dept_no").alias(ORDER),
        F.lit(EMPLOYEES).alias("SourceSystem"),
        F.col("dept_no").alias("SourceDepartmentId"),
        F.col("dept_name").alias("DepartmentName"),
    )


def normalize_hr_dates(hr_employee: DataFrame) -> DataFrame:
    """HR employees with text birth and hire dates read as calendar dates."""
    return hr_employee.select(
        "emp_no",
        "first_name",
        "last_name",
        "gender",
        parse_text_date("birth_date").alias("birth_date"),
        parse_text_date("hire_date").alias("hire_date"),
    )


def hr_employees(hr_employee: DataFrame) -> DataFrame:
    e = normalize_hr_dates(distinct_by(hr_employee, "emp_no"))
    return e.select(
        F.col("emp_no").alias(ORDER),
        F.lit(EMPLOYEES).alias("SourceSystem"),
        F.col("emp_no").cast("string").alias("SourceEmployeeId"),
        F.col("emp_no").cast("string").alias("EmpNo"),
        F.col("first_name").alias("FirstName"),
        F.col("last_name").alias("LastName"),
        F.col("gender").alias("Gender"),
        F.col("birth_date").alias("BirthDate"),
        F.col("hire_date").alias("HireDate"),
        date_key("hire_date").alias("ValidFromDateKey"),
        F.lit(1).alias("IsCurrent"),
    )


def _hr_records(hr_history: DataFrame, record_type: str, dim_employee: DataFrame) -> DataFrame:
    rows = hr_history.filter(F.col("record_type") == record_type).distinct()
    emp = _source_ids(dim_employee, EMPLOYEES, "SourceEmployeeId", "EmployeeKey")
    rows = lookup_or_drop(rows, emp, "emp_no", "SourceEmployeeId", "EmployeeKey")
    return rows.withColumn("ValidFromDateKey", date_key("from_date")).withColumn(
        "ValidToDateKey", date_key("to_date")
    ).withColumn("SourceSystem", F.lit(EMPLOYEES)).withColumn("SourceEmpNo", F.col("emp_no").cast("string"))


def fact_salary(hr_history: DataFrame, dim_employee: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded rows, rejected rows): a salary with no amount is set aside."""
    rows = _hr_records(hr_history, "salary", dim_employee)
    loaded = rows.filter(F.col("amount").isNotNull()).withColumn("SalaryAmount", to_money("amount"))
    rejected = rows.filter(F.col("amount").isNull()).select(
        "emp_no", "record_type", "amount", "from_date", "to_date",
        F.lit("amount is NULL").alias("reason"),
    )
    return conform(loaded, FACT_SALARY), rejected


def fact_employee_titles(hr_history: DataFrame, dim_employee: DataFrame) -> DataFrame:
    rows = _hr_records(hr_history, "title", dim_employee).withColumnRenamed("title", "Title")
    return conform(rows, FACT_TITLES)


def _dept_periods(hr_history: DataFrame, record_type: str, dim_employee: DataFrame,
                  dim_department: DataFrame) -> DataFrame:
    rows = _hr_records(hr_history, record_type, dim_employee)
    depts = _source_keys(dim_department, EMPLOYEES, "SourceDepartmentId", "DepartmentKey")
    return lookup_or_drop(rows, depts, "dept_no", "SourceDepartmentId", "DepartmentKey")


def fact_dept_assignment(hr_history: DataFrame, dim_employee: DataFrame, dim_department: DataFrame) -> DataFrame:
    return conform(_dept_periods(hr_history, "dept", dim_employee, dim_department), FACT_DEPT_ASSIGNMENT)


def fact_dept_manager(hr_history: DataFrame, dim_employee: DataFrame, dim_department: DataFrame) -> DataFrame:
    return conform(_dept_periods(hr_history, "manager", dim_employee, dim_department), FACT_DEPT_MANAGER)


# Date dimension.

# Date-key columns each warehouse table writes.
WRITTEN_DATE_KEYS: dict[str, tuple[str, ...]] = {
    "FactRental": ("RentalDateKey", "ReturnDateKey"),
    "FactSales": ("OrderDateKey",),
    "DimEmployee": ("ValidFromDateKey",),
    "DimCustomerHistory": ("ValidFromDateKey", "ValidToDateKey"),
    "FactSalary": ("ValidFromDateKey", "ValidToDateKey"),
    "FactEmployeeTitles": ("ValidFromDateKey", "ValidToDateKey"),
    "FactDeptAssignment": ("ValidFromDateKey", "ValidToDateKey"),
    "FactDeptManager": ("ValidFromDateKey", "ValidToDateKey"),
}


def written_dates(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct dates behind every date key the given tables write."""
    return dates_from_keys(
        (df, k) for name, df in tables.items() for k in WRITTEN_DATE_KEYS.get(name, ()) if df is not None
    )


def written_dates_from_sources(rental: DataFrame, order_line: DataFrame, hr_employee: DataFrame,
                               hr_history: DataFrame) -> DataFrame:
    """The dates the warehouse loads write, derived without resolving keys.

    Row selection mirrors the loads: every rental; order lines whose header
    exists; HR hire dates; and the periods of HR records whose employee is
    known - salaries with an amount, titles, and department periods naming a
    department.  Equal to ``written_dates`` over the loaded tables.
    """
    known = hr_employee.select("emp_no").distinct()
    periods = hr_history.join(known, "emp_no", "left_semi").filter(
        ((F.col("record_type") == "salary") & F.col("amount").isNotNull())
        | (F.col("record_type") == "title")
        | (F.col("record_type").isin("dept", "manager") & F.col("dept_no").isNotNull())
    )
    orders = order_line.filter(
        F.col("order_date").isNotNull() | F.col("customer_id").isNotNull() | F.col("employee_id").isNotNull()
    )
    return distinct_dates([
        (rental, "rental_date"),
        (rental, "return_date"),
        (orders, "order_date"),
        (normalize_hr_dates(hr_employee), "hire_date"),
        (periods, "from_date"),
        (periods, "to_date"),
    ])


def source_event_dates(rental: DataFrame, payment: DataFrame, order_line: DataFrame, hr_history: DataFrame) -> DataFrame:
    """Distinct dates of the sources' event and validity columns."""
    return distinct_dates([
        (rental, "rental_date"),
        (rental, "return_date"),
        (payment, "payment_date"),
        (order_line, "order_date"),
        (hr_history, "from_date"),
        (hr_history, "to_date"),
    ])


def date_dimension(dates: DataFrame) -> DataFrame:
    return conform(warehouse_calendar(dates), DIM_DATE)


# Plain-SQL statements of the first-load results over the raw tables (DuckDB).

_DK = "CAST(strftime(CAST({c} AS DATE), '%Y%m%d') AS INTEGER)"

_LATEST_RENTER_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY last_update DESC, email DESC NULLS LAST) AS rn
  FROM renter) WHERE rn = 1
"""

DIM_ADDRESS_SQL = """
SELECT row_number() OVER (ORDER BY address_id) AS AddressKey, 'SAKILA' AS SourceSystem,
       CAST(address_id AS VARCHAR) AS SourceAddressId, address AS AddressLine1, address2 AS AddressLine2,
       city AS City, district AS Region, postal_code AS PostalCode, country AS Country
FROM address
"""

DIM_STORE_DEPT_SQL = f"""
WITH s AS (SELECT store_id, max(store_address_id) AS sa FROM staff GROUP BY store_id),
     a AS ({DIM_ADDRESS_SQL})
SELECT row_number() OVER (ORDER BY s.store_id) AS StoreDeptKey, 'SAKILA' AS SourceSystem,
       CAST(s.store_id AS VARCHAR) AS SourceOrgId, 'STORE' AS OrgType, 'Store ' || s.store_id AS OrgName,
       a.AddressKey
FROM s LEFT JOIN a ON a.SourceAddressId = CAST(s.sa AS VARCHAR)
"""

DIM_EMPLOYEE_STAFF_SQL = f"""
WITH a AS ({DIM_ADDRESS_SQL}), o AS ({DIM_STORE_DEPT_SQL})
SELECT row_number() OVER (ORDER BY s.staff_id) AS EmployeeKey, 'SAKILA' AS SourceSystem,
       'STAFF:' || s.staff_id AS SourceEmployeeId, NULL::VARCHAR AS EmpNo, NULL::BIGINT AS NWEmployeeId,
       s.staff_id AS SakilaStaffId, s.first_name AS FirstName, s.last_name AS LastName, NULL::VARCHAR AS Title,
       NULL::VARCHAR AS Gender, NULL::DATE AS BirthDate, NULL::DATE AS HireDate, s.email AS Email,
       NULL::VARCHAR AS Phone, NULL::VARCHAR AS Extension, a.AddressKey, NULL::BIGINT AS ManagerKey,
       o.StoreDeptKey AS OrgUnitKey, NULL::INTEGER AS ValidFromDateKey, NULL::INTEGER AS ValidToDateKey,
       1 AS IsCurrent
FROM staff s
LEFT JOIN a ON a.SourceAddressId = CAST(s.address_id AS VARCHAR)
LEFT JOIN o ON o.SourceOrgId = CAST(s.store_id AS VARCHAR)
"""

DIM_PRODUCT_FILM_SQL = """
SELECT row_number() OVER (ORDER BY film_id) AS ProductKey, 'SAKILA' AS SourceSystem,
       CAST(film_id AS VARCHAR) AS SourceProductId, 'FILM' AS ProductType, NULL::VARCHAR AS ProductName,
       NULL::BIGINT AS CategoryKey, NULL::BIGINT AS SupplierKey, NULL::DECIMAL(18,2) AS UnitPrice,
       NULL::INTEGER AS Discontinued, title AS FilmTitle, description AS FilmDescription,
       release_year AS ReleaseYear, rating AS Rating
FROM film
"""

DIM_CUSTOMER_RENTER_SQL = f"""
WITH r AS ({_LATEST_RENTER_SQL}), a AS ({DIM_ADDRESS_SQL})
SELECT row_number() OVER (ORDER BY r.customer_id) AS CustomerKey, 'SAKILA' AS SourceSystem,
       'CUST:' || r.customer_id AS SourceCustomerId, 'B2C' AS CustomerType, NULL::VARCHAR AS CompanyName,
       r.first_name AS FirstName, r.last_name AS LastName,
       CASE WHEN r.first_name IS NULL AND r.last_name IS NULL THEN NULL
            ELSE concat_ws(' ', r.first_name, r.last_name) END AS ContactName,
       NULL::VARCHAR AS ContactTitle, a.AddressKey, r.email AS Email, ad.phone AS Phone, NULL::VARCHAR AS Fax,
       CASE WHEN r.active IS NULL THEN NULL WHEN r.active = '1' THEN 1 ELSE 0 END AS IsActive,
       NULL::INTEGER AS ValidFromDateKey, NULL::INTEGER AS ValidToDateKey, 1 AS IsCurrent
FROM r
LEFT JOIN address ad ON ad.address_id = r.address_id
LEFT JOIN a ON a.SourceAddressId = CAST(r.address_id AS VARCHAR)
"""

FACT_RENTAL_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM rental),
     p AS (SELECT rental_id, sum(coalesce(CAST(amount AS DECIMAL(18,2)), 0)) AS amt
           FROM (SELECT DISTINCT * FROM payment) GROUP BY rental_id),
     c AS ({DIM_CUSTOMER_RENTER_SQL}), e AS ({DIM_EMPLOYEE_STAFF_SQL}),
     o AS ({DIM_STORE_DEPT_SQL}), pr AS ({DIM_PRODUCT_FILM_SQL})
SELECT r.rental_id AS SourceRentalId, {_DK.format(c="r.rental_date")} AS RentalDateKey,
       {_DK.format(c="r.return_date")} AS ReturnDateKey, c.CustomerKey, e.EmployeeKey,
       o.StoreDeptKey, pr.ProductKey, r.inventory_id AS InventoryId,
       CAST(coalesce(p.amt, 0) AS DECIMAL(18,2)) AS Amount
FROM r
LEFT JOIN p ON p.rental_id = r.rental_id
LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN c ON c.SourceCustomerId = 'CUST:' || r.customer_id
LEFT JOIN e ON e.SourceEmployeeId = 'STAFF:' || r.staff_id
LEFT JOIN o ON o.SourceOrgId = CAST(i.store_id AS VARCHAR)
LEFT JOIN pr ON pr.SourceProductId = CAST(i.film_id AS VARCHAR)
"""

DIM_CATEGORY_TRADE_SQL = """
SELECT row_number() OVER (ORDER BY category_id) AS CategoryKey, 'NORTHWIND' AS SourceSystem,
       CAST(category_id AS VARCHAR) AS SourceCategoryId, CategoryName, Description
FROM (SELECT category_id, arg_min(category_name, product_id) AS CategoryName,
             arg_min(category_description, product_id) AS Description
      FROM product WHERE category_id IS NOT NULL GROUP BY category_id)
"""

DIM_SUPPLIER_TRADE_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY product_id) AS rn
                         FROM product WHERE supplier_id IS NOT NULL) WHERE rn = 1)
SELECT row_number() OVER (ORDER BY supplier_id) AS SupplierKey, 'NORTHWIND' AS SourceSystem,
       CAST(supplier_id AS VARCHAR) AS SourceSupplierId, supplier_company AS CompanyName,
       supplier_contact AS ContactName, supplier_contact_title AS ContactTitle, supplier_address AS AddressLine,
       supplier_city AS CityName, supplier_region AS Region, supplier_postal_code AS PostalCode,
       supplier_country AS CountryName, supplier_phone AS Phone
FROM f
"""

DIM_PRODUCT_TRADE_SQL = f"""
WITH c AS ({DIM_CATEGORY_TRADE_SQL}), s AS ({DIM_SUPPLIER_TRADE_SQL}),
     nf AS (SELECT count(DISTINCT film_id) AS n FROM film)
SELECT (SELECT n FROM nf) + row_number() OVER (ORDER BY p.product_id) AS ProductKey,
       'NORTHWIND' AS SourceSystem, CAST(p.product_id AS VARCHAR) AS SourceProductId,
       NULL::VARCHAR AS ProductType, p.product_name AS ProductName, c.CategoryKey, s.SupplierKey,
       CAST(p.unit_price AS DECIMAL(18,2)) AS UnitPrice,
       CASE WHEN p.discontinued IS NOT NULL AND p.discontinued <> '' THEN 1 ELSE 0 END AS Discontinued,
       NULL::VARCHAR AS FilmTitle, NULL::VARCHAR AS FilmDescription, NULL::INTEGER AS ReleaseYear,
       NULL::VARCHAR AS Rating
FROM product p
LEFT JOIN c ON c.SourceCategoryId = CAST(p.category_id AS VARCHAR)
LEFT JOIN s ON s.SourceSupplierId = CAST(p.supplier_id AS VARCHAR)
"""

DIM_EMPLOYEE_TRADE_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY order_id, product_id) rn
                         FROM order_line
                         WHERE employee_id IS NOT NULL
                           AND (employee_last_name IS NOT NULL OR employee_first_name IS NOT NULL))
           WHERE rn = 1)
SELECT (SELECT count(DISTINCT staff_id) FROM staff) + row_number() OVER (ORDER BY employee_id) AS EmployeeKey,
       'NORTHWIND' AS SourceSystem, CAST(employee_id AS VARCHAR) AS SourceEmployeeId, NULL::VARCHAR AS EmpNo,
       employee_id AS NWEmployeeId, NULL::BIGINT AS SakilaStaffId, employee_first_name AS FirstName,
       employee_last_name AS LastName, employee_title AS Title, NULL::VARCHAR AS Gender,
       CAST(employee_birth_date AS DATE) AS BirthDate, CAST(employee_hire_date AS DATE) AS HireDate,
       NULL::VARCHAR AS Email, employee_home_phone AS Phone, NULL::VARCHAR AS Extension,
       NULL::BIGINT AS AddressKey, NULL::BIGINT AS ManagerKey, NULL::BIGINT AS OrgUnitKey,
       NULL::INTEGER AS ValidFromDateKey, NULL::INTEGER AS ValidToDateKey, 1 AS IsCurrent
FROM f
"""

DIM_CUSTOMER_TRADE_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_id, product_id) rn
                         FROM order_line WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT (SELECT count(DISTINCT customer_id) FROM renter)
         + row_number() OVER (ORDER BY customer_id COLLATE "binary") AS CustomerKey,
       'NORTHWIND' AS SourceSystem, customer_id AS SourceCustomerId, 'B2B' AS CustomerType,
       company_name AS CompanyName,
       split_part(coalesce(contact_name, ''), ' ', 1) AS FirstName,
       CASE WHEN strpos(coalesce(contact_name, ''), ' ') > 0
            THEN substr(contact_name, strpos(contact_name, ' ') + 1) END AS LastName,
       NULL::VARCHAR AS ContactName, contact_title AS ContactTitle, NULL::BIGINT AS AddressKey,
       NULL::VARCHAR AS Email, NULL::VARCHAR AS Phone, NULL::VARCHAR AS Fax, NULL::INTEGER AS IsActive,
       NULL::INTEGER AS ValidFromDateKey, NULL::INTEGER AS ValidToDateKey, NULL::INTEGER AS IsCurrent
FROM f
"""

FACT_SALES_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM order_line),
     c AS ({DIM_CUSTOMER_TRADE_SQL}), e AS ({DIM_EMPLOYEE_TRADE_SQL}), p AS ({DIM_PRODUCT_TRADE_SQL})
SELECT c.CustomerKey, e.EmployeeKey, p.ProductKey, {_DK.format(c="l.order_date")} AS OrderDateKey,
       CAST(l.unit_price AS DECIMAL(18,2)) AS UnitPrice, l.quantity AS Quantity,
       CAST(l.discount AS DECIMAL(5,2)) AS Discount
FROM l
LEFT JOIN c ON c.SourceCustomerId = l.customer_id
LEFT JOIN e ON e.SourceEmployeeId = CAST(l.employee_id AS VARCHAR)
LEFT JOIN p ON p.SourceProductId = CAST(l.product_id AS VARCHAR)
WHERE NOT (l.order_date IS NULL AND l.customer_id IS NULL AND l.employee_id IS NULL)
"""

DIM_DEPARTMENT_SQL = """
SELECT row_number() OVER (ORDER BY dept_no COLLATE "binary") AS DepartmentKey, 'EMPLOYEES' AS SourceSystem,
       dept_no AS SourceDepartmentId, min(dept_name) AS DepartmentName
FROM hr_history WHERE record_type IN ('dept', 'manager') AND dept_no IS NOT NULL GROUP BY dept_no
"""

_PARSE_DATE = """(CASE
  WHEN regexp_matches({v}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?(Z|[+-]\\d{{2}}(:?\\d{{2}})?)?)?$')
    THEN try_cast(substr({v}, 1, 10) AS DATE)
  WHEN regexp_matches({v}, '^\\d{{8}}$')
    THEN try_cast(substr({v}, 1, 4) || '-' || substr({v}, 5, 2) || '-' || substr({v}, 7, 2) AS DATE)
END)"""


def _parse_date_sql(col: str) -> str:
    js = f"CASE WHEN json_valid(trim({col})) THEN json_extract_string(trim({col}), '$.\"$date\"') END"
    v = f"trim(coalesce({js}, trim({col})))"
    return _PARSE_DATE.format(v=v)


NORMALIZE_HR_DATES_SQL = f"""
SELECT emp_no, first_name, last_name, gender, {_parse_date_sql('birth_date')} AS birth_date,
       {_parse_date_sql('hire_date')} AS hire_date
FROM hr_employee
"""

DIM_EMPLOYEE_HR_SQL = f"""
WITH h AS ({NORMALIZE_HR_DATES_SQL}),
     off AS (SELECT (SELECT count(DISTINCT staff_id) FROM staff)
                    + (SELECT count(DISTINCT employee_id) FROM order_line
                       WHERE employee_id IS NOT NULL
                         AND (employee_last_name IS NOT NULL OR employee_first_name IS NOT NULL)) AS n)
SELECT (SELECT n FROM off) + row_number() OVER (ORDER BY emp_no) AS EmployeeKey, 'EMPLOYEES' AS SourceSystem,
       CAST(emp_no AS VARCHAR) AS SourceEmployeeId, CAST(emp_no AS VARCHAR) AS EmpNo, NULL::BIGINT AS NWEmployeeId,
       NULL::BIGINT AS SakilaStaffId, first_name AS FirstName, last_name AS LastName, NULL::VARCHAR AS Title,
       gender AS Gender, birth_date AS BirthDate, hire_date AS HireDate, NULL::VARCHAR AS Email,
       NULL::VARCHAR AS Phone, NULL::VARCHAR AS Extension, NULL::BIGINT AS AddressKey, NULL::BIGINT AS ManagerKey,
       NULL::BIGINT AS OrgUnitKey, {_DK.format(c="hire_date")} AS ValidFromDateKey,
       NULL::INTEGER AS ValidToDateKey, 1 AS IsCurrent
FROM h
"""

FACT_SALARY_SQL = f"""
WITH e AS ({DIM_EMPLOYEE_HR_SQL}), h AS (SELECT DISTINCT * FROM hr_history WHERE record_type = 'salary')
SELECT e.EmployeeKey, CAST(h.amount AS DECIMAL(18,2)) AS SalaryAmount,
       {_DK.format(c="h.from_date")} AS ValidFromDateKey, {_DK.format(c="h.to_date")} AS ValidToDateKey,
       'EMPLOYEES' AS SourceSystem, CAST(h.emp_no AS VARCHAR) AS SourceEmpNo
FROM h JOIN e ON e.SourceEmployeeId = CAST(h.emp_no AS VARCHAR)
WHERE h.amount IS NOT NULL
"""

FACT_EMPLOYEE_TITLES_SQL = f"""
WITH e AS ({DIM_EMPLOYEE_HR_SQL}), h AS (SELECT DISTINCT * FROM hr_history WHERE record_type = 'title')
SELECT e.EmployeeKey, h.title AS Title, {_DK.format(c="h.from_date")} AS ValidFromDateKey,
       {_DK.format(c="h.to_date")} AS ValidToDateKey, 'EMPLOYEES' AS SourceSystem
FROM h JOIN e ON e.SourceEmployeeId = CAST(h.emp_no AS VARCHAR)
"""

FACT_DEPT_ASSIGNMENT_SQL = f"""
WITH e AS ({DIM_EMPLOYEE_HR_SQL}), d AS ({DIM_DEPARTMENT_SQL}),
     h AS (SELECT DISTINCT * FROM hr_history WHERE record_type = 'dept')
SELECT e.EmployeeKey, d.DepartmentKey, {_DK.format(c="h.from_date")} AS ValidFromDateKey,
       {_DK.format(c="h.to_date")} AS ValidToDateKey, 'EMPLOYEES' AS SourceSystem
FROM h JOIN e ON e.SourceEmployeeId = CAST(h.emp_no AS VARCHAR)
       JOIN d ON d.SourceDepartmentId = h.dept_no
"""

FACT_DEPT_MANAGER_SQL = f"""
WITH e AS ({DIM_EMPLOYEE_HR_SQL}), d AS ({DIM_DEPARTMENT_SQL}),
     h AS (SELECT DISTINCT * FROM hr_history WHERE record_type = 'manager')
SELECT e.EmployeeKey, d.DepartmentKey, {_DK.format(c="h.from_date")} AS ValidFromDateKey,
       {_DK.format(c="h.to_date")} AS ValidToDateKey, 'EMPLOYEES' AS SourceSystem,
       CAST(h.emp_no AS VARCHAR) AS SourceEmpNo
FROM h JOIN e ON e.SourceEmployeeId = CAST(h.emp_no AS VARCHAR)
       JOIN d ON d.SourceDepartmentId = h.dept_no
"""


def _calendar_sql(dates_sql: str) -> str:
    return f"""
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS DateKey, d AS FullDate, CAST(year(d) AS INTEGER) AS Year,
       CAST(quarter(d) AS INTEGER) AS Quarter, CAST(month(d) AS INTEGER) AS Month,
       CAST(day(d) AS INTEGER) AS Day, dayname(d) AS DayName, monthname(d) AS MonthName,
       CAST(strftime(d, '%U') AS INTEGER) AS WeekOfYear,
       CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS IsWeekend
FROM ({dates_sql}) WHERE d IS NOT NULL
"""


ENSURE_DATE_DIMENSION_SQL = _calendar_sql("""
SELECT CAST(rental_date AS DATE) AS d FROM rental UNION SELECT CAST(return_date AS DATE) FROM rental
UNION SELECT CAST(payment_date AS DATE) FROM payment UNION SELECT CAST(order_date AS DATE) FROM order_line
UNION SELECT from_date FROM hr_history UNION SELECT to_date FROM hr_history
""")

_KEY_DATE = "strptime(CAST({k} AS VARCHAR), '%Y%m%d')::DATE"

DIM_DATE_WAREHOUSE_SQL = _calendar_sql(f"""
SELECT {_KEY_DATE.format(k='RentalDateKey')} AS d FROM ({FACT_RENTAL_SQL})
UNION SELECT {_KEY_DATE.format(k='ReturnDateKey')} FROM ({FACT_RENTAL_SQL}) WHERE ReturnDateKey IS NOT NULL
UNION SELECT {_KEY_DATE.format(k='OrderDateKey')} FROM ({FACT_SALES_SQL}) WHERE OrderDateKey IS NOT NULL
UNION SELECT {_KEY_DATE.format(k='ValidFromDateKey')} FROM ({DIM_EMPLOYEE_HR_SQL}) WHERE ValidFromDateKey IS NOT NULL
UNION SELECT {_KEY_DATE.format(k='ValidFromDateKey')} FROM ({FACT_SALARY_SQL})
UNION SELECT {_KEY_DATE.format(k='ValidToDateKey')} FROM ({FACT_SALARY_SQL})
UNION SELECT {_KEY_DATE.format(k='ValidFromDateKey')} FROM ({FACT_EMPLOYEE_TITLES_SQL})
UNION SELECT {_KEY_DATE.format(k='ValidToDateKey')} FROM ({FACT_EMPLOYEE_TITLES_SQL})
UNION SELECT {_KEY_DATE.format(k='ValidFromDateKey')} FROM ({FACT_DEPT_ASSIGNMENT_SQL})
UNION SELECT {_KEY_DATE.format(k='ValidToDateKey')} FROM ({FACT_DEPT_ASSIGNMENT_SQL})
UNION SELECT {_KEY_DATE.format(k='ValidFromDateKey')} FROM ({FACT_DEPT_MANAGER_SQL})
UNION SELECT {_KEY_DATE.format(k='ValidToDateKey')} FROM ({FACT_DEPT_MANAGER_SQL})
""")

REPLACE_SOURCE_ROWS_SQL = f"SELECT * FROM ({DIM_CUSTOMER_RENTER_SQL}) UNION ALL SELECT * FROM ({DIM_CUSTOMER_TRADE_SQL})"

LOAD_WAREHOUSE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{source}' AS source_system, count(*) AS row_count FROM ({sql})"
    for name, source, sql in [
        ("dim_address", SAKILA, DIM_ADDRESS_SQL), ("dim_store_dept", SAKILA, DIM_STORE_DEPT_SQL),
        ("dim_employee_staff", SAKILA, DIM_EMPLOYEE_STAFF_SQL), ("dim_product_film", SAKILA, DIM_PRODUCT_FILM_SQL),
        ("dim_customer_renter", SAKILA, DIM_CUSTOMER_RENTER_SQL), ("fact_rental", SAKILA, FACT_RENTAL_SQL),
        ("dim_category_trade", NORTHWIND, DIM_CATEGORY_TRADE_SQL),
        ("dim_supplier_trade", NORTHWIND, DIM_SUPPLIER_TRADE_SQL),
        ("dim_product_trade", NORTHWIND, DIM_PRODUCT_TRADE_SQL),
        ("dim_employee_trade", NORTHWIND, DIM_EMPLOYEE_TRADE_SQL),
        ("dim_customer_trade", NORTHWIND, DIM_CUSTOMER_TRADE_SQL), ("fact_sales", NORTHWIND, FACT_SALES_SQL),
        ("dim_department", EMPLOYEES, DIM_DEPARTMENT_SQL), ("dim_employee_hr", EMPLOYEES, DIM_EMPLOYEE_HR_SQL),
        ("fact_salary", EMPLOYEES, FACT_SALARY_SQL), ("fact_employee_titles", EMPLOYEES, FACT_EMPLOYEE_TITLES_SQL),
        ("fact_dept_assignment", EMPLOYEES, FACT_DEPT_ASSIGNMENT_SQL),
        ("fact_dept_manager", EMPLOYEES, FACT_DEPT_MANAGER_SQL), ("dim_date", "ALL", DIM_DATE_WAREHOUSE_SQL),
    ]
)
