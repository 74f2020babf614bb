"""Histories laid on one time line: what held on a day, or from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import date_key
from ledgerloom.functions.text import label, to_money
from ledgerloom.operators.asof import as_of
from ledgerloom.operators.versions import distinct_by
from ledgerloom.plans.reloads import RENTER_HISTORY_SQL


def rental_renter_versions(rental: DataFrame, history: DataFrame) -> DataFrame:
    """Every rental with the renter version that was valid on its day.

    ``history`` comes from ``renter_history``.  ``VersionStatus`` tells rentals
    dated before their renter's first version from those of unknown renters.
    """
    rentals = distinct_by(rental, "rental_id").select(
        F.col("rental_id").alias("SourceRentalId"), date_key("rental_date").alias("RentalDateKey"),
        label("CUST:", "customer_id").alias("SourceCustomerId"),
    )
    versions = history.select("SourceCustomerId", "ValidFromDateKey", "Version", "Email")
    # A version without a number stands for the time before the first one.
    unseen = versions.where("Version = 1").selectExpr("SourceCustomerId", "0", "CAST(NULL AS int)", "CAST(NULL AS string)")
    found = as_of(rentals, versions.union(unseen), "SourceCustomerId", "RentalDateKey", "ValidFromDateKey",
                  block=lambda day: (day / 100).cast("int"))
    status = F.when(F.col("version.Version").isNotNull(), "found").when(F.col("version").isNotNull(), "before_first")
    return found.select(*rentals.columns, "version.Version", "version.Email", status.otherwise("unknown").alias("VersionStatus"))


def employee_timeline(hr_history: DataFrame, hr_employee: DataFrame) -> DataFrame:
    """Each employee's title, salary and department from day to day, in the
    longest runs of days on which all three stay the same.

    Where periods of one kind overlap, the one that began last holds, then the
    one that ends last, then the greatest value.  Periods are cut at every day
    on which one begins or ends.  Of periods that begin on one day only the
    longest can hold, so an employee has at most one of each kind for each day.
    """
    kinds = {"title": "title", "salary": "amount", "dept": "dept_no"}
    value = F.struct(*[F.when(F.col("record_type") == kind, F.col(c)).alias(kind) for kind, c in kinds.items()])
    has_value = F.coalesce(*[F.when(F.col("record_type") == kind, F.col(c).isNotNull()) for kind, c in kinds.items()])
    periods = hr_history.where("from_date < to_date").where(has_value).join(hr_employee.select("emp_no"), "emp_no", "left_semi")
    longest = periods.groupBy("emp_no", "record_type", "from_date").agg(F.max(F.struct("to_date", value.alias("value"))).alias("p"))
    period = F.struct("from_date", "p.to_date", "p.value")
    people = longest.groupBy("emp_no").agg(
        *[F.collect_list(F.when(F.col("record_type") == kind, period)).alias(kind) for kind in kinds],
        F.array_sort(F.array_union(F.collect_set("from_date"), F.collect_set("p.to_date"))).alias("days"),
    )

    def holding(kind: str, day):
        covering = F.filter(kind, lambda p: (p["from_date"] <= day) & (day < p["to_date"]))
        return F.array_max(covering)["value"][kind].alias(kind)

    cuts = people.select("emp_no", F.inline(F.transform("days", lambda day: F.struct(day.alias("day"), *[holding(k, day) for k in kinds]))))
    by_day = Window.partitionBy("emp_no").orderBy("day")
    state = F.struct("title", to_money("salary").alias("salary"), "dept")
    # A gap is a state too: all NULL.  It starts a run, which is then left out.
    runs = cuts.select("emp_no", "day", state.alias("state"), F.lag(state).over(by_day).alias("before"), F.lag("day").over(by_day).alias("d"))
    runs = runs.where(F.col("d").isNull() | ~F.col("state").eqNullSafe(F.col("before")))
    return runs.withColumn("until", F.lead("day").over(by_day)).where(
        "state.title IS NOT NULL OR state.salary IS NOT NULL OR state.dept IS NOT NULL"
    ).select(
        F.col("emp_no").cast("string").alias("EmpNo"), F.col("day").alias("ValidFrom"), F.col("until").alias("ValidTo"),
        F.col("state.title").alias("Title"), F.col("state.salary").alias("SalaryAmount"), F.col("state.dept").alias("DepartmentId"),
    )


# Plain-SQL statements of the same results (DuckDB), for the tests.

RENTAL_RENTER_VERSIONS_SQL = f"""
WITH h AS ({RENTER_HISTORY_SQL}),
     r AS (SELECT DISTINCT rental_id, CAST(strftime(rental_date, '%Y%m%d') AS INTEGER) AS day, 'CUST:' || customer_id AS c FROM rental)
SELECT rental_id AS SourceRentalId, day AS RentalDateKey, c AS SourceCustomerId, Version, Email,
       CASE WHEN Version IS NOT NULL THEN 'found' WHEN c IN (SELECT SourceCustomerId FROM h) THEN 'before_first'
            ELSE 'unknown' END AS VersionStatus
FROM r LEFT JOIN h ON SourceCustomerId = c AND ValidFromDateKey <= day AND (ValidToDateKey IS NULL OR day < ValidToDateKey)
"""

EMPLOYEE_TIMELINE_SQL = """
WITH p AS (SELECT DISTINCT emp_no, record_type, from_date, to_date, title, amount, dept_no FROM hr_history
           WHERE emp_no IN (SELECT emp_no FROM hr_employee) AND from_date < to_date
             AND CASE record_type WHEN 'title' THEN title IS NOT NULL WHEN 'salary' THEN amount IS NOT NULL
                                  WHEN 'dept' THEN dept_no IS NOT NULL ELSE false END),
     days AS (SELECT emp_no, from_date AS day FROM p UNION SELECT emp_no, to_date FROM p),
     held AS (SELECT d.emp_no, d.day,
                max_by(title, (from_date, to_date, title)) FILTER (WHERE record_type = 'title') AS t,
                CAST(max_by(amount, (from_date, to_date, amount)) FILTER (WHERE record_type = 'salary') AS DECIMAL(18,2)) AS s,
                max_by(dept_no, (from_date, to_date, dept_no)) FILTER (WHERE record_type = 'dept') AS d
              FROM days d LEFT JOIN p ON p.emp_no = d.emp_no AND from_date <= day AND day < to_date GROUP BY ALL),
     runs AS (SELECT * FROM held WINDOW w AS (PARTITION BY emp_no ORDER BY day)
              QUALIFY lag(day) OVER w IS NULL OR (t, s, d) IS DISTINCT FROM (lag(t) OVER w, lag(s) OVER w, lag(d) OVER w))
SELECT * FROM (SELECT CAST(emp_no AS VARCHAR) AS EmpNo, day AS ValidFrom, lead(day) OVER (PARTITION BY emp_no ORDER BY day) AS ValidTo,
                      t AS Title, s AS SalaryAmount, d AS DepartmentId FROM runs)
WHERE coalesce(Title, CAST(SalaryAmount AS VARCHAR), DepartmentId) IS NOT NULL
"""
