"""Versions as of a day, deliveries compared and applied, late members and
matched people, on rows that are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal as D


from ledgerloom.operators.asof import as_of
from ledgerloom.operators.deltas import apply_changes, compare_deliveries
from ledgerloom.plans import deliveries, late_members, people, timelines
from ledgerloom.sources.storage import TableStore
from ledgerloom.sources.tables import HR_EMPLOYEE, HR_HISTORY, ORDER_LINE, RENTAL, RENTER

from .conftest import rows

DAY = dt.datetime(2024, 1, 1)


def test_as_of_join_equals_brute_force_and_spreads_a_hot_key(spark):
    rng = random.Random(1)
    versions = sorted({(rng.choice("abc"), rng.randint(100, 999)) for _ in range(40)})
    facts = [(i, rng.choice(["a"] * 6 + ["b", "c", "d", None]), rng.choice([None, *range(50, 1100, 3)])) for i in range(900)]
    left = spark.createDataFrame(facts, "version int, key string, at int")  # a column named like the result's
    left = left.withColumnRenamed("version", "id")
    right = spark.createDataFrame(versions, "key string, since int")
    joined = as_of(left, right, "key", "at", "since", block=lambda t: (t / 100).cast("int"))
    got = {r.id: r.version and tuple(r.version) for r in joined.collect()}
    want = {i: max((v for v in versions if key == v[0] and at is not None and v[1] <= at), default=None) for i, key, at in facts}
    assert got == want and len(got) == 900
    plan = joined._jdf.queryExecution().toString()
    assert "hashpartitioning(key" in plan and "block" in plan.split("hashpartitioning(key")[-1][:20]


def line(order, product, price=1.0, quantity=1, discount=0.0, date=DAY):
    return (order, product, price, quantity, discount, date, "AAAAAA", None, None, None, 1, *[None] * 6)


def test_changes_lead_from_one_delivery_to_the_next(spark):
    rng = random.Random(2)
    old = [line(rng.randint(1, 30), rng.choice([None, 1, 2]), rng.choice([None, 1.0, 2.0])) for _ in range(200)]
    new = [r for r in old if r[0] > 3] + [line(rng.randint(25, 40), None, rng.choice([None, 3.0])) for _ in range(30)]
    earlier, later = (spark.createDataFrame(t, ORDER_LINE) for t in (old, new))
    changes = compare_deliveries(earlier, later, deliveries.LINE_KEY)
    assert rows(apply_changes(earlier, changes)) == rows(later)
    for r in changes.collect():
        was, now = ({(x[0], x[1]) for x in t} for t in (old, new))
        key = (r.order_id, r.product_id)
        assert r.Change == ("inserted" if key not in was else "deleted" if key not in now else "changed")
        assert (r.EarlierCopies, r.LaterCopies) == (old.count(tuple(r)[3:]), new.count(tuple(r)[3:]))
    assert compare_deliveries(earlier, earlier.orderBy("order_id"), deliveries.LINE_KEY).count() == 0


def test_the_mart_follows_changes_and_leaves_other_months_alone(spark, scratch):
    feb, mar = DAY + dt.timedelta(31), DAY + dt.timedelta(60)
    old = [line(1, 1, 5.0, 2), line(1, 1, 5.0, 2), line(2, 1, date=feb), line(3, 2, date=feb), line(4, 1, date=mar)]
    new = [line(1, 1, 5.0, 2), line(2, 1, 4.0, date=feb), line(2, 1, None, date=feb), line(4, 1, date=mar), line(5, 2)]
    products = spark.createDataFrame([(11, "NORTHWIND", "1"), (12, "NORTHWIND", "2")], "ProductKey long, SourceSystem string, SourceProductId string")
    earlier, later = (spark.createDataFrame(t, ORDER_LINE) for t in (old, new))
    deliveries.build_sales_mart(f"{scratch}/mart", earlier, products, 1)
    deliveries.build_sales_mart(f"{scratch}/whole", later, products, 2)
    changes = compare_deliveries(earlier, later, deliveries.LINE_KEY)
    files = {r[0] for r in spark.read.parquet(f"{scratch}/mart").where("Month = 3").select("_metadata.file_path").collect()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in deliveries.update_sales_mart(f"{scratch}/mart", changes, products, 2).collect()}
    assert got == {
        (11, 2024, 1): (D("10.00"), 2, D("5.00"), D("0.00"), "unchanged"), (12, 2024, 1): (D("1.00"), 1, D("1.00"), D("0.00"), "inserted"),
        (11, 2024, 2): (D("4.00"), 2, D("4.00"), D("0.00"), "updated"), (12, 2024, 2): (None,) * 4 + ("deleted",),
        (11, 2024, 3): (D("1.00"), 1, D("1.00"), D("0.00"), "unchanged"),
    }
    mart, whole = (rows(deliveries.read_sales_mart(spark, f"{scratch}/{name}")) for name in ("mart", "whole"))
    assert mart == whole
    again = deliveries.update_sales_mart(f"{scratch}/mart", changes, products, 2)
    assert {r.Change for r in again.collect()} == {"unchanged"}
    assert rows(deliveries.read_sales_mart(spark, f"{scratch}/mart")) == whole
    assert files == {r[0] for r in spark.read.parquet(f"{scratch}/mart").where("Month = 3").select("_metadata.file_path").collect()}


def test_placeholders_are_completed_under_their_key(spark, scratch):
    def renter(id, name="Ann"):
        return (id, 1, name, "Lee", None, None, "1", DAY, DAY)

    def rental(id, customer):
        return (id, DAY, 1, customer, None, 1, None, DAY)

    store = TableStore(spark, scratch)

    def load(renters, rentals):
        found = late_members.load_renters(store, spark.createDataFrame(renters, RENTER), spark.createDataFrame(rentals, RENTAL))
        return [(r.CustomerKey, r.customer_id, r.FirstName, r.Status) for r in found.orderBy("CustomerKey").collect()]

    first = load([renter(5)], [rental(1, 9), rental(2, 7), rental(2, 7), rental(3, None)])
    assert first == [(1, 5, "Ann", "regular"), (2, 7, None, "placeholder"), (3, 9, None, "placeholder")]
    second = [(1, 5, "Bo", "regular"), (2, 7, "Ann", "completed"), (3, 9, None, "placeholder"), (4, 6, "Ann", "regular")]
    delivered = [renter(5, "Bo"), renter(6), renter(7)], [rental(1, 9), rental(2, 7), rental(3, None), rental(4, 6)]
    assert load(*delivered) == second and load(*delivered) == second
    assert rows(store.read(late_members.RENTALS)) == [(1, 3), (2, 2), (3, None), (4, 4)]


def test_people_match_as_in_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    names = ["".join(rng.choices("ab", k=rng.randint(0, 7))) for _ in range(40)] + ["Ann  Lee"] * 60 + ["ann\tlee ", "ann le"]
    records = [(rng.choice(["SAKILA", "NORTHWIND", "EMPLOYEES"]), str(i), name, None) for i, name in enumerate(names)]
    table = spark.createDataFrame(records, "SourceSystem string, id string, FirstName string, LastName string")
    plain = {f"p:{s}:{i}": (s, " ".join(n.lower().split())) for s, i, n, _ in records}

    def close(a, b):
        if abs(len(a) - len(b)) > 1:
            return False
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(a, b)) <= 1
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    group = {r: r for r in plain}
    linked, changed = set(), True
    while changed:
        changed = False
        for a, (s, n) in plain.items():
            for b, (t, m) in plain.items():
                if s != t and n and m and close(n, m):
                    linked.add(a)
                    if group[b] < group[a]:
                        group[a], changed = group[b], True
    found = people.match_people(people.person_records(table, "p", "id"))
    assert rows(found) == sorted((r, plain[r][1], group[r]) for r in linked)


def test_a_timeline_holds_what_each_day_says(spark):
    rng = random.Random(4)
    start = dt.date(2024, 1, 1)

    def period(emp):
        a, b = (start + dt.timedelta(rng.randint(0, 40)) for _ in range(2))
        kind = rng.choice(["title", "salary", "dept", "manager"])
        value = rng.choice([None, 1, 2, 3])
        text = value and f"x{value}"
        return (emp, kind, value and value + 0.005, text, text, None, a, b)

    history = [period(rng.choice([1, 2, 3])) for _ in range(90)]
    staff = spark.createDataFrame([(n, "a", "b", None, None, None) for n in (1, 2)], HR_EMPLOYEE)
    found = timelines.employee_timeline(spark.createDataFrame(history * 2, HR_HISTORY), staff).collect()
    for emp in (1, 2, 3):
        for day in (start + dt.timedelta(n) for n in range(45)):
            held = []
            for kind, place in (("title", 3), ("salary", 2), ("dept", 4)):
                valid = [(p[6], p[7], p[place]) for p in history if p[:2] == (emp, kind) and p[6] <= day < p[7] and p[place] is not None]
                held.append(max(valid)[2] if valid else None)
            got = [r for r in found if r.EmpNo == str(emp) and r.ValidFrom <= day < r.ValidTo]
            if emp == 3 or held == [None] * 3:
                assert got == []
            else:
                (row,) = got
                pay = held[1] and D(int(held[1])) + D("0.01")
                assert (row.Title, row.SalaryAmount, row.DepartmentId) == (held[0], pay, held[2])
    ordered = sorted(found, key=lambda r: (r.EmpNo, r.ValidFrom))
    for a, b in zip(ordered, ordered[1:]):
        assert a.EmpNo != b.EmpNo or a.ValidTo < b.ValidFrom or tuple(a)[3:] != tuple(b)[3:]
