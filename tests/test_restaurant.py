"""Restaurant rules on small made-up tables."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from starloom import session
from starloom.plans import restaurant as R

T = dt.datetime(2024, 5, 1, 12)


def _d(x):
    return Decimal(str(x)).quantize(Decimal("0.01"))


LINE = "line_id long, order_id long, dish_id long, quantity int, price decimal(18,2), note string, status string"
INVOICE = ("invoice_id long, order_id long, employee_id long, issued_at timestamp_ntz, total decimal(18,2), "
           "discount_pct decimal(18,2), method string, status string")
ORDER = "order_id long, table_id long, guest_id long, employee_id long, ordered_at timestamp_ntz, status string"


def test_invoice_totals_discount_net_and_points(spark):
    lines = spark.createDataFrame([(1, 10, 5, 2, _d(55000), None, "done"), (2, 10, 6, 1, _d(30000), None, "cancelled")],
                                  LINE)
    inv = spark.createDataFrame([(100, 10, 1, T, _d(0), _d(10), "cash", "unpaid")], INVOICE)
    out = R.recompute_invoice_totals(inv, lines, lines.select("order_id")).first()
    assert (out.total, out.discount, out.net) == (_d(110000), _d(11000), _d(99000))
    orders = spark.createDataFrame([(10, 1, 7, 1, T, "served"), (11, 1, None, 1, T, "served")], ORDER)
    guests = spark.createDataFrame([(7, "Guest", None, None, 3)], "guest_id long, name string, phone string, "
                                                                   "email string, points int")
    before = spark.createDataFrame([(100, 10, "unpaid", _d(99000))], "invoice_id long, order_id long, status string, "
                                                                     "net decimal(18,2)")
    after = spark.createDataFrame([(100, 10, "paid", _d(99000)), (101, 11, "paid", _d(50000))],
                                  "invoice_id long, order_id long, status string, net decimal(18,2)")
    assert R.accrue_loyalty_points(guests, orders, before, after).first().points == 3 + 9


def test_invoices_are_read_once_for_their_totals(spark):
    lines = spark.createDataFrame([(1, 10, 5, 2, _d(50), None, "done"), (2, 11, 5, 1, _d(30), None, "done")], LINE)
    inv = spark.createDataFrame([(100, 10, _d(1), _d(10), _d(3), _d(4)), (101, 11, _d(7), _d(10), _d(5), _d(6)), (102, 12, _d(8), _d(0), _d(0), _d(8))],
                                "invoice_id long, order_id long, " + ", ".join(f"{c} decimal(18,2)" for c in ("total", "discount_pct", "discount", "net")))
    out = R.recompute_invoice_totals(inv, lines, spark.createDataFrame([(10,), (12,), (10,)], "order_id long"))
    got = {r.invoice_id: (r.total, r.discount, r.net) for r in out.collect()}
    # The invoice of an order that didn't change keeps all its amounts.
    assert got == {100: (_d(100), _d(10), _d(90)), 101: (_d(7), _d(5), _d(6)), 102: (_d(0), _d(0), _d(0))}
    assert out._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD [invoice_id") == 1


def test_guard_paid_invoices(spark):
    before = spark.createDataFrame([(1, "paid"), (2, "paid"), (3, "paid"), (4, "unpaid")],
                                   "invoice_id long, status string")
    after = spark.createDataFrame([(2, "refunded"), (3, "cancelled"), (4, "cancelled"), (5, "paid")],
                                  "invoice_id long, status string")
    got = {r.invoice_id: (r.action, r.accepted) for r in R.guard_paid_invoices(before, after).collect()}
    assert got == {1: ("delete", False), 2: ("update", True), 3: ("update", False), 4: ("update", True),
                   5: ("insert", True)}


def test_edits_of_a_paid_invoice_are_rejected(spark):
    kind = "invoice_id long, status string, total int"
    before = spark.createDataFrame([(1, "paid", 10), (2, "paid", 10), (3, "unpaid", 10), (4, "paid", 10), (5, "paid", None)], kind)
    after = spark.createDataFrame([(1, "paid", 99), (2, "refunded", 10), (3, "unpaid", 99), (4, "paid", 10), (5, None, None)], kind)
    got = {r.invoice_id: r.accepted for r in R.guard_paid_invoices(before, after).collect()}
    assert got == {1: False, 2: True, 3: True, 5: False}


def test_table_occupancy(spark):
    tables = spark.createDataFrame([(i, "free" if i != 3 else "in_use") for i in range(1, 6)], "table_id long, status string")
    before = spark.createDataFrame([(12, 3, None, 1, T, "served")], ORDER)
    after = spark.createDataFrame([(10, 1, None, 1, T, "cooking"), (11, 2, None, 1, T, "completed"), (12, 3, None, 1, T, "completed"),
                                   (13, 4, None, 1, T, "cancelled")], ORDER)
    got = {r.table_id: r.status for r in R.apply_table_occupancy(tables, before, after).collect()}
    assert got == {1: "in_use", 2: "free", 3: "free", 4: "free", 5: "free"}


def test_order_requested_twice_gets_one_invoice(spark):
    orders = spark.createDataFrame([(10, 1, None, 1, T, "served")], ORDER)
    lines = spark.createDataFrame([(1, 10, 5, 1, _d(100), None, "done")], LINE)
    twice = spark.createDataFrame([(10, 4, _d(10), "cash"), (10, 2, _d(0), "card")],
                                  "order_id long, employee_id long, discount_pct decimal(18,2), method string")
    got = R.settle_orders(twice, orders, spark.createDataFrame([], INVOICE), lines, "2024-05-02 00:00:00").collect()
    assert [(r.order_id, r.employee_id, r.net) for r in got] == [(10, 2, _d(100))]


def test_receipt_totals(spark):
    receipts = spark.createDataFrame([(1, _d(5)), (2, _d(7)), (3, _d(9))], "receipt_id long, total decimal(18,2)")
    lines = spark.createDataFrame([(1, 3, _d(2)), (1, 1, _d(4)), (3, 1, _d(1))], "receipt_id long, quantity int, price decimal(18,2)")
    changed = spark.createDataFrame([(1,), (2,)], "receipt_id long")
    got = {r.receipt_id: r.total for r in R.recompute_receipt_totals(receipts, lines, changed).collect()}
    assert got == {1: _d(10), 2: _d(0), 3: _d(9)}


def test_admit_orders(spark):
    tables = spark.createDataFrame([(1, "free"), (2, "in_use")], "table_id long, status string")
    staff = spark.createDataFrame([(9,)], "employee_id long")
    reqs = spark.createDataFrame([(1, 1, 9, T), (2, 1, 9, T + dt.timedelta(minutes=1)), (3, 2, 9, T), (4, 3, 9, T),
                                  (5, 1, 8, T)], "request_id long, table_id long, employee_id long, "
                                                 "requested_at timestamp_ntz")
    got = {r.request_id: r.reason for r in R.admit_orders(reqs, tables, staff).collect()}
    assert got == {1: None, 2: "another request took the table", 3: "table is not free",
                   4: "table does not exist", 5: "clerk does not exist"}


def test_merge_lines_and_settle(spark):
    lines = spark.createDataFrame([(1, 10, 5, 1, _d(100), None, "waiting"), (2, 10, 6, 1, _d(50), None, "done")], LINE)
    orders = spark.createDataFrame([(10, 1, None, 1, T, "cooking"), (11, 1, None, 1, T, "completed")], ORDER)
    dishes = spark.createDataFrame([(5, _d(120), True), (6, _d(60), True), (7, _d(70), False)],
                                   "dish_id long, price decimal(18,2), active boolean")
    reqs = spark.createDataFrame([(10, 5, 2), (10, 6, 1), (10, 7, 1), (11, 5, 1)],
                                 "order_id long, dish_id long, quantity int")
    out = {r.line_id: r for r in R.merge_order_lines(lines, reqs, orders, dishes).collect()}
    assert out[1].quantity == 3 and out[1].change == "updated"
    new = [r for r in out.values() if r.change == "inserted"]
    assert [(r.order_id, r.dish_id, r.quantity, r.price, r.line_id) for r in new] == [(10, 6, 1, _d(60), 3)]
    invoices = spark.createDataFrame([], INVOICE)
    req = spark.createDataFrame([(10, 4, _d(10), "cash"), (11, 4, _d(0), "cash")],
                                "order_id long, employee_id long, discount_pct decimal(18,2), method string")
    settled = R.settle_orders(req, orders, invoices, lines, "2024-05-02 00:00:00").collect()
    assert [(r.order_id, r.total, r.net, r.status) for r in settled] == [(10, _d(150), _d(135), "paid")]


def test_soft_delete_categories(spark):
    cats = spark.createDataFrame([(1, "Soup", True), (2, "Tea", True)], "category_id long, name string, active boolean")
    dishes = spark.createDataFrame([(1, 1, True), (2, 2, False)], "dish_id long, category_id long, active boolean")
    got = {r.category_id: (r.active, r.reason) for r in
           R.soft_delete_categories(cats, dishes, spark.createDataFrame([(1,), (2,)], "category_id long")).collect()}
    assert got == {1: (True, "category has an active dish"), 2: (False, None)}


def _tables(spark):
    """One evening, made up: a paid order, one in the kitchen, and one served but unpaid."""
    money = "decimal(18,2)"
    rows = {
        "order": ([(10, 1, 7, 1, T, "completed"), (11, 2, None, 1, T, "cooking"), (12, 1, 7, 2, T, "served")], ORDER),
        "order_line": ([(1, 10, 5, 2, _d(100), None, "done"), (2, 10, 6, 1, _d(70), None, "cancelled"),
                        (3, 11, 6, 3, _d(70), "hot", "waiting"), (4, 12, 5, 1, _d(50), None, "done")], LINE),
        "invoice": ([(100, 10, 2, T, _d(200), _d(10), "cash", "paid", _d(20), _d(180)),
                     (101, 12, 2, T, _d(50), _d(0), "card", "unpaid", _d(0), _d(50))], f"{INVOICE}, discount {money}, net {money}"),
        "dish": ([(5, "Soup"), (6, "Tea")], "dish_id long, name string"),
        "recipe": ([(5, 1, _d(0.5))], f"dish_id long, ingredient_id long, quantity {money}"),
        "ingredient": ([(1, "Salt", "kg", 1)], "ingredient_id long, name string, unit string, branch_id long"),
        "receipt": ([(1, "approved"), (2, "draft")], "receipt_id long, status string"),
        "receipt_line": ([(1, 1, _d(3)), (2, 1, _d(9))], f"receipt_id long, ingredient_id long, quantity {money}"),
        "stocktake": ([(1, T, 1)], "stocktake_id long, taken_at timestamp_ntz, branch_id long"),
        "stocktake_line": ([(1, 1, 1, _d(1.5))], f"line_id long, stocktake_id long, ingredient_id long, counted {money}"),
        "guest": ([(7, "Ann", "555-01", None), (8, "Bo", None, "bo@example.com")], "guest_id long, name string, phone string, email string"),
        "employee": ([(1, "Cy", "waiter"), (2, "Di", "cashier")], "employee_id long, name string, role string"),
        "dining_table": ([(1, "A", "in_use"), (2, "B", "in_use"), (3, "C", "free")], "table_id long, label string, status string"),
    }
    return {name: spark.createDataFrame(*table) for name, table in rows.items()}


def test_reports_of_one_evening(spark):
    r, day = _tables(spark), T.date()
    may = ("2024-05-01", "2024-05-31")

    def got(df):
        return sorted(map(tuple, df.collect()))

    assert got(R.revenue_by_payment_method(r, *may)) == [(day, 1, 1, 200, 20, 180, 180, 0, 0, 0)]
    assert got(R.best_selling_dishes(r, *may)) == [(1, 5, "Soup", 2, 200, 100, 1)]
    assert got(R.ingredient_stock(r)) == [(1, "Salt", "kg", 1, 3, 1, 2)]
    assert got(R.stocktake_variance(r)) == [(1, 1, 1, 1, Decimal("1.5"), 2, Decimal("-0.5"))]
    assert got(R.search_guests(r, "555")) == [(7, "Ann", "555-01", None, 2, 180)]
    assert got(R.search_guests(r, "BO@")) == [(8, "Bo", None, "bo@example.com", 0, 0)]
    assert got(R.staff_performance(r, *may)) == [(1, "Cy", "waiter", 2, 0, 0, None), (2, "Di", "cashier", 1, 1, 180, 180)]
    assert got(R.staff_performance(r, "2024-06-01", "2024-06-30"))[1] == (2, "Di", "cashier", 1, 0, 0, None)
    assert got(R.invoice_details(r)) == [(100, 10, T, "A", "Ann", "Di", 200, 10, 180, "cash", "paid"), (101, 12, T, "A", "Ann", "Di", 50, 0, 50, "card", "unpaid")]
    assert got(R.kitchen_queue(r)) == [(3, 11, "B", "Tea", 3, "hot", "waiting", T)]
    assert got(R.table_status(r)) == [(1, "A", "in_use", 12, "served", "Ann", 1), (2, "B", "in_use", 11, "cooking", None, 1), (3, "C", "free", None, None, None, 0)]


def test_anonymous_orders_do_not_meet_in_one_task(spark):
    r = _tables(spark)
    n = 800
    r["order"] = spark.range(n).selectExpr("id as order_id", "1L as table_id", "if(id = 0, 7L, null) as guest_id")
    r["invoice"] = spark.range(n).selectExpr(
        "id as invoice_id", "id as order_id", "1L as employee_id", "timestamp_ntz'2024-05-01' as issued_at", "1.0 as total", "0.0 as discount_pct",
        "1.0 as net", "'cash' as method", "'paid' as status")
    r["dining_table"], r["employee"] = r["dining_table"].hint("broadcast"), r["employee"].hint("broadcast")
    r["guest"] = r["guest"].hint("merge")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = R.invoice_details(r).select("guest_name", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert [x.guest_name for x in out if x.guest_name] == ["Ann"] and len(out) == n
    assert len({x.part for x in out if not x.guest_name}) > 1


def test_more_invoices_are_compared_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_PART", 10)
    before = spark.range(100).selectExpr("id as invoice_id", "id as order_id", "'unpaid' as status", "20000.0 as net")
    after = before.withColumn("status", F.lit("paid"))
    guarded = R.guard_paid_invoices(before.hint("merge"), after)
    assert guarded.rdd.getNumPartitions() == 20 and guarded.count() == 100


def test_more_new_paid_invoices_are_found_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_PART", 10)
    before = spark.range(100).selectExpr("id as invoice_id", "id as order_id", "'unpaid' as status", "20000.0 as net")
    after = before.withColumn("status", F.lit("paid"))
    orders = spark.range(100).selectExpr("id as order_id", "7L as guest_id")
    out = R.accrue_loyalty_points(spark.createDataFrame([(7, 1)], "guest_id long, points int"), orders, before, after)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression \[invoice_id#\d+L?\], 20\b", plan) and re.search(r"RepartitionByExpression \[order_id#\d+L?\], 10\b", plan)
    assert out.first().points == 1 + 100 * 2


def test_spend_of_more_orders_is_summed_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_PART", 10)
    r = _tables(spark)
    r["order"] = spark.range(100).selectExpr("id as order_id", "7L as guest_id")
    r["invoice"] = spark.range(100).selectExpr("id as order_id", "'paid' as status", "2.0 as net")
    out = R.search_guests(r, "ann")
    assert re.search(r"RepartitionByExpression \[order_id#\d+L?\], 10\b", out._jdf.queryExecution().optimizedPlan().toString())
    assert [(x.orders, x.paid_spend) for x in out.collect()] == [(100, 200)]
