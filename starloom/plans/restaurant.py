"""Restaurant ordering, billing and stock, as batch jobs.

The source system enforces these rules row by row in triggers and stored
procedures.  Here each rule is a set operation over a batch of changes or
requests: it returns the next state of the affected table, and requests it
refuses come back with a ``reason`` instead of raising an error.

Tables (a mapping ``r`` of name to DataFrame): menu_category, dish,
dining_table, guest, employee, ingredient, recipe, receipt, receipt_line,
stocktake, stocktake_line, order, order_line, invoice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import MONEY, in_days, money, round_money
from starloom.operators.positions import dense_keys
from starloom.session import checkpoint_root, sized_parts

Tables = Mapping[str, DataFrame]
QTY = "decimal(18,3)"
OPEN_ORDER = ["processing", "cooking"]
LIVE_INVOICE = ["unpaid", "paid"]


def line_totals(lines: DataFrame) -> DataFrame:
    """Σ quantity × price of uncancelled lines per order."""
    live = lines.filter(F.col("status") != "cancelled")
    return live.groupBy("order_id").agg(money(F.sum(F.col("quantity") * F.col("price"))).alias("total"))


def recompute_invoice_totals(invoices: DataFrame, lines: DataFrame, changed_orders: DataFrame) -> DataFrame:
    """Invoices of the changed orders get total from their uncancelled lines
    (0 if none), discount = total × pct / 100 and net = total − discount;
    other invoices are returned unchanged."""
    changed = changed_orders.select("order_id").distinct()
    totals = line_totals(lines.join(changed, "order_id", "left_semi")).withColumnRenamed("total", "_total")
    renewed = changed.join(totals, "order_id", "left").select("order_id", F.coalesce("_total", F.lit(0).cast(MONEY)).alias("_total"))
    hit = F.col("_total").isNotNull()
    out = invoices.join(renewed, "order_id", "left").withColumn("total", F.coalesce("_total", "total"))
    discount = round_money(F.col("total") * F.col("discount_pct") / 100)
    out = out.withColumn("discount", F.when(~hit, F.col("discount")).otherwise(discount) if "discount" in invoices.columns else discount)
    net = money(F.col("total") - F.col("discount"))
    out = out.withColumn("net", F.when(~hit, F.col("net")).otherwise(net) if "net" in invoices.columns else net)
    return out.select(*[c for c in invoices.columns if c not in ("discount", "net")], "discount", "net")


def recompute_receipt_totals(receipts: DataFrame, lines: DataFrame, changed: DataFrame) -> DataFrame:
    """Goods receipts of ``changed`` get total = Σ quantity × price."""
    ids = changed.select("receipt_id").distinct()
    totals = lines.join(ids, "receipt_id", "left_semi").groupBy("receipt_id").agg(
        money(F.sum(F.col("quantity") * F.col("price"))).alias("_t"))
    out = receipts.join(totals, "receipt_id", "left").join(ids.withColumn("_hit", F.lit(1)), "receipt_id", "left")
    out = out.withColumn("total", F.when(F.col("_hit").isNotNull(), F.coalesce(F.col("_t"), F.lit(0).cast(MONEY)))
                         .otherwise(F.col("total")))
    return out.select(*receipts.columns)


def apply_table_occupancy(tables: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """A new uncancelled order occupies its table; an order moving to
    completed or cancelled frees it, also one that was placed and completed
    since ``before``.  The latest event per table wins."""
    b = before.select("order_id", F.col("status").alias("_old"))
    j = after.select("order_id", "table_id", "status", "ordered_at").join(b, "order_id", "left")
    occupy = j.filter(F.col("_old").isNull() & (F.col("status") != "cancelled")).select(
        "table_id", F.col("ordered_at").alias("at"), F.when(F.col("status") == "completed", "free").otherwise("in_use").alias("new_status"))
    free = j.filter(F.col("_old").isNotNull() & ~F.col("_old").isin("completed", "cancelled")
                    & F.col("status").isin("completed", "cancelled")).select(
        "table_id", F.col("ordered_at").alias("at"), F.lit("free").alias("new_status"))
    events = occupy.unionByName(free)
    last = events.groupBy("table_id").agg(F.max_by("new_status", F.struct("at", F.col("new_status") == "free"))
                                          .alias("new_status"))
    out = tables.join(last, "table_id", "left")
    return out.withColumn("status", F.coalesce(F.col("new_status"), F.col("status"))).select(*tables.columns)


def _invoice_parts(before: DataFrame, after: DataFrame) -> int:
    """Parts for joining two states of the invoices."""
    return sized_parts(before.select("invoice_id").union(after.select("invoice_id")))


def _order_guests(orders: DataFrame) -> DataFrame:
    """The guest of each order, dealt by order over as many parts as their number asks for."""
    return orders.select("order_id", "guest_id").repartition(sized_parts(orders), "order_id")


def guard_paid_invoices(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per changed invoice: deleting a paid invoice, or updating anything of it
    while it doesn't become refunded, is rejected; other changes pass."""
    columns = [c for c in before.columns if c in after.columns and c != "invoice_id"]
    b = before.select("invoice_id", F.struct(*columns).alias("_old")).repartition(_invoice_parts(before, after), "invoice_id")
    a = after.select("invoice_id", F.struct(*columns).alias("_new"))
    j = b.join(a, "invoice_id", "full").filter(~F.col("_old").eqNullSafe(F.col("_new")))
    j = j.withColumns({"old_status": F.col("_old.status"), "new_status": F.col("_new.status")})
    action = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")
    paid = F.col("old_status").eqNullSafe(F.lit("paid"))
    reason = (F.when(paid & F.col("_new").isNull(), "paid invoice cannot be deleted")
              .when(paid & ~F.col("new_status").eqNullSafe(F.lit("refunded")), "paid invoice may only become refunded"))
    return j.select("invoice_id", action.alias("action"), "old_status", "new_status",
                    reason.isNull().alias("accepted"), reason.alias("reason"))


def accrue_loyalty_points(guests: DataFrame, orders: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Add ``floor(net / 10000)`` points per invoice that becomes paid (an
    insert already paid counts); anonymous orders earn nothing."""
    b = before.select("invoice_id", F.col("status").alias("_old")).repartition(_invoice_parts(before, after), "invoice_id")
    became = after.join(b, "invoice_id", "left").filter(
        (F.col("status") == "paid") & (F.col("_old").isNull() | (F.col("_old") != "paid")))
    earned = became.join(_order_guests(orders), "order_id").filter(F.col("guest_id").isNotNull())
    per = earned.groupBy("guest_id").agg(F.sum(F.floor(F.col("net") / 10000)).cast("int").alias("_add"))
    out = guests.join(per, "guest_id", "left")
    return out.withColumn("points", (F.col("points") + F.coalesce(F.col("_add"), F.lit(0))).cast("int")).select(
        *guests.columns)


def soft_delete_categories(categories: DataFrame, dishes: DataFrame, ids: DataFrame) -> DataFrame:
    """Requested categories become inactive unless one of their dishes is
    active; those are returned with a reason."""
    req = ids.select("category_id").distinct()
    busy = dishes.filter(F.col("active")).select("category_id").distinct().withColumn("_busy", F.lit(1))
    j = categories.join(req.withColumn("_req", F.lit(1)), "category_id", "left").join(busy, "category_id", "left")
    requested = F.col("_req").isNotNull()
    rejected = requested & F.col("_busy").isNotNull()
    return j.select(*[c for c in categories.columns if c != "active"],
                    F.when(requested & ~rejected, F.lit(False)).otherwise(F.col("active")).alias("active"),
                    F.when(rejected, "category has an active dish").alias("reason"))


def admit_orders(requests: DataFrame, tables: DataFrame, staff: DataFrame) -> DataFrame:
    """Accept a request when its table exists and is free and its clerk
    exists; of several requests for one table the first wins."""
    t = tables.select("table_id", F.col("status").alias("table_status"))
    s = staff.select(F.col("employee_id"), F.lit(1).alias("_clerk"))
    j = requests.join(t, "table_id", "left").join(s, "employee_id", "left")
    # Requests per table: a window over one table's requests in one batch.
    first = F.row_number().over(Window.partitionBy("table_id").orderBy("requested_at", "request_id")) == 1
    reason = (F.when(F.col("table_status").isNull(), "table does not exist")
              .when(F.col("table_status") != "free", "table is not free")
              .when(F.col("_clerk").isNull(), "clerk does not exist"))
    j = j.withColumn("reason", reason)
    valid = j.filter(F.col("reason").isNull()).withColumn("_first", first)
    valid = valid.withColumn("reason", F.when(~F.col("_first"), "another request took the table"))
    out = j.filter(F.col("reason").isNotNull()).unionByName(valid.drop("_first"))
    return out.select(*requests.columns, F.col("reason").isNull().alias("accepted"), "reason")


def merge_order_lines(lines: DataFrame, requests: DataFrame, orders: DataFrame, dishes: DataFrame) -> DataFrame:
    """Add requested dishes to open orders: raise the waiting line's
    quantity, or insert a line at the dish's current price.  Returns the
    next state of the lines with ``change`` = updated, inserted or None."""
    ok_orders = orders.filter(F.col("status").isin(*OPEN_ORDER)).select("order_id")
    ok_dishes = dishes.filter(F.col("active")).select("dish_id", F.col("price").alias("_price"))
    req = (requests.join(ok_orders, "order_id", "left_semi").join(ok_dishes, "dish_id")
           .groupBy("order_id", "dish_id").agg(F.sum("quantity").cast("int").alias("_add"), F.first("_price")
                                               .alias("_price")))
    waiting = lines.filter(F.col("status") == "waiting")
    target = waiting.groupBy("order_id", "dish_id").agg(F.min("line_id").alias("_target"))
    checkpoint_root(lines.sparkSession)
    plan = req.join(target, ["order_id", "dish_id"], "left").checkpoint()  # both updates and inserts come from it
    upd = plan.filter(F.col("_target").isNotNull()).select("order_id", F.col("_target").alias("line_id"), "_add")
    # By order as well, so that lines kept together by order stay where they are.
    out = lines.join(upd, ["order_id", "line_id"], "left").select(*lines.columns, "_add").withColumn(
        "quantity", (F.col("quantity") + F.coalesce(F.col("_add"), F.lit(0))).cast("int")).withColumn(
        "change", F.when(F.col("_add").isNotNull(), "updated"))
    new = plan.filter(F.col("_target").isNull())
    start = F.coalesce(lines.agg(F.max("line_id")).scalar(), F.lit(0)) + 1
    inserted = dense_keys(new, ["order_id", "dish_id"], "line_id", start).select(
        "line_id", "order_id", "dish_id", F.col("_add").alias("quantity"), F.col("_price").alias("price"),
        F.lit(None).cast("string").alias("note"), F.lit("waiting").alias("status"), F.lit("inserted").alias("change"))
    return out.drop("_add").unionByName(inserted.select(*lines.columns, "change"))


def settle_orders(requests: DataFrame, orders: DataFrame, invoices: DataFrame, lines: DataFrame,
                  run_ts) -> DataFrame:
    """Issue a paid invoice for each requested order that is processing,
    cooking or served and has no live invoice; those orders complete.  Of
    several requests for an order, the one with the smallest clerk id, discount
    and method counts.
    Returns the issued invoices (with the order's new status)."""
    live = invoices.filter(F.col("status").isin(*LIVE_INVOICE)).select("order_id")
    req = requests.select("order_id", "employee_id", F.coalesce(F.col("discount_pct"), F.lit(0).cast(MONEY))
                          .alias("discount_pct"), "method")
    req = req.groupBy("order_id").agg(F.min(F.struct("employee_id", "discount_pct", "method")).alias("r")).select("order_id", "r.*")
    ok = (req.join(orders.filter(F.col("status").isin("processing", "cooking", "served")).select("order_id"),
                   "order_id", "left_semi").join(live, "order_id", "left_anti"))
    totals = line_totals(lines.join(ok.select("order_id"), "order_id", "left_semi"))
    j = ok.join(totals, "order_id", "left").withColumn("total", F.coalesce(F.col("total"), F.lit(0).cast(MONEY)))
    start = F.coalesce(invoices.agg(F.max("invoice_id")).scalar(), F.lit(0)) + 1
    ts = F.to_timestamp_ntz(F.lit(str(run_ts)))
    out = dense_keys(j, ["order_id"], "invoice_id", start).select(
        "invoice_id", "order_id", "employee_id", ts.alias("issued_at"), "total",
        F.col("discount_pct").cast(MONEY).alias("discount_pct"), "method", F.lit("paid").alias("status"))
    out = out.withColumn("discount", round_money(F.col("total") * F.col("discount_pct") / 100))
    return out.withColumn("net", money(F.col("total") - F.col("discount"))).withColumn("order_status",
                                                                                       F.lit("completed"))


def _paid(r: Tables) -> DataFrame:
    return r["invoice"].filter(F.col("status") == "paid")


def revenue_by_payment_method(r: Tables, start, end) -> DataFrame:
    inv = _paid(r).filter(in_days("issued_at", start, end))
    net = F.col("net")

    def by(*methods):
        return money(F.coalesce(F.sum(F.when(F.col("method").isin(*methods), net)), F.lit(0)))

    return inv.groupBy(F.to_date("issued_at").alias("day")).agg(
        F.count(F.lit(1)).alias("invoices"), F.count_distinct("order_id").alias("orders"),
        money(F.sum("total")).alias("gross"), money(F.sum("discount")).alias("discount"), money(F.sum(net)).alias("net"),
        by("cash").alias("cash"), by("transfer").alias("transfer"), by("card").alias("card"),
        by("wallet", "qr").alias("online"))


def best_selling_dishes(r: Tables, start, end, k: int = 10) -> DataFrame:
    paid_orders = _paid(r).filter(in_days("issued_at", start, end)).select("order_id").distinct()
    lines = r["order_line"].filter(F.col("status") != "cancelled").join(paid_orders, "order_id", "left_semi")
    per = lines.groupBy("dish_id").agg(
        F.sum("quantity").cast("long").alias("quantity"), money(F.sum(F.col("quantity") * F.col("price")))
        .alias("revenue"), round_money(F.avg("price")).alias("avg_price"),
        F.count_distinct("order_id").alias("orders"))
    top = per.orderBy(F.col("quantity").desc(), "dish_id").limit(k)
    top = top.join(r["dish"].select("dish_id", "name"), "dish_id", "left")
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("quantity").desc(), "dish_id"))).select(
        "rank", "dish_id", "name", "quantity", "revenue", "avg_price", "orders")


def ingredient_stock(r: Tables) -> DataFrame:
    """Approved receipt quantities minus recipe quantity × dishes sold on
    paid, uncancelled lines, per ingredient."""
    approved = r["receipt"].filter(F.col("status") == "approved").select("receipt_id")
    received = r["receipt_line"].join(approved, "receipt_id", "left_semi").groupBy("ingredient_id").agg(
        F.sum("quantity").alias("received"))
    paid_orders = _paid(r).select("order_id").distinct()
    sold = (r["order_line"].filter(F.col("status") != "cancelled").join(paid_orders, "order_id", "left_semi")
            .groupBy("dish_id").agg(F.sum("quantity").alias("sold")))
    used = sold.join(r["recipe"], "dish_id").groupBy("ingredient_id").agg(
        F.sum(F.col("sold") * F.col("quantity")).alias("used"))
    out = r["ingredient"].select("ingredient_id", "name", "unit", "branch_id").join(received, "ingredient_id", "left") \
        .join(used, "ingredient_id", "left")
    zero = F.lit(0).cast(QTY)
    return out.select("ingredient_id", "name", "unit", "branch_id",
                      F.coalesce(F.col("received"), zero).cast(QTY).alias("received"),
                      F.coalesce(F.col("used"), zero).cast(QTY).alias("used"),
                      (F.coalesce(F.col("received"), zero) - F.coalesce(F.col("used"), zero)).cast(QTY).alias("stock"))


def stocktake_variance(r: Tables) -> DataFrame:
    stock = ingredient_stock(r).select("ingredient_id", F.col("stock").alias("expected"))
    lines = r["stocktake_line"].join(r["stocktake"].select("stocktake_id", "taken_at", "branch_id"), "stocktake_id")
    out = lines.join(stock, "ingredient_id", "left")
    return out.select("line_id", "stocktake_id", "branch_id", "ingredient_id", "counted", "expected",
                      (F.col("counted") - F.coalesce(F.col("expected"), F.lit(0))).cast(QTY).alias("variance"))


def search_guests(r: Tables, keyword: str) -> DataFrame:
    k = keyword.lower()
    hit = (F.lower(F.col("name")).contains(k) | F.lower(F.coalesce(F.col("phone"), F.lit(""))).contains(k)
           | F.lower(F.coalesce(F.col("email"), F.lit(""))).contains(k))
    g = r["guest"].filter(hit)
    orders = r["order"].groupBy("guest_id").agg(F.count(F.lit(1)).alias("orders"))
    spend = _paid(r).join(_order_guests(r["order"]), "order_id").groupBy("guest_id").agg(
        money(F.sum("net")).alias("paid_spend"))
    out = g.join(orders, "guest_id", "left").join(spend, "guest_id", "left")
    return out.select("guest_id", "name", "phone", "email", F.coalesce("orders", F.lit(0)).alias("orders"),
                      F.coalesce("paid_spend", F.lit(0).cast(MONEY)).alias("paid_spend"))


def staff_performance(r: Tables, start, end) -> DataFrame:
    served = r["order"].groupBy("employee_id").agg(F.count(F.lit(1)).alias("orders_served"))
    inv = _paid(r).filter(in_days("issued_at", start, end)).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("paid_invoices"), money(F.sum("net")).alias("total_net"),
        round_money(F.avg("net")).alias("avg_net"))
    out = r["employee"].select("employee_id", "name", "role").join(served, "employee_id", "left").join(
        inv, "employee_id", "left")
    return out.select("employee_id", "name", "role", F.coalesce("orders_served", F.lit(0)).alias("orders_served"),
                      F.coalesce("paid_invoices", F.lit(0)).alias("paid_invoices"),
                      F.coalesce("total_net", F.lit(0).cast(MONEY)).alias("total_net"), "avg_net")


def invoice_details(r: Tables) -> DataFrame:
    # Anonymous orders match no guest; their order id in the key keeps them from all meeting in one task.
    anonymous = F.when(F.col("guest_id").isNull(), F.col("order_id"))
    o = r["order"].select("order_id", "table_id", F.struct("guest_id", anonymous.cast("long").alias("order_id")).alias("_guest"))
    guests = r["guest"].select(F.struct("guest_id", F.lit(None).cast("long").alias("order_id")).alias("_guest"), F.col("name").alias("guest_name"))
    j = (r["invoice"].join(o, "order_id").join(r["dining_table"].select("table_id", "label"), "table_id")
         .join(guests, "_guest", "left")
         .join(r["employee"].select("employee_id", F.col("name").alias("cashier")), "employee_id", "left"))
    return j.select("invoice_id", "order_id", "issued_at", F.col("label").alias("table_label"), "guest_name", "cashier",
                    "total", "discount_pct", "net", "method", "status")


def kitchen_queue(r: Tables) -> DataFrame:
    lines = r["order_line"].filter(F.col("status").isin("waiting", "cooking"))
    orders = r["order"].filter(F.col("status").isin(*OPEN_ORDER)).select("order_id", "table_id", "ordered_at")
    j = (lines.join(orders, "order_id").join(r["dish"].select("dish_id", F.col("name").alias("dish")), "dish_id")
         .join(r["dining_table"].select("table_id", "label"), "table_id"))
    return j.select("line_id", "order_id", F.col("label").alias("table_label"), "dish", "quantity", "note", "status",
                    "ordered_at")


def table_status(r: Tables) -> DataFrame:
    active = r["order"].filter(F.col("status").isin("processing", "cooking", "served"))
    live_lines = r["order_line"].filter(F.col("status") != "cancelled").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"))
    j = (active.select("order_id", "table_id", "guest_id", "status").join(live_lines, "order_id", "left")
         .join(r["guest"].select("guest_id", F.col("name").alias("guest_name")), "guest_id", "left"))
    out = r["dining_table"].select("table_id", "label", F.col("status").alias("table_status")).join(
        j.withColumnRenamed("status", "order_status"), "table_id", "left")
    return out.select("table_id", "label", "table_status", "order_id", "order_status", "guest_name",
                      F.coalesce(F.col("lines"), F.lit(0)).alias("lines"))

