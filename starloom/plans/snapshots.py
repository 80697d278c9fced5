"""What the warehouse looked like at a moment: daily stock, and months as they closed.

Both answer for all days or months in one pass over the images, never by a
loop over dates and never with a row per copy and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import MONEY, money, ratio
from starloom.session import scratch_path
from starloom.sources.raw import RawLayer


# --- daily stock ---------------------------------------------------------------

def held_periods(copies: DataFrame) -> DataFrame:
    """(inventory_id, store_id, first, after): days from ``first`` to before
    ``after`` (null: for good) on which a store holds a copy.

    A day's newest image decides where the copy is by its end.
    """
    daily = copies.groupBy("inventory_id", F.to_date("extracted_at").alias("first")).agg(F.max_by("store_id", "extracted_at").alias("store_id"))
    order = Window.partitionBy("inventory_id").orderBy("first")
    return daily.select("inventory_id", "store_id", "first", F.lead("first").over(order).alias("after"))


def out_periods(rentals: DataFrame) -> DataFrame:
    """(inventory_id, first, after): days on which a copy is out, as periods that don't overlap.

    Rentals that begin on one day are merged before they move, so a copy gives
    at most one row a day.
    """
    never = F.to_date(F.lit("9999-12-31"))
    days = rentals.select("inventory_id", F.to_date("rental_date").alias("first"), F.coalesce(F.to_date("return_date"), never).alias("after"))
    days = days.filter("after > first").groupBy("inventory_id", "first").agg(F.max("after").alias("after"))
    order = Window.partitionBy("inventory_id").orderBy("first")
    before = F.max("after").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = days.withColumn("opens", F.when(F.col("first") <= before, 0).otherwise(1))
    merged = opened.withColumn("period", F.sum("opens").over(order)).groupBy("inventory_id", "period")
    return merged.agg(F.min("first").alias("first"), F.max("after").alias("after")).drop("period")


def store_stock_daily(copies: DataFrame, rentals: DataFrame, start, end) -> DataFrame:
    """Copies held, out and free per store and day, from all ``copies`` images and current ``rentals``.

    Periods become a gain on their first day and a loss after their last; sums
    of these per store and day run up to the stock of each day.
    """
    low, high = F.to_date(F.lit(str(start))), F.date_add(F.to_date(F.lit(str(end))), 1)
    held = held_periods(copies).withColumn("after", F.coalesce("after", high))
    out = out_periods(rentals).withColumnsRenamed({"first": "out_first", "after": "out_after"})
    both = held.join(out, "inventory_id").filter((F.col("out_first") < F.col("after")) & (F.col("first") < F.col("out_after")))

    def events(periods: DataFrame, first: Column, after: Column, held: int, out: int) -> DataFrame:
        clipped = periods.select("store_id", F.greatest(first, low).alias("a"), F.least(after, high).alias("b")).filter("a < b")
        ends = F.explode(F.array(F.struct(F.col("a").alias("date"), F.lit(1).alias("sign")), F.struct(F.col("b").alias("date"), F.lit(-1).alias("sign"))))
        return clipped.select("store_id", ends.alias("e")).select(
            "store_id", "e.date", (F.col("e.sign") * held).alias("held"), (F.col("e.sign") * out).alias("out"))

    changes = events(held, F.col("first"), F.col("after"), 1, 0).unionByName(
        events(both, F.greatest("first", "out_first"), F.least("after", "out_after"), 0, 1))
    daily = changes.groupBy("store_id", "date").agg(F.sum("held").alias("held"), F.sum("out").alias("out"))
    order = Window.partitionBy("store_id").orderBy("date")
    levels = daily.select("store_id", "date", F.lead("date", 1).over(order).alias("next"),
                          F.sum("held").over(order).alias("copies_held"), F.sum("out").over(order).alias("copies_out"))
    days = F.explode(F.sequence("date", F.date_sub(F.coalesce("next", high), 1)))
    stock = levels.filter("copies_held > 0").select(days.alias("date"), "store_id", "copies_held", "copies_out")
    return stock.withColumns({"copies_free": F.col("copies_held") - F.col("copies_out"), "out_share": ratio("copies_out", "copies_held")})


def run_store_stock_daily(spark: SparkSession, data_dir: str, start="2020-01-01", end="2025-12-31") -> DataFrame:
    """The snapshot table: copies each store held, had out and had free on every day."""
    raw, path = RawLayer(spark, data_dir), scratch_path(spark, "store-stock")
    stock = store_stock_daily(raw.images("inv_inventory"), raw.current("sales_rental"), start, end)
    stock.withColumn("year", F.year("date")).repartition("year").write.partitionBy("year").parquet(path)
    return spark.read.parquet(path).drop("year")


# --- months as they closed -------------------------------------------------------

def restated_monthly_revenue(payments: DataFrame, close_days: int = 1) -> DataFrame:
    """Revenue per month as known when it closed, and as known now, from all images of ``payments``.

    A month closes ``close_days`` after its last midnight.  An image counts at
    the close of its own month if it landed before and the next one did not, so
    each image needs no more than its successor.
    """
    month = F.trunc("payment_date", "month")
    closes = F.date_add(F.add_months(month, 1), close_days).cast("timestamp_ntz")
    order = Window.partitionBy("payment_id").orderBy("extracted_at")
    after, first = F.lead("extracted_at").over(order), F.min("extracted_at").over(Window.partitionBy("payment_id"))
    seen = payments.select(
        "payment_id", month.alias("month"), "amount", after.isNull().alias("now"),
        ((F.col("extracted_at") < closes) & (after.isNull() | (after >= closes))).alias("closed"), (first >= closes).alias("late"))
    each = seen.filter("now or closed").groupBy("month", "payment_id").agg(
        F.max(F.when(F.col("closed"), F.col("amount"))).alias("then"), F.max(F.when(F.col("now"), F.col("amount"))).alias("now"),
        F.bool_or(F.col("now") & F.col("late")).alias("late"))
    total = lambda c: money(F.coalesce(F.sum(c), F.lit(0).cast(MONEY)))
    months = each.groupBy("month").agg(
        total("then").alias("closed_revenue"), total("now").alias("current_revenue"), F.count_if(F.col("late")).alias("late_payments"),
        F.count_if(F.col("then") != F.col("now")).alias("corrected_payments"))
    return months.select(F.year("month").alias("year"), F.month("month").alias("month"), "closed_revenue", "current_revenue",
                         money(F.col("current_revenue") - F.col("closed_revenue")).alias("difference"), "late_payments", "corrected_payments")


def run_restated_monthly_revenue(spark: SparkSession, data_dir: str, close_days: int = 1) -> DataFrame:
    """How much each month's revenue has changed since it closed, by late payments and corrections."""
    images = RawLayer(spark, data_dir).images("sales_payment")
    return restated_monthly_revenue(images.select("payment_id", "payment_date", "amount", "extracted_at"), close_days)
