"""Operational reports on the current source state.

These read current images of the source tables directly (not the star).
"Store" here is the store of the clerk who took the rental or payment,
unlike the fact, where it is the store of the rented copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import full_name, in_days, money, round_money
from starloom.operators.ranking import top_k
from starloom.sources.raw import RawLayer


def _clerks(staff: DataFrame) -> DataFrame:
    return staff.select("staff_id", full_name().alias("full_name"), "store_id")


def daily_category_revenue(payments, rentals, copies, film_category, categories, day="2024-06-15") -> DataFrame:
    """Revenue and distinct paid rentals per category for one payment day; a
    film in two categories counts in both."""
    p = payments.filter(in_days("payment_date", day, day)).select("rental_id", "amount")
    j = (p.join(rentals.select("rental_id", "inventory_id"), "rental_id")
         .join(copies.select("inventory_id", "film_id"), "inventory_id")
         .join(film_category.select("film_id", "category_id"), "film_id")
         .join(categories.select("category_id", F.col("name").alias("category")), "category_id"))
    return j.groupBy("category").agg(money(F.sum("amount")).alias("revenue"),
                                     F.count_distinct("rental_id").alias("rentals"))


def store_weekday_traffic(rentals: DataFrame, staff: DataFrame) -> DataFrame:
    d = F.col("rental_date")
    j = rentals.select("rental_date", "staff_id").join(staff.select("staff_id", "store_id"), "staff_id")
    return j.groupBy("store_id", F.year(d).alias("year"), F.month(d).alias("month"),
                     F.dayofweek(d).alias("weekday"), F.date_format(d, "EEEE").alias("weekday_name")).agg(
        F.count(F.lit(1)).alias("rentals"))


def daily_store_revenue(payments: DataFrame, staff: DataFrame, day="2024-06-15") -> DataFrame:
    p = payments.filter(in_days("payment_date", day, day)).select("staff_id", "amount")
    j = p.join(staff.select("staff_id", "store_id"), "staff_id")
    return j.groupBy("store_id").agg(money(F.sum("amount")).alias("revenue"), F.count(F.lit(1)).alias("payments"))


def open_rentals(rentals, customers, copies, films, staff, as_of=None) -> DataFrame:
    """Unreturned rentals with contact, title, the clerk's store and days
    held, longest first."""
    as_of_col = F.to_date(F.lit(as_of)) if as_of is not None else rentals.agg(F.max(F.to_date("rental_date"))).scalar()
    r = rentals.filter(F.col("return_date").isNull())
    j = (r.select("rental_id", "rental_date", "customer_id", "inventory_id", "staff_id")
         .join(customers.select("customer_id", full_name().alias("full_name"), "email"), "customer_id")
         .join(copies.select("inventory_id", "film_id"), "inventory_id")
         .join(films.select("film_id", "title"), "film_id")
         .join(staff.select("staff_id", "store_id"), "staff_id"))
    out = j.select("rental_id", "customer_id", "full_name", "email", "title", "store_id",
                   F.datediff(as_of_col, F.to_date("rental_date")).alias("days_held"))
    return out.orderBy(F.col("days_held").desc(), "rental_id")


def late_returns(rentals, copies, films, customers, start="2024-01-01", end="2024-12-31") -> DataFrame:
    """Rentals begun in ``[start, end]`` (whole end day) and returned after
    their contracted duration."""
    r = rentals.filter(in_days("rental_date", start, end) & F.col("return_date").isNotNull())
    j = (r.select("rental_id", "customer_id", "inventory_id", "rental_date", "return_date")
         .join(copies.select("inventory_id", "film_id"), "inventory_id")
         .join(films.select("film_id", "title", "rental_duration"), "film_id"))
    actual = F.datediff(F.to_date("return_date"), F.to_date("rental_date"))
    j = j.withColumn("actual_days", actual).filter(F.col("actual_days") > F.col("rental_duration"))
    return j.select("rental_id", "customer_id", "title", "rental_duration", "actual_days",
                    (F.col("actual_days") - F.col("rental_duration")).alias("late_days"))


def hot_films(rentals, copies, films, days: int = 30, k: int = 10) -> DataFrame:
    latest = rentals.agg(F.max("rental_date")).scalar()
    r = rentals.filter(F.col("rental_date") >= latest - F.make_interval(days=F.lit(days)))
    j = r.select("inventory_id").join(copies.select("inventory_id", "film_id"), "inventory_id").join(
        films.select("film_id"), "film_id")
    per = j.groupBy("film_id").agg(F.count(F.lit(1)).alias("rentals"))
    top = top_k(per, [F.col("rentals").desc(), F.col("film_id").asc()], k)
    return top.join(films.select("film_id", "title"), "film_id").select("rank", "film_id", "title", "rentals")


def top_revenue_films(payments, rentals, copies, films, k: int = 10) -> DataFrame:
    j = (payments.select("rental_id", "amount")
         .join(rentals.select("rental_id", "inventory_id"), "rental_id")
         .join(copies.select("inventory_id", "film_id"), "inventory_id")
         .join(films.select("film_id"), "film_id"))
    per = j.groupBy("film_id").agg(F.count_distinct("rental_id").alias("rentals"),
                                   money(F.sum("amount")).alias("revenue"))
    top = top_k(per, [F.col("revenue").desc(), F.col("film_id").asc()], k)
    top = top.join(films.select("film_id", "title", "rental_rate"), "film_id")
    return top.select("rank", "film_id", "title", "rental_rate", "rentals", "revenue",
                      round_money(F.col("revenue") / F.col("rentals")).alias("revenue_per_rental"))


def open_copies(rentals: DataFrame) -> DataFrame:
    """Distinct copies with at least one open rental."""
    return rentals.filter(F.col("return_date").isNull()).select("inventory_id").distinct()


def low_stock_films(films, copies, rentals, threshold: int = 2) -> DataFrame:
    """Films whose copies left in stock (copies minus copies out) are at most
    ``threshold``.  A copy counts as out once, however many open rentals
    it has."""
    out = open_copies(rentals).withColumn("_out", F.lit(1))
    c = copies.select("inventory_id", "film_id").join(out, "inventory_id", "left")
    per = c.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"),
                                   F.count("_out").alias("copies_out"))
    per = per.withColumn("copies_left", F.col("copies") - F.col("copies_out")).filter(
        F.col("copies_left") <= threshold)
    return per.join(films.select("film_id", "title", "rating"), "film_id").select(
        "film_id", "title", "rating", "copies", "copies_out", "copies_left")


def staff_daily_revenue(payments, rentals, staff, day="2024-06-15") -> DataFrame:
    p = payments.filter(in_days("payment_date", day, day)).select("rental_id", "amount")
    j = p.join(rentals.select("rental_id", "staff_id"), "rental_id").join(_clerks(staff), "staff_id")
    return j.groupBy("staff_id", "full_name", "store_id").agg(
        F.count(F.lit(1)).alias("payments"), money(F.sum("amount")).alias("revenue"))


def staff_monthly_revenue(payments, rentals, staff) -> DataFrame:
    d = F.col("payment_date")
    j = payments.select("rental_id", "amount", "payment_date").join(
        rentals.select("rental_id", "staff_id"), "rental_id").join(_clerks(staff), "staff_id")
    per = j.groupBy("staff_id", F.year(d).alias("year"), F.month(d).alias("month"), "full_name", "store_id").agg(
        F.count_distinct("rental_id").alias("rentals"), money(F.sum("amount")).alias("revenue"))
    return per.select("staff_id", "year", "month", "full_name", "store_id", "rentals", "revenue")


def staff_customers_served(rentals, staff) -> DataFrame:
    j = rentals.select("staff_id", "customer_id").join(_clerks(staff), "staff_id")
    per = j.groupBy("staff_id", "full_name", "store_id").agg(
        F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("rentals"))
    return per.withColumn("per_customer", F.round(F.col("rentals").cast("double") / F.col("customers"), 1))


# --- jobs --------------------------------------------------------------------

def run_daily_category_revenue(spark: SparkSession, data_dir: str, day="2024-06-15") -> DataFrame:
    r = RawLayer(spark, data_dir)
    paid = r.current_where("sales_payment", in_days("payment_date", day, day))
    return daily_category_revenue(paid, r.current_of("sales_rental", paid), r.current("inv_inventory"),
                                  r.current("inv_film_category"), r.current("inv_category"), day)


def run_store_weekday_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    r = RawLayer(spark, data_dir)
    return store_weekday_traffic(r.current("sales_rental"), r.current("hrm_staff"))


def run_daily_store_revenue(spark: SparkSession, data_dir: str, day="2024-06-15") -> DataFrame:
    r = RawLayer(spark, data_dir)
    return daily_store_revenue(r.current_where("sales_payment", in_days("payment_date", day, day)), r.current("hrm_staff"), day)


def run_open_rentals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    r = RawLayer(spark, data_dir)
    return open_rentals(r.current("sales_rental"), r.current("crm_customer"), r.current("inv_inventory"),
                        r.current("inv_film"), r.current("hrm_staff"), as_of)


def run_late_returns(spark: SparkSession, data_dir: str, start="2024-01-01", end="2024-12-31") -> DataFrame:
    r = RawLayer(spark, data_dir)
    return late_returns(r.current_where("sales_rental", in_days("rental_date", start, end)), r.current("inv_inventory"), r.current("inv_film"),
                        r.current("crm_customer"), start, end)


def run_hot_films(spark: SparkSession, data_dir: str, days: int = 30, k: int = 10) -> DataFrame:
    r = RawLayer(spark, data_dir)
    return hot_films(r.current("sales_rental"), r.current("inv_inventory"), r.current("inv_film"), days, k)


def run_top_revenue_films(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    r = RawLayer(spark, data_dir)
    return top_revenue_films(r.current("sales_payment"), r.current("sales_rental"), r.current("inv_inventory"),
                             r.current("inv_film"), k)


def run_low_stock_films(spark: SparkSession, data_dir: str, threshold: int = 2) -> DataFrame:
    r = RawLayer(spark, data_dir)
    return low_stock_films(r.current("inv_film"), r.current("inv_inventory"), r.current("sales_rental"), threshold)


def run_staff_daily_revenue(spark: SparkSession, data_dir: str, day="2024-06-15") -> DataFrame:
    r = RawLayer(spark, data_dir)
    paid = r.current_where("sales_payment", in_days("payment_date", day, day))
    return staff_daily_revenue(paid, r.current_of("sales_rental", paid), r.current("hrm_staff"), day)


def run_staff_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    r = RawLayer(spark, data_dir)
    return staff_monthly_revenue(r.current("sales_payment"), r.current("sales_rental"), r.current("hrm_staff"))


def run_staff_customers_served(spark: SparkSession, data_dir: str) -> DataFrame:
    r = RawLayer(spark, data_dir)
    return staff_customers_served(r.current("sales_rental"), r.current("hrm_staff"))
