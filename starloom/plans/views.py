"""Source views and stored routines, answered for every id in one job.

The per-id routines of the source database (balance, in-stock tests, film
availability) become set operations: each returns one row per customer,
copy or (film, store) at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import MONEY, full_name, in_days, money
from starloom.plans.operational import open_copies
from starloom.plans.star import geography
from starloom.sources.raw import RawLayer


def _strict_geo(address: DataFrame, city: DataFrame, country: DataFrame) -> DataFrame:
    """Address with city and country; addresses failing either join drop out."""
    return (address.select("address_id", "address", "postal_code", "phone", "city_id")
            .join(city.select("city_id", "city", "country_id"), "city_id")
            .join(country.select("country_id", "country"), "country_id"))


def customer_list(customers, address, city, country) -> DataFrame:
    g = _strict_geo(address, city, country)
    j = customers.join(g, "address_id")
    return j.select("customer_id", full_name().alias("name"), "address", F.col("postal_code").alias("zip"), "phone",
                    "city", "country", F.when(F.col("active"), "active").otherwise("").alias("notes"), "store_id")


def staff_list(staff, address, city, country) -> DataFrame:
    g = _strict_geo(address, city, country)
    j = staff.join(g, "address_id")
    return j.select("staff_id", full_name().alias("name"), "address", F.col("postal_code").alias("zip"), "phone",
                    "city", "country", "store_id")


def title_case(c: Column) -> Column:
    """First letter upper case, the rest lower case (``initcap`` would also
    capitalise every later word)."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def film_list(films, film_category, categories, actors, film_actor, title_cased: bool = False) -> DataFrame:
    """Each film with category, price, length, rating and its cast as one
    comma-joined string (sorted).  Films without actors drop out, as the
    source view's inner join to actors drops them.

    The cast is gathered per (film, category) group; a film's cast is small.
    """
    if title_cased:
        names = F.concat(title_case(F.col("first_name")), F.lit(" "), title_case(F.col("last_name")))
    else:
        names = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    cast_ = film_actor.select("film_id", "actor_id").join(actors.select("actor_id", names.alias("actor")), "actor_id")
    per_film = cast_.groupBy("film_id").agg(F.array_join(F.array_sort(F.collect_list("actor")), ", ").alias("actors"))
    cats = film_category.select("film_id", "category_id").join(
        categories.select("category_id", F.col("name").alias("category")), "category_id")
    out = (films.select("film_id", "title", "description", F.col("rental_rate").alias("price"), "length", "rating")
           .join(cats, "film_id", "left").join(per_film, "film_id"))
    return out.select("film_id", "title", "description", "category", "price", "length", "rating", "actors")


def actor_info(actors, film_actor, films, film_category, categories) -> DataFrame:
    """Per actor: ``Category: title, title; Category: ...`` sorted by category
    and title; null for an actor without films.  Two aggregation levels:
    (actor, category) joins titles, then actor joins categories."""
    j = (film_actor.select("actor_id", "film_id")
         .join(films.select("film_id", "title"), "film_id")
         .join(film_category.select("film_id", "category_id"), "film_id")
         .join(categories.select("category_id", F.col("name").alias("category")), "category_id"))
    per_cat = j.groupBy("actor_id", "category").agg(
        F.array_join(F.array_sort(F.collect_set("title")), ", ").alias("titles"))
    per_actor = per_cat.groupBy("actor_id").agg(
        F.array_join(F.array_sort(F.collect_list(F.concat(F.col("category"), F.lit(": "), F.col("titles")))), "; ")
        .alias("film_info"))
    return actors.select("actor_id", "first_name", "last_name").join(per_actor, "actor_id", "left")


def sales_by_store(payments, rentals, copies, stores, staff, address, city, country) -> DataFrame:
    """Payments per store of the rented copy, labelled ``city,country`` with
    the manager's name.  Payments are reduced to one row per store before the
    small label joins."""
    per = (payments.select("rental_id", "amount")
           .join(rentals.select("rental_id", "inventory_id"), "rental_id")
           .join(copies.select("inventory_id", "store_id"), "inventory_id")
           .groupBy("store_id").agg(money(F.sum("amount")).alias("total_sales")))
    labels = (stores.select("store_id", "address_id", "manager_staff_id")
              .join(_strict_geo(address, city, country), "address_id")
              .join(staff.select(F.col("staff_id").alias("manager_staff_id"), full_name().alias("manager")),
                    "manager_staff_id"))
    out = per.join(labels, "store_id")
    return out.select("store_id", F.concat(F.col("city"), F.lit(","), F.col("country")).alias("store"), "manager",
                      "total_sales")


def sales_by_category(payments, rentals, copies, film_category, categories) -> DataFrame:
    """Payments per category; a film in two categories counts in both.
    Payments are summed per film before fanning out to categories."""
    per_film = (payments.select("rental_id", "amount")
                .join(rentals.select("rental_id", "inventory_id"), "rental_id")
                .join(copies.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id").agg(F.sum("amount").alias("amount")))
    j = (per_film.join(film_category.select("film_id", "category_id"), "film_id")
         .join(categories.select("category_id", F.col("name").alias("category")), "category_id"))
    return j.groupBy("category").agg(money(F.sum("amount")).alias("total_sales"))


def rewards_report(customers, payments, min_count: int = 7, min_amount=20.00, as_of="2025-07-15") -> DataFrame:
    """Customers strictly above both thresholds in the calendar month before
    ``as_of``'s month.  Zero thresholds are refused."""
    if not min_count or min_count <= 0:
        raise ValueError("min_count must be greater than zero")
    if not min_amount or float(min_amount) <= 0:
        raise ValueError("min_amount must be greater than zero")
    d = dt.date.fromisoformat(str(as_of)[:10])
    first_this = d.replace(day=1)
    first_prev = (first_this - dt.timedelta(days=1)).replace(day=1)
    p = payments.filter(in_days("payment_date", first_prev, first_this - dt.timedelta(days=1)))
    per = p.groupBy("customer_id").agg(F.count(F.lit(1)).alias("payments"), money(F.sum("amount")).alias("total"))
    per = per.filter((F.col("payments") > min_count) & (F.col("total") > F.lit(min_amount).cast(MONEY)))
    return customers.select("customer_id", "first_name", "last_name", "email").join(per, "customer_id")


def customer_balances(customers, rentals, payments, copies, films, as_of="2025-12-31 23:59:59") -> DataFrame:
    """Rental fees plus one per overdue day, minus payments, up to ``as_of``.
    Open rentals accrue no overdue fee."""
    ts = F.to_timestamp_ntz(F.lit(str(as_of)))
    r = (rentals.filter(F.col("rental_date") <= ts)
         .select("customer_id", "inventory_id", "rental_date", "return_date")
         .join(copies.select("inventory_id", "film_id"), "inventory_id")
         .join(films.select("film_id", "rental_rate", "rental_duration"), "film_id"))
    over = F.when(F.col("return_date").isNotNull(), F.greatest(
        F.lit(0), F.datediff(F.to_date("return_date"), F.to_date("rental_date")) - F.col("rental_duration")))
    fees = r.groupBy("customer_id").agg(F.sum("rental_rate").alias("fees"),
                                        F.coalesce(F.sum(over), F.lit(0)).alias("overdue"))
    paid = payments.filter(F.col("payment_date") <= ts).groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    ids = customers.select("customer_id").distinct()
    out = ids.join(fees, "customer_id", "left").join(paid, "customer_id", "left")
    zero = F.lit(0).cast(MONEY)
    bal = (F.coalesce(F.col("fees"), zero) + F.coalesce(F.col("overdue"), F.lit(0)).cast(MONEY) * F.lit(1).cast(MONEY)
           - F.coalesce(F.col("paid"), zero))
    return out.select("customer_id", money(bal).alias("balance"))


def inventory_in_stock(copies, rentals) -> DataFrame:
    out = open_copies(rentals).withColumn("_out", F.lit(True))
    j = copies.select("inventory_id").join(out, "inventory_id", "left")
    return j.select("inventory_id", F.col("_out").isNull().alias("in_stock"))


def inventory_holders(copies, rentals) -> DataFrame:
    """The customer of each copy's open rental (latest rental date, then
    largest rental id), or null."""
    holder = rentals.filter(F.col("return_date").isNull()).groupBy("inventory_id").agg(
        F.max_by("customer_id", F.struct("rental_date", "rental_id")).alias("customer_id"))
    return copies.select("inventory_id").join(holder, "inventory_id", "left")


def _copies_with_out_flag(copies, rentals) -> DataFrame:
    out = open_copies(rentals).withColumn("_out", F.lit(1))
    return copies.select("inventory_id", "film_id", "store_id").join(out, "inventory_id", "left")


def films_in_stock(copies, rentals) -> DataFrame:
    c = _copies_with_out_flag(copies, rentals)
    return c.groupBy("film_id", "store_id").agg(F.count_if(F.col("_out").isNull()).alias("in_stock_count"))


def films_not_in_stock(copies, rentals) -> DataFrame:
    c = _copies_with_out_flag(copies, rentals)
    return c.groupBy("film_id", "store_id").agg(F.count("_out").alias("out_count"))


# --- jobs --------------------------------------------------------------------

def run_customer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    r = RawLayer(spark, data_dir)
    return customer_list(r.current("crm_customer"), r.current("geo_address"), r.current("geo_city"),
                         r.current("geo_country"))


def run_staff_list(spark: SparkSession, data_dir: str) -> DataFrame:
    r = RawLayer(spark, data_dir)
    return staff_list(r.current("hrm_staff"), r.current("geo_address"), r.current("geo_city"), r.current("geo_country"))


def run_sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    r = RawLayer(spark, data_dir)
    return sales_by_store(r.current("sales_payment"), r.current("sales_rental"), r.current("inv_inventory"),
                          r.current("hrm_store"), r.current("hrm_staff"), r.current("geo_address"),
                          r.current("geo_city"), r.current("geo_country"))


def run_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    r = RawLayer(spark, data_dir)
    return sales_by_category(r.current("sales_payment"), r.current("sales_rental"), r.current("inv_inventory"),
                             r.current("inv_film_category"), r.current("inv_category"))


def run_rewards_report(spark: SparkSession, data_dir: str, min_count: int = 7, min_amount=20.00,
                       as_of="2025-07-15") -> DataFrame:
    r = RawLayer(spark, data_dir)
    this_month = dt.date.fromisoformat(str(as_of)[:10]).replace(day=1)
    before = this_month - dt.timedelta(days=1)
    paid = r.current_where("sales_payment", in_days("payment_date", before.replace(day=1), before))
    return rewards_report(r.current("crm_customer"), paid, min_count, min_amount, as_of)


def run_customer_balances(spark: SparkSession, data_dir: str, as_of="2025-12-31 23:59:59") -> DataFrame:
    r = RawLayer(spark, data_dir)
    return customer_balances(r.current("crm_customer"), r.current("sales_rental"), r.current("sales_payment"),
                             r.current("inv_inventory"), r.current("inv_film"), as_of)


def run_inventory_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    r = RawLayer(spark, data_dir)
    return inventory_in_stock(r.current("inv_inventory"), r.current("sales_rental"))


def run_inventory_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    r = RawLayer(spark, data_dir)
    return inventory_holders(r.current("inv_inventory"), r.current("sales_rental"))


def run_films_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    r = RawLayer(spark, data_dir)
    return films_in_stock(r.current("inv_inventory"), r.current("sales_rental"))


def run_films_not_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    r = RawLayer(spark, data_dir)
    return films_not_in_stock(r.current("inv_inventory"), r.current("sales_rental"))
