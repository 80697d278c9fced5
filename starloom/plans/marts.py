"""Daily aggregate marts and the reports that read them.

Every mart groups fact rows with a known copy by rental date and holds
rental count and revenue, plus its own grain and measures.  Aggregation is
partial (map-side) before the shuffle, so skewed customers or stores are
combined inside each input task.  Ratios are unrounded doubles, null on a
zero denominator.  The mart reports re-aggregate a mart; where a mart holds
daily distinct counts they are summed as ``customer_days`` and daily ratios
are averaged as ``avg_daily_*`` -- explicitly named, since they differ from
true monthly distinct counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import in_days, in_years, MONEY, money, pct, ratio
from starloom.operators.ranking import top_k
from starloom.plans.facts import coverage_fact
from starloom.plans.star import Star


def _daily(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("store_id").isNotNull()).withColumn("rental_date", F.to_date("rental_date"))


def _base_measures():
    return [F.count(F.lit(1)).alias("rentals"), money(F.sum("amount")).alias("revenue")]


def agg_customer_staff(fact: DataFrame, tiers: DataFrame) -> DataFrame:
    f = _daily(fact).join(tiers.select("customer_id", F.col("tier").alias("class")), "customer_id", "left")
    return f.groupBy("rental_date", "customer_id", "store_id", "staff_id", "class").agg(
        *_base_measures(), F.sum("is_late").cast("long").alias("late_count"))


def agg_customer(fact: DataFrame, tiers: DataFrame) -> DataFrame:
    f = _daily(fact).join(tiers.select("customer_id", F.col("tier").alias("class")), "customer_id", "left")
    return f.groupBy("rental_date", "customer_id", "store_id", "class").agg(
        *_base_measures(), F.sum("is_late").cast("long").alias("late_count"),
        F.count_if(F.col("is_returned") == 0).alias("unreturned_count"),
        F.sum(F.coalesce(F.col("late_days"), F.lit(0))).cast("long").alias("total_late_days"))


def agg_product(fact: DataFrame) -> DataFrame:
    return _daily(fact).groupBy("rental_date", "film_id", "store_id").agg(
        *_base_measures(), F.avg("rental_duration_actual").alias("avg_actual_days"),
        F.sum("is_late").cast("long").alias("late_count"))


def agg_store(fact: DataFrame) -> DataFrame:
    open_row = F.col("is_returned") == 0
    per = _daily(fact).groupBy("rental_date", "store_id").agg(
        *_base_measures(), F.sum("is_late").cast("long").alias("late_count"),
        F.count_if(open_row).alias("unreturned_count"),
        money(F.coalesce(F.sum(F.when(open_row, F.col("replacement_cost"))), F.lit(0).cast(MONEY))).alias("unreturned_cost"),
        F.count_distinct("customer_id").alias("customers"))
    return per.withColumn("arpu", ratio("revenue", "customers"))


def agg_staff(fact: DataFrame) -> DataFrame:
    per = _daily(fact).groupBy("rental_date", "staff_id", "store_id").agg(
        *_base_measures(), F.count_distinct("customer_id").alias("customers"))
    return per.withColumn("arpo", ratio("revenue", "rentals"))


def agg_date_customer(fact: DataFrame) -> DataFrame:
    return _daily(fact).groupBy("rental_date", "customer_id", "store_id").agg(*_base_measures())


def agg_date_cumulative(fact: DataFrame) -> DataFrame:
    """Daily store series with late share and year-to-date revenue.

    The running sum is partitioned by store and year, so each window
    partition holds at most 366 rows."""
    per = _daily(fact).groupBy("rental_date", "store_id").agg(
        *_base_measures(), F.sum("is_late").cast("long").alias("late_count"))
    ytd = Window.partitionBy("store_id", F.year("rental_date")).orderBy("rental_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per.select("rental_date", "store_id", "rentals", "revenue", "late_count",
                      pct("late_count", "rentals").alias("late_pct"),
                      money(F.sum("revenue").over(ytd)).alias("ytd_revenue"))


def agg_category(fact: DataFrame, film_category: DataFrame) -> DataFrame:
    f = _daily(fact).join(film_category.select("film_id", "category_id"), "film_id", "left")
    per = f.groupBy("rental_date", "category_id", "store_id").agg(
        *_base_measures(), F.count_distinct("customer_id").alias("customers"))
    return per.withColumn("arpo", ratio("revenue", "rentals")).withColumn("arpu", ratio("revenue", "customers"))


def agg_region(fact: DataFrame, customer_geo: DataFrame) -> DataFrame:
    f = _daily(fact).join(customer_geo.select("customer_id", "city", "country"), "customer_id", "left")
    per = f.groupBy("rental_date", "city", "country").agg(
        F.count_distinct("customer_id").alias("customers"), *_base_measures())
    return per.withColumn("arpu", ratio("revenue", "customers"))


def agg_region_active_rate(fact: DataFrame, customer_geo: DataFrame) -> DataFrame:
    """Daily share of a city's customers who rented that day.

    The denominator (customers per city) is aggregated once and joined to the
    daily per-city counts, instead of a correlated count per row."""
    cust_city = customer_geo.select("customer_id", "city_id")
    f = _daily(fact).join(cust_city, "customer_id", "inner").filter(F.col("city_id").isNotNull())
    active = f.groupBy("rental_date", "city_id").agg(F.count_distinct("customer_id").alias("active_customers"))
    city_size = cust_city.filter(F.col("city_id").isNotNull()).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("city_customers"))
    out = active.join(city_size, "city_id", "left")
    return out.select("rental_date", "city_id", "active_customers", "city_customers",
                      pct("active_customers", "city_customers").alias("active_pct"))


# --- reports on the marts ---------------------------------------------------

def _years(df: DataFrame, years: Sequence[int] | None) -> DataFrame:
    if years is None:
        return df
    return df.filter(F.year("rental_date").between(min(years), max(years)))


def mart_top_films(product_mart: DataFrame, films: DataFrame, film_category: DataFrame,
                   years=(2024, 2025), k: int = 10) -> DataFrame:
    per = _years(product_mart, years).groupBy("film_id").agg(
        F.sum("rentals").cast("long").alias("rentals"), money(F.sum("revenue")).alias("revenue"))
    top = top_k(per, [F.col("rentals").desc(), F.col("film_id").asc()], k)
    top = top.join(films.select("film_id", "title"), "film_id", "left").join(
        film_category.select("film_id", "category"), "film_id", "left")
    return top.select("rank", "film_id", "title", "category", "rentals", "revenue")


def mart_top_categories(category_mart: DataFrame, categories: DataFrame, years=(2024, 2025), k: int = 5) -> DataFrame:
    per = _years(category_mart, years).groupBy("category_id").agg(
        money(F.sum("revenue")).alias("revenue"), F.sum("rentals").cast("long").alias("rentals"))
    top = top_k(per, [F.col("revenue").desc(), F.col("category_id").asc_nulls_last()], k)
    top = top.join(categories.select("category_id", F.col("name").alias("category")), "category_id", "left")
    return top.select("rank", "category_id", "category", "revenue", "rentals")


def mart_store_yearly(store_mart: DataFrame) -> DataFrame:
    return store_mart.groupBy("store_id", F.year("rental_date").alias("year")).agg(
        money(F.sum("revenue")).alias("revenue"), F.sum("rentals").cast("long").alias("rentals"))


def mart_favourite_categories(category_mart: DataFrame, years=(2024, 2025), k: int = 10) -> DataFrame:
    per = _years(category_mart, years).groupBy("category_id").agg(
        F.sum("customers").cast("long").alias("customer_days"), F.sum("rentals").cast("long").alias("rentals"),
        money(F.sum("revenue")).alias("revenue"))
    top = top_k(per, [F.col("customer_days").desc(), F.col("category_id").asc_nulls_last()], k)
    return top.select("rank", "category_id", "customer_days", "rentals", "revenue")


def stocked_not_rented(coverage: DataFrame, fact: DataFrame, films: DataFrame, store_id: int = 1,
                       year: int = 2024, month: int = 6) -> DataFrame:
    """Titles in a store's coverage snapshot of a month but not rented there
    that month (an anti-join on film id)."""
    key = year * 10000 + month * 100 + 1
    stocked = coverage.filter((F.col("store_id") == store_id) & (F.col("date_key") == key)).select("film_id").distinct()
    rented = fact.filter((F.col("store_id") == store_id) & (F.year("rental_date") == year)
                         & (F.month("rental_date") == month)).select("film_id")
    out = stocked.join(rented, "film_id", "left_anti")
    return out.join(films.select("film_id", "title"), "film_id", "left")


def mart_tier_quarterly(customer_mart: DataFrame) -> DataFrame:
    d = F.col("rental_date")
    return customer_mart.groupBy(F.year(d).alias("year"), F.quarter(d).alias("quarter"), "class").agg(
        money(F.sum("revenue")).alias("revenue"), F.sum("rentals").cast("long").alias("rentals"))


def mart_top_regions(region_mart: DataFrame, k: int = 20) -> DataFrame:
    per = region_mart.groupBy("city", "country").agg(
        F.sum("customers").cast("long").alias("customer_days"), money(F.sum("revenue")).alias("revenue"),
        F.avg("arpu").alias("avg_daily_arpu"))
    top = top_k(per, [F.col("customer_days").desc(), F.col("city").asc_nulls_last(),
                      F.col("country").asc_nulls_last()], k)
    return top.select("rank", "city", "country", "customer_days", "revenue", "avg_daily_arpu")


def mart_staff_monthly(staff_mart: DataFrame) -> DataFrame:
    d = F.col("rental_date")
    return staff_mart.groupBy("staff_id", "store_id", F.year(d).alias("year"), F.month(d).alias("month")).agg(
        money(F.sum("revenue")).alias("revenue"), F.sum("rentals").cast("long").alias("rentals"),
        F.avg("arpo").alias("avg_daily_arpo"))


def mart_store_risk(store_mart: DataFrame) -> DataFrame:
    return store_mart.groupBy("store_id").agg(
        F.sum("unreturned_count").cast("long").alias("unreturned_count"),
        money(F.sum("unreturned_cost")).alias("unreturned_cost"))


def mart_store_arpu(store_mart: DataFrame) -> DataFrame:
    d = F.col("rental_date")
    return store_mart.groupBy("store_id", F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.avg("arpu").alias("avg_daily_arpu"))


# --- jobs --------------------------------------------------------------------

def run_agg_customer_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star.open(spark, data_dir)
    return agg_customer_staff(s.fact, s.tiers)


def run_agg_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star.open(spark, data_dir)
    return agg_customer(s.fact, s.tiers)


def run_agg_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg_product(Star.open(spark, data_dir).fact)


def run_agg_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg_store(Star.open(spark, data_dir).fact)


def run_agg_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg_staff(Star.open(spark, data_dir).fact)


def run_agg_date_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg_date_customer(Star.open(spark, data_dir).fact)


def run_agg_date_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg_date_cumulative(Star.open(spark, data_dir).fact)


def run_agg_category(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star.open(spark, data_dir)
    return agg_category(s.fact, s.film_category)


def run_agg_region(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star.open(spark, data_dir)
    return agg_region(s.fact, s.customer_geo)


def run_agg_region_active_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star.open(spark, data_dir)
    return agg_region_active_rate(s.fact, s.customer_geo)


def run_mart_top_films(spark: SparkSession, data_dir: str, years=(2024, 2025), k: int = 10) -> DataFrame:
    s = Star.open(spark, data_dir, in_years("rental_date", years) if years else None)
    return mart_top_films(agg_product(s.fact), s.raw.current("inv_film"), s.film_category, years, k)


def run_mart_top_categories(spark: SparkSession, data_dir: str, years=(2024, 2025), k: int = 5) -> DataFrame:
    s = Star.open(spark, data_dir, in_years("rental_date", years) if years else None)
    return mart_top_categories(agg_category(s.fact, s.film_category), s.raw.current("inv_category"), years, k)


def run_mart_store_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_store_yearly(agg_store(Star.open(spark, data_dir).fact))


def run_mart_favourite_categories(spark: SparkSession, data_dir: str, years=(2024, 2025), k: int = 10) -> DataFrame:
    s = Star.open(spark, data_dir, in_years("rental_date", years) if years else None)
    return mart_favourite_categories(agg_category(s.fact, s.film_category), years, k)


def run_fact_coverage_monthly(spark: SparkSession, data_dir: str, start: str = "2020-01-01",
                              end: str = "2025-12-01") -> DataFrame:
    s = Star.open(spark, data_dir)
    return coverage_fact(s.raw.current("inv_inventory"), s.raw.current("inv_film"), start, end)


def run_stocked_not_rented(spark: SparkSession, data_dir: str, store_id: int = 1, year: int = 2024,
                           month: int = 6) -> DataFrame:
    last = (dt.date(year, month, 1) + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
    s = Star.open(spark, data_dir, in_days("rental_date", last.replace(day=1), last))
    cov = coverage_fact(s.raw.current("inv_inventory"), s.raw.current("inv_film"), "2020-01-01", "2025-12-01")
    return stocked_not_rented(cov, s.fact, s.raw.current("inv_film"), store_id, year, month)


def run_mart_tier_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star.open(spark, data_dir)
    return mart_tier_quarterly(agg_customer(s.fact, s.tiers))


def run_mart_top_regions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    s = Star.open(spark, data_dir)
    return mart_top_regions(agg_region(s.fact, s.customer_geo), k)


def run_mart_staff_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_staff_monthly(agg_staff(Star.open(spark, data_dir).fact))


def run_mart_store_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_store_risk(agg_store(Star.open(spark, data_dir).fact))


def run_mart_store_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_store_arpu(agg_store(Star.open(spark, data_dir).fact))
