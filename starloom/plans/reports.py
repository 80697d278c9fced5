"""Analytical reports over the rental fact.

Time always means the rental date.  Customer counts use natural customer ids
(versions of one customer are one customer).  Ratios are rounded to 2 places
unless stated; money stays decimal(18,2).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import in_years, MONEY, full_name, money, pct, ratio, round_money
from starloom.operators.ranking import rank_desc, top_k
from starloom.plans.star import Star


def _revenue() -> Column:
    return money(F.sum("amount")).alias("revenue")


def _rentals() -> Column:
    return F.count(F.lit(1)).alias("rentals")


def _in_years(df: DataFrame, years: Sequence[int] | None) -> DataFrame:
    if years is None:
        return df
    lo, hi = min(years), max(years)
    return df.filter(F.col("year").between(lo, hi))


def with_category(fact: DataFrame, film_category: DataFrame) -> DataFrame:
    """Fact rows with their film's category name (null kept)."""
    return fact.join(film_category.select("film_id", "category_id", "category"), "film_id", "left")


# --- reports ---------------------------------------------------------------

def film_popularity_rank(fact: DataFrame, film_category: DataFrame, films: DataFrame) -> DataFrame:
    """Monthly rentals per (year, month, category, title), ranked within year
    and category across months (gaps after ties)."""
    f = with_category(fact, film_category).join(films.select("film_id", "title"), "film_id", "left")
    monthly = f.groupBy("year", "month", "category", "title").agg(_rentals())
    return rank_desc(monthly, ["year", "category"], "rentals", "rank")


def top_categories_share(fact: DataFrame, film_category: DataFrame, years=(2024, 2025), k: int = 5) -> DataFrame:
    """Top ``k`` categories by revenue in ``years`` with rentals, revenue per
    rental and the share of all categories' revenue (taken before the limit)."""
    f = _in_years(with_category(fact, film_category), years)
    per = f.groupBy("category").agg(_revenue(), _rentals())
    total = per.agg(F.sum("revenue")).scalar()
    per = per.select(
        "category", "revenue", "rentals",
        round_money(F.col("revenue") / F.col("rentals")).alias("avg_per_rental"),
        pct(F.col("revenue"), total).alias("pct_of_total"),
    )
    top = top_k(per, [F.col("revenue").desc(), F.col("category").asc_nulls_last()], k)
    return top.select("rank", "category", "revenue", "rentals", "avg_per_rental", "pct_of_total")


def duration_band(expected: Column) -> Column:
    return F.when(expected <= 3, "1-3 days").when(expected <= 5, "4-5 days").otherwise("6+ days")


def lateness_by_duration(fact: DataFrame) -> DataFrame:
    """Returned rentals by contracted-duration band: count, late count and
    share, mean late days (zeros included) and the maximum."""
    f = fact.filter((F.col("is_returned") == 1) & F.col("rental_duration_expected").isNotNull())
    return (
        f.groupBy(duration_band(F.col("rental_duration_expected")).alias("band"))
        .agg(_rentals(), F.sum("is_late").cast("long").alias("late_count"),
             F.round(F.avg("late_days"), 1).alias("avg_late_days"), F.max("late_days").alias("max_late_days"))
        .select("band", "rentals", "late_count", pct("late_count", "rentals").alias("late_pct"),
                "avg_late_days", "max_late_days")
    )


def store_revenue_yoy(fact: DataFrame) -> DataFrame:
    """Revenue and rentals per store and year, change against the previous
    observed year (0 when none) and growth % (null for the first year or a
    zero previous year)."""
    per = fact.filter(F.col("store_id").isNotNull()).groupBy("store_id", "year").agg(_revenue(), _rentals())
    w = Window.partitionBy("store_id").orderBy("year")
    prev = F.lag("revenue").over(w)
    return per.select(
        "store_id", "year", "revenue", "rentals",
        money(F.col("revenue") - F.coalesce(prev, F.lit(0).cast(MONEY))).alias("change"),
        F.round(F.try_divide(F.lit(100.0) * (F.col("revenue") - prev).cast("double"), prev.cast("double")), 2)
        .alias("growth_pct"),
    )


def category_reach_rank(fact: DataFrame, film_category: DataFrame) -> DataFrame:
    """Distinct customers, rentals and revenue per year and category, ranked
    by customers within the year (no limit)."""
    f = with_category(fact, film_category)
    per = f.groupBy("year", "category").agg(F.count_distinct("customer_id").alias("customers"), _rentals(), _revenue())
    return rank_desc(per, ["year"], "customers", "rank").select(
        "year", "category", "customers", "rentals", "revenue", "rank")


def idle_films(fact: DataFrame, films: DataFrame, stores: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Every (film, store) pair never rented there or idle over ``days``.

    Pairs are made by exploding the (fixed, small) list of store ids onto
    each film row -- a scalar array, not a join -- and the latest rental per
    pair comes from one aggregate of the fact.
    """
    as_of_col = F.to_date(F.lit(as_of)) if as_of is not None else fact.agg(F.max(F.to_date("rental_date"))).scalar()
    store_ids = stores.agg(F.array_sort(F.collect_set("store_id"))).scalar()
    pairs = films.select("film_id").distinct().select("film_id", F.explode(store_ids).alias("store_id"))
    last = fact.groupBy("film_id", "store_id").agg(F.max(F.to_date("rental_date")).alias("last_rental_date"))
    out = pairs.join(last, ["film_id", "store_id"], "left").withColumn(
        "idle_days", F.datediff(as_of_col, F.col("last_rental_date")))
    return out.filter(F.col("last_rental_date").isNull() | (F.col("idle_days") > days)).select(
        "film_id", "store_id", "last_rental_date", "idle_days")


def with_tier(fact: DataFrame, tiers: DataFrame) -> DataFrame:
    return fact.join(tiers.select("customer_id", "tier"), "customer_id", "left")


def tier_revenue_share(fact: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per tier and month: customers, rentals, revenue, mean amount and the
    tier's share of that month's revenue."""
    f = with_tier(fact, tiers)
    per = f.groupBy("tier", "year", "quarter", "month").agg(
        F.count_distinct("customer_id").alias("customers"), _rentals(), _revenue(),
        round_money(F.avg("amount")).alias("avg_amount"))
    # A month holds at most a handful of tiers: this window is tiny per partition.
    month_total = F.sum("revenue").over(Window.partitionBy("year", "month"))
    return per.withColumn("pct_of_month", pct(F.col("revenue"), month_total))


def region_customer_rank(fact: DataFrame, customer_geo: DataFrame) -> DataFrame:
    """Customers, rentals and revenue per customer country and city, ranked by
    customers over all rows."""
    f = fact.join(customer_geo.select("customer_id", "city", "country"), "customer_id", "left")
    per = f.groupBy("country", "city").agg(
        F.count_distinct("customer_id").alias("customers"), _rentals(), _revenue(),
        round_money(F.avg("amount")).alias("avg_amount"))
    return rank_desc(per, [], "customers", "rank")


def staff_revenue_share(fact: DataFrame, staff: DataFrame, years: int = 3) -> DataFrame:
    """Per clerk and year over the last ``years`` fact years: rentals,
    customers, revenue and the share of the clerk's store (its current one)."""
    latest = fact.agg(F.max("year")).scalar()
    f = fact.filter(F.col("year") >= latest - (years - 1))
    f = f.drop("store_id").join(staff.select("staff_id", "store_id"), "staff_id", "left")
    per = f.groupBy("staff_id", "year", "store_id").agg(
        _rentals(), F.count_distinct("customer_id").alias("customers"), _revenue())
    store_total = F.sum("revenue").over(Window.partitionBy("store_id", "year"))
    return per.withColumn("pct_of_store", pct(F.col("revenue"), store_total)).select(
        "staff_id", "year", "store_id", "rentals", "customers", "revenue", "pct_of_store")


def unreturned_exposure(fact: DataFrame, film_category: DataFrame, as_of=None) -> DataFrame:
    """Open rentals per store and category: count, total and mean replacement
    cost, earliest rental and the longest time out."""
    as_of_col = F.to_date(F.lit(as_of)) if as_of is not None else fact.agg(F.max(F.to_date("rental_date"))).scalar()
    f = with_category(fact.filter(F.col("store_id").isNotNull() & (F.col("is_returned") == 0)), film_category)
    per = f.groupBy("store_id", "category").agg(
        F.count(F.lit(1)).alias("open_count"), money(F.sum("replacement_cost")).alias("total_cost"),
        round_money(F.avg("replacement_cost")).alias("avg_cost"),
        F.min(F.to_date("rental_date")).alias("earliest_rental"))
    return per.withColumn("max_days_out", F.datediff(as_of_col, F.col("earliest_rental")))


def _monthly_store(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("store_id").isNotNull()).groupBy("store_id", "year", "month")


def store_arpu_trend(fact: DataFrame) -> DataFrame:
    """Monthly active customers, revenue and revenue per customer per store,
    with the change from the previous observed month taken before rounding."""
    per = _monthly_store(fact).agg(F.count_distinct("customer_id").alias("customers"), _revenue())
    raw = ratio("revenue", "customers")
    w = Window.partitionBy("store_id").orderBy("year", "month")
    per = per.withColumn("_arpu", raw)
    return per.select(
        "store_id", "year", "month", "customers", "revenue", F.round("_arpu", 2).alias("arpu"),
        F.round(F.col("_arpu") - F.lag("_arpu").over(w), 2).alias("arpu_change"))


def store_churn(fact: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Per store: customers, those whose last rental there is over ``days``
    old, and their share."""
    as_of_col = F.to_date(F.lit(as_of)) if as_of is not None else fact.agg(F.max(F.to_date("rental_date"))).scalar()
    last = fact.filter(F.col("store_id").isNotNull()).groupBy("store_id", "customer_id").agg(
        F.max(F.to_date("rental_date")).alias("last"))
    per = last.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.datediff(as_of_col, F.col("last")) > days).alias("churned"))
    return per.withColumn("churn_pct", pct("churned", "customers"))


def store_revenue_mom(fact: DataFrame) -> DataFrame:
    """Monthly store revenue against the previous observed month."""
    per = _monthly_store(fact).agg(_revenue())
    w = Window.partitionBy("store_id").orderBy("year", "month")
    per = per.withColumn("prev_revenue", F.lag("revenue").over(w))
    base = F.coalesce(F.col("prev_revenue"), F.lit(0).cast(MONEY))
    return per.select(
        "store_id", "year", "month", "revenue", "prev_revenue",
        money(F.col("revenue") - base).alias("change"),
        F.round(F.try_divide(F.lit(100.0) * (F.col("revenue") - F.col("prev_revenue")).cast("double"),
                             F.col("prev_revenue").cast("double")), 2).alias("growth_pct"),
        F.when(F.col("revenue") > base, "up").when(F.col("revenue") < base, "down").otherwise("flat").alias("trend"),
    )


def category_revenue_by_year(fact: DataFrame, film_category: DataFrame) -> DataFrame:
    return with_category(fact, film_category).groupBy("year", "category").agg(_revenue(), _rentals())


def store_revenue_by_month(fact: DataFrame, stores: DataFrame, geography: DataFrame) -> DataFrame:
    """Revenue and rentals per month and store, labelled with the store city.

    The label is joined after aggregating, to the small per-store result."""
    per = fact.filter(F.col("store_id").isNotNull()).groupBy("year", "month", "store_id").agg(_revenue(), _rentals())
    city = stores.select("store_id", "address_id").join(geography.select("address_id", "city"), "address_id", "left")
    return per.join(city.select("store_id", "city"), "store_id", "left").select(
        "year", "month", "store_id", "city", "revenue", "rentals")


def top_staff(fact: DataFrame, staff: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clerks with most revenue, with store and rentals."""
    per = fact.groupBy("staff_id").agg(_rentals(), _revenue())
    per = per.join(staff.select("staff_id", full_name().alias("full_name"), "store_id"), "staff_id", "left")
    top = top_k(per, [F.col("revenue").desc(), F.col("staff_id").asc()], k)
    return top.select("rank", "staff_id", "full_name", "store_id", "rentals", "revenue")


def lateness_by_category(fact: DataFrame, film_category: DataFrame) -> DataFrame:
    f = with_category(fact.filter(F.col("is_returned") == 1), film_category)
    per = f.groupBy("category").agg(_rentals(), F.sum("is_late").cast("long").alias("late_count"),
                                    F.round(F.avg("late_days"), 2).alias("avg_late_days"))
    return per.select("category", "rentals", "late_count", pct("late_count", "rentals").alias("late_pct"),
                      "avg_late_days")


def tier_summary(fact: DataFrame, tiers: DataFrame) -> DataFrame:
    f = with_tier(fact, tiers)
    return f.groupBy("tier").agg(F.count_distinct("customer_id").alias("customers"), _revenue(),
                                 round_money(F.avg("amount")).alias("avg_amount"))


def monthly_overview(fact: DataFrame, years=(2020, 2025)) -> DataFrame:
    f = _in_years(fact, years)
    return f.groupBy("year", "month").agg(
        _rentals(), _revenue(), F.count_if(F.col("is_returned") == 0).alias("open_count"),
        F.sum("is_late").cast("long").alias("late_count"))


def rental_status(fact: DataFrame, films: DataFrame, customers: Sequence[int] = (1,)) -> DataFrame:
    """Chosen customers' rentals labelled open, late or on time."""
    f = fact.filter(F.col("customer_id").isin(*customers))
    f = f.join(films.select("film_id", "title"), "film_id", "left")
    status = F.when(F.col("is_returned") == 0, "open").when(F.col("is_late") == 1, "late").otherwise("on time")
    return f.select("rental_id", "customer_id", F.to_date("rental_date").alias("rental_date"), "title", "amount",
                    status.alias("status"))


# --- jobs: read a raw layer folder and run one report ----------------------

def _star(spark: SparkSession, data_dir: str) -> Star:
    return Star.open(spark, data_dir)


def run_film_popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return film_popularity_rank(s.fact_with_time(), s.film_category, s.raw.current("inv_film"))


def run_top_categories_share(spark: SparkSession, data_dir: str, years=(2024, 2025), k: int = 5) -> DataFrame:
    s = Star.open(spark, data_dir, in_years("rental_date", years) if years else None)
    return top_categories_share(s.fact_with_time(), s.film_category, years, k)


def run_lateness_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness_by_duration(_star(spark, data_dir).fact)


def run_store_revenue_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_revenue_yoy(_star(spark, data_dir).fact_with_time())


def run_category_reach_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return category_reach_rank(s.fact_with_time(), s.film_category)


def run_idle_films(spark: SparkSession, data_dir: str, as_of=None, days: int = 30) -> DataFrame:
    s = _star(spark, data_dir)
    return idle_films(s.fact, s.raw.current("inv_film"), s.stores, as_of, days)


def run_tier_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return tier_revenue_share(s.fact_with_time(), s.tiers)


def run_region_customer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return region_customer_rank(s.fact, s.customer_geo)


def run_staff_revenue_share(spark: SparkSession, data_dir: str, years: int = 3) -> DataFrame:
    s = _star(spark, data_dir)
    return staff_revenue_share(s.fact_with_time(), s.staff, years)


def run_unreturned_exposure(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    s = _star(spark, data_dir)
    return unreturned_exposure(s.fact, s.film_category, as_of)


def run_store_arpu_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_arpu_trend(_star(spark, data_dir).fact_with_time())


def run_store_churn(spark: SparkSession, data_dir: str, as_of=None, days: int = 30) -> DataFrame:
    return store_churn(_star(spark, data_dir).fact, as_of, days)


def run_store_revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_revenue_mom(_star(spark, data_dir).fact_with_time())


def run_category_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return category_revenue_by_year(s.fact_with_time(), s.film_category)


def run_store_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return store_revenue_by_month(s.fact_with_time(), s.stores, s.geography)


def run_top_staff(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    s = _star(spark, data_dir)
    return top_staff(s.fact, s.staff, k)


def run_lateness_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return lateness_by_category(s.fact, s.film_category)


def run_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return tier_summary(s.fact, s.tiers)


def run_monthly_overview(spark: SparkSession, data_dir: str, years=(2020, 2025)) -> DataFrame:
    return monthly_overview(_star(spark, data_dir).fact_with_time(), years)


def run_rental_status(spark: SparkSession, data_dir: str, customers: Sequence[int] = (1,)) -> DataFrame:
    s = Star.open(spark, data_dir, F.col("customer_id").isin(list(customers)))
    return rental_status(s.fact, s.raw.current("inv_film"), customers)
