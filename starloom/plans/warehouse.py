"""Warehouse loads: the stored fact with surrogate keys, its variants, and
the small lookups built on the dimensions.

The stored fact carries both natural ids and current surrogate keys (-1 when
unknown), a dense ``sale_key`` from 1, and is written partitioned by rental
month so that time-bounded reports prune whole folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.positions import dense_keys
from starloom.operators.scd import classify_changes, dimension_history, scd_versions
from starloom.plans import dimensions as D
from starloom.plans import facts
from starloom.plans.calendar import build_calendar, role_playing_calendar
from starloom.plans.facts import FACT_COLUMNS
from starloom.plans.star import Star, geography
from starloom.plans.tiers import (
    tier_by_approx_percentile,
    tier_by_decile,
    tier_by_decile_floor,
    tier_by_percentile,
)
from starloom.session import scratch_path
from starloom.sources.raw import RawLayer

STORED_FACT_EXTRA = ["sale_key", "customer_key", "product_key", "store_key", "staff_key", "rental_month"]


def stored_fact(fact: DataFrame, dims: dict[str, DataFrame], start_key: int = 1, rentals: DataFrame | None = None) -> DataFrame:
    """Attach current surrogate keys and a dense ``sale_key``.

    ``rentals`` may name a cheaper source of the fact's rental ids.

    ``dims`` holds the four dimension tables by name (customer, product,
    store, staff).
    """
    keyed = facts.lookup_current_keys(fact, {
        "customer_key": (dims["customer"], "customer_id", "customer_key"),
        "product_key": (dims["product"], "film_id", "product_key"),
        "store_key": (dims["store"], "store_id", "store_key"),
        "staff_key": (dims["staff"], "staff_id", "staff_key"),
    })
    keyed = keyed.withColumn("rental_month", F.date_format("rental_date", "yyyy-MM"))
    # Ids alone are sorted and numbered; the wide rows meet their keys by a join.
    keys = dense_keys(fact.select("rental_id") if rentals is None else rentals.select("rental_id").distinct(), ["rental_id"], "sale_key", start_key)
    return keyed.join(keys, "rental_id")


def write_fact(fact: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the fact partitioned by rental month."""
    fact.write.mode(mode).partitionBy("rental_month").parquet(path)


def load_dimensions(raw: RawLayer) -> dict[str, DataFrame]:
    """The four dimensions as key lookups need them (customers without their tier)."""
    return {
        "store": D.load_dim_store(raw),
        "staff": D.load_dim_staff(raw),
        "customer": D.load_dim_customer(raw, with_tiers=False),
        "product": D.load_dim_product(raw),
    }


def load_fact_sale(raw: RawLayer, dims: dict[str, DataFrame], path: str) -> DataFrame:
    """Full load: build the fact, key it, write it, read it back."""
    star = Star(raw)
    write_fact(stored_fact(star.fact, dims, rentals=raw.images("sales_rental")), path)
    return raw.spark.read.parquet(path)


# --- jobs ------------------------------------------------------------------------

def run_load_fact_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    dims = load_dimensions(raw)
    return load_fact_sale(raw, dims, scratch_path(spark, "fact_sale")).select(*FACT_COLUMNS)


def run_fact_sale_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact with surrogate keys, written by rental month, read back."""
    raw = RawLayer(spark, data_dir)
    fact = load_fact_sale(raw, load_dimensions(raw), scratch_path(spark, "fact_sale"))
    return fact.select("sale_key", *FACT_COLUMNS, "customer_key", "product_key", "store_key", "staff_key",
                       "rental_month")


def run_payments_per_rental(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.payments_per_rental(RawLayer(spark, data_dir).current("sales_payment"))


def run_fact_sale_natural(spark: SparkSession, data_dir: str) -> DataFrame:
    r = RawLayer(spark, data_dir)
    f = facts.rental_fact(r.current("sales_rental"), r.current("sales_payment"), r.current("inv_inventory"),
                          r.current("inv_film"), missing_date_key=None)
    return f.select(*FACT_COLUMNS)


def run_fact_sale_payment_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    r = RawLayer(spark, data_dir)
    return facts.payment_grain_fact(r.current("sales_rental"), r.current("sales_payment"), r.current("inv_inventory"),
                                    r.current("inv_film"))


def run_rental_customer_version_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    dim = D.load_dim_customer(raw, with_tiers=False)
    rentals = raw.current("sales_rental").select("rental_id", "customer_id", "rental_date")
    out = facts.lookup_keys_as_of(rentals, dim, "customer_id", "rental_date", ["city"])
    return out.select("rental_id", "customer_id", F.col("effective_date").alias("version_effective_date"),
                      F.col("city").alias("version_city"))


def uncovered_dates(calendar: DataFrame, raw: RawLayer) -> DataFrame:
    """(role, date, images) of rental, return and payment dates that the calendar lacks."""
    roles = {"rental": ("sales_rental", "rental_date"), "return": ("sales_rental", "return_date"), "payment": ("sales_payment", "payment_date")}
    dated = [raw.images(table).groupBy(F.to_date(c).alias("date")).agg(F.count("*").alias("images")).select(F.lit(role).alias("role"), "date", "images")
             for role, (table, c) in roles.items()]
    return dated[0].unionByName(dated[1]).unionByName(dated[2]).filter("date is not null").join(calendar.select("date"), "date", "left_anti")


def run_build_calendar(spark: SparkSession, data_dir: str, start="2000-01-01", end="2030-12-31") -> DataFrame:
    """Calendar written as a table, member -1 inserted once; read back.

    Dates of the raw tables that lie outside it are written beside it, for
    facts on them would point to no day.
    """
    path = scratch_path(spark, "dim_date")
    build_calendar(spark, start, end).write.parquet(f"{path}/days")
    calendar = spark.read.parquet(f"{path}/days")
    uncovered_dates(calendar, RawLayer(spark, data_dir)).write.parquet(f"{path}/uncovered")
    return calendar


def run_role_playing_calendar(spark: SparkSession, data_dir: str, role: str = "rental") -> DataFrame:
    return role_playing_calendar(run_build_calendar(spark, data_dir), role)


def run_calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from starloom.plans.calendar import calendar_profile

    return calendar_profile(run_build_calendar(spark, data_dir))


def run_customer_tier_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    r = RawLayer(spark, data_dir)
    return tier_by_percentile(r.current("crm_customer"), r.current("sales_payment"))


def run_customer_tier_decile_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    r = RawLayer(spark, data_dir)
    return tier_by_decile_floor(r.current("crm_customer"), r.current("sales_payment"))


def run_customer_tier_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    r = RawLayer(spark, data_dir)
    return tier_by_decile(r.current("crm_customer"), r.current("sales_payment"))


def run_customer_tier_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    r = RawLayer(spark, data_dir)
    return tier_by_approx_percentile(r.current("crm_customer"), r.current("sales_payment"))


def run_classify_customer_changes(spark: SparkSession, data_dir: str, cut="2023-01-01") -> DataFrame:
    from starloom.operators.images import state_as_of

    raw = RawLayer(spark, data_dir)
    geo = geography(raw.current("geo_address"), raw.current("geo_city"), raw.current("geo_country"))
    images = raw.images("crm_customer")
    before = state_as_of(images, ["customer_id"], cut).join(geo.select("address_id", "city", "country"),
                                                           "address_id", "left")
    after = raw.current("crm_customer").join(geo.select("address_id", "city", "country"), "address_id", "left")
    return classify_changes(before, after, "customer_id", ["city", "country"], ["email"])


def run_customer_version_history(spark: SparkSession, data_dir: str, customers: Sequence[int] = (1,)) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    geo = geography(raw.current("geo_address"), raw.current("geo_city"), raw.current("geo_country"))
    images = raw.images("crm_customer").filter(F.col("customer_id").isin(list(customers)))
    dim = scd_versions(D.stage_customers(images, geo), D.CUSTOMER)
    return dimension_history(dim, "customer_id", "effective_date", list(customers), ["city", "country", "email"])
