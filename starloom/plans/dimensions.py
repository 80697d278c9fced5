"""The four versioned dimensions: customer, staff, store and product.

Each load stages the newest image per key and landing date, enriches it
(geography from the current address, city and country images; a film's
category and copy count), and merges it with :func:`scd_merge`.  The column
presets follow the warehouse loaders; the ELT flavour of the customer
dimension versions more columns and lets email changes ride along only with
a versioned change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import full_name
from starloom.operators.scd import LOAD_DATE, ScdSpec, scd_merge, scd_rebuild, stage_daily
from starloom.plans.star import geography
from starloom.plans.tiers import tier_by_percentile
from starloom.sources.raw import RawLayer

CUSTOMER = ScdSpec("customer_id", "customer_key", type2=("city", "country"), type1=("email",),
                   type0=("first_name", "last_name", "address"))
STAFF = ScdSpec("staff_id", "staff_key", type2=("store_id", "active"), type1=("email",),
                type0=("first_name", "last_name", "username", "address", "district", "city", "country"))
STORE = ScdSpec("store_id", "store_key", type2=("address", "city"),
                type0=("district", "postal_code", "phone", "city_id", "country_id", "country", "manager_staff_id"))
PRODUCT = ScdSpec("film_id", "product_key",
                  type2=("rental_rate", "category_id", "rental_duration", "replacement_cost", "rating",
                         "inventory_count"),
                  type1=("title", "description", "length"), type0=("release_year", "language_id"))
CUSTOMER_ELT = ScdSpec("customer_id", "customer_key", type2=("address_id", "active", "store_id", "city", "country"),
                       type1=("email",), type1_rides_with_type2=True)

# Alternative column presets of other loaders.
PRESETS: dict[str, ScdSpec] = {
    "customer": CUSTOMER,
    "staff": STAFF,
    "store": STORE,
    "product": PRODUCT,
    "customer_elt": CUSTOMER_ELT,
    "staff_elt": ScdSpec("staff_id", "staff_key", type2=("store_id", "address", "city", "country", "district"),
                         type1=("email",), type0=("first_name", "last_name", "username", "active"),
                         type1_rides_with_type2=True),
    "store_elt": ScdSpec("store_id", "store_key", type2=("address", "city", "country", "district"),
                         type0=("postal_code", "phone", "city_id", "country_id", "manager_staff_id")),
    "product_elt": ScdSpec("film_id", "product_key",
                           type2=("rental_rate", "rental_duration", "replacement_cost", "rating", "category_id"),
                           type1=("inventory_count",), type0=("title", "description", "length", "release_year",
                                                              "language_id"),
                           type1_rides_with_type2=True),
    "customer_email_type2": ScdSpec("customer_id", "customer_key", type2=("city", "country", "email"),
                                    type0=("first_name", "last_name", "address")),
}

CUSTOMER_COLUMNS = ["customer_key", "customer_id", "first_name", "last_name", "full_name", "email", "address", "city",
                    "country", "customer_class", "effective_date", "expiry_date", "is_current"]
STAFF_COLUMNS = ["staff_key", "staff_id", "first_name", "last_name", "full_name", "email", "username", "active",
                 "store_id", "store_name", "address", "district", "city", "country", "effective_date", "expiry_date",
                 "is_current"]
STORE_COLUMNS = ["store_key", "store_id", "store_name", "address", "district", "postal_code", "phone", "city_id", "city",
                 "country_id", "country", "manager_staff_id", "manager_name", "effective_date", "expiry_date",
                 "is_current"]
PRODUCT_COLUMNS = ["product_key", "film_id", "title", "description", "release_year", "language_id", "rental_duration",
                   "rental_rate", "length", "replacement_cost", "rating", "category_id", "category_name",
                   "inventory_count", "effective_date", "expiry_date", "is_current"]
CUSTOMER_ELT_COLUMNS = ["customer_key", "customer_id", "email", "address_id", "active", "store_id", "city", "country",
                        "effective_date", "expiry_date", "is_current"]


def store_label(store_id) -> F.Column:
    return F.concat(F.lit("Store #"), F.col(store_id).cast("string"))


# --- staging ------------------------------------------------------------------

def stage_customers(images: DataFrame, geo: DataFrame) -> DataFrame:
    daily = stage_daily(images, "customer_id")
    return daily.join(geo.select("address_id", "address", "city_id", "city", "country"), "address_id", "left")


def stage_staff(images: DataFrame, geo: DataFrame) -> DataFrame:
    daily = stage_daily(images, "staff_id")
    return daily.join(geo.select("address_id", "address", "district", "city", "country"), "address_id", "left")


def stage_stores(images: DataFrame, geo: DataFrame) -> DataFrame:
    daily = stage_daily(images, "store_id")
    return daily.join(geo.select("address_id", "address", "district", "postal_code", "phone", "city_id", "city",
                                 "country_id", "country"), "address_id", "left")


def film_attributes(film_category: DataFrame, copies: DataFrame) -> DataFrame:
    """Per film: smallest linked category id (any landed link) and the
    number of current copies."""
    cat = film_category.groupBy("film_id").agg(F.min("category_id").alias("category_id"))
    cnt = copies.groupBy("film_id").agg(F.count(F.lit(1)).cast("int").alias("inventory_count"))
    return cat.join(cnt, "film_id", "full")


def stage_products(images: DataFrame, film_attrs: DataFrame) -> DataFrame:
    daily = stage_daily(images, "film_id")
    j = daily.join(film_attrs, "film_id", "left")
    return j.withColumn("inventory_count", F.coalesce(F.col("inventory_count"), F.lit(0)))


# --- finishing ------------------------------------------------------------------

def finish_customer(versions: DataFrame, tiers: DataFrame | None) -> DataFrame:
    out = versions.withColumn("full_name", full_name())
    if tiers is not None:
        out = out.join(tiers.select("customer_id", F.col("tier").alias("_tier")), "customer_id", "left")
        out = out.withColumn("customer_class", F.when(F.col("is_current"), F.col("_tier")))
    else:
        out = out.withColumn("customer_class", F.lit(None).cast("string"))
    return out.select(*CUSTOMER_COLUMNS)


def finish_staff(versions: DataFrame) -> DataFrame:
    out = versions.withColumn("full_name", full_name()).withColumn("store_name", store_label("store_id"))
    return out.select(*STAFF_COLUMNS)


def finish_store(versions: DataFrame, staff_current: DataFrame) -> DataFrame:
    managers = staff_current.select(F.col("staff_id").alias("manager_staff_id"), full_name().alias("manager_name"))
    out = versions.join(managers, "manager_staff_id", "left").withColumn("store_name", store_label("store_id"))
    return out.select(*STORE_COLUMNS)


def finish_product(versions: DataFrame, categories: DataFrame) -> DataFrame:
    names = categories.select("category_id", F.col("name").alias("category_name"))
    return versions.join(names, "category_id", "left").select(*PRODUCT_COLUMNS)


# --- whole loads over a raw layer -----------------------------------------------

def landed_since(raw: RawLayer, name: str, since: dict) -> DataFrame:
    """Images of a table landed after its own watermark in ``since``."""
    return raw.images(name).filter(F.col("extracted_at") > F.to_timestamp_ntz(F.lit(str(since[name]))))


def changed_at_address(raw: RawLayer, name: str, key: str, since: dict) -> DataFrame:
    """Keys of people or stores with a new image of their own, or of an
    address, city or country that any of their images leads to."""
    countries = landed_since(raw, "geo_country", since).select("country_id")
    cities = raw.images("geo_city").join(countries, "country_id", "left_semi").unionByName(
        landed_since(raw, "geo_city", since)).select("city_id")
    addresses = raw.images("geo_address").join(cities, "city_id", "left_semi").unionByName(
        landed_since(raw, "geo_address", since)).select("address_id")
    moved = raw.images(name).join(addresses, "address_id", "left_semi").select(key)
    return moved.unionByName(landed_since(raw, name, since).select(key)).distinct()


def changed_films(raw: RawLayer, since: dict) -> DataFrame:
    """Films with a new image of their own, of a category link or of a copy
    (also of a copy that left them)."""
    copies = landed_since(raw, "inv_inventory", since).select("inventory_id")
    by_copy = raw.images("inv_inventory").join(copies, "inventory_id", "left_semi").select("film_id")
    return (landed_since(raw, "inv_film", since).select("film_id")
            .unionByName(landed_since(raw, "inv_film_category", since).select("film_id")).unionByName(by_copy).distinct())


def _history(raw: RawLayer, name: str, key: str, changed: DataFrame | None) -> DataFrame:
    """All images of the changed keys; of every key on a full load."""
    return raw.images(name) if changed is None else raw.images(name).join(changed, key, "left_semi")


def _geo(raw: RawLayer) -> DataFrame:
    return geography(raw.current("geo_address"), raw.current("geo_city"), raw.current("geo_country"))


def _strip(dim: DataFrame | None, spec: ScdSpec) -> DataFrame | None:
    if dim is None:
        return None
    return dim.select(spec.surrogate_key, spec.natural_key, *spec.attributes, "effective_date", "expiry_date",
                      "is_current")


# A load takes the dimension so far and ``since``, the watermark of each raw
# table.  Keys that anything landed for since then are derived anew from their
# whole history, so later loads and restarts end in the rows of a full load.

def load_dim_customer(raw: RawLayer, dim: DataFrame | None = None, since: dict | None = None,
                      spec: ScdSpec = CUSTOMER, with_tiers: bool = True, tiers: DataFrame | None = None) -> DataFrame:
    """``tiers`` may hold the customers' tiers, else they are computed unless ``with_tiers`` is off."""
    changed = changed_at_address(raw, "crm_customer", "customer_id", since) if dim is not None and since else None
    staged = stage_customers(_history(raw, "crm_customer", "customer_id", changed), _geo(raw))
    versions = scd_rebuild(_strip(dim, spec), staged, spec)
    if tiers is None and with_tiers:
        tiers = tier_by_percentile(raw.current("crm_customer"), raw.current("sales_payment"))
    return finish_customer(versions, tiers)


def load_dim_customer_elt(raw: RawLayer) -> DataFrame:
    staged = stage_customers(raw.images("crm_customer"), _geo(raw))
    return scd_merge(None, staged, CUSTOMER_ELT).select(*CUSTOMER_ELT_COLUMNS)


def load_dim_staff(raw: RawLayer, dim: DataFrame | None = None, since: dict | None = None) -> DataFrame:
    changed = changed_at_address(raw, "hrm_staff", "staff_id", since) if dim is not None and since else None
    staged = stage_staff(_history(raw, "hrm_staff", "staff_id", changed), _geo(raw))
    return finish_staff(scd_rebuild(_strip(dim, STAFF), staged, STAFF))


def load_dim_store(raw: RawLayer, dim: DataFrame | None = None, since: dict | None = None) -> DataFrame:
    changed = changed_at_address(raw, "hrm_store", "store_id", since) if dim is not None and since else None
    staged = stage_stores(_history(raw, "hrm_store", "store_id", changed), _geo(raw))
    return finish_store(scd_rebuild(_strip(dim, STORE), staged, STORE), raw.current("hrm_staff"))


def load_dim_product(raw: RawLayer, dim: DataFrame | None = None, since: dict | None = None) -> DataFrame:
    attrs = film_attributes(raw.images("inv_film_category"), raw.current("inv_inventory"))
    changed = changed_films(raw, since) if dim is not None and since else None
    staged = stage_products(_history(raw, "inv_film", "film_id", changed), attrs)
    return finish_product(scd_rebuild(_strip(dim, PRODUCT), staged, PRODUCT), raw.current("inv_category"))


# --- jobs ------------------------------------------------------------------------

def run_load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_dim_customer(RawLayer(spark, data_dir))


def run_load_dim_customer_elt(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_dim_customer_elt(RawLayer(spark, data_dir))


def run_load_dim_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_dim_staff(RawLayer(spark, data_dir))


def run_load_dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_dim_store(RawLayer(spark, data_dir))


def run_load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_dim_product(RawLayer(spark, data_dir))


__all__ = ["LOAD_DATE", "PRESETS", "load_dim_customer", "load_dim_staff", "load_dim_store", "load_dim_product"]
