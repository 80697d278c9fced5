"""Which dimension members the next load must stage, and how much history each loader would keep."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.scd import LOAD_DATE
from starloom.plans import dimensions as D
from starloom.plans.star import geography
from starloom.session import scratch_path
from starloom.sources import watermarks as wm
from starloom.sources.raw import RawLayer

#: Tables whose changes reach a dimension.
STAGED_TABLES = ("crm_customer", "hrm_staff", "hrm_store", "inv_film", "inv_film_category", "inv_category", "inv_inventory", "geo_address", "geo_city",
                 "geo_country")


def _named(table: str) -> Column:
    return F.lit(table).alias("changed")


def _changed_addresses(raw: RawLayer, since: Mapping) -> DataFrame:
    """(address_id, changed): addresses with new images of their own, of their current city or of its current country."""
    new = lambda name, key: D.landed_since(raw, name, since).select(key).distinct()
    cities = raw.current("geo_city").select("city_id", "country_id")
    by_country = cities.join(new("geo_country", "country_id"), "country_id").select("city_id", _named("geo_country"))
    of_city = new("geo_city", "city_id").select("city_id", _named("geo_city")).unionByName(by_country)
    addresses = raw.current("geo_address").select("address_id", "city_id")
    return new("geo_address", "address_id").select("address_id", _named("geo_address")).unionByName(
        addresses.join(of_city, "city_id").select("address_id", "changed"))


def _at_addresses(raw: RawLayer, name: str, key: str, addresses: DataFrame, since: Mapping) -> DataFrame:
    """(key, changed) of members with new images, or whose current image names a changed address.

    Only members that ever named such an address are reduced to their current image.
    """
    touched = raw.images(name).join(addresses, "address_id", "left_semi")
    moved = raw.current_of(name, touched).join(addresses, "address_id").select(key, "changed")
    return D.landed_since(raw, name, since).select(key, _named(name)).unionByName(moved)


def members_to_restage(raw: RawLayer, since: Mapping) -> DataFrame:
    """(dimension, natural_id, changed_tables) of members that anything landed
    for after the watermark of its own table in ``since``.

    Changes are followed through linked tables, each table's new keys first, so
    the work grows with what landed.
    """
    addresses = _changed_addresses(raw, since)
    people = {"dim_customer": ("crm_customer", "customer_id"), "dim_staff": ("hrm_staff", "staff_id"), "dim_store": ("hrm_store", "store_id")}
    found = {dim: _at_addresses(raw, table, key, addresses, since) for dim, (table, key) in people.items()}
    managers = D.landed_since(raw, "hrm_staff", since).select(F.col("staff_id").alias("manager_staff_id")).distinct()
    found["dim_store"] = found["dim_store"].unionByName(
        raw.current("hrm_store").join(managers, "manager_staff_id").select("store_id", _named("hrm_staff")))

    links = raw.images("inv_film_category").select("film_id", "category_id")
    renamed = links.join(D.landed_since(raw, "inv_category", since), "category_id", "left_semi")
    copies = raw.images("inv_inventory").join(D.landed_since(raw, "inv_inventory", since), "inventory_id", "left_semi")
    films = D.landed_since(raw, "inv_film_category", since).select("film_id", _named("inv_film_category")).unionByName(
        renamed.select("film_id", _named("inv_category"))).unionByName(copies.select("film_id", _named("inv_inventory")))
    known = films.distinct().join(raw.images("inv_film"), "film_id", "left_semi")
    found["dim_product"] = D.landed_since(raw, "inv_film", since).select("film_id", _named("inv_film")).unionByName(known)

    parts = [df.toDF("natural_id", "changed").withColumn("dimension", F.lit(dim)) for dim, df in found.items()]
    every = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return every.groupBy("dimension", "natural_id").agg(F.sort_array(F.collect_set("changed")).alias("changed_tables"))


def run_dimension_members_to_restage(spark: SparkSession, data_dir: str, log: Mapping | None = None) -> DataFrame:
    """Members to stage next and the tables that changed for them.

    ``log`` gives the last run per table; without it, all tables but the stores
    were loaded at the start of 2025.  Tables missing from it were never loaded.
    """
    log = {t: "2025-01-01 00:00:00" for t in STAGED_TABLES if t != "hrm_store"} if log is None else log
    folder = f"{scratch_path(spark, 'load-log')}/log"
    stored = spark.createDataFrame([(t, str(at)) for t, at in log.items()], "table_name string, last_run string")
    wm.write_log(stored.withColumn("last_run", F.col("last_run").cast("timestamp_ntz")), folder, "0000")
    rows = wm.seed_missing(wm.read_log(spark, folder), STAGED_TABLES).withColumn("last_run", F.col("last_run").cast("string")).collect()
    return members_to_restage(RawLayer(spark, data_dir), {r.table_name: r.last_run for r in rows})


# --- history rules ---------------------------------------------------------------

#: Columns whose change opens a version, by dimension and loader.
TRACKED = {
    "customer": {
        "procedures": ("city", "country"),
        "elt": ("address_id", "active", "store_id", "city", "country"),
        "package": ("first_name", "last_name", "address", "city", "country"),
    },
    "staff": {
        "procedures": ("store_id", "active"),
        "elt": ("store_id", "address", "district", "city", "country"),
        "package": ("store_id", "address", "district", "city", "country", "first_name", "last_name"),
    },
    "store": {
        "procedures": ("address", "city"),
        "elt": ("address", "district", "city", "country"),
        "package": ("address", "district", "city", "country", "postal_code", "manager_staff_id"),
    },
    "product": {
        "procedures": ("rental_rate", "rental_duration", "replacement_cost", "rating"),
        "elt": ("rental_rate", "rental_duration", "replacement_cost", "rating"),
        "package": ("rental_rate", "rating"),
    },
}


def versions_by_rule(staged: DataFrame, key: str, rules: Mapping[str, tuple[str, ...]]) -> DataFrame:
    """(rule, members, versions, changed_members): what each rule would keep of
    the rows staged per load, all rules in one pass.

    After any load the current version has the last staged row's tracked
    values, so a version opens where they differ from the row before.
    """
    order = Window.partitionBy(key).orderBy(LOAD_DATE)
    first = F.lag(LOAD_DATE).over(order).isNull()
    opens = {rule: first | ~F.lag(F.struct(*columns)).over(order).eqNullSafe(F.struct(*columns)) for rule, columns in rules.items()}
    rows = staged.select(key, *[opened.alias(rule) for rule, opened in opens.items()])
    per_key = rows.groupBy(key).agg(*[F.count_if(F.col(rule)).alias(rule) for rule in rules])
    totals = per_key.agg(*[F.struct(F.lit(rule).alias("rule"), F.count("*").alias("members"), F.coalesce(F.sum(rule), F.lit(0)).alias("versions"),
                                    F.count_if(F.col(rule) > 1).alias("changed_members")).alias(rule) for rule in rules])
    return totals.select(F.inline(F.array(*rules)))


def run_dimension_tracking_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions that the stored procedures', the ELT models' and the packages' history rules would create."""
    raw = RawLayer(spark, data_dir)
    geo = geography(raw.current("geo_address"), raw.current("geo_city"), raw.current("geo_country"))
    staged = {
        "customer": (D.stage_customers(raw.images("crm_customer"), geo), "customer_id"),
        "staff": (D.stage_staff(raw.images("hrm_staff"), geo), "staff_id"),
        "store": (D.stage_stores(raw.images("hrm_store"), geo), "store_id"),
        "product": (D.stage_daily(raw.images("inv_film"), "film_id"), "film_id"),
    }
    parts = [versions_by_rule(*staged[dim], rules).select(F.lit(dim).alias("dimension"), "*") for dim, rules in TRACKED.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
