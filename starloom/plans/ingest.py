"""Ingestion jobs: staging, incremental extracts, load log, key merges.

Each job reads a raw layer folder and exercises one ingestion operator on the
tables in it, so its work grows with the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.images import extract_window, latest_per_key, state_as_of
from starloom.operators.merge import fk_violations, insert_missing, referential_subset, stamp_updates, sync_projection
from starloom.operators.merge import upsert_by_key as _upsert
from starloom.plans.star import geography
from starloom.session import scratch_path
from starloom.sources import watermarks as wm
from starloom.sources.landing import land_batch, read_landed
from starloom.sources.layers import write_together
from starloom.sources.raw import RAW_KEYS, RawLayer

DEFAULT_CUT = "2023-01-01"

# Source tables whose extraction a nightly run tracks in the load log.
LOGGED_TABLES = ["sales_rental", "sales_payment", "crm_customer", "inv_film", "inv_inventory", "hrm_staff",
                 "hrm_store"]


def run_latest_image_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_key(RawLayer(spark, data_dir).images("sales_rental"), ["rental_id"])


def run_extract_changed_since(spark: SparkSession, data_dir: str, low="2000-01-01 00:00:00",
                              high="2023-01-01 00:00:00") -> DataFrame:
    images = RawLayer(spark, data_dir).images("sales_payment")
    return extract_window(images, F.to_timestamp_ntz(F.lit(low)), F.to_timestamp_ntz(F.lit(high)), "last_update")


def _split(raw: RawLayer, table: str, cut) -> tuple[DataFrame, DataFrame]:
    images = raw.images(table)
    keys = RAW_KEYS[table]
    ts = F.to_timestamp_ntz(F.lit(str(cut)))
    before = latest_per_key(images.filter(F.col("extracted_at") < ts), keys)
    after = latest_per_key(images.filter(F.col("extracted_at") >= ts), keys)
    return before, after


def run_insert_missing_keys(spark: SparkSession, data_dir: str, cut=DEFAULT_CUT) -> DataFrame:
    target, incoming = _split(RawLayer(spark, data_dir), "crm_customer", cut)
    return insert_missing(target, incoming, ["customer_id"])


def run_upsert_by_key(spark: SparkSession, data_dir: str, cut=DEFAULT_CUT) -> DataFrame:
    target, incoming = _split(RawLayer(spark, data_dir), "crm_customer", cut)
    return _upsert(target, incoming, ["customer_id"])


def run_hr_domain_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses reachable from staff or stores, with city and country."""
    r = RawLayer(spark, data_dir)
    roots = r.current("hrm_staff").select("address_id").unionByName(r.current("hrm_store").select("address_id"))
    addresses = referential_subset(roots, r.current("geo_address"), "address_id")
    geo = geography(addresses, r.current("geo_city"), r.current("geo_country"))
    return geo.select("address_id", "address", "city_id", "city", "country_id", "country")


def run_sync_film_text(spark: SparkSession, data_dir: str, cut=DEFAULT_CUT) -> DataFrame:
    """The film_text projection kept in step: built from the films landed
    before ``cut``, then updated with the film images landed since."""
    before, after = _split(RawLayer(spark, data_dir), "inv_film", cut)
    return sync_projection(before, after, ["film_id"], ["title", "description"])


def run_stamp_customer_updates(spark: SparkSession, data_dir: str, cut=DEFAULT_CUT,
                               run_ts="2026-04-01 00:00:00") -> DataFrame:
    r = RawLayer(spark, data_dir)
    before = state_as_of(r.images("crm_customer"), ["customer_id"], F.to_timestamp_ntz(F.lit(str(cut))))
    cols = ["store_id", "first_name", "last_name", "email", "address_id", "active", "create_date"]
    return stamp_updates(before, r.current("crm_customer"), ["customer_id"], cols, run_ts)


def run_fk_restrict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    r = RawLayer(spark, data_dir)
    pay = fk_violations(r.current("sales_payment"), "payment_id", "rental_id", r.current("sales_rental"), "rental_id",
                        "payment.rental_id")
    rent = fk_violations(r.current("sales_rental"), "rental_id", "inventory_id", r.current("inv_inventory"),
                         "inventory_id", "rental.inventory_id")
    return pay.unionByName(rent)


def run_stage_store_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    r = RawLayer(spark, data_dir)
    geo = geography(r.current("geo_address"), r.current("geo_city"), r.current("geo_country"))
    out = r.current("hrm_store").select("store_id", "manager_staff_id", "address_id").join(geo, "address_id", "left")
    return out.select("store_id", "manager_staff_id", "address_id", "address", "district", "postal_code", "phone",
                      "city_id", "city", "country_id", "country")


#: Tables of each business domain, by the name they have there.
DOMAINS: dict[str, dict[str, str]] = {
    "Sales": {"rental": "sales_rental", "payment": "sales_payment"},
    "CRM": {"customer": "crm_customer", "address": "geo_address", "city": "geo_city", "country": "geo_country"},
    "Inventory": {"film": "inv_film", "category": "inv_category", "film_category": "inv_film_category", "inventory": "inv_inventory"},
    "HRM": {"staff": "hrm_staff", "store": "hrm_store", "address": "geo_address", "city": "geo_city", "country": "geo_country"},
}


def domain_tables(raw: RawLayer) -> dict[tuple[str, str], DataFrame]:
    """Current rows of every domain's tables.  HRM has only the addresses that
    staff and stores name, their cities and those cities' countries."""
    tables = {(domain, name): raw.current(source) for domain, names in DOMAINS.items() for name, source in names.items()}
    for name, key, holders in (("address", "address_id", ("staff", "store")), ("city", "city_id", ("address",)), ("country", "country_id", ("city",))):
        named = reduce(DataFrame.unionByName, [tables["HRM", h].select(key) for h in holders])
        tables["HRM", name] = tables["HRM", name].join(named, key, "left_semi")
    return tables


def split_domains(raw: RawLayer, root: str) -> str:
    """Writes all domains' tables, ``<domain>/<table>.parquet``, to a folder
    under ``root`` that becomes visible once all are there; returns it."""
    return write_together(raw.spark, root, {f"{domain}/{name}": df for (domain, name), df in domain_tables(raw).items()})


def run_split_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written to each table of the four domains."""
    raw = RawLayer(spark, data_dir)
    folder = split_domains(raw, scratch_path(spark, "domains"))
    counts = [spark.read.parquet(f"{folder}/{domain}/{name}.parquet").agg(F.count("*").alias("rows")).select(
        F.lit(domain).alias("domain"), F.lit(name).alias("table_name"), "rows") for domain, names in DOMAINS.items() for name in names]
    return reduce(DataFrame.unionByName, counts)


def conform_staging(raw: RawLayer) -> dict[str, DataFrame]:
    """The six typed staging models over current images, text as it landed.

    One row per key, but a film has one per linked category, or one without.
    What a link doesn't lead to is null.
    """
    geo = geography(raw.current("geo_address"), raw.current("geo_city"), raw.current("geo_country"))
    names = raw.current("inv_category").select("category_id", F.col("name").alias("category_name"))
    links = raw.current("inv_film_category").select("film_id", "category_id").join(names, "category_id", "left")
    film = raw.current("inv_film").join(links, "film_id", "left")
    return {
        "customer": raw.current("crm_customer").select("customer_id", "first_name", "last_name", "email", "address_id", "active", "store_id", "extracted_at"),
        "staff": raw.current("hrm_staff").select(
            "staff_id", "first_name", "last_name", "email", "username", "store_id", "address_id", "active", "extracted_at"),
        "store": raw.current("hrm_store").select("store_id", "manager_staff_id", "address_id", "extracted_at").join(geo, "address_id", "left").select(
            "store_id", "manager_staff_id", "address_id", "address", "district", "city", "country", "extracted_at"),
        "film": film.select("film_id", "title", "description", "release_year", "language_id", "rental_duration", "rental_rate", "replacement_cost",
                            "rating", "category_name", "extracted_at"),
        "rental": raw.current("sales_rental").select("rental_id", "customer_id", "inventory_id", "staff_id", "rental_date", "return_date", "extracted_at"),
        "payment": raw.current("sales_payment").select(
            "payment_id", "rental_id", "customer_id", "staff_id", "amount", "payment_date", "extracted_at"),
    }


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, rows, nulls) of every column, in one pass."""
    counts = df.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(c).alias("nulls"))
                                            for c in df.columns])))


def run_conform_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows each staging model has, and nulls in each of its columns."""
    models = conform_staging(RawLayer(spark, data_dir))
    folder = write_together(spark, scratch_path(spark, "staging"), models)
    return reduce(DataFrame.unionByName, [
        null_profile(spark.read.parquet(f"{folder}/{name}.parquet")).select(F.lit(name).alias("model"), "*") for name in models])


# --- extraction with a load log ---------------------------------------------------

def extract_tables(source_read, tables: Sequence[str], log: DataFrame, run_ts, raw_root: str,
                   full: bool = False) -> DataFrame:
    """Land each table's rows changed in ``(last_run, run_ts]`` (all rows when
    ``full``) into ``raw_root/<table>``; return ``(table_name, rows)``.

    ``source_read(table)`` gives the source table as a DataFrame: a JDBC
    source pushes the watermark filter into the database query.
    """
    spark = log.sparkSession
    ts = F.to_timestamp_ntz(F.lit(str(run_ts)))
    counts = []
    for t in tables:
        df = source_read(t)
        if not full:
            df = extract_window(df, wm.watermark(log, t), ts, "last_update")
        landed_dir = f"{raw_root}/{t}"
        land_batch(df, landed_dir, run_ts, RAW_KEYS[t])
        landed = read_landed(spark, landed_dir)
        counts.append((t, landed.count() if landed is not None else 0))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def advance_after_load(spark: SparkSession, log_dir: str, tables: Sequence[str], run_ts, load) -> DataFrame:
    """Read and seed the log, run ``load(log)``; only if it succeeds, write
    the advanced log.  Returns the log in force afterwards."""
    log = wm.open_log(spark, log_dir, tables, run_ts)
    load(log)
    wm.write_log(wm.advance(log, tables, run_ts), log_dir, run_ts)
    return wm.read_log(spark, log_dir)


def _current_state_reader(raw: RawLayer):
    """The operational source's present state: current image per key, with
    the landing stamp dropped."""
    return lambda t: raw.current(t).drop("extracted_at")


def run_advance_watermarks(spark: SparkSession, data_dir: str, run_ts="2026-04-01 00:00:00",
                           prior: Sequence[tuple[str, dt.datetime]] = ()) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    root = scratch_path(spark, "watermarks")
    if prior:
        wm.write_log(spark.createDataFrame(list(prior), wm.LOG_SCHEMA), f"{root}/log", "0000")
    out = advance_after_load(spark, f"{root}/log", LOGGED_TABLES, run_ts,
                             lambda log: extract_tables(_current_state_reader(raw), LOGGED_TABLES, log, run_ts,
                                                        f"{root}/raw"))
    return out.filter(F.col("table_name").isin(LOGGED_TABLES)).select("table_name", "last_run")


def run_extract_from_database(spark: SparkSession, data_dir: str, run_ts="2026-04-01 00:00:00") -> DataFrame:
    """Whole extract of every source table, then an incremental one from the
    advanced watermark (which lands nothing new); rows landed per table."""
    raw = RawLayer(spark, data_dir)
    root = scratch_path(spark, "extract")
    tables = list(RAW_KEYS)
    reader = _current_state_reader(raw)
    advance_after_load(spark, f"{root}/log", tables, run_ts,
                       lambda log: extract_tables(reader, tables, log, run_ts, f"{root}/raw", full=True))
    log = wm.read_log(spark, f"{root}/log")
    return extract_tables(reader, tables, log, run_ts, f"{root}/raw")
