"""Whole warehouse loads: the nightly ETL, the incremental fact, a reset and
reload, and the ELT model run.

Storage: every warehouse table lives under ``<root>/<table>/`` as committed
version folders ``batch_id=<run stamp>`` (see :mod:`starloom.sources.landing`);
the newest committed version is the table.  The fact and the marts that depend
on it alone are kept by rental month (:mod:`starloom.sources.parts`), and a run
writes only the months it touched.  A step whose version for this run is already
committed is skipped on restart, so a run that stops at any step resumes where it
stopped, and the load log is written last.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.images import latest_per_key
from starloom.operators.positions import dense_keys
from starloom.plans import dimensions as D
from starloom.plans import facts, marts
from starloom.plans.calendar import build_calendar, unknown_date_row
from starloom.plans.facts import FACT_COLUMNS
from starloom.plans.quality import (
    compare_counts,
    date_coverage,
    orphan_keys,
    quality_scorecard,
    reconcile_amounts,
)
from starloom.plans.star import film_categories, geography
from starloom.plans.tiers import tier_by_percentile
from starloom.session import scratch_path
from starloom.sources import watermarks as wm
from starloom.sources.landing import committed_batches
from starloom.sources.parts import PartedTable
from starloom.sources.raw import RAW_KEYS, RawLayer

MONTH = "rental_month"
DIMENSIONS = ["dim_store", "dim_staff", "dim_customer", "dim_product"]
# Marts keyed by rental date whose rows depend only on fact rows of that
# date: a load refreshes only the months it touched.  ``agg_date_cumulative``
# carries a year-to-date sum, so it refreshes whole touched years.  The other
# marts carry current-state attributes (tier, geography, category) and are rebuilt.
MONTHLY_MARTS = {"agg_product", "agg_store", "agg_staff", "agg_date_customer"}
YEARLY_MARTS = {"agg_date_cumulative"}

MART_BUILDERS: dict[str, Callable] = {
    "agg_customer_staff": lambda f, c: marts.agg_customer_staff(f, c["tiers"]),
    "agg_customer": lambda f, c: marts.agg_customer(f, c["tiers"]),
    "agg_product": lambda f, c: marts.agg_product(f),
    "agg_store": lambda f, c: marts.agg_store(f),
    "agg_staff": lambda f, c: marts.agg_staff(f),
    "agg_date_customer": lambda f, c: marts.agg_date_customer(f),
    "agg_date_cumulative": lambda f, c: marts.agg_date_cumulative(f),
    "agg_category": lambda f, c: marts.agg_category(f, c["film_category"]),
    "agg_region": lambda f, c: marts.agg_region(f, c["customer_geo"]),
    "agg_region_active_rate": lambda f, c: marts.agg_region_active_rate(f, c["customer_geo"]),
}


def _stamp(run_ts) -> str:
    return str(run_ts).replace(" ", "T").replace(":", "")


class Warehouse:
    """Versioned warehouse tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def months(self, table: str) -> PartedTable:
        return PartedTable(self.spark, self.path(table), MONTH)

    def read(self, table: str) -> DataFrame | None:
        versions = committed_batches(self.spark, self.path(table))
        return self.spark.read.parquet(versions[-1]) if versions else self.months(table).read()

    def has_version(self, table: str, run_ts) -> bool:
        whole = committed_batches(self.spark, self.path(table))
        return any(p.endswith(f"batch_id={_stamp(run_ts)}") for p in whole) or _stamp(run_ts) in self.months(table).versions()

    def write(self, table: str, df: DataFrame, run_ts, months: list[str | None] | None = None) -> DataFrame:
        """Write this run's version of a table (replacing a half-written
        one) and return it read back, which also cuts the lineage.  Tables
        with a rental month are kept by it; ``months`` are those to replace."""
        if MONTH in df.columns:
            self.months(table).replace(df, months, _stamp(run_ts))
            return self.months(table).read()
        path = f"{self.path(table)}/batch_id={_stamp(run_ts)}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def step(self, table: str, run_ts, build: Callable[[], DataFrame], months: list[str | None] | None = None) -> DataFrame:
        """Run a load step unless this run already committed its output."""
        if self.has_version(table, run_ts):
            return self.read(table)
        return self.write(table, build(), run_ts, months)


class RawAsOf(RawLayer):
    """The raw layer as landed up to ``run_ts``."""

    def __init__(self, spark: SparkSession, data_dir: str, run_ts=None):
        super().__init__(spark, data_dir)
        self.run_ts = run_ts

    def images(self, name: str) -> DataFrame:
        df = super().images(name)
        if self.run_ts is not None:
            df = df.filter(F.col("extracted_at") <= F.to_timestamp_ntz(F.lit(str(self.run_ts))))
        return df


def month_of(day: str) -> Column:
    return F.date_format(day, "yyyy-MM").alias(MONTH)


def in_months(months: list[str | None]) -> Column:
    return F.col(MONTH).isin([m for m in months if m]) | (F.col(MONTH).isNull() & F.lit(None in months))


def touched_months(raw: RawLayer, since: dict) -> list[str | None]:
    """Rental months whose fact rows a load may have changed: every month that
    any image of a reselected rental names, so that a restart after the fact
    was written still finds them.  Bounded by the number of months, so it is
    collected."""
    landed = raw.images("sales_rental")
    if not all_rentals_new(raw, since):
        landed = landed.join(reselected_rentals(raw, since), "rental_id", "left_semi")
    months = landed.select(month_of("rental_date"))
    return [r.rental_month for r in months.distinct().orderBy(MONTH).collect()]


def all_rentals_new(raw: RawLayer, since: dict) -> bool:
    """Whether every rental image landed after the watermark, as on a first
    load or after a reset: then every rental is reselected by its own image."""
    first = raw.images("sales_rental").agg(F.min("extracted_at")).first()[0]
    return first is not None and first > since["sales_rental"]


def reselected_rentals(raw: RawLayer, since: dict) -> DataFrame:
    """Rental ids whose own image, a payment, their copy's image or their
    film's image landed after the table's watermark.  A payment reselects every
    rental that any of its images names, as a correction may move it."""
    rentals_all, pays_all = raw.images("sales_rental"), raw.images("sales_payment")
    pays = D.landed_since(raw, "sales_payment", since).select("payment_id")
    changed_films = D.landed_since(raw, "inv_film", since).select("film_id")
    changed_copies = (D.landed_since(raw, "inv_inventory", since).select("inventory_id")
                      .unionByName(raw.current("inv_inventory").join(changed_films, "film_id", "left_semi")
                                   .select("inventory_id")))
    by_copy = rentals_all.select("rental_id", "inventory_id").join(changed_copies, "inventory_id", "left_semi")
    return (D.landed_since(raw, "sales_rental", since).select("rental_id")
            .unionByName(pays_all.join(pays, "payment_id", "left_semi").filter("rental_id is not null").select("rental_id"))
            .unionByName(by_copy.select("rental_id"))
            .distinct())


def incremental_fact(prior: DataFrame | None, raw: RawLayer, since: dict, dims: dict[str, DataFrame],
                     months: list[str | None]) -> DataFrame:
    """The fact's touched ``months`` with the rentals upserted that images
    landed since the watermarks touch.

    Each reselected rental's row is recomputed from the current images.  Known
    rental ids keep their ``sale_key`` and dimension keys; new ones get keys
    after the current maximum, in order of the day their first image landed:
    one load over many landing days gives the keys of a load per day.
    """
    if (prior is None or prior.isEmpty()) and all_rentals_new(raw, since):
        # Nothing to select or keep: the current images are the load.
        prior, landed = None, raw.images("sales_rental")
        rentals, pays = raw.current("sales_rental"), raw.current("sales_payment")
    else:
        touched = reselected_rentals(raw, since)
        landed = raw.images("sales_rental").join(touched, "rental_id", "left_semi")
        rentals = latest_per_key(landed, ["rental_id"])
        # Payments whose images lead to a touched rental, then their newest image.
        near = raw.images("sales_payment").join(touched, "rental_id", "left_semi").select("payment_id").distinct()
        pays = latest_per_key(raw.images("sales_payment").join(near, "payment_id", "left_semi"), ["payment_id"]).join(
            touched, "rental_id", "left_semi")
    rows = facts.rental_fact(rentals, pays, raw.current("inv_inventory"), raw.current("inv_film")).withColumn(
        MONTH, month_of("rental_date"))
    first = landed.groupBy("rental_id").agg(F.min(F.to_date("extracted_at")).alias("first_day"))
    start, fresh, kept = F.lit(1).cast("long"), rows, None
    if prior is not None:
        same = prior.filter(in_months(months))
        existing = same.select("rental_id", "sale_key", "customer_key", "product_key", "store_key", "staff_key")
        kept = same.join(touched, "rental_id", "left_anti").unionByName(
            rows.join(existing, "rental_id").select(*prior.columns))
        start = F.coalesce(prior.agg(F.max("sale_key")).scalar() + 1, start)
        fresh = rows.join(existing.select("rental_id"), "rental_id", "left_anti")
        first = first.join(existing.select("rental_id"), "rental_id", "left_anti")
    keys = dense_keys(first, ["first_day", "rental_id"], "sale_key", start).drop("first_day")
    fresh = facts.lookup_current_keys(fresh.join(keys, "rental_id"), {
        "customer_key": (dims["customer"], "customer_id", "customer_key"),
        "product_key": (dims["product"], "film_id", "product_key"),
        "store_key": (dims["store"], "store_id", "store_key"),
        "staff_key": (dims["staff"], "staff_id", "staff_key"),
    })
    return fresh if kept is None else kept.unionByName(fresh.select(*prior.columns))


def load_mart(wh: Warehouse, name: str, fact: DataFrame, ctx: dict, months: list[str | None], run_ts) -> DataFrame:
    """Rebuild a mart, or only its touched months (years for year-to-date
    marts): the fact is kept by rental month, so the rebuild scans just those."""
    build = MART_BUILDERS[name]
    if name not in MONTHLY_MARTS | YEARLY_MARTS:
        return wh.step(name, run_ts, lambda: build(fact, ctx))
    if name in YEARLY_MARTS:
        years = {m[:4] for m in months if m}
        months = [f"{y}-{m:02}" for y in sorted(years) for m in range(1, 13)] + ([None] if None in months else [])
    return wh.step(name, run_ts, lambda: build(fact.filter(in_months(months)), ctx).withColumn(MONTH, month_of("rental_date")), months)


def nightly_load(spark: SparkSession, data_dir: str, root: str, run_ts, fail_after: str | None = None) -> DataFrame:
    """One nightly ETL run over the images landed up to ``run_ts``.

    Order: read the load log; fill the calendar if empty; load store, staff,
    customer, product; load the fact; rebuild the marts; run the quality
    scorecard; advance the load log last.  ``fail_after`` stops the run after
    the named step (for restart drills).
    """
    wh = Warehouse(spark, root)
    raw = RawAsOf(spark, data_dir, run_ts)
    log = wm.open_log(spark, wh.path("load_log"), list(RAW_KEYS), run_ts)
    since = {r.table_name: r.last_run for r in log.collect()}

    def stop(step: str):
        if fail_after == step:
            raise RuntimeError(f"stopped after {step}")

    if wh.read("dim_date") is None:
        wh.step("dim_date", run_ts, lambda: build_calendar(spark))
    stop("dim_date")
    tiers = wh.step("customer_tier", run_ts, lambda: tier_by_percentile(raw.current("crm_customer"), raw.current("sales_payment")))
    prior = {t: wh.read(t) for t in DIMENSIONS}
    loaders = {
        "dim_store": lambda d: D.load_dim_store(raw, d, since),
        "dim_staff": lambda d: D.load_dim_staff(raw, d, since),
        "dim_customer": lambda d: D.load_dim_customer(raw, d, since, tiers=tiers),
        "dim_product": lambda d: D.load_dim_product(raw, d, since),
    }
    dims = {}
    for t in DIMENSIONS:
        dims[t] = wh.step(t, run_ts, lambda t=t: loaders[t](prior[t]))
        stop(t)
    by_name = {"store": dims["dim_store"], "staff": dims["dim_staff"], "customer": dims["dim_customer"],
               "product": dims["dim_product"]}
    months = touched_months(raw, since)
    fact = wh.step("fact_sale", run_ts, lambda: incremental_fact(wh.read("fact_sale"), raw, since, by_name, months), months)
    stop("fact_sale")
    ctx = {
        "tiers": tiers,
        "film_category": film_categories(raw.current("inv_film_category"), raw.current("inv_category")),
        "customer_geo": raw.current("crm_customer").join(
            geography(raw.current("geo_address"), raw.current("geo_city"), raw.current("geo_country"))
            .drop("address2"), "address_id", "left"),
    }
    for name in MART_BUILDERS:
        load_mart(wh, name, fact, ctx, months, run_ts)
    stop("marts")
    calendar = wh.read("dim_date")
    card = quality_scorecard(
        compare_counts([
            ("rentals", fact, raw.images("sales_rental").select("rental_id").distinct()),
            ("customers", dims["dim_customer"].filter("is_current"),
             raw.images("crm_customer").select("customer_id").distinct()),
            ("films", dims["dim_product"].filter("is_current"), raw.images("inv_film").select("film_id").distinct()),
        ]),
        reconcile_amounts(fact, raw.current("sales_payment"), raw.current("sales_rental")),
        orphan_keys(fact, [("customer", "customer_id", raw.current("crm_customer"), False)]),
        date_coverage(fact, calendar),
    )
    wh.step("quality_scorecard", run_ts, lambda: card)
    stop("quality")
    wm.write_log(wm.advance(log, list(RAW_KEYS), run_ts), wh.path("load_log"), run_ts)
    return summary(wh, ["dim_date", *DIMENSIONS, "fact_sale", *MART_BUILDERS])


def summary(wh: Warehouse, tables: list[str]) -> DataFrame:
    """Total and current rows per warehouse table (current = is_current rows
    for dimensions, all rows otherwise)."""
    parts = []
    for t in tables:
        df = wh.read(t)
        cur = F.count_if(F.col("is_current")) if "is_current" in df.columns else F.count(F.lit(1))
        parts.append(df.agg(F.count(F.lit(1)).alias("total_rows"), cur.alias("current_rows"))
                     .select(F.lit(t).alias("table_name"), "total_rows", "current_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _last_landing(spark: SparkSession, data_dir: str):
    raw = RawLayer(spark, data_dir)
    return max(raw.images(t).agg(F.max("extracted_at")).first()[0] for t in RAW_KEYS)


def run_nightly_warehouse_load(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    run_ts = run_ts or _last_landing(spark, data_dir)
    return nightly_load(spark, data_dir, scratch_path(spark, "warehouse"), run_ts)


def reset_warehouse(wh: Warehouse, run_ts) -> None:
    """Truncate every dimension, fact and mart table; the calendar keeps only
    its unknown member -1.  Identity keys restart because the next load
    assigns them from an empty table."""
    for t in [*DIMENSIONS, "fact_sale", *MART_BUILDERS, "quality_scorecard", "load_log"]:
        df = wh.read(t)
        if df is not None:
            wh.write(t, df.limit(0), f"{run_ts} reset")
    wh.write("dim_date", unknown_date_row(wh.spark), f"{run_ts} reset")


def reload_summary(wh: Warehouse) -> DataFrame:
    keys = {"dim_customer": "customer_key", "dim_staff": "staff_key", "dim_store": "store_key",
            "dim_product": "product_key", "fact_sale": "sale_key", "dim_date": "date_key"}
    parts = []
    for t, k in keys.items():
        df = wh.read(t)
        agg = df.agg(F.count(F.lit(1)).alias("rows"), F.min(k).cast("long").alias("first_key"),
                     F.max(k).cast("long").alias("last_key"))
        if t == "dim_date":
            gap = F.lit(False) == F.lit(True)
            part = agg.select(F.lit(t).alias("table_name"), "rows", "first_key", gap.alias("key_gap"))
        else:
            gap = (F.col("last_key") - F.col("first_key") + 1) != F.col("rows")
            part = agg.select(F.lit(t).alias("table_name"), "rows", "first_key", gap.alias("key_gap"))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_warehouse_reset_reload(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Load, reset, and load again; the summary is taken after the reload."""
    run_ts = run_ts or _last_landing(spark, data_dir)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    nightly_load(spark, data_dir, wh.root, run_ts)
    reset_warehouse(wh, run_ts)
    later = run_ts + dt.timedelta(seconds=1) if isinstance(run_ts, dt.datetime) else f"{run_ts}.1"
    if wh.read("dim_date").filter("date_key > 0").count() == 0:
        wh.write("dim_date", build_calendar(spark), later)
    nightly_load(spark, data_dir, wh.root, later)
    return reload_summary(wh)


def load_fact_since(wh: Warehouse, data_dir: str, dims: dict[str, DataFrame], run_ts) -> DataFrame:
    """Bring the fact up to ``run_ts`` from where the load log stands, then advance the log."""
    tables = ["sales_rental", "sales_payment", "inv_inventory", "inv_film"]
    log = wm.open_log(wh.spark, wh.path("load_log"), tables, run_ts)
    since = {r.table_name: r.last_run for r in log.collect()}
    raw = RawAsOf(wh.spark, data_dir, run_ts)
    months = touched_months(raw, since)
    fact = wh.step("fact_sale", run_ts, lambda: incremental_fact(wh.read("fact_sale"), raw, since, dims, months), months)
    wm.write_log(wm.advance(log, tables, run_ts), wh.path("load_log"), run_ts)
    return fact


def run_fact_sale_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after a load for every landing day.

    All days since the watermark are taken in one pass, which ends in the same
    rows and keys as a run per day.
    """
    raw, last = RawLayer(spark, data_dir), _last_landing(spark, data_dir)
    wh = Warehouse(spark, scratch_path(spark, "incremental"))
    dims = {"store": D.load_dim_store(raw), "staff": D.load_dim_staff(raw),
            "customer": D.load_dim_customer(raw, with_tiers=False), "product": D.load_dim_product(raw)}
    dims = {name: wh.write(f"dim_{name}", df, last) for name, df in dims.items()}
    return load_fact_since(wh, data_dir, dims, last).select(*FACT_COLUMNS)


# --- ELT model run ------------------------------------------------------------

def run_elt_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every landed raw table (newest image per key), build the ELT
    dimensions and the natural-key fact, and report rows per model."""
    raw = RawLayer(spark, data_dir)
    root = scratch_path(spark, "elt")
    wh = Warehouse(spark, root)
    stamp = "elt"
    staged = {f"stg_{t}": wh.write(f"stg_{t}", raw.current(t), stamp) for t in RAW_KEYS}
    staged_raw = _StagedLayer(spark, data_dir, staged)
    models = {
        "dim_customer": D.load_dim_customer_elt(raw),
        "dim_staff": _elt_dim(raw, "staff_elt"),
        "dim_store": _elt_dim(raw, "store_elt"),
        "dim_product": _elt_dim(raw, "product_elt"),
        "fact_sale": facts.rental_fact(staged_raw.current("sales_rental"), staged_raw.current("sales_payment"),
                                       staged_raw.current("inv_inventory"), staged_raw.current("inv_film"),
                                       missing_date_key=None).select(*FACT_COLUMNS),
    }
    written = {**staged, **{name: wh.write(name, df, stamp) for name, df in models.items()}}
    counts = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(counts, "model string, rows bigint")


class _StagedLayer(RawLayer):
    def __init__(self, spark, data_dir, staged: dict[str, DataFrame]):
        super().__init__(spark, data_dir)
        self._staged = staged

    def current(self, name: str) -> DataFrame:
        return self._staged[f"stg_{name}"]


def _elt_dim(raw: RawLayer, preset: str) -> DataFrame:
    from starloom.operators.scd import scd_merge

    spec = D.PRESETS[preset]
    geo = geography(raw.current("geo_address"), raw.current("geo_city"), raw.current("geo_country"))
    if preset == "staff_elt":
        staged = D.stage_staff(raw.images("hrm_staff"), geo)
    elif preset == "store_elt":
        staged = D.stage_stores(raw.images("hrm_store"), geo)
    else:
        attrs = D.film_attributes(raw.images("inv_film_category"), raw.current("inv_inventory"))
        staged = D.stage_products(raw.images("inv_film"), attrs)
    return scd_merge(None, staged, spec)
