"""Nightly loads: incremental runs equal one full run; restarts and reruns
change nothing."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from pyspark.sql import functions as F

from starloom.plans import dimensions as D
from starloom.plans import nightly, warehouse
from starloom.plans.facts import FACT_COLUMNS
from starloom.sources.raw import RAW_KEYS, RawLayer
from starloom.sources.watermarks import SEED

FINAL = dt.datetime(2026, 12, 31)
DIMS = {"dim_store": "store_id", "dim_staff": "staff_id", "dim_customer": "customer_id", "dim_product": "film_id"}


def _until_dimensions(spark, folder, root, run_ts, step="dim_product"):
    with pytest.raises(RuntimeError):
        nightly.nightly_load(spark, folder, root, run_ts, fail_after=step)
    return nightly.Warehouse(spark, root)


def _dims(wh):
    """All rows of the dimensions but for the numbering of versions."""
    return {t: _rows_any(wh.read(t).drop(t[4:] + "_key")) for t in DIMS}


def _rows_any(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stopped_runs_and_later_ones_equal_one_load(spark, small_dir, tmp_path):
    want = _dims(_until_dimensions(spark, small_dir, f"{tmp_path}/one", FINAL))
    nights = [dt.datetime(2022, 6, 1, 10), dt.datetime(2022, 6, 1, 20), dt.datetime(2024, 3, 1), dt.datetime(2025, 3, 1), FINAL]
    for night, step in zip(nights, [*DIMS, "dim_product"]):
        wh = _until_dimensions(spark, small_dir, f"{tmp_path}/many", night, step)
    assert _dims(wh) == want
    for t in DIMS:
        keys = [r[0] for r in wh.read(t).select(t[4:] + "_key").collect()]
        assert len(keys) == len(set(keys))


def _changed(spark, small_dir, folder, changes):
    """The raw tables with one more image per change: a made-up later state of some row."""
    raw = RawLayer(spark, small_dir)
    for t in RAW_KEYS:
        df = raw.images(t)
        if t in changes:
            pick, values = changes[t]
            late = raw.current(t).filter(pick).limit(1).withColumns({"extracted_at": F.lit(LATE).cast("timestamp_ntz"), **values})
            df = df.unionByName(late.select(*[F.col(c).cast(df.schema[c].dataType) for c in df.columns]))
        df.write.parquet(f"{folder}/{t}.parquet")
    return str(folder)


LATE = dt.datetime(2026, 10, 1)


def test_changes_that_land_later_in_related_tables(spark, small_dir, tmp_path):
    raw = RawLayer(spark, small_dir)
    address = raw.current("crm_customer").filter("customer_id = 1").first().address_id
    city = raw.current("hrm_store").join(raw.current("geo_address").drop("last_update", "extracted_at"), "address_id").first().city_id
    films = [r.film_id for r in raw.current("inv_inventory").select("film_id").distinct().orderBy("film_id").limit(3).collect()]
    payment = raw.current("sales_payment").filter("rental_id is not null").orderBy("payment_id").first()
    other = raw.current("sales_rental").filter(F.col("rental_id") != payment.rental_id).orderBy("rental_id").first().rental_id
    folder = _changed(spark, small_dir, tmp_path / "raw", {
        "inv_inventory": (f"film_id = {films[0]}", {"inventory_id": F.lit(10 ** 9)}),
        "inv_film_category": (f"film_id = {films[1]}", {"category_id": F.lit(0)}),
        "geo_address": (f"address_id = {address}", {"city_id": F.lit(city)}),
        "geo_city": (f"city_id = {city}", {"city": F.lit("Made-up City")}),
        "geo_country": ("true", {"country": F.lit("Made-up Country")}),
        "sales_payment": (f"payment_id = {payment.payment_id}", {"rental_id": F.lit(other)}),
    })
    wh = nightly.Warehouse(spark, f"{tmp_path}/many")
    nightly.nightly_load(spark, folder, wh.root, dt.datetime(2026, 9, 1))
    with pytest.raises(RuntimeError):
        nightly.nightly_load(spark, folder, wh.root, FINAL, fail_after="fact_sale")
    one = nightly.Warehouse(spark, f"{tmp_path}/one")
    with pytest.raises(RuntimeError):
        nightly.nightly_load(spark, folder, one.root, FINAL, fail_after="fact_sale")
    assert _dims(wh) == _dims(one)
    assert _rows(wh.read("fact_sale"), FACT_COLUMNS) == _rows(one.read("fact_sale"), FACT_COLUMNS)


def test_a_night_writes_only_the_months_it_touches(spark, small_dir, tmp_path):
    paid = RawLayer(spark, small_dir).current("sales_payment").filter("rental_id is not null").orderBy("payment_id").first()
    folder = _changed(spark, small_dir, tmp_path / "raw", {"sales_payment": (f"payment_id = {paid.payment_id}", {"amount": F.lit(77)})})
    wh = nightly.Warehouse(spark, f"{tmp_path}/wh")
    nightly.nightly_load(spark, folder, wh.root, dt.datetime(2026, 9, 1))
    before = wh.read("fact_sale").filter(f"rental_id = {paid.rental_id}").first()
    nightly.nightly_load(spark, folder, wh.root, FINAL)
    after = wh.read("fact_sale").filter(f"rental_id = {paid.rental_id}").first()
    assert after.amount == before.amount - paid.amount + 77 and after.sale_key == before.sale_key
    for table in ("fact_sale", "agg_store"):
        assert [p.name for p in (tmp_path / "wh" / table / "data" / "batch_id=2026-12-31T000000").glob("rental_month=*")] == [f"rental_month={after.rental_month}"]
        assert wh.months(table).superseded() == []
        assert [p.rsplit("/", 1)[1] for p in wh.months(table).superseded(keep=1)] == [f"rental_month={after.rental_month}"]


def test_one_pass_over_many_landing_days_equals_a_run_per_day(spark, small_dir, tmp_path):
    raw = RawLayer(spark, small_dir)
    days = [r[0] for r in raw.images("sales_rental").select(F.to_date("extracted_at")).distinct().orderBy(F.col("to_date(extracted_at)")).limit(4).collect()]
    ends = [dt.datetime.combine(d, dt.time(23, 59, 59)) for d in days]
    dims = {k: D.load_dim_staff(raw) if k == "staff" else D.load_dim_store(raw) if k == "store" else D.load_dim_product(raw) if k == "product"
            else D.load_dim_customer(raw, with_tiers=False) for k in ("staff", "store", "product", "customer")}
    one, many = (nightly.Warehouse(spark, f"{tmp_path}/{n}") for n in ("one", "many"))
    got = nightly.load_fact_since(one, small_dir, dims, ends[-1])
    for end in ends:
        daily = nightly.load_fact_since(many, small_dir, dims, end)
    columns = ["sale_key", *FACT_COLUMNS]
    assert got.count() and _rows_any(got.select(columns)) == _rows_any(daily.select(columns))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _dim_state(wh, table, key):
    cols = [key, "effective_date", "expiry_date", "is_current"]
    return _rows(wh.read(table), cols)


def test_two_nightly_runs_equal_one(spark, small_dir):
    one = nightly.Warehouse(spark, tempfile.mkdtemp(prefix="starloom-wh1-"))
    nightly.nightly_load(spark, small_dir, one.root, FINAL)
    two = nightly.Warehouse(spark, tempfile.mkdtemp(prefix="starloom-wh2-"))
    nightly.nightly_load(spark, small_dir, two.root, dt.datetime(2023, 1, 1))
    nightly.nightly_load(spark, small_dir, two.root, FINAL)
    for table, key in [("dim_customer", "customer_id"), ("dim_staff", "staff_id"), ("dim_store", "store_id"),
                       ("dim_product", "film_id")]:
        assert _dim_state(one, table, key) == _dim_state(two, table, key)
    assert _rows(one.read("fact_sale"), FACT_COLUMNS) == _rows(two.read("fact_sale"), FACT_COLUMNS)
    for mart in nightly.MART_BUILDERS:
        cols = one.read(mart).columns
        assert _rows(one.read(mart), cols) == _rows(two.read(mart), cols), mart
    keys = [r.sale_key for r in two.read("fact_sale").collect()]
    assert len(keys) == len(set(keys))


@pytest.mark.parametrize("step", ["dim_customer", "fact_sale", "marts"])
def test_restart_after_failure_and_rerun(spark, small_dir, step):
    clean = nightly.Warehouse(spark, tempfile.mkdtemp(prefix="starloom-wh-"))
    expected = _rows(nightly.nightly_load(spark, small_dir, clean.root, FINAL), ["table_name", "total_rows",
                                                                               "current_rows"])
    wh = nightly.Warehouse(spark, tempfile.mkdtemp(prefix="starloom-wh-"))
    with pytest.raises(RuntimeError):
        nightly.nightly_load(spark, small_dir, wh.root, FINAL, fail_after=step)
    assert {r.last_run for r in wh.read("load_log").collect()} == {SEED}  # not advanced by a failed run
    got = _rows(nightly.nightly_load(spark, small_dir, wh.root, FINAL), ["table_name", "total_rows", "current_rows"])
    assert got == expected
    again = _rows(nightly.nightly_load(spark, small_dir, wh.root, FINAL), ["table_name", "total_rows",
                                                                         "current_rows"])
    assert again == expected


def test_incremental_fact_equals_full_load(spark, small_dir):
    inc = nightly.run_fact_sale_incremental(spark, small_dir)
    full = warehouse.run_fact_sale_natural(spark, small_dir)
    cols = [c for c in FACT_COLUMNS if c not in ("return_date_key", "payment_date_key")]
    assert _rows(inc, cols) == _rows(full, cols)
    full_keys = warehouse.run_load_fact_sale(spark, small_dir)
    assert _rows(inc, FACT_COLUMNS) == _rows(full_keys, FACT_COLUMNS)


def test_a_first_load_selects_no_rentals(spark, small_dir, monkeypatch):
    raw, since = RawLayer(spark, small_dir), dict.fromkeys(RAW_KEYS, SEED)
    dims = {"store": D.load_dim_store(raw), "staff": D.load_dim_staff(raw), "customer": D.load_dim_customer(raw, with_tiers=False),
            "product": D.load_dim_product(raw)}

    def load():
        months = nightly.touched_months(raw, since)
        return months, _rows_any(nightly.incremental_fact(None, raw, since, dims, months).select("sale_key", *FACT_COLUMNS))

    with monkeypatch.context() as m:
        m.setattr(nightly, "all_rentals_new", lambda *_: False)
        expected = load()
    monkeypatch.setattr(nightly, "reselected_rentals", lambda *_: pytest.fail("every rental is new"))
    assert load() == expected and expected[1]


def test_reset_reload_restarts_keys(spark, small_dir):
    out = {r.table_name: r for r in nightly.run_warehouse_reset_reload(spark, small_dir).collect()}
    assert out["fact_sale"].first_key == 1 and not out["fact_sale"].key_gap
    for t in ("dim_customer", "dim_staff", "dim_store", "dim_product"):
        assert out[t].first_key == 1001 and not out[t].key_gap
    assert out["dim_date"].first_key == -1
