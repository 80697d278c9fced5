"""Dimension loads against a literal replay: one load per landing date.

The brute-force replay below walks the landing dates in order, stages each
key's newest image landed by that date and applies the Type 2 / Type 1 rules
row by row.  The Spark loads compute the same result set-wise.
"""

from __future__ import annotations

import pandas as pd
import pytest

from starloom.operators.scd import ScdSpec
from starloom.plans import dimensions as D
from starloom.plans.nightly import RawAsOf
from starloom.sources.raw import RAW_KEYS, RawLayer


def _current(df: pd.DataFrame, key: str) -> pd.DataFrame:
    return df.sort_values("extracted_at").groupby(key, as_index=False).tail(1)


def _geo(folder: str) -> pd.DataFrame:
    a = _current(pd.read_parquet(f"{folder}/geo_address.parquet"), "address_id")
    c = _current(pd.read_parquet(f"{folder}/geo_city.parquet"), "city_id")[["city_id", "city", "country_id"]]
    n = _current(pd.read_parquet(f"{folder}/geo_country.parquet"), "country_id")[["country_id", "country"]]
    g = a.merge(c, on="city_id", how="left").merge(n, on="country_id", how="left")
    return g[["address_id", "address", "district", "postal_code", "phone", "city_id", "city", "country_id", "country"]]


def _same(a, b) -> bool:
    if a is None or (isinstance(a, float) and pd.isna(a)) or a is pd.NA:
        return b is None or (isinstance(b, float) and pd.isna(b)) or b is pd.NA
    if b is None or (isinstance(b, float) and pd.isna(b)) or b is pd.NA:
        return False
    return a == b


def replay(images: pd.DataFrame, spec: ScdSpec) -> list[dict]:
    k = spec.natural_key
    images = images.assign(_d=images["extracted_at"].dt.date).sort_values("extracted_at")
    versions: dict = {}
    for d in sorted(images["_d"].unique()):
        landed = images[images["_d"] <= d]
        staged = landed.groupby(k, as_index=False).tail(1)
        for row in staged.to_dict("records"):
            vs = versions.setdefault(row[k], [])
            cur = vs[-1] if vs else None
            if cur is None:
                vs.append({**{c: row[c] for c in spec.attributes}, "effective_date": d, "expiry_date": None})
            elif any(not _same(row[c], cur[c]) for c in spec.type2):
                cur["expiry_date"] = d
                vs.append({**{c: row[c] for c in spec.attributes}, "effective_date": d, "expiry_date": None})
            elif not spec.type1_rides_with_type2:
                for c in spec.type1:
                    cur[c] = row[c]
    out = []
    for key, vs in versions.items():
        # Two changes on one day leave an empty interval; the later version wins the day.
        for v in vs:
            out.append({k: key, **v})
    return out


def _compare(spark_rows, expected: list[dict], spec: ScdSpec):
    k = spec.natural_key
    cols = [k, "effective_date", "expiry_date", *spec.attributes]

    def norm(v):
        if v is None or (isinstance(v, float) and pd.isna(v)):
            return None
        if hasattr(v, "item"):
            return v.item()
        return v

    got = sorted((tuple(norm(r[c]) for c in cols) for r in spark_rows), key=repr)
    want = sorted((tuple(norm(e[c]) for c in cols) for e in expected), key=repr)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_customer_dimension_equals_replay(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    images = pd.read_parquet(f"{folder}/crm_customer.parquet").merge(_geo(folder)[
        ["address_id", "address", "city_id", "city", "country"]], on="address_id", how="left")
    rows = D.load_dim_customer(RawLayer(spark, folder)).collect()
    _compare(rows, replay(images, D.CUSTOMER), D.CUSTOMER)
    keys = sorted(r.customer_key for r in rows)
    assert keys == list(range(1001, 1001 + len(rows)))
    current = [r.customer_id for r in rows if r.is_current]
    assert len(current) == len(set(current)) == images["customer_id"].nunique()


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_elt_customer_dimension_equals_replay(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    images = pd.read_parquet(f"{folder}/crm_customer.parquet").merge(_geo(folder)[
        ["address_id", "address", "city_id", "city", "country"]], on="address_id", how="left")
    rows = D.load_dim_customer_elt(RawLayer(spark, folder)).collect()
    _compare(rows, replay(images, D.CUSTOMER_ELT), D.CUSTOMER_ELT)


def test_staff_and_store_dimensions_equal_replay(spark, odd_dir):
    geo = _geo(odd_dir)
    staff = pd.read_parquet(f"{odd_dir}/hrm_staff.parquet").merge(
        geo[["address_id", "address", "district", "city", "country"]], on="address_id", how="left")
    _compare(D.load_dim_staff(RawLayer(spark, odd_dir)).collect(), replay(staff, D.STAFF), D.STAFF)
    stores = pd.read_parquet(f"{odd_dir}/hrm_store.parquet").merge(geo, on="address_id", how="left")
    _compare(D.load_dim_store(RawLayer(spark, odd_dir)).collect(), replay(stores, D.STORE), D.STORE)


def test_product_dimension_equals_replay(spark, odd_dir):
    films = pd.read_parquet(f"{odd_dir}/inv_film.parquet").drop(columns=["special_features"])
    links = pd.read_parquet(f"{odd_dir}/inv_film_category.parquet").groupby("film_id", as_index=False)[
        "category_id"].min()
    copies = _current(pd.read_parquet(f"{odd_dir}/inv_inventory.parquet"), "inventory_id")
    counts = copies.groupby("film_id").size().rename("inventory_count").reset_index()
    films = films.merge(links, on="film_id", how="left").merge(counts, on="film_id", how="left")
    films["inventory_count"] = films["inventory_count"].fillna(0).astype(int)
    films["category_id"] = films["category_id"].astype("Int64")
    rows = D.load_dim_product(RawLayer(spark, odd_dir)).collect()
    _compare(rows, replay(films, D.PRODUCT), D.PRODUCT)


def test_incremental_merge_equals_full_load(spark, odd_dir):
    raw = RawLayer(spark, odd_dir)
    cut = "2023-01-01 00:00:00"
    first = D.load_dim_customer(RawAsOf(spark, odd_dir, cut), with_tiers=False)
    first = spark.createDataFrame(first.collect(), first.schema)
    second = D.load_dim_customer(raw, dim=first, since=dict.fromkeys(RAW_KEYS, cut), with_tiers=False).collect()
    full = D.load_dim_customer(raw, with_tiers=False).collect()
    cols = ["customer_id", "effective_date", "expiry_date", "is_current", "email", "city", "country", "address"]
    assert sorted(tuple(r[c] for c in cols) for r in second) == sorted(tuple(r[c] for c in cols) for r in full)
    # Versions closed by the first load keep their keys in the second.
    kept = {(r.customer_id, r.effective_date): r.customer_key for r in first.collect()}
    again = {(r.customer_id, r.effective_date): r.customer_key for r in second}
    assert all(again[k] == v for k, v in kept.items())
    assert len({r.customer_key for r in second}) == len(second)
