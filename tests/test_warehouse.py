"""Fact loads, tiers and the calendar against their SQL restatement and scenarios."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.plans import facts, tiers, warehouse
from starloom.plans import warehouse_sql as sql
from tests.conftest import compare_with_sql

CASES = [
    (warehouse.run_load_fact_sale, sql.LOAD_FACT_SALE_SQL),
    (warehouse.run_fact_sale_natural, sql.FACT_SALE_NATURAL_SQL),
    (warehouse.run_fact_sale_payment_grain, sql.FACT_SALE_PAYMENT_GRAIN_SQL),
    (warehouse.run_payments_per_rental, sql.PAYMENTS_PER_RENTAL_SQL),
    (warehouse.run_customer_tier_percentile, sql.CUSTOMER_TIER_PERCENTILE_SQL),
    (warehouse.run_customer_tier_decile, sql.CUSTOMER_TIER_DECILE_SQL),
    (warehouse.run_customer_tier_decile_floor, sql.CUSTOMER_TIER_DECILE_FLOOR_SQL),
    (warehouse.run_build_calendar, sql.BUILD_CALENDAR_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, query):
    assert compare_with_sql(job(spark, sf_dir), duck, query, tol=1e-9)


def test_stored_fact_keys(spark, sf_dir):
    from starloom.sources.raw import RawLayer

    raw = RawLayer(spark, sf_dir)
    fact = warehouse.stored_fact(warehouse.Star(raw).fact, warehouse.load_dimensions(raw))
    rows = fact.select("sale_key", "customer_key", "product_key", "store_id", "store_key").collect()
    assert sorted(r.sale_key for r in rows) == list(range(1, len(rows) + 1))
    assert all(r.customer_key == -1 or r.customer_key >= 1001 for r in rows)
    assert all((r.store_key == -1) == (r.store_id is None) for r in rows)


def _money(x):
    return Decimal(str(x)).quantize(Decimal("0.01"))


def test_tier_scenario(spark):
    """Ten customers spending 10, 20, ... 100 (made-up amounts)."""
    customers = spark.createDataFrame([(i,) for i in range(1, 11)], "customer_id long")
    pays = spark.createDataFrame([(i, _money(10 * i)) for i in range(1, 11)], "customer_id long, amount decimal(18,2)")

    def counts(df):
        got = {r.tier: r["count"] for r in df.groupBy("tier").count().collect()}
        return got.get("Gold", 0), got.get("Silver", 0)

    assert counts(tiers.tier_by_percentile(customers, pays)) == (1, 2)
    assert counts(tiers.tier_by_decile_floor(customers, pays)) == (1, 2)
    assert counts(tiers.tier_by_decile(customers, pays)) == (1, 3)


def test_approx_tier_cuts_are_within_one_percent_of_rank(spark, sf_dir):
    """The approximate cuts must be payer spends whose rank lies within 1% of
    the payer count of the exact percentile's rank."""
    from starloom.sources.raw import RawLayer

    raw = RawLayer(spark, sf_dir)
    pays = raw.current("sales_payment")
    payers = sorted(float(r.spend) for r in tiers.customer_spend(pays).collect())
    n = len(payers)
    out = tiers.tier_by_approx_percentile(raw.current("crm_customer"), pays).collect()
    for tier, p in (("Gold", 0.9), ("Silver", 0.7)):
        members = [float(r.spend) for r in out if r.tier == tier]
        cut = min(members)
        ranks = [i for i, v in enumerate(payers) if v == cut]
        exact = p * (n - 1)
        assert any(abs(i - exact) <= 0.01 * n + 1 for i in ranks), (tier, cut)


def test_three_rentals_split_payment_and_midnight(spark):
    """Made-up rentals: back after 3 days and paid 4.99 in two parts; open
    and unpaid; out at 23:59 and back at 00:01."""
    ts = dt.datetime
    rentals = spark.createDataFrame([
        (1, ts(2024, 1, 1, 10), 11, 7, ts(2024, 1, 4, 9), 1),
        (2, ts(2024, 1, 2, 10), 11, 7, None, 1),
        (3, ts(2024, 1, 3, 23, 59), 12, 8, ts(2024, 1, 4, 0, 1), 2),
        (4, ts(2024, 1, 5, 12), 99, 8, ts(2024, 1, 20, 12), 2),
    ], "rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, "
       "return_date timestamp_ntz, staff_id long")
    pays = spark.createDataFrame([
        (1, 1, _money(2.00), ts(2024, 1, 2)), (2, 1, _money(2.99), ts(2024, 1, 1, 11)),
        (3, 3, _money(9.99), ts(2024, 1, 4)), (4, None, _money(1.00), ts(2024, 1, 4)),
    ], "payment_id long, rental_id long, amount decimal(18,2), payment_date timestamp_ntz")
    copies = spark.createDataFrame([(11, 100, 1), (12, 101, 2)], "inventory_id long, film_id long, store_id long")
    films = spark.createDataFrame([(100, 3, _money(20), _money(2.99), "A"), (101, 5, _money(10), _money(0.99), "B")],
                                  "film_id long, rental_duration int, replacement_cost decimal(18,2), "
                                  "rental_rate decimal(18,2), title string")
    out = {r.rental_id: r for r in facts.rental_fact(rentals, pays, copies, films).collect()}
    assert len(out) == 4
    assert out[1].amount == Decimal("4.99") and out[1].payment_date_key == 20240101
    assert out[1].rental_duration_actual == 3 and out[1].is_late == 0 and out[1].late_days == 0
    assert out[2].amount == Decimal("0.00") and out[2].return_date_key == -1 and out[2].payment_date_key == -1
    assert out[2].late_days is None and out[2].is_returned == 0
    assert out[3].rental_duration_actual == 1
    assert out[4].store_id is None and out[4].film_id is None and out[4].is_late == 0
    total = facts.rental_fact(rentals, pays, copies, films).agg(F.sum("amount")).first()[0]
    assert total == Decimal("14.98")


def test_calendar_counts(spark, sf_dir):
    cal = warehouse.run_build_calendar(spark, sf_dir)
    prof = warehouse.run_calendar_profile(spark, sf_dir).first()
    assert (prof.total_rows, prof.sentinel_rows, prof.ordinary_rows, prof.special_rows) == (11324, 1, 11323, 186)
    assert cal.filter("date_key = -1").count() == 1
    from starloom.plans.calendar import add_unknown_member

    assert add_unknown_member(cal).count() == cal.count()


def test_calendar_has_the_range_asked_for(spark, small_dir):
    got = warehouse.run_build_calendar(spark, small_dir, "2024-01-01", "2024-12-31")
    assert got.count() == 367  # a leap year and the unknown member


def test_version_history_of_one_customer(spark, small_dir):
    from starloom.plans import dimensions as D
    from starloom.sources.raw import RawLayer

    whole = D.load_dim_customer(RawLayer(spark, small_dir), with_tiers=False).filter("customer_id = 1").orderBy("effective_date").collect()
    got = warehouse.run_customer_version_history(spark, small_dir).orderBy("version_no").collect()
    assert [(r.city, r.email, r.effective_date, r.expiry_date) for r in got] == [(r.city, r.email, r.effective_date, r.expiry_date) for r in whole]
    assert [r.status for r in got] == ["historical"] * (len(whole) - 1) + ["current"]


def test_sized_conf():
    from starloom.session import sized_conf

    conf = sized_conf(100 << 40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 819200
    assert sized_conf(1 << 20, 8)["spark.sql.shuffle.partitions"] == "16"
