"""Made-up rows whose results are worked out by hand, and results that must not depend on the session."""

import datetime as dt

import pytest

from starloom.operators.scd import classify_changes, scd_integrity
from starloom.plans import ingest, nightly, operational, reports, views
from starloom.plans.calendar import build_calendar, role_playing_calendar
from starloom.plans.facts import lookup_keys_as_of
from starloom.sources.raw import RAW_KEYS, RawLayer

DAY = lambda d, month=1: dt.date(2024, month, d)


@pytest.mark.parametrize("versions,overlapping", [
    ([(1, 20), (3, 5), (8, 9)], 3),                # the last two overlap the first, but not each other
    ([(1, 3), (3, 5), (5, None)], 0),
    ([(1, None), (4, None)], 2), ([(2, 6), (2, 6), (6, 8)], 2), ([(1, 9), (4, 4)], 0)])
def test_every_overlapping_version_counts(spark, versions, overlapping):
    rows = [(7, DAY(a), b and DAY(b), b is None, "x") for a, b in versions] + [(8, DAY(1), None, True, "x")]
    dim = spark.createDataFrame(rows, "id long, effective_date date, expiry_date date, is_current boolean, city string")
    got = {r.check: r.observed for r in scd_integrity(dim, dim.select("id", "city"), "id", ["city"]).collect()}
    assert got["no_overlap"] == overlapping


def test_changes_are_classified(spark):
    schema = "id long, city string, email string"
    current = spark.createDataFrame([(1, "a", "x"), (2, "a", "x"), (3, "a", None), (4, None, None)], schema)
    staged = spark.createDataFrame([(1, "b", "y"), (2, "a", "X"), (3, "a", None), (4, "", None), (5, "a", "x")], schema)
    got = dict(map(tuple, classify_changes(current, staged, "id", ["city"], ["email"]).collect()))
    assert got == {1: "type2", 2: "type1", 3: "unchanged", 4: "type2", 5: "new"}


def test_versions_as_of_an_event(spark):
    dim = spark.createDataFrame([(1, DAY(5), DAY(10), "a"), (1, DAY(10), None, "b"), (2, DAY(5), None, "c")],
                                "customer_id long, effective_date date, expiry_date date, city string")
    events = [(i, c, dt.datetime(2024, 1, d, 23, 59)) for i, (c, d) in enumerate([(1, 1), (1, 9), (1, 10), (2, 20), (3, 1)])]
    got = lookup_keys_as_of(spark.createDataFrame(events, "id long, customer_id long, at timestamp_ntz"), dim, "customer_id", "at", ["city"]).collect()
    assert {r.id: r.city for r in got} == {0: "a", 1: "a", 2: "b", 3: "c", 4: None} and len(got) == 5


def test_calendar_in_a_role(spark):
    got = role_playing_calendar(build_calendar(spark, "2024-02-29", "2024-03-01"), "return").orderBy("return_date_key").collect()
    assert [(r.return_date_key, r.return_date, r.return_day_name, r.return_is_weekend) for r in got] == [
        (-1, None, None, False), (20240229, DAY(29, 2), "Thursday", False), (20240301, DAY(1, 3), "Friday", False)]


def test_elt_run_builds_every_model(spark, odd_dir):
    raw = RawLayer(spark, odd_dir)
    rows = {r.model: r.rows for r in nightly.run_elt_model_run(spark, odd_dir).collect()}
    keys = {t: raw.images(t).select(*k).distinct().count() for t, k in RAW_KEYS.items()}
    assert {t: rows[f"stg_{t}"] for t in keys} == keys and rows["fact_sale"] == keys["sales_rental"]
    assert all(rows[f"dim_{d}"] >= keys[t] for d, t in {"customer": "crm_customer", "staff": "hrm_staff", "store": "hrm_store", "product": "inv_film"}.items())


def test_days_do_not_move_with_the_time_zone(spark, small_dir):
    jobs = [operational.run_daily_category_revenue, operational.run_daily_store_revenue, operational.run_late_returns, operational.run_staff_daily_revenue,
            reports.run_top_categories_share, views.run_rewards_report, ingest.run_advance_watermarks]
    results = {}
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results[zone] = [sorted(map(tuple, job(spark, small_dir).collect()), key=repr) for job in jobs]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results["UTC"] == results["America/New_York"] and any(results["UTC"])
