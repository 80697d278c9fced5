"""Quality checks against their SQL restatement, and against planted faults."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.plans import quality
from starloom.plans import quality_sql as sql
from tests.conftest import compare_with_sql

CASES = [
    (quality.run_table_census, sql.TABLE_CENSUS_SQL),
    (quality.run_load_delta, sql.LOAD_DELTA_SQL),
    (quality.run_expect_row_counts, sql.EXPECT_ROW_COUNTS_SQL),
    (quality.run_reconcile_amounts, sql.RECONCILE_AMOUNTS_SQL),
    (quality.run_orphan_keys, sql.ORPHAN_KEYS_SQL),
    (quality.run_date_coverage, sql.DATE_COVERAGE_SQL),
    (quality.run_accepted_values, sql.ACCEPTED_VALUES_SQL),
    (quality.run_check_rules, sql.CHECK_RULES_SQL),
    (quality.run_duplicate_keys, sql.DUPLICATE_KEYS_SQL),
    (quality.run_fact_profile, sql.FACT_PROFILE_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, query):
    assert compare_with_sql(job(spark, sf_dir), duck, query, tol=1e-6)


def test_scorecard_and_counts_pass_on_clean_load(spark, sf_dir):
    card = {r.check: r.passed for r in quality.run_quality_scorecard(spark, sf_dir).collect()}
    assert set(card) == {"rentals", "customers", "films", "revenue", "customer_orphans", "date_coverage"}
    assert all(card.values())
    integrity = {r.check: r.passed for r in quality.run_scd_integrity(spark, sf_dir).collect()}
    assert all(integrity.values())


def _d(x):
    return Decimal(str(x)).quantize(Decimal("0.01"))


def test_planted_faults_fail(spark):
    """Made-up fact rows with an orphan customer, a negative amount, a date
    outside the calendar and revenue off by one cent."""
    fact = spark.createDataFrame([
        (1, 20240101, -1, 10, 100, 1, _d(5.00)),
        (2, 19000101, 20240102, 99, 100, 1, _d(-1.00)),
    ], "rental_id long, rental_date_key int, payment_date_key int, customer_id long, film_id long, "
       "store_id long, amount decimal(18,2)")
    customers = spark.createDataFrame([(10,)], "customer_id long")
    films = spark.createDataFrame([(100,)], "film_id long")
    orphans = {r.check: r.passed for r in quality.orphan_keys(fact, [
        ("customer", "customer_id", customers, False), ("product", "film_id", films, True)]).collect()}
    assert orphans == {"customer": False, "product": True}
    from starloom.plans.calendar import build_calendar

    cov = {r.check: r.passed for r in quality.date_coverage(fact, build_calendar(spark, "2000-01-01", "2030-12-31"))
           .collect()}
    assert cov == {"rental_date": False, "payment_date": True}
    rules = {r.check: r.passed for r in quality.check_rules([("amount", fact, F.col("amount") < 0)]).collect()}
    assert rules == {"amount": False}
    pays = spark.createDataFrame([(1, _d(5.00)), (2, _d(-0.99))], "rental_id long, amount decimal(18,2)")
    rents = spark.createDataFrame([(1,), (2,)], "rental_id long")
    amounts = {r.check: r.passed for r in quality.reconcile_amounts(fact, pays, rents).collect()}
    assert amounts["revenue"] is False
    values = {r.value: r.accepted for r in quality.accepted_values(
        spark.createDataFrame([(" pg-13",), ("PG",), (None,)], "rating string"), "rating", quality.ACCEPTED_RATINGS)
        .collect()}
    assert values == {" pg-13": False, "PG": True, None: True}
    ts = dt.datetime(2024, 1, 2)
    dup = quality.duplicate_keys(spark.createDataFrame([(1, " A@x.io"), (2, "a@x.io "), (3, None), (4, None)],
                                                       "customer_id long, email string"),
                                 "customer.email", F.lower(F.trim(F.col("email"))), "customer_id").collect()
    assert [(r.key_value, r.occurrences) for r in dup] == [("a@x.io", 2)]
    assert ts
