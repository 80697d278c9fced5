"""Daily marts and mart reports against their SQL restatement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.plans import marts, marts_sql
from starloom.plans.star import Star
from tests.conftest import compare_with_sql

CASES = [
    (marts.run_agg_customer_staff, marts_sql.AGG_CUSTOMER_STAFF_SQL),
    (marts.run_agg_customer, marts_sql.AGG_CUSTOMER_SQL),
    (marts.run_agg_product, marts_sql.AGG_PRODUCT_SQL),
    (marts.run_agg_store, marts_sql.AGG_STORE_SQL),
    (marts.run_agg_staff, marts_sql.AGG_STAFF_SQL),
    (marts.run_agg_date_customer, marts_sql.AGG_DATE_CUSTOMER_SQL),
    (marts.run_agg_date_cumulative, marts_sql.AGG_DATE_CUMULATIVE_SQL),
    (marts.run_agg_category, marts_sql.AGG_CATEGORY_SQL),
    (marts.run_agg_region, marts_sql.AGG_REGION_SQL),
    (marts.run_agg_region_active_rate, marts_sql.AGG_REGION_ACTIVE_RATE_SQL),
    (marts.run_mart_top_films, marts_sql.MART_TOP_FILMS_SQL),
    (marts.run_mart_top_categories, marts_sql.MART_TOP_CATEGORIES_SQL),
    (marts.run_mart_store_yearly, marts_sql.MART_STORE_YEARLY_SQL),
    (marts.run_mart_favourite_categories, marts_sql.MART_FAVOURITE_CATEGORIES_SQL),
    (marts.run_fact_coverage_monthly, marts_sql.FACT_COVERAGE_MONTHLY_SQL),
    (marts.run_stocked_not_rented, marts_sql.STOCKED_NOT_RENTED_SQL),
    (marts.run_mart_tier_quarterly, marts_sql.MART_TIER_QUARTERLY_SQL),
    (marts.run_mart_top_regions, marts_sql.MART_TOP_REGIONS_SQL),
    (marts.run_mart_staff_monthly, marts_sql.MART_STAFF_MONTHLY_SQL),
    (marts.run_mart_store_risk, marts_sql.MART_STORE_RISK_SQL),
    (marts.run_mart_store_arpu, marts_sql.MART_STORE_ARPU_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_mart_matches_sql(spark, sf_dir, duck, job, sql):
    rows = compare_with_sql(job(spark, sf_dir), duck, sql, tol=1e-6)
    assert rows


def test_marts_sum_to_the_fact(spark, sf_dir):
    s = Star.open(spark, sf_dir)
    fact = s.fact_known_store.agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("rev")).first()
    for mart in (marts.agg_store(s.fact), marts.agg_product(s.fact), marts.agg_staff(s.fact)):
        got = mart.agg(F.sum("rentals").alias("n"), F.sum("revenue").alias("rev")).first()
        assert (got.n, got.rev) == (fact.n, fact.rev)
