"""Star reports against their SQL restatement, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from starloom.plans import reports, reports_sql
from tests.conftest import compare_with_sql

CASES = [
    (reports.run_film_popularity_rank, reports_sql.FILM_POPULARITY_RANK_SQL),
    (reports.run_top_categories_share, reports_sql.TOP_CATEGORIES_SHARE_SQL),
    (reports.run_lateness_by_duration, reports_sql.LATENESS_BY_DURATION_SQL),
    (reports.run_store_revenue_yoy, reports_sql.STORE_REVENUE_YOY_SQL),
    (reports.run_category_reach_rank, reports_sql.CATEGORY_REACH_RANK_SQL),
    (reports.run_idle_films, reports_sql.IDLE_FILMS_SQL),
    (reports.run_tier_revenue_share, reports_sql.TIER_REVENUE_SHARE_SQL),
    (reports.run_region_customer_rank, reports_sql.REGION_CUSTOMER_RANK_SQL),
    (reports.run_staff_revenue_share, reports_sql.STAFF_REVENUE_SHARE_SQL),
    (reports.run_unreturned_exposure, reports_sql.UNRETURNED_EXPOSURE_SQL),
    (reports.run_store_arpu_trend, reports_sql.STORE_ARPU_TREND_SQL),
    (reports.run_store_churn, reports_sql.STORE_CHURN_SQL),
    (reports.run_store_revenue_mom, reports_sql.STORE_REVENUE_MOM_SQL),
    (reports.run_category_revenue_by_year, reports_sql.CATEGORY_REVENUE_BY_YEAR_SQL),
    (reports.run_store_revenue_by_month, reports_sql.STORE_REVENUE_BY_MONTH_SQL),
    (reports.run_top_staff, reports_sql.TOP_STAFF_SQL),
    (reports.run_lateness_by_category, reports_sql.LATENESS_BY_CATEGORY_SQL),
    (reports.run_tier_summary, reports_sql.TIER_SUMMARY_SQL),
    (reports.run_monthly_overview, reports_sql.MONTHLY_OVERVIEW_SQL),
    (reports.run_rental_status, reports_sql.RENTAL_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_report_matches_sql(spark, sf_dir, duck, job, sql):
    rows = compare_with_sql(job(spark, sf_dir), duck, sql)
    assert rows, "report is empty"


def test_reports_run_on_odd_rows(spark, odd_dir):
    # The odd tables carry nulls, repeated rows and repeated keys.
    for job, _ in CASES:
        job(spark, odd_dir).collect()
