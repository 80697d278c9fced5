"""Operational reports and source views against their SQL restatement."""

from __future__ import annotations

import pytest

from starloom.plans import operational as op
from starloom.plans import operational_sql as sql
from starloom.plans import views
from tests.conftest import compare_with_sql

CASES = [
    (op.run_daily_category_revenue, sql.DAILY_CATEGORY_REVENUE_SQL, False),
    (op.run_store_weekday_traffic, sql.STORE_WEEKDAY_TRAFFIC_SQL, False),
    (op.run_daily_store_revenue, sql.DAILY_STORE_REVENUE_SQL, False),
    (op.run_open_rentals, sql.OPEN_RENTALS_SQL, True),
    (op.run_late_returns, sql.LATE_RETURNS_SQL, False),
    (op.run_hot_films, sql.HOT_FILMS_SQL, False),
    (op.run_top_revenue_films, sql.TOP_REVENUE_FILMS_SQL, False),
    (op.run_low_stock_films, sql.LOW_STOCK_FILMS_SQL, False),
    (op.run_staff_daily_revenue, sql.STAFF_DAILY_REVENUE_SQL, False),
    (op.run_staff_monthly_revenue, sql.STAFF_MONTHLY_REVENUE_SQL, False),
    (op.run_staff_customers_served, sql.STAFF_CUSTOMERS_SERVED_SQL, False),
    (views.run_customer_list, sql.CUSTOMER_LIST_SQL, False),
    (views.run_staff_list, sql.STAFF_LIST_SQL, False),
    (views.run_sales_by_store, sql.SALES_BY_STORE_SQL, False),
    (views.run_sales_by_category, sql.SALES_BY_CATEGORY_SQL, False),
    (views.run_rewards_report, sql.REWARDS_REPORT_SQL, False),
    (views.run_customer_balances, sql.CUSTOMER_BALANCES_SQL, False),
    (views.run_inventory_in_stock, sql.INVENTORY_IN_STOCK_SQL, False),
    (views.run_inventory_holders, sql.INVENTORY_HOLDERS_SQL, False),
    (views.run_films_in_stock, sql.FILMS_IN_STOCK_SQL, False),
    (views.run_films_not_in_stock, sql.FILMS_NOT_IN_STOCK_SQL, False),
]


@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, query, ordered):
    rows = compare_with_sql(job(spark, sf_dir), duck, query, ordered=ordered)
    assert rows


def test_rewards_refuses_zero_thresholds(spark, sf_dir):
    with pytest.raises(ValueError):
        views.run_rewards_report(spark, sf_dir, min_count=0)
    with pytest.raises(ValueError):
        views.run_rewards_report(spark, sf_dir, min_amount=0)


def test_title_case(spark):
    df = spark.createDataFrame([("mARY ann",), ("x",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(views.title_case(df.s)).collect()]
    assert got == ["Mary ann", "X", "", None]
