import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starloom.plans import snapshots as S
from starloom.plans import snapshots_sql as sql
from tests.conftest import compare_with_sql, duck_for


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,query", [(S.run_store_stock_daily, sql.STORE_STOCK_DAILY_SQL), (S.run_restated_monthly_revenue, sql.RESTATED_MONTHLY_REVENUE_SQL)],
                         ids=["stock", "revenue"])
def test_matches_sql(spark, folder, job, query):
    path = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    assert compare_with_sql(job(spark, path), duck_for(path), query, tol=1e-9)


def test_stock_of_moved_copies_and_overlapping_rentals(spark):
    at = lambda day, hour=9: dt.datetime(2024, 1, day, hour)
    copies = spark.createDataFrame(
        [(1, 10, at(2)), (1, 11, at(5)), (1, 10, at(5, 8)), (2, 10, at(3)), (3, 12, at(9))], "inventory_id long, store_id long, extracted_at timestamp_ntz")
    rentals = spark.createDataFrame(
        [(1, at(1), at(4)), (1, at(3), at(6)), (1, at(7), at(7, 20)), (2, at(4), None), (2, at(5), at(2)), (99, at(1), None)],
        "inventory_id long, rental_date timestamp_ntz, return_date timestamp_ntz")
    got = {(r.date.day, r.store_id): (r.copies_held, r.copies_out, r.copies_free) for r in S.store_stock_daily(copies, rentals, "2024-01-01", "2024-01-09").collect()}
    assert got == {
        (2, 10): (1, 1, 0), (3, 10): (2, 1, 1), (4, 10): (2, 2, 0), (5, 11): (1, 1, 0), (6, 11): (1, 0, 1), (7, 11): (1, 0, 1), (8, 11): (1, 0, 1),
        (9, 11): (1, 0, 1), (9, 12): (1, 0, 1), **{(d, 10): (1, 1, 0) for d in range(5, 10)}}


def test_late_corrected_and_moved_payments(spark):
    at = lambda month, day: dt.datetime(2024, month, day)
    rows = [(1, at(1, 5), 10, at(1, 6)), (1, at(1, 5), 10, at(1, 6)), (1, at(1, 5), 12, at(3, 1)),  # corrected after the close
            (2, at(1, 31), 5, at(2, 1)),                                                          # on the last day before it
            (3, at(1, 31), 7, at(2, 2)),                                                          # too late by a moment
            (4, at(1, 9), 20, at(1, 9)), (4, at(2, 9), 20, at(2, 20)),                            # moved to the next month
            (5, at(1, 9), 1, at(1, 9)), (5, at(2, 9), 2, at(1, 10)), (5, at(1, 9), 3, at(4, 1))]  # away at the close, back since
    payments = spark.createDataFrame(rows, "payment_id long, payment_date timestamp_ntz, amount int, extracted_at timestamp_ntz")
    got = S.restated_monthly_revenue(payments.withColumn("amount", F.col("amount").cast("decimal(18,2)"))).orderBy("month").collect()
    assert [(r.month, *map(int, r[2:])) for r in got] == [(1, 35, 27, -8, 1, 1), (2, 22, 20, -2, 0, 0)]
