"""Plan checks: no Python UDF anywhere, pushdown and pruning reach the scan,
and results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from starloom.plans import marts, operational, reports, views, warehouse

JOBS = [
    reports.run_top_categories_share, reports.run_film_popularity_rank, reports.run_region_customer_rank,
    reports.run_tier_revenue_share, reports.run_idle_films, marts.run_agg_category, marts.run_agg_region_active_rate,
    operational.run_daily_store_revenue, views.run_customer_balances, warehouse.run_customer_tier_decile,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(operational.run_daily_store_revenue(spark, small_dir))
    payment_scan = [ln for ln in plan.splitlines() if "sales_payment.parquet" in ln][0]
    assert "amount" in payment_scan and "customer_id" not in payment_scan.split("ReadSchema")[1]


def test_landing_window_is_pushed_to_the_scan(spark, small_dir):
    from starloom.plans import ingest

    plan = _plan(ingest.run_extract_changed_since(spark, small_dir))
    assert "PushedFilters: [IsNotNull(last_update), GreaterThan(last_update" in plan


@pytest.mark.parametrize("job", [reports.run_film_popularity_rank, warehouse.run_customer_tier_decile,
                                 marts.run_agg_store, warehouse.run_load_fact_sale])
def test_results_do_not_depend_on_partition_count(spark, small_dir, job):
    results = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(sorted((tuple(r) for r in job(spark, small_dir).collect()), key=repr))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_current_images_reduce_hot_keys_map_side(spark):
    """Made-up images where one key holds a third of all rows: the newest
    image per key is kept inside each task before the shuffle."""
    from pyspark.sql import functions as F

    from starloom.operators.images import latest_per_key

    n = 30000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id")).alias("k"),
        F.col("id").alias("extracted_at"), (F.col("id") * 2).alias("v"))
    out = latest_per_key(df, ["k"])
    out.collect()
    plan = _plan(out)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    # Key 1 collects every multiple of 3 and id 1 itself; its newest image is the largest of them.
    hot = out.filter("k = 1").collect()
    assert len(hot) == 1 and hot[0].extracted_at == max(i for i in range(n) if i % 3 == 0)
    assert out.count() == len({1 if i % 3 == 0 else i for i in range(n)})


def test_period_filters_reach_the_scan_and_hold_for_newest_images(spark, tmp_path):
    from starloom.functions.columns import in_days
    from starloom.sources.raw import RawLayer

    # Made-up payments: the first was moved out of the day by a later image, the second into it.
    rows = [(1, "2024-06-15 10:00:00", "2024-06-16"), (1, "2024-06-20 10:00:00", "2024-06-21"),
            (2, "2024-06-01 10:00:00", "2024-06-02"), (2, "2024-06-15 23:59:59", "2024-06-17"), (3, "2024-06-16 00:00:00", "2024-06-17")]
    df = spark.createDataFrame(rows, "payment_id long, payment_date string, extracted_at string")
    df.selectExpr("payment_id", "payment_date::timestamp_ntz", "extracted_at::timestamp_ntz").write.parquet(f"{tmp_path}/sales_payment.parquet")
    got = RawLayer(spark, str(tmp_path)).current_where("sales_payment", in_days("payment_date", "2024-06-15", "2024-06-15"))
    assert [r.payment_id for r in got.collect()] == [2]
    assert "GreaterThanOrEqual(payment_date" in got._jdf.queryExecution().toString()
