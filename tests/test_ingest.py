"""Ingestion jobs against their SQL restatement; landing and watermark behaviour."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from starloom.operators.merge import apply_fk_actions, evolve_schema
from starloom.plans import ingest
from starloom.plans import ingest_sql as sql
from starloom.sources import watermarks as wm
from starloom.sources.landing import land_batch, land_extract, read_landed
from starloom.sources.raw import RawLayer
from tests.conftest import compare_with_sql

CASES = [
    (ingest.run_latest_image_per_key, sql.LATEST_IMAGE_PER_KEY_SQL),
    (ingest.run_extract_changed_since, sql.EXTRACT_CHANGED_SINCE_SQL),
    (ingest.run_insert_missing_keys, sql.INSERT_MISSING_KEYS_SQL),
    (ingest.run_upsert_by_key, sql.UPSERT_BY_KEY_SQL),
    (ingest.run_hr_domain_geography, sql.HR_DOMAIN_GEOGRAPHY_SQL),
    (ingest.run_sync_film_text, sql.SYNC_FILM_TEXT_SQL),
    (ingest.run_stamp_customer_updates, sql.STAMP_CUSTOMER_UPDATES_SQL),
    (ingest.run_fk_restrict_report, sql.FK_RESTRICT_REPORT_SQL),
    (ingest.run_stage_store_geography, sql.STAGE_STORE_GEOGRAPHY_SQL),
    (ingest.run_split_domains, sql.SPLIT_DOMAINS_SQL),
    (ingest.run_conform_staging, sql.CONFORM_STAGING_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, query):
    assert compare_with_sql(job(spark, sf_dir), duck, query, tol=1e-9)


def test_watermark_edge_is_not_extracted(spark):
    from starloom.operators.images import extract_window

    t0 = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, t0), (2, t0 + dt.timedelta(seconds=1))], "id long, last_update timestamp_ntz")
    got = [r.id for r in extract_window(df, t0, t0 + dt.timedelta(days=1)).collect()]
    assert got == [2]


SCHEMA = StructType([StructField("rental_id", LongType()), StructField("rental_date", TimestampNTZType()),
                     StructField("note", StringType())])


def test_land_extract_quarantines_and_appends(spark):
    folder = tempfile.mkdtemp(prefix="starloom-land-")
    src = f"{folder}/src.csv"
    # A made-up extract file: one good row, one unparsable date, one null key.
    with open(src, "w") as fh:
        fh.write("rental_id,rental_date,note\n1,2024-01-02 03:04:05,ok\n2,not-a-date,bad\n,2024-01-02 00:00:00,x\n")
    table = f"{folder}/raw/sales_rental"
    land_extract(spark, src, SCHEMA, table, "2024-02-01 00:00:00", ["rental_id", "rental_date"],
                 quarantine_dir=f"{folder}/quarantine")
    land_extract(spark, src, SCHEMA, table, "2024-02-02 00:00:00", ["rental_id", "rental_date"])
    got = read_landed(spark, table).orderBy("extracted_at").collect()
    assert [(r.rental_id, r.extracted_at) for r in got] == [(1, dt.datetime(2024, 2, 1)), (1, dt.datetime(2024, 2, 2))]
    bad = read_landed(spark, f"{folder}/quarantine").select("reason").collect()
    assert sorted(r.reason for r in bad) == ["null rental_id", "unparsable"]


def test_half_written_batch_is_invisible(spark):
    folder = tempfile.mkdtemp(prefix="starloom-land-")
    table = f"{folder}/t"
    df = spark.createDataFrame([(1,)], "id long")
    land_batch(df, table, "2024-01-01 00:00:00")
    # A batch folder without a commit marker stands for a crashed write.
    df.write.parquet(f"{table}/batch_id=crashed")
    import os

    os.remove(f"{table}/batch_id=crashed/_SUCCESS")
    assert read_landed(spark, table).count() == 1


def test_watermarks_advance_only_after_success(spark):
    log_dir = tempfile.mkdtemp(prefix="starloom-log-") + "/log"
    tables = ["a", "b"]

    def failing(_log):
        raise RuntimeError("load failed")

    with pytest.raises(RuntimeError):
        ingest.advance_after_load(spark, log_dir, tables, "2024-01-02 00:00:00", failing)
    assert {r.table_name: r.last_run for r in wm.read_log(spark, log_dir).collect()} == dict.fromkeys(tables, wm.SEED)
    out = ingest.advance_after_load(spark, log_dir, tables, "2024-01-02 00:00:00", lambda log: None)
    assert {r.table_name: r.last_run for r in out.collect()} == {t: dt.datetime(2024, 1, 2) for t in tables}
    seeded = wm.seed_missing(spark.createDataFrame([("a", dt.datetime(2023, 5, 1))], wm.LOG_SCHEMA), tables)
    assert {r.table_name: r.last_run for r in seeded.collect()} == {"a": dt.datetime(2023, 5, 1),
                                                                    "b": dt.datetime(2000, 1, 1)}


def test_jdbc_options_take_a_partitioned_query():
    from starloom.sources.landing import jdbc_options

    assert jdbc_options("rental") == {"dbtable": "rental"}
    got = jdbc_options("SELECT * FROM rental WHERE id > 5", "id", 1, 100, 4)
    assert got == {"dbtable": "(SELECT * FROM rental WHERE id > 5) extract", "partitionColumn": "id", "lowerBound": "1",
                   "upperBound": "100", "numPartitions": "4"}


def test_log_lists_the_asked_tables_only(spark, small_dir):
    rows = ingest.run_advance_watermarks(spark, small_dir, prior=[("other", dt.datetime(2024, 1, 1))]).collect()
    assert sorted(r.table_name for r in rows) == sorted(ingest.LOGGED_TABLES)


def test_advance_watermarks_job(spark, small_dir):
    rows = ingest.run_advance_watermarks(spark, small_dir).collect()
    assert sorted(r.table_name for r in rows) == sorted(ingest.LOGGED_TABLES)
    assert {r.last_run for r in rows} == {dt.datetime(2026, 4, 1)}


def test_evolve_schema_and_fk_actions(spark):
    target = spark.createDataFrame([(1, "a", 5)], "id long, name string, old int")
    new = StructType([StructField("id", StringType()), StructField("name", StringType()),
                      StructField("added", LongType())])
    out = evolve_schema(target, new)
    assert out.schema == new and out.collect()[0].asDict() == {"id": "1", "name": "a", "added": None}
    child = spark.createDataFrame([(10, 1), (11, 2), (12, 3)], "cid long, pid long")
    changes = spark.createDataFrame([(1, 100), (2, None)], "old_key long, new_key long")
    cascade = {r.cid: r.pid for r in apply_fk_actions(child, "pid", changes, "cascade").collect()}
    assert cascade == {10: 100, 12: 3}
    nulled = {r.cid: r.pid for r in apply_fk_actions(child, "pid", changes, "set_null").collect()}
    assert nulled == {10: 100, 11: None, 12: 3}
    assert F


def test_domains_hold_what_they_need_and_show_together(spark, odd_dir):
    raw = RawLayer(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="starloom-domains-")
    folder = ingest.split_domains(raw, root)
    table = lambda domain, name, at=folder: spark.read.parquet(f"{at}/{domain}/{name}.parquet")
    for name, key in (("address", "address_id"), ("city", "city_id"), ("country", "country_id")):
        assert table("HRM", name).join(table("CRM", name), key, "left_anti").isEmpty()
        assert table("HRM", name).count() == table("HRM", name).select(key).distinct().count()
    again = ingest.split_domains(raw, root)
    for domain, names in ingest.DOMAINS.items():
        for name in names:
            assert table(domain, name).exceptAll(table(domain, name, again)).isEmpty()


def test_staging_keeps_text_and_every_category(spark, odd_dir):
    raw = RawLayer(spark, odd_dir)
    models = ingest.conform_staging(raw)
    assert models["customer"].select("customer_id", "email").exceptAll(raw.current("crm_customer").select("customer_id", "email")).isEmpty()
    links = raw.images("inv_film_category").select("film_id", "category_id").distinct()
    films = raw.current("inv_film").select("film_id").join(links, "film_id", "left")
    assert models["film"].count() == films.count() > raw.current("inv_film").count()
    small = spark.createDataFrame([(1, None), (2, ""), (3, None)], "a int, b string")
    assert sorted(map(tuple, ingest.null_profile(small).collect())) == [("a", 3, 0), ("b", 3, 2)]


def test_mark_special_days(spark):
    from starloom.plans.calendar import build_calendar, mark_special_days

    cal = build_calendar(spark, "2024-01-01", "2024-12-31", with_unknown=False)
    days = spark.createDataFrame([("02-29", "Leap Day")], "month_day string, name string")
    out = mark_special_days(cal, days)
    assert [r.date.isoformat() for r in out.filter("is_special_day").collect()] == ["2024-02-29"]
