"""Streams equal their batch loads, across batch splits, restarts and replays."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.plans import dimensions as D
from starloom.plans import warehouse
from starloom.plans.facts import FACT_COLUMNS
from starloom.plans.star import geography
from starloom.sources.raw import RAW_KEYS, RawLayer
from starloom.streaming.dimension import CustomerDimensionSink, run_stream_dimension_customer, stream_customer_dimension
from starloom.streaming.fact import rental_and_payment_stream, run_stream_fact_sale, stream_rental_fact


def _split_into_files(df, folder: str, parts: int, newest_first: bool = False):
    """Write images as several files, in landing order or reversed."""
    order = F.col("extracted_at").desc() if newest_first else F.col("extracted_at")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return [f"{folder}/part{i:03d}" for i in range(1, parts + 1)]


def _dim_rows(df):
    cols = ["customer_id", "effective_date", "expiry_date", "is_current", "email", "city", "country", "address",
            "full_name"]
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_customer_stream_equals_batch_after_restart(spark, odd_dir):
    raw = RawLayer(spark, odd_dir)
    geo = geography(raw.current("geo_address"), raw.current("geo_city"), raw.current("geo_country"))
    images = raw.images("crm_customer")
    staging = tempfile.mkdtemp(prefix="starloom-src-")
    parts = _split_into_files(images, staging, 6, newest_first=True)
    src = tempfile.mkdtemp(prefix="starloom-feed-")
    root = tempfile.mkdtemp(prefix="starloom-stream-")
    # First run sees half the files; the restart sees the rest.
    for p in parts[:3]:
        spark.read.parquet(p).write.mode("append").parquet(src)
    q, handler = stream_customer_dimension(spark, src, f"{root}/sink", f"{root}/ck", geo, images.schema, max_files=1)
    q.awaitTermination()
    for p in parts[3:]:
        spark.read.parquet(p).write.mode("append").parquet(src)
    q, handler = stream_customer_dimension(spark, src, f"{root}/sink", f"{root}/ck", geo, images.schema, max_files=1)
    q.awaitTermination()
    got = handler.result()
    assert _dim_rows(got) == _dim_rows(D.load_dim_customer(raw, with_tiers=False))
    keys = [r.customer_key for r in got.collect()]
    assert len(keys) == len(set(keys)) and min(keys) >= 1001


def test_replaying_a_batch_changes_nothing(spark, small_dir):
    raw = RawLayer(spark, small_dir)
    geo = geography(raw.current("geo_address"), raw.current("geo_city"), raw.current("geo_country"))
    sink = CustomerDimensionSink(spark, tempfile.mkdtemp(prefix="starloom-sink-"), geo, buckets=8)
    images = raw.images("crm_customer")
    first = images.filter(F.col("extracted_at") < "2023-01-01")
    second = images.filter(F.col("extracted_at") >= "2023-01-01")
    sink(first, 0)
    sink(second, 1)
    before = sorted(tuple(r) for r in sink.result().collect())
    sink(second, 1)
    assert sorted(tuple(r) for r in sink.result().collect()) == before
    assert _dim_rows(sink.result()) == _dim_rows(D.load_dim_customer(raw, with_tiers=False))


def test_fact_stream_equals_batch(spark, odd_dir):
    raw = RawLayer(spark, odd_dir)
    rent_dir = tempfile.mkdtemp(prefix="starloom-rent-")
    pay_dir = tempfile.mkdtemp(prefix="starloom-pay-")
    # Payments arrive newest first, so many land before their rentals.
    for p in _split_into_files(raw.images("sales_rental"), tempfile.mkdtemp(), 3):
        spark.read.parquet(p).write.mode("append").parquet(rent_dir)
    for p in _split_into_files(raw.images("sales_payment"), tempfile.mkdtemp(), 3, newest_first=True):
        spark.read.parquet(p).write.mode("append").parquet(pay_dir)
    root = tempfile.mkdtemp(prefix="starloom-stream-")
    stream = rental_and_payment_stream(spark, rent_dir, pay_dir, raw.images("sales_rental").schema,
                                       raw.images("sales_payment").schema, max_files=1)
    q, handler = stream_rental_fact(spark, stream, f"{root}/sink", f"{root}/ck", raw.current("inv_inventory"),
                                    raw.current("inv_film"), buckets=8)
    q.awaitTermination()
    got = sorted(tuple(r) for r in handler.result().select(*FACT_COLUMNS).collect())
    want = sorted(tuple(r) for r in warehouse.run_load_fact_sale(spark, odd_dir).select(*FACT_COLUMNS).collect())
    assert got == want


def test_fact_sink_with_payments_first(spark, small_dir):
    """A first batch of payments only, then the rentals: same fact as batch."""
    from starloom.streaming.fact import RentalFactSink

    raw = RawLayer(spark, small_dir)
    sink = RentalFactSink(spark, tempfile.mkdtemp(prefix="starloom-sink-"), raw.current("inv_inventory"),
                          raw.current("inv_film"), buckets=4)

    def tagged(df, kind):
        return df.withColumn("_kind", F.lit(kind))

    pays = tagged(raw.images("sales_payment"), "payment")
    rents = tagged(raw.images("sales_rental"), "rental")
    sink(pays.unionByName(rents.limit(0), allowMissingColumns=True), 0)
    sink(rents.unionByName(pays.limit(0), allowMissingColumns=True), 1)
    got = sorted(tuple(r) for r in sink.result().select(*FACT_COLUMNS).collect())
    from starloom.plans.star import Star

    want = sorted(tuple(r) for r in Star(raw).fact.select(*FACT_COLUMNS).collect())
    assert got == want
    # Superseded images and payments without a rental are not kept.
    assert sink.rentals.read().count() == raw.current("sales_rental").count()
    assert sink.due.read().count() == raw.current("sales_payment").filter("rental_id is not null").count()


def _layer_of_folders(spark, source: str) -> str:
    """The same raw layer with every table a folder of files."""
    folder = tempfile.mkdtemp(prefix="starloom-folders-")
    for name in RAW_KEYS:
        RawLayer(spark, source).images(name).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_customer_stream_reads_a_table_of_several_files(spark, small_dir):
    got = run_stream_dimension_customer(spark, _layer_of_folders(spark, small_dir))
    assert _dim_rows(got) == _dim_rows(D.load_dim_customer(RawLayer(spark, small_dir), with_tiers=False))


def test_fact_stream_reads_tables_of_several_files(spark, small_dir):
    got = run_stream_fact_sale(spark, _layer_of_folders(spark, small_dir))
    want = warehouse.run_load_fact_sale(spark, small_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
