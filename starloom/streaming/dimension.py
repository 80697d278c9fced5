"""The customer dimension maintained from the raw customer feed as a stream.

The state holds the newest image per customer and landing date, all that a
version can come from.  A micro-batch recomputes the versions of the buckets its
customers fall into, so every image takes effect on its own landing date
whatever batch brought it.  Existing versions keep their surrogate keys; new
ones are numbered after the largest key so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.positions import assign_surrogate_keys
from starloom.operators.scd import LOAD_DATE, scd_versions, stage_daily
from starloom.plans import dimensions as D
from starloom.plans.star import geography
from starloom.sources.raw import RawLayer, feed_path
from starloom.streaming.state import bucket_of, bucketed, buckets_in, version_of


class CustomerDimensionSink:
    """``foreachBatch`` handler maintaining the customer dimension."""

    def __init__(self, spark: SparkSession, sink: str, geo: DataFrame, buckets: int = 64):
        self.spark, self.sink, self.geo, self.buckets = spark, sink, geo, buckets
        self.images, self.dim = bucketed(spark, f"{sink}/images"), bucketed(spark, f"{sink}/dim")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version, own = version_of(batch_id), bucket_of("customer_id", self.buckets)
        images = batch.withColumn("bucket", own)
        buckets = buckets_in(images)
        held = self.images.read(buckets, before=version)
        images = images if held is None else held.unionByName(images)
        self.images.replace(stage_daily(images, "customer_id").drop(LOAD_DATE), buckets, version)

        staged = D.stage_customers(self.images.read(buckets).drop("bucket"), self.geo)
        versions = scd_versions(staged, D.CUSTOMER)
        whole = self.dim.read(before=version)
        if whole is None:
            versions = assign_surrogate_keys(versions, None, "customer_key", ["customer_id", "effective_date"])
        else:
            keys = self.dim.read(buckets, before=version).select("customer_id", "effective_date", "customer_key")
            new = versions.join(keys, ["customer_id", "effective_date"], "left_anti")
            new = assign_surrogate_keys(new, whole, "customer_key", ["customer_id", "effective_date"])
            versions = versions.join(keys, ["customer_id", "effective_date"]).unionByName(new)
        self.dim.replace(D.finish_customer(versions, None).withColumn("bucket", own), buckets, version)

    def result(self) -> DataFrame:
        df = self.dim.read()
        return df.drop("bucket").select(*D.CUSTOMER_COLUMNS) if df is not None else None


def stream_customer_dimension(spark: SparkSession, raw_dir: str, sink: str, checkpoint: str, geo: DataFrame,
                              schema: StructType, max_files: int | None = None, file_glob: str | None = None,
                              buckets: int = 64, available_now: bool = True):
    """Start the stream over a folder of landed customer images."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    handler = CustomerDimensionSink(spark, sink, geo, buckets)
    writer = reader.parquet(raw_dir).writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), handler


def run_stream_dimension_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    from starloom.session import scratch_path

    raw = RawLayer(spark, data_dir)
    geo = geography(raw.current("geo_address"), raw.current("geo_city"), raw.current("geo_country"))
    root = scratch_path(spark, "stream-customer")
    q, handler = stream_customer_dimension(spark, feed_path(data_dir, "crm_customer"), f"{root}/sink", f"{root}/checkpoint",
                                           geo, raw.images("crm_customer").schema)
    q.awaitTermination()
    return handler.result()
