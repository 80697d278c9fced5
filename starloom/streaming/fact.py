"""The rental fact maintained from rental and payment feeds as one stream.

Both feeds are unioned into one streaming query (tagged by kind) so a single
``foreachBatch`` handler owns the fact.  The state holds the newest image of
each rental and payment, and the payments once more by the rental they pay for;
superseded images are gone.  A batch renews the buckets of rentals that its
rentals and payments belong to, or belonged to before a correction, so a payment
landing before its rental, a return landing later, or a replayed batch all end
in the same rows.  Copies and films are looked up at their current images.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.images import latest_per_key
from starloom.plans import facts
from starloom.plans.facts import FACT_COLUMNS
from starloom.sources.parts import PartedTable
from starloom.sources.raw import RawLayer, feed_path
from starloom.streaming.state import bucket_of, bucketed, buckets_in, version_of

RENTAL_COLUMNS = ["rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id", "last_update",
                  "extracted_at"]
PAYMENT_COLUMNS = ["payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date", "last_update",
                   "extracted_at"]


class RentalFactSink:
    """``foreachBatch`` handler maintaining the rental fact."""

    def __init__(self, spark: SparkSession, sink: str, copies: DataFrame, films: DataFrame, buckets: int = 64):
        self.spark, self.sink, self.buckets = spark, sink, buckets
        self.copies, self.films = copies, films
        self.rentals, self.payments, self.due, self.fact = (
            bucketed(spark, f"{sink}/{name}") for name in ("rentals", "payments", "payments_by_rental", "fact"))

    def _renew(self, table: PartedTable, images: DataFrame, key: str, version: str) -> tuple[DataFrame, list[int]]:
        """Keep the newest image per key; returns what was held in the touched buckets before, and these."""
        images = images.withColumn("bucket", bucket_of(key, self.buckets))
        buckets = buckets_in(images)
        held = table.read(buckets, before=version)
        held = images.limit(0) if held is None else held
        table.replace(latest_per_key(held.unionByName(images), [key]), buckets, version)
        return held, buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = version_of(batch_id)
        rentals = batch.filter(F.col("_kind") == "rental").select(*RENTAL_COLUMNS)
        pays = batch.filter(F.col("_kind") == "payment").select(*PAYMENT_COLUMNS)
        _, rental_buckets = self._renew(self.rentals, rentals, "rental_id", version)
        held, pay_buckets = self._renew(self.payments, pays, "payment_id", version)

        changed = pays.select("payment_id").distinct()
        by_rental = bucket_of("rental_id", self.buckets)
        paid = [df.join(changed, "payment_id", "left_semi").filter("rental_id is not null").withColumn("bucket", by_rental)
                for df in (held, self.payments.read(pay_buckets))]
        due_buckets = sorted({*buckets_in(paid[0]), *buckets_in(paid[1])})
        due = self.due.read(due_buckets, before=version)
        due = paid[1] if due is None else due.join(changed, "payment_id", "left_anti").unionByName(paid[1])
        self.due.replace(due, due_buckets, version)

        buckets = sorted({*rental_buckets, *due_buckets})
        rows = facts.rental_fact(self.rentals.read(buckets).drop("bucket"), self.due.read(buckets).drop("bucket"), self.copies, self.films)
        self.fact.replace(rows.select(*FACT_COLUMNS, by_rental), buckets, version)

    def result(self) -> DataFrame | None:
        df = self.fact.read()
        return df.select(*FACT_COLUMNS) if df is not None else None


def rental_and_payment_stream(spark: SparkSession, rental_dir: str, payment_dir: str, rental_schema, payment_schema,
                              rental_glob: str | None = None, payment_glob: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    def reader(schema, glob):
        r = spark.readStream.schema(schema)
        if glob:
            r = r.option("pathGlobFilter", glob)
        if max_files:
            r = r.option("maxFilesPerTrigger", str(max_files))
        return r

    rentals = reader(rental_schema, rental_glob).parquet(rental_dir).withColumn("_kind", F.lit("rental"))
    pays = reader(payment_schema, payment_glob).parquet(payment_dir).withColumn("_kind", F.lit("payment"))
    return rentals.unionByName(pays, allowMissingColumns=True)


def stream_rental_fact(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str, copies: DataFrame,
                       films: DataFrame, buckets: int = 64):
    handler = RentalFactSink(spark, sink, copies, films, buckets)
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    return q, handler


def run_stream_fact_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    from starloom.session import scratch_path

    raw = RawLayer(spark, data_dir)
    root = scratch_path(spark, "stream-fact")
    stream = rental_and_payment_stream(spark, feed_path(data_dir, "sales_rental"), feed_path(data_dir, "sales_payment"),
                                       raw.images("sales_rental").schema, raw.images("sales_payment").schema)
    q, handler = stream_rental_fact(spark, stream, f"{root}/sink", f"{root}/checkpoint",
                                    raw.current("inv_inventory"), raw.current("inv_film"))
    q.awaitTermination()
    return handler.result()
