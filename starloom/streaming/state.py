"""Bucketed state for ``foreachBatch`` sinks.

State is kept by hash buckets of a key (:mod:`starloom.sources.parts`).  A
micro-batch reads and rewrites only the buckets that its keys fall into, starts
from the state before the batch, and writes under the batch's own name, so a
batch replayed after a crash ends in the same state.  The number of buckets is
a sizing choice: enough that one holds no more than a task can rewrite quickly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.parts import PartedTable


def bucket_of(col: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int").alias("bucket")


def version_of(batch_id: int) -> str:
    return f"{batch_id:012d}"


def bucketed(spark: SparkSession, root: str) -> PartedTable:
    return PartedTable(spark, root, "bucket")


def buckets_in(df: DataFrame) -> list[int]:
    """The values of ``bucket``, bounded by the number of buckets."""
    return sorted(r.bucket for r in df.select("bucket").distinct().collect())
