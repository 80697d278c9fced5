"""Landing extracts in the raw layer, and the readers that feed it.

A landed batch is written to its own folder ``batch_id=<id>`` under the raw
table's folder.  Spark's output committer writes ``_SUCCESS`` only after the
whole batch is in place, and readers take only folders that carry it, so a
run that dies half-way leaves nothing visible; the rerun lands a new batch.
Rows that fail the declared schema go to a quarantine folder with a reason.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CORRUPT = "_corrupt_record"


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_batches(spark: SparkSession, table_dir: str) -> list[str]:
    """Batch folders of a raw table whose write committed (``_SUCCESS``)."""
    fs, root = file_system(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch_id="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(st.getPath().toString())
    return sorted(out)


def read_landed(spark: SparkSession, table_dir: str, schema: StructType | None = None) -> DataFrame | None:
    """All committed batches of a raw table, or None when there are none."""
    paths = committed_batches(spark, table_dir)
    if not paths:
        return None
    reader = spark.read.option("basePath", table_dir)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)


def read_with_schema(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv",
                     options: dict | None = None) -> DataFrame:
    """Read source files with a declared schema; unparsable records keep
    their raw text in ``_corrupt_record`` instead of failing the read."""
    full = StructType([*schema.fields]).add(CORRUPT, "string")
    reader = spark.read.schema(full).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    if fmt == "csv":
        reader = reader.option("header", "true").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.format(fmt).load(path)


def split_valid(df: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Accepted rows, and quarantined rows with a ``reason``."""
    checks: list[tuple[str, Column]] = [("unparsable", F.col(CORRUPT).isNotNull())] if CORRUPT in df.columns else []
    checks += [(f"null {c}", F.col(c).isNull()) for c in required]
    reason = reduce(lambda acc, nc: F.when(nc[1], F.lit(nc[0])).otherwise(acc), reversed(checks), F.lit(None))
    tagged = df.withColumn("_reason", reason)
    good = tagged.filter(F.col("_reason").isNull()).drop("_reason", CORRUPT)
    bad = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def land_batch(df: DataFrame, table_dir: str, run_ts: dt.datetime | str, required: Sequence[str] = (),
               quarantine_dir: str | None = None, batch_id: str | None = None) -> str:
    """Stamp ``extracted_at = run_ts`` and append the batch; return its id.

    Each call lands a new batch (the same snapshot landed twice gives two
    batches).  The write goes to a folder of its own, committed atomically.
    """
    batch = batch_id or uuid.uuid4().hex
    good, bad = split_valid(df, required)
    ts = F.to_timestamp_ntz(F.lit(str(run_ts)))
    good.withColumn("extracted_at", ts).write.mode("errorifexists").parquet(f"{table_dir}/batch_id={batch}")
    if quarantine_dir is not None:
        bad.withColumn("extracted_at", ts).write.mode("errorifexists").parquet(f"{quarantine_dir}/batch_id={batch}")
    return batch


def land_extract(spark: SparkSession, source_path: str, schema: StructType, table_dir: str, run_ts,
                 required: Sequence[str], fmt: str = "csv", quarantine_dir: str | None = None) -> str:
    """Read an extract file with its declared schema, quarantine failures and
    append the rest to the raw layer."""
    src = read_with_schema(spark, source_path, schema, fmt)
    return land_batch(src, table_dir, run_ts, required, quarantine_dir)


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              fetchsize: int = 1000, properties: dict | None = None) -> DataFrame:
    """Extract from an operational database over JDBC.

    With a numeric ``partition_column`` and bounds, Spark opens one connection
    per partition; filters on the result (a watermark, for example) are pushed
    into the database's WHERE clause.
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetchsize))
    return reader.options(**jdbc_options(table_or_query, partition_column, lower, upper, partitions), **(properties or {})).load()


def jdbc_options(table_or_query: str, partition_column: str | None = None, lower: int | None = None,
                 upper: int | None = None, partitions: int = 8) -> dict[str, str]:
    """Reader options for a table or query, read in parallel if a partition column is given."""
    query = table_or_query.lstrip().lower().startswith(("select", "with"))
    # Spark refuses a query together with a partition column, but not a subquery.
    options = {"dbtable": f"({table_or_query}) extract" if query else table_or_query}
    if partition_column is not None:
        options |= {"partitionColumn": partition_column, "lowerBound": str(lower), "upperBound": str(upper),
                    "numPartitions": str(partitions)}
    return options


class ParquetSource:
    """An operational source held as one Parquet file (or folder) per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{table}.parquet")


class JdbcSource:
    """An operational source reached over JDBC."""

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None,
                 bounds: dict[str, tuple[str, int, int]] | None = None):
        """``bounds`` names the partition column and its range for tables to read in parallel."""
        self.spark, self.url, self.properties, self.bounds = spark, url, properties or {}, bounds or {}

    def read(self, table: str) -> DataFrame:
        return read_jdbc(self.spark, self.url, table, *self.bounds.get(table, ()), properties=self.properties)
