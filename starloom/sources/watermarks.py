"""The load log: one high-water mark (``last_run``) per source table.

A run reads the log, seeds tables it has never loaded at a fixed floor,
extracts ``(last_run, run_ts]`` per table, and only after every step has
succeeded writes the new log.  Each log version is its own committed folder,
so a failed run leaves the previous version in force and the next run
re-extracts from it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import wall_time
from starloom.sources.landing import committed_batches

LOG_SCHEMA = "table_name string, last_run timestamp_ntz"
SEED = dt.datetime(2000, 1, 1)


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The newest committed log version, or an empty log."""
    versions = committed_batches(spark, log_dir)
    if not versions:
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.parquet(versions[-1])


def seed_missing(log: DataFrame, tables: Sequence[str], seed: dt.datetime = SEED) -> DataFrame:
    """Add tables absent from the log with ``last_run = seed``."""
    spark = log.sparkSession
    wanted = spark.createDataFrame([(t,) for t in tables], "table_name string")
    missing = wanted.join(log, "table_name", "left_anti").withColumn("last_run", wall_time(seed))
    return log.unionByName(missing)


def open_log(spark: SparkSession, log_dir: str, tables: Sequence[str], run_ts) -> DataFrame:
    """The log a run starts from, with missing tables seeded and stored: a
    failed run leaves the seeded rows behind, and nothing else."""
    log = seed_missing(read_log(spark, log_dir), tables)
    rows = log.collect()
    write_log(log, log_dir, run_ts)
    return spark.createDataFrame(rows, LOG_SCHEMA)


def advance(log: DataFrame, tables: Sequence[str], run_ts) -> DataFrame:
    """Set ``last_run = run_ts`` for the loaded tables; keep the others."""
    ts = F.to_timestamp_ntz(F.lit(str(run_ts)))
    return log.withColumn("last_run", F.when(F.col("table_name").isin(*tables), ts).otherwise(F.col("last_run")))


def write_log(log: DataFrame, log_dir: str, run_ts) -> str:
    """Persist a new log version; ordered by run time, committed atomically."""
    stamp = str(run_ts).replace(" ", "T").replace(":", "")
    path = f"{log_dir}/batch_id={stamp}"
    # The log holds one row per source table; materialising it first lets a
    # rerun of the same run replace a version it was read from.
    rows = log.select("table_name", "last_run").collect()
    log.sparkSession.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def watermark(log: DataFrame, table: str):
    """``last_run`` of one table as a scalar column."""
    return log.filter(F.col("table_name") == table).agg(F.max("last_run")).scalar()
