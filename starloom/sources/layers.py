"""Tables that become visible together.

A set of tables is written to a new folder ``batch_id=<time>`` under its root
and marked complete at the end, so readers see either all of the new tables or
all of the ones before.  Nothing older is touched.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.landing import committed_batches, file_system


def write_together(spark: SparkSession, root: str, tables: Mapping[str, DataFrame | Callable[[str], None]]) -> str:
    """Writes all ``tables`` (each a DataFrame, or a function that writes to a
    given path) and then makes them visible; returns their folder."""
    folder = f"{root.rstrip('/')}/batch_id={time.time_ns():020d}"
    for name, table in tables.items():
        path = f"{folder}/{name}.parquet"
        if callable(table):
            table(path)
        else:
            table.write.parquet(path)
    fs, marker = file_system(spark, f"{folder}/_SUCCESS")
    fs.create(marker, False).close()
    return folder


def newest(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete set of tables under ``root``."""
    return max(committed_batches(spark, root), default=None)
