"""Shrink an append-only raw layer without losing a change.

Re-syncs land the same row again and again.  An image is kept if it is its
key's first or differs, in any column but its landing time, from the image just
before it.  A value that changes and changes back is kept each time, so every
state that the layer ever showed can still be read from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import scratch_path
from starloom.sources.layers import write_together
from starloom.sources.raw import RAW_KEYS, RawLayer

COUNTS = ("images", "copies", "unchanged", "kept")


def with_fate(images: DataFrame, keys: Sequence[str], landed: str = "extracted_at") -> DataFrame:
    """``images`` with ``_fate``: 'copy' (landed twice at one time), 'unchanged' or 'kept'.

    A task sees one key's images at a time, at most one per sync and its copies.
    """
    order = Window.partitionBy(*keys).orderBy(landed)
    state = F.struct(*[F.col(c) for c in images.columns if c not in (*keys, landed)])
    same = F.coalesce(F.lag(state).over(order).eqNullSafe(state) & F.lag(landed).over(order).isNotNull(), F.lit(False))
    return images.withColumn("_fate", F.when(F.lag(landed).over(order) == F.col(landed), "copy").when(same, "unchanged").otherwise("kept"))


def compact(raw: RawLayer, root: str) -> tuple[str, DataFrame]:
    """Writes compacted tables under ``root``, visible once all are there.

    Returns their folder and what became of each table's images.  The raw layer
    is only read; point ``RawLayer`` to the new folder to use it.
    """
    seen: dict[str, Observation] = {}

    def writer(name: str, keys: Sequence[str]):
        def write(path: str) -> None:
            seen[name] = Observation(name)
            is_ = lambda fate: F.count_if(F.col("_fate") == fate)
            rows = with_fate(raw.images(name), keys).observe(
                seen[name], F.count("*").alias("images"), is_("copy").alias("copies"), is_("unchanged").alias("unchanged"), is_("kept").alias("kept"))
            rows.filter("_fate = 'kept'").drop("_fate").write.parquet(path)
        return write

    folder = write_together(raw.spark, root, {name: writer(name, keys) for name, keys in RAW_KEYS.items()})
    rows = [(name, *(seen[name].get[c] for c in COUNTS)) for name in RAW_KEYS]
    return folder, raw.spark.createDataFrame(rows, f"table_name string, {', '.join(f'{c} bigint' for c in COUNTS)}")


def run_compact_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many images of each raw table are copies or repeat the state before them, and how many stay."""
    return compact(RawLayer(spark, data_dir), scratch_path(spark, "compacted"))[1]
