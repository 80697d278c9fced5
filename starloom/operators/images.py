"""Reducing append-only image logs to states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str = "extracted_at") -> DataFrame:
    """The newest row per key by ``order_by``, all columns unchanged.

    Written as ``row_number() == 1`` over a per-key window so that Catalyst
    can prune columns through it (a report needing two columns reads two
    columns), and so that Spark inserts a partial ``WindowGroupLimit`` before
    the shuffle: each map task keeps only its newest row per key, so a key
    with a huge number of images (a hot account, a re-synced table) is
    reduced before it reaches a reducer.  Rows that tie on ``order_by`` are
    identical images, so which one wins does not matter.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).desc())
    return df.withColumn("_sl_rn", F.row_number().over(w)).filter(F.col("_sl_rn") == 1).drop("_sl_rn")


def images_before(df: DataFrame, cut, column: str = "extracted_at") -> DataFrame:
    """Images landed strictly before ``cut``: the raw layer as it was then."""
    return df.filter(F.col(column) < F.lit(cut))


def state_as_of(df: DataFrame, keys: Sequence[str], cut, column: str = "extracted_at") -> DataFrame:
    """Current state of a raw table as it stood just before ``cut``."""
    return latest_per_key(images_before(df, cut, column), keys, column)


def extract_window(df: DataFrame, low, high, column: str = "last_update") -> DataFrame:
    """Rows with ``low < column <= high``: a half-open incremental extract.

    The bare-column comparison is pushed down to the Parquet or JDBC scan.
    A value equal to ``low`` was taken by the previous extract.
    """
    cond: Column = F.col(column) > F.lit(low)
    if high is not None:
        cond = cond & (F.col(column) <= F.lit(high))
    return df.filter(cond)
