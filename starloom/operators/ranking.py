"""Ranking helpers that stay distributed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, partition_cols: Sequence[str], value_col: str, rank_col: str = "rank") -> DataFrame:
    """SQL ``RANK()`` by ``value_col`` descending within ``partition_cols``.

    ``rank = 1 + rows of the group with a strictly larger value``.  The
    window runs over the distinct values of each group (a small histogram)
    rather than over every row, so a group with millions of rows -- or no
    grouping at all -- never lands in one task; the ranks are joined back on
    (group, value).
    """
    parts = list(partition_cols)
    hist = df.groupBy(*parts, value_col).agg(F.count(F.lit(1)).alias("_rk_n"))
    w = Window.orderBy(F.col(value_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    if parts:
        w = Window.partitionBy(*parts).orderBy(F.col(value_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    keys = [*parts, value_col]
    ranks = hist.select(*[F.col(c).alias(f"_rk_{c}") for c in keys],
                        (F.coalesce(F.sum("_rk_n").over(w), F.lit(0)) + 1).cast("int").alias(rank_col))
    cond = [F.col(c).eqNullSafe(F.col(f"_rk_{c}")) for c in keys]
    out = df.join(ranks, cond, "inner")
    return out.drop(*[f"_rk_{c}" for c in keys])


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order, numbered 1..k.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task
    keeps its own top k and only those are merged.  The numbering window then
    runs over at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
