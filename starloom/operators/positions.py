"""Global positions in a total order, computed without a single-task sort.

``row_number()`` over an unpartitioned window, and ``ntile``, pull every row
into one task.  Here the rows are range-partitioned on the order, sorted
within each partition, numbered locally, and shifted by the row counts of the
partitions before them.  Only one small row per partition is gathered.

The numbered frame is checkpointed to the session's reliable checkpoint
folder first: range bounds come from sampling, so a recomputation could move
rows between partitions and the local numbers would no longer agree with the
counts.  The checkpoint pins one layout for both uses.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import checkpoint_root

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def with_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "pos",
                   partitions: int | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row in ``order``.

    ``columns`` are those to keep, all by default: the others still order the
    rows but aren't stored with them.

    ``order`` must be a total order (end it with a unique key) for the
    positions to be reproducible.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select(*(columns or df.columns))
        .withColumn("_sl_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_sl_mid", _LOCAL_BITS)
    counts = tagged.groupBy(part.alias("_sl_part")).agg(F.count(F.lit(1)).alias("_sl_n"))
    # One row per partition: the window below is bounded by the partition count.
    before = Window.orderBy("_sl_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_sl_part", F.coalesce(F.sum("_sl_n").over(before), F.lit(0)).alias("_sl_off"))
    return (
        tagged.join(F.broadcast(offsets), part == F.col("_sl_part"))
        .withColumn(pos_col, F.col("_sl_off") + F.col("_sl_mid").bitwiseAND(F.lit(_LOCAL_MASK)))
        .drop("_sl_mid", "_sl_part", "_sl_off")
    )


def dense_keys(df: DataFrame, order: Sequence[str], key_col: str, start) -> DataFrame:
    """Surrogate keys ``start, start + 1, ...`` following the ``order``
    columns (which must form a unique key), without gaps.

    ``start`` may be a Python int or a Column (for example a scalar subquery
    giving the current maximum key plus one).
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = with_positions(df, [F.col(c).asc() for c in order], "_sl_pos")
    return out.withColumn(key_col, (start_col + F.col("_sl_pos")).cast("long")).drop("_sl_pos")


def ntile_of(pos: Column, n: Column, tiles: int) -> Column:
    """1-based tile of a 0-based position among ``n`` rows, as SQL ``NTILE``
    numbers them: the first ``n % tiles`` tiles hold one row more."""
    q = F.floor(n / tiles)
    r = n % tiles
    big = r * (q + 1)
    return F.when(pos < big, F.floor(pos / (q + 1)) + 1).otherwise(
        F.floor((pos - big) / F.greatest(q, F.lit(1))) + r + 1
    ).cast("int")


def value_at_positions(ranked: DataFrame, value_col: str, pos_col: str, positions: Sequence[Column]) -> list[Column]:
    """Scalar columns with the value found at each position (null if absent)."""
    wanted = ranked.filter(F.col(pos_col).isin(*positions))
    aggs = [F.max(F.when(F.col(pos_col) == p, F.col(value_col))).alias(f"v{i}") for i, p in enumerate(positions)]
    row = wanted.agg(*aggs)
    return [row.select(f"v{i}").scalar() for i in range(len(positions))]


def percentile_cont(values: DataFrame, value_col: str, fractions: Sequence[float],
                    tiebreak: str | None = None) -> list[Column]:
    """Exact continuous (interpolated) percentiles as scalar columns.

    Interpolation uses exact decimal arithmetic when ``value_col`` is a
    decimal: the fractional rank ``p * (n - 1)`` has few digits.
    """
    order = [F.col(value_col).asc()] + ([F.col(tiebreak).asc()] if tiebreak else [])
    ranked = with_positions(values.select(value_col, *([tiebreak] if tiebreak else [])), order, "_sl_p")
    n = ranked.agg(F.count(F.lit(1))).scalar()
    out = []
    for p in fractions:
        h = F.lit(Decimal(str(p))) * (n - 1)
        lo = F.floor(h)
        hi = F.ceil(h)
        v_lo, v_hi = value_at_positions(ranked, value_col, "_sl_p", [lo, hi])
        out.append(v_lo + (h - lo) * (v_hi - v_lo))
    return out


def assign_surrogate_keys(new: DataFrame, existing: DataFrame | None, key_col: str, order: Sequence[str],
                          seed: int = 1001) -> DataFrame:
    """Dense keys for new rows, after the existing table's largest key
    (``seed`` for an empty table): 1001 for dimensions, 1 for facts."""
    start = F.lit(seed).cast("long")
    if existing is not None:
        start = F.coalesce(existing.agg(F.max(key_col)).scalar() + 1, start)
    return dense_keys(new, order, key_col, start)
