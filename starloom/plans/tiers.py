"""Customer tiers by spend: Gold, Silver and Bronze under three rules.

Spend is the sum of a customer's current payment images (payments without a
rental included); customers without payments spend 0.  The cuts come from
payers only.  All three rules avoid gathering every customer into one task:
positions in spend order are computed by range partitioning (see
:mod:`starloom.operators.positions`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import MONEY, money
from starloom.operators.positions import ntile_of, percentile_cont, value_at_positions, with_positions
from starloom.session import checkpoint_root

GOLD, SILVER, BRONZE = "Gold", "Silver", "Bronze"


def customer_spend(payments: DataFrame) -> DataFrame:
    """Payers: total amount per customer id (partial-aggregated map-side)."""
    return payments.groupBy("customer_id").agg(money(F.sum("amount")).alias("spend"))


def _with_spend(customers: DataFrame, spend: DataFrame) -> DataFrame:
    ids = customers.select("customer_id").distinct()
    return ids.join(spend, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("spend"), F.lit(0).cast(MONEY)).alias("spend")
    )


def _tier(spend: Column, gold_cut: Column, silver_cut: Column) -> Column:
    return F.when(spend >= gold_cut, GOLD).when(spend >= silver_cut, SILVER).otherwise(BRONZE)


def tier_by_percentile(customers: DataFrame, payments: DataFrame, gold: float = 0.90,
                       silver: float = 0.70) -> DataFrame:
    """Gold at or above the interpolated ``gold`` percentile of payers' spend,
    Silver at or above the ``silver`` one, else Bronze; cuts rounded to cents."""
    checkpoint_root(payments.sparkSession)
    spend = customer_spend(payments).checkpoint()  # the cuts and the tiers come from it
    cut_gold, cut_silver = percentile_cont(spend, "spend", [gold, silver], tiebreak="customer_id")
    cut_gold, cut_silver = F.round(cut_gold, 2), F.round(cut_silver, 2)
    out = _with_spend(customers, spend)
    return out.withColumn("tier", _tier(F.col("spend"), cut_gold, cut_silver))


def tier_by_approx_percentile(customers: DataFrame, payments: DataFrame, gold: float = 0.90,
                              silver: float = 0.70, accuracy: int = 10000) -> DataFrame:
    """As :func:`tier_by_percentile` with mergeable approximate cuts.

    ``percentile_approx`` keeps a bounded sketch per task and merges them, so
    it suits very large customer bases; its rank error is ``1 / accuracy``
    of the payer count.  Spend itself stays exact.
    """
    spend = customer_spend(payments)
    cuts = spend.agg(F.percentile_approx("spend", [gold, silver], accuracy).alias("c"))
    cut_gold = cuts.select(F.col("c")[0]).scalar()
    cut_silver = cuts.select(F.col("c")[1]).scalar()
    out = _with_spend(customers, spend)
    return out.withColumn("tier", _tier(F.col("spend"), cut_gold, cut_silver))


def _payer_positions(payments: DataFrame) -> tuple[DataFrame, Column]:
    spend = customer_spend(payments)
    ranked = with_positions(spend, [F.col("spend").desc(), F.col("customer_id").asc()], "pos")
    n = ranked.agg(F.count(F.lit(1))).scalar()
    return ranked, n


def tier_by_decile(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Decile 1 Gold, deciles 2-4 Silver, the rest and non-payers Bronze.

    Payers are ordered by spend descending, then customer id; deciles follow
    ``NTILE(10)`` sizing.  Equal spends may fall in different tiers.
    """
    ranked, n = _payer_positions(payments)
    deciles = ranked.select("customer_id", "spend", ntile_of(F.col("pos"), n, 10).alias("decile"))
    ids = customers.select("customer_id").distinct()
    out = ids.join(deciles, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("spend"), F.lit(0).cast(MONEY)).alias("spend"), "decile"
    )
    tier = F.when(F.col("decile") == 1, GOLD).when(F.col("decile").between(2, 4), SILVER).otherwise(BRONZE)
    return out.withColumn("tier", tier)


def tier_by_decile_floor(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Cuts are the lowest spend in decile 1 and in deciles 1-3, so ties in
    spend always share a tier."""
    ranked, n = _payer_positions(payments)
    q = F.floor(n / 10)
    r = n % 10
    size1 = q + F.when(r > 0, 1).otherwise(0)
    size3 = q * 3 + F.least(r, F.lit(3))
    cut1, cut3 = value_at_positions(ranked, "spend", "pos", [size1 - 1, size3 - 1])
    out = _with_spend(customers, customer_spend(payments))
    return out.withColumn("tier", _tier(F.col("spend"), cut1, cut3))
