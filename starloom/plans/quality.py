"""Data-quality checks and profiles.

Checks return rows of ``(check, observed, expected, passed)``.  Each check is
a single aggregate pass (``count_if`` over joined rows) so several verdicts
cost one scan, and every check is written to fail loudly on corrupted input.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import money
from starloom.operators.images import state_as_of
from starloom.operators.scd import scd_integrity as _scd_integrity
from starloom.plans import dimensions as D
from starloom.plans.calendar import build_calendar
from starloom.plans.star import Star, geography
from starloom.sources.raw import RAW_KEYS, RawLayer

CHECK_SCHEMA = "check string, observed double, expected double, passed boolean"

# A plausible email: one '@', a non-empty local part, a dotted domain, no spaces.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"

# Film ratings the source accepts, compared byte-exactly.
ACCEPTED_RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]


def _verdicts(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """One aggregate pass computing each ``count_if`` check, then one row per check."""
    row = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, cond) in enumerate(checks)])
    stack = F.explode(F.array(*[F.struct(F.lit(name).alias("check"), F.col(f"c{i}").alias("observed"))
                                for i, (name, _) in enumerate(checks)]))
    return _finish(row.select(stack.alias("v")).select("v.check", "v.observed"))


def _finish(df: DataFrame, expected: float = 0.0) -> DataFrame:
    return df.select("check", F.col("observed").cast("double").alias("observed"),
                     F.lit(expected).cast("double").alias("expected"),
                     (F.col("observed").cast("double") == F.lit(expected)).alias("passed"))


def table_census(tables: dict[str, DataFrame], keys: dict[str, Sequence[str]]) -> DataFrame:
    """Total images, distinct keys (current rows) and the difference, per table."""
    parts = []
    for name, df in tables.items():
        k = list(keys[name])
        per = df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct(*k).alias("current_rows"))
        parts.append(per.select(F.lit(name).alias("table_name"), "total_rows", "current_rows"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("historical_rows", F.col("total_rows") - F.col("current_rows"))


_OPS = {"=": lambda a, b: a == b, ">=": lambda a, b: a >= b, ">": lambda a, b: a > b}


def expect_row_counts(tables: dict[str, DataFrame], keys: dict[str, Sequence[str]],
                      rules: Sequence[tuple[str, str, str, float]]) -> DataFrame:
    """Distinct-key counts against ``(check, table, op, value)`` rules."""
    parts = []
    for check, table, op, value in rules:
        obs = tables[table].agg(F.count_distinct(*keys[table]).cast("double").alias("observed"))
        parts.append(obs.select(F.lit(check).alias("check"), "observed", F.lit(float(value)).alias("expected"),
                                _OPS[op](F.col("observed"), F.lit(float(value))).alias("passed")))
    return reduce(DataFrame.unionByName, parts)


def compare_counts(pairs: Sequence[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """``(check, observed frame, expected frame)``: row counts must be equal.

    Each side is a one-row count aggregate; the pairs are combined as scalar
    subqueries, not joins.
    """
    parts = []
    spark = pairs[0][1].sparkSession
    for check, observed, expected in pairs:
        o = observed.agg(F.count(F.lit(1))).scalar()
        e = expected.agg(F.count(F.lit(1))).scalar()
        parts.append(spark.range(1).select(F.lit(check).alias("check"), o.cast("double").alias("observed"),
                                           e.cast("double").alias("expected"), (o == e).alias("passed")))
    return reduce(DataFrame.unionByName, parts)


def reconcile_amounts(fact: DataFrame, payments: DataFrame, rentals: DataFrame, tol: float = 0.01) -> DataFrame:
    """Fact revenue against source payments that match a rental (within
    ``tol``), and the amount of payments that match no rental."""
    matched = F.col("_r").isNotNull()
    p = payments.select("rental_id", "amount").join(
        rentals.select("rental_id").distinct().withColumn("_r", F.lit(1)), "rental_id", "left")
    src = p.agg(F.sum(F.when(matched, F.col("amount"))).alias("src"),
                F.sum(F.when(~matched, F.col("amount"))).alias("orphan"))
    # Compare in exact decimals: a one-cent gap must not vanish in binary rounding.
    expected = src.select(F.coalesce(money("src"), F.lit(0).cast("decimal(18,2)"))).scalar()
    orphan = src.select(F.coalesce(money("orphan"), F.lit(0).cast("decimal(18,2)"))).scalar()
    observed = fact.agg(F.coalesce(money(F.sum("amount")), F.lit(0).cast("decimal(18,2)"))).scalar()
    tol_dec = F.lit(str(tol)).cast("decimal(18,4)")
    spark = fact.sparkSession
    rev = spark.range(1).select(F.lit("revenue").alias("check"), observed.cast("double").alias("observed"),
                                expected.cast("double").alias("expected"),
                                (F.abs(observed - expected) < tol_dec).alias("passed"))
    orph = spark.range(1).select(F.lit("payments_without_rental").alias("check"), orphan.cast("double").alias("observed"),
                                 F.lit(0.0).alias("expected"), (orphan == 0).alias("passed"))
    return rev.unionByName(orph)


def orphan_keys(fact: DataFrame, relationships: Sequence[tuple[str, str, DataFrame, bool]]) -> DataFrame:
    """Fact rows without a dimension row, per ``(check, column, parent,
    null_is_orphan)`` relationship, in one pass over the fact."""
    f = fact
    conds = []
    for i, (check, column, parent, null_is_orphan) in enumerate(relationships):
        ids = parent.select(F.col(column).alias(f"_p{i}")).distinct().withColumn(f"_hit{i}", F.lit(1))
        f = f.join(ids, F.col(column) == F.col(f"_p{i}"), "left")
        miss = F.col(f"_hit{i}").isNull()
        conds.append((check, miss if null_is_orphan else (miss & F.col(column).isNotNull())))
    return _verdicts(f, conds)


def date_coverage(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows whose rental or payment date key is not a calendar key.
    The calendar is bounded by its date range, so it is broadcast."""
    keys = F.broadcast(calendar.select("date_key").distinct())
    f = (fact.join(keys.withColumnsRenamed({"date_key": "_rk"}).withColumn("_r", F.lit(1)),
                   F.col("rental_date_key") == F.col("_rk"), "left")
         .join(keys.withColumnsRenamed({"date_key": "_pk"}).withColumn("_p", F.lit(1)),
               F.col("payment_date_key") == F.col("_pk"), "left"))
    return _verdicts(f, [("rental_date", F.col("_r").isNull()), ("payment_date", F.col("_p").isNull())])


def accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Count per value (null included); a value passes if accepted or null."""
    per = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("films"))
    return per.withColumn("accepted", F.col("value").isNull() | F.col("value").isin(*values))


def check_rules(rules: Sequence[tuple[str, DataFrame, Column]]) -> DataFrame:
    """``(check, frame, violation)`` rules; as in SQL CHECK, a null test passes."""
    parts = [_finish(df.agg(F.count_if(F.coalesce(cond, F.lit(False))).alias("observed"))
                     .withColumn("check", F.lit(name))) for name, df, cond in rules]
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(df: DataFrame, check: str, key: Column, counted: str) -> DataFrame:
    """Values of ``key`` held by more than one distinct ``counted`` value."""
    per = df.filter(key.isNotNull()).groupBy(key.alias("_k")).agg(F.count_distinct(counted).alias("occurrences"))
    return per.filter(F.col("occurrences") > 1).select(F.lit(check).alias("check"),
                                                        F.col("_k").cast("string").alias("key_value"), "occurrences")


def fact_profile(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count(F.lit(1)).alias("rows"), money(F.sum("amount")).alias("revenue"),
        F.avg("rental_duration_actual").alias("avg_actual_days"), F.sum("is_late").cast("long").alias("late_count"),
        F.count_if(F.col("is_returned") == 0).alias("open_count"))


def load_delta(tables: dict[str, DataFrame], keys: dict[str, Sequence[str]], cut) -> DataFrame:
    """Distinct keys before ``cut`` and overall, per table."""
    parts = []
    for name, df in tables.items():
        k = list(keys[name])
        before = F.count_distinct(F.when(F.col("extracted_at") < F.lit(cut), F.struct(*k)))
        per = df.agg(before.alias("before_rows"), F.count_distinct(*k).alias("after_rows"))
        parts.append(per.select(F.lit(name).alias("table_name"), "before_rows", "after_rows"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("delta", F.col("after_rows") - F.col("before_rows"))


def quality_scorecard(counts: DataFrame, amounts: DataFrame, orphans: DataFrame, coverage: DataFrame) -> DataFrame:
    """Six verdicts: three counts, revenue, customer orphans, date coverage."""
    pick = counts.select("check", "passed")
    rev = amounts.filter(F.col("check") == "revenue").select("check", "passed")
    cust = orphans.filter(F.col("check") == "customer").select(F.lit("customer_orphans").alias("check"), "passed")
    cov = coverage.agg(F.bool_and("passed").alias("passed")).select(F.lit("date_coverage").alias("check"), "passed")
    return pick.unionByName(rev).unionByName(cust).unionByName(cov)


# --- jobs ------------------------------------------------------------------------

def _raw_tables(raw: RawLayer) -> dict[str, DataFrame]:
    return {name: raw.images(name) for name in RAW_KEYS}


def run_table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_census(_raw_tables(RawLayer(spark, data_dir)), RAW_KEYS)


# Expected distinct-key counts: (check, table, operator, value).
ROW_COUNT_RULES = [
    ("store_count", "hrm_store", "=", 25),
    ("staff_count", "hrm_staff", "=", 25 * 3),
    ("category_count", "inv_category", "=", 16),
    ("customers", "crm_customer", ">", 0),
    ("rentals", "sales_rental", ">", 0),
]


def run_expect_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return expect_row_counts(_raw_tables(RawLayer(spark, data_dir)), RAW_KEYS, ROW_COUNT_RULES)


def _reconcile_counts(raw: RawLayer, star: Star) -> DataFrame:
    cust = D.load_dim_customer(raw, with_tiers=False).filter(F.col("is_current"))
    prod = D.load_dim_product(raw).filter(F.col("is_current"))
    return compare_counts([
        ("rentals", star.fact, raw.images("sales_rental").select("rental_id").distinct()),
        ("customers", cust, raw.images("crm_customer").select("customer_id").distinct()),
        ("films", prod, raw.images("inv_film").select("film_id").distinct()),
    ])


def run_reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return _reconcile_counts(raw, Star(raw))


def run_reconcile_amounts(spark: SparkSession, data_dir: str, tol: float = 0.01) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return reconcile_amounts(Star(raw).fact, raw.current("sales_payment"), raw.current("sales_rental"), tol)


def _orphans(raw: RawLayer, star: Star) -> DataFrame:
    return orphan_keys(star.fact, [
        ("customer", "customer_id", raw.current("crm_customer"), False),
        ("product", "film_id", raw.current("inv_film"), True),
        ("store", "store_id", raw.current("hrm_store"), True),
        ("staff", "staff_id", raw.current("hrm_staff"), False),
    ])


def run_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return _orphans(raw, Star(raw))


def run_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_coverage(Star.open(spark, data_dir).fact, build_calendar(spark))


def run_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_values(RawLayer(spark, data_dir).current("inv_film"), "rating", ACCEPTED_RATINGS)


def run_check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    pays, cust, rent = raw.current("sales_payment"), raw.current("crm_customer"), raw.current("sales_rental")
    return check_rules([
        ("payment_amount_non_negative", pays, F.col("amount") < 0),
        ("customer_email_pattern", cust, ~F.col("email").rlike(EMAIL_PATTERN)),
        ("customer_first_name_not_blank", cust, F.trim(F.col("first_name")) == ""),
        ("rental_return_after_start", rent, F.col("return_date") < F.col("rental_date")),
    ])


def run_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    films = duplicate_keys(raw.current("inv_film_category"), "film_category.film_id", F.col("film_id"), "category_id")
    emails = duplicate_keys(raw.current("crm_customer"), "customer.email", F.lower(F.trim(F.col("email"))),
                            "customer_id")
    return films.unionByName(emails)


def run_scd_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    dim = D.load_dim_customer(raw, with_tiers=False)
    geo = geography(raw.current("geo_address"), raw.current("geo_city"), raw.current("geo_country"))
    images = raw.images("crm_customer").join(geo.select("address_id", "city", "country"), "address_id", "left")
    return _scd_integrity(dim, images, "customer_id", ["city", "country"])


def run_fact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_profile(Star.open(spark, data_dir).fact)


def run_load_delta(spark: SparkSession, data_dir: str, cut="2023-01-01") -> DataFrame:
    return load_delta(_raw_tables(RawLayer(spark, data_dir)), RAW_KEYS, cut)


def run_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    star = Star(raw)
    return quality_scorecard(
        _reconcile_counts(raw, star),
        reconcile_amounts(star.fact, raw.current("sales_payment"), raw.current("sales_rental")),
        _orphans(raw, star),
        date_coverage(star.fact, build_calendar(spark)),
    )


__all__ = ["state_as_of"]
