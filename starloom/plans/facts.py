"""The rental fact: payments per rental, measures, key lookups, variants.

The fact grain is one rental.  A rental's payments are summed first (split
payments give one row), unpaid rentals are kept with amount 0, and a rental
whose copy is unknown keeps its row with null film and store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import MONEY, date_key, money

UNKNOWN_KEY = -1

FACT_COLUMNS = [
    "rental_id", "rental_date_key", "return_date_key", "payment_date_key", "customer_id", "film_id",
    "store_id", "staff_id", "amount", "rental_duration_expected", "rental_duration_actual", "late_days",
    "is_late", "is_returned", "replacement_cost",
]


def payments_per_rental(payments: DataFrame) -> DataFrame:
    """Summed amount, earliest payment date and payment count per rental id.

    Payments without a rental are left out.  The sum is partial-aggregated
    map-side, so a rental (or customer) with many payments is not a hot key.
    """
    return (
        payments.filter(F.col("rental_id").isNotNull())
        .groupBy("rental_id")
        .agg(
            money(F.sum("amount")).alias("amount"),
            F.min("payment_date").alias("first_payment_date"),
            F.count(F.lit(1)).alias("payment_count"),
        )
    )


def copy_lookup(copies: DataFrame, films: DataFrame) -> DataFrame:
    """Copy to film and store, with the film's contract terms.

    Joining copies to films first keeps the big rental side to one join, on
    ``inventory_id``, whose rows are spread evenly (a copy is one physical
    disc) even when a few films are very popular.
    """
    return copies.select("inventory_id", "film_id", "store_id").join(
        films.select("film_id", "rental_duration", "replacement_cost", "rental_rate", "title"),
        "film_id", "left",
    )


def rental_measures(rentals: DataFrame, paid: DataFrame, copies: DataFrame,
                    missing_date_key: int | None = UNKNOWN_KEY, zero_late_when_open: bool = False) -> DataFrame:
    """One row per rental with date keys and measures (natural ids).

    ``copies`` comes from :func:`copy_lookup`.  Date keys of a missing return
    or payment are ``missing_date_key`` (-1, or None for the ELT form).
    ``actual`` counts midnights crossed and may be negative.
    """
    r = rentals.select("rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id")
    joined = r.join(paid, "rental_id", "left").join(copies, "inventory_id", "left")
    returned = F.col("return_date").isNotNull()
    actual = F.when(returned, F.datediff(F.to_date("return_date"), F.to_date("rental_date")))
    expected = F.col("rental_duration")
    missing = F.lit(missing_date_key).cast("int")
    late_open = F.lit(0) if zero_late_when_open else F.lit(None)
    return joined.select(
        "rental_id",
        "rental_date",
        "return_date",
        F.col("first_payment_date").alias("payment_date"),
        date_key("rental_date").alias("rental_date_key"),
        F.coalesce(date_key("return_date"), missing).alias("return_date_key"),
        F.coalesce(date_key("first_payment_date"), missing).alias("payment_date_key"),
        "customer_id",
        "inventory_id",
        "film_id",
        "store_id",
        "staff_id",
        F.coalesce(F.col("amount"), F.lit(0).cast(MONEY)).cast(MONEY).alias("amount"),
        expected.cast("int").alias("rental_duration_expected"),
        actual.cast("int").alias("rental_duration_actual"),
        F.when(returned, F.greatest(F.lit(0), actual - expected)).otherwise(late_open).cast("int").alias("late_days"),
        F.when(returned & (actual > expected), 1).otherwise(0).cast("int").alias("is_late"),
        F.when(returned, 1).otherwise(0).cast("int").alias("is_returned"),
        F.col("replacement_cost").cast(MONEY).alias("replacement_cost"),
    )


def rental_fact(rentals: DataFrame, payments: DataFrame, copies: DataFrame, films: DataFrame,
                missing_date_key: int | None = UNKNOWN_KEY) -> DataFrame:
    """The rental fact with natural ids from current source images."""
    return rental_measures(rentals, payments_per_rental(payments), copy_lookup(copies, films), missing_date_key)


def payment_grain_fact(rentals: DataFrame, payments: DataFrame, copies: DataFrame, films: DataFrame) -> DataFrame:
    """The older row-per-payment form: each payment of an existing rental,
    with the rental's measures but the payment's own amount and date key."""
    base = rental_fact(rentals, payments, copies, films).drop("amount", "payment_date_key", "payment_date")
    pays = payments.filter(F.col("rental_id").isNotNull()).select(
        "payment_id", "rental_id", F.col("amount").cast(MONEY).alias("amount"),
        date_key("payment_date").alias("payment_date_key"),
    )
    out = pays.join(base, "rental_id", "inner")
    return out.select("payment_id", *FACT_COLUMNS)


def lookup_current_keys(fact: DataFrame, dims: dict[str, tuple[DataFrame, str, str]],
                        on_miss: str = "unknown") -> DataFrame:
    """Swap natural ids for the current surrogate keys of each dimension.

    ``dims`` maps an output key column to ``(dimension, natural id, key col)``.
    ``on_miss``: ``"unknown"`` gives -1, ``"drop"`` drops the row, ``"reject"``
    keeps only rows with a miss (for a reject table).
    """
    out = fact
    missed = F.lit(False)
    for key_col, (dim, natural, dim_key) in dims.items():
        cur = dim.filter(F.col("is_current")).select(F.col(natural).alias(f"_nk_{key_col}"), F.col(dim_key).alias(key_col))
        out = out.join(cur, F.col(natural) == F.col(f"_nk_{key_col}"), "left").drop(f"_nk_{key_col}")
        missed = missed | F.col(key_col).isNull()
    if on_miss == "drop":
        out = out.filter(~missed)
    elif on_miss == "reject":
        out = out.filter(missed)
    elif on_miss != "unknown":
        raise ValueError(f"unknown on_miss {on_miss!r}")
    for key_col in dims:
        out = out.withColumn(key_col, F.coalesce(F.col(key_col), F.lit(UNKNOWN_KEY).cast("long")))
    return out


def lookup_keys_as_of(events: DataFrame, dim: DataFrame, natural: str, event_time: str,
                      columns: list[str]) -> DataFrame:
    """For each event, the dimension version valid at its time.

    Valid means ``effective_date <= date(event_time) < expiry_date`` (an open
    expiry is infinite).  An event older than the first version takes the
    first version.  The join is an equi-join on the natural id with a range
    residual: versions per id are few, so it does not multiply rows.
    """
    v = dim.select(
        F.col(natural).alias("_v_id"), "effective_date", "expiry_date", *columns,
        F.min("effective_date").over(Window.partitionBy(natural)).alias("_first_eff"),
    )
    d = F.to_date(F.col(event_time))
    cond = (
        (F.col(natural) == F.col("_v_id"))
        & ((F.col("effective_date") <= d) | (F.col("effective_date") == F.col("_first_eff")))
        & (F.col("expiry_date").isNull() | (d < F.col("expiry_date")))
    )
    return events.join(v, cond, "left").drop("_v_id", "_first_eff")


def coverage_fact(copies: DataFrame, films: DataFrame, start: str, end: str, every: str = "month") -> DataFrame:
    """Factless coverage: each (film, store) stocked, on each snapshot date.

    The distinct stocked pairs are computed once and the snapshot dates are
    generated per row with ``explode(sequence(...))`` -- no join at all, and
    the date list is bounded by the arguments.
    """
    pairs = copies.join(films.select("film_id"), "film_id", "left_semi").select("film_id", "store_id").distinct()
    step = F.expr("interval 1 month") if every == "month" else F.expr("interval 1 day")
    first = F.to_date(F.lit(start))
    if every == "month":
        first = F.trunc(first, "month")
    dates = F.explode(F.sequence(first, F.to_date(F.lit(end)), step))
    return pairs.select(dates.alias("d"), "film_id", "store_id").select(
        date_key("d").alias("date_key"), "film_id", "store_id"
    )
