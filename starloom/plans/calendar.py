"""The calendar dimension and its role-playing copies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, StringType

from starloom.functions.columns import date_key

# Special days flagged in the calendar: month-day and label, in calendar order.
SPECIAL_DAYS: list[tuple[str, str]] = [
    ("01-01", "New Year's Day"),
    ("04-30", "Reunification Day"),
    ("05-01", "International Labour Day"),
    ("09-02", "National Day"),
    ("11-24", "Vietnamese Culture Day"),
    ("12-25", "Christmas Day"),
]

CALENDAR_COLUMNS = [
    "date_key", "date", "day_of_week", "day_name", "day_of_month", "day_of_year", "week_of_year",
    "month_of_year", "month_name", "quarter_of_year", "year", "is_weekend", "is_special_day", "special_day",
]

UNKNOWN_DATE_KEY = -1


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _week(d: Column, week_rule: str) -> Column:
    if week_rule == "iso":
        return F.weekofyear(d)
    if week_rule == "sunday":
        # Week 1 holds January 1st; weeks start on Sunday.
        jan1 = F.make_date(F.year(d), F.lit(1), F.lit(1))
        return (F.floor((F.dayofyear(d) - 1 + F.dayofweek(jan1) - 1) / 7) + 1).cast("int")
    raise ValueError(f"unknown week rule {week_rule!r}")


def build_calendar(spark: SparkSession, start="2000-01-01", end="2030-12-31",
                   special_days: list[tuple[str, str]] | None = None, week_rule: str = "iso",
                   with_unknown: bool = True) -> DataFrame:
    """One row per day from ``start`` to ``end``, plus the unknown member -1.

    Days come from ``spark.range`` (no row loop); the row count is set by the
    arguments alone, so the calendar is a bounded table that may be broadcast.
    """
    first, last = _as_date(start), _as_date(end)
    days = (last - first).days + 1
    special = special_days if special_days is not None else SPECIAL_DAYS
    d = F.col("date")
    label: Column = F.lit(None).cast(StringType())
    for md, name in reversed(special):
        label = F.when(F.date_format(d, "MM-dd") == md, F.lit(name)).otherwise(label)
    cal = (
        spark.range(0, days, numPartitions=1)
        .select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
        .select(
            date_key(d).alias("date_key"),
            d,
            F.dayofweek(d).alias("day_of_week"),
            F.date_format(d, "EEEE").alias("day_name"),
            F.dayofmonth(d).alias("day_of_month"),
            F.dayofyear(d).alias("day_of_year"),
            _week(d, week_rule).alias("week_of_year"),
            F.month(d).alias("month_of_year"),
            F.date_format(d, "MMMM").alias("month_name"),
            F.quarter(d).alias("quarter_of_year"),
            F.year(d).alias("year"),
            F.dayofweek(d).isin(1, 7).alias("is_weekend"),
            label.isNotNull().alias("is_special_day"),
            label.alias("special_day"),
        )
    )
    return add_unknown_member(cal) if with_unknown else cal


def mark_special_days(calendar: DataFrame, days: DataFrame) -> DataFrame:
    """Flag and name special days from a ``(month_day 'MM-dd', name)`` table.

    The day list is tiny and bounded (one row per special date of a year),
    so it is broadcast to the calendar.
    """
    marked = calendar.drop("is_special_day", "special_day").join(
        F.broadcast(days.select(F.col("month_day").alias("_md"), F.col("name").alias("special_day"))),
        F.date_format(F.col("date"), "MM-dd") == F.col("_md"), "left").drop("_md")
    return marked.withColumn("is_special_day", F.col("special_day").isNotNull()).select(*CALENDAR_COLUMNS)


def unknown_date_row(spark: SparkSession) -> DataFrame:
    """The member -1 ("no date"): date and attributes null, flags false."""
    cols = [
        F.lit(UNKNOWN_DATE_KEY).cast(IntegerType()).alias("date_key"),
        F.lit(None).cast(DateType()).alias("date"),
        *[F.lit(None).cast(IntegerType()).alias(c) if c not in ("day_name", "month_name")
          else F.lit(None).cast(StringType()).alias(c)
          for c in CALENDAR_COLUMNS[2:11]],
        F.lit(False).cast(BooleanType()).alias("is_weekend"),
        F.lit(False).cast(BooleanType()).alias("is_special_day"),
        F.lit(None).cast(StringType()).alias("special_day"),
    ]
    return spark.range(1).select(*cols)


def add_unknown_member(calendar: DataFrame) -> DataFrame:
    """Ensure member -1 exists exactly once (inserted only when missing)."""
    member = unknown_date_row(calendar.sparkSession)
    missing = member.join(calendar.select("date_key"), "date_key", "left_anti")
    return calendar.unionByName(missing)


def role_playing_calendar(calendar: DataFrame, role: str = "rental",
                          columns: list[str] | None = None) -> DataFrame:
    """The calendar with every column prefixed ``<role>_``, values unchanged."""
    if role not in ("rental", "return", "payment"):
        raise ValueError(f"unknown role {role!r}")
    cols = columns or [
        "date_key", "date", "day_of_week", "day_name", "week_of_year", "month_of_year",
        "month_name", "quarter_of_year", "year", "is_weekend",
    ]
    return calendar.select(*[F.col(c).alias(f"{role}_{c}") for c in cols])


def calendar_profile(calendar: DataFrame) -> DataFrame:
    """Total, sentinel, ordinary and special rows; first and last real date."""
    k = F.col("date_key")
    return calendar.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(k == UNKNOWN_DATE_KEY).alias("sentinel_rows"),
        F.count_if(k > 0).alias("ordinary_rows"),
        F.count_if(F.col("is_special_day")).alias("special_rows"),
        F.min(F.when(k > 0, F.col("date"))).alias("first_date"),
        F.max(F.when(k > 0, F.col("date"))).alias("last_date"),
    )
