"""Small column expressions used across the warehouse.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Cast to the warehouse money type, decimal(18,2)."""
    return col(c).cast(MONEY)


def round_money(c: str | Column) -> Column:
    """Round half up to cents, as decimal(18,2)."""
    return F.round(col(c), 2).cast(MONEY)


def date_key(c: str | Column) -> Column:
    """``yyyyMMdd`` integer key of a date or timestamp."""
    c = col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """``100 * num / den`` rounded to ``scale`` places; null on a zero denominator."""
    return F.round(F.try_divide(F.lit(100.0) * col(num).cast("double"), col(den).cast("double")), scale)


def differs(cols: Sequence[str], left: str, right: str) -> Column:
    """True when any listed column differs null-safely between two aliases."""
    tests = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]
    return reduce(lambda a, b: a | b, tests) if tests else F.lit(False)


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """``first || ' ' || last``; null when either part is null, as SQL does."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def wall_time(moment) -> Column:
    """A moment as the clock showed it, the same in every session's time zone."""
    return F.lit(str(moment)).cast("timestamp_ntz")


def in_days(column: str, first, last) -> Column:
    """``column`` falls on the days from ``first`` to ``last`` (both included):
    a half-open range on the bare column, which scans can prune by."""
    after = dt.date.fromisoformat(str(last)) + dt.timedelta(days=1)
    return (F.col(column) >= wall_time(first)) & (F.col(column) < wall_time(after))


def in_years(column: str, years) -> Column:
    """``column`` falls in the years from the smallest to the largest of ``years``."""
    return in_days(column, f"{min(years)}-01-01", f"{max(years)}-12-31")
