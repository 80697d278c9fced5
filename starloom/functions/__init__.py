"""Column helpers shared by the warehouse jobs."""

from starloom.functions.columns import (
    MONEY,
    date_key,
    differs,
    money,
    pct,
    ratio,
    round_money,
)

__all__ = ["MONEY", "date_key", "differs", "money", "pct", "ratio", "round_money"]
