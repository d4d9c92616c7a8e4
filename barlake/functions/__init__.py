"""Column expressions shared by the operators. All are built-in Spark functions (JVM side)."""

from barlake.functions.columns import (
    date_lit,
    is_number,
    ntz_lit,
    round_half_up,
    strip_spaces,
    symbol_to_ticker,
    utc_date,
    utc_wall_clock,
)

__all__ = [
    "date_lit",
    "is_number",
    "ntz_lit",
    "round_half_up",
    "strip_spaces",
    "symbol_to_ticker",
    "utc_date",
    "utc_wall_clock",
]
