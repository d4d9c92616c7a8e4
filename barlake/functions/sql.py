"""Fragments for the reference SQL statements (DuckDB dialect) that sit beside the operators."""

from __future__ import annotations


def round_half_up_sql(expr: str, places: int) -> str:
    """Round half away from zero on the value's shortest decimal form, as Spark's ``round`` does.

    Plain ``round`` on a double rounds its binary value (1.005 becomes 1.0); going through the
    decimal text gives 1.01, and never yields a negative zero.
    """
    return (
        f"(CASE WHEN isnan({expr}) OR isinf({expr}) THEN {expr} "
        f"ELSE CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), {places}) AS DOUBLE) END)"
    )
