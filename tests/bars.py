"""Small bar tables built inside the tests."""

from __future__ import annotations

import contextlib
import io
from datetime import date, datetime, timedelta

from barlake.schema import BRONZE_SCHEMA, RAW_SCHEMA

RUN = datetime(2027, 1, 1)


def bronze_frame(spark, closes, ticker="AAA", start=date(2024, 1, 1), sector="Materials"):
    rows = [
        (ticker, start + timedelta(days=i), c, c, c, c, 100, sector, RUN, "bronze_ingest_v1")
        for i, c in enumerate(closes)
    ]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def raw_frame(spark, rows):
    """rows: dicts with any of the raw columns; Date may be a date or datetime."""
    out = []
    for r in rows:
        d = r.get("Date", datetime(2024, 1, 2))
        if not isinstance(d, datetime):
            d = datetime(d.year, d.month, d.day)
        out.append((d, r.get("Open"), r.get("High"), r.get("Low"), r.get("Close"), r.get("Volume"),
                    r.get("ticker", "AAA"), r.get("sector", "Materials")))
    return spark.createDataFrame(out, RAW_SCHEMA)


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def plan_nodes(df, name: str) -> int:
    """How many physical operators called ``name`` the formatted plan lists."""
    import re

    return len(re.findall(rf"^\(\d+\) {re.escape(name)}\b", plan_text(df), flags=re.M))
