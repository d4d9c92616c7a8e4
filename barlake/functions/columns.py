"""Scalar column helpers.

Literals for dates and zoneless timestamps are built from ISO strings so they never depend on the
session or Python time zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.settings import EXCHANGE_SUFFIX

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(value: date | str) -> Column:
    """A DATE literal."""
    text = value.isoformat() if isinstance(value, date) else str(value)
    return F.lit(text[:10]).cast("date")


def ntz_lit(value: date | datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal (wall-clock time without zone)."""
    if isinstance(value, datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def strip_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.btrim(_col(c), F.lit(" "))


def symbol_to_ticker(c, suffix: str = EXCHANGE_SUFFIX) -> Column:
    """Remove every literal occurrence of the exchange suffix (case-sensitive, not a regex)."""
    return F.replace(_col(c), F.lit(suffix), F.lit(""))


def is_number(c) -> Column:
    """True for a non-NULL, non-NaN double."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def round_half_up(c, places: int) -> Column:
    """Round half away from zero (Spark's ``round``, not banker's ``bround``)."""
    return F.round(_col(c), places)


def utc_date(c) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(c))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_wall_clock(c) -> Column:
    """An instant as a zoneless UTC wall-clock timestamp, whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), ntz_lit("1970-01-01 00:00:00"))
