"""Dates that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.functions.text import col_of

MICROS_A_DAY = 86_400_000_000


def utc_day(timestamp: str | Column) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(timestamp)) / F.lit(MICROS_A_DAY)).cast("int"))
