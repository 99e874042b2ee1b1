"""Strict integer parsing as column expressions.

A valid integer is an optional '+' or '-' followed by ASCII digits whose value
fits the target type. Anything else (decimals, exponents, inner spaces,
non-ASCII digits, out-of-range values) is malformed. ``try_cast`` gives NULL on
overflow, and the regular expression rejects everything Spark's cast would
otherwise tolerate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.functions.text import col_of, strip_controls

SIGNED_DIGITS = "^[+-]?[0-9]+\\z"


def parse_integer(c: str | Column, type_name: str = "bigint") -> Column:
    """The parsed value, or NULL when the text is not a valid integer.

    The pattern decides what is an integer and ``try_cast`` whether it fits;
    the cast alone would also accept control characters at both ends.
    """
    text = col_of(c)
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast(type_name))


def parse_long(c: str | Column) -> Column:
    return parse_integer(c, "bigint")


def parse_long_field(c: str | Column) -> Column:
    """``parse_long`` of a field that may have characters at or below U+0020 at its ends; most have none and skip the stripping."""
    text = col_of(c)
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("bigint")).otherwise(parse_long(strip_controls(text)))


def parse_int(c: str | Column) -> Column:
    return parse_integer(c, "int")


def canonical_long_literal(text: str) -> int | None:
    """The integer whose decimal form is exactly ``text``, else None.

    '7' gives 7 and '-12' gives -12; '007', ' 7', '+7' and '-0' give None,
    because no 64-bit integer is written that way.
    """
    try:
        value = int(text, 10)
    except (TypeError, ValueError):
        return None
    if str(value) != text or not (-(2**63) <= value < 2**63):
        return None
    return value
