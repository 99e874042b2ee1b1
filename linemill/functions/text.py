"""Column expressions for raw text lines.

Every helper returns a ``Column`` built from Spark built-ins, so the work stays
inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what "strip" removes at both ends of a field.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Token separators: space, tab, LF, CR and form feed (U+000B and U+00A0 are
# ordinary token characters).
TOKEN_SEPARATORS = " \t\n\r\f"
TOKEN_PATTERN = "[^" + TOKEN_SEPARATORS + "]+"
SEPARATOR_RUN_PATTERN = "[" + TOKEN_SEPARATORS + "]+"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c: str | Column) -> Column:
    """Remove characters at or below U+0020 from both ends."""
    return F.trim(col_of(c), F.lit(CONTROL_AND_SPACE))


def drop_final_cr(c: str | Column) -> Column:
    """Remove one carriage return at the very end, if present."""
    return F.regexp_replace(col_of(c), F.lit("\r\\z"), F.lit(""))


def drop_trailing_spaces(c: str | Column) -> Column:
    """Remove trailing U+0020 spaces only."""
    return F.regexp_replace(col_of(c), F.lit(" +\\z"), F.lit(""))


def base_name(path: str | Column) -> Column:
    """Text after the last '/' of a path (the whole path if it has none)."""
    return F.substring_index(col_of(path), "/", -1)


def tokens(c: str | Column) -> Column:
    """Array of the maximal runs of non-separator characters; NULL stays NULL."""
    parts = F.split(col_of(c), F.lit(SEPARATOR_RUN_PATTERN))
    return F.filter(parts, lambda t: t != F.lit(""))


def is_blank(c: str | Column) -> Column:
    """True when nothing but characters at or below U+0020 is left."""
    return strip_controls(c) == F.lit("")


def body_lines(body: str | Column) -> Column:
    """Split a file body into lines.

    Lines end at LF; a CR right before an LF is removed; a final LF closes the
    last line instead of opening an empty one, and an empty body has no lines.
    A file without a final newline still yields its last line whole.
    """
    b = col_of(body)
    parts = F.split(b, F.lit("\r?\n"))
    closed = b.endswith("\n") | (b == F.lit(""))
    return F.when(closed, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
