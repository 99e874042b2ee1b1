"""Column-expression building blocks shared by the operators."""

from linemill.functions.checks import apply_on_error, check_on_error, evaluate_once
from linemill.functions.numbers import canonical_long_literal, parse_int, parse_integer, parse_long, parse_long_field
from linemill.functions.text import (
    base_name,
    body_lines,
    drop_final_cr,
    drop_trailing_spaces,
    is_blank,
    strip_controls,
    tokens,
)

__all__ = [
    "apply_on_error",
    "base_name",
    "body_lines",
    "canonical_long_literal",
    "check_on_error",
    "drop_final_cr",
    "evaluate_once",
    "drop_trailing_spaces",
    "is_blank",
    "parse_int",
    "parse_integer",
    "parse_long",
    "parse_long_field",
    "strip_controls",
    "tokens",
]
