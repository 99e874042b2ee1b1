"""Parsing of delimited lines into typed records, and record lookups.

Each loader is a narrow transformation (no shuffle). It works on any DataFrame
with a string line column, so the same code reads text files (see
``linemill.sources.lines``) and tables that hold lines. Loaders fail the job on
the first malformed row unless ``on_error="drop"``; each has a ``*_rejects``
companion that lists exactly the rows the loader would leave out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions import (
    apply_on_error,
    canonical_long_literal,
    drop_final_cr,
    drop_trailing_spaces,
    evaluate_once,
    parse_int,
    parse_long,
    parse_long_field,
    strip_controls,
)

LINE_KEEP = ("file_path", "line_no")


def _keep(df: DataFrame, keep: Sequence[str]) -> list[str]:
    return [c for c in keep if c in df.columns]


# ---------------------------------------------------------------- numbers
#
# Each loader computes its fields once per row (``evaluate_once``), then
# filters on them, so the parsing expressions are never evaluated twice.


def load_numbers(lines: DataFrame, line_col: str = "line", on_error: str = "fail", keep: Sequence[str] = LINE_KEEP) -> DataFrame:
    """One signed 64-bit ``value`` per non-blank line.

    Lines are stripped of characters at or below U+0020; blank lines are
    skipped; '+12' is 12 and '007' is 7.
    """
    kept = _keep(lines, keep)
    stripped = strip_controls(F.col(line_col))
    fields = evaluate_once(lines, [*kept, line_col], {"_text": stripped})
    present = fields.filter(F.col("_text") != F.lit(""))
    parsed = present.select(*kept, line_col, parse_long(F.col("_text")).alias("value"))
    checked = apply_on_error(parsed, F.col("value").isNull(), on_error, "number line", F.col(line_col))
    return checked.select(*kept, "value")


def number_line_rejects(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = LINE_KEEP) -> DataFrame:
    """Non-blank lines that are not a valid signed 64-bit integer, as stored."""
    kept = _keep(lines, keep)
    fields = evaluate_once(lines, [*kept, line_col], {"_text": strip_controls(F.col(line_col))})
    bad = (F.col("_text") != F.lit("")) & parse_long(F.col("_text")).isNull()
    return fields.filter(bad).select(*kept, line_col)


# ------------------------------------------------------------------ pairs


def _parsed_pairs(lines: DataFrame, line_col: str, keep: Sequence[str], type_name: str) -> DataFrame:
    kept = [*_keep(lines, keep), line_col]
    parts = F.split(F.coalesce(F.col(line_col), F.lit("")), F.lit(","), 3)
    texts = evaluate_once(lines, kept, {"_k": F.get(parts, 0), "_v": F.get(parts, 1)})
    values = {name: parse_long_field(f"_{name}") for name in ("k", "v")}
    return evaluate_once(texts, kept, {name: value.try_cast("int") if type_name == "int" else value for name, value in values.items()})


def _pair_malformed() -> Column:
    return F.col("k").isNull() | F.col("v").isNull()


def load_pairs(
    lines: DataFrame,
    line_col: str = "line",
    on_error: str = "fail",
    keep: Sequence[str] = LINE_KEEP,
    type_name: str = "bigint",
) -> DataFrame:
    """``k,v`` lines to two integers; fields are stripped, extra fields ignored.

    With ``type_name="int"`` pairs outside signed 32 bits are malformed too.
    """
    parsed = _parsed_pairs(lines, line_col, keep, type_name)
    checked = apply_on_error(parsed, _pair_malformed(), on_error, "pair line", F.col(line_col))
    return checked.select(*_keep(lines, keep), "k", "v")


def pair_line_rejects(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = LINE_KEEP) -> DataFrame:
    parsed = _parsed_pairs(lines, line_col, keep, "bigint")
    return parsed.filter(_pair_malformed()).select(*_keep(lines, keep), line_col)


# ------------------------------------------------------------ fact lines


def _fact_fields(line: Column) -> dict[str, Column]:
    """``name`` and ``id``: the id is the last space-separated piece."""
    text = drop_trailing_spaces(drop_final_cr(line))
    id_text = F.substring_index(text, " ", -1)
    has_space = F.instr(text, " ") > 0
    name = F.when(has_space, F.substring(text, F.lit(1), F.length(text) - F.length(id_text) - 1)).otherwise(F.lit(""))
    return {"name": name, "id": parse_int(id_text)}


def _parsed_facts(lines: DataFrame, line_col: str, keep: Sequence[str]) -> DataFrame:
    return evaluate_once(lines, [*_keep(lines, keep), line_col], _fact_fields(F.col(line_col)))


def extract_trailing_key(lines: DataFrame, line_col: str = "line", on_error: str = "fail", keep: Sequence[str] = LINE_KEEP) -> DataFrame:
    """Split 'multi word name 12' into ``name`` and the 32-bit integer ``id``.

    One final CR and then trailing spaces are dropped first; a line without a
    space is a lone id with an empty name; '007' is 7.
    """
    parsed = _parsed_facts(lines, line_col, keep)
    checked = apply_on_error(parsed, F.col("id").isNull(), on_error, "fact line", F.col(line_col))
    return checked.select(*_keep(lines, keep), "name", "id")


def fact_line_rejects(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = LINE_KEEP) -> DataFrame:
    parsed = _parsed_facts(lines, line_col, keep)
    return parsed.filter(F.col("id").isNull()).select(*_keep(lines, keep), line_col)


# ------------------------------------------------------- dimension lines


def _address_fields(line: Column) -> dict[str, Column]:
    """``id`` (text before the first space) and ``place`` (the rest, stripped)."""
    text = F.coalesce(line, F.lit(""))
    first_space = F.instr(text, " ")
    key = F.when(first_space > 0, parse_int(F.substring_index(text, " ", 1)))
    place = strip_controls(F.substring(text, first_space + 1, F.lit(2147483647)))
    return {"id": key, "place": place}


def _address_malformed() -> Column:
    return F.col("id").isNull() | (F.col("place") == F.lit(""))


def _parsed_addresses(lines: DataFrame, line_col: str, keep: Sequence[str]) -> DataFrame:
    return evaluate_once(lines, [*_keep(lines, keep), line_col], _address_fields(F.col(line_col)))


def parse_addresses(lines: DataFrame, line_col: str = "line", on_error: str = "fail", keep: Sequence[str] = ("line_no",)) -> DataFrame:
    """'<id> <place name>' lines to ``id INT`` and ``place``; names keep inner spaces."""
    parsed = _parsed_addresses(lines, line_col, keep)
    checked = apply_on_error(parsed, _address_malformed(), on_error, "dimension line", F.col(line_col))
    return checked.select(*_keep(lines, keep), "id", "place")


def address_line_rejects(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ("line_no",)) -> DataFrame:
    parsed = _parsed_addresses(lines, line_col, keep)
    return parsed.filter(_address_malformed()).select(*_keep(lines, keep), line_col)


# --------------------------------------------------------------- contacts


def _contact_parts(lines: DataFrame, line_col: str, keep: Sequence[str]) -> DataFrame:
    parts = F.split(drop_final_cr(F.coalesce(F.col(line_col), F.lit(""))), F.lit(","))
    return evaluate_once(lines, [*_keep(lines, keep), line_col], {"_parts": parts})


def project_fields(
    lines: DataFrame,
    key_index: int,
    template: str,
    indexes: Sequence[int],
    line_col: str = "line",
    sep: str = ",",
    min_fields: int | None = None,
    on_error: str = "fail",
    key_name: str = "key",
    value_name: str = "value",
) -> DataFrame:
    """``(key, value)`` from delimited lines: field ``key_index`` and a formatted value.

    ``template`` is a ``format_string`` pattern filled with the fields at
    ``indexes`` (0-based, untrimmed), for example ``"Name:%s, Tel:%s"`` with
    ``(1, 4)``. One final CR is dropped before splitting on every ``sep``;
    lines with fewer than ``min_fields`` fields (default: enough for every
    index) are malformed.
    """
    needed = min_fields if min_fields is not None else max([key_index, *indexes]) + 1
    parts = F.split(drop_final_cr(F.coalesce(F.col(line_col), F.lit(""))), F.lit(_literal_pattern(sep)))
    parsed = evaluate_once(lines, [line_col], {"_parts": parts})
    checked = apply_on_error(parsed, F.size("_parts") < F.lit(needed), on_error, "delimited line", F.col(line_col))
    fields = F.col("_parts")
    value = F.format_string(template, *[F.get(fields, i) for i in indexes])
    return checked.select(F.get(fields, key_index).alias(key_name), value.alias(value_name))


def _literal_pattern(sep: str) -> str:
    """A regular expression matching ``sep`` literally."""
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def project_contacts(
    lines: DataFrame,
    line_col: str = "line",
    on_error: str = "fail",
    key_index: int = 3,
    name_index: int = 1,
    tel_index: int = 4,
    min_fields: int = 5,
) -> DataFrame:
    """Comma-separated contact lines to ``city`` and 'Name:<name>, Tel:<tel>'.

    Fields are 0-based and untrimmed; a comma inside a name shifts the later
    fields, as written; lines with fewer than ``min_fields`` fields are malformed.
    """
    return project_fields(lines, key_index, "Name:%s, Tel:%s", (name_index, tel_index), line_col=line_col,
                          min_fields=min_fields, on_error=on_error, key_name="city")


def contact_line_rejects(lines: DataFrame, line_col: str = "line", min_fields: int = 5, keep: Sequence[str] = LINE_KEEP) -> DataFrame:
    parsed = _contact_parts(lines, line_col, keep)
    return parsed.filter(F.size("_parts") < F.lit(min_fields)).select(*_keep(lines, keep), line_col)


# ---------------------------------------------------------------- lookups


def _source_matches(value: Column, source: str) -> Column:
    # The substring test is a cheap necessary condition evaluated first.
    third = F.get(F.split(value, F.lit("#")), 2)
    return value.contains("#" + source) & F.coalesce(third == F.lit(source), F.lit(False))


def _key_matches(key: Column, key_text: str) -> Column:
    # Compare against the literal converted once on the driver, so the filter
    # is a plain equality that reaches the Parquet scan.
    value = canonical_long_literal(key_text)
    return F.lit(False) if value is None else key == F.lit(value)


def lookup_by_key(records: DataFrame, key_text: str, key_col: str = "key") -> DataFrame:
    """Records whose key, written in decimal, is exactly ``key_text`` ('007' matches nothing)."""
    return records.filter(_key_matches(F.col(key_col), key_text))


def lookup_by_source(records: DataFrame, source: str, value_col: str = "value") -> DataFrame:
    """Records whose value's third '#'-separated field equals ``source`` exactly."""
    return records.filter(_source_matches(F.col(value_col), source))


def lookup_by_source_and_key(records: DataFrame, source: str, key_text: str, key_col: str = "key", value_col: str = "value") -> DataFrame:
    return records.filter(_key_matches(F.col(key_col), key_text) & _source_matches(F.col(value_col), source))
