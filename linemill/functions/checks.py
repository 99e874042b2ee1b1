"""Handling of malformed input rows.

``on_error="fail"`` (the default everywhere) makes the Spark job fail on the
first malformed row it meets; ``on_error="drop"`` leaves such rows out. The
check is a filter with ``raise_error``, so it runs on the executors as part of
the scan stage and cannot be pruned away with an unused column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ON_ERROR_CHOICES = ("fail", "drop")


def check_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR_CHOICES:
        raise ValueError(f"on_error must be one of {ON_ERROR_CHOICES}, got {on_error!r}")


def apply_on_error(df: DataFrame, malformed: Column, on_error: str, what: str, shown: Column) -> DataFrame:
    """Drop rows where ``malformed`` is true, or fail the job on the first one.

    ``malformed`` must never be NULL; ``shown`` is the text put in the error.
    """
    check_on_error(on_error)
    if on_error == "drop":
        return df.filter(~malformed)
    message = F.concat(F.lit(f"malformed {what}: "), F.coalesce(F.to_json(F.struct(shown.alias("line"))), F.lit("NULL")))
    return df.filter(F.when(malformed, F.raise_error(message)).otherwise(F.lit(True)))


def evaluate_once(df: DataFrame, keep: list[str], fields: dict[str, Column]) -> DataFrame:
    """Select ``keep`` and ``fields``, computing each field once per row.

    A filter on projected columns is pushed below the projection and would
    compute the parsing expressions twice (once to filter, once to output).
    Producing the fields from a one-row generator keeps filters above it.
    """
    row = F.struct(*[expr.alias(name) for name, expr in fields.items()])
    return df.select(*keep, F.inline(F.array(row)))
