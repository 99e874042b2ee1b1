"""Columns of labelled spans: arrays of structs with ``kind``, ``start`` and ``end``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_kind(spans: Column | str, kind: str) -> Column:
    """``n_<kind>``: how many spans are of this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def written(spans: Column | str) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
