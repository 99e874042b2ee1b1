"""Bounded samples for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def near_lowest(df: DataFrame, mark: Column, rows: int) -> DataFrame:
    """``df`` thinned out so that the ``rows`` lowest values of ``mark``, a 64-bit hash, remain.

    Every partition sends its own lowest rows to a sort with a limit. Without
    this, their number would grow with the partitions. Where many rows share a
    hash and too few would remain, nothing is thinned out.
    """
    total = df.count()
    if total <= 2 * rows:
        return df
    near = df.where(mark <= F.lit(2**64 * 2 * rows // total - 2**63))
    return near if near.count() >= rows else df


def bounded_sample(docs: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows, chosen by a hash of id and text, so that every run picks the same ones."""
    mark = F.xxhash64("doc_id", "text")
    marks = docs.select(mark.alias("mark"))
    last = near_lowest(marks, F.col("mark"), rows).orderBy("mark").limit(rows).agg(F.max("mark")).first()[0]
    return docs.where(mark <= F.lit(last)).limit(rows)
