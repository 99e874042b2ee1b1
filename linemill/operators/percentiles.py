"""Exact percentiles of large groups without sorting them.

A quantile sketch narrows each percentile down to a small range of values. The
values below that range are only counted, and those inside it are counted by
value, so the last step ranks a few distinct values and no task holds a group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.operators.joins import broadcast_if_small
from linemill.operators.stats import LONG_MAX, LONG_MIN
from linemill.session import stage_table

LEAST_ACCURACY = 10_000


def _ranked(values: DataFrame, ranges: DataFrame, group: str, value: str) -> DataFrame:
    """``group``, ``percent`` and ``found``, the value at ``rank``, where it lies between ``low`` and ``high``."""
    near = values.select(group, value).join(broadcast_if_small(ranges), group).where(F.col(value) <= F.col("high"))
    inside = F.when(F.col(value) >= F.col("low"), F.col(value))  # null: below the range
    counted = near.groupBy(group, "percent", "rank", inside.alias("found")).agg(F.count(F.lit(1)).alias("n"))
    through = F.sum("n").over(Window.partitionBy(group, "percent").orderBy(F.col("found").asc_nulls_first()))
    hit = F.col("found").isNotNull() & (F.col("through") >= F.col("rank")) & (F.col("through") - F.col("n") < F.col("rank"))
    return counted.withColumn("through", through).where(hit).select(group, "percent", "found")


def exact_percentiles(values: DataFrame, group: str, value: str = "value", percents: Sequence[int] = (50, 90, 99),
                      accuracy: int | None = None) -> DataFrame:
    """``group``, ``n`` and ``p<percent>`` columns: the smallest value that at least so many percent of the group don't exceed.

    Null values don't count. The sketch grows with the root of the largest
    group, and so do the ranges that it leaves, unless ``accuracy`` is given.
    """
    present = values.where(F.col(value).isNotNull())
    if accuracy is None:
        largest = present.groupBy(group).count().agg(F.max("count")).first()[0] or 0
        accuracy = max(LEAST_ACCURACY, math.isqrt(largest))
    edges = [min(1.0, max(0.0, p / 100 + side * 2 / accuracy)) for p in percents for side in (-1, 1)]
    sketched = present.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(value, edges, accuracy).alias("q"))
    wanted = F.explode(F.array(*(
        F.struct(F.lit(p).alias("percent"), F.expr(f"(n * {p} + 99) div 100").alias("rank"), F.get("q", F.lit(2 * i)).alias("low"), F.get("q", F.lit(2 * i + 1)).alias("high"))
        for i, p in enumerate(percents))))
    ranges = stage_table(sketched.select(group, "n", wanted.alias("r")).select(group, "n", "r.*"), "percentile-ranges")
    found = stage_table(_ranked(present, ranges.drop("n"), group, value), "percentiles")
    missed = ranges.join(found, [group, "percent"], "left_anti")
    if not missed.isEmpty():  # a sketch was further off than it should be: count all values of these groups
        whole = missed.select(group, "percent", "rank", F.lit(LONG_MIN).alias("low"), F.lit(LONG_MAX).alias("high"))
        found = found.unionByName(_ranked(present, whole, group, value))
    columns = [F.max(F.when(F.col("percent") == p, F.col("found"))).alias(f"p{p}") for p in percents]
    return ranges.join(found, [group, "percent"]).groupBy(group).agg(F.max("n").alias("n"), *columns)
