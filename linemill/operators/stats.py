"""Integer statistics, labelled summaries and key-length shares.

Statistics are ordinary aggregates, so Spark computes partial results per map
task and shuffles one row per task and group. ``sum`` is checked for 64-bit
overflow (ANSI arithmetic), and the mean truncates toward zero like integer
division.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.operators.ordering import top_n_per_group

METRICS = ("sum", "max", "min", "avg")

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def checked_sum(value: Column) -> Column:
    """Sum of a BIGINT column that raises if the total lies beyond 64 bits.

    The sum is exact, so neither the order of the rows nor a partial sum beyond
    the range matters.
    """
    return checked_long(F.sum(value.cast("decimal(20,0)")))


def checked_long(exact: Column) -> Column:
    """An exact sum as BIGINT; raises if it lies beyond 64 bits."""
    overflow = (exact > F.lit(LONG_MAX)) | (exact < F.lit(LONG_MIN))
    return F.when(overflow, F.raise_error(F.lit("sum beyond signed 64 bits"))).otherwise(exact.cast("bigint"))


def number_stats(values: DataFrame, value_col: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """``max, min, avg, sum`` of the values, per ``by`` group or overall.

    ``avg`` is ``sum div count`` (truncated toward zero). A group without
    values gives no row; with no ``by`` columns an empty input gives no row.
    """
    v = F.col(value_col)
    total = checked_sum(v)
    aggs = [F.max(v).alias("max"), F.min(v).alias("min"), total.alias("sum"), F.count(v).alias("_count")]
    grouped = values.groupBy(*by).agg(*aggs) if by else values.agg(*aggs)
    present = grouped.filter(F.col("_count") > 0)
    avg = F.expr("`sum` div `_count`").alias("avg")
    return present.select(*by, "max", "min", avg, "sum")


def stats_report(stats: DataFrame, source_col: str | None = None, metrics: Sequence[str] = METRICS) -> DataFrame:
    """One labelled row per metric: ``label`` is the metric, or '<source>-<metric>'."""
    ids = [source_col] if source_col else []
    wide = stats.select(*ids, *[F.col(m).cast("bigint").alias(m) for m in metrics])
    long = wide.unpivot(ids, list(metrics), "metric", "value")
    label = F.concat_ws("-", F.col(source_col), F.col("metric")) if source_col else F.col("metric")
    return long.select(*ids, "metric", label.alias("label"), "value")


def sum_and_count(values: DataFrame, value_col: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """Mergeable summary rows ``(label, value)``: 'SUM' (0 when empty) and 'COUNT'."""
    v = F.col(value_col)
    total = checked_sum(v)
    aggs = [F.coalesce(total, F.lit(0)).cast("bigint").alias("SUM"), F.count(v).alias("COUNT")]
    wide = values.groupBy(*by).agg(*aggs) if by else values.agg(*aggs)
    return wide.unpivot(list(by), ["SUM", "COUNT"], "label", "value")


def mean_from_summaries(*summaries: DataFrame, label_col: str = "label", value_col: str = "value") -> DataFrame:
    """One row ``avg``: total SUM over total COUNT as a double; NULL when COUNT is 0.

    Labels other than SUM and COUNT are ignored; every SUM and COUNT row adds.
    """
    rows = summaries[0].select(label_col, value_col)
    for other in summaries[1:]:
        rows = rows.unionByName(other.select(label_col, value_col))
    label, value = F.col(label_col), F.col(value_col).cast("decimal(38,0)")
    total = F.sum(F.when(label == "SUM", value))
    count = F.sum(F.when(label == "COUNT", value))
    return rows.agg(F.try_divide(total.cast("double"), F.nullif(count, F.lit(0)).cast("double")).alias("avg"))


def key_length(key: Column) -> Column:
    """Characters of the key written in decimal, a leading '-' included."""
    return F.length(key.cast("string")).cast("int")


def key_length_distribution(records: DataFrame, key_col: str = "key", total: int | None = None) -> DataFrame:
    """``(key_len, n, pct, pct_label)``: share of records per key length.

    ``pct`` is 100 n / total; ``pct_label`` is its integer floor followed by
    '.0%'. ``total`` defaults to the number of records; ``total=100000`` gives
    fixed-total labels. A decimal key has at most 20 characters, so the
    grouped table has at most 20 rows and the window over it is tiny.
    """
    counts = records.groupBy(key_length(F.col(key_col)).alias("key_len")).agg(F.count(F.lit(1)).alias("n"))
    denominator = F.lit(total) if total is not None else F.sum("n").over(Window.partitionBy())
    with_total = counts.withColumn("_total", denominator.cast("bigint"))
    pct = (F.col("n") * 100).cast("double") / F.col("_total")
    label = F.concat(F.expr("(`n` * 100) div `_total`").cast("string"), F.lit(".0%"))
    return with_total.select("key_len", "n", pct.alias("pct"), label.alias("pct_label"))


def first_per_key_length(records: DataFrame, n: int = 10, key_col: str = "key", value_col: str = "value") -> DataFrame:
    """Per key length: its share label and the first ``n`` records by (key, value).

    The ``row_number() <= n`` filter runs as a partial group limit in every map
    task before the shuffle, so each task ships at most ``n`` rows per length.
    The share table has at most 20 rows and is broadcast.
    """
    with_len = records.withColumn("key_len", key_length(F.col(key_col)))
    ranked = top_n_per_group(with_len, ["key_len"], [F.col(key_col).asc(), F.col(value_col).asc()], n)
    shares = key_length_distribution(records, key_col).select("key_len", "pct_label")
    joined = ranked.join(F.broadcast(shares), "key_len")
    return joined.select("key_len", "rank", key_col, value_col, "pct_label")
