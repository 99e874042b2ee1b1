"""Total orders, range shards, exact row positions and secondary sorts.

Sorting is a range-partitioned shuffle followed by a sort inside each
partition (the TeraSort layout): the range bounds are sampled from all sort
columns, so a hot key is spread over several partitions when its other
columns differ. Exact positions in the total order are computed without
funnelling rows through one task: every task counts its rows per group, a
tiny per-partition table turns those counts into offsets, and each row adds
its index within its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.session import by_range, stage_table

FIXED_BOUNDS = (20000, 40000, 60000, 80000)


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def with_positions(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    group_cols: Sequence[str] = (),
    name: str = "pos",
    partitions: int | None = None,
    distinct: bool = False,
    partition_name: str | None = None,
) -> DataFrame:
    """Add the exact 1-based position of every row in ascending order.

    Positions restart at 1 in every group of ``group_cols``; equal rows are
    interchangeable. The data is range-partitioned on (groups, order) into
    partitions, sorted inside each partition, tagged with
    its partition id and row index, and written once to the shared checkpoint
    folder. Per (partition, group) counts of that copy give each block's
    offset. The result is not in physical order; sort by the position when
    writing ordered output.
    The offsets table has at most partitions + groups rows. With
    ``distinct=True`` duplicates are removed first, so that each map task
    shuffles a repeated row once. ``partition_name`` keeps the range
    partition of each row (its shard) as a column.
    """
    spark = df.sparkSession
    groups = list(group_cols)
    keys = _cols([*groups, *order_cols])
    ranged = by_range(df.dropDuplicates() if distinct else df, keys, partitions)
    tagged = ranged.sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")
    )
    # Range bounds are sampled afresh whenever the exchange runs, so both uses
    # below must read one materialized copy of the tagged rows.
    tagged = stage_table(tagged, "positions")
    blocks = tagged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        F.col("_part").alias("_block_part"),
        *[F.col(g).alias(f"_block_{g}") for g in groups],
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    cond = [F.col("_part") == F.col("_block_part")] + [F.col(g).eqNullSafe(F.col(f"_block_{g}")) for g in groups]
    joined = tagged.join(blocks, cond, "inner")
    position = F.col("_before") + (F.col("_row") - F.col("_first")) + F.lit(1)
    out_cols = [F.col(c) for c in df.columns]
    if partition_name:
        out_cols.append(F.col("_part").alias(partition_name))
    return joined.select(*out_cols, position.cast("bigint").alias(name))


def top_n_per_group(df: DataFrame, group: Sequence[str], order_by: Sequence[str | Column], n: int = 10,
                    rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group in ``order_by`` order, with a 1-based ``rank``.

    ``order_by`` should break ties, so ranks are unique. The ``row_number() <= n``
    filter becomes a partial group limit in every map task, so each task ships
    at most ``n`` rows per group into the shuffle, however large the group.
    """
    window = Window.partitionBy(*group).orderBy(*_cols(order_by))
    return df.withColumn(rank, F.row_number().over(window).cast("int")).filter(F.col(rank) <= n)


def fixed_bucket(key: Column, bounds: Sequence[int] = FIXED_BOUNDS) -> Column:
    """Number of (inclusive upper) bounds below the key; NULL keys go to 0."""
    b = F.lit(0)
    for bound in bounds:
        b = b + F.when(key > F.lit(bound), 1).otherwise(0)
    return b.cast("int")


def sort_fixed_ranges(df: DataFrame, key: str = "k", others: Sequence[str] = ("v",), bounds: Sequence[int] = FIXED_BOUNDS,
                      partitions: int | None = None) -> DataFrame:
    """Ascending total sort with a ``bucket`` column from fixed key bounds.

    Rows are range-partitioned on (bucket, key, others) into many partitions,
    so a bucket that holds a third of the data is still written by many tasks;
    the partitions of one bucket are consecutive and each is sorted. Equal rows
    are split by the task that they come from, so one row repeated without end
    is written by many tasks too.
    """
    with_bucket = df.withColumn("bucket", fixed_bucket(F.col(key), bounds)).withColumn("_from", F.spark_partition_id())
    keys = ["bucket", key, *others]
    return by_range(with_bucket, [*keys, "_from"], partitions).sortWithinPartitions(*keys).drop("_from")


def sampled_bounds(df: DataFrame, key: str = "k", num_shards: int = 5) -> list[int]:
    """Inclusive upper key bounds that cut the rows into ``num_shards`` shards of nearly equal size."""
    return [row["upper_key"] for row in range_boundaries(df, key, num_shards).orderBy("shard").collect()]


def sort_composite(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Total ascending order by several columns (NULL first, NaN last, -0.0 = 0.0)."""
    return df.orderBy(*cols)


def grouped_sorted_list(df: DataFrame, group: str = "v", value: str = "k", sep: str = ",") -> DataFrame:
    """Per group, every value in ascending numeric order, joined by ``sep``.

    Rows are first counted per (group, value), so the shuffle and the sort see
    one row per distinct pair however often it repeats. Range partitions then
    each turn their part of a group into text, values repeated by their counts,
    so many tasks sort a long list and the last one only joins their pieces.
    """
    counted = by_range(df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c")), [F.col(group), F.col(value)])
    pieces = counted.withColumn("_part", F.spark_partition_id()).groupBy(group, "_part").agg(F.sort_array(F.collect_list(F.struct(value, "_c"))).alias("_items"))
    expanded = F.flatten(F.transform(F.col("_items"), lambda s: F.array_repeat(s[value].cast("string"), s["_c"].cast("int"))))
    texts = pieces.select(group, F.struct("_part", F.array_join(expanded, sep).alias("text")).alias("_piece"))
    joined = texts.groupBy(group).agg(F.sort_array(F.collect_list("_piece")).alias("_pieces"))
    return joined.select(group, F.array_join(F.col("_pieces.text"), sep).alias("items"))


def grouped_sorted_rows(df: DataFrame, group: str = "v", value: str = "k", partitions: int | None = None) -> DataFrame:
    """``(group, value)`` rows in (group, value) order, one row per pair.

    The row-per-value form of ``grouped_sorted_list``: range-partitioned on
    both columns, so a group with a third of all pairs is spread over many
    partitions and no group is held in one row or one task.
    """
    return by_range(df.select(group, value), [group, value], partitions).sortWithinPartitions(group, value)


def key_counts(df: DataFrame, key: str = "k") -> DataFrame:
    """``(key, n)``: rows per key, with map-side partial counts."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def range_boundaries(df: DataFrame, key: str = "k", num_shards: int = 5, accuracy: int = 10000) -> DataFrame:
    """``(shard, upper_key)`` for shards 0..num_shards-2 at equal-count quantiles.

    ``percentile_approx`` keeps a mergeable quantile sketch per task; the rank
    error is at most 1 / accuracy of the row count.
    """
    fractions = [i / num_shards for i in range(1, num_shards)]
    q = df.agg(F.percentile_approx(F.col(key), fractions, accuracy).alias("_q"))
    return q.select(F.posexplode("_q").alias("shard", "upper_key")).select(
        F.col("shard").cast("int"), F.col("upper_key").cast("bigint")
    )
