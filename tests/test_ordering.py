"""Total orders, exact positions, shards and secondary sorts."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import rows
from linemill.operators import ordering

PAIRS = [(20001, 1), (9, 1), (20000, 0), (10, 1), (9, 1), (-5, 2), (40000, 2), (60000, 0), (80000, 2), (80001, 0)]


def pairs_df(spark, data=PAIRS):
    return spark.createDataFrame(data, "k bigint, v bigint")


def test_fixed_buckets(spark):
    df = pairs_df(spark).withColumn("bucket", ordering.fixed_bucket(F.col("k")))
    got = {}
    for k, _, b in rows(df):
        got.setdefault(b, []).append(k)
    assert got == {0: [-5, 9, 9, 10, 20000], 1: [20001, 40000], 2: [60000], 3: [80000], 4: [80001]}


def test_positions_follow_the_total_order(spark):
    got = rows(ordering.with_positions(pairs_df(spark), ["k", "v"], partitions=3), "pos", "k", "v")
    assert [(k, v) for _, k, v in got] == sorted(PAIRS)
    assert [p for p, _, _ in got] == list(range(1, len(PAIRS) + 1))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-3, 3)), max_size=40), st.integers(1, 5))
def test_grouped_positions_match_brute_force(spark, data, parts):
    df = spark.createDataFrame(data, "g string, x int") if data else spark.createDataFrame([], "g string, x int")
    got = sorted(ordering.with_positions(df, ["x"], group_cols=["g"], partitions=parts).select("g", "pos", "x").collect())
    expected = []
    for g in sorted({g for g, _ in data}):
        xs = sorted(x for gg, x in data if gg == g)
        expected += [(g, i + 1, x) for i, x in enumerate(xs)]
    assert [tuple(r) for r in got] == sorted(expected)


def test_sorted_shards_are_contiguous(spark):
    data = [(k % 997, k % 7) for k in range(3000)]
    df = pairs_df(spark, data)
    got = ordering.with_positions(df, ["k", "v"], partitions=5, partition_name="shard").select("pos", "shard", "k", "v").collect()
    got.sort()
    shards = [r.shard for r in got]
    assert shards == sorted(shards) and set(shards) == set(range(5))
    assert [(r.k, r.v) for r in got] == sorted(data)


def test_secondary_sort_lists(spark):
    got = rows(ordering.grouped_sorted_list(pairs_df(spark)))
    assert got == [(0, "20000,60000,80001"), (1, "9,9,10,20001"), (2, "-5,40000,80000")]


def test_range_boundaries_split_evenly(spark):
    data = [(55555 if i % 10 == 0 else i % 100000, 1) for i in range(20000)]
    bounds = [b for _, b in rows(ordering.range_boundaries(pairs_df(spark, data)))]
    keys = sorted(k for k, _ in data)
    n = len(keys)
    for i, b in enumerate(bounds):
        below = sum(1 for k in keys if k < b)
        through = sum(1 for k in keys if k <= b)
        target = (i + 1) * n / 5
        assert below - 0.01 * n <= target <= through + 0.01 * n


def test_points_order(spark):
    nan = float("nan")
    points = [(1, 1.0, 2.0), (2, 1.0, -1.0), (3, -3.0, 9.0), (4, None, 5.0), (5, 0.0, 3.0), (6, -0.0, 1.0),
              (7, nan, 0.0), (8, 2.0, nan), (9, 2.0, None), (10, 2.0, 7.0)]
    df = spark.createDataFrame(points, "point_id bigint, longitude double, latitude double")
    keys = [F.col("longitude") + F.lit(0.0), F.col("latitude") + F.lit(0.0), F.col("point_id")]
    got = [r.point_id for r in sorted(ordering.with_positions(df, keys).collect(), key=lambda r: r.pos)]
    assert got == [4, 3, 6, 5, 2, 1, 9, 10, 8, 7]
    negative_zero = [r.longitude for r in ordering.with_positions(df, keys).collect() if r.point_id == 6][0]
    assert math.copysign(1.0, negative_zero) == -1.0


def test_top_n_per_group(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 2), ("b", 5)], "g string, x int")
    got = rows(ordering.top_n_per_group(df, ["g"], [F.col("x").desc()], n=2), "g", "rank", "x")
    assert got == [("a", 1, 3), ("a", 2, 2), ("b", 1, 5)]
    plan = ordering.top_n_per_group(df, ["g"], [F.col("x").desc()], n=2)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
