"""Nearest neighbours against a comparison of all points with all others."""

from __future__ import annotations

import math
import random

import numpy as np

from linemill.operators.nearest import EARTH_RADIUS_M, nearest_neighbors
from linemill.plans import record_jobs

SCHEMA = "point_id bigint, longitude double, latitude double"


def check(points, result):
    """Every valid point has a neighbour, another point, at the smallest haversine distance to any."""
    valid = {i: (math.radians(lon), math.radians(lat)) for i, lon, lat in points
             if lon is not None and lat is not None and abs(lon) <= 180 and abs(lat) <= 90}
    ids, at = np.array(list(valid)), np.array(list(valid.values()))
    row = {i: n for n, i in enumerate(ids.tolist())}
    assert sorted(r.point_id for r in result) == sorted(valid)
    for r in result:
        lon, lat = at[row[r.point_id]]
        half = np.sin((at[:, 1] - lat) / 2) ** 2 + np.cos(lat) * np.cos(at[:, 1]) * np.sin((at[:, 0] - lon) / 2) ** 2
        metres = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(half, 1)))
        given = metres[row[r.neighbor_id]]
        metres[row[r.point_id]] = np.inf
        least = metres.min()
        assert r.neighbor_id != r.point_id and given <= least + 0.011
        assert r.distance_m == 0 if least < 0.0099 else abs(r.distance_m - least) < 1e-5 + 1e-9 * least


def test_dense_hubs_lone_points_poles_and_the_date_line(spark):
    rng = random.Random(4)
    places = [(rng.gauss(8, 1e-4), rng.gauss(50, 1e-4)) for _ in range(400)] + [(rng.gauss(0, 2), rng.gauss(0, 2)) for _ in range(400)]
    places += [(rng.uniform(-180, 180), rng.choice([-1, 1]) * rng.uniform(89.9, 90)) for _ in range(60)]
    places += [(rng.choice([-1, 1]) * rng.uniform(179.99, 180), rng.uniform(-1, 1)) for _ in range(60)]
    places += [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(30)]
    places += [(10.0, 10.0)] * 50 + [(0.0, 5.0), (-0.0, 5.0), (180.0, 40.0), (-180.0, 40.0), (7.0, 90.0), (99.0, 90.0), (20.0, 20.0), (20.0, 20.00000001)]
    places += [(None, 1.0), (1.0, None), (float("nan"), 1.0), (1.0, float("nan")), (180.1, 0.0), (0.0, -90.1), (float("inf"), 0.0)]
    points = [(i * 7 - 100, *place) for i, place in enumerate(places)]
    df = spark.createDataFrame(points, SCHEMA)
    for size in (40, 100_000):
        check(points, nearest_neighbors(df, places_per_task=size).collect())


def test_few_points(spark):
    assert nearest_neighbors(spark.createDataFrame([], SCHEMA)).collect() == []
    assert [tuple(r) for r in nearest_neighbors(spark.createDataFrame([(5, 1.0, 2.0), (6, None, 2.0)], SCHEMA)).collect()] == [(5, None, None)]
    opposite = spark.createDataFrame([(1, 0.0, 0.0), (2, 180.0, 0.0)], SCHEMA)
    got = sorted(tuple(r) for r in nearest_neighbors(opposite, places_per_task=1).collect())
    assert [r[:2] for r in got] == [(1, 2), (2, 1)] and all(abs(r[2] - math.pi * EARTH_RADIUS_M) < 1e-3 for r in got)


def test_whole_table(spark, tables):
    points = [tuple(r) for r in spark.read.parquet(f"{tables}/geo_points.parquet").select("point_id", "longitude", "latitude").collect()]
    check(points, record_jobs.nearest_points(spark, tables).collect())
