"""Nearest neighbours on the globe, exact at any density.

Points become places on the unit sphere, so neither the 180th meridian nor the
poles are special. Places are range-partitioned along a Z-order curve of cubic
cells. Each partition finds the nearest place among its own; that distance
bounds the search, and only the points whose surroundings reach into other
partitions ask those as well.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.session import stage_table

EARTH_RADIUS_M = 6_371_000.0
SAME_PLACE_M = 0.01  # distances below this count as 0
PLACES_PER_TASK = 100_000
BITS = 21  # cells along each axis, as a power of two: 6 m wide, and three axes fill 63 bits
PAIRS = 1 << 21  # distances computed at once, to bound memory
AXES = ["x", "y", "z"]
# Each number below 2048 with its binary digits moved to every third place.
SPREAD = np.array([int(f"{i:b}", 8) for i in range(1 << 11)], np.int64)


def curve_key(axes: list[Column]) -> Column:
    """Position along the Z-order curve: binary digits read as octal ones leave room for the other axes."""
    cells = [F.least(F.floor((a + 1) * 2 ** (BITS - 1)), F.lit(2**BITS - 1)) for a in axes]
    x, y, z = (F.conv(F.bin(c), 8, 10).cast("bigint") for c in cells)
    return x * 4 + y * 2 + z


def cells_around(at: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """At most eight cells that hold all within ``reach`` of each point: point, first and last curve position."""
    low, high = (np.clip(np.floor((at + side * reach[:, None] + 1) * 2 ** (BITS - 1)), 0, 2**BITS - 1).astype(np.int64) for side in (-1, 1))
    level = np.zeros((len(at), 1), np.int64)
    while (wide := ((high >> level) - (low >> level) > 1).any(axis=1)).any():
        level[wide] += 1
    low, high, level = low >> level, high >> level, level[:, 0]
    found = []
    for corner in itertools.product((False, True), repeat=3):
        point = np.flatnonzero(((low != high) | ~np.array(corner)).all(axis=1))
        cell = np.where(corner, high, low)[point]
        spread = SPREAD[cell & 2047] | SPREAD[cell >> 11] << 33
        size = 3 * level[point]
        first = (spread @ np.array([4, 2, 1])) << size
        found.append((point, first, first + (1 << size) - 1))
    return tuple(map(np.concatenate, zip(*found)))


def search(ids: np.ndarray, at: np.ndarray, reach: np.ndarray, places: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Nearest of ``places`` (in curve order) within ``reach`` of each point, itself left out: row, or -1, and distance in metres."""
    keys, there, names = places["key"].to_numpy(), places[AXES].to_numpy(), places["id"].to_numpy()
    point, first, last = cells_around(at, reach)
    first, last = np.searchsorted(keys, first), np.searchsorted(keys, last, "right")
    held = last > first
    point, first, n = point[held], first[held], (last - first)[held]
    row, gap = np.full(len(n), -1), np.full(len(n), np.inf)
    pieces = np.flatnonzero(np.diff(np.cumsum(n) // PAIRS, prepend=-1))
    for a, b in itertools.pairwise([*pieces, len(n)]):
        starts = np.cumsum(n[a:b]) - n[a:b]
        candidate = np.arange(n[a:b].sum()) + np.repeat(first[a:b] - starts, n[a:b])
        asker = np.repeat(point[a:b], n[a:b])
        square = ((at[asker] - there[candidate]) ** 2).sum(axis=1)
        square[names[candidate] == ids[asker]] = np.inf
        gap[a:b] = np.minimum.reduceat(square, starts)
        best = np.flatnonzero(square == np.repeat(gap[a:b], n[a:b]))
        row[a + np.searchsorted(starts, best, "right") - 1] = candidate[best]
    order = np.lexsort((gap, point))
    order = order[np.isfinite(gap[order])]
    found, where = np.unique(point[order], return_index=True)
    nearest, metres = np.full(len(at), -1), np.full(len(at), np.inf)
    nearest[found] = row[order][where]
    a, b = at[found], there[nearest[found]]
    metres[found] = 2 * EARTH_RADIUS_M * np.arctan2(np.linalg.norm(a - b, axis=1), np.linalg.norm(a + b, axis=1))
    return nearest, metres


def reach_of(metres: np.ndarray) -> np.ndarray:
    """Straight distance on the unit sphere, a little more for rounding; the whole sphere where nothing was found."""
    return 2 * np.sin(np.minimum(metres / EARTH_RADIUS_M, math.pi) / 2) * (1 + 1e-9) + 1e-12


def answers(ids: np.ndarray, places: pd.DataFrame, nearest: np.ndarray, metres: np.ndarray) -> pd.DataFrame:
    """Rows of point, neighbour and distance; both are null where nothing was found."""
    neighbor = pd.array(places["id"].to_numpy()[nearest], "Int64")
    neighbor[nearest < 0] = pd.NA
    return pd.DataFrame({"id": ids, "neighbor": neighbor, "metres": metres})


def nearest_neighbors(points: DataFrame, point_id: str = "point_id", longitude: str = "longitude", latitude: str = "latitude",
                      places_per_task: int = PLACES_PER_TASK) -> DataFrame:
    """``point_id``, ``neighbor_id`` and ``distance_m`` of the nearest other point, for every valid point.

    Coordinates are degrees; points with a NULL, NaN or out-of-range one are
    left out. Ids must be unique. Points at one place are each other's
    neighbours at distance 0, and the place is searched from once at most, so a
    place that holds a large share of all points costs one row. A single valid
    point has neither neighbour nor distance. Of several nearest points any
    may be given. Different places within one 6 m cell share a task.
    """
    spark = points.sparkSession
    lon, lat = F.col(longitude).cast("double"), F.col(latitude).cast("double")
    valid = points.where(lon.between(-180, 180) & lat.between(-90, 90)).select(
        F.col(point_id).cast("bigint").alias("id"), (lon + F.lit(0.0)).alias("lon"), (lat + F.lit(0.0)).alias("lat"))
    places = valid.groupBy("lon", "lat").agg(F.min("id").alias("id"), F.max("id").alias("last"))
    shared = places.where("id < last").withColumnRenamed("id", "first")
    together = valid.join(shared, ["lon", "lat"]).select(
        F.col("id").alias("point_id"), F.when(F.col("id") == F.col("first"), F.col("last")).otherwise(F.col("first")).alias("neighbor_id"),
        F.lit(0.0).alias("distance_m"))

    east, north = F.radians("lon"), F.radians("lat")
    axes = [F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north)]
    placed = places.select("id", (F.col("id") == F.col("last")).alias("alone"), *(a.alias(name) for a, name in zip(axes, AXES)))
    placed = placed.withColumn("key", curve_key([F.col(name) for name in AXES]))
    tasks = max(1, math.ceil(valid.count() / places_per_task))
    # Range bounds are sampled afresh whenever the exchange runs, so all that follows reads one written copy.
    placed = stage_table(placed.repartitionByRange(tasks, "key").withColumn("part", F.spark_partition_id()), "places")
    parts = placed.groupBy("part").agg(F.min("key").alias("key")).orderBy("part").toPandas()  # one row per partition
    part_ids, part_keys = parts["part"].to_numpy(), parts["key"].to_numpy()

    def within(group: pd.DataFrame) -> pd.DataFrame:
        """Nearest place of the same partition, and the other partitions that may hold a nearer one."""
        group = group.sort_values("key", ignore_index=True)
        at = group[AXES].to_numpy()
        bound = np.full(len(at), 2.0)
        for step in range(1, min(9, len(at))):  # neighbours on the curve are near, if not nearest
            gap = np.linalg.norm(at[step:] - at[:-step], axis=1)
            bound[step:], bound[:-step] = np.minimum(bound[step:], gap), np.minimum(bound[:-step], gap)
        alone = group["alone"].to_numpy()
        ids, at = group["id"].to_numpy()[alone], at[alone]
        nearest, metres = search(ids, at, bound[alone] * (1 + 1e-9) + 1e-12, group)
        point, first, last = cells_around(at, reach_of(metres))
        first, last = (np.maximum(np.searchsorted(part_keys, key, "right") - 1, 0) for key in (first, last))
        asked: list[set[int]] = [set() for _ in ids]
        own = np.searchsorted(part_ids, group["part"].iloc[0])
        for i in np.flatnonzero((first != own) | (last != own)):
            asked[point[i]].update(part_ids[first[i]:last[i] + 1].tolist())
        out = answers(ids, group, nearest, metres)
        out[AXES] = at
        out["asked"] = [sorted(a - {int(part_ids[own])}) for a in asked]
        return out

    def elsewhere(asking: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        """Nearest place of this partition for points of others."""
        group, ids = group.sort_values("key", ignore_index=True), asking["id"].to_numpy()
        nearest, metres = search(ids, asking[AXES].to_numpy(), reach_of(asking["metres"].to_numpy()), group)
        return answers(ids, group, nearest, metres)[nearest >= 0]

    answer = "id bigint, neighbor bigint, metres double"
    found = placed.groupBy("part").applyInPandas(within, f"{answer}, x double, y double, z double, asked array<int>")
    found = stage_table(found, "neighbours")
    asking = found.select("id", "metres", *AXES, F.explode("asked").alias("part"))
    others = asking.groupBy("part").cogroup(placed.groupBy("part")).applyInPandas(elsewhere, answer)
    best = found.select("id", "neighbor", "metres").unionByName(others).groupBy("id").agg(F.min(F.struct("metres", "neighbor")).alias("best"))
    metres = F.when(F.col("best.metres") < SAME_PLACE_M, 0.0).when(F.col("best.neighbor").isNotNull(), F.col("best.metres"))
    return best.select(F.col("id").alias("point_id"), F.col("best.neighbor").alias("neighbor_id"), metres.alias("distance_m")).unionByName(together)
