"""Proof that a sort written as text shards is complete and in order.

The shards are read back once. Every task reduces each stretch of lines that it
reads to one row: how many pairs, the first and the last one, whether they
ascend, and the sum of their hashes. Those rows, one per block of a file, are put
in file order and compared at their edges, so no pair is shuffled or sorted again.
A copy that the check keeps lets the pairs be numbered without reading the shards again.
The hash sum doesn't depend on the order and tells a lost, added or changed pair.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.operators.joins import broadcast_if_small
from linemill.operators.ordering import FIXED_BOUNDS, fixed_bucket
from linemill.session import scratch_path

PAIR_LINE = r"^[+-]?[0-9]+\t[+-]?[0-9]+\z"
PLACE = ("bucket", "part", "chunk", "start")  # order of the shards' blocks

# Functions of this module run inside Python workers; pickling them by value
# means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SortCheckError(ValueError):
    """Written shards that don't hold the pairs they should, in order."""


class Fingerprint(NamedTuple):
    pairs: int
    hash_sum: int


class SortReport(NamedTuple):
    records_read: int
    records_written: int
    distinct_keys: int


def _hash_sum(mark: Column | str) -> Column:
    return F.coalesce(F.sum((F.col(mark) if isinstance(mark, str) else mark).cast("decimal(20,0)")), F.lit(0))


def fingerprint(pairs: DataFrame) -> Fingerprint:
    """Number of pairs and the sum of their hashes, whatever their order."""
    n, total = pairs.agg(F.count(F.lit(1)), _hash_sum(F.xxhash64("k", "v"))).first()
    return Fingerprint(n, int(total) % 2**64)


def read_shards(spark: SparkSession, out: str) -> DataFrame:
    """``k``, ``v`` (null if unreadable) of every line, the place of its block and ``row``, which ascends within a block."""
    raw = spark.read.schema("value string").option("lineSep", "\n").text(out)
    name = F.col("_metadata.file_name")  # part-<number>-<id>.c<number>.txt; taken apart for every line, so without regular expressions
    part, chunk = F.substring_index(F.substring_index(name, "-", 2), "-", -1), F.substring_index(F.substring_index(name, ".c", -1), ".", 1)
    bucket = F.col("bucket") if "bucket" in raw.columns else F.lit(0)  # no pairs, no folders
    one_pair = F.col("value").rlike(PAIR_LINE)
    number = lambda count: F.when(one_pair, F.substring_index("value", "\t", count).try_cast("bigint"))
    return raw.select(
        bucket.cast("long").alias("bucket"), part.cast("long").alias("part"), chunk.cast("long").alias("chunk"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"), number(1).alias("k"), number(-1).alias("v"))


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per stretch of a file's block, mostly all of it: its first row, pairs, distinct keys, edges, order and hash sum."""
    fields = [*PLACE, "row", "n", "keys", "unreadable", "k0", "v0", "k1", "v1", "ascends", "mark"]

    def row(run: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({f: [run[f]] for f in fields})

    current: dict | None = None
    for batch in batches:
        columns = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in (*PLACE, "row", "mark")}
        unreadable = pc.or_(batch.column("k").is_null(), batch.column("v").is_null()).to_numpy(zero_copy_only=False)
        columns |= {name: batch.column(name).fill_null(0).to_numpy() for name in ("k", "v")}
        changed = columns["row"][1:] != columns["row"][:-1] + 1
        for name in PLACE:
            changed |= columns[name][1:] != columns[name][:-1]
        edges = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            k, v = columns["k"][a:b], columns["v"][a:b]
            run = {name: int(columns[name][a]) for name in (*PLACE, "row")} | {
                "n": b - a, "keys": 1 + int((k[1:] != k[:-1]).sum()), "unreadable": int(unreadable[a:b].sum()),
                "k0": int(k[0]), "v0": int(v[0]), "k1": int(k[-1]), "v1": int(v[-1]),
                "ascends": bool(((k[1:] > k[:-1]) | ((k[1:] == k[:-1]) & (v[1:] >= v[:-1]))).all()), "mark": int(columns["mark"][a:b].sum())}
            if current and all(current[name] == run[name] for name in PLACE) and current["row"] + current["n"] == run["row"]:  # the stretch goes on in this batch
                run["ascends"] &= current["ascends"] and (current["k1"], current["v1"]) <= (run["k0"], run["v0"])
                run["keys"] += current["keys"] - (current["k1"] == run["k0"])
                run["mark"] = int((np.array([run["mark"]]) + np.array([current["mark"]]))[0])  # wraps at 64 bits, as the array's sum does
                run |= {"row": current["row"], "n": run["n"] + current["n"], "unreadable": run["unreadable"] + current["unreadable"], "k0": current["k0"], "v0": current["v0"]}
            elif current:
                yield row(current)
            current = run
    if current:
        yield row(current)


def _blocks(lines: DataFrame) -> DataFrame:
    return lines.select(*PLACE, "row", "k", "v", F.xxhash64("k", "v").alias("mark")).mapInArrow(
        _summaries, "bucket long, part long, chunk long, start long, row long, n long, keys long, unreadable long, "
                    "k0 long, v0 long, k1 long, v1 long, ascends boolean, mark long")


def copy_shards(spark: SparkSession, out: str, copy: str) -> None:
    """Read the shards under ``out`` once and keep two tables under ``copy``: their ``lines``, and the few rows that sum up their ``blocks``."""
    read_shards(spark, out).write.parquet(f"{copy}/lines")
    _blocks(spark.read.parquet(f"{copy}/lines")).write.parquet(f"{copy}/blocks")


def check_shards(spark: SparkSession, out: str, expected: Fingerprint, bounds: Sequence[int] = FIXED_BOUNDS, copy: str | None = None) -> SortReport:
    """Raise ``SortCheckError`` unless the shards under ``out`` hold exactly the expected pairs, each in its shard and in order.

    With ``copy``, a new folder, the shards are copied there as they are read, for ``numbered_pairs``.
    """
    if copy:
        copy_shards(spark, out, copy)
    blocks = spark.read.parquet(f"{copy}/blocks") if copy else _blocks(read_shards(spark, out))
    before = Window.orderBy(*PLACE, "row")
    last = F.lag(F.struct("k1", "v1")).over(before)
    placed = blocks.withColumn("joins", F.coalesce(last <= F.struct(F.col("k0").alias("k1"), F.col("v0").alias("v1")), F.lit(True))).withColumn(
        "again", F.coalesce(last["k1"] == F.col("k0"), F.lit(False)).cast("long"))
    astray = ~F.col("ascends") | ~F.col("joins") | (fixed_bucket(F.col("k0"), bounds) != F.col("bucket")) | (fixed_bucket(F.col("k1"), bounds) != F.col("bucket"))
    found = placed.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum(F.col("keys") - F.col("again")), F.lit(0)).alias("keys"),
        F.coalesce(F.sum("unreadable"), F.lit(0)).alias("unreadable"), _hash_sum("mark").alias("mark"), F.min(F.when(astray, F.struct(*PLACE))).alias("astray")).first()
    if found["unreadable"]:
        raise SortCheckError(f"{found['unreadable']} lines under {out} are no pairs")
    if found["n"] != expected.pairs:
        raise SortCheckError(f"{expected.pairs} pairs were read but {found['n']} written under {out}")
    if int(found["mark"]) % 2**64 != expected.hash_sum:
        raise SortCheckError(f"the pairs under {out} are not those that were read")
    if found["astray"]:
        raise SortCheckError(f"pairs out of order or in the wrong shard under {out}: {found['astray'].asDict()}")
    return SortReport(expected.pairs, found["n"], found["keys"])


def numbered_pairs(spark: SparkSession, out: str, copy: str | None = None) -> DataFrame:
    """``k``, ``v``, ``bucket`` and ``pos``: the written pairs with their places in the whole order.

    ``copy`` is the folder where ``check_shards`` kept what it read; without it the shards are read here.
    """
    if not copy:
        copy = scratch_path(spark, "sorted-shards")
        copy_shards(spark, out, copy)
    blocks = spark.read.parquet(f"{copy}/blocks").groupBy(*PLACE).agg(F.sum("n").alias("n"), F.min("row").alias("first"))
    earlier = Window.orderBy(*PLACE).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*PLACE, "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    pos = F.col("before") + F.col("row") - F.col("first") + 1
    lines = spark.read.parquet(f"{copy}/lines")
    return lines.join(broadcast_if_small(blocks), list(PLACE)).select("k", "v", F.col("bucket").cast("int").alias("bucket"), pos.cast("bigint").alias("pos"))
