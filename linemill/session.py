"""Session and scratch-space helpers.

Jobs that need intermediate files write them under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never under a machine-local
temporary folder. Only when the session has no checkpoint folder at all (a
local test run) is a private one created and registered.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "linemill", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # Streaming state (running counts per word or file) can outgrow memory; RocksDB keeps it on disk.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this application, created if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="linemill-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/linemill/{name}-{uuid.uuid4().hex[:12]}"


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


@contextmanager
def folders_shared_by_tasks(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark lists many paths with a few tasks per core.

    It starts a task for every path otherwise (up to 10,000), which takes far
    longer than to list a small folder. A stream lists its files anew for every
    micro-batch, with the setting of that moment.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def by_range(df: DataFrame, keys: Sequence, partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``keys``.

    Without a number Spark starts from the shuffle partitions (or
    ``spark.sql.adaptive.coalescePartitions.initialPartitionNum``) and merges
    neighbouring ones that are small.
    """
    return df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used to cut the lineage of inputs that are costly to recompute (for
    example records decoded in Python) before several jobs read them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
