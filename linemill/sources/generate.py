"""Deterministic generator for the pair-sort workload.

Row ``i`` draws its key and value from the first 8 hex digits of
``md5('<seed>:k:<i>')`` and ``md5('<seed>:v:<i>')``, so the output does not
depend on how many partitions produce it and any engine with MD5 can
reproduce it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _draw(seed: int, tag: str, modulus: int):
    digest = F.md5(F.concat(F.lit(f"{seed}:{tag}:"), F.col("id").cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(modulus))


def generate_pairs(spark: SparkSession, files: int = 100, rows_per_file: int = 100000, key_max: int = 100000,
                   value_count: int = 100, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``(file_no, k, v)``: ``files`` x ``rows_per_file`` rows, k in 1..key_max, v in 0..value_count-1."""
    total = files * rows_per_file
    ids = spark.range(0, total, numPartitions=partitions or max(1, min(files, 1000)))
    return ids.select(
        (F.floor(F.col("id") / F.lit(rows_per_file)) + 1).cast("int").alias("file_no"),
        (_draw(seed, "k", key_max) + 1).alias("k"),
        _draw(seed, "v", value_count).alias("v"),
    )


def pair_text_lines(pairs: DataFrame) -> DataFrame:
    """``(file_no, line)`` with 'k,v' lines, ready to be written one folder per file."""
    return pairs.select("file_no", F.concat_ws(",", F.col("k").cast("string"), F.col("v").cast("string")).alias("line"))
