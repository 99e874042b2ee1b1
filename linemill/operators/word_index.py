"""A search index from words to the files that contain them, and what tells files apart.

Postings are one row per word and file with the number of occurrences. On disk
they lie in folders by a hash of the word, sorted by word, so looking up a word
reads one folder and skips the row groups of other words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators.ordering import top_n_per_group
from linemill.operators.words import tokenize
from linemill.session import by_range, stage_table

SHARDS = 64


def postings(lines: DataFrame, path_col: str = "file_path", line_col: str = "line") -> DataFrame:
    """``word``, ``file_path`` and ``n``, the occurrences of the word in the file."""
    words = tokenize(lines.withColumnRenamed(path_col, "file_path"), line_col, keep=["file_path"])
    return words.groupBy("word", "file_path").agg(F.count(F.lit(1)).alias("n"))


def posting_lists(entries: DataFrame) -> DataFrame:
    """``word``, ``n_files``, ``files`` and ``counts``: the files with most occurrences first, then by path."""
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("less"), "file_path")))
    lists = entries.groupBy("word").agg(ordered.alias("_p"))
    return lists.select("word", F.size("_p").cast("bigint").alias("n_files"), F.col("_p.file_path").alias("files"), F.transform("_p", lambda p: -p["less"]).alias("counts"))


def _shard(word: Column | str, shards: Column) -> Column:
    return F.pmod(F.xxhash64(word), shards).cast("int")


def write_index(entries: DataFrame, out: str, shards: int = SHARDS, mode: str = "error") -> None:
    """Write postings to ``out``. The postings of a very common word may lie in several files of its folder."""
    placed = entries.withColumn("shards", F.lit(shards)).withColumn("shard", _shard("word", F.lit(shards)))
    order = ["shard", "word", F.col("n").desc(), "file_path"]
    by_range(placed, order).sortWithinPartitions(*order).write.mode(mode).partitionBy("shards", "shard").parquet(out)


def look_up(spark: SparkSession, out: str, word: str) -> DataFrame:
    """``file_path`` and ``n`` of the files that contain ``word``, most occurrences first."""
    entries = spark.read.parquet(out)
    found = entries.where((F.col("shard") == _shard(F.lit(word), F.col("shards"))) & (F.col("word") == word))
    return found.select("file_path", "n").orderBy(F.col("n").desc(), "file_path")


def file_keywords(lines: DataFrame, n: int = 10) -> DataFrame:
    """``file_path``, ``rank``, ``word``, ``n`` and ``score``: the words most typical of each file.

    The score is the word's occurrences in the file times the logarithm of all
    files over those that contain it, rounded to 6 decimals. Equal scores go by word.
    """
    entries = stage_table(postings(lines), "postings")
    files = entries.select("file_path").distinct().count()
    spread = entries.groupBy("word").agg(F.count(F.lit(1)).alias("_files"))
    score = F.round(F.col("n") * F.log(F.lit(float(files)) / F.col("_files")), 6)
    scored = entries.join(spread, "word").select("file_path", "word", "n", score.alias("score"))
    return top_n_per_group(scored, ["file_path"], [F.col("score").desc(), F.col("word")], n).select("file_path", "rank", "word", "n", "score")
