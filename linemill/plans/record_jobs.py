"""Jobs over packed key/value records (``tagged_records``) and coordinates (``geo_points``).

Lookups are plain filters, so on Parquet the key equality is pushed into the
scan; on SequenceFiles every record is decoded once and filtered in the task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions import base_name
from linemill.operators import ordering, records, stats
from linemill.operators.joins import answer_requests
from linemill.operators.nearest import nearest_neighbors
from linemill.plans.pair_jobs import PAIRS_SQL
from linemill.sources.lines import read_table
from linemill.sources.sequence import read_sequence_file
from linemill.sources.sinks import write_kv_text, write_single_text_file

RECORD_TABLE = "tagged_records"
POINT_TABLE = "geo_points"



def point_order() -> list:
    """Sort keys of points; adding 0.0 makes -0.0 and 0.0 equal, NULL sorts first and NaN last."""
    return [F.col("longitude") + F.lit(0.0), F.col("latitude") + F.lit(0.0), F.col("point_id")]


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RECORD_TABLE, ["key", "value"])


def key_length_histogram(spark: SparkSession, folder: str, total: int | None = None) -> DataFrame:
    """``(key_len, n, pct, pct_label)`` over all records."""
    return stats.key_length_distribution(_records(spark, folder), "key", total)


def key_length_histogram_fixed_total(spark: SparkSession, folder: str) -> DataFrame:
    """Key-length shares against a fixed total of 100000 records (labels such as '90.0%')."""
    return key_length_histogram(spark, folder, total=100000)


def key_length_top10(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """``(key_len, rank, key, value, pct_label)``: first ``n`` records per key length."""
    return stats.first_per_key_length(_records(spark, folder), n)


def lookup_by_key(spark: SparkSession, folder: str, key_text: str = "7") -> DataFrame:
    return records.lookup_by_key(_records(spark, folder), key_text)


def lookup_by_source(spark: SparkSession, folder: str, source: str = "file1") -> DataFrame:
    return records.lookup_by_source(_records(spark, folder), source)


def lookup_by_source_and_key(spark: SparkSession, folder: str, source: str = "file2", key_text: str = "7") -> DataFrame:
    return records.lookup_by_source_and_key(_records(spark, folder), source, key_text)


def answer_lookups(found_in: DataFrame, requests: DataFrame) -> DataFrame:
    """The ``(key, value)`` records that answer one of the ``(source, key)`` requests, each once however often it is requested."""
    tagged = found_in.select("key", "value", F.get(F.split("value", "#"), 2).alias("source"))
    return answer_requests(tagged, requests, ["source", "key"]).select("key", "value")


def lookup_request_list(spark: SparkSession, folder: str) -> DataFrame:
    """``(key, value)``: records that name a source file and a key found together in the pair lines."""
    pairs = records.load_pairs(read_table(spark, folder, "pair_lines", ["file_path", "line"]), on_error="drop", keep=("file_path",))
    return answer_lookups(_records(spark, folder), pairs.select(base_name("file_path").alias("source"), F.col("k").alias("key")))


def nearest_points(spark: SparkSession, folder: str) -> DataFrame:
    """``(point_id, neighbor_id, distance_m)``: the nearest other point of every valid point, by great-circle distance."""
    return nearest_neighbors(read_table(spark, folder, POINT_TABLE, ["point_id", "longitude", "latitude"]))


def sort_points(spark: SparkSession, folder: str) -> DataFrame:
    """``(point_id, longitude, latitude, pos)`` in (longitude, latitude, point_id) order.

    Adding 0.0 to the sort keys makes -0.0 and 0.0 equal; NULL sorts first and
    NaN after every number.
    """
    points = read_table(spark, folder, POINT_TABLE, ["point_id", "longitude", "latitude"])
    return ordering.with_positions(points, point_order())


# ------------------------------------------------------------- file jobs


def scan_sequence_records(spark: SparkSession, path: str) -> DataFrame:
    """``(key, value)`` from SequenceFiles whose headers declare integer or text classes."""
    return read_sequence_file(spark, path, "key", "value")


def lookup_job(spark: SparkSession, packed: str, out: str, key_text: str | None = None, source: str | None = None,
               mode: str = "error") -> DataFrame:
    """Search packed records by key text and/or source file name; write matches as UTF-8 text."""
    found = read_sequence_file(spark, packed)
    if key_text is not None and source is not None:
        found = records.lookup_by_source_and_key(found, source, key_text)
    elif key_text is not None:
        found = records.lookup_by_key(found, key_text)
    elif source is not None:
        found = records.lookup_by_source(found, source)
    write_kv_text(found, out, ["key", "value"], mode)
    return found


def lookup_list_job(spark: SparkSession, packed: str, requests: DataFrame, out: str, mode: str = "error") -> None:
    """Search packed records for a whole list of ``(source, key)`` requests; write the matches as UTF-8 text."""
    write_kv_text(answer_lookups(read_sequence_file(spark, packed), requests), out, ["key", "value"], mode)


def key_length_histogram_job(records_df: DataFrame, out: str, total: int | None = None, mode: str = "error") -> DataFrame:
    """Write 'key_len<TAB>pct_label' lines in key-length order."""
    shares = stats.key_length_distribution(records_df, "key", total)
    write_single_text_file(shares.orderBy("key_len"), out, ["key_len", "pct_label"], mode)
    return shares


def key_length_top_job(records_df: DataFrame, out: str, n: int = 10, mode: str = "error") -> DataFrame:
    """Per key length, a 'key_len<TAB>pct_label' line then 'rank<TAB>Top<rank><value>' lines."""
    top = stats.first_per_key_length(records_df, n)
    heads = top.filter(F.col("rank") == 1).select("key_len", F.lit(0).alias("rank"), F.concat_ws("\t", F.col("key_len").cast("string"), "pct_label").alias("text"))
    rows = top.select("key_len", "rank", F.concat(F.col("rank").cast("string"), F.lit("\tTop"), F.col("rank").cast("string"), "value").alias("text"))
    report = heads.unionByName(rows).orderBy("key_len", "rank")
    write_single_text_file(report, out, ["text"], mode)
    return top


def sort_points_job(points: DataFrame, out: str, mode: str = "error") -> None:
    """Write 'point_id<TAB>longitude<TAB>latitude' lines in coordinate order."""
    ordered = ordering.sort_composite(points, point_order())
    write_kv_text(ordered, out, ["point_id", "longitude", "latitude"], mode)


# ------------------------------------- expected results as DuckDB SQL

KEY_LENGTH_HISTOGRAM_SQL = r"""
SELECT key_len, n, CAST(n * 100 AS DOUBLE) / sum(n) OVER () AS pct,
       concat(CAST(n * 100 // sum(n) OVER () AS BIGINT), '.0%') AS pct_label
FROM (SELECT CAST(length(CAST(key AS VARCHAR)) AS INTEGER) AS key_len, count(*) AS n FROM tagged_records GROUP BY 1)
"""

KEY_LENGTH_TOP10_SQL = r"""
SELECT r.key_len, CAST(r.rank AS INTEGER) AS rank, r.key, r.value, h.pct_label
FROM (SELECT CAST(length(CAST(key AS VARCHAR)) AS INTEGER) AS key_len, key, value,
             row_number() OVER (PARTITION BY length(CAST(key AS VARCHAR)) ORDER BY key, value) AS rank
      FROM tagged_records) r
JOIN (""" + KEY_LENGTH_HISTOGRAM_SQL + r""") h USING (key_len)
WHERE r.rank <= 10
"""

LOOKUP_BY_KEY_SQL = r"SELECT key, value FROM tagged_records WHERE CAST(key AS VARCHAR) = '7'"

LOOKUP_BY_SOURCE_SQL = r"""
SELECT key, value FROM tagged_records
WHERE len(string_split(value, '#')) >= 3 AND string_split(value, '#')[3] = 'file1'
"""

STREAMING_LOOKUP_BY_SOURCE_SQL = LOOKUP_BY_SOURCE_SQL

LOOKUP_BY_SOURCE_AND_KEY_SQL = r"""
SELECT key, value FROM tagged_records
WHERE len(string_split(value, '#')) >= 3 AND string_split(value, '#')[3] = 'file2' AND CAST(key AS VARCHAR) = '7'
"""

SCAN_SEQUENCE_RECORDS_SQL = r"SELECT key, value FROM tagged_records"

LOOKUP_REQUEST_LIST_SQL = (
    r"""SELECT key, value FROM tagged_records
WHERE (string_split(value, '#')[3], key) IN (SELECT (regexp_extract(file_path, '[^/]*$'), k) FROM (""" + PAIRS_SQL + "))"
)

# Adding 0.0 makes -0.0 sort equal to 0.0; NaN sorts after every number.
SORT_POINTS_SQL = r"""
SELECT point_id, longitude, latitude,
       row_number() OVER (ORDER BY longitude + 0.0 NULLS FIRST, latitude + 0.0 NULLS FIRST, point_id) AS pos
FROM geo_points
"""

KEY_LENGTH_HISTOGRAM_FIXED_TOTAL_SQL = r"""
SELECT key_len, n, CAST(n * 100 AS DOUBLE) / 100000 AS pct, concat(CAST(n * 100 // 100000 AS BIGINT), '.0%') AS pct_label
FROM (SELECT CAST(length(CAST(key AS VARCHAR)) AS INTEGER) AS key_len, count(*) AS n FROM tagged_records GROUP BY 1)
"""
