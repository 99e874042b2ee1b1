"""Jobs over ``k,v`` pair lines (``pair_lines``): parsing, sorts, lists, sketches.

Sorted outputs carry ``pos``, the exact 1-based position in the total order,
computed with per-partition offsets (see ``linemill.operators.ordering``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions import base_name
from linemill.operators import ordering, records, sort_check
from linemill.session import scratch_path, stage_table
from linemill.sources.lines import read_table
from linemill.sources.sequence import read_sequence_file, write_sequence_file
from linemill.sources.sinks import write_kv_text

PAIR_TABLE = "pair_lines"


def _pairs(spark: SparkSession, folder: str, on_error: str = "drop", type_name: str = "bigint", keep=()) -> DataFrame:
    lines = read_table(spark, folder, PAIR_TABLE, [*keep, "line"])
    return records.load_pairs(lines, on_error=on_error, keep=keep, type_name=type_name)


def parse_pairs(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """``(file_path, line_no, k, v)`` for every valid pair line."""
    return _pairs(spark, folder, on_error, keep=("file_path", "line_no"))


def pair_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_path, line_no, line)`` for lines that are not two 64-bit integers."""
    return records.pair_line_rejects(read_table(spark, folder, PAIR_TABLE, ["file_path", "line_no", "line"]))


def sort_pairs_fixed_ranges(spark: SparkSession, folder: str, bounds: Sequence[int] = ordering.FIXED_BOUNDS) -> DataFrame:
    """``(k, v, bucket, pos)``: total (k, v) order with fixed-bound shards."""
    pairs = _pairs(spark, folder)
    positioned = ordering.with_positions(pairs, ["k", "v"])
    return positioned.select("k", "v", ordering.fixed_bucket(F.col("k"), bounds).alias("bucket"), "pos")


def sort_pairs_sampled_ranges(spark: SparkSession, folder: str, num_shards: int = 5) -> DataFrame:
    """``(k, v, shard, pos)``: total (k, v) order with shards cut at key bounds sketched from the data."""
    pairs = _pairs(spark, folder)
    bounds = ordering.sampled_bounds(pairs, "k", num_shards)
    positioned = ordering.with_positions(pairs, ["k", "v"])
    return positioned.select("k", "v", ordering.fixed_bucket(F.col("k"), bounds).alias("shard"), "pos")


def sort_pairs_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """``(k, v, pos)``: total order by value, then key."""
    return ordering.with_positions(_pairs(spark, folder), ["v", "k"]).select("k", "v", "pos")


def secondary_sort_lists(spark: SparkSession, folder: str) -> DataFrame:
    """``(v, items)``: every key of each value, ascending, comma-joined."""
    return ordering.grouped_sorted_list(_pairs(spark, folder), group="v", value="k")


def pair_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(k, n)``: valid pairs per key."""
    return ordering.key_counts(_pairs(spark, folder), "k")


def approx_range_boundaries(spark: SparkSession, folder: str, num_shards: int = 5) -> DataFrame:
    """``(shard, upper_key)``: four quantile bounds for five equal shards."""
    return ordering.range_boundaries(_pairs(spark, folder), "k", num_shards)


def approx_distinct_pair_keys(spark: SparkSession, folder: str) -> DataFrame:
    """``(pairs, distinct_keys)``: exact pair count, distinct keys from an HLL sketch.

    Each task builds a 2^16-bucket DataSketches HLL sketch (relative standard
    error about 0.4%); only the sketches are merged.
    """
    pairs = _pairs(spark, folder)
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("k", 16)), F.lit(0)).cast("bigint")
    return pairs.agg(F.count(F.lit(1)).alias("pairs"), estimate.alias("distinct_keys"))


def pack_pairs_sequence(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """``(k, v)`` INT records read back from a freshly packed SequenceFile."""
    lines = read_table(spark, folder, PAIR_TABLE, ["line"])
    out = scratch_path(spark, "packed-pairs")
    pack_pairs_job(lines, out, on_error=on_error)
    return read_sequence_file(spark, out, "k", "v", empty_schema="k int, v int")


def pack_tagged_records(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """``(key, value)`` read back from freshly packed records whose values name their source file."""
    out = scratch_path(spark, "packed-tagged-records")
    pack_tagged_job(read_table(spark, folder, PAIR_TABLE, ["file_path", "line_no", "line"]), out, on_error)
    return read_sequence_file(spark, out, empty_schema="key int, value string")


def generated_sort_check(spark: SparkSession, folder: str) -> DataFrame:
    """``(k, v, bucket, pos)`` of the generated pairs, read from sorted shards that passed the check."""
    out, copy = scratch_path(spark, "checked-sort"), scratch_path(spark, "sorted-shards")
    checked_sort_job(read_table(spark, folder, "generated_pair_lines", ["line"]), out, on_error="drop", copy=copy)
    return sort_check.numbered_pairs(spark, out, copy)


# ------------------------------------------------------------- file jobs


def pack_tagged_job(lines: DataFrame, out: str, on_error: str = "fail", mode: str = "error") -> None:
    """Pack 'k,v' lines into (IntWritable, Text) records '<v>#<line_no>#<source file>' under key k."""
    pairs = records.load_pairs(lines, on_error=on_error, type_name="int")
    value = F.concat_ws("#", F.col("v").cast("string"), F.col("line_no").cast("string"), base_name("file_path"))
    write_sequence_file(pairs.select(F.col("k").alias("key"), value.alias("value")), out, mode=mode)


def checked_sort_job(lines: DataFrame, out: str, bounds: Sequence[int] = ordering.FIXED_BOUNDS, on_error: str = "fail",
                     mode: str = "error", copy: str | None = None) -> sort_check.SortReport:
    """Sort 'k,v' lines into fixed-bound shards, then fail unless these hold every pair, in order.

    ``copy`` is a new folder for what the check reads, so that ``sort_check.numbered_pairs`` needn't read the shards again.
    """
    pairs = stage_table(records.load_pairs(lines, on_error=on_error, keep=()), "parsed-pairs")  # read by the range sample, the sort and the check
    sort_fixed_ranges_job(pairs, out, bounds, mode)
    return sort_check.check_shards(lines.sparkSession, out, sort_check.fingerprint(pairs), bounds, copy)


def pack_pairs_job(lines: DataFrame, out: str, line_col: str = "line", on_error: str = "fail", mode: str = "error",
                   num_files: int | None = None) -> None:
    """Pack 'k,v' lines into an uncompressed (IntWritable, IntWritable) SequenceFile.

    Pairs outside signed 32 bits are malformed. ``num_files`` sets the number
    of output files (default: one per input partition).
    """
    pairs = records.load_pairs(lines, line_col=line_col, on_error=on_error, keep=(), type_name="int")
    if num_files:
        pairs = pairs.repartition(num_files)
    write_sequence_file(pairs, out, "k", "v", mode)


def sort_fixed_ranges_job(pairs: DataFrame, out: str, bounds: Sequence[int] = ordering.FIXED_BOUNDS, mode: str = "error",
                          partitions: int | None = None) -> None:
    """Write one folder per bucket ('bucket=<b>') of 'k<TAB>v' lines in (k, v) order.

    Part files inside a bucket folder, read in name order, continue the order.
    """
    ordered = ordering.sort_fixed_ranges(pairs, "k", ("v",), bounds, partitions)
    write_kv_text(ordered, out, ["k", "v"], mode, partition_by=["bucket"])


def sort_sampled_ranges_job(pairs: DataFrame, out: str, num_shards: int = 5, mode: str = "error") -> None:
    """Write up to ``num_shards`` folders ('bucket=<b>') of 'k<TAB>v' lines that concatenate to the total order.

    The key bounds of the folders are sketched from the data; as many tasks sort as with fixed bounds.
    """
    sort_fixed_ranges_job(pairs, out, ordering.sampled_bounds(pairs, "k", num_shards), mode)


def secondary_sort_job(pairs: DataFrame, out: str, mode: str = "error") -> DataFrame:
    """Write 'v<TAB>items' lines in ascending v."""
    lists = ordering.grouped_sorted_list(pairs, "v", "k")
    ordered = lists.repartitionByRange("v").sortWithinPartitions("v")
    write_kv_text(ordered, out, ["v", "items"], mode)
    return lists


def secondary_sort_rows_job(pairs: DataFrame, out: str, mode: str = "error") -> None:
    """Write 'v<TAB>k' lines ordered by v, then k: the secondary sort one pair per line.

    Part files read in name order give the order; any group size is fine.
    """
    write_kv_text(ordering.grouped_sorted_rows(pairs, "v", "k"), out, ["v", "k"], mode)


def sort_packed_pairs(spark: SparkSession, packed: str, out: str, bounds: Sequence[int] = ordering.FIXED_BOUNDS,
                      mode: str = "error") -> DataFrame:
    """Sort packed (int, int) records into fixed-bound shards written as text.

    Key and value types come from the SequenceFile headers. Returns
    ``(k, v, bucket, pos)`` for the sorted records.
    """
    pairs = stage_table(read_sequence_file(spark, packed, "k", "v", empty_schema="k int, v int"), "packed-pairs-scan")
    sort_fixed_ranges_job(pairs, out, bounds, mode)
    positioned = ordering.with_positions(pairs, ["k", "v"])
    return positioned.select("k", "v", ordering.fixed_bucket(F.col("k"), bounds).alias("bucket"), "pos")


# ------------------------------------- expected results as DuckDB SQL

# First two comma-separated fields, stripped of U+0000..U+0020, as signed 64-bit integers.
PAIR_PARSE_SQL = r"""
SELECT file_path, line_no, line,
       CASE WHEN len(parts) >= 2 AND regexp_full_match(ks, '[+-]?[0-9]+') THEN TRY_CAST(ks AS BIGINT) END AS k,
       CASE WHEN len(parts) >= 2 AND regexp_full_match(vs, '[+-]?[0-9]+') THEN TRY_CAST(vs AS BIGINT) END AS v
FROM (SELECT file_path, line_no, line, parts,
             regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ks,
             regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS vs
      FROM (SELECT file_path, line_no, line, string_split(line, ',') AS parts FROM pair_lines))
"""

PAIRS_SQL = r"SELECT file_path, line_no, k, v FROM (" + PAIR_PARSE_SQL + ") WHERE k IS NOT NULL AND v IS NOT NULL"

PARSE_PAIRS_SQL = PAIRS_SQL

PAIR_LINE_REJECTS_SQL = r"SELECT file_path, line_no, line FROM (" + PAIR_PARSE_SQL + ") WHERE k IS NULL OR v IS NULL"

# Fixed inclusive upper bounds 20000, 40000, 60000, 80000.
SORT_PAIRS_FIXED_RANGES_SQL = (
    r"""SELECT k, v, CASE WHEN k <= 20000 THEN 0 WHEN k <= 40000 THEN 1 WHEN k <= 60000 THEN 2
                     WHEN k <= 80000 THEN 3 ELSE 4 END AS bucket,
       row_number() OVER (ORDER BY k, v) AS pos FROM ("""
    + PAIRS_SQL
    + ")"
)

# The same result over the generated lines.
GENERATED_SORT_CHECK_SQL = (
    "WITH pair_lines AS (SELECT file_path, 0 AS line_no, line FROM generated_pair_lines) " + SORT_PAIRS_FIXED_RANGES_SQL
)

PACK_TAGGED_RECORDS_SQL = (
    r"""SELECT CAST(k AS INTEGER) AS key, concat_ws('#', v, line_no, regexp_extract(file_path, '[^/]*$')) AS value FROM ("""
    + PAIRS_SQL
    + ") WHERE k BETWEEN -2147483648 AND 2147483647 AND v BETWEEN -2147483648 AND 2147483647"
)

SORT_PAIRS_BY_VALUE_SQL = r"SELECT k, v, row_number() OVER (ORDER BY v, k) AS pos FROM (" + PAIRS_SQL + ")"

SECONDARY_SORT_LISTS_SQL = (
    r"SELECT v, string_agg(CAST(k AS VARCHAR), ',' ORDER BY k) AS items FROM (" + PAIRS_SQL + ") GROUP BY v"
)

PAIR_KEY_COUNTS_SQL = r"SELECT k, count(*) AS n FROM (" + PAIRS_SQL + ") GROUP BY k"

PAIRS_32_SQL = (
    r"SELECT CAST(k AS INTEGER) AS k, CAST(v AS INTEGER) AS v FROM ("
    + PAIRS_SQL
    + ") WHERE k BETWEEN -2147483648 AND 2147483647 AND v BETWEEN -2147483648 AND 2147483647"
)

PACK_PAIRS_SEQUENCE_SQL = PAIRS_32_SQL

SORT_PACKED_PAIRS_SQL = (
    r"""SELECT k, v, CAST(CASE WHEN k <= 20000 THEN 0 WHEN k <= 40000 THEN 1 WHEN k <= 60000 THEN 2
                     WHEN k <= 80000 THEN 3 ELSE 4 END AS INTEGER) AS bucket,
       row_number() OVER (ORDER BY k, v) AS pos FROM ("""
    + PAIRS_32_SQL
    + ")"
)
