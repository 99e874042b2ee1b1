"""Small-file compaction and gzip archiving per directory (``small_files``).

Output layout: ``<out>/dir=<dir>/chunk=<nnnnn>/part-*``, one file per chunk,
so a directory's files read in path order give its lines in order. All rows of
one chunk go to one task, sorted by position, and the partitioned writer
keeps that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions import body_lines
from linemill.operators import archives
from linemill.operators import files as compaction
from linemill.operators.joins import broadcast_if_small, sized_broadcast_join
from linemill.session import scratch_path, stage_table
from linemill.sources.lines import read_small_files, read_table
from linemill.sources.sinks import write_kv_text

FILES_TABLE = "small_files"
OUTPUT_SCHEMA = "value string, dir string, chunk string"


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FILES_TABLE, ["dir", "file_name", "body"])


def merge_small_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(dir, pos, line)``: lines of each directory in file-name and line order."""
    return compaction.ordered_dir_lines(_files(spark, folder)).select("dir", "pos", "line")


def compact_small_files_unordered(spark: SparkSession, folder: str) -> DataFrame:
    """``(dir, line)``: every line of every file, order left open."""
    return compaction.file_lines(_files(spark, folder)).select("dir", "line")


def small_file_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """``(dir, files, lines, empty_files, unterminated_files)`` per directory.

    The figures that size a compaction: how many files and lines it merges,
    how many files are empty, and how many end without a final newline.
    """
    files = read_table(spark, folder, FILES_TABLE, ["dir", "body"])
    body = F.col("body")
    return files.groupBy("dir").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.size(body_lines(body))).cast("bigint").alias("lines"),
        F.count(F.when(body == "", 1)).alias("empty_files"),
        F.count(F.when((body != "") & ~body.endswith("\n"), 1)).alias("unterminated_files"),
    )


def gzip_archive(spark: SparkSession, folder: str, num_files: int = 4) -> DataFrame:
    """``(dir, pos, line)`` read back from a freshly written gzip archive."""
    out = scratch_path(spark, "gzip-archive")
    merge_small_files_job(_files(spark, folder), out, num_files=num_files, compression="gzip")
    return read_compacted(spark, out)


def small_file_archive(spark: SparkSession, folder: str, target_bytes: int = 16384) -> DataFrame:
    """``(dir, file_name, archive_no, start_byte, n_bytes)``: the index of freshly written archives."""
    out = scratch_path(spark, "small-file-archive")
    archives.write_archives(_files(spark, folder), out, target_bytes)
    return spark.read.parquet(f"{out}/index")


# ------------------------------------------------------------- file jobs


def _write_chunks(lines: DataFrame, out: str, compression: str | None, mode: str) -> None:
    chunked = lines.withColumn("chunk", F.lpad(F.col("_chunk").cast("string"), 5, "0"))
    ordered = chunked.repartition("dir", "chunk").sortWithinPartitions("dir", "chunk", "_order")
    write_kv_text(ordered, out, ["line"], mode, compression=compression, partition_by=["dir", "chunk"])


def files_needed(num_files: int, target_bytes: int | None):
    """Output files of a directory: ``num_files``, or as many as its text fills at ``target_bytes`` each."""
    size = F.sum(F.octet_length("body"))
    wanted = F.greatest(F.ceil(size / F.lit(target_bytes)), F.lit(1)) if target_bytes else F.first(F.lit(num_files))
    return wanted.cast("bigint").alias("_files")


def merge_small_files_job(files: DataFrame, out: str, num_files: int = 4, compression: str | None = None,
                          mode: str = "error", target_bytes: int | None = None) -> DataFrame:
    """Compact each directory into ``num_files`` LF-terminated text files, in order.

    A directory's lines are cut into ``num_files`` consecutive slices of equal
    size (fewer lines than files leaves some slices empty, and those write no
    file). With ``target_bytes`` each directory gets as many files as its size
    asks for instead. ``compression="gzip"`` writes a gzip archive.
    """
    lines = compaction.ordered_dir_lines(files)
    totals = files.groupBy("dir").agg(F.sum(F.size(body_lines(F.col("body")))).alias("_lines"), files_needed(num_files, target_bytes))
    sized = sized_broadcast_join(lines, totals, "dir")
    sliced = sized.withColumn("_chunk", compaction.chunk_of("pos", "_lines", F.col("_files"))).withColumn("_order", F.col("pos"))
    _write_chunks(sliced, out, compression, mode)
    return lines


def compact_unordered_job(files: DataFrame, out: str, num_files: int = 4, mode: str = "error",
                          target_bytes: int | None = None) -> DataFrame:
    """Compact each directory into at most ``num_files`` files, or files of about ``target_bytes``, lines in any order.

    Lines are spread over the files by a hash of their origin, so no sort and
    no per-directory numbering is needed.
    """
    lines = compaction.file_lines(files)
    sized = sized_broadcast_join(lines, files.groupBy("dir").agg(files_needed(num_files, target_bytes)), "dir")
    spread = sized.withColumn("_chunk", compaction.spread_chunk(F.col("_files"), "file_name", "line_no")).withColumn(
        "_order", F.lit(0)
    )
    _write_chunks(spread, out, None, mode)
    return lines.select("dir", "line")


def compact_files(spark: SparkSession, paths: str | list[str], out: str, num_files: int = 4, keep_order: bool = True,
                  compression: str | None = None, mode: str = "error", target_bytes: int | None = None) -> DataFrame:
    """Compact the files of one or more folders: ordered (name, then line order) or not.

    Each folder gives ``num_files`` files, or files of about ``target_bytes`` if that is set.
    """
    files = read_small_files(spark, paths)
    if keep_order:
        return merge_small_files_job(files, out, num_files, compression, mode, target_bytes)
    return compact_unordered_job(files, out, num_files, mode, target_bytes)


def compact_gzip(spark: SparkSession, paths: str | list[str], out: str, num_files: int = 4, mode: str = "error") -> DataFrame:
    """Archive the files of one or more folders as gzip text, keeping file and line order."""
    return compact_files(spark, paths, out, num_files, keep_order=True, compression="gzip", mode=mode)


def read_compacted(spark: SparkSession, out: str) -> DataFrame:
    """``(dir, pos, line)`` from compacted output, numbering lines in path and line order.

    Every file block is read by one task in order, so a row's index in its
    block is its row id minus the block's first row id; a small table of
    blocks gives each block's offset in its directory.
    """
    raw = spark.read.schema(OUTPUT_SCHEMA).option("lineSep", "\n").text(out)
    tagged = raw.select(
        F.coalesce("dir", F.lit("")).alias("dir"),  # an empty name is stored as a null partition value
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    tagged = stage_table(tagged, "compacted-read")
    blocks = tagged.groupBy("dir", "_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("dir").orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("dir", "_file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    joined = tagged.join(broadcast_if_small(blocks), ["dir", "_file", "_block"])
    pos = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint")
    return joined.select("dir", pos.alias("pos"), "line")


# ------------------------------------- expected results as DuckDB SQL

# Lines end at LF, a CR before LF is dropped, a final LF closes the last line.
FILE_LINES_SQL = r"""
SELECT dir, file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (SELECT dir, file_name,
             CASE WHEN body = '' OR suffix(body, chr(10)) THEN parts[1:len(parts) - 1] ELSE parts END AS lines
      FROM (SELECT dir, file_name, body, regexp_split_to_array(body, '\r?\n') AS parts FROM small_files))
"""

MERGE_SMALL_FILES_SQL = (
    r"SELECT dir, row_number() OVER (PARTITION BY dir ORDER BY file_name, line_no) AS pos, line FROM ("
    + FILE_LINES_SQL
    + ")"
)

GZIP_ARCHIVE_SQL = MERGE_SMALL_FILES_SQL

COMPACT_SMALL_FILES_UNORDERED_SQL = r"SELECT dir, line FROM (" + FILE_LINES_SQL + ")"

STREAMING_MERGE_SMALL_FILES_SQL = r"SELECT dir, file_name, CAST(line_no AS BIGINT) AS line_no, line FROM (" + FILE_LINES_SQL + ")"

SMALL_FILE_SIZES_SQL = r"""
SELECT f.dir, f.files, coalesce(l.lines, 0) AS lines, f.empty_files, f.unterminated_files
FROM (SELECT dir, count(*) AS files, count(*) FILTER (WHERE body = '') AS empty_files,
             count(*) FILTER (WHERE body <> '' AND NOT suffix(body, chr(10))) AS unterminated_files
      FROM small_files GROUP BY dir) f
LEFT JOIN (SELECT dir, count(*) AS lines FROM (""" + FILE_LINES_SQL + r""") GROUP BY dir) l USING (dir)
"""
