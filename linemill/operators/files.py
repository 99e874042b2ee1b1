"""Small-file compaction: turning many file bodies into ordered lines.

A table of files ``(dir, file_name, body)`` is exploded into one row per line.
Ordered compaction numbers the lines of each directory in file-name order
(UTF-8 bytes) and line order; unordered compaction only spreads lines evenly
over a fixed number of output files per directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions import body_lines
from linemill.operators.ordering import with_positions


def file_lines(files: DataFrame, dir_col: str = "dir", name_col: str = "file_name", body_col: str = "body") -> DataFrame:
    """``(dir, file_name, line_no, line)``: every line of every file, 1-based.

    A CR before an LF is removed, a final LF closes the last line, a file
    without a final newline keeps its last line whole and an empty file has no
    lines.
    """
    exploded = files.select(dir_col, name_col, F.posexplode(body_lines(F.col(body_col))).alias("_i", "line"))
    return exploded.select(dir_col, name_col, (F.col("_i") + 1).cast("bigint").alias("line_no"), "line")


def ordered_dir_lines(files: DataFrame, dir_col: str = "dir", name_col: str = "file_name", body_col: str = "body") -> DataFrame:
    """``(dir, pos, line, file_name, line_no)``: lines numbered per directory.

    ``pos`` is the 1-based position in the concatenation of the directory's
    files taken in file-name order.
    """
    lines = file_lines(files, dir_col, name_col, body_col)
    return with_positions(lines, [name_col, "line_no"], group_cols=[dir_col])


def chunk_of(pos_col: str, count_col: str, num_files: Column):
    """0-based output file of a line: equal consecutive slices of the directory."""
    return F.floor((F.col(pos_col) - 1) * num_files / F.greatest(F.col(count_col), F.lit(1))).cast("int")


def spread_chunk(num_files: Column, *cols: str):
    """An output file for order-free compaction, spread by a hash of the row."""
    return F.pmod(F.xxhash64(*cols), num_files).cast("int")
