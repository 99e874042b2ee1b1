"""Text sinks: tab-separated lines, per-column folders and multi-sink writes.

All writers go through Spark's file committer, so a failed or retried task
never leaves partial output. ``mode`` follows Spark: 'error' (the default)
fails when the output exists, 'overwrite' replaces it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.session import by_range, stage_table
from linemill.sources.sequence import path_exists, write_sequence_file


def text_line(cols: Sequence[str | Column], sep: str = "\t") -> Column:
    """Columns joined by ``sep``; NULL becomes an empty field instead of vanishing."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)


def write_kv_text(df: DataFrame, path: str, cols: Sequence[str | Column], mode: str = "error", sep: str = "\t",
                  compression: str | None = None, partition_by: Sequence[str] = ()) -> None:
    """Write one '<c1><TAB><c2>...' line per row, LF-terminated, in the rows' order."""
    out = df.select(*partition_by, text_line(cols, sep).alias("value"))
    writer = out.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_single_text_file(df: DataFrame, path: str, cols: Sequence[str | Column], mode: str = "error") -> None:
    """Write an already ordered DataFrame as one text file, keeping the order.

    ``coalesce(1)`` concatenates the partitions in order without a shuffle.
    """
    write_kv_text(df.coalesce(1), path, cols, mode)


def write_by_column(df: DataFrame, path: str, col: str, cols: Sequence[str], mode: str = "error",
                    folder_col: str = "_folder", partitions: int | None = None) -> None:
    """Write every row under a folder named by ``col``, keeping ``col`` in the line.

    The folder value is a copy of the column, so the record itself keeps the
    exact value (empty, with '/' or with trailing spaces). Rows are first
    range-partitioned on (value, record): each task then holds a contiguous
    run of values, so the output has about tasks + values files instead of
    tasks x values, and a value holding a third of the rows is still split
    over many tasks.
    """
    copied = df.withColumn(folder_col, F.col(col))
    ranged = by_range(copied, [folder_col, *cols], partitions)
    write_kv_text(ranged, path, cols, mode, partition_by=[folder_col])


def write_multi_format(df: DataFrame, base: str, sinks: Mapping[str, str], cols: Sequence[str], by_col: str | None = None,
                       mode: str = "error") -> dict[str, str]:
    """Write the same rows to several named sinks under ``base``.

    ``sinks`` maps a sink name to 'text', 'sequence' or 'by_column'. The rows
    are computed and stored once, so every sink gets the same ones even if
    executors are lost; the writes are separate jobs. All sinks are checked
    before the first one is written, so a call that can't succeed changes
    nothing: packed records, for example, can't replace existing ones. Returns
    the path of every sink.
    """
    paths = {name: f"{base.rstrip('/')}/{name}" for name in sinks}
    spark = df.sparkSession
    for name, kind in sinks.items():
        if kind not in ("text", "sequence", "by_column"):
            raise ValueError(f"unknown sink kind {kind!r}")
        if path_exists(spark, paths[name]) and (mode in ("error", "errorifexists") or (kind == "sequence" and mode != "ignore")):
            raise FileExistsError(f"output path {paths[name]} already exists")
    rows = stage_table(df, "sink-rows")
    for name, kind in sinks.items():
        if kind == "text":
            write_kv_text(rows, paths[name], cols, mode)
        elif kind == "sequence":
            write_sequence_file(rows, paths[name], cols[0], cols[1], "error" if mode == "overwrite" else mode)
        else:
            write_by_column(rows, paths[name], by_col or cols[0], cols, mode)
    return paths
