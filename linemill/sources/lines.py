"""Readers for line-oriented inputs and for tables that hold lines.

``read_lines`` scans text files or folders with an explicit schema and tags
every line with its file's base name, decoded from the scan's metadata path
(Spark percent-encodes it). Lines split at LF only, so a final CR stays in
the line, as stored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from linemill.functions import base_name
from linemill.session import folders_shared_by_tasks

EMPTY_NAME = "__HIVE_DEFAULT_PARTITION__"  # how partitioned folders spell an empty name
LINE_SCHEMA = StructType([StructField("value", StringType(), True)])


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``, optionally pruned to columns."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def decoded_path(path_col=None):
    """The scan's file path as plain text ('%20' back to a space, '+' kept)."""
    raw = path_col if path_col is not None else F.col("_metadata.file_path")
    return F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, paths: str | Sequence[str], with_path: bool = False,
               with_order: bool = False) -> DataFrame:
    """``(source_file, line)`` from text files or folders.

    ``with_path`` adds ``file_path``; ``with_order`` adds ``line_order``, a
    struct (file path, split start, row id) that increases with the line's
    position in its file, for jobs where a later line replaces an earlier one.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.schema(LINE_SCHEMA).option("lineSep", "\n").text(list(paths))
    path = decoded_path()
    cols = [base_name(path).alias("source_file"), F.col("value").alias("line")]
    if with_path:
        cols.insert(0, path.alias("file_path"))
    if with_order:
        order = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("row"),
        )
        cols.append(order.alias("line_order"))
    return raw.select(*cols)


def _delivered_name(path: Column) -> Column:
    """The ``<name>`` of a folder ``source_file=<name>`` that holds the file, or else the file's own name."""
    folder = F.regexp_extract(path, "/source_file=([^/]*)/[^/]*$", 1)
    return F.when(folder == "", base_name(path)).when(folder == EMPTY_NAME, "").otherwise(decoded_path(folder))


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``(source_file, line)`` over text files as they land anywhere under ``folder``.

    Spark skips names that start with '_' or '.'. Such files can be delivered in
    a folder ``source_file=<name>``, as ``partitionBy`` writes it.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = decoded_path()
    with folders_shared_by_tasks(spark):
        lines = reader.text(folder)
    return lines.select(_delivered_name(path).alias("source_file"), F.col("value").alias("line"))


def tag_source_file(lines: DataFrame, path_col: str = "file_path", line_col: str = "line") -> DataFrame:
    """``(source_file, line)`` for a table of lines that carries each line's file path."""
    return lines.select(base_name(F.col(path_col)).alias("source_file"), F.col(line_col).alias("line"))


def _read_hidden_files(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """``(dir, file_name, body)`` of non-empty files that Spark's own scans skip, each read by one task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, inner = fs.FileSystem.from_uri(quote(path, safe=":/@"))
                with store.open_input_stream(inner) as stream:
                    body = stream.read().decode("utf-8", errors="replace")
                folder, _, name = path.rpartition("/")
                if body:
                    yield pa.RecordBatch.from_pydict({"dir": [folder], "file_name": [name], "body": [body]})

    # Hadoop writes file:/x where scans report file:///x.
    rows = [(re.sub(r"^([A-Za-z][A-Za-z0-9+.-]*):/(?!/)", r"\1:///", f),) for f in files]
    return spark.createDataFrame(rows, "path string").mapInArrow(run, "dir string, file_name string, body string")


def read_small_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``(dir, file_name, body)``: one row per non-empty file directly inside the given folders.

    Each file is read whole by one task, and Spark lists the folders, in tasks
    if there are many. Its scans skip names starting with '_' or '.'; those are
    listed apart, and tasks read them through Arrow's file systems; a store
    that Arrow can't open fails the job. Empty files give no row, which changes
    nothing downstream because an empty file has no lines.
    """
    from linemill.sources.sequence import hidden_files

    folders = [paths] if isinstance(paths, str) else list(paths)
    hidden = hidden_files(spark, folders)
    seen = [folder for folder in folders if folder not in hidden]
    if not seen:
        return _read_hidden_files(spark, hidden)
    raw = spark.read.schema(LINE_SCHEMA).text(seen, wholetext=True)
    path = decoded_path()
    name = base_name(path)
    folder = F.expr("substring(p, 1, length(p) - length(n) - 1)")
    scanned = raw.select(path.alias("p"), name.alias("n"), F.col("value").alias("body")).select(
        folder.alias("dir"), F.col("n").alias("file_name"), "body"
    )
    return scanned.unionByName(_read_hidden_files(spark, hidden)) if hidden else scanned
