"""Integer jobs over number lines (``number_lines``) or number text files.

Blank lines are skipped before any grouping; malformed lines fail the job
unless ``on_error="drop"``. The chained mean runs as three Spark jobs linked
by their written summaries, as a scheduler-free equivalent of a job graph:
the sum and count jobs run concurrently and the mean job starts only after
both have committed their output.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions import parse_long, strip_controls
from linemill.functions.dates import utc_day
from linemill.operators import records, stats
from linemill.operators.percentiles import exact_percentiles
from linemill.operators.words import with_source_file
from linemill.session import by_range, scratch_path, stage_table
from linemill.sources.lines import read_lines, read_table
from linemill.sources.sinks import write_kv_text, write_single_text_file

NUMBER_TABLE = "number_lines"


def _values(spark: SparkSession, folder: str, on_error: str, columns=("file_path", "line_no", "line")) -> DataFrame:
    return records.load_numbers(read_table(spark, folder, NUMBER_TABLE, list(columns)), on_error=on_error)


def load_numbers(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """``(file_path, line_no, value)`` for every parsed line."""
    return _values(spark, folder, on_error)


def number_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_path, line_no, line)`` for non-blank lines that are not 64-bit integers."""
    return records.number_line_rejects(read_table(spark, folder, NUMBER_TABLE, ["file_path", "line_no", "line"]))


def number_stats(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """``(max, min, avg, sum)`` over every parsed value; no row when there are none."""
    return stats.number_stats(_values(spark, folder, on_error, ("line",)))


def number_stats_by_file(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """``(source_file, max, min, avg, sum)`` per file base name."""
    values = with_source_file(_values(spark, folder, on_error, ("file_path", "line")))
    return stats.number_stats(values, by=["source_file"])


def number_percentiles_by_file(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """``(source_file, n, p50, p90, p99)``: exact percentiles per file base name."""
    values = with_source_file(_values(spark, folder, on_error, ("file_path", "line")))
    return exact_percentiles(values, "source_file")


def sorted_deliveries(lines: DataFrame) -> DataFrame:
    """``(day, file_path, line_no, line, kind, value)``: each line once, on the UTC day it first arrived.

    Rows with the same path and line number are copies. ``kind`` is 'blank', 'loaded' or 'malformed'.
    """
    once = lines.groupBy("file_path", "line_no").agg(F.min(F.struct("ingested_at", "line")).alias("row"))
    text, value = strip_controls("line"), parse_long(strip_controls("line"))
    kind = F.when(text == "", "blank").when(value.isNotNull(), "loaded").otherwise("malformed")
    return once.select(utc_day("row.ingested_at").alias("day"), "file_path", "line_no", F.col("row.line").alias("line")).withColumn("kind", kind).withColumn("value", value)


def daily_balance(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``(day, delivered, repeated, blank, malformed, loaded, total)``; delivered rows are repeated, blank, malformed or loaded."""
    arrived = lines.groupBy(utc_day("ingested_at").alias("day")).agg(F.count(F.lit(1)).alias("delivered"))
    kinds = ("blank", "malformed", "loaded")
    counts = deliveries.groupBy("day").agg(*(F.count_if(F.col("kind") == k).alias(k) for k in kinds), F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
    zero = {k: F.coalesce(F.col(k), F.lit(0)).cast("bigint") for k in kinds}
    both = arrived.join(counts, "day", "left")
    return both.select("day", "delivered", (F.col("delivered") - sum(zero.values())).alias("repeated"), *(c.alias(k) for k, c in zero.items()),
                       F.coalesce("total", F.lit(0)).cast("decimal(38,0)").alias("total"))


def number_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """The balance of each day of delivered number lines."""
    lines = read_table(spark, folder, NUMBER_TABLE, ["file_path", "line_no", "line", "ingested_at"])
    return daily_balance(lines, sorted_deliveries(lines))


def stats_report(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """``(source_file, metric, label, value)``: one row per file and metric."""
    return stats.stats_report(number_stats_by_file(spark, folder, on_error), source_col="source_file")


def sum_and_count(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """``(label, value)``: the 'SUM' and 'COUNT' summary rows."""
    return stats.sum_and_count(_values(spark, folder, on_error, ("line",)))


def chained_mean(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """``(avg)`` from the three chained jobs, run in a fresh scratch folder."""
    lines = read_table(spark, folder, NUMBER_TABLE, ["line"])
    return chained_mean_job(spark, lines, scratch_path(spark, "chained-mean"), on_error=on_error)


# ------------------------------------------------------------- file jobs


def read_summaries(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``(label, value)`` rows from 'LABEL<TAB>value' summary files; a value that is no integer fails the job."""
    raw = spark.read.text(list(paths))
    return raw.select(
        F.substring_index("value", "\t", 1).alias("label"),
        F.substring_index("value", "\t", -1).cast("decimal(38,0)").alias("value"),
    )


def chained_mean_job(spark: SparkSession, lines: DataFrame, base: str, line_col: str = "line",
                     on_error: str = "fail", mode: str = "error") -> DataFrame:
    """Sum job and count job, then the mean job over their written summaries.

    Writes '<base>/sum' (SUM<TAB>value), '<base>/count' (COUNT<TAB>value) and
    '<base>/avg' (AVG<TAB>value). A failing job raises, so the chain stops
    with an error and the mean job never starts. Returns the mean read back
    from the summaries.
    """
    values = records.load_numbers(lines, line_col=line_col, on_error=on_error, keep=())
    sum_path, count_path, avg_path = f"{base}/sum", f"{base}/count", f"{base}/avg"

    def sum_job():
        total = values.agg(F.coalesce(F.sum(F.col("value").cast("decimal(20,0)")), F.lit(0)).alias("value"))
        write_single_text_file(total, sum_path, [F.lit("SUM"), "value"], mode)

    def count_job():
        count = values.agg(F.count("value").alias("value"))
        write_single_text_file(count, count_path, [F.lit("COUNT"), "value"], mode)

    with ThreadPoolExecutor(max_workers=2) as pool:
        for future in [pool.submit(sum_job), pool.submit(count_job)]:
            future.result()
    mean = stats.mean_from_summaries(read_summaries(spark, [sum_path, count_path]))
    write_single_text_file(mean, avg_path, [F.lit("AVG"), "avg"], mode)
    return mean


def daily_load_job(lines: DataFrame, out: str, quarantine: str) -> DataFrame:
    """Load values to ``out`` and malformed lines, as stored, to ``quarantine``, both Parquet tables by day; returns the balance.

    The days of this delivery replace what the tables had for them, so running
    again leaves the same tables; other days stay.
    """
    deliveries = stage_table(sorted_deliveries(lines), "deliveries")
    for kind, path, columns in (("loaded", out, ["file_path", "line_no", "value"]), ("malformed", quarantine, ["file_path", "line_no", "line"])):
        rows = deliveries.where(F.col("kind") == kind).select("day", *columns)
        by_range(rows, ["day", "file_path", "line_no"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    return daily_balance(lines, deliveries)


def number_stats_job(spark: SparkSession, inputs: str | Sequence[str], out: str, on_error: str = "fail",
                     mode: str = "error") -> DataFrame:
    """Global statistics of number files, written as 'max|min|avg|sum<TAB>value' lines."""
    values = records.load_numbers(read_lines(spark, inputs), on_error=on_error, keep=())
    result = stats.number_stats(values)
    report = stats.stats_report(result, metrics=("max", "min", "avg", "sum"))
    write_single_text_file(report, out, ["label", "value"], mode)
    return result


def number_stats_by_file_job(spark: SparkSession, inputs: str | Sequence[str], out: str, on_error: str = "fail",
                             mode: str = "error") -> DataFrame:
    """Per-file statistics written as '<file>-sum|max|min|avg<TAB>value' lines."""
    values = records.load_numbers(read_lines(spark, inputs), on_error=on_error, keep=("source_file",))
    result = stats.number_stats(values, by=["source_file"])
    write_kv_text(stats.stats_report(result, source_col="source_file"), out, ["label", "value"], mode)
    return result


def sum_and_count_job(spark: SparkSession, inputs: str | Sequence[str], out: str, on_error: str = "fail",
                      mode: str = "error") -> DataFrame:
    """'SUM<TAB>value' and 'COUNT<TAB>value' lines for number files."""
    values = records.load_numbers(read_lines(spark, inputs), on_error=on_error, keep=())
    summary = stats.sum_and_count(values)
    write_single_text_file(summary, out, ["label", "value"], mode)
    return summary


# ------------------------------------- expected results as DuckDB SQL

# Lines stripped of U+0000..U+0020 at both ends; valid when a signed 64-bit integer.
NUMBER_PARSE_SQL = r"""
SELECT file_path, line_no, line, s, s = '' AS blank,
       CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS value
FROM (SELECT file_path, line_no, line,
             regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM number_lines)
"""

NUMBER_VALUES_SQL = r"SELECT file_path, line_no, value FROM (" + NUMBER_PARSE_SQL + ") WHERE NOT blank AND value IS NOT NULL"

LOAD_NUMBERS_SQL = NUMBER_VALUES_SQL

NUMBER_LINE_REJECTS_SQL = r"SELECT file_path, line_no, line FROM (" + NUMBER_PARSE_SQL + ") WHERE NOT blank AND value IS NULL"

NUMBER_STATS_SQL = (
    r"""SELECT max(value) AS max, min(value) AS min, CAST(sum(value) // count(*) AS BIGINT) AS avg,
       CAST(sum(value) AS BIGINT) AS sum FROM ("""
    + NUMBER_VALUES_SQL
    + ") HAVING count(*) > 0"
)

NUMBER_STATS_BY_FILE_SQL = (
    r"""SELECT regexp_extract(file_path, '[^/]*$') AS source_file, max(value) AS max, min(value) AS min,
       CAST(sum(value) // count(*) AS BIGINT) AS avg, CAST(sum(value) AS BIGINT) AS sum FROM ("""
    + NUMBER_VALUES_SQL
    + ") GROUP BY 1"
)

NUMBER_PERCENTILES_BY_FILE_SQL = (
    r"""SELECT source_file, max(n) AS n, min(value) FILTER (WHERE 100 * place >= 50 * n) AS p50,
       min(value) FILTER (WHERE 100 * place >= 90 * n) AS p90, min(value) FILTER (WHERE 100 * place >= 99 * n) AS p99
FROM (SELECT source_file, value, row_number() OVER (PARTITION BY source_file ORDER BY value) AS place,
             count(*) OVER (PARTITION BY source_file) AS n
      FROM (SELECT regexp_extract(file_path, '[^/]*$') AS source_file, value FROM ("""
    + NUMBER_VALUES_SQL
    + "))) GROUP BY source_file"
)

NUMBER_DAILY_LOAD_SQL = r"""
WITH p AS (SELECT file_path, line_no, ingested_at, s = '' AS blank, CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS value
           FROM (SELECT *, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM number_lines)),
  q AS (SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, blank, value, row_number() OVER (PARTITION BY file_path, line_no ORDER BY ingested_at) AS copy FROM p)
SELECT day, count(*) AS delivered, count(*) FILTER (WHERE copy > 1) AS repeated, count(*) FILTER (WHERE copy = 1 AND blank) AS blank,
       count(*) FILTER (WHERE copy = 1 AND NOT blank AND value IS NULL) AS malformed, count(*) FILTER (WHERE copy = 1 AND value IS NOT NULL) AS loaded,
       CAST(coalesce(sum(value) FILTER (WHERE copy = 1), 0) AS DECIMAL(38,0)) AS total
FROM q GROUP BY day
"""

STATS_REPORT_SQL = (
    r"""SELECT source_file, metric, concat(source_file, '-', metric) AS label, value FROM ("""
    + NUMBER_STATS_BY_FILE_SQL
    + r""") UNPIVOT (value FOR metric IN ("sum", "max", "min", "avg"))"""
)

SUM_AND_COUNT_SQL = (
    r"SELECT 'SUM' AS label, CAST(coalesce(sum(value), 0) AS BIGINT) AS value FROM ("
    + NUMBER_VALUES_SQL
    + ") UNION ALL SELECT 'COUNT', count(*) FROM ("
    + NUMBER_VALUES_SQL
    + ")"
)

MEAN_OF_NUMBERS_SQL = (
    r"SELECT CASE WHEN count(*) = 0 THEN NULL ELSE CAST(sum(value) AS DOUBLE) / count(*) END AS avg FROM ("
    + NUMBER_VALUES_SQL
    + ")"
)

CHAINED_MEAN_SQL = MEAN_OF_NUMBERS_SQL

MEAN_FROM_SUMMARIES_SQL = MEAN_OF_NUMBERS_SQL

STREAMING_NUMBER_STATS_SQL = NUMBER_STATS_BY_FILE_SQL
