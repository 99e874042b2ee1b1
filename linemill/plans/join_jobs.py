"""Fact-to-address jobs: trailing-key facts joined to a latest-wins dimension.

Facts (``factory_lines``) end in an integer id; dimension lines
(``address_lines``) start with one. The dimension is resolved to one place
per id (the highest line number wins) and broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators import joins, records, spelling
from linemill.sources.lines import read_table
from linemill.sources.sinks import write_single_text_file

FACT_TABLE = "factory_lines"
DIM_TABLE = "address_lines"


def _facts(spark: SparkSession, folder: str, columns=("file_path", "line_no", "line")) -> DataFrame:
    return read_table(spark, folder, FACT_TABLE, list(columns))


def resolve_addresses(dim_lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """``(id, place, line_no)``: one row per id from its last valid line."""
    parsed = records.parse_addresses(dim_lines, on_error=on_error)
    return joins.latest_per_key(parsed, "id", "line_no", ["place"])


def extract_trailing_key(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """``(file_path, line_no, name, id)`` for every valid fact line."""
    return records.extract_trailing_key(_facts(spark, folder), on_error=on_error)


def factory_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return records.fact_line_rejects(_facts(spark, folder))


def address_latest(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    return resolve_addresses(read_table(spark, folder, DIM_TABLE, ["line_no", "line"]), on_error)


def address_replacements(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """``(id, lines, first_line_no, last_line_no, place)`` for ids given by several valid lines.

    ``place`` is the one that wins (from the last line); the earlier lines are
    the ones a latest-wins lookup replaces.
    """
    parsed = records.parse_addresses(read_table(spark, folder, DIM_TABLE, ["line_no", "line"]), on_error=on_error)
    grouped = parsed.groupBy("id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line_no").alias("first_line_no"),
        F.max(F.struct("line_no", "place")).alias("_last"),
    )
    return grouped.filter(F.col("lines") > 1).select(
        "id", "lines", "first_line_no", F.col("_last.line_no").alias("last_line_no"), F.col("_last.place").alias("place")
    )


def address_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return records.address_line_rejects(read_table(spark, folder, DIM_TABLE, ["line_no", "line"]))


def join_facts_to_addresses(facts: DataFrame, dim: DataFrame, on_error: str = "fail") -> DataFrame:
    """``(file_path, line_no, name, id, place)`` for facts whose id has a place."""
    parsed = records.extract_trailing_key(facts, on_error=on_error)
    resolved = resolve_addresses(dim, on_error).select("id", "place")
    joined = joins.sized_broadcast_join(parsed, resolved, "id")
    return joined.select("file_path", "line_no", "name", "id", "place")


def factory_address_join(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    return join_facts_to_addresses(_facts(spark, folder), read_table(spark, folder, DIM_TABLE, ["line_no", "line"]), on_error)


def address_report(facts: DataFrame, dim: DataFrame, on_error: str = "fail") -> DataFrame:
    """``(pos, line)``: header at 0, then distinct joined lines in byte order."""
    parsed = records.extract_trailing_key(facts, on_error=on_error, keep=("line",))
    resolved = resolve_addresses(dim, on_error).select("id", "place")
    return joins.join_report(parsed, resolved)


def factory_address_report(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    return address_report(_facts(spark, folder, ("line",)), read_table(spark, folder, DIM_TABLE, ["line_no", "line"]), on_error)


def id_coverage(facts: DataFrame, dim: DataFrame, on_error: str = "fail") -> DataFrame:
    """``(id, place, facts, names)`` for every id of either side: its place, its fact lines and their distinct names.

    Both sides have one row per id before they are joined, and names are counted
    through ``(id, name)``, so an id that most facts share costs a row per name and task.
    """
    named = records.extract_trailing_key(facts, on_error=on_error, keep=()).groupBy("id", "name").agg(F.count(F.lit(1)).alias("n"))
    counted = named.groupBy("id").agg(F.sum("n").alias("facts"), F.count(F.lit(1)).alias("names"))
    both = counted.join(resolve_addresses(dim, on_error).select("id", "place"), "id", "full_outer")
    return both.select("id", "place", F.coalesce("facts", F.lit(0)).cast("bigint").alias("facts"), F.coalesce("names", F.lit(0)).cast("bigint").alias("names"))


def factory_address_coverage(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """``(id, place, facts, names)``: ids without a place or without facts are those that the joined report leaves out."""
    return id_coverage(_facts(spark, folder, ("line",)), read_table(spark, folder, DIM_TABLE, ["line_no", "line"]), on_error)


def factory_name_corrections(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """``(name, n, suggestion, suggestion_n)``: for names that look misspelled, the most frequent name a character away."""
    return spelling.corrections(records.extract_trailing_key(_facts(spark, folder, ("line",)), on_error=on_error, keep=()))


def factory_address_report_job(facts: DataFrame, dim: DataFrame, out: str, on_error: str = "fail",
                               mode: str = "error") -> DataFrame:
    """Write the report as one text file: header first, then lines in order."""
    report = address_report(facts, dim, on_error)
    write_single_text_file(report.orderBy("pos"), out, ["line"], mode)
    return report


# ------------------------------------- expected results as DuckDB SQL

# Fact lines: one final CR and trailing spaces dropped; id is the last space-separated piece.
FACT_PARSE_SQL = r"""
SELECT file_path, line_no, line, t, id_text,
       CASE WHEN position(' ' IN t) > 0 THEN left(t, length(t) - length(id_text) - 1) ELSE '' END AS name,
       CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS INTEGER) END AS id
FROM (SELECT file_path, line_no, line, t, regexp_extract(t, '[^ ]*$') AS id_text
      FROM (SELECT file_path, line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), ' +$', '') AS t
            FROM factory_lines))
"""

EXTRACT_TRAILING_KEY_SQL = r"SELECT file_path, line_no, name, id FROM (" + FACT_PARSE_SQL + ") WHERE id IS NOT NULL"

FACTORY_LINE_REJECTS_SQL = r"SELECT file_path, line_no, line FROM (" + FACT_PARSE_SQL + ") WHERE id IS NULL"

# Dimension lines: id before the first space, place after it stripped of U+0000..U+0020.
ADDRESS_PARSE_SQL = r"""
SELECT line_no, line,
       CASE WHEN sp > 0 AND regexp_full_match(left(line, sp - 1), '[+-]?[0-9]+')
            THEN TRY_CAST(left(line, sp - 1) AS INTEGER) END AS id,
       CASE WHEN sp > 0 THEN regexp_replace(substr(line, sp + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS place
FROM (SELECT line_no, line, position(' ' IN line) AS sp FROM address_lines)
"""

ADDRESS_LATEST_SQL = (
    r"SELECT id, arg_max(place, line_no) AS place, max(line_no) AS line_no FROM ("
    + ADDRESS_PARSE_SQL
    + ") WHERE id IS NOT NULL AND place <> '' GROUP BY id"
)

ADDRESS_LINE_REJECTS_SQL = (
    r"SELECT line_no, line FROM (" + ADDRESS_PARSE_SQL + ") WHERE id IS NULL OR place IS NULL OR place = ''"
)

FACTORY_ADDRESS_JOIN_SQL = (
    r"SELECT f.file_path, f.line_no, f.name, f.id, a.place FROM ("
    + EXTRACT_TRAILING_KEY_SQL
    + ") f JOIN ("
    + ADDRESS_LATEST_SQL
    + ") a USING (id)"
)

FACTORY_ADDRESS_COVERAGE_SQL = (
    r"""SELECT id, a.place, coalesce(f.facts, 0) AS facts, coalesce(f.names, 0) AS names
FROM (SELECT id, count(*) AS facts, count(DISTINCT name) AS names FROM ("""
    + EXTRACT_TRAILING_KEY_SQL
    + ") GROUP BY id) f FULL JOIN ("
    + ADDRESS_LATEST_SQL
    + ") a USING (id)"
)

STREAMING_FACTORY_ADDRESS_JOIN_SQL = FACTORY_ADDRESS_JOIN_SQL

FACTORY_ADDRESS_REPORT_SQL = (
    r"""WITH texts AS (
  SELECT DISTINCT concat(regexp_replace(f.line, '\r$', ''), ' ', a.place) AS line
  FROM (""" + FACT_PARSE_SQL + r""") f JOIN (""" + ADDRESS_LATEST_SQL + r""") a USING (id)
  WHERE f.id IS NOT NULL)
SELECT row_number() OVER (ORDER BY line) AS pos, line FROM texts
UNION ALL
SELECT 0, concat_ws(chr(9), 'factoryname', 'addressID', 'addressname') WHERE EXISTS (SELECT 1 FROM texts)"""
)

ADDRESS_REPLACEMENTS_SQL = (
    r"""SELECT id, count(*) AS lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       arg_max(place, line_no) AS place FROM ("""
    + ADDRESS_PARSE_SQL
    + ") WHERE id IS NOT NULL AND place <> '' GROUP BY id HAVING count(*) > 1"
)
