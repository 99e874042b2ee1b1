"""Contact routing: project contact lines and write them to several sinks.

One pass computes ``(city, value)``; it is persisted and written to the
default output, per-city folders, a named text output and a named
(Text, Text) SequenceFile output, so every sink holds the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions import apply_on_error, drop_final_cr, evaluate_once
from linemill.operators import records
from linemill.operators.components import connected_components
from linemill.operators.ordering import with_positions
from linemill.session import stage_table
from linemill.sources.lines import read_table
from linemill.sources.sinks import write_multi_format

CONTACT_TABLE = "contact_lines"

CONTACT_SINKS = {"default": "text", "by_city": "by_column", "named_text": "text", "named_packed": "sequence"}


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CONTACT_TABLE, ["file_path", "line_no", "line"])


def contacts_by_city(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """``(city, value)`` for every contact line with at least five fields."""
    return records.project_contacts(_lines(spark, folder), on_error=on_error)


def contact_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return records.contact_line_rejects(_lines(spark, folder))


def city_contact_counts(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """``(city, n)``: valid contacts per city, the size of each per-city folder."""
    projected = records.project_contacts(_lines(spark, folder), on_error=on_error)
    return projected.groupBy("city").agg(F.count(F.lit(1)).alias("n"))


def group_contacts(lines: DataFrame, line_col: str = "line", on_error: str = "fail") -> DataFrame:
    """``(name, city, tel, group_size, group_first)`` for each distinct contact.

    Contacts with the same telephone number, or the same name and city, belong
    together, directly or through others. Each is linked only to the first one
    with its number or name, so a number shared by many costs a link for each.
    """
    parts = evaluate_once(lines, [line_col], {"_p": F.split(drop_final_cr(F.coalesce(F.col(line_col), F.lit(""))), ",")})
    valid = apply_on_error(parts, F.size("_p") < 5, on_error, "contact line", F.col(line_col))
    contacts = valid.select(*(F.get("_p", F.lit(i)).alias(c) for c, i in (("name", 1), ("city", 3), ("tel", 4)))).distinct()
    text = F.concat_ws(",", "name", "city", "tel")
    # Fields can't hold a comma, so the texts are distinct, and the smallest number of a group is its first text.
    contacts = stage_table(with_positions(contacts.withColumn("text", text), ["text"], name="id"), "contacts")
    keys = [(F.col("tel").rlike("[0-9]"), ["tel"]), ((F.col("name") != "") & (F.col("city") != ""), ["name", "city"])]
    links = None
    for usable, columns in keys:
        some = contacts.where(usable)
        found = some.join(some.groupBy(*columns).agg(F.min("id").alias("b")), columns).where("id != b").select(F.col("id").alias("a"), "b")
        links = found if links is None else links.unionByName(found)
    groups = connected_components(links).toDF("id", "group")
    member = contacts.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    sizes = member.groupBy("group").agg(F.count(F.lit(1)).alias("group_size"), F.min("text").alias("group_first"))
    return member.join(sizes, "group").select("name", "city", "tel", "group_size", "group_first")


def contact_groups(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """Contacts with the size and first member of the group they belong to."""
    return group_contacts(read_table(spark, folder, CONTACT_TABLE, ["line"]), on_error=on_error)


def contacts_by_city_job(lines: DataFrame, base: str, on_error: str = "fail", mode: str = "error") -> dict[str, str]:
    """Write 'city<TAB>value' records to every sink in ``CONTACT_SINKS`` under ``base``."""
    projected = records.project_contacts(lines, on_error=on_error)
    return write_multi_format(projected, base, CONTACT_SINKS, ["city", "value"], by_col="city", mode=mode)


# ------------------------------------- expected results as DuckDB SQL

# One final CR dropped, split on every comma; at least five fields.
CONTACT_PARSE_SQL = r"""
SELECT file_path, line_no, line, parts FROM (
  SELECT file_path, line_no, line, string_split(regexp_replace(line, '\r$', ''), ',') AS parts FROM contact_lines)
"""

CONTACTS_BY_CITY_SQL = (
    r"SELECT parts[4] AS city, concat('Name:', parts[2], ', Tel:', parts[5]) AS value FROM ("
    + CONTACT_PARSE_SQL
    + ") WHERE len(parts) >= 5"
)

STREAMING_CONTACTS_BY_CITY_SQL = CONTACTS_BY_CITY_SQL

CONTACT_LINE_REJECTS_SQL = r"SELECT file_path, line_no, line FROM (" + CONTACT_PARSE_SQL + ") WHERE len(parts) < 5"

CITY_CONTACT_COUNTS_SQL = (
    r"SELECT parts[4] AS city, count(*) AS n FROM (" + CONTACT_PARSE_SQL + ") WHERE len(parts) >= 5 GROUP BY 1"
)
