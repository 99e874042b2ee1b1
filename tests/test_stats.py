"""Integer statistics, summaries and key-length shares."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from helpers import rows
from linemill.functions import base_name
from linemill.operators import records, stats

VALUES = [("file1", 3), ("file1", -10), ("file2", 5), ("file2", 6), ("file2", 9)]


def values_df(spark, data=VALUES):
    return spark.createDataFrame(data, "source_file string, value bigint")


def test_number_stats(spark):
    assert rows(stats.number_stats(values_df(spark))) == [(9, -10, 2, 13)]
    assert rows(stats.number_stats(values_df(spark), by=["source_file"])) == [("file1", 3, -10, -3, -7), ("file2", 9, 5, 6, 20)]


def test_number_stats_empty_gives_no_row(spark):
    assert stats.number_stats(values_df(spark, [])).count() == 0


def test_sum_overflow_raises(spark):
    df = values_df(spark, [("f", 9223372036854775807), ("f", 1)])
    with pytest.raises(PySparkException):
        stats.number_stats(df).collect()


def test_stats_report(spark):
    report = rows(stats.stats_report(stats.number_stats(values_df(spark), by=["source_file"]), "source_file"))
    assert ("file1", "avg", "file1-avg", -3) in report and len(report) == 8
    plain = rows(stats.stats_report(stats.number_stats(values_df(spark))), "label", "value")
    assert plain == [("avg", 2), ("max", 9), ("min", -10), ("sum", 13)]


def test_sum_and_count_and_mean(spark):
    summary = stats.sum_and_count(values_df(spark))
    assert rows(summary) == [("COUNT", 5), ("SUM", 13)]
    assert rows(stats.mean_from_summaries(summary)) == [(2.6,)]
    empty = stats.sum_and_count(values_df(spark, []))
    assert rows(empty) == [("COUNT", 0), ("SUM", 0)]
    assert rows(stats.mean_from_summaries(empty)) == [(None,)]


def test_mean_adds_every_summary_and_ignores_other_labels(spark):
    a = spark.createDataFrame([("SUM", 10), ("COUNT", 2), ("AVG", 99)], "label string, value bigint")
    b = spark.createDataFrame([("SUM", 5), ("COUNT", 3)], "label string, value bigint")
    assert rows(stats.mean_from_summaries(a, b)) == [(3.0,)]


RECORDS = [(7, "a#x#file1"), (7, "b#x#file2"), (42, "c#x#file1"), (-3, "d##file10"), (100, "e#x#file2#more"), (8, "f#x#file1")]


def test_key_length_distribution(spark):
    df = spark.createDataFrame(RECORDS, "key bigint, value string")
    got = rows(stats.key_length_distribution(df), "key_len", "n", "pct_label")
    assert got == [(1, 3, "50.0%"), (2, 2, "33.0%"), (3, 1, "16.0%")]
    fixed = rows(stats.key_length_distribution(df, total=100000), "pct_label")
    assert fixed == [("0.0%",)] * 3


def test_first_per_key_length(spark):
    df = spark.createDataFrame(RECORDS, "key bigint, value string")
    got = rows(stats.first_per_key_length(df, n=2), "key_len", "rank", "value")
    assert got == [(1, 1, "a#x#file1"), (1, 2, "b#x#file2"), (2, 1, "d##file10"), (2, 2, "c#x#file1"), (3, 1, "e#x#file2#more")]


def test_numbers_from_lines_feed_stats(spark):
    lines = spark.createDataFrame([("/a/file1", 1, "3"), ("/a/file1", 2, "-10"), ("/a/file1", 3, ""),
                                   ("/b/file2", 1, " 5 \r"), ("/b/file2", 2, "6"), ("/c/file2", 1, "9")],
                                  "file_path string, line_no bigint, line string")
    values = records.load_numbers(lines, on_error="fail").withColumn("source_file", base_name("file_path"))
    assert rows(stats.number_stats(values, by=["source_file"])) == [("file1", 3, -10, -3, -7), ("file2", 9, 5, 6, 20)]


def test_sum_overflow_raises_without_ansi(spark):
    df = values_df(spark, [("f", 9223372036854775807), ("f", 1)])
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(PySparkException):
            stats.number_stats(df).collect()
        assert rows(stats.number_stats(values_df(spark))) == [(9, -10, 2, 13)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
