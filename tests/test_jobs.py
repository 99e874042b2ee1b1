"""File outputs of the jobs: line formats, order on disk, shard layout."""

from __future__ import annotations

import pytest

from helpers import rows
from linemill.plans import number_jobs, pair_jobs, record_jobs, text_jobs
from linemill.sources import sequence


def _text(folder):
    return "".join(p.read_text(encoding="utf-8") for p in sorted(folder.rglob("part-*")))


def test_letter_shard_job_writes_one_folder_per_bucket(spark, tmp_path):
    (tmp_path / "t").write_text("zoo Map night map 42 ßeta\n")
    text_jobs.word_count_letter_shards_job(spark, str(tmp_path / "t"), str(tmp_path / "o"))
    assert _text(tmp_path / "o" / "bucket=0") == "42\t1\nMap\t1\nmap\t1\n"
    assert _text(tmp_path / "o" / "bucket=1") == "night\t1\nzoo\t1\nßeta\t1\n"


def test_per_file_and_summary_jobs(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "file1").write_text("3\n-10\n\n")
    (tmp_path / "in" / "file2").write_text(" 5 \r\n6\n9")
    number_jobs.number_stats_by_file_job(spark, str(tmp_path / "in"), str(tmp_path / "per"))
    assert sorted(_text(tmp_path / "per").splitlines()) == sorted(
        ["file1-sum\t-7", "file1-max\t3", "file1-min\t-10", "file1-avg\t-3", "file2-sum\t20", "file2-max\t9",
         "file2-min\t5", "file2-avg\t6"])
    number_jobs.sum_and_count_job(spark, str(tmp_path / "in"), str(tmp_path / "sc"))
    assert sorted(_text(tmp_path / "sc").splitlines()) == ["COUNT\t5", "SUM\t13"]


def test_secondary_sort_and_sampled_shards(spark, tmp_path):
    pairs = spark.createDataFrame([(20001, 1), (9, 1), (20000, 0), (10, 1), (9, 1), (-5, 2), (40000, 2), (60000, 0),
                                   (80000, 2), (80001, 0)], "k bigint, v bigint")
    pair_jobs.secondary_sort_job(pairs, str(tmp_path / "lists"))
    assert _text(tmp_path / "lists") == "0\t20000,60000,80001\n1\t9,9,10,20001\n2\t-5,40000,80000\n"
    pair_jobs.sort_sampled_ranges_job(pairs, str(tmp_path / "shards"), num_shards=5)
    lines = _text(tmp_path / "shards").splitlines()
    keys = [tuple(int(x) for x in line.split("\t")) for line in lines]
    assert keys == sorted(tuple(r) for r in pairs.collect())
    folders = sorted(p.name for p in (tmp_path / "shards").glob("bucket=*"))
    assert folders == [f"bucket={i}" for i in range(5)]


def test_record_report_jobs(spark, tmp_path):
    records = spark.createDataFrame([(7, "a#x#file1"), (7, "b#x#file2"), (42, "c#x#file1"), (-3, "d##file10"),
                                     (100, "e#x#file2#more"), (8, "f#x#file1")], "key bigint, value string")
    record_jobs.key_length_histogram_job(records, str(tmp_path / "h"))
    assert _text(tmp_path / "h") == "1\t50.0%\n2\t33.0%\n3\t16.0%\n"
    record_jobs.key_length_top_job(records, str(tmp_path / "top"), n=2)
    assert _text(tmp_path / "top") == (
        "1\t50.0%\n1\tTop1a#x#file1\n2\tTop2b#x#file2\n2\t33.0%\n1\tTop1d##file10\n2\tTop2c#x#file1\n"
        "3\t16.0%\n1\tTop1e#x#file2#more\n")


def test_points_job_order(spark, tmp_path):
    points = spark.createDataFrame([(1, 1.0, 2.0), (2, 1.0, -1.0), (3, -3.0, 9.0), (5, 0.0, 3.0), (6, -0.0, 1.0)],
                                   "point_id bigint, longitude double, latitude double")
    record_jobs.sort_points_job(points, str(tmp_path / "p"))
    assert [int(line.split("\t")[0]) for line in _text(tmp_path / "p").splitlines()] == [3, 6, 5, 2, 1]


def test_scan_rejects_unsupported_classes(spark, tmp_path):
    spark.sparkContext.parallelize([(1.5, 2.5)], 1).saveAsSequenceFile(str(tmp_path / "doubles"))
    with pytest.raises(ValueError):
        sequence.read_sequence_file(spark, str(tmp_path / "doubles"))


def test_lookup_results_match_table_lookup(spark, tmp_path):
    records = spark.createDataFrame([(7, "a#x#file1"), (70, "b#x#file1"), (-7, "c#x#file1")], "key bigint, value string")
    sequence.write_sequence_file(records, str(tmp_path / "rec"))
    found = record_jobs.lookup_job(spark, str(tmp_path / "rec"), str(tmp_path / "o"), source="file1")
    assert rows(found) == rows(records)


def test_secondary_sort_rows_job(spark, tmp_path):
    pairs = spark.createDataFrame([(20001, 1), (9, 1), (20000, 0), (10, 1), (9, 1), (-5, 2)], "k bigint, v bigint")
    pair_jobs.secondary_sort_rows_job(pairs, str(tmp_path / "rows"))
    assert _text(tmp_path / "rows") == "0\t20000\n1\t9\n1\t9\n1\t10\n1\t20001\n2\t-5\n"
