"""Readers and sinks: text files, SequenceFiles, per-column folders, multi-sink writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import rows
from linemill.plans import contact_jobs, number_jobs, pair_jobs, record_jobs, text_jobs
from linemill.sources import lines as line_sources
from linemill.sources import sequence
from linemill.sources.generate import generate_pairs
from linemill.sources.sinks import write_by_column, write_kv_text


def test_read_lines_keeps_cr_and_decodes_names(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "file 2").write_bytes(b"a b\r\nc\n")
    (folder / "p%q+r").write_bytes(b"x")
    got = rows(line_sources.read_lines(spark, str(folder)))
    assert got == [("file 2", "a b\r"), ("file 2", "c"), ("p%q+r", "x")]


def test_word_count_job_writes_sorted_lines(spark, tmp_path):
    (tmp_path / "t.txt").write_text("b a\tb\nZ é\n")
    out = tmp_path / "out"
    text_jobs.word_count_job(spark, str(tmp_path / "t.txt"), str(out))
    text = "".join(p.read_text(encoding="utf-8") for p in sorted(out.glob("part-*")))
    assert text == "Z\t1\na\t1\nb\t2\né\t1\n"
    with pytest.raises(Exception):
        text_jobs.word_count_job(spark, str(tmp_path / "t.txt"), str(out))


def test_number_jobs_write_reports(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "file1").write_text("3\n-10\n\n")
    (tmp_path / "in" / "file2").write_text(" 5 \r\n6\n9")
    number_jobs.number_stats_job(spark, str(tmp_path / "in"), str(tmp_path / "stats"))
    text = "".join(p.read_text() for p in sorted((tmp_path / "stats").glob("part-*")))
    assert text == "max\t9\nmin\t-10\navg\t2\nsum\t13\n"
    mean = number_jobs.chained_mean_job(spark, line_sources.read_lines(spark, str(tmp_path / "in")), str(tmp_path / "chain"))
    assert rows(mean) == [(2.6,)]
    assert "".join(p.read_text() for p in (tmp_path / "chain" / "avg").glob("part-*")) == "AVG\t2.6\n"
    assert "".join(p.read_text() for p in (tmp_path / "chain" / "sum").glob("part-*")) == "SUM\t13\n"


def test_chained_mean_fails_when_a_job_fails(spark, tmp_path):
    (tmp_path / "bad").write_text("1\nx\n")
    with pytest.raises(Exception):
        number_jobs.chained_mean_job(spark, line_sources.read_lines(spark, str(tmp_path / "bad")), str(tmp_path / "chain"))
    assert not (tmp_path / "chain" / "avg").exists()


def test_sequence_file_round_trips(spark, tmp_path):
    ints = spark.createDataFrame([(1, 2), (-7, 2147483647)], "k int, v int")
    sequence.write_sequence_file(ints, str(tmp_path / "ints"), "k", "v")
    back = sequence.read_sequence_file(spark, str(tmp_path / "ints"), "k", "v")
    assert dict(back.dtypes) == {"k": "int", "v": "int"} and rows(back) == [(-7, 2147483647), (1, 2)]
    texts = spark.createDataFrame([(4509533016, "ortü#P#file1"), (-3, "")], "key bigint, value string")
    sequence.write_sequence_file(texts, str(tmp_path / "texts"))
    assert sequence.sequence_file_types(spark, sequence.data_files(spark, str(tmp_path / "texts"))[0]) == (
        "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text")
    assert rows(sequence.read_sequence_file(spark, str(tmp_path / "texts"))) == [(-3, ""), (4509533016, "ortü#P#file1")]
    with pytest.raises(FileExistsError):
        sequence.write_sequence_file(texts, str(tmp_path / "texts"))


def test_empty_sequence_file_is_readable(spark, tmp_path):
    empty = spark.createDataFrame([], "k int, v int")
    sequence.write_sequence_file(empty, str(tmp_path / "empty"), "k", "v")
    back = sequence.read_sequence_file(spark, str(tmp_path / "empty"), "k", "v", empty_schema="k int, v int")
    assert back.count() == 0 and dict(back.dtypes) == {"k": "int", "v": "int"}


def test_sequence_file_rejects_other_types(spark, tmp_path):
    with pytest.raises(ValueError):
        sequence.write_sequence_file(spark.createDataFrame([(1.5, "x")], "k double, v string"), str(tmp_path / "d"), "k", "v")


def test_pack_and_sort_packed_pairs(spark, tmp_path):
    lines = spark.createDataFrame([("20001,1",), ("9,1",), ("-5,2",), ("80001,0",), ("9,1",)], "line string")
    pair_jobs.pack_pairs_job(lines, str(tmp_path / "packed"))
    sorted_pairs = pair_jobs.sort_packed_pairs(spark, str(tmp_path / "packed"), str(tmp_path / "sorted"))
    assert rows(sorted_pairs, "pos", "k", "v", "bucket") == [(1, -5, 2, 0), (2, 9, 1, 0), (3, 9, 1, 0), (4, 20001, 1, 1), (5, 80001, 0, 4)]
    shards = sorted(p for p in (tmp_path / "sorted").rglob("part-*"))
    text = "".join(p.read_text() for p in shards)
    assert text == "-5\t2\n9\t1\n9\t1\n20001\t1\n80001\t0\n"
    assert {p.parent.name for p in shards} == {"bucket=0", "bucket=1", "bucket=4"}


def test_lookup_job_on_packed_records(spark, tmp_path):
    records = spark.createDataFrame([(7, "a#x#file1"), (7, "b#x#file2"), (8, "c#x#file1")], "key bigint, value string")
    sequence.write_sequence_file(records, str(tmp_path / "rec"))
    found = record_jobs.lookup_job(spark, str(tmp_path / "rec"), str(tmp_path / "hits"), key_text="7", source="file2")
    assert rows(found) == [(7, "b#x#file2")]
    assert "".join(p.read_text() for p in (tmp_path / "hits").glob("part-*")) == "7\tb#x#file2\n"


def test_text_sink_keeps_nulls_as_empty_fields(spark, tmp_path):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    write_kv_text(df, str(tmp_path / "o"), ["x", "y", "z"])
    assert "".join(p.read_text() for p in (tmp_path / "o").glob("part-*")) == "a\t\tc\n"


def test_contacts_go_to_every_sink(spark, tmp_path):
    lines = spark.createDataFrame([("f", 1, "1,Ana,x,Lima,0101"), ("f", 2, "2,Bo,y,Nova/Tarn,0202"), ("f", 3, "3,Cy,z,,0303")],
                                  "file_path string, line_no bigint, line string")
    paths = contact_jobs.contacts_by_city_job(lines, str(tmp_path / "c"))
    expected = sorted(["Lima\tName:Ana, Tel:0101", "Nova/Tarn\tName:Bo, Tel:0202", "\tName:Cy, Tel:0303"])
    for name in ("default", "named_text", "by_city"):
        got = sorted(line for p in (tmp_path / "c" / name).rglob("part-*") for line in p.read_text().splitlines())
        assert got == expected, name
    assert rows(sequence.read_sequence_file(spark, paths["named_packed"]), "key") == [("",), ("Lima",), ("Nova/Tarn",)]
    folders = {p.parent.name for p in (tmp_path / "c" / "by_city").rglob("part-*")}
    assert len(folders) == 3


def test_write_by_column_keeps_the_value(spark, tmp_path):
    df = spark.createDataFrame([("a/b", "1"), ("a/b", "2"), ("x ", "3")], "city string, v string")
    write_by_column(df, str(tmp_path / "o"), "city", ["city", "v"])
    back = spark.read.text(str(tmp_path / "o")).select(F.col("value")).collect()
    assert sorted(r.value for r in back) == ["a/b\t1", "a/b\t2", "x \t3"]


def test_generated_pairs_are_reproducible(spark):
    a = generate_pairs(spark, files=3, rows_per_file=50, partitions=2)
    b = generate_pairs(spark, files=3, rows_per_file=50, partitions=5)
    assert rows(a) == rows(b)
    stats = a.agg(F.min("k"), F.max("k"), F.min("v"), F.max("v"), F.countDistinct("file_no")).first()
    assert stats[0] >= 1 and stats[1] <= 100000 and stats[2] >= 0 and stats[3] <= 99 and stats[4] == 3


def test_read_lines_order_follows_the_file(spark, tmp_path):
    (tmp_path / "dim").write_text("1 a\n2 b\n1 c\n")
    got = line_sources.read_lines(spark, str(tmp_path / "dim"), with_order=True).collect()
    assert [r.line for r in sorted(got, key=lambda r: r.line_order)] == ["1 a", "2 b", "1 c"]
