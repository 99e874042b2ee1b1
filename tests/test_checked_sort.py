"""Checked sorts: a damaged shard fails the check, repeated pairs are split, positions follow the files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linemill.operators import ordering, records, sort_check
from linemill.plans import pair_jobs

LINES = [f"{(i * 7919) % 100000 + 1},{i % 100}" for i in range(5000)] + ["20000,5", "20001,5", "-7,1", "7,7", "7,7"]


@pytest.fixture
def shards(spark, tmp_path):
    out = tmp_path / "sorted"
    lines = spark.createDataFrame([(line,) for line in LINES], "line string")
    return out, lines, pair_jobs.checked_sort_job(lines, str(out))


def test_report_and_positions(spark, shards):
    out, _, report = shards
    pairs = sorted(tuple(map(int, line.split(","))) for line in LINES)
    assert report == (len(pairs), len(pairs), len({k for k, _ in pairs}))
    got = sorted(sort_check.numbered_pairs(spark, str(out)).collect(), key=lambda r: r["pos"])
    assert [(r["k"], r["v"]) for r in got] == pairs and [r["pos"] for r in got] == list(range(1, len(pairs) + 1))
    assert all(r["bucket"] == sum(r["k"] > b for b in ordering.FIXED_BOUNDS) for r in got)


@pytest.mark.parametrize("damage,message", [
    (lambda rows: rows[1:], "were read but"),
    (lambda rows: rows + rows[-1:], "were read but"),
    (lambda rows: [*rows[:-1], rows[-1].split("\t")[0] + "\t101"], "not those"),
    (lambda rows: [rows[1], rows[0], *rows[2:]], "out of order"),
    (lambda rows: [rows[-1], *rows[1:-1], rows[0]], "out of order"),
    (lambda rows: [*rows[:-1], "x\t1"], "no pairs"),
], ids=["removed", "repeated", "changed", "swapped", "ends swapped", "unreadable"])
def test_damaged_shards_fail(spark, shards, damage, message):
    out, lines, _ = shards
    expected = sort_check.fingerprint(lines.select(F.split("line", ",")[0].cast("bigint").alias("k"), F.split("line", ",")[1].cast("bigint").alias("v")))
    sort_check.check_shards(spark, str(out), expected)
    part = max((out / "bucket=2").glob("part-*"), key=lambda p: p.stat().st_size)
    part.with_name(f".{part.name}.crc").unlink(missing_ok=True)
    part.write_text("".join(f"{row}\n" for row in damage(part.read_text().splitlines())))
    with pytest.raises(sort_check.SortCheckError, match=message):
        sort_check.check_shards(spark, str(out), expected)


def test_lines_are_taken_apart_once(spark, shards):
    out, lines, _ = shards
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "regexp_extract" not in plan(sort_check.read_shards(spark, str(out)))
    assert plan(records.load_pairs(lines, on_error="drop")).count("split(") == 2


@pytest.mark.parametrize("line", ["5", "1\t2\t3", "1\t", "\t1", " 1\t2", "1\t99999999999999999999", ""])
def test_lines_that_are_no_pairs(spark, tmp_path, line):
    (tmp_path / "bucket=0").mkdir()
    (tmp_path / "bucket=0" / "part-00002-x.c001.txt").write_text(f"-1\t+2\n{line}\n")
    good, bad = sort_check.read_shards(spark, str(tmp_path)).orderBy("row").collect()
    assert good[:4] == (0, 2, 1, 0) and (good["k"], good["v"]) == (-1, 2) and (bad["k"] is None or bad["v"] is None)


def test_a_shard_in_the_wrong_folder_fails(spark, shards):
    out, lines, _ = shards
    (out / "bucket=3").rename(out / "bucket=9")
    with pytest.raises(sort_check.SortCheckError, match="wrong shard"):
        sort_check.check_shards(spark, str(out), sort_check.fingerprint(sort_check.read_shards(spark, str(out))))


def test_one_repeated_pair_is_written_by_several_tasks(spark, tmp_path):
    pairs = spark.range(0, 80000, numPartitions=8).select(F.lit(7).cast("bigint").alias("k"), F.lit(1).cast("bigint").alias("v"))
    parts = ordering.sort_fixed_ranges(pairs, partitions=4).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) == 4 and max(r["count"] for r in parts) <= 40000


def test_the_shards_are_read_once_to_check_and_number_them(spark, tmp_path, monkeypatch):
    # Made up for the test: missing, malformed and repeated lines beside good ones.
    odd = [None, "", "x,1", "3", " 4 ,+5,6", "7,7", "7,7"]
    spark.createDataFrame([("/f", line) for line in odd + LINES], "file_path string, line string").write.parquet(str(tmp_path / "generated_pair_lines.parquet"))
    calls, read = [], sort_check.read_shards
    monkeypatch.setattr(sort_check, "read_shards", lambda *args: calls.append(args) or read(*args))
    got = sorted(pair_jobs.generated_sort_check(spark, str(tmp_path)).collect(), key=lambda r: r["pos"])
    pairs = sorted([(4, 5), (7, 7), (7, 7), *(tuple(map(int, line.split(","))) for line in LINES)])
    assert [(r["k"], r["v"]) for r in got] == pairs and [r["pos"] for r in got] == list(range(1, len(pairs) + 1))
    assert len(calls) == 1


def test_a_copy_read_in_pieces_gives_the_same_order(spark, shards, tmp_path):
    out, lines, report = shards
    expected = sort_check.fingerprint(sort_check.read_shards(spark, str(out)))
    small = {"parquet.block.size": "2048", "parquet.page.size.row.check.min": "10", "spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "0"}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        sort_check.copy_shards(spark, str(out), str(tmp_path / "copy"))
        blocks = spark.read.parquet(str(tmp_path / "copy" / "blocks"))
        assert blocks.count() > blocks.select(*sort_check.PLACE).distinct().count()  # several tasks read one block
        assert sort_check.check_shards(spark, str(out), expected, copy=str(tmp_path / "checked")) == report
        got = sorted(sort_check.numbered_pairs(spark, str(out), str(tmp_path / "checked")).collect(), key=lambda r: r["pos"])
    finally:
        for name in small:
            spark.conf.unset(name)
    assert [(r["k"], r["v"]) for r in got] == sorted(tuple(map(int, line.split(","))) for line in LINES)
    assert [r["pos"] for r in got] == list(range(1, len(LINES) + 1))


def test_empty_input(spark, tmp_path):
    none = spark.createDataFrame([], "line string")
    assert pair_jobs.checked_sort_job(none, str(tmp_path / "none")) == (0, 0, 0)
    assert pair_jobs.checked_sort_job(none, str(tmp_path / "again"), copy=str(tmp_path / "copy")) == (0, 0, 0)
    assert sort_check.numbered_pairs(spark, str(tmp_path / "again"), str(tmp_path / "copy")).count() == 0
