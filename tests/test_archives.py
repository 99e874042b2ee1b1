"""Archives of small files: places against a plain loop, and files read back unchanged."""

from __future__ import annotations

import random

import numpy as np
import pytest

from linemill.operators import archives
from linemill.plans import file_jobs
from linemill.session import stage_table


def packed_one_by_one(files, target):
    """Places of ``(dir, file_name, n_bytes)`` rows, taken file after file."""
    places, last = {}, {}
    for directory, name, size in sorted(files, key=lambda f: (f[0].encode(), f[1].encode())):
        number, used = last.get(directory, (-1, target + 1))
        if used + size > target:
            number, used = number + 1, 0
        places[directory, name] = (number, used, size)
        last[directory] = (number, used + size)
    return places


def test_outcomes_hold_for_every_room():
    chooser = random.Random(5)
    for _ in range(200):
        target = chooser.randint(1, 12)
        sizes = np.array([chooser.choice([0, 0, 1, 2, 5, 14]) for _ in range(chooser.randint(1, 12))])
        found = archives.outcomes(sizes, target)
        for used in range(target + 15):
            number, filled = 0, used
            for size in sizes.tolist():
                number, filled = (number, filled + size) if filled + size <= target else (number + 1, size)
            i = max(0, int(np.searchsorted(found["room"], target - used, "right")) - 1)
            started = found["started"][i]
            assert (started, found["filled"][i] + (0 if started else used)) == (number, filled), (sizes, target, used)


@pytest.mark.parametrize("target", [1, 40, 5000])
def test_places_match_a_plain_loop(spark, target):
    chooser = random.Random(target)
    names = ["_a", ".b", "ü", "\U0001f600", "￮", "Z z", ""]
    files = [("big", f"f{i}", chooser.choice([0, 0, 3, 9, 30, 70])) for i in range(3000)]
    files += [("other", name, 10 * i) for i, name in enumerate(names)] + [("empty", "x", 0)]
    got = archives.assign_archives(spark.createDataFrame(files, "dir string, file_name string, n_bytes long").repartition(8), target, partitions=9)
    assert {(r[0], r[1]): tuple(r[2:]) for r in got.collect()} == packed_one_by_one(files, target)


def test_files_return_unchanged(spark, tmp_path):
    files = [("d1", "a", "1\r\n2"), ("d1", "_b", ""), ("d1", ".c", "größer\n"), ("d1", "d", "x" * 50), ("d2", "a", "other"), ("D1", "a", "case")]
    table = spark.createDataFrame(files, "dir string, file_name string, body string")
    archives.write_archives(table, str(tmp_path / "out"), 16)
    for directory, name, body in files:
        assert archives.read_archived(spark, str(tmp_path / "out"), directory, name) == body
    assert archives.read_archived(spark, str(tmp_path / "out"), "d1", "none") is None
    archives.write_archives(table.limit(0), str(tmp_path / "none"), 16)
    assert archives.read_archived(spark, str(tmp_path / "none"), "d1", "a") is None


def test_table_job_matches_a_plain_loop(spark, tables):
    got = stage_table(file_jobs.small_file_archive(spark, tables), "archive-test").collect()
    sizes = spark.read.parquet(f"{tables}/small_files.parquet").selectExpr("dir", "file_name", "octet_length(body)").collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == packed_one_by_one(sizes, 16384)
    assert len(got) == len(sizes)
