"""Small-file compaction, gzip archives and reading compacted output back."""

from __future__ import annotations

import gzip
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import rows
from linemill.operators import files
from linemill.plans import file_jobs
from linemill.sources import lines as line_sources

FILES = [("d1", "a", "1\n2\n"), ("d1", "b", "3"), ("d1", "c", ""), ("d1", "d", "4\n"), ("d1", "_e", "0\r\n"),
         ("d2", ".z", "x\r\ny"), ("d2", "m", "\n\nq\r"), ("d/3", "only", "solo")]


def files_df(spark):
    return spark.createDataFrame(FILES, "dir string, file_name string, body string")


def test_file_lines(spark):
    got = rows(files.file_lines(files_df(spark)), "dir", "file_name", "line_no", "line")
    assert ("d1", "b", 1, "3") in got and ("d1", "_e", 1, "0") in got
    assert [r for r in got if r[0] == "d2"] == [("d2", ".z", 1, "x"), ("d2", ".z", 2, "y"), ("d2", "m", 1, ""),
                                                ("d2", "m", 2, ""), ("d2", "m", 3, "q\r")]
    assert not [r for r in got if r[1] == "c"]


def test_ordered_lines_per_directory(spark):
    got = rows(files.ordered_dir_lines(files_df(spark)), "dir", "pos", "line")
    assert [line for d, _, line in got if d == "d1"] == ["0", "1", "2", "3", "4"]
    assert [p for d, p, _ in got if d == "d1"] == [1, 2, 3, 4, 5]


def _part_files(root):
    return sorted(p for p in root.rglob("part-*") if p.is_file())


def test_merge_job_layout_and_read_back(spark, tmp_path):
    out = tmp_path / "merged"
    file_jobs.merge_small_files_job(files_df(spark), str(out), num_files=2)
    d1 = [p for p in _part_files(out) if "dir=d1" in str(p)]
    assert 1 <= len(d1) <= 2
    assert "".join(p.read_text() for p in d1) == "0\n1\n2\n3\n4\n"
    back = rows(file_jobs.read_compacted(spark, str(out)))
    assert back == rows(files.ordered_dir_lines(files_df(spark)), "dir", "pos", "line")


def test_gzip_archive_round_trip(spark, tmp_path):
    out = tmp_path / "archive"
    file_jobs.merge_small_files_job(files_df(spark), str(out), num_files=1, compression="gzip")
    d1 = [p for p in _part_files(out) if "dir=d1" in str(p)]
    assert len(d1) == 1 and d1[0].name.endswith(".gz")
    assert gzip.decompress(d1[0].read_bytes()).decode() == "0\n1\n2\n3\n4\n"
    assert rows(file_jobs.read_compacted(spark, str(out))) == rows(files.ordered_dir_lines(files_df(spark)), "dir", "pos", "line")


def test_unordered_compaction_keeps_the_multiset(spark, tmp_path):
    out = tmp_path / "loose"
    file_jobs.compact_unordered_job(files_df(spark), str(out), num_files=2)
    per_dir = {}
    for p in _part_files(out):
        d = [part for part in p.parts if part.startswith("dir=")][0]
        per_dir.setdefault(d, []).append(p)
        assert p.read_text().endswith("\n")
    assert all(len({p.parent for p in ps}) <= 2 for ps in per_dir.values())
    back = Counter(line for _, line in rows(spark.read.schema(file_jobs.OUTPUT_SCHEMA).option("lineSep", "\n").text(str(out)), "dir", "value"))
    assert back == Counter(line for _, _, _, line in rows(files.file_lines(files_df(spark))))


def python_lines(body):
    """Lines of a body: pieces before an LF lose one trailing CR; an empty last piece is no line."""
    pieces = body.split("\n")
    lines = [p[:-1] if p.endswith("\r") else p for p in pieces[:-1]]
    return lines + ([pieces[-1]] if pieces[-1] != "" else [])


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab\r\n", max_size=10), min_size=1, max_size=8))
def test_body_lines_match_python(spark, bodies):
    df = spark.createDataFrame([("d", f"f{i}", b) for i, b in enumerate(bodies)], "dir string, file_name string, body string")
    got = {}
    for r in files.file_lines(df).collect():
        got.setdefault(r.file_name, []).append((r.line_no, r.line))
    for i, body in enumerate(bodies):
        assert [line for _, line in sorted(got.get(f"f{i}", []))] == python_lines(body), repr(body)


def test_compact_files_from_folders(spark, tmp_path):
    src = tmp_path / "spool"
    src.mkdir()
    for name, body in [("a", "1\n2\n"), ("b", "3"), ("c", ""), ("d", "4\n"), ("_e g", "0\r\n"), (".f", "z")]:
        (src / name).write_bytes(body.encode())
    files = rows(line_sources.read_small_files(spark, str(src)), "file_name", "body")
    assert files == [(".f", "z"), ("_e g", "0\r\n"), ("a", "1\n2\n"), ("b", "3"), ("d", "4\n")]
    out = tmp_path / "out"
    file_jobs.compact_files(spark, str(src), str(out), num_files=1)
    assert "".join(p.read_text() for p in _part_files(out)) == "z\n0\n1\n2\n3\n4\n"
    file_jobs.compact_gzip(spark, str(src), str(tmp_path / "gz"), num_files=1)
    assert b"".join(gzip.decompress(p.read_bytes()) for p in _part_files(tmp_path / "gz")) == b"z\n0\n1\n2\n3\n4\n"
