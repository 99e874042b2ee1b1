"""Word index, keywords, request lists, percentiles and coverage on hand-made rows."""

from __future__ import annotations

import math
import random

import pytest

from helpers import rows
from linemill.operators import joins, percentiles, word_index
from linemill.plans import contact_jobs, join_jobs, record_jobs

FILES = [("/b/f1", "map Map map"), ("/a/f1", "map map zoo"), ("/a/f2", "zoo\x0bx zoo"), ("/a/f2", None), ("/a/f3", " \t ")]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(FILES, "file_path string, line string")


def test_posting_lists_order(lines):
    got = {r["word"]: (r["n_files"], r["files"], r["counts"]) for r in word_index.posting_lists(word_index.postings(lines)).collect()}
    assert got == {"map": (2, ["/a/f1", "/b/f1"], [2, 2]), "Map": (1, ["/b/f1"], [1]), "zoo": (2, ["/a/f1", "/a/f2"], [1, 1]), "zoo\x0bx": (1, ["/a/f2"], [1])}


def test_one_word_is_found_in_one_folder(spark, lines, tmp_path):
    out = str(tmp_path / "index")
    more = spark.createDataFrame([("/c/all", " ".join(f"w{i}" for i in range(500)))], "file_path string, line string")
    word_index.write_index(word_index.postings(lines.unionByName(more)), out, shards=16)
    found = word_index.look_up(spark, out, "map")
    assert [tuple(r) for r in found.collect()] == [("/a/f1", 2), ("/b/f1", 2)]
    assert word_index.look_up(spark, out, "no such word").count() == 0
    assert len(list((tmp_path / "index" / "shards=16").glob("shard=*"))) == 16
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.toString().count("PartitionFilters: []") == 0 and "EqualTo(word,map)" in found._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert {f.split("shard=")[1].split("/")[0] for f in spark.read.parquet(out).where("word = 'map'").inputFiles()} != set()


def test_keywords_scores_ties_and_common_words(lines):
    score = lambda n, files: round(n * math.log(3 / files), 6)
    assert rows(word_index.file_keywords(lines, 2)) == sorted([
        ("/b/f1", 1, "Map", 1, score(1, 1)), ("/b/f1", 2, "map", 2, score(2, 2)), ("/a/f1", 1, "map", 2, score(2, 2)), ("/a/f1", 2, "zoo", 1, score(1, 2)),
        ("/a/f2", 1, "zoo\x0bx", 1, score(1, 1)), ("/a/f2", 2, "zoo", 1, score(1, 2))])


def test_requests_return_each_record_once(spark, monkeypatch):
    records = spark.createDataFrame([(7, "a#x#file1"), (7, "a#x#file1"), (7, "b#x#FILE1"), (8, "c#x#file1"), (9, "d"), (9, None), (7, "e#x# file1"), (7, "f##file2#z")], "key bigint, value string")
    requests = spark.createDataFrame([("file1", 7)] * 3 + [("file2", 7), (None, 8), ("file9", 9)], "source string, key bigint")
    want = [(7, "a#x#file1"), (7, "a#x#file1"), (7, "f##file2#z")]
    assert rows(record_jobs.answer_lookups(records, requests)) == want
    monkeypatch.setattr(joins, "REQUEST_BITS", 64)  # nearly every record shares a bit with a request
    assert rows(record_jobs.answer_lookups(records, requests)) == want
    assert record_jobs.answer_lookups(records, requests.limit(0)).count() == 0


@pytest.mark.parametrize("accuracy", [None, 3])
def test_percentiles_equal_a_full_sort(spark, accuracy):
    rng = random.Random(4)
    groups = {"even": [rng.randrange(-10**12, 10**12) for _ in range(3000)], "one value": [5] * 2000, "single": [-(2**63)], "two": [1, 2**63 - 1],
              "skewed": [7] * 1500 + [rng.randrange(100) for _ in range(700)]}
    values = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs] + [("none", None)], "g string, value bigint").repartition(6)
    at = lambda xs, p: sorted(xs)[-(-p * len(xs) // 100) - 1]
    assert rows(percentiles.exact_percentiles(values, "g", accuracy=accuracy)) == sorted((g, len(xs), at(xs, 50), at(xs, 90), at(xs, 99)) for g, xs in groups.items())


def test_coverage_shows_ids_of_one_side(spark):
    facts = spark.createDataFrame([("Acme 1",), ("Acme 01 \r",), ("Other Co 1",), ("9",), ("Lost 3",)], "line string")
    dim = spark.createDataFrame([(1, "1 Old"), (2, "1 New"), (3, "5 Nobody")], "line_no bigint, line string")
    assert rows(join_jobs.id_coverage(facts, dim).fillna("-")) == [(1, "New", 3, 2), (3, "-", 1, 1), (5, "Nobody", 0, 0), (9, "-", 1, 1)]


def test_broadcast_is_limited_by_bytes(spark):
    table = spark.createDataFrame([(i, "x" * 1000) for i in range(100)], "id int, text string")
    hinted = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    assert hinted(joins.broadcast_if_small(table)) and not hinted(joins.broadcast_if_small(table, max_bytes=50_000))


def test_sinks_are_unchanged_when_one_of_them_cannot_be_replaced(spark, tmp_path):
    old, new = (spark.createDataFrame([("1,Ann,x,Rome,5",), (f"2,{name},x,Oslo,6",)], "line string") for name in ("Bo", "Cy"))
    paths = contact_jobs.contacts_by_city_job(old, str(tmp_path / "out"))
    before = {p: p.read_bytes() for p in (tmp_path / "out").rglob("part-*")}
    with pytest.raises(FileExistsError):
        contact_jobs.contacts_by_city_job(new, str(tmp_path / "out"), mode="overwrite")
    assert {p: p.read_bytes() for p in (tmp_path / "out").rglob("part-*")} == before and len(paths) == 4
    contact_jobs.contacts_by_city_job(new, str(tmp_path / "fresh"), mode="overwrite")
