"""Contact groups, name corrections, daily loads, trends and sized compaction on made-up rows, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from helpers import rows
from linemill.operators import ordering, spelling
from linemill.plans import contact_jobs, file_jobs, number_jobs


def test_contact_groups_match_a_plain_search(spark):
    rng = random.Random(3)
    contacts = {(rng.choice(["Ann", "Bo", "", "Cy", "Dé"]) + str(rng.randrange(25)), rng.choice(["Rome", "", "Oslo"]), rng.choice(["", "-", "+1 5", str(rng.randrange(60))])) for _ in range(120)}
    contacts |= {("", "Rome", "x"), ("", "Rome", "y"), *((f"chain{i}", "A", f"9{i}") for i in range(12)), *((f"chain{i + 1}", "A", f"9{i}") for i in range(12))}
    lines = spark.createDataFrame([(f"0,{n},c,{c},{t}\r",) for n, c, t in contacts for _ in range(2)] + [("1,2,3",)], "line string")
    group = {c: c for c in contacts}
    changed = True
    while changed:
        changed = False
        for a in contacts:
            for b in contacts:
                linked = (a[2] == b[2] and any(x in "0123456789" for x in a[2])) or (a[:2] == b[:2] and a[0] and a[1])
                if linked and ",".join(group[a]) < ",".join(group[b]):
                    group[b], changed = group[a], True
    sizes = Counter(group.values())
    got = rows(contact_jobs.group_contacts(lines, on_error="drop"))
    assert got == sorted((*c, sizes[group[c]], ",".join(group[c])) for c in contacts)
    assert contact_jobs.group_contacts(lines.limit(0)).count() == 0


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_corrections_match_all_pairs(spark):
    rng = random.Random(8)
    names = ["".join(rng.choice("ab é") for _ in range(rng.randrange(1, 6))) for _ in range(700)] + ["", "x"]
    n = Counter(name for name in names if name)
    want = []
    for name in n:
        better = [(-n[other], other) for other in n if n[other] > n[name] and one_apart(name, other)]
        if better:
            want.append((name, n[name], min(better)[1], -min(better)[0]))
    assert rows(spelling.corrections(spark.createDataFrame([(x,) for x in names], "name string"))) == sorted(want)


def test_corrections_of_odd_names(spark):
    # Made up for the test: missing and empty names, single characters, doubled letters, characters beyond the basic plane.
    counts = {None: 9, "": 9, "a": 3, "b": 3, "c": 1, "aa": 2, "aab": 1, "\U0001f600a": 1, "a ": 1, "A": 4, "far away": 7}
    names = spark.createDataFrame([(name,) for name, n in counts.items() for _ in range(n)], "name string")
    want = [("a", 3, "A", 4), ("b", 3, "A", 4), ("c", 1, "A", 4), ("aa", 2, "a", 3), ("aab", 1, "aa", 2), ("\U0001f600a", 1, "a", 3), ("a ", 1, "a", 3)]
    assert rows(spelling.corrections(names)) == sorted(want)
    assert spelling.corrections(names.where("name = ''")).count() == 0


def test_corrections_send_the_keys_through_one_shuffle(spark):
    found = spelling.corrections(spark.createDataFrame([("ab",)], "name string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 3 and "Join" not in plan, plan  # the names' counts, the keys, the few choices


def test_daily_load_runs_again_without_change(spark, tmp_path):
    day = lambda d, h: dt.datetime(2026, 3, d, h, tzinfo=dt.timezone.utc)
    data = [("/f", 1, " 7 ", day(1, 23)), ("/f", 1, " 7 ", day(1, 23)), ("/f", 2, "", day(1, 1)), ("/f", 3, "x", day(2, 0)), ("/g", 1, str(2**63 - 1), day(2, 5)), ("/g", 2, str(2**63 - 1), day(2, 6)),
            ("/f", 2, "", day(3, 1))]
    lines = spark.createDataFrame(data, "file_path string, line_no bigint, line string, ingested_at timestamp")
    out, bad = str(tmp_path / "out"), str(tmp_path / "bad")
    want = [(dt.date(2026, 3, 1), 3, 1, 1, 0, 1, 7), (dt.date(2026, 3, 2), 3, 0, 0, 1, 2, 2 * (2**63 - 1)), (dt.date(2026, 3, 3), 1, 1, 0, 0, 0, 0)]
    for _ in range(2):
        assert rows(number_jobs.daily_load_job(lines, out, bad)) == want
        assert rows(spark.read.parquet(out), "file_path", "line_no", "value") == [("/f", 1, 7), ("/g", 1, 2**63 - 1), ("/g", 2, 2**63 - 1)]
        assert rows(spark.read.parquet(bad), "file_path", "line_no", "line") == [("/f", 3, "x")]


def test_compaction_by_size(spark, tmp_path):
    files = spark.createDataFrame([("big", f"f{i:03}", f"{i:099}\n") for i in range(100)] + [("small", "a", "1\n")], "dir string, file_name string, body string")
    for name, job in (("ordered", file_jobs.merge_small_files_job), ("loose", file_jobs.compact_unordered_job)):
        job(files, str(tmp_path / name), target_bytes=2500)
        parts = lambda d: [p.stat().st_size for p in (tmp_path / name / f"dir={d}").rglob("part-*")]
        assert len(parts("big")) == 4 and len(parts("small")) == 1 and sum(parts("big")) == 10000


def test_long_lists_are_put_in_order_by_several_tasks(spark):
    data = [(k * 37 % 2003 - 900, 1) for k in range(4000)] + [(5, 2), (5, 2)]
    lists = ordering.grouped_sorted_list(spark.createDataFrame(data, "k bigint, v bigint"))
    assert rows(lists) == [(1, ",".join(map(str, sorted(k for k, v in data if v == 1)))), (2, "5,5")]
    assert "rangepartitioning(v" in lists._jdf.queryExecution().executedPlan().toString()
