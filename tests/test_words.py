"""Token operators on the free-text fixture and on the text table."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from helpers import rows
from linemill.operators import words
from linemill.sources.lines import read_table

TEXT = [("a", "map Map  night"), ("a", "map\tzoo,"), ("b", ""), ("b", "night 42"), ("b", None), ("c", "a\x0bb c\xa0d\fe\r")]


def text_df(spark):
    return spark.createDataFrame(TEXT, "source_file string, line string")


def python_tokens(line):
    if line is None:
        return []
    out, cur = [], ""
    for ch in line:
        if ch in " \t\n\r\f":
            if cur:
                out.append(cur)
            cur = ""
        else:
            cur += ch
    return out + ([cur] if cur else [])


def test_word_count(spark):
    got = dict(rows(words.word_count(text_df(spark))))
    assert got == {"42": 1, "Map": 1, "map": 2, "night": 2, "zoo,": 1, "a\x0bb": 1, "c\xa0d": 1, "e": 1}


def test_word_count_by_source_adds_up(spark):
    per_source = rows(words.word_count_by_source(text_df(spark)))
    assert ("a", "map", 2) in per_source and ("b", "night", 1) in per_source
    totals = Counter()
    for _, word, n in per_source:
        totals[word] += n
    assert totals == Counter(dict(rows(words.word_count(text_df(spark)))))


def test_letter_buckets(spark):
    df = spark.createDataFrame([("Map map night zoo, 42 ßeta éa Ömer ﬆar ſun ǰam ınk",)], "line string")
    got = {w: b for b, w, _ in rows(words.word_count_letter_shards(df))}
    assert got == {"42": 0, "Map": 0, "map": 0, "night": 1, "zoo,": 1, "ßeta": 1, "éa": 0, "Ömer": 0,
                   "ﬆar": 1, "ſun": 1, "ǰam": 0, "ınk": 0}


def test_letter_bucket_widths(spark):
    letters = " ".join(chr(c) for c in range(ord("a"), ord("z") + 1))
    df = spark.createDataFrame([(letters,)], "line string")
    got = {w: b for b, w, _ in rows(words.word_count_letter_shards(df, buckets=3))}
    # 26 letters in 3 ranges: 9, 9 and 8 wide.
    assert [got[chr(c)] for c in range(ord("a"), ord("z") + 1)] == [0] * 9 + [1] * 9 + [2] * 8


def test_tokenize_positions_rebuild_the_line(spark):
    df = spark.createDataFrame([(i, line) for i, (_, line) in enumerate(TEXT)], "line_no int, line string")
    got = words.tokenize(df, keep=["line_no"], with_pos=True).collect()
    by_line = {}
    for r in got:
        by_line.setdefault(r.line_no, []).append((r.pos, r.word))
    for i, (_, line) in enumerate(TEXT):
        expected = python_tokens(line)
        assert [w for _, w in sorted(by_line.get(i, []))] == expected
        assert sorted(p for p, _ in by_line.get(i, [])) == list(range(1, len(expected) + 1))


def test_top_words_per_source_breaks_ties_by_word(spark):
    df = spark.createDataFrame([("s", "b a c b a d")], "source_file string, line string")
    assert rows(words.top_words_per_source(df, n=3)) == [("s", 1, "a", 2), ("s", 2, "b", 2), ("s", 3, "c", 1)]


def test_token_summary_on_empty_input(spark):
    df = spark.createDataFrame([], "line string")
    assert rows(words.token_summary(df)) == [(0, 0)]


def test_approximations_on_the_text_table(spark, tables):
    lines = read_table(spark, tables, "doc_lines", ["line"])
    exact = words.word_count(lines).agg(F.sum("n").alias("t"), F.count("*").alias("d")).first()
    tokens, distinct = words.token_summary(lines).first()
    assert tokens == exact["t"]
    assert abs(distinct - exact["d"]) <= 0.05 * exact["d"]
    counts = dict(rows(words.word_count(lines)))
    total = exact["t"]
    frequent = dict(rows(words.frequent_words(lines, support=0.005)))
    for word, n in counts.items():
        if n >= 0.005 * total:
            assert word in frequent
    for word, n_est in frequent.items():
        assert counts[word] >= 0.004 * total
        assert abs(n_est - counts[word]) <= 0.001 * total


def test_frequent_words_keep_their_bound_with_small_sketches(spark):
    # Skewed made-up tokens: frequent ones on both sides of the limit and a long tail, spread over several tasks.
    items = [f"w{i % 7}" for i in range(3000)] + ["near"] * 330 + ["rare"] * 200 + [f"tail{i}" for i in range(3470)]
    df = spark.createDataFrame([(w,) for w in [*items, None, " "]], "line string").repartition(4)
    found = dict(rows(words.frequent_words(df, support=0.05, error=0.01)))
    true = Counter(items)
    assert {w for w, n in true.items() if n >= 0.05 * len(items)} <= set(found)
    for word, n_est in found.items():
        assert true[word] >= 0.04 * len(items) and true[word] <= n_est <= true[word] + 0.01 * len(items)
    assert rows(words.frequent_words(df.limit(0))) == []
