"""Resampling, mixing and vector codes on small made-up rows, against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from linemill.llm import mixing, resampling, vector_codes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Made up for the tests: punctuation, digits, other scripts, control characters, repeated rows, ties, nulls.
TEXTS = [
    (1, "The cat_sat; on the MAT. " * 9, "b"), (2, "Été 2024:\x7fété\x00été " * 8, "a"), (3, None, "a"), (4, "", None), (5, "one", "b"),
    (6, "alpha beta gamma " * 40, None), (7, "the mat " * 15, "ß"), (7, "the mat " * 15, "ß"), (None, "alpha beta " * 20, "a"), (8, ".,;", "c"), (9, "zeta " * 3000, "b"),
]
TARGET = [("The mat, the cat.",), (None,), ("beta gamma",)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, s, 1, 2) for i, t, s in TEXTS], "doc_id long, text string, source string, place int, block int")


def grams(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in (1, 2) for i in range(len(words) - n + 1)]


def test_resampling_matches_a_plain_version(spark, docs):
    bucket = lambda g: zlib.crc32(g.encode()) % 10000
    source, target = (Counter(bucket(g) for t in texts for g in grams(t)[1]) for texts in ([t for _, t, _ in TEXTS], [t for t, in TARGET]))
    s_all, t_all = source.total(), target.total()
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (s_all + 10000) / ((source[b] + 1) * (t_all + 10000))))
    want, open_rows = [], []
    for doc_id, text, _ in TEXTS:
        words, found = grams(text)
        weight = sum(gain(bucket(g)) for g in found) // len(found) if found else 0
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            if len(words) >= 20:
                open_rows.append((-score, doc_id))
        want.append([doc_id, len(found), weight, score])
    drawn = sorted(open_rows)[:50 * len(open_rows) // 100]
    got = resampling.resample(docs, spark.createDataFrame(TARGET, "text string"), percent=50).collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(([r["doc_id"], r["n_features"], r["weight"], r["score"]] for r in got), key=key) == sorted(want, key=key)
    assert sorted((r["rank"], -r["score"], r["doc_id"]) for r in got if r["rank"]) == [(i + 1, s, d) for i, (s, d) in enumerate(drawn)]
    kept = resampling.draw_documents(docs, spark.createDataFrame(TARGET, "text string"), percent=50)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {d for _, d in drawn}


def test_resampling_of_empty_tables(spark, docs):
    target = spark.createDataFrame(TARGET, "text string")
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs, target.limit(0)).count() == len(TEXTS)


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Cut targets at their bound and share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full, left = dict.fromkeys(names, 0.0), set(), share * sum(sizes.values())
    while left > 1e-9 and len(full) < len(names):
        rest = [s for s in names if s not in full]
        total, given = sum(weight[s] for s in rest), left
        left = 0.0
        for s in rest:
            target[s] += given * weight[s] / total
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = float(most * sizes[s])
                full.add(s)
    return target


@pytest.mark.parametrize("block", [7, 256])
def test_mix_meets_its_targets_everywhere(spark, docs, block):
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = defaultdict(int)
    for _, text, source in TEXTS:
        sizes[source] += size(text)
    target = plain_targets(sizes)
    by_id = {i: s for i, _, s in TEXTS}
    got = mixing.words_taken(docs, block_words=block).collect()
    assert Counter((r["doc_id"], r["size"]) for r in got) == Counter((i, size(t)) for i, t, _ in TEXTS)
    taken = defaultdict(int)
    for r in got:
        source = by_id[r["doc_id"]]
        taken[source] += r["taken"]
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(target[source]) and 0 <= r["taken"] <= 2 * r["size"]
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)

    # Any beginning of the mix is close to the target weights too, and slots hold whole blocks but for the last of each source.
    rows = sorted(mixing.mix(docs, block_words=block)[0].collect(), key=lambda r: (r["slot"], r["place"]))
    slots = Counter(r["slot"] for r in rows for _ in range(r["words"]))
    assert sum(n != block for n in slots.values()) <= len(sizes) and len({(r["slot"], r["source"]) for r in rows}) == len(slots)
    seen, total = Counter(), 0
    for r in rows:
        seen[r["source"]] += r["words"]
        total += r["words"]
        assert all(abs(seen[s] - total * target[s] / sum(target.values())) <= 5 * block for s in sizes)


def test_mix_broadcasts_nothing_that_grows_with_the_text(spark, docs):
    plan = mixing.mix(docs)[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 1 and plan.count("SortMergeJoin") == 1  # the table of sources; slots with their blocks


def test_mix_with_many_pieces_and_no_rows(spark, docs, monkeypatch):
    whole = sorted(mixing.words_taken(docs).collect(), key=str)
    assert whole == sorted(mixing.words_taken(docs.repartition(5)).collect(), key=str)
    monkeypatch.setattr(mixing, "PIECE_ROWS", 2)
    monkeypatch.setattr(mixing, "CHUNK", 3)
    assert sum(r["taken"] for r in mixing.words_taken(docs, block_words=16).collect()) == sum(r["taken"] for r in whole)
    assert mixing.words_taken(docs.limit(0)).count() == 0


def plain_codes(rows, parts, entries, rounds):
    rows = sorted(rows, key=lambda r: r[0])
    cut = [[[math.floor(256 * x) for x in v[p * len(v) // parts:(p + 1) * len(v) // parts]] for p in range(parts)] for _, v in rows]
    books = [[list(c[p]) for c in cut[:entries]] for p in range(parts)]
    near = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for c in cut:
                members[near(c[p], books[p])[1]].append(c[p])
            for i, xs in members.items():
                books[p][i] = [sum(x) // len(xs) for x in zip(*xs)]
    return books, {i: [near(c[p], books[p]) for p in range(parts)] for (i, _), c in zip(rows, cut)}


def test_vector_codes_match_a_plain_version(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.integers(-6, 6, 12) / 16).tolist(), i % 3 or None) for i in range(300)]
    rows += [(300 + i, rows[4][1], 1) for i in range(50)]  # a very common vector
    odd = [(900, None, 1), (901, [None] * 12, 1), (902, [float("nan")] * 12, 1), (903, [float("inf")] * 12, 1), (904, [], 1), (905, [1.0], 1)]
    vectors = vector_codes.scaled_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"))
    books = vector_codes.fit(vectors, parts=4, entries=10)
    want_books, want = plain_codes([r[:2] for r in rows], 4, 10, 2)
    assert [b.tolist() for b in books] == want_books
    got = vector_codes.with_label_error(vector_codes.encode(vectors, books)).collect()
    assert {r["vec_id"]: list(r["code"]) for r in got} == {i: [e for _, e in found] for i, found in want.items()}
    assert all(r["error"] == sum(d for d, _ in want[r["vec_id"]]) for r in got)
    sums = Counter()
    for r in got:
        sums[r["label"]] += r["error"]
    assert all(r["label_error"] == sums[r["label"]] for r in got)
    scaled = {r["vec_id"]: np.array(r["vector"]) for r in vectors.collect()}
    assert all(((vector_codes.decode(r["code"], books) - scaled[r["vec_id"]]) ** 2).sum() == r["error"] for r in got)


def test_vector_codes_of_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label string"
    none = vector_codes.scaled_vectors(spark.createDataFrame([(1, None, "x")], schema))
    assert vector_codes.fit(none) == [] and vector_codes.with_label_error(vector_codes.encode(none, [])).count() == 0
    short = vector_codes.scaled_vectors(spark.createDataFrame([(None, [1e30, 2.0], None), (2, [1e30, 2.0], None)], schema))
    codes = vector_codes.with_label_error(vector_codes.encode(short, vector_codes.fit(short))).collect()
    assert [(bytes(r["code"]), r["error"], r["label_error"]) for r in codes] == [(b"\0\0", 0, 0)] * 2
