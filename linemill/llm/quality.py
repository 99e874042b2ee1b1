"""Quality rules applied as a short-circuit cascade.

A document is kept if no rule rejects it. A rule only sees the documents that
the rules before it let through, so their order decides the cost but never the
result. ``plan_cascade`` times every rule on a bounded sample of documents and
orders the rules by documents rejected per second.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.words import Words, flat, hash_words, mix, ngrams, slices, split_words

MIN_WORDS = 20
MAX_REPEATED_SHARE = 0.3
WINDOW = 8
SYMBOLS = "[#*$%&|<>]"
SAMPLE_DOCS = 2000  # documents on which costs and rejections are estimated


def _counts(values: pa.Array) -> np.ndarray:
    return pc.fill_null(values, 0).to_numpy(zero_copy_only=False).astype(np.int64)


def _rows(words: Words) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(words.counts)), words.counts)


def n_words(texts: pa.Array) -> np.ndarray:
    return split_words(texts, lower=False).counts


def word_chars(texts: pa.Array) -> np.ndarray:
    """Code points that are not ASCII white space."""
    return _counts(pc.utf8_length(texts)) - _counts(pc.count_substring_regex(texts, r"[ \t-\r]"))


def n_symbols(texts: pa.Array) -> np.ndarray:
    return _counts(pc.count_substring_regex(texts, SYMBOLS))


def _repeats(rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of entries keyed by (row, key): positions of those that occur more than once, and of all but one of each."""
    keyed = mix(keys.astype(np.uint64) + mix(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keyed)
    ordered = keyed[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    return order[same[1:] | same[:-1]], order[same[:-1]]


def n_dup_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that are equal to an earlier line of the text."""
    counts, lines = flat(pc.split_pattern(texts, "\n"))
    rows = np.repeat(np.arange(len(counts)), counts)
    worded = pc.match_substring_regex(lines, r"[^ \t-\r]").to_numpy(zero_copy_only=False)
    coded = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    _, extra = _repeats(rows[worded], coded[worded])
    return np.bincount(rows[worded][extra], minlength=len(counts))


def n_repeat_words(texts: pa.Array) -> np.ndarray:
    """Words that lie in an 8-word window found twice or more in the text."""
    words = split_words(texts, lower=False)
    rows, starts, grams = ngrams(words.counts, hash_words(words.distinct)[words.codes], WINDOW)
    repeated, _ = _repeats(rows, grams)
    at = (np.cumsum(words.counts) - words.counts)[rows[repeated]] + starts[repeated]
    edges = np.bincount(at, minlength=len(words.codes) + 1) - np.bincount(at + WINDOW, minlength=len(words.codes) + 1)
    covered = np.cumsum(edges)[:len(words.codes)] > 0
    return np.bincount(_rows(words)[covered], minlength=len(words.counts))


def too_short(texts: pa.Array) -> np.ndarray:
    """Fewer than 20 words."""
    return n_words(texts) < MIN_WORDS


def repetitive(texts: pa.Array) -> np.ndarray:
    """Over 30% of the words lie in repeated 8-word windows."""
    return n_repeat_words(texts) > MAX_REPEATED_SHARE * n_words(texts)


def symbol_heavy(texts: pa.Array) -> np.ndarray:
    """More than one markup symbol for every ten words."""
    return 10 * n_symbols(texts) > n_words(texts)


def shouting(texts: pa.Array) -> np.ndarray:
    """Over half of the words are in capital letters."""
    words = split_words(texts, lower=False)
    upper = pc.utf8_is_upper(words.distinct).to_numpy(zero_copy_only=False)[words.codes]
    return 2 * np.bincount(_rows(words)[upper], minlength=len(words.counts)) > words.counts


def stuttering(texts: pa.Array) -> np.ndarray:
    """Over 30% of the words repeat the word just before them."""
    words = split_words(texts, lower=False)
    rows = _rows(words)
    again = (words.codes[1:] == words.codes[:-1]) & (rows[1:] == rows[:-1])
    return np.bincount(rows[1:][again], minlength=len(words.counts)) > MAX_REPEATED_SHARE * words.counts


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Over half of the lines repeat an earlier one."""
    return 2 * n_dup_lines(texts) > (1 + _counts(pc.count_substring(texts, "\n")))


class Rule(NamedTuple):
    name: str
    rejects: Callable[[pa.Array], np.ndarray]


BASE_RULES = (Rule("too_short", too_short), Rule("repetitive", repetitive))
RULES = (*BASE_RULES, Rule("symbol_heavy", symbol_heavy), Rule("shouting", shouting), Rule("stuttering", stuttering), Rule("repeated_lines", repeated_lines))


def cascade(texts: pa.Array, rules: Iterable[Rule]) -> np.ndarray:
    """Which texts every rule lets through; each rule sees only what the earlier ones left."""
    left = np.arange(len(texts))
    for rule in rules:
        if len(left):
            left = left[~rule.rejects(texts.take(pa.array(left)))]
    kept = np.zeros(len(texts), bool)
    kept[left] = True
    return kept


def plan_cascade(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_docs: int = SAMPLE_DOCS) -> tuple[Rule, ...]:
    """The rules ordered by documents rejected per second on a sample of at most ``sample_docs`` rows."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            for i, rule in enumerate(rules):
                began = time.thread_time()
                rejected = int(rule.rejects(texts).sum())
                yield pa.RecordBatch.from_pydict({"rule": [i], "seconds": [time.thread_time() - began], "rejected": [rejected]})

    # Thinned out before the limit, of which every partition would else send its own share.
    share = min(1.0, 2 * sample_docs / max(1, docs.count()))
    sample = docs.select("text").sample(share, seed=1).limit(sample_docs)
    seen = sample.mapInArrow(measure, "rule long, seconds double, rejected long").groupBy("rule").agg(F.sum("seconds"), F.sum("rejected"))
    worth = {i: rejected / max(seconds, 1e-9) for i, seconds, rejected in seen.collect()}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -worth.get(i, 0.0)))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, columns unchanged. A null text counts as empty."""
    ordered = plan_cascade(docs, rules)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(cascade(pc.fill_null(batch.column("text"), ""), ordered)))

    return docs.mapInArrow(run, docs.schema)


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures of every document, whether a base rule fails it, and whether the whole cascade keeps it."""
    ordered = plan_cascade(docs, tuple(r for r in RULES if r not in BASE_RULES))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            words, repeated = n_words(texts), n_repeat_words(texts)
            failed = (words < MIN_WORDS) | (100 * repeated > 100 * MAX_REPEATED_SHARE * words)
            kept = np.zeros(len(texts), bool)
            passed = np.flatnonzero(~failed)
            kept[passed] = cascade(texts.take(pa.array(passed)), ordered)
            columns = {"n_words": words, "word_chars": word_chars(texts), "n_symbols": n_symbols(texts), "n_dup_lines": n_dup_lines(texts), "n_repeat_words": repeated}
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns.values()), pa.array(failed), pa.array(kept)],
                ["doc_id", *columns, "base_failed", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean")
