"""Vectorized word splitting, hashing and word n-grams over Arrow text columns.

Spark hands Arrow batches to the Python tasks; these helpers cut them into
slices of bounded size and turn each slice into flat numpy arrays (one entry
per word of all its texts), so no Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of several texts, in order."""

    counts: np.ndarray  # words of each text
    codes: np.ndarray  # position of each word in ``distinct``
    distinct: pa.Array  # the distinct words


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows holding about ``size`` text bytes; a longer text is a run of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Lengths of the lists and their non-empty strings in one array."""
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.list_flatten(lists)
    full = pc.greater(pc.binary_length(values), 0)
    rows = np.repeat(np.arange(len(counts)), counts)[full.to_numpy(zero_copy_only=False)]
    return np.bincount(rows, minlength=len(counts)), values.filter(full)


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Words between ASCII white space, A-Z in lower case if asked; a null text has none."""
    texts = pc.ascii_lower(texts) if lower else texts
    counts, values = flat(pc.ascii_split_whitespace(texts))
    coded = values.dictionary_encode()
    return Words(counts, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary)


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) if len(words) else np.empty(0, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngrams(counts: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start (word position in its text) and hash of every run of ``n`` words that lies within one text."""
    rows = np.repeat(np.arange(len(counts)), counts)
    if len(hashes) < n:
        return rows[:0], rows[:0], hashes[:0]
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        total = total * _ODD + hashes[i:len(hashes) - n + 1 + i]
    first = rows[:len(total)]
    within = first == rows[n - 1:]
    starts = np.arange(len(total)) - (np.cumsum(counts) - counts)[first]
    return first[within], starts[within], mix(total[within])


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each text's distinct ``n``-word shingles, sorted by row, then hash.

    A text with fewer than ``n`` words has its whole sequence as its one
    shingle; a text without words has none.
    """
    words = split_words(texts)
    hashes = hash_words(words.distinct)[words.codes]
    rows, _, grams = ngrams(words.counts, hashes, n)
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    if len(short):
        ends = np.cumsum(words.counts)
        whole = [mix(np.array([len(part)], np.uint64) + np.bitwise_xor.reduce(mix(part + np.arange(len(part), dtype=np.uint64) * _ODD)))[0]
                 for part in (hashes[ends[i] - words.counts[i]:ends[i]] for i in short)]
        rows, grams = np.concatenate([rows, short]), np.concatenate([grams, np.array(whole, np.uint64)])
    order = np.lexsort((grams, rows))
    rows, grams = rows[order], grams[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])
    return rows[new], grams[new]
