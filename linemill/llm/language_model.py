"""A bigram language model in Elias-Fano tries, trained and queried where its words are.

The trie has two levels: words, and below each word the words seen before it.
Where the entries of each word begin is a growing sequence, kept in Elias-Fano
form (unary steps in a bit vector, found by select); the entries themselves are
32-bit hashes, searched only within their word's range. Every entry carries a
smoothed probability in 16 bits.

No task needs the whole model. Words are dealt into shards by their hash; each
shard has its own trie, and documents send it their occurrences of its words in
packed blocks. This works because a bigram probability with a Dirichlet prior,

    P(w | v) = (c(v w) + MU * P(w)) / (c(v) + MU),

has a numerator that only needs the shard of ``w`` and a denominator that only
needs the shard of ``v``, so each shard adds up its part of a document's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.words import hash_words, slices, split_words
from linemill.session import stage_table

MU = 200.0  # weight of the unigram distribution, in counts
END = np.uint64(1)  # the token that ends each text; also stands before its first word
SHARD_BYTES = 16_000_000  # training text for each shard
BLOCK_TOKENS = 1_000_000  # tokens packed together, which bounds a task's memory
LOWEST, STEP = -20.0, 32 / 65535  # the 16-bit scale of log10 values

PACKED = "shard int, copy int, kind int, block long, a binary, b binary, c binary, d binary, e binary"
_PACKED = ["shard", "copy", "kind", "block", "a", "b", "c", "d", "e"]


class Steps:
    """A growing integer sequence in Elias-Fano form, for sequences about as long as their last value.

    Value i is kept as the place of the i-th one in a bit vector that has a
    zero for each unit of growth.
    """

    def __init__(self, values: np.ndarray):
        places = values + np.arange(len(values))
        bits = np.zeros((int(places[-1]) // 64 + 1) * 64, np.uint8)
        bits[places] = 1
        self.bits = np.packbits(bits, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.before, i, side="right") - 1
        word, left, place = self.bits[at], i - self.before[at], np.zeros(len(i), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count((word >> place) & np.uint64((1 << width) - 1))
            beyond = left >= ones
            left = left - np.where(beyond, ones, 0)
            place += np.where(beyond, np.uint64(width), np.uint64(0))
        return at * 64 + place.astype(np.int64) - i


class Trie:
    """One shard of the model: words with their counts, and the words before them with smoothed values."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, children: np.ndarray, entries: np.ndarray, entry_counts: np.ndarray, tokens: int, vocabulary: int):
        self.words, self.counts, self.entries = words, counts, entries
        self.total = tokens + 0.5 * (vocabulary + 1)
        self.starts = Steps(np.concatenate([[0], np.cumsum(children, dtype=np.int64)]))
        prior = MU * (np.repeat(counts, children) + 0.5) / self.total
        self.values = np.round((np.log10(entry_counts + prior) - LOWEST) / STEP).astype(np.uint16)

    def count(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and count of each word; count 0 if it is unknown."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return at, np.where(self.words[at] == words, self.counts[at], 0)

    def numerator(self, at: np.ndarray, count: np.ndarray, before: np.ndarray) -> np.ndarray:
        """log10(c(v w) + MU * P(w)) for words at ``at`` and the hashes of the words before them."""
        out = np.log10(MU * (count + 0.5) / self.total)
        known = np.flatnonzero(count > 0)
        if not len(known):
            return out
        at, before = at[known], before[known]
        low, end = self.starts[at], self.starts[at + 1]
        high = end.copy()
        for _ in range(int(np.max(high - low)).bit_length()):  # first entry of the word's range that isn't smaller
            middle = (low + high) >> 1
            smaller = (low < high) & (self.entries[np.minimum(middle, len(self.entries) - 1)] < before)
            low, high = np.where(smaller, middle + 1, low), np.where(smaller | (low >= high), high, middle)
        found = (low < end) & (self.entries[np.minimum(low, len(self.entries) - 1)] == before)
        out[known[found]] = LOWEST + STEP * self.values[low[found]]
        return out


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and preceding hash (upper 32 bits) of each token, the end of each text included."""
    words = split_words(texts)
    ends = np.cumsum(words.counts)
    token = np.insert(hash_words(words.distinct)[words.codes], ends, END)
    doc = np.repeat(np.arange(len(texts)), words.counts + 1)
    before = np.roll(token, 1)
    before[np.cumsum(words.counts + 1) - words.counts - 1] = END
    return doc, token, (before >> np.uint64(32)).astype(np.uint32)


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids of some documents, and their tokens, about ``BLOCK_TOKENS`` at a time."""
    parts: list = []
    rows = size = 0
    for batch in slices(batches):
        doc, token, before = tokens_of(pc.fill_null(batch.column("text"), ""))
        parts.append((batch.column("doc_id"), doc + rows, token, before))
        rows, size = rows + batch.num_rows, size + len(token)
        if size >= BLOCK_TOKENS:
            yield pa.concat_arrays([p[0] for p in parts]), *(np.concatenate([p[i] for p in parts]) for i in (1, 2, 3))
            parts, rows, size = [], 0, 0
    if parts:
        yield pa.concat_arrays([p[0] for p in parts]), *(np.concatenate([p[i] for p in parts]) for i in (1, 2, 3))


def packed(shard: int, copy: int, kind: int, block: int, *arrays: np.ndarray) -> pa.RecordBatch:
    """One row of byte strings."""
    data = [a.tobytes() for a in arrays] + [None] * (5 - len(arrays))
    numbers = [pa.array([shard], pa.int32()), pa.array([copy], pa.int32()), pa.array([kind], pa.int32()), pa.array([block], pa.int64())]
    return pa.RecordBatch.from_arrays([*numbers, *(pa.array([d], pa.binary()) for d in data)], _PACKED)


def merge_counts(words: np.ndarray, before: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Distinct words, their totals and numbers of entries, then entries and their counts, sorted by word and entry."""
    order = np.lexsort((before, words))
    words, before, counts = words[order], before[order], counts[order]
    new = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (before[1:] != before[:-1])]) if len(words) else np.empty(0, np.int64)
    counts = np.add.reduceat(counts, new) if len(new) else counts
    words, before = words[new], before[new]
    first = np.flatnonzero(np.r_[True, words[1:] != words[:-1]]) if len(words) else np.empty(0, np.int64)
    totals = np.add.reduceat(counts, first) if len(first) else counts
    return [words[first], totals.astype(np.int64), np.diff(np.r_[first, len(words)]).astype(np.uint32), before, counts.astype(np.uint32)]


def by_shard(words: np.ndarray, times: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each shard that occurs, with the places of its words and of their entries, of which word ``i`` has ``times[i]``."""
    shard = (words % np.uint64(shards)).astype(np.int64)
    order, entries = np.argsort(shard, kind="stable"), np.argsort(np.repeat(shard, times), kind="stable")
    found, first = np.unique(shard[order], return_index=True)
    ends = np.cumsum(times[order].astype(np.int64))
    for s, start, end in zip(found.tolist(), first, np.r_[first[1:], len(words)]):
        yield s, order[start:end], entries[ends[start - 1] if start else 0:ends[end - 1]]


def unpack(row: dict) -> list[np.ndarray]:
    return [np.frombuffer(row[c], t) for c, t in zip("abcde", (np.uint64, np.int64, np.uint32, np.uint32, np.uint32))]


def train(docs: DataFrame, shards: int | None = None) -> DataFrame:
    """Counts of all words and bigrams of ``docs``: one row of packed levels for each shard.

    ``copy`` holds the number of shards and ``block`` the shard's tokens.

    By default their number follows the amount of text, at least eight, so that
    a task that merges one needs no more memory when the corpus grows.
    """
    n = shards or max(8, math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / SHARD_BYTES))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, token, before in blocks(batches):
            words, totals, children, entries, counts = merge_counts(token, before, np.ones(len(token), np.int64))
            for s, mine, below in by_shard(words, children, n):
                yield packed(s, n, 0, int(totals[mine].sum()), words[mine], totals[mine], children[mine], entries[below], counts[below])

    def merge(group: pa.Table) -> pa.Table:
        parts = [unpack(row) for batch in group.to_batches() for row in batch.to_pylist()]
        words = np.concatenate([np.repeat(p[0], p[2]) for p in parts])
        entries, counts = (np.concatenate([p[i] for p in parts]) for i in (3, 4))
        tokens = pc.sum(group.column("block")).as_py()
        return pa.Table.from_batches([packed(group.column("shard")[0].as_py(), n, 0, tokens, *merge_counts(words, entries, counts.astype(np.int64)))])

    counted = docs.select(F.lit(0).cast("long").alias("doc_id"), "text").mapInArrow(count, PACKED)
    return stage_table(counted.groupBy("shard").applyInArrow(merge, PACKED), "language-model")


def score(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Score every row of ``docs`` with a trained model.

    Columns: ``doc_id``, ``n_tokens`` (words and the end of the text),
    ``n_known``, ``train_tokens``, ``base_score`` (unigram log10 probability)
    and ``score`` (bigram log10 probability). Null texts count as empty; rows
    are scored one by one, even if ids repeat or are null.
    """
    sizes = model.select("shard", "copy", "block", (F.octet_length("a") / 8).cast("long").alias("words")).collect()  # a row for each shard
    tokens, vocabulary, shards = sum(s["block"] for s in sizes), sum(s["words"] for s in sizes), sizes[0]["copy"] if sizes else 1
    share = {s["shard"]: s["block"] * len(sizes) / max(tokens, 1) for s in sizes}
    # A shard with a very frequent word gets copies, and the blocks of documents are dealt among them.
    copies = [max(1, math.ceil(share.get(s, 0) / 2)) for s in range(shards)]

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for i, (ids, doc, token, before) in enumerate(blocks(batches)):
            order = np.lexsort((before, token))
            doc, token, before = doc[order].astype(np.uint32), token[order], before[order]
            first = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
            words, times = token[first], np.diff(np.r_[first, len(token)])
            n_docs = np.array([len(ids)])
            yield packed((task + i) % 1_000_003, -1, 1, task + i, ids.cast(pa.int64()).fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), np.bincount(doc, minlength=len(ids)))
            for s, mine, below in by_shard(words, times, shards):
                yield packed(s, (task + i) % copies[s], 1, task + i, words[mine], n_docs, times[mine].astype(np.uint32), before[below], doc[below])

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = at = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in _PACKED}
                if row["copy"] < 0:
                    yield packed(*(row[c] for c in _PACKED[:4]), *(np.frombuffer(row[c], np.uint8) for c in "abc"))
                    continue
                if row["kind"] == 0:
                    trie, at = Trie(*unpack(row), tokens, vocabulary), (row["shard"], row["copy"])
                    continue
                if at != (row["shard"], row["copy"]):  # no training text had a word of this shard
                    trie, at = Trie(*(np.empty(0, t) for t in (np.uint64, np.int64, np.uint32, np.uint32, np.uint32)), tokens, vocabulary), (row["shard"], row["copy"])
                words, n_docs, times, before, doc = unpack(row)
                place, count = trie.count(words)
                unigram, context = np.log10((count + 0.5) / trie.total), np.log10(count + MU)
                value = trie.numerator(np.repeat(place, times), np.repeat(count, times), before) - np.repeat(context, times)
                known = np.bincount(doc, np.repeat(count > 0, times), minlength=n_docs[0])
                yield packed(row["shard"], 0, 1, row["block"], known.astype(np.uint32), np.bincount(doc, np.repeat(unigram, times), minlength=n_docs[0]), np.bincount(doc, value, minlength=n_docs[0]))

    def add_up(group: pa.Table) -> pa.Table:
        total: list = [0, 0.0, 0.0]
        for row in (r for batch in group.to_batches() for r in batch.to_pylist()):
            if row["copy"] < 0:
                ids, null, n = (np.frombuffer(row[c], t) for c, t in zip("abc", (np.int64, bool, np.int64)))
            else:
                total = [t + np.frombuffer(row[c], kind) for t, c, kind in zip(total, "abc", (np.uint32, np.float64, np.float64))]
        return pa.table({"doc_id": pa.array(ids, mask=null), "n_tokens": n, "n_known": total[0].astype(np.int64), "train_tokens": np.full(len(n), tokens), "base_score": total[1], "score": total[2]})

    dealt = model.withColumn("copy", F.explode(F.sequence(F.lit(0), F.get(F.array(*map(F.lit, copies)), F.col("shard")) - 1)))
    asked = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(ask, PACKED)
    met = dealt.unionByName(asked).repartition("shard", "copy").sortWithinPartitions("shard", "copy", "kind")
    return met.mapInArrow(answer, PACKED).groupBy("block").applyInArrow(
        add_up, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
