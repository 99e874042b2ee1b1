"""Passages that occur earlier in the corpus, by phrases cut at anchors.

Every document is cut into phrases: runs of 20-word windows that share an
anchor, the four-word run with the smallest hash. Anchors depend on the words
alone, so equal passages are cut into equal phrases, wherever they stand, and
grouping the phrases by hash finds an inner phrase of a copy as a whole. Only at
the boundaries of a copy do phrases differ although they share an anchor; there
the single windows are looked up. Touching copies from one document are then
merged into factors; no longest match is searched for.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.grams import few_rows
from linemill.llm.words import hash_words, mix, ngrams, slices, split_words
from linemill.session import stage_table

WINDOW = 20
ANCHOR = 4
ROW = ["doc_id", "form"]  # what tells rows apart: their id, and a hash of the text where an id returns with another one


def window_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and hash of each window, with the place (word of the whole slice) and hash of its anchor."""
    words = split_words(texts, lower=False)
    hashes = hash_words(words.distinct)[words.codes]
    rows, starts, windows = ngrams(words.counts, hashes, WINDOW)
    first = (np.cumsum(words.counts) - words.counts)[rows] + starts
    # Hashes of all four-word runs, those across texts included; no window reaches them.
    runs = ngrams(np.array([len(hashes)]), hashes, ANCHOR)[2]
    anchor, place = runs[first], first.copy()
    for i in range(1, WINDOW - ANCHOR + 1):
        other = runs[first + i]
        smaller = other < anchor
        anchor[smaller], place[smaller] = other[smaller], first[smaller] + i
    return rows, starts, windows, place, anchor


def later_in_row(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which entries repeat an earlier entry of the same row."""
    order = np.argsort(mix(keys + mix(rows.astype(np.uint64) + np.uint64(1))), kind="stable")
    same = (keys[order][1:] == keys[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    later = np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    return later


def phrases(docs: DataFrame) -> DataFrame:
    """Phrases of each document: ``phrase`` and ``anchor`` hashes, ``start`` and number ``n`` of windows, ``again`` if the document had it before."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, starts, windows, place, anchor = window_hashes(pc.fill_null(batch.column("text"), ""))
            new = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (place[1:] != place[:-1])]) if len(rows) else np.empty(0, np.int64)
            n = np.diff(np.r_[new, len(rows)])
            # All words of a phrase are in its first and last window, as it has at most 17 of them.
            phrase = mix(windows[new] + mix(windows[new + n - 1] ^ n.astype(np.uint64))) if len(new) else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c).take(pa.array(rows[new])) for c in ROW), pa.array(phrase.view(np.int64)), pa.array(anchor[new].view(np.int64)),
                pa.array(starts[new], pa.int32()), pa.array(n, pa.int32()), pa.array(later_in_row(rows[new], phrase)),
            ], [*ROW, "phrase", "anchor", "start", "n", "again"])

    return docs.mapInArrow(run, "doc_id long, form long, phrase long, anchor long, start int, n int, again boolean")


def boundary_windows(docs: DataFrame) -> DataFrame:
    """Single windows of the phrases listed in ``edges``: ``window`` hash, ``start``, and ``again`` if the document had it before."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, starts, windows, _, _ = window_hashes(pc.fill_null(batch.column("text"), ""))
            first = np.searchsorted(rows, np.arange(batch.num_rows))
            marked = np.zeros(len(rows) + 1, np.int64)
            for row, edges in enumerate(batch.column("edges").to_pylist()):
                for edge in edges:
                    marked[first[row] + edge["start"]] += 1
                    marked[first[row] + edge["start"] + edge["n"]] -= 1
            chosen = np.cumsum(marked)[:-1] > 0
            rows, starts, windows = rows[chosen], starts[chosen], windows[chosen]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c).take(pa.array(rows)) for c in ROW), pa.array(windows.view(np.int64)), pa.array(starts, pa.int32()), pa.array(later_in_row(rows, windows)),
            ], [*ROW, "window", "start", "again"])

    return docs.mapInArrow(run, "doc_id long, form long, window long, start int, again boolean")


def with_form(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``form`` and ``text`` of all rows."""
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("form"), "text")


def earlier_copies(docs: DataFrame) -> DataFrame:
    """Per row with copied windows: ``copies array<struct<start, n, source>>``, runs of ``n`` windows found in document ``source`` before."""
    texts = with_form(docs).where("doc_id is not null")
    found = phrases(texts)
    # One row for each distinct phrase and map task is shuffled, so a passage shared by many documents is no hot key.
    index = found.groupBy("anchor", "phrase").agg(F.min("doc_id").alias("source"), F.count("n").alias("places"))
    index = stage_table(index, "phrase-index")
    mixed = index.groupBy("anchor").agg(F.count("phrase").alias("forms")).where("forms > 1").select("anchor", F.lit(True).alias("edge"))
    useful = index.join(mixed, "anchor", "left").where("places > 1 or edge").select("phrase", "source", F.coalesce("edge", F.lit(False)).alias("edge"))
    placed = stage_table(found.drop("anchor").join(useful, "phrase").select(
        *ROW, "start", "n", "source", (F.col("again") | (F.col("doc_id") != F.col("source"))).alias("copied"), "edge").where("copied or edge"), "placed-phrases")

    single = placed.where("not copied").select(*ROW, "start", "n")
    edges = single.groupBy(*ROW).agg(F.collect_list(F.struct("start", "n")).alias("edges"))
    edges = F.broadcast(edges) if few_rows(single) else edges
    windows = stage_table(boundary_windows(texts.join(edges, ROW)), "boundary-windows")
    sources = windows.groupBy("window").agg(F.min("doc_id").alias("source"), F.count("start").alias("places")).where("places > 1")
    single = windows.join(sources, "window").where("again or doc_id != source").select(*ROW, "start", F.lit(1).alias("n"), "source")
    return placed.where("copied").select(*ROW, "start", "n", "source").unionByName(single).groupBy(*ROW).agg(F.collect_list(F.struct("start", "n", "source")).alias("copies"))


def remove_copies(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` what is left after each word is removed that lies in a 20-word window found earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Columns: ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the words left,
    joined by one space) and ``factors array<struct<start, length, source>>``,
    the copied stretches in words. Rows without id are neither searched nor
    changed. Rows with equal id and text count as one document; rows with one id
    and different texts aren't compared with each other, only with other ids.
    """
    factor = pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32(), "source": pa.int64()}))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, copies = batch.column("text").to_pylist(), batch.column("copies").to_pylist()
            n_words, n_removed, kept, factors = [], [], [], []
            for text, spans in zip(texts, copies):
                words = (text or "").encode().split()
                merged: list[dict] = []
                removed = np.zeros(len(words), bool)
                for span in sorted(spans or (), key=lambda s: (s["start"], -s["n"])):
                    end = span["start"] + span["n"] + WINDOW - 1
                    removed[span["start"]:end] = True
                    if merged and merged[-1]["source"] == span["source"] and span["start"] <= merged[-1]["start"] + merged[-1]["length"] - WINDOW + 1:
                        merged[-1]["length"] = max(merged[-1]["length"], end - merged[-1]["start"])
                    else:
                        merged.append({"start": span["start"], "length": end - span["start"], "source": span["source"]})
                n_words.append(len(words))
                n_removed.append(int(removed.sum()))
                kept.append(b" ".join([w for w, r in zip(words, removed.tolist()) if not r] if spans else words).decode())
                factors.append(merged)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string()), pa.array(factors, factor)],
                ["doc_id", "n_words", "n_removed", "kept", "factors"])

    return with_form(docs).join(earlier_copies(docs), ROW, "left").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept string, factors array<struct<start int, length int, source long>>")
