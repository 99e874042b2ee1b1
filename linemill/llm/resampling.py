"""Draw the documents that look most like a target text collection.

Documents and target are compared as bags of hashed word n-grams. The log of the
two bucket distributions' ratio is the gain of an n-gram; a document's weight is
its mean gain. Adding Gumbel noise to the weights and taking the highest scores
draws without replacement in proportion to the importance of each document.

N-grams come from one overlapped regular-expression scan: separators are
collapsed to single spaces, a look-behind lets matches start only at words, and
each match holds the words that follow its first one.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.words import slices
from linemill.operators.ordering import with_positions
from linemill.session import stage_table

MAX_WORDS = 2  # longest n-gram
BUCKETS = 10_000
MIN_WORDS = 20  # shorter documents are weighed but never drawn
PERCENT = 25  # of the documents that are long enough
SEED = 7

# A-Z in lower case; everything in ASCII but letters and digits is a separator.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def ngram_pattern(max_words: int) -> regex.Pattern:
    """A word, and in further groups the words after it, each with the space before it."""
    rest = b""
    for _ in range(max_words - 1):
        rest = rb"(?:( [^ ]++)" + rest + rb")?"
    return regex.compile(rb"(?<![^ ])([^ ]++)" + rest)


def ngram_buckets(text: str, pattern: regex.Pattern, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the CRC-32 modulo ``buckets`` of every run of words that the pattern allows."""
    data = b" ".join(text.encode("utf-8", "surrogatepass").translate(_PLAIN).split())
    found: list[int] = []
    for match in pattern.finditer(data, overlapped=True):
        crc = 0
        for piece in match.groups():
            if piece is None:
                break
            crc = zlib.crc32(piece, crc)  # goes on from the shorter run
            found.append(crc)
    return data.count(b" ") + bool(data), np.array(found, np.uint32) % np.uint32(buckets)


def _width(buckets: int) -> type:
    """Integer type that a bucket is stored as."""
    return np.uint16 if buckets <= 1 << 16 else np.uint32


def features(docs: DataFrame, max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words`` and ``buckets`` (small integers in one binary value) of each row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = ngram_pattern(max_words)
        for batch in slices(batches):
            found = [ngram_buckets(text or "", pattern, buckets) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), pa.array([b.astype(_width(buckets)).tobytes() for _, b in found], pa.binary()),
            ], ["doc_id", "n_words", "buckets"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, buckets binary")


def bucket_counts(rows: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all rows lie in each bucket. Each task sends one number per bucket."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column("buckets"):
                counts += np.bincount(np.frombuffer(value.as_buffer(), _width(buckets)), minlength=buckets)
        kept = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(counts[kept])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in rows.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of both smoothed bucket distributions, rounded down."""
    all_source, all_target, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + n) / ((s + 1) * (all_target + n)))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             max_words: int = MAX_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Every row's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (1 for the first one drawn, null if not drawn).

    ``target`` needs a column ``text``. Null texts have no n-grams and weight 0.
    The noise follows from the id, so reruns draw the same rows; rows without
    id have no score and are never drawn. Equal scores go by id.
    """
    rows = stage_table(features(docs.select(F.col("doc_id").cast("long"), "text"), max_words, buckets), "ngram-buckets")
    wanted = features(target.select(F.lit(0).cast("long").alias("doc_id"), "text"), max_words, buckets)
    gain = docs.sparkSession.sparkContext.broadcast(gains(bucket_counts(rows, buckets), bucket_counts(wanted, buckets)))  # one number per bucket

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(value.as_buffer(), _width(buckets)) for value in batch.column("buckets")]
            weights = [int(gain.value[b].sum()) // len(b) if len(b) else 0 for b in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), pa.array([len(b) for b in found], pa.int64()), pa.array(weights, pa.int64())],
                                             ["doc_id", "n_words", "n_features", "weight"])

    weighed = rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("open", (F.col("n_words") >= min_words) & F.col("score").isNotNull())
    placed = with_positions(scored, [F.col("open").desc(), F.col("score").desc(), F.col("doc_id")], name="place")
    drawn = placed.where("open").count() * percent // 100
    rank = F.when(F.col("open") & (F.col("place") <= drawn), F.col("place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """The drawn rows of ``docs``, columns unchanged."""
    drawn = resample(docs, target, percent, min_words).where("rank is not null").select(F.col("doc_id").alias("_doc_id"))
    return docs.join(drawn, docs["doc_id"] == drawn["_doc_id"], "left_semi")
