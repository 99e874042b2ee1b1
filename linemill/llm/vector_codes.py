"""Compress vectors to one small code per part (product quantization).

Vectors are cut into equal parts, and each part is replaced by the index of the
nearest entry in that part's codebook. Codebooks are fitted on all vectors in
integer arithmetic, so results don't depend on how the rows are spread.

Nearest entries are found in a trie of the distinct parts, sorted by their
components: parts that begin alike share a path, and the distance from a path to
every codebook entry is added up once for all parts below it. Blocks of leaves
are taken in the order of a depth-first walk, which bounds the memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.grams import broadcast_if_small
from linemill.session import stage_table

PARTS = 16
ENTRIES = 64  # 256 at most: a code has a byte per part
ROUNDS = 2
SCALE = 256  # steps per unit of a component
LARGEST = 1 << 24  # scaled components are held within +-LARGEST, so squared distances stay exact
LEAVES = 1 << 14  # leaves of the trie that are walked at a time


def nearest_entries(leaves: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry and squared distance to it for sorted, distinct parts; ties go to the lower index."""
    index, distance = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    for start in range(0, len(leaves), LEAVES):
        block = leaves[start:start + LEAVES]
        new = np.arange(len(block)) == 0  # leaves at which a new path begins
        sums, path = np.zeros((1, len(book)), np.int64), np.zeros(len(block), np.int64)
        for depth in range(block.shape[1]):
            new[1:] |= block[1:, depth] != block[:-1, depth]
            heads = np.flatnonzero(new)
            sums = sums[path[heads]] + (block[heads, depth, None] - book[None, :, depth]) ** 2
            path = np.cumsum(new) - 1
        index[start:start + LEAVES] = best = sums.argmin(1)
        distance[start:start + LEAVES] = sums[np.arange(len(block)), best]
    return index, distance


def distinct_parts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct rows, for each row its place among them, and how often each occurs."""
    order = np.lexsort(rows.T[::-1])
    ordered = rows[order]
    new = np.r_[np.ones(min(1, len(rows)), bool), (ordered[1:] != ordered[:-1]).any(1)]
    place = np.empty(len(rows), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place, np.bincount(place)


def _parts(column: pa.Array, parts: int) -> list[np.ndarray]:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)
    return np.array_split(rows, parts, axis=1)


def scaled_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, whose components are ``embedding`` times ``scale`` rounded down. Written once.

    Leaves out vectors that are null or empty or hold null or infinite
    components or NaN, and those of another length than the one with the smallest id.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Other rows are set to null, not only filtered out: the filter may run after the casts.
    whole = F.transform(F.when(good, F.col("embedding")), lambda x: F.least(F.greatest(F.floor(x.cast("double") * scale), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int"))
    kept = stage_table(rows.select(F.col("vec_id").cast("long"), "label", whole.alias("vector")).where(F.size("vector") > 0), "scaled-vectors")
    length = kept.agg(F.coalesce(F.min_by(F.size("vector"), "vec_id"), F.max(F.size("vector")))).first()[0]
    return kept.where(F.size("vector") == F.lit(length))


def fit(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """The codebook of each part, one row per entry; vectors with fewer components than ``parts`` have a part for each.

    Starts from the ``entries`` vectors with the smallest ids. In each round
    every entry moves to the mean of its parts, rounded down, and every task
    sends one sum per entry, however many vectors it has. No vectors give no codebook.
    """
    first = [r["vector"] for r in vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()]
    books = np.array_split(np.array(first, np.int64), min(parts, len(first[0])), axis=1) if first else []
    for _ in range(rounds if books else 0):
        shared = vectors.sparkSession.sparkContext.broadcast(books)

        def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = [(np.zeros(len(book), np.int64), np.zeros(book.shape, np.int64)) for book in shared.value]
            for batch in batches:
                for rows, book, (n, sums) in zip(_parts(batch.column("vector"), len(totals)), shared.value, totals):
                    leaves, _, counts = distinct_parts(rows)
                    entry, _ = nearest_entries(leaves, book)
                    np.add.at(n, entry, counts)
                    np.add.at(sums, entry, leaves * counts[:, None])
            found = [(part, entry, int(n[entry]), sums[entry].tolist()) for part, (n, sums) in enumerate(totals) for entry in np.flatnonzero(n).tolist()]
            yield pa.RecordBatch.from_pylist([dict(zip(("part", "entry", "n", "sums"), row)) for row in found],
                                             pa.schema({"part": pa.int32(), "entry": pa.int32(), "n": pa.int64(), "sums": pa.list_(pa.int64())}))

        sums = vectors.select("vector").mapInArrow(assign, "part int, entry int, n long, sums array<long>")
        components = sums.select("part", "entry", "n", F.posexplode("sums").alias("at", "x")).groupBy("part", "entry", "at")
        books = [book.copy() for book in books]
        for row in components.agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("x"), F.sum("n").alias("n")).collect():  # a row per component of the codebooks
            books[row["part"]][row["entry"], row["at"]] = int(row["x"]) // row["n"]
    return books


def encode(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (a byte per part) and ``error``, the squared distance to the entries that the code names."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, error = np.empty((batch.num_rows, len(shared.value)), np.uint8), np.zeros(batch.num_rows, np.int64)
            for part, (rows, book) in enumerate(zip(_parts(batch.column("vector"), len(shared.value)), shared.value)):
                leaves, place, _ = distinct_parts(rows)
                entry, distance = nearest_entries(leaves, book)
                codes[:, part] = entry[place]
                error += distance[place]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                                             ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "vector").mapInArrow(run, f"vec_id long, label {label}, code binary, error long")


def decode(code: bytes, books: list[np.ndarray]) -> np.ndarray:
    """The scaled vector that a code stands for."""
    return np.concatenate([book[entry] for entry, book in zip(code, books)])


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all rows with the same label; null labels count as equal."""
    codes = stage_table(codes, "vector-codes")
    sums = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(broadcast_if_small(sums), F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
