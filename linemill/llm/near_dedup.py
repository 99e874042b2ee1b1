"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of five-word shingles. Several independent trees split
the documents: at each level a document goes to the child named by its minwise
shingle under the hash function of that tree and level, so similar documents
tend to stay together. A node is split only while it is large, and only down to
a level at which similar documents still meet in some tree. Its documents are
compared with its first one, and then all those that no chain of links joins yet
with each other. Links are confirmed on the full shingle sets.

Documents with equal sets are one entry from the start, so exact copies, however
many, are never compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.components import connected_components
from linemill.llm.grams import broadcast_if_small
from linemill.llm.words import mix, shingles, slices
from linemill.session import stage_table

SHINGLE = 5
MIN_SIMILARITY = 0.75
TREES = 20  # two documents just similar enough miss each other in all trees, down to level 4, once in 2000 times
LEVELS = 4  # hash functions of each tree
SMALL_NODE = 16
FIRST_TREES = (3, TREES)  # how many trees' nodes are compared with their first document, one round after the other
STEPS = (1, 2, 4)  # levels at which nodes are formed
BLOCK = 512  # documents of a large node that are compared with as many others at a time
BLOCK_SHINGLES = 2_000_000  # and how many shingles they have together
MAX_MISSES = 0.001  # share of the pairs just similar enough that may miss each other in all trees


def steps_for(min_similarity: float) -> tuple[int, ...]:
    """The levels at which nodes are formed: as deep as similar documents still meet in some tree."""
    return tuple(level for level in STEPS if level == 1 or (1 - min_similarity**level) ** TREES <= MAX_MISSES)


def min_agreement(min_similarity: float) -> float:
    """Share of the minwise shingles that two documents must agree on to be compared in full: five standard deviations below."""
    return min_similarity - 5 * (min_similarity * (1 - min_similarity) / (TREES * LEVELS)) ** 0.5


def minwise(rows: np.ndarray, grams: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` texts with shingles the smallest hash under each function, folded to 32 bits."""
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]]) if len(rows) else np.empty(0, np.int64)
    odd = mix(np.arange(1, TREES * LEVELS + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.zeros((n, len(odd)), np.int32)
    for i, factor in enumerate(odd):
        mixed = grams * factor
        mixed ^= mixed >> np.uint64(32)
        mixed *= factor
        out[rows[starts], i] = (np.minimum.reduceat(mixed, starts) >> np.uint64(32)).astype(np.uint32).view(np.int32) if len(starts) else 0
    return out


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets) and ``minwise array<int>`` of each row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n = batch.num_rows
            rows, grams = shingles(pc.fill_null(batch.column("text"), ""), SHINGLE)
            sums = np.zeros((n, 2), np.uint64)
            for i in (0, 1):
                np.add.at(sums[:, i], rows, mix(grams + np.uint64(i)))
            values = pa.array(minwise(rows, grams, n).ravel())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.bincount(rows, minlength=n), pa.int64()),
                pa.array([s.tobytes() for s in sums], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * TREES * LEVELS, pa.int32()), values),
            ], ["doc_id", "n_shingles", "set_id", "minwise"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, set_id binary, minwise array<int>")


def _path(tree, start: int, stop: int):
    """The minwise shingles of levels ``start`` to ``stop`` of a tree."""
    return [F.get("minwise", tree * LEVELS + i) for i in range(start, stop)]


def split_nodes(members: DataFrame, steps: tuple[int, ...] = STEPS) -> DataFrame:
    """Split large nodes level by level; returns the final nodes of two or more members with ``size`` and ``first``."""
    done, reached = [], 0
    for level in steps:
        members = members.withColumn("node", F.xxhash64("node", *_path(F.col("tree"), reached, level)))
        reached = level
        sizes = members.groupBy("node").agg(F.count("id").alias("size"), F.min("id").alias("first")).where("size > 1")
        split = stage_table(members.join(sizes, "node").select("id", "tree", "node", "size", "first", "minwise"), "nodes")
        final = split if level == steps[-1] else split.where(F.col("size") <= SMALL_NODE)
        done.append(final.select("id", "tree", "node", "size", "first"))
        members = split.where(F.col("size") > SMALL_NODE).drop("size", "first")
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def full_sets(docs: DataFrame) -> DataFrame:
    """``id`` and ``grams``, the sorted hashes of the text's shingles as 64-bit integers in one binary value."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, grams = shingles(pc.fill_null(batch.column("text"), ""), SHINGLE)
            ends = np.cumsum(np.bincount(rows, minlength=batch.num_rows))[:-1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([g.tobytes() for g in np.split(grams, ends)], pa.binary())], ["id", "grams"])

    return docs.select("doc_id", "text").mapInArrow(run, "id long, grams binary")


def links_in_large_nodes(nodes: DataFrame, docs: DataFrame, min_similarity: float) -> DataFrame:
    """Links ``a, b`` that join different parts of a node, found on full shingle sets.

    Documents of a node's largest part are only compared with those outside of
    it, the strays. Both come in blocks of bounded size, so many tasks share a
    node. Of the links that a block holds it returns only those that join parts
    which are still apart: fewer than it has documents, however many are similar.
    """
    about = nodes.groupBy("node", "part").agg(F.count("id").alias("n"), F.sum("n_shingles").alias("grams")).groupBy("node").agg(
        F.max_by("part", "n").alias("main"), F.sum("n").alias("n"), F.sum("grams").alias("all_grams"), F.max("n").alias("most"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("all_grams") / BLOCK_SHINGLES))
    stray_blocks = F.ceil(F.greatest((F.col("n") - F.col("most")) / BLOCK, F.col("all_grams") / BLOCK_SHINGLES))
    members = nodes.join(about.select("node", "main", blocks.alias("blocks"), stray_blocks.alias("stray_blocks")), "node")
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    strays = members.where(F.col("part") != F.col("main")).select("node", "id", "part", F.lit(True).alias("stray"), block("stray_blocks").alias("x"), every("blocks").alias("y"))
    sides = strays.unionByName(members.select("node", "id", "part", F.lit(False).alias("stray"), every("stray_blocks").alias("x"), block("blocks").alias("y")))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(broadcast_if_small(nodes.select(F.col("id").alias("doc_id")).distinct()), "doc_id").dropDuplicates(["doc_id"])
    sets = stage_table(full_sets(texts), "full-sets")

    def compare(group: pa.Table) -> pa.Table:
        ids, parts, stray = (group.column(c).to_numpy() for c in ("id", "part", "stray"))
        grams = [np.frombuffer(g.as_buffer(), np.uint64) for g in group.column("grams")]
        sizes = np.array([len(g) for g in grams])
        codes = np.split(np.unique(np.concatenate(grams), return_inverse=True)[1], np.cumsum(sizes)[:-1])
        parts, right, found = parts.copy(), np.flatnonzero(~stray), []
        if len(right):
            right_codes, starts = np.concatenate([codes[j] for j in right]), np.cumsum(sizes[right]) - sizes[right]
            marked = np.zeros(sizes.sum(), np.uint8)
            for i in np.flatnonzero(stray):
                marked[codes[i]] = 1
                shared = np.add.reduceat(marked[right_codes], starts, dtype=np.int64)
                marked[codes[i]] = 0
                for j in right[100 * shared >= 100 * min_similarity * (sizes[i] + sizes[right] - shared)]:
                    if parts[j] != parts[i]:
                        found.append((ids[i], ids[j]))
                        parts[parts == parts[j]] = parts[i]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return sides.join(sets, "id").groupBy("node", "x", "y").applyInArrow(compare, "a long, b long")


def confirm(pairs: DataFrame, sets: DataFrame, docs: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough.

    Agreement of the minwise shingles rules most others out before texts are
    fetched.
    """
    sketch = sets.select("id", "minwise")
    agree = F.aggregate(F.zip_with("x", "y", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, e: n + e)
    likely = stage_table(
        pairs.join(sketch.toDF("a", "x"), "a").join(sketch.toDF("b", "y"), "b")
        .where(agree >= min_agreement(min_similarity) * TREES * LEVELS).select("a", "b"), "likely-pairs")
    needed = likely.select(F.col("a").alias("doc_id")).distinct().unionByName(likely.select(F.col("b").alias("doc_id")).distinct()).distinct()
    texts = stage_table(docs.select(F.col("doc_id").cast("long"), "text").join(broadcast_if_small(needed), "doc_id").dropDuplicates(["doc_id"]), "pair-texts")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "x"), "y"):
            sides = [shingles(pc.fill_null(batch.column(c), ""), SHINGLE) for c in "xy"]
            keys = [mix(rows.astype(np.uint64)) ^ grams for rows, grams in sides]
            shared = np.bincount(sides[0][0][np.isin(keys[0], keys[1])], minlength=batch.num_rows)
            union = sum(np.bincount(rows, minlength=batch.num_rows) for rows, _ in sides) - shared
            yield batch.select(["a", "b"]).filter(pa.array((100 * shared >= 100 * min_similarity * union) & (union > 0)))

    return likely.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def still_apart(pairs: DataFrame, parts: DataFrame, tried: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that haven't been tried and that no chain of links joins."""
    p, q = parts.toDF("a", "p"), parts.toDF("b", "q")
    return pairs.join(tried, ["a", "b"], "left_anti").join(p, "a", "left").join(q, "b", "left").where("coalesce(p, a) != coalesce(q, b)").select("a", "b")


def near_duplicates(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that links lead to, and the row that
    has it is kept. Texts without words are linked with nothing. Rows without
    id take no part in the comparison: they are kept, with a null component.
    Rows that repeat an id count as one document if their words are the same.
    """
    rows = stage_table(shingle_sets(docs), "shingle-sets")
    worded = rows.where("doc_id is not null and n_shingles > 0")
    sets = stage_table(worded.groupBy("set_id").agg(F.min("doc_id").alias("id"), F.first("minwise").alias("minwise"), F.first("n_shingles").alias("n_shingles")), "distinct-sets")
    roots = sets.select("id", "minwise", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).withColumn("node", F.col("tree").cast("long"))
    # Only the shingles of the first levels travel with a document until it shares a node.
    narrow = roots.select("id", "tree", F.xxhash64("node", *_path(F.col("tree"), 0, STEPS[0])).alias("node"))
    shared = narrow.groupBy("node").agg(F.count("id").alias("size")).where("size > 1").select("node")
    members = narrow.join(shared, "node").select("id", "tree").join(sets.select("id", "minwise"), "id").withColumn("node", F.col("tree").cast("long"))
    nodes = stage_table(split_nodes(members, steps_for(min_similarity)), "final-nodes")

    # Most links show in the first trees; the others then only compare what those have left apart.
    links = tried = parts = None
    for trees in FIRST_TREES:
        pairs = nodes.where((F.col("tree") < trees) & (F.col("id") != F.col("first"))).select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
        if parts is not None:
            pairs = still_apart(pairs, parts, tried)
        pairs = stage_table(pairs, "pairs")
        found = stage_table(confirm(pairs, sets, docs, min_similarity), "links-found")
        tried, links = (pairs, found) if links is None else (tried.unionByName(pairs), links.unionByName(found))
        parts = stage_table(connected_components(links), "parts")

    # Nodes with the part of each member, where members lie in more than one.
    named = nodes.join(parts.withColumnRenamed("node", "id"), "id", "left").withColumn("part", F.coalesce("component", "id")).drop("component")
    mixed = named.groupBy("node").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least != most").select("node")
    open_nodes = stage_table(named.join(mixed, "node", "left_semi"), "open-nodes")
    small = open_nodes.where(F.col("size") <= SMALL_NODE).select("id", "node", "part")
    large = open_nodes.where(F.col("size") > SMALL_NODE).select("id", "node", "part")
    left, right = small.toDF("a", "node", "p"), small.toDF("b", "node", "q")
    others = left.join(right, "node").where("a < b and p != q").select("a", "b")
    found = [stage_table(confirm(others.distinct().join(tried, ["a", "b"], "left_anti"), sets, docs, min_similarity), "links-found")]
    if not large.isEmpty():
        found.append(stage_table(links_in_large_nodes(large.join(sets.select("id", "n_shingles"), "id"), docs, min_similarity), "links-found"))
    for more in found:
        links = links.unionByName(more)

    found = connected_components(links).withColumnRenamed("node", "id")
    named = sets.select("set_id", "id").join(found, "id", "left").select("set_id", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return rows.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, columns unchanged."""
    extra = near_duplicates(docs, min_similarity).where("not kept").select(F.col("doc_id").alias("_doc_id")).distinct()
    return docs.join(extra, docs["doc_id"] == extra["_doc_id"], "left_anti")
