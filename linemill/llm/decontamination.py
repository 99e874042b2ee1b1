"""Benchmark items that leaked into documents, found by size-partitioned MinHash containment search.

An item is short and may hide in a very long document, so similarity of the two
says little; what counts is containment, the share of the item's shingles that
the document has. Items are partitioned by size, and each partition keeps just
enough minwise (smallest-hash) shingles of an item: a document that contains
the required share cannot miss all of them. Documents that have one are
candidates, and the exact containment decides. Everything runs as Spark SQL
expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.grams import broadcast_if_small, gram_hashes, letter_words
from linemill.session import stage_table

SHINGLE = 5
MIN_CONTAINMENT = 0.75


def sketch_items(benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Items with their distinct shingles: ``item``, ``grams`` in order of their hash and ``kept``, how many of them the sketch has.

    Items are named by their words, so repeated items are searched once. An item
    of fewer than five words is one shingle of its own length, ``n_words``.
    """
    items = benchmark.select(letter_words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    grams = gram_hashes(F.col("words"), SHINGLE)
    for n in range(1, SHINGLE):
        grams = F.when(F.size("words") == n, gram_hashes(F.col("words"), n)).otherwise(grams)
    items = items.select(F.xxhash64("words").alias("item"), F.size("words").alias("n_words"), F.array_sort(F.array_distinct(grams)).alias("grams"))
    # Partition p holds the sizes from 2**p on. A match may lack (1 - share) of the largest such size; one more can't all be missing.
    largest = F.pow(F.lit(2.0), F.floor(F.log2(F.size("grams"))) + 1) - 1
    return items.withColumn("kept", (F.floor(largest * (1 - min_containment) + 1e-9) + 1).cast("int"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Pairs of documents and benchmark items with their containment.

    Columns ``doc_id``, ``item_id``, ``n_shared``, ``containment``; one row per
    pair with ``min_containment`` or more. Words are runs of letters and digits
    in lower case, so changed punctuation doesn't hide a leak. An item of fewer
    than five words leaks where these stand together. Null and empty texts and
    rows without id match nothing.
    """
    items = stage_table(sketch_items(benchmark, min_containment), "benchmark-items")
    short = sorted(row["n_words"] for row in items.where(F.col("n_words") < SHINGLE).select("n_words").distinct().collect())  # four numbers at most
    sketch = broadcast_if_small(items.select("item", F.explode(F.slice("grams", F.lit(1), F.col("kept"))).alias("gram")))

    def with_grams(rows: DataFrame) -> DataFrame:
        words = rows.select("doc_id", letter_words(F.col("text")).alias("words"))
        runs = [gram_hashes(F.col("words"), n) for n in (*short, SHINGLE)]
        return words.select("doc_id", (F.concat(*runs) if short else runs[0]).alias("grams"))

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    candidates = stage_table(with_grams(texts).select("doc_id", F.explode_outer("grams").alias("gram")).join(sketch, "gram").select("doc_id", "item").distinct(), "leak-candidates")
    shared = F.size(F.array_intersect("grams", "item_grams"))
    # Only the texts of candidates are split and hashed again.
    suspects = texts.join(broadcast_if_small(candidates.select("doc_id").distinct()), "doc_id", "left_semi")
    exact = (
        with_grams(suspects).join(broadcast_if_small(candidates), "doc_id").join(items.withColumnRenamed("grams", "item_grams"), "item")
        .select("doc_id", "item", shared.alias("n_shared"), (shared / F.size("item_grams")).alias("containment"))
        .where(F.col("containment") >= min_containment).groupBy("doc_id", "item").agg(F.max("n_shared").cast("long").alias("n_shared"), F.max("containment").alias("containment"))
    )
    names = benchmark.select("item_id", F.xxhash64(letter_words(F.col("text"))).alias("item")).distinct()
    return exact.join(names, "item").select("doc_id", "item_id", "n_shared", "containment")


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, columns unchanged."""
    leaks = find_leaks(docs, benchmark, min_containment).select(F.col("doc_id").alias("_doc_id")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["_doc_id"], "left_anti")
