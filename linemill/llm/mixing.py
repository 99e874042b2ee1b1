"""Mix sources to target weights by a low-discrepancy schedule.

The words of each source, documents in shuffled order, form a stream that is cut
into blocks of equal size and read again from its start where a source is to
give more than it has. The mix is a row of slots that take one block each. Slot
``i`` belongs to the source whose part of the cumulative weights holds the ``i``-th
van der Corput point, so any stretch of the mix, not only the whole, is close to
the target weights. The ``k``-th slot of a source takes its ``k``-th block.

The points are the integers with their bits reversed, so the slots of a source
are found directly from its part of the weights. Everything runs as Spark SQL
expressions, and no task holds a whole source or all slots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.grams import broadcast_if_small
from linemill.session import stage_table

WEIGHTS = (5, 2, 1)  # of the sources in order of their names, repeating
SHARE = 1.5  # size of the mix, as a multiple of all words
MAX_REPEATS = 2  # times that a source, and so a document, may be used
BLOCK_WORDS = 256
PIECE_ROWS = 50_000  # documents or slots of a source that one task puts in order
CHUNK = 1 << 16  # slots that one task lists


def _earlier(rows: DataFrame, order: Sequence[Column | str], amount: Column, name: str) -> DataFrame:
    """Add the sum of ``amount`` over the rows of the same ``key`` with a smaller ``piece``, or an earlier place in it."""
    sums = rows.groupBy("key", "piece").agg(F.sum(amount).alias("_n"))
    before = Window.partitionBy("key").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("key", "piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("key", "piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # Both sides are dealt by piece for the window anyway. Spark would take listed slots for a small table, as their source is, and broadcast them.
    return rows.join(sums.hint("shuffle_hash"), ["key", "piece"]).withColumn(name, F.col("_before") + F.coalesce(F.sum(amount).over(within), F.lit(0))).drop("_before")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``, the words to take from each source, to ``key``, ``source`` and ``source_size``.

    Sources share ``share`` times all words by weight. No target exceeds
    ``max_repeats`` times the source's size; what is cut off is shared by weight
    among the others. ``sizes`` has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(by_name) - 1) % len(weights))
    rows = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    # Sources fill up in order of most / weight. If this one and the later ones shared what the earlier ones leave, by weight:
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) * share - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(later)).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), "level"))).over(Window.partitionBy())["level"]
    return rows.select("key", "source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(level * F.col("weight")).alias("target"))


def documents_in_order(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``key``, ``source``, ``doc_id``, ``size`` and ``begin``, the place of the document's first word in its source's shuffled stream.

    Written once. Rows without text have size 0. The order follows from id and text, so reruns agree.
    """
    size = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))  # joins on it also find null sources
    rows = stage_table(docs.select(key.alias("key"), F.col("source").cast("string").alias("source"), F.col("doc_id").cast("long").alias("doc_id"), size.alias("size"),
                                   F.xxhash64(F.lit(seed), "doc_id", "text").alias("mark")), "document-sizes")
    pieces = rows.count() // PIECE_ROWS + 1
    rows = rows.withColumn("piece", F.pmod(F.col("mark"), F.lit(pieces)))
    return stage_table(_earlier(rows, ["mark", "doc_id", "size"], F.col("size"), "begin").drop("mark", "piece"), "shuffled-documents")


def slots(sources: DataFrame) -> DataFrame:
    """``key``, ``slot`` and ``block``: which block of which source each slot of the mix takes. ``sources`` has the number of ``blocks`` of each."""
    ends = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    parts = sources.where("blocks > 0").select("key", (F.sum("blocks").over(ends) - F.col("blocks")).alias("first"), F.sum("blocks").over(ends).alias("end"))
    total = parts.agg(F.max("end")).first()[0] or 1
    bits = max(1, (total - 1).bit_length())
    chunks = parts.select("key", "end", F.explode(F.sequence("first", F.col("end") - 1, F.lit(CHUNK).cast("long"))).alias("first")).repartition("key", "first")
    points = chunks.select("key", F.explode(F.sequence("first", F.least(F.col("first") + CHUNK, "end") - 1)).alias("point"))
    slot = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    rows = points.select("key", slot.alias("slot")).withColumn("piece", F.floor(F.col("slot") / PIECE_ROWS))
    return _earlier(rows, ["slot"], F.lit(1), "block").drop("piece")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS,
        block_words: int = BLOCK_WORDS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The mix, and the documents it was made from.

    The mix has a row for each piece of a document in a slot: ``slot``,
    ``source``, ``doc_id``, ``begin`` (which tells rows of one source apart),
    ``from_word`` and ``words``. In order of ``slot`` and ``place`` it is the
    mixed text. Every source gives its target, rounded to whole words. The
    documents have ``doc_id``, ``source``, ``begin``, ``size``, ``source_size``
    and ``target``. Null sources are a source of their own.
    """
    rows = documents_in_order(docs, seed)
    sizes = rows.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    sources = stage_table(source_targets(sizes, weights, share, max_repeats).withColumn("wanted", F.round("target").cast("long"))
                          .withColumn("blocks", F.ceil(F.col("wanted") / block_words)), "source-targets")
    known = rows.join(broadcast_if_small(sources), ["key"]).drop(sources["source"])
    turns = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    used = known.where("size > 0").withColumn("turn", turns).withColumn("start", F.col("begin") + F.col("turn") * F.col("source_size")).where("start < wanted")
    used = used.withColumn("stop", F.least(F.col("start") + F.col("size"), "wanted"))
    blocks = F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("stop") - 1) / block_words)))
    pieces = used.withColumn("block", blocks).withColumn("place", F.greatest("start", F.col("block") * block_words))
    pieces = pieces.select("key", "block", "source", "doc_id", "begin", "place", (F.col("place") - F.col("start")).alias("from_word"),
                           (F.least("stop", (F.col("block") + 1) * block_words) - F.col("place")).alias("words"))
    mixed = slots(sources).hint("merge").join(pieces, ["key", "block"]).select("slot", "place", "source", "doc_id", "begin", "from_word", "words")
    return mixed, known.select("doc_id", "source", "begin", "size", "source_size", "target")


def words_taken(docs: DataFrame, **settings) -> DataFrame:
    """Every row's ``doc_id``, ``size``, ``source_size``, ``target`` (of its source) and ``taken``, the words that the mix takes from it."""
    mixed, known = mix(docs, **settings)
    same = ["source", "begin"]
    taken = mixed.groupBy(*same).agg(F.sum("words").alias("taken")).toDF("_source", "_begin", "taken")
    full = known.where("size > 0").join(taken, F.col("source").eqNullSafe(F.col("_source")) & (F.col("begin") == F.col("_begin")), "left")
    columns = ["doc_id", "size", "source_size", "target"]
    return full.select(*columns, F.coalesce("taken", F.lit(0)).cast("long").alias("taken")).unionByName(
        known.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken")))
