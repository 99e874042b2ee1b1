"""Token operators: tokenization, word counts and word-frequency sketches.

A token is a maximal run of characters other than space, tab, LF, CR and form
feed. Counting uses Spark's two-phase hash aggregation, so each map task
combines its own tokens before the shuffle; a very frequent word costs one row
per map task in the shuffle, not one row per occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions import base_name, tokens
from linemill.operators.ordering import top_n_per_group


def tokenize(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = (), with_pos: bool = False) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, optional 1-based ``pos``, ``word``."""
    arr = tokens(F.col(line_col))
    if with_pos:
        exploded = lines.select(*keep, F.posexplode(arr).alias("pos0", "word"))
        return exploded.select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "word")
    return lines.select(*keep, F.explode(arr).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(word, n)`` over all tokens; exact code-point comparison."""
    return tokenize(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def with_source_file(lines: DataFrame, path_col: str = "file_path", name: str = "source_file") -> DataFrame:
    """Add the base name of the file path (equal names in different folders group together)."""
    return lines.withColumn(name, base_name(F.col(path_col)))


def word_count_by_source(lines: DataFrame, line_col: str = "line", source_col: str = "source_file") -> DataFrame:
    """``(source_file, word, n)``: per-source token counts."""
    words = tokenize(lines, line_col, keep=[source_col])
    return words.groupBy(source_col, "word").agg(F.count(F.lit(1)).alias("n"))


def letter_bucket(word_col: str = "word", buckets: int = 2):
    """Alphabet-range shard of a token's upper-cased first character.

    The 26 letters form ``buckets`` contiguous ranges, ``26 div buckets``
    wide, the first ``26 mod buckets`` one wider. Upper-casing uses the full
    Unicode mapping ('ß' gives 'SS'); anything outside A-Z goes to bucket 0.
    """
    if not 1 <= buckets <= 26:
        raise ValueError("buckets must lie in 1..26")
    width, extra = divmod(26, buckets)
    head = F.substring(F.col(word_col), 1, 1)
    code = F.ascii(head)
    # ASCII letters map directly, so the result never depends on the JVM locale
    # (a Turkish locale upper-cases 'i' to a dotted capital); other characters
    # use the full Unicode mapping ('ß' gives 'SS', 'ﬀ' gives 'FF').
    upper_code = F.ascii(F.substring(F.upper(head), 1, 1))
    index = (
        F.when((code >= 97) & (code <= 122), code - F.lit(97))
        .when((code >= 65) & (code <= 90), code - F.lit(65))
        .when(code >= 128, upper_code - F.lit(65))
        .otherwise(F.lit(-1))
    )
    wide_span = extra * (width + 1)
    in_wide = F.floor(index / F.lit(width + 1))
    in_narrow = F.lit(extra) + F.floor((index - F.lit(wide_span)) / F.lit(width))
    bucket = F.when(index < F.lit(wide_span), in_wide).otherwise(in_narrow)
    is_letter = (index >= 0) & (index < 26)
    return F.when(is_letter, bucket).otherwise(F.lit(0)).cast("int")


def word_count_letter_shards(lines: DataFrame, line_col: str = "line", buckets: int = 2) -> DataFrame:
    """``(bucket, word, n)``: word count with each word's alphabet-range shard."""
    counts = word_count(lines, line_col)
    return counts.select(letter_bucket("word", buckets).alias("bucket"), "word", "n")


def top_words_per_source(lines: DataFrame, n: int = 10, line_col: str = "line", source_col: str = "source_file") -> DataFrame:
    """Per source, its ``n`` most frequent tokens: ``(source_file, rank, word, n)``.

    Ties on the count are broken by the word in code-point order, so ranks are
    unique. The ``row_number() <= n`` filter becomes a per-partition group limit
    before the shuffle, so a large source ships at most ``n`` rows per task.
    """
    counts = word_count_by_source(lines, line_col, source_col)
    ranked = top_n_per_group(counts, [source_col], [F.col("n").desc(), F.col("word").asc()], n)
    return ranked.select(source_col, "rank", "word", "n")


def token_summary(lines: DataFrame, line_col: str = "line", lg_k: int = 14) -> DataFrame:
    """One row: exact ``tokens`` total and ``distinct_words`` from an HLL sketch.

    Each task builds a DataSketches HLL sketch of 2^lg_k buckets (relative
    standard error about 1.04 / sqrt(2^lg_k), 0.8% at lg_k=14) and only the
    sketches are merged.
    """
    words = tokenize(lines, line_col)
    return words.agg(
        F.count(F.lit(1)).alias("tokens"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)), F.lit(0)).cast("bigint").alias("distinct_words"),
    )


def frequent_words(lines: DataFrame, support: float = 0.005, line_col: str = "line", error: float = 0.0005) -> DataFrame:
    """Tokens making up at least ``support`` of all occurrences: ``(word, n_est)``.

    One aggregate gives the exact total and Spark's frequent-items sketch; only
    sketches of bounded size are shuffled. Estimates exceed the true count by at
    most ``error`` x total, so every token with at least ``support`` of the total is
    returned and none below ``support - error``. ``error`` must be under half of ``support``.
    """
    tracked = math.ceil(2.7 / error)  # the sketch errs by at most 3.5 / (tracked / 0.75)
    most = min(tracked, math.ceil(1 / (support - error)))  # no more tokens can have that share
    summary = tokenize(lines, line_col).agg(F.count("word").alias("total"), F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"))
    return summary.select("total", F.inline("top").alias("word", "n_est")).where(F.col("n_est") >= F.col("total") * support).select("word", "n_est")
