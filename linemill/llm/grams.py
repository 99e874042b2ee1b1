"""Word n-grams as Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a few numbers each that may be broadcast: some 100 MB at most.
BROADCAST_ROWS = 2_000_000


def letter_words(text: Column) -> Column:
    """Words of letters and digits: runs without ASCII punctuation, white space or control characters, A-Z in lower case."""
    plain = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def gram_hashes(words: Column, n: int) -> Column:
    """A 64-bit hash of each run of ``n`` words, in order; none if there are fewer words.

    ``words`` must be a column of the table, not an expression: it is read once
    for every run. Explode the result with ``explode_outer``: for ``explode``
    Spark infers a filter on the array and moves it below the column, where the
    text would be split anew for every run.
    """
    # Single words are looked up in place; slice() would convert the whole array for each run.
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - n), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(n))))
    return F.when(F.size(words) >= n, runs).otherwise(F.array().cast("array<long>"))


def few_rows(df: DataFrame, rows: int = BROADCAST_ROWS) -> bool:
    """Whether a count shows at most ``rows`` rows."""
    return df.count() <= rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a table of fixed-width columns for broadcast if it has few rows; else Spark shuffles."""
    return F.broadcast(df) if few_rows(df) else df
