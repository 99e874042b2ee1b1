"""Words that rise from day to day, and words that stand together more often than chance.

Both first count in each map task; what is ranked afterwards are distinct words
or pairs, not occurrences.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions import evaluate_once, tokens
from linemill.functions.dates import utc_day
from linemill.operators.joins import broadcast_if_small
from linemill.operators.ordering import top_n_per_group
from linemill.operators.words import tokenize
from linemill.session import stage_table


def trending_words(lines: DataFrame, n: int = 10, time_col: str = "ingested_at", line_col: str = "line") -> DataFrame:
    """``day``, ``rank``, ``word``, ``n``, ``prev_n``, ``rise``: per day the words whose share rose most since the day before.

    The day before is the last earlier one with words. Rises are compared
    exactly, as whole numbers; equal ones go by word.
    """
    words = tokenize(lines.select(utc_day(time_col).alias("day"), line_col), line_col, keep=["day"])
    counts = stage_table(words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n")), "daily-words")
    in_order = Window.orderBy("day")  # a row per day
    days = counts.groupBy("day").agg(F.sum("n").alias("total")).select(
        "day", "total", F.lag("total").over(in_order).alias("prev_total"), F.lead("day").over(in_order).alias("next_day"))
    days = broadcast_if_small(stage_table(days, "days"))
    shifted = counts.join(days, "day").where("next_day is not null").select(F.col("next_day").alias("day"), "word", F.lit(0).cast("bigint").alias("n"), F.col("n").alias("prev_n"))
    both = counts.withColumn("prev_n", F.lit(0).cast("bigint")).unionByName(shifted).groupBy("day", "word").agg(F.sum("n").alias("n"), F.sum("prev_n").alias("prev_n"))
    known = both.join(days, "day").where("prev_total is not null")
    exact = F.col("n").cast("decimal(19,0)") * F.col("prev_total") - F.col("prev_n").cast("decimal(19,0)") * F.col("total")
    rising = known.withColumn("_exact", exact).where("_exact > 0")
    rise = F.col("n") / F.col("total") - F.col("prev_n") / F.col("prev_total")
    return top_n_per_group(rising, ["day"], [F.col("_exact").desc(), F.col("word")], n).select("day", "rank", "word", "n", "prev_n", rise.alias("rise"))


def _surprise(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(F.lit(0.0))


def collocations(lines: DataFrame, limit: int = 1000, line_col: str = "line") -> DataFrame:
    """``rank``, ``first``, ``second``, ``n``, ``score``: the word pairs that follow each other most clearly more often than chance.

    The score is the log-likelihood ratio of the pair's two-by-two table, rounded to 3 decimals.
    """
    words = evaluate_once(lines, [], {"_t": tokens(line_col)}).where(F.size("_t") > 1)
    pairs = F.zip_with(F.slice("_t", F.lit(1), F.size("_t") - 1), F.slice("_t", F.lit(2), F.size("_t") - 1), lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    counts = stage_table(words.select(F.explode(pairs).alias("p")).groupBy("p.first", "p.second").agg(F.count(F.lit(1)).alias("n")), "word-pairs")
    total = counts.agg(F.sum("n")).first()[0] or 0
    with_sums = counts.join(counts.groupBy("first").agg(F.sum("n").alias("r")), "first").join(counts.groupBy("second").agg(F.sum("n").alias("c")), "second")
    often = with_sums.where(F.col("n").cast("decimal(19,0)") * F.lit(total) > F.col("r").cast("decimal(19,0)") * F.col("c"))
    n, r, c, every = F.col("n").cast("double"), F.col("r").cast("double"), F.col("c").cast("double"), F.lit(float(total))
    cells = [(n, r * c / every), (r - n, r * (every - c) / every), (c - n, (every - r) * c / every), (every - r - c + n, (every - r) * (every - c) / every)]
    score = F.round(2 * reduce(lambda a, b: a + b, (_surprise(*cell) for cell in cells)), 3)
    order = [F.col("score").desc(), F.col("first"), F.col("second")]
    best = often.select("first", "second", "n", score.alias("score")).orderBy(*order).limit(limit)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "first", "second", "n", "score")
