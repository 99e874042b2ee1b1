"""Likely corrections of rare spellings: the most frequent name one character away.

Names are never compared in pairs. Leaving out one character at a time gives
each name as many keys as it has characters. Two names that differ in one
character share the key of that place, so of each key only the most frequent name
matters; a name with one character more than another has that one among its keys.
So every name is sent once per key, plus once whole, and all comparisons are made where
equal texts meet. Few names can share one text: they differ from it by one character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def corrections(names: DataFrame, name: str = "name") -> DataFrame:
    """``name``, ``n``, ``suggestion``, ``suggestion_n`` for every name that has a more frequent one a character away.

    ``names`` has a row per occurrence. One code point is inserted, removed or
    replaced; of equally frequent suggestions the first in code-point order wins.
    """
    counted = names.where(F.col(name) != "").groupBy(F.col(name).alias("name")).agg(F.count(F.lit(1)).alias("n"))
    # Place 0 leaves out nothing, so that a name meets those that have one character more.
    rest = F.concat(F.substring("name", F.lit(1), F.col("place") - 1), F.substring("name", F.col("place") + 1, F.char_length("name")))
    places = counted.select("name", "n", F.explode(F.sequence(F.lit(0), F.char_length("name"))).alias("place"))
    keyed = places.repartition(rest).select("name", "n", "place", rest.alias("rest"))

    # Most texts are left of one name only, or of equally frequent ones, and lead to no choice.
    same_rest, same_place = Window.partitionBy("rest"), Window.partitionBy("rest", "place")
    ranged = keyed.select("*", F.min("n").over(same_rest).alias("least"), F.max("n").over(same_rest).alias("most"))
    own, is_whole = F.struct((-F.col("n")).alias("less"), F.col("name").alias("text")), F.col("place") == 0
    found = ranged.where("least < most").select(
        "name", "n", "place", F.min(own).over(same_rest).alias("longer"), F.min(F.when(is_whole, own)).over(same_rest).alias("shorter"), F.min(own).over(same_place).alias("replaced"))
    choice = F.when(is_whole, F.col("longer")).otherwise(F.least("replaced", "shorter"))
    choices = found.select("name", "n", choice.alias("choice")).where(-F.col("choice.less") > F.col("n"))
    return choices.groupBy("name", "n").agg(F.min("choice").alias("choice")).select(
        "name", "n", F.col("choice.text").alias("suggestion"), (-F.col("choice.less")).alias("suggestion_n"))
