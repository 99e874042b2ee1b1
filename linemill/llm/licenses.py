"""License notices in text, found by diagonal voting.

All runs of three words of a document are joined to the places where they
occur in license templates. A copy of a template puts its matches on one
diagonal: the position in the text minus the position in the template stays
the same. Matches are counted per diagonal, neighbouring diagonals (words added
or left out) are merged, and a span counts if enough of its template is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.grams import gram_hashes, letter_words

GRAM = 3
DRIFT = 3  # words by which a changed copy may shift from one diagonal to the next
MIN_SHARE = 0.6  # of a long notice's word runs that must be found

# Short phrases that name a license; only exact occurrences count.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# Opening words of license notices. Changed copies of the long ones count too; the short ones differ in a word or two.
NOTICES = (
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
)


def template_grams(spark, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Where each run of three words stands in the templates."""
    rows = [(i, label, exact, text.split()) for i, (label, text, exact) in enumerate([(*p, True) for p in phrases] + [(*n, False) for n in notices])]
    if any(len(words) < GRAM for *_, words in rows):
        raise ValueError(f"a template needs at least {GRAM} words")
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, t_words array<string>")
    grams = table.select("template", "label", "exact", (F.size("t_words") - (GRAM - 1)).alias("runs"), "t_words", F.posexplode(gram_hashes(F.col("t_words"), GRAM)).alias("t_pos", "gram"))
    grams = grams.withColumn("t_words", F.slice("t_words", F.col("t_pos") + 1, GRAM))
    return F.broadcast(grams) if sum(len(words) for *_, words in rows) <= 100_000 else grams


def find_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words`` and ``spans``.

    ``spans`` is an array of structs (start, end, label, exact, score): word
    positions from 0, end exclusive, and the share of the template's word runs
    found. Rows are told apart even if ids repeat or are null; null and empty
    texts have no words and no spans.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), letter_words(F.col("text")).alias("words"))
    # Runs that are in no template go first; the others take their own words along, not the whole text.
    templates = template_grams(docs.sparkSession, phrases, notices)
    known = [row["gram"] for row in templates.select("gram").distinct().collect()]  # as many as the templates have words
    runs = F.filter(F.transform(gram_hashes(F.col("words"), GRAM), lambda gram, pos: F.struct(pos.alias("pos"), gram.alias("gram"))), lambda run: run["gram"].isin(known))
    placed = F.transform("runs", lambda run: F.struct(run["pos"].alias("pos"), run["gram"].alias("gram"), F.slice("words", run["pos"] + 1, GRAM).alias("own")))
    # A last entry without hash stands for the document itself, so that those without any match stay.
    last = F.array(F.struct(F.lit(None).cast("int").alias("pos"), F.lit(None).cast("long").alias("gram"), F.lit(None).cast("array<string>").alias("own")))
    grams = rows.select("doc_id", "row", "words", runs.alias("runs")).select("doc_id", "row", F.size("words").alias("n_words"), F.explode_outer(F.concat(placed, last)).alias("run"))
    grams = grams.select("doc_id", "row", "n_words", "run.*")
    hits = (
        grams.join(templates, "gram", "left")
        .where(F.col("gram").isNull() | (F.col("own") == F.col("t_words")))
        .select("doc_id", "row", "n_words", "template", "label", "exact", "runs", "pos", "t_pos", (F.col("pos") - F.col("t_pos")).alias("diagonal"))
        .repartition("row")
    )
    diagonals = hits.groupBy("row", "doc_id", "n_words", "template", "label", "exact", "runs", "diagonal").agg(
        F.collect_set("t_pos").alias("votes"), F.min("pos").alias("start"), (F.max("pos") + GRAM).alias("end"))
    by_diagonal = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > DRIFT), F.lit(True))
    merged = (
        diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(by_diagonal))
        .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "runs", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.flatten(F.collect_list("votes")).alias("votes"))
        .withColumn("score", F.size(F.array_distinct("votes")) / F.col("runs"))  # a repeated phrase is no more of the template
    )
    enough = F.col("score") >= F.when(F.col("exact") | (F.col("runs") < 10), 1.0).otherwise(MIN_SHARE)
    found = F.when(F.col("template").isNotNull() & enough, F.struct("start", "end", "label", "exact", "score"))
    return merged.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.sort_array(F.collect_list(found)).alias("spans")).drop("row")


def license_report(docs: DataFrame) -> DataFrame:
    """Number and place of license phrases in each document, and all license labels found."""
    exact = F.filter("spans", lambda s: s["exact"])
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(exact, lambda s: s["start"].cast("long"))
    return find_licenses(docs).select(
        "doc_id", F.col("n_words").cast("long"), F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(exact).alias("base_labels"), joined(F.col("spans")).alias("labels"), F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"))
