"""One function per operator that applies it to a whole table of a folder.

Each takes the Spark session and the folder that holds the tables
(``documents``, ``labels``, ``benchmark``, ``embeddings``) as Parquet.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm import bpe, decontamination, language_model, licenses, mixing, near_dedup, passages, pii, quality, resampling, secrets, toxicity, vector_codes
from linemill.llm.spans import count_kind, written


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    return licenses.license_report(table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind and all spans."""
    found = pii.find_personal_data(table(spark, folder, "documents"))
    return found.select(
        "doc_id", *(count_kind("base", kind) for kind in pii.KINDS),
        F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    return quality.quality_report(table(spark, folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, scanned once per distinct text."""
    return secrets.secret_report(table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of each document with digests of its ids and of the text they decode to.

    ``vocabulary`` is the path of the vocabulary file; by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    return bpe.round_trip_digests(table(spark, folder, "documents"), bpe.read_vocabulary(vocabulary))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of the item they hold."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document; a third of the ids, told apart by a checksum, is held out of training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "sentences")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and whether it is the one kept."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a bigram model of the documents that aren't held out by a checksum of their id."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scores = language_model.score(docs, language_model.train(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of what is left of each document without passages that occur earlier."""
    return passages.remove_copies(table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the quarter drawn by it."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources in fixed shares takes from each document."""
    return mixing.words_taken(table(spark, folder, "documents"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of each embedding, the error of its label, and a digest of the codebooks."""
    vectors = vector_codes.scaled_vectors(table(spark, folder, "embeddings"))
    books = vector_codes.fit(vectors)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    codes = vector_codes.with_label_error(vector_codes.encode(vectors, books))
    return codes.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
