"""Toxicity scores by multiple-instance learning.

Only whole documents are labelled, yet a few sentences make a document toxic.
Each sentence gets a probability from a linear model over its words, and a
document is toxic unless none of its sentences is: ``1 - prod(1 - p)`` (noisy
or). The model is trained through that formula from document labels alone, so
its sentence scores point at the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.sampling import near_lowest
from linemill.llm.words import flat, hash_words, slices

FEATURES = 1 << 18  # buckets for hashed words and word beginnings
STEM = 4  # letters of a word's beginning, which inflected forms share
# PRIOR, LEARNING_RATE and SPARSITY had the least log loss in cross-validation inside the training rows.
PRIOR = -7.5  # log odds of a sentence without any evidence
TRAINING_DOCS = 6000  # labelled documents the model is fitted on, at most
STEPS = 300
LEARNING_RATE = 20.0
SPARSITY = 2e-4  # weight taken from every word at each unit of learning rate; silences words without evidence
THRESHOLD = 0.7


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """Sentences of several texts, flat and in order."""

    doc: np.ndarray  # text of each sentence
    text: pa.Array
    word_sentence: np.ndarray  # sentence of each feature
    word: np.ndarray  # feature of each word and of each word's beginning


def split_sentences(texts: pa.Array) -> Sentences:
    """Sentences end at . ! ? or a line break; words are lower-cased letters and digits."""
    counts, sentences = flat(pc.split_pattern_regex(texts, r"[.!?\n]+"))
    plain = pc.utf8_lower(pc.replace_substring_regex(sentences, r"[[:punct:]]+", " "))
    n, words = flat(pc.ascii_split_whitespace(plain))
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    stems = pc.binary_join_element_wise(pc.utf8_slice_codeunits(coded.dictionary, 0, STEM), "-", "")
    features = [(hash_words(x) % np.uint64(FEATURES)).astype(np.int64)[codes] for x in (coded.dictionary, stems)]
    sentence = np.repeat(np.arange(len(n)), n)
    return Sentences(np.repeat(np.arange(len(counts)), counts), sentences, np.tile(sentence, 2), np.concatenate(features))


def sentence_scores(model: Model, s: Sentences) -> np.ndarray:
    z = model.bias + np.bincount(s.word_sentence, model.weights[s.word], minlength=len(s.doc))
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def noisy_or(doc: np.ndarray, p: np.ndarray, n: int) -> np.ndarray:
    """Probability that a text has at least one toxic sentence."""
    return -np.expm1(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=n))


def fit(texts: pa.Array, toxic: np.ndarray) -> Model:
    """Gradient descent on the log loss of the noisy-or, each class with half of the weight."""
    s = split_sentences(texts)
    n = len(texts)
    share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, n - toxic.sum()))
    weights, bias = np.zeros(FEATURES), PRIOR
    for _ in range(STEPS):
        p = sentence_scores(Model(weights, bias), s)
        whole = np.maximum(noisy_or(s.doc, p, n), 1e-9)
        slope = np.where(toxic, -(1 - whole) / whole, 1.0) * share
        gradient = np.bincount(s.word, (slope[s.doc] * p)[s.word_sentence], minlength=FEATURES)
        weights = np.maximum(weights - LEARNING_RATE * (gradient + SPARSITY), 0)
    return Model(weights, bias)


def train(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> Model:
    """Fit on at most ``max_docs`` labelled documents, chosen by a hash of their id.

    Half of the places go to toxic documents if there are that many. Rows
    without id or label are left out; of repeated ids one label counts.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    mark = F.xxhash64("doc_id")
    pick = [near_lowest(known.where(F.col("toxic") == kind), mark, max_docs // 2).orderBy(mark, "doc_id").limit(max_docs // 2) for kind in (0, 1)]
    chosen = pick[0].unionByName(pick[1])  # max_docs rows of two numbers at most, so it can be broadcast
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    texts = pc.fill_null(rows.column("text").combine_chunks(), "")
    return fit(texts, rows.column("toxic").to_numpy() == 1)


def score(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """Per document its score and its offending sentences, the worst first.

    Columns ``doc_id``, ``score double`` and ``sentences array<struct<text,
    score>>`` with the sentences that alone reach ``threshold``. Null and empty
    texts have no sentence and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            s = split_sentences(pc.fill_null(batch.column("text"), ""))
            p = sentence_scores(shared.value, s)
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for i in np.flatnonzero(p >= threshold):
                found[s.doc[i]].append({"text": s.text[i].as_py().strip(), "score": float(p[i])})
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(noisy_or(s.doc, p, batch.num_rows)),
                pa.array([sorted(f, key=lambda x: -x["score"]) for f in found], pa.list_(pa.struct({"text": pa.string(), "score": pa.float64()}))),
            ], ["doc_id", "score", "sentences"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double, sentences array<struct<text string, score double>>")
