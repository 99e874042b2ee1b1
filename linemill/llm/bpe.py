"""Byte-pair encoding through a table of distinct words, and decoding through an id-to-piece table.

Byte-level BPE never merges across the boundaries of its split pattern, so a
word has the same ids wherever it stands. Each Spark task splits its texts,
looks every distinct word up in one table of ids, encoding it when it is new, and joins the
ids back to the texts by position. Decoding joins each id to its piece of
bytes. No row leaves its task, so a hot source or a group of copies costs
nothing extra.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.words import slices

# The split pattern of byte-level BPE vocabularies of this family.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Letters and digits of these ranges are classed alike by every version of Unicode in use: Latin, Greek, Cyrillic,
# general punctuation, kana, common CJK and Hangul. Texts with others are split by the tokenizer itself, which is slower.
USUAL = r"[\u0000-\u052F\u1E00-\u206F\u3000-\u312F\u4E00-\u9FA5\uAC00-\uD7A3]*+"
# These bound a worker's memory, not its result: distinct words kept before a new table starts, words encoded in one
# call, and bytes of text split at a time.
TABLE_WORDS = 200_000
CALL_WORDS = 8_192
SPLIT_BYTES = 1 << 20


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=1)
def pieces(vocabulary: str) -> dict[int, bytes]:
    """The bytes that each id stands for."""
    spec, letters = json.loads(vocabulary), byte_letters()
    plain = {i: bytes(letters[c] for c in piece) for piece, i in spec["model"]["vocab"].items()}
    return plain | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}


def decode_ids(ids: list[int], table: dict[int, bytes]) -> str:
    """The text of the ids; bytes that are not UTF-8 become U+FFFD."""
    return b"".join(map(table.__getitem__, ids)).decode("utf-8", errors="replace")


class WordCoder:
    """Encodes texts word by word with a byte-level BPE vocabulary in the tokenizers library's JSON format."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = sorted((t["content"] for t in json.loads(vocabulary)["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.words = regex.compile(SPLIT)
        self.usual = regex.compile(USUAL)
        self.table: dict[str, bytes] = {}

    def plain_words(self, text: str) -> list[str]:
        """The words of a text without special tokens."""
        if text.isascii() or self.usual.fullmatch(text):
            return self.words.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def split_words(self, text: str) -> list[str]:
        """The words of a text; a special token's string is a word of its own, and splits the text around it."""
        if self.special is None or not self.special.search(text):
            return self.plain_words(text)
        parts = self.special.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.plain_words(part))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        split = [self.split_words(text) for text in texts]
        new = list(set().union(*split).difference(self.table))
        if len(self.table) + len(new) > TABLE_WORDS:
            self.table.clear()
            new = list(set().union(*split))
        for start in range(0, len(new), CALL_WORDS):
            part = new[start:start + CALL_WORDS]
            for word, coded in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.table[word] = np.array(coded.ids, "<u4").tobytes()
        return [np.frombuffer(b"".join(map(self.table.__getitem__, words)), "<u4") for words in split]


@functools.lru_cache(maxsize=1)
def shared_coder(vocabulary: str) -> WordCoder:
    """One coder, and so one table of words, for all tasks that a Python worker runs."""
    return WordCoder(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """The content of a vocabulary file, a few MB, read on the driver; by default byte_bpe_50k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids array<int>``; a null text gives an empty array.

    ``vocabulary`` is the content of the JSON file. With ``decoded`` the text
    that the ids stand for is added in the same pass, as by ``decode``.
    Columns of ``docs`` that already have one of these names are replaced.
    """
    added = {"token_ids": "array<int>"} | ({"decoded": "string"} if decoded else {})
    docs = docs.drop(*added)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), *map(" ".join, added.items())])
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared_coder(shared.value)
        for batch in slices(batches, text, SPLIT_BYTES):
            ids = coder.encode([t or "" for t in batch.column(text).to_pylist()])
            ends = np.cumsum([0, *map(len, ids)])
            columns = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))]
            if decoded:
                columns.append(pa.array([decode_ids(i.tolist(), pieces(shared.value)) for i in ids], pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, vocabulary: str, ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded string``, the text of each row's ids; null ids give an empty text."""
    docs = docs.drop("decoded")
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in docs.schema)}, decoded string"
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pieces(shared.value)
        for batch in batches:
            texts = [decode_ids(row or [], table) for row in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return docs.mapInArrow(run, schema)


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Number of tokens, SHA-256 of the ids (little-endian 32-bit) and of the decoded text, for each document."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared_coder(shared.value)
        for batch in slices(batches, size=SPLIT_BYTES):
            ids = coder.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([len(i) for i in ids], pa.int64()),
                pa.array([hashlib.sha256(i.tobytes()).hexdigest() for i in ids]),
                pa.array([hashlib.sha256(decode_ids(i.tolist(), pieces(shared.value)).encode()).hexdigest() for i in ids]),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
