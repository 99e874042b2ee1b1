"""Personal data in text: patterns, made consistent by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers
that are written out in full. The same number often returns in the document in
a shorter or oddly punctuated form that no pattern accepts. Every number-like
mention is a node of a random field: neighbouring mentions are linked, and so
are distant ones with the same final digits (skip edges). Loopy belief
propagation then carries labels from the recognised mentions to the others.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.sampling import bounded_sample
from linemill.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)  # the label of mentions that are not personal data
SAMPLE_DOCS = 5000  # documents the potentials are estimated on, at most
ROUNDS = 10  # of message passing
TAIL = 7  # final digits that similar mentions share
LONGEST_END = 40  # digits; what the patterns find is shorter

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Takes in whole runs of digits, whether or not an address follows, so that long runs are read once.
_IP = re.compile(r"([0-9]++)(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MENTION = re.compile(r"[0-9](?:[\x20().-]{0,2}[0-9]){6,}")
_DIGITS = re.compile("[^0-9]+")

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, 0, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Spans of written-out personal data, leftmost and non-overlapping within each kind, by start, then kind."""
    spans = list(_emails(text))
    for m in _IP.finditer(text) if "." in text else ():
        if m[4] and all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m.groups()):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _DIGITS.sub("", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_DIGITS.sub("", m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


class Mention(NamedTuple):
    start: int
    end: int
    digits: str
    label: int | None  # the kind a pattern has found, else None


def mentions(text: str, spans: list[Span]) -> list[Mention]:
    """All number-like strings in order: what the patterns found, and what lies outside of it."""
    found = [Mention(a, b, _DIGITS.sub("", text[a:b]), kind) for a, kind, b in spans if kind != 0]
    ends = np.maximum.accumulate([b for _, _, b in spans]) if spans else []
    starts = [a for a, _, _ in spans]
    for m in _MENTION.finditer(text):
        i = int(np.searchsorted(starts, m.end()))  # spans that start before the mention ends
        if i == 0 or ends[i - 1] <= m.start():
            found.append(Mention(m.start(), m.end(), _DIGITS.sub("", m[0]), None))
    return sorted(found, key=lambda x: (x.start, x.end, -1 if x.label is None else x.label))


def similar(items: list[Mention]) -> list[tuple[int, int]]:
    """Skip edges between a mention and earlier ones with the same final digits.

    A mention is linked to the last one before it that ends with its digits, to
    the last such one that a pattern has found, and to the last mention of each
    digit string that it ends with itself. Endings have 7 to 40 digits, so the
    edges grow in proportion to the mentions; longer strings are linked if equal.
    """
    ending: dict[str, int] = {}  # by final digits: the last mention with them
    found: dict[str, int] = {}  # and the last one that a pattern has found
    whole: dict[str, int] = {}
    edges = []
    for i, item in enumerate(items):
        digits = item.digits
        if len(digits) < TAIL:
            continue
        ends = [digits[-n:] for n in range(TAIL, min(len(digits), LONGEST_END) + 1)]
        linked = {whole[end] for end in (*ends, digits) if end in whole}
        linked.update(last[digits] for last in (ending, found) if digits in last)
        edges += [(j, i) for j in sorted(linked)]
        whole[digits] = i
        for end in ends:
            ending[end] = i
            if item.label is not None:
                found[end] = i
    return edges


class Potentials(NamedTuple):
    """Log potentials of the field."""

    node: np.ndarray  # by number of digits (20 stands for more) and label
    chain: np.ndarray  # by the labels of neighbouring mentions
    skip: np.ndarray  # by the labels of similar mentions


def _association(pairs: np.ndarray) -> np.ndarray:
    """Log of how much likelier two labels meet than by chance, both orders taken together."""
    both = pairs + pairs.T + 0.5
    share = both.sum(1) / both.sum()
    return np.log(both / both.sum() / np.outer(share, share))


def estimate_potentials(docs: DataFrame, rows: int = SAMPLE_DOCS) -> Potentials:
    """Piecewise training on a sample of at most ``rows`` documents, with the patterns' findings as labels.

    A mention without a finding counts as none in the node and chain
    potentials. Skip potentials come from pairs with two findings only, since a
    missing one may well be a form that the patterns do not know.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[int, int, int], int] = defaultdict(int)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                items = mentions(text or "", pattern_spans(text or ""))
                labels = [NONE if m.label is None else m.label for m in items]
                for m, label in zip(items, labels):
                    seen[0, min(len(m.digits), 20), label] += 1
                for pair in zip(labels, labels[1:]):
                    seen[1, *pair] += 1
                for i, j in similar(items):
                    if items[i].label is not None and items[j].label is not None:
                        seen[2, labels[i], labels[j]] += 1
        yield pa.RecordBatch.from_pylist([{"part": p, "x": x, "y": y, "n": n} for (p, x, y), n in seen.items()],
                                         pa.schema({"part": pa.int64(), "x": pa.int64(), "y": pa.int64(), "n": pa.int64()}))

    counts = bounded_sample(docs.select("doc_id", "text"), rows).select("text").mapInArrow(count, "part long, x long, y long, n long")
    tables = [np.zeros((21, NONE + 1)), np.zeros((NONE + 1, NONE + 1)), 5.0 * np.eye(NONE + 1)]
    for part, x, y, n in counts.groupBy("part", "x", "y").agg(F.sum("n")).collect():
        tables[part][x, y] += n
    node = tables[0] + 0.5
    return Potentials(np.log(node / node.sum(1, keepdims=True)), _association(tables[1]), _association(tables[2]))


def infer(items: list[Mention], potentials: Potentials) -> np.ndarray:
    """Most likely label of each mention by loopy sum-product message passing; pattern findings are fixed."""
    score = np.array([potentials.node[min(len(m.digits), 20)] for m in items])
    for i, m in enumerate(items):
        if m.label is not None:
            score[i] = np.where(np.arange(NONE + 1) == m.label, 0.0, -50.0)
    skips = similar(items)
    chain = [(i, i + 1) for i in range(len(items) - 1)]
    edges = np.array([*chain, *((j, i) for i, j in chain), *skips, *((j, i) for i, j in skips)]).reshape(-1, 2)
    tables = np.array([potentials.chain] * (2 * len(chain)) + [potentials.skip] * (2 * len(skips))).reshape(-1, NONE + 1, NONE + 1)
    n, k = len(chain), len(skips)
    back = np.concatenate([np.arange(n) + n, np.arange(n), np.arange(k) + 2 * n + k, np.arange(k) + 2 * n]).astype(int)
    messages = np.zeros((len(edges), NONE + 1))
    for _ in range(ROUNDS):
        belief = score.copy()
        np.add.at(belief, edges[:, 1], messages)
        sent = np.logaddexp.reduce((belief[edges[:, 0]] - messages[back])[:, :, None] + tables, axis=1)
        messages = sent - sent.max(1, keepdims=True)
    belief = score.copy()
    np.add.at(belief, edges[:, 1], messages)
    return belief.argmax(1)


def find_spans(text: str, potentials: Potentials) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and all spans with those that the field adds."""
    base = pattern_spans(text)
    items = mentions(text, base) if any(kind for _, kind, _ in base) else []
    linked = {i for edge in similar(items) for i in edge}
    # Labels other than none spread over skip edges only from a finding, so other documents need no inference.
    if not any(items[i].label is None for i in linked):
        return base, base
    labels = infer(items, potentials)
    return base, sorted(base + [(m.start, int(labels[i]), m.end) for i, m in enumerate(items) if i in linked and m.label is None and labels[i] != NONE])


def find_personal_data(docs: DataFrame, potentials: Potentials | None = None) -> DataFrame:
    """Per document the spans of personal data; a null text has none.

    Columns: ``doc_id``, ``base`` and ``spans``, both ``array<struct<kind,
    start, end>>`` in code points with exclusive ends. ``base`` has what the
    patterns found, ``spans`` also what the random field added.
    """
    shared = docs.sparkSession.sparkContext.broadcast(potentials or estimate_potentials(docs))
    span = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            both = [find_spans(text or "", shared.value) for text in batch.column("text").to_pylist()]
            columns = [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in pair[i]] for pair in both], span) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "base", "spans"])

    kind = "array<struct<kind string, start long, end long>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, base {kind}, spans {kind}")
