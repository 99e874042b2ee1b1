"""Secrets in text, scanned once per content and rule version.

The ledger is keyed by content: each distinct text is a blob named by its
SHA-256, however many documents, versions or paths hold it. A scan looks up
which rule versions a blob has already met and runs only the missing ones;
findings are then joined back to every document with that content. All of it
runs as Spark SQL expressions.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.spans import count_kind, written


class Rule(NamedTuple):
    kind: str
    pattern: str
    group: int = 0  # the group that must have ``length`` characters; shorter matches are dropped
    length: int = 1

    @property
    def version(self) -> str:
        """Changes whenever the rule does, so that a changed rule is run again."""
        return f"{self.kind}-{hashlib.sha256(repr(self[1:]).encode()).hexdigest()[:12]}"


# Letters after (?i: are accepted in either case.
BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published formats: private keys, and the tokens of some hosting, chat, payment and map services.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("service_token", r"gh[oprsu]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|[rs]k_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35}"),
)

LEDGER = "blob string, rules array<string>, findings array<struct<start: int, rank: int, kind: string, end: int>>"


def blob_id(text: Column) -> Column:
    """SHA-256 of the content; a null text has the content of an empty one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def measured(rank: int, rule: Rule, hits: str) -> Column:
    """For each hit of a rule in ``text``: the characters before it since the last hit, its length, whether to keep it.

    A last entry stands for the text after the last hit.
    """
    values = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)) if rule.group else F.col(hits)
    gaps = F.transform(F.split("text", rule.pattern, -1), F.char_length)
    return F.transform(
        F.arrays_zip(gaps.alias("gap"), F.col(hits).alias("hit"), values.alias("value")),
        lambda x: F.struct(F.lit(rank).alias("rank"), x["gap"].alias("gap"), F.char_length(x["hit"]).alias("length"), (F.char_length(x["value"]) >= rule.length).alias("keep")))


def scan_new(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for the (blob, rule version) pairs of ``docs`` that ``ledger`` lacks.

    Columns ``blob``, ``rules`` (versions run now) and ``findings`` (start and
    end in code points, end exclusive; rank is the rule's place in ``rules``).
    Append the result to the ledger. A blob without findings has a row too, so
    it isn't scanned again.
    """
    versions = F.array(*(F.lit(r.version) for r in rules))
    blobs = docs.select(blob_id(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is None:
        blobs = blobs.withColumn("rules", versions)
    else:
        seen = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        blobs = blobs.join(seen, "blob", "left").select("blob", "text", F.array_except(versions, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules")).where(F.size("rules") > 0)
    blobs = blobs.dropDuplicates(["blob"])
    for i, rule in enumerate(rules):
        blobs = blobs.withColumn(f"hits{i}", F.when(F.array_contains("rules", rule.version), F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))))
        blobs = blobs.withColumn(f"hits{i}", F.when(F.size(f"hits{i}") > 0, measured(i, rule, f"hits{i}")))
    none = F.array().cast("array<struct<rank:int,gap:int,length:int,keep:boolean>>")
    hits = blobs.select("blob", "rules", F.posexplode_outer(F.concat(*(F.coalesce(f"hits{i}", none) for i in range(len(rules))))).alias("i", "hit")).select("blob", "rules", "i", "hit.*")
    upto = Window.partitionBy("blob", "rank").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("length")).over(upto).cast("int")
    kind = reduce(lambda rest, i: F.when(F.col("rank") == i, rules[i].kind).otherwise(rest), range(len(rules)), F.lit(None).cast("string"))
    placed = hits.select("blob", "rules", "keep", "rank", kind.alias("kind"), (end - F.col("length")).alias("start"), end.alias("end"))
    return placed.groupBy("blob").agg(F.first("rules").alias("rules"), F.sort_array(F.collect_list(F.when(F.col("keep"), F.struct("start", "rank", "kind", "end")))).alias("findings"))


def current_findings(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``_blob`` and ``f``, one finding per row, of the versions that the rules have now; those of replaced versions don't count."""
    valid = reduce(lambda rest, rule: rest | ((F.col("f.kind") == rule.kind) & F.array_contains("rules", rule.version)), rules, F.lit(False))
    return ledger.where(F.size("findings") > 0).select(F.col("blob").alias("_blob"), "rules", F.explode("findings").alias("f")).where(valid).select("_blob", "f")


def findings_by_document(docs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``findings``, those of all ledger rows for the document's content; empty if there are none.

    A table without ``text``, such as a list of paths, names the content in its column ``blob``.
    """
    found = current_findings(ledger, rules).groupBy("_blob").agg(F.sort_array(F.collect_set("f")).alias("findings"))
    none = F.array().cast(found.schema["findings"].dataType)
    docs = docs.drop("findings").withColumn("_blob", blob_id(F.col("text")) if "text" in docs.columns else F.col("blob"))
    return docs.join(found, "_blob", "left").withColumn("findings", F.coalesce("findings", none)).drop("_blob")


def secret_report(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Number of secrets of each basic kind, a digest of their places, and all findings of each document."""
    new = scan_new(docs, ledger)
    found = findings_by_document(docs.select(F.col("doc_id").cast("long"), "text"), new if ledger is None else ledger.unionByName(new))
    base = F.filter("findings", lambda f: f["rank"] < len(BASE_RULES))
    return found.select(
        "doc_id", *(count_kind("findings", rule.kind) for rule in BASE_RULES),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("findings")).alias("spans"))


def without_secrets(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` whose text holds no secret, columns unchanged."""
    new = scan_new(docs, ledger)
    found = current_findings(new if ledger is None else ledger.unionByName(new)).select("_blob").distinct()
    return docs.join(found, blob_id(docs["text"]) == found["_blob"], "left_anti")
