"""Dimension lookups: latest-wins resolution, size-checked broadcast joins, reports.

The dimension is resolved to one row per key with a partial aggregate, so a
key repeated many times never multiplies fact rows. It is broadcast only after
its row count has been checked against a limit; beyond that the join falls
back to a shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions import drop_final_cr
from linemill.operators.ordering import with_positions

# Rows of a resolved dimension that are safe to ship to every task.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 << 20

# Size of the bitmap that a list of requests is reduced to: a million rows of two numbers when full.
REQUEST_BITS = 1 << 26

REPORT_HEADER = "factoryname\taddressID\taddressname"


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_col: str, payload: Sequence[str]) -> DataFrame:
    """One row per key: the payload of the row with the highest ``order_col``."""
    keys = [key] if isinstance(key, str) else list(key)
    winner = F.max(F.struct(F.col(order_col), *[F.col(c) for c in payload])).alias("_w")
    resolved = df.groupBy(*keys).agg(winner)
    return resolved.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload], F.col(f"_w.{order_col}").alias(order_col))


def unique_per_key(df: DataFrame, key: str | Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per key; the job fails if a key occurs twice."""
    keys = [key] if isinstance(key, str) else list(key)
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in payload])
    duplicate = F.raise_error(F.lit("duplicate dimension key; pass dim_order to let the latest row win"))
    return grouped.filter(F.when(F.col("_n") > 1, duplicate).otherwise(F.lit(True))).drop("_n")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows and ``max_bytes`` bytes, both counted."""
    texts = [F.coalesce(F.octet_length(F.col(name)), F.lit(0)) for name, kind in df.dtypes if kind in ("string", "binary")]
    size = F.sum(sum(texts, F.lit(16 * len(df.columns)).cast("bigint")))
    rows, found = df.agg(F.count(F.lit(1)), size).first()
    return F.broadcast(df) if rows <= max_rows and (found or 0) <= max_bytes else df


def sized_broadcast_join(facts: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner",
                         max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join, broadcasting ``dim`` only when it holds at most ``max_rows`` rows."""
    return facts.join(broadcast_if_small(dim, max_rows), on, how)


def lookup_join(facts: DataFrame, dim: DataFrame, on: str, dim_order: str | None = None,
                max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Inner equi-join of facts to a dimension resolved to one row per key.

    With ``dim_order`` the dimension row with the highest order wins; without
    it a repeated key fails the job. Facts never multiply, unmatched rows on
    either side are dropped, and repeated facts are kept.
    """
    payload = [c for c in dim.columns if c not in (on, dim_order)]
    resolved = latest_per_key(dim, on, dim_order, payload).drop(dim_order) if dim_order else unique_per_key(dim, on, payload)
    return sized_broadcast_join(facts, resolved, on, "inner", max_rows)


def answer_requests(records: DataFrame, requests: DataFrame, on: Sequence[str]) -> DataFrame:
    """The rows of ``records`` whose ``on`` columns equal those of some request, each once however often it is requested.

    A bitmap of the requests' hashes, of bounded size, drops most other records
    before the shuffle of the semi-join; a record that shares its bit with a
    request by chance is dropped by the join itself.
    """
    wanted = requests.select(*on).dropna().distinct()
    bit = F.pmod(F.xxhash64(*on), F.lit(REQUEST_BITS))
    bitmap = wanted.groupBy(F.floor(bit / 64).alias("_word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(xxhash64({', '.join(f'`{c}`' for c in on)}), 64) as int))")).alias("_bits"))
    marked = records.withColumn("_word", F.floor(bit / 64)).join(F.broadcast(bitmap), "_word")  # REQUEST_BITS / 64 rows at most
    likely = marked.where(F.getbit("_bits", F.pmod(F.xxhash64(*on), F.lit(64)).cast("int")) == 1)
    return likely.select(*records.columns).join(wanted, list(on), "left_semi").select(*records.columns)


def join_report(facts: DataFrame, resolved_dim: DataFrame, line_col: str = "line", on: str = "id",
                place_col: str = "place", header: str | None = REPORT_HEADER) -> DataFrame:
    """De-duplicated, ordered report lines ``(pos, line)``.

    Each matched fact gives '<fact line without final CR> <place>'. Distinct
    lines are numbered from 1 in UTF-8 byte order; ``header`` is row 0 and is
    present only when some fact matched.
    """
    joined = sized_broadcast_join(facts, resolved_dim.select(on, place_col), on)
    texts = joined.select(F.concat(drop_final_cr(F.col(line_col)), F.lit(" "), F.col(place_col)).alias("line"))
    body = with_positions(texts, ["line"], distinct=True).select("pos", "line")
    if header is None:
        return body
    head = body.filter(F.col("pos") == 1).select(F.lit(0).cast("bigint").alias("pos"), F.lit(header).alias("line"))
    return head.unionByName(body)
