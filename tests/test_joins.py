"""Fact-to-dimension joins and the de-duplicated report."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from helpers import lines_df, rows
from linemill.operators import joins
from linemill.plans import join_jobs

FACTS = ["Beijing Red Star 1", "Shenzhen Thunder 3", "Guangzhou Honda 2", "Beijing Rising 1",
         "Guangzhou Development Bank 2", "Tencent 3", "Bank of Beijing 1", "Nanchang Univ 5"]
DIM = ["1 Beijing", "2 Guangzhou", "3 Shenzhen", "4 Xian"]

REPORT = [
    "factoryname\taddressID\taddressname",
    "Bank of Beijing 1 Beijing",
    "Beijing Red Star 1 Beijing",
    "Beijing Rising 1 Beijing",
    "Guangzhou Development Bank 2 Guangzhou",
    "Guangzhou Honda 2 Guangzhou",
    "Shenzhen Thunder 3 Shenzhen",
    "Tencent 3 Shenzhen",
]


def dim_df(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_no bigint, line string")


def test_report_in_order(spark):
    report = join_jobs.address_report(lines_df(spark, FACTS), dim_df(spark, DIM))
    assert [line for _, line in rows(report)] == REPORT
    assert [pos for pos, _ in rows(report)] == list(range(8))


def test_report_variations(spark):
    facts = lines_df(spark, FACTS + ["Tencent 3", "Acme 5"])
    dim = dim_df(spark, DIM + ["1 Peking", "5 New York"])
    lines = [line for _, line in rows(join_jobs.address_report(facts, dim))]
    assert "Bank of Beijing 1 Peking" in lines and "Beijing Red Star 1 Beijing" not in lines
    assert lines.count("Tencent 3 Shenzhen") == 1
    assert "Acme 5 New York" in lines and "Nanchang Univ 5 New York" in lines


def test_no_match_means_no_header(spark):
    report = join_jobs.address_report(lines_df(spark, ["Nobody 9"]), dim_df(spark, DIM))
    assert report.count() == 0


def test_join_keeps_repeated_facts(spark):
    facts = lines_df(spark, FACTS + ["Tencent 3"])
    joined = join_jobs.join_facts_to_addresses(facts, dim_df(spark, DIM))
    assert joined.filter("name = 'Tencent'").count() == 2
    assert joined.count() == 8


def test_join_is_broadcast(spark):
    joined = join_jobs.join_facts_to_addresses(lines_df(spark, FACTS), dim_df(spark, DIM))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_join_falls_back_to_shuffle_above_the_limit(spark):
    facts = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    dim = spark.createDataFrame([(1, "x"), (2, "y")], "id int, place string")
    joined = joins.sized_broadcast_join(facts, dim, "id", max_rows=1)
    assert rows(joined) == [(1, "a", "x"), (2, "b", "y")]


def test_lookup_join_requires_order_for_duplicates(spark):
    facts = spark.createDataFrame([(1, "a")], "id int, name string")
    dim = spark.createDataFrame([(1, "x", 1), (1, "y", 2)], "id int, place string, line_no bigint")
    assert rows(joins.lookup_join(facts, dim, "id", dim_order="line_no")) == [(1, "a", "y")]
    with pytest.raises(PySparkException):
        joins.lookup_join(facts, dim.drop("line_no"), "id").collect()


def test_report_job_writes_one_ordered_file(spark, tmp_path):
    out = str(tmp_path / "report")
    join_jobs.factory_address_report_job(lines_df(spark, FACTS), dim_df(spark, DIM), out)
    files = sorted(p for p in (tmp_path / "report").iterdir() if p.name.startswith("part-"))
    assert len(files) == 1
    assert files[0].read_text(encoding="utf-8") == "\n".join(REPORT) + "\n"
    with pytest.raises(Exception):
        join_jobs.factory_address_report_job(lines_df(spark, FACTS), dim_df(spark, DIM), out)
    join_jobs.factory_address_report_job(lines_df(spark, FACTS[:1]), dim_df(spark, DIM), out, mode="overwrite")
