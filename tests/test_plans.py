"""Physical plans: no Python in table jobs, broadcast lookups, partial group limits."""

from __future__ import annotations

import pytest

from linemill.plans import join_jobs, number_jobs, pair_jobs, record_jobs, text_jobs
from test_against_sql import CASES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "MapInArrow", "FlatMapGroupsInPandas")

# Jobs that read or write SequenceFiles cross into Python at that edge only.
SEQUENCE_EDGE = {pair_jobs.pack_pairs_sequence}


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [q for q, _ in CASES if q not in SEQUENCE_EDGE], ids=lambda q: q.__name__)
def test_table_jobs_stay_in_the_jvm(spark, tables, query):
    plan = plan_of(query(spark, tables))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_fact_join_broadcasts_the_dimension(spark, tables):
    assert "BroadcastHashJoin" in plan_of(join_jobs.factory_address_join(spark, tables))


@pytest.mark.parametrize("query", [text_jobs.top_words_per_file, record_jobs.key_length_top10], ids=lambda q: q.__name__)
def test_top_n_limits_before_the_shuffle(spark, tables, query):
    plan = plan_of(query(spark, tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_aggregates_combine_before_the_shuffle(spark, tables):
    for query in (text_jobs.word_count, number_jobs.number_stats_by_file, pair_jobs.pair_key_counts):
        assert "partial_" in plan_of(query(spark, tables))


def test_positions_join_a_broadcast_offset_table(spark, tables):
    # The rows are never gathered: only the per-partition offset table is broadcast.
    plan = plan_of(pair_jobs.sort_pairs_fixed_ranges(spark, tables))
    assert "BroadcastHashJoin" in plan and "Window" in plan
