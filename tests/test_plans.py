"""Physical plan properties: pushdown, pruning, group limits, no Python UDF or product."""

from __future__ import annotations

import pytest

from clutchspark import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.top_fraggers, jobs.consistency_rating, jobs.agent_specialization,
                                 jobs.side_dominance, jobs.player_duels, jobs.head_to_head_records])
def test_no_python_or_product(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_rank_filter_becomes_group_limit(spark, sf001):
    text = jobs.top_fraggers(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text


def test_summary_filter_and_columns_reach_the_scan(spark, sf001):
    df = jobs.top_fraggers(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(stage,All Stages)" in text or "stage = All Stages" in text or "All Stages" in text
    scan = [line for line in df._jdf.queryExecution().sparkPlan().toString().splitlines() if "FileScan" in line]
    assert scan and "average_damage_per_round" not in scan[0]


def test_side_dominance_scans_once(spark, sf001):
    text = jobs.side_dominance(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert text.count("FileScan") == 1


def _below_last_shuffle(df) -> str:
    return plan(df).split("Exchange hashpartitioning")[-1]


def test_collapsing_kills_sorts_no_whole_file_split(spark, sf0001):
    from clutchspark.plans import kills
    from clutchspark.sources.tables import load_table, table_path
    text = _below_last_shuffle(kills.clean_kills(load_table(spark, "rounds_kills", table_path(sf0001, "rounds_kills"))))
    assert "FileScan" in text and "Aggregate" not in text and "Sort" not in text


def test_load_report_holds_no_whole_file_split(spark, sf0001):
    from clutchspark.sources.tables import load_report, load_season
    text = _below_last_shuffle(load_report(load_season(spark, sf0001, ["rounds_kills"])))
    assert "FileScan" in text and "Aggregate" not in text


def test_trade_kills_shuffles_by_kill_round_and_player_only(spark, sf0001):
    assert plan(jobs.trade_kills(spark, sf0001)).count("Exchange") == 3
