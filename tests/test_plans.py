"""Physical plans: pushdown, pruning, partial aggregation, no per-row Python outside decoding."""

from __future__ import annotations

from rillet import jobs
from rillet.plans import engagement
from rillet.sources.tables import read_table


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_is_a_partial_aggregate_without_python(spark, sf001):
    plan = _plan(jobs.word_count_job(spark, sf001))
    assert "partial_count" in plan
    assert "EvalPython" not in plan


def test_topic_filter_and_columns_reach_the_scan(spark, sf001):
    df = jobs.decode_player_events(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(topic,game.server.events.v1)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "player_messages" in line]
    assert scan and all("key:" not in line.split("ReadSchema:")[-1] for line in scan)


def test_decoding_runs_once_per_query(spark, sf001):
    """Decoded events are stored before the several steps that read them, none of which decodes again."""
    plan = _plan(jobs.engagement_rate_job(spark, sf001))
    assert "ArrowEvalPython" not in plan and "player_messages" not in plan


def test_running_sum_shuffles_events_by_step(spark, sf001):
    messages = read_table(spark, sf001, "player_messages")
    schemas = read_table(spark, sf001, "avro_schemas")
    df = engagement.engagement_rate_job(messages, schemas, hot_rows=1000)
    plan = _plan(df).split("+- == Initial Plan ==")[0]
    assert "hashpartitioning(_step" in plan
    # The only single-partition exchange carries the totals, after an aggregate.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = "\n".join(lines[i + 1 : i + 4])
            assert "Aggregate" in below or "QueryStage" in below


def test_pairs_and_windows_have_no_python(spark, sf001):
    for job in (jobs.pairwise_average_job, jobs.windowed_word_count_job, jobs.count_window_pending):
        assert "EvalPython" not in _plan(job(spark, sf001))
