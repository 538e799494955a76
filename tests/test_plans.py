"""The physical plans the jobs rely on at scale: a size-checked broadcast of the
dimension, time ranges pushed into the scan, map-side partial aggregation,
bounded top-k operators, no Python in the transforms, one JSON parse per row."""

import math
import re

import pytest

from tidemark.operators.changes import valid_inserts
from tidemark.plans import history
from tidemark.plans.common import messages


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_enrichment_broadcasts_dimension_and_prunes_columns(spark, tables):
    text = plan(history.run_enrich_history(spark, tables))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "raw_payload" not in text


def test_dimension_beyond_bound_is_not_broadcast(spark, tables):
    from tidemark.operators.enrich import join_content
    from tidemark.plans.common import content, history as source

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(join_content(source(spark, tables), content(spark, tables), broadcast_max_rows=10))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in text


def test_time_ranges_reach_the_scan(spark, tables):
    assert "GreaterThanOrEqual(event_ts" in plan(history.run_trailing_scores(spark, tables))
    assert "LessThan(event_ts" in plan(history.run_in_time_range(spark, tables))
    assert "LessThanOrEqual(timestamp" in plan(messages(spark, tables, until="2026-03-05T00:00:00Z"))


def test_aggregations_combine_map_side(spark, tables):
    assert "partial_count" in plan(history.run_content_counts(spark, tables))
    assert "partial_max" in plan(history.run_latest_per_content(spark, tables))


def test_top_k_is_bounded(spark, tables):
    assert "TakeOrderedAndProject" in plan(history.run_top_content(spark, tables))
    assert "WindowGroupLimit" in plan(history.run_rolling_top_content(spark, tables))


def test_json_is_parsed_once_per_message(spark, tables):
    text = optimized(valid_inserts(messages(spark, tables)))
    assert text.count("parseJson") == 1


def test_rolling_leaderboard_takes_more_tasks_for_more_events(spark, tables, monkeypatch):
    monkeypatch.setattr(history, "WINDOW_ROWS_PER_TASK", 1000, raising=False)
    tasks = math.ceil(spark.read.parquet(f"{tables}/engagement_events.parquet").count() * 10 / 1000)
    assert re.search(rf"hashpartitioning\(content_id#\d+L, {tasks}\)", plan(history.run_rolling_top_content(spark, tables)))
