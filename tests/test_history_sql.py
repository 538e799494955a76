"""History jobs against independent DuckDB SQL over the same tables."""

import pytest

from tests.helpers import assert_same_rows, duck
from tidemark.plans import behaviour, history

CASES = [
    (history.run_content_counts, history.CONTENT_COUNTS_SQL),
    (history.run_minute_counts, history.MINUTE_COUNTS_SQL),
    (history.run_trailing_scores, history.TRAILING_SCORES_SQL),
    (history.run_top_content, history.TOP_CONTENT_SQL),
    (history.run_approx_top_content, history.APPROX_TOP_CONTENT_SQL),
    (history.run_rolling_top_content, history.ROLLING_TOP_CONTENT_SQL),
    (history.run_engagement_seconds, history.ENGAGEMENT_SECONDS_SQL),
    (history.run_engagement_pct, history.ENGAGEMENT_PCT_SQL),
    (history.run_join_content, history.JOIN_CONTENT_SQL),
    (history.run_enrich_history, history.ENRICH_HISTORY_SQL),
    (history.run_latest_per_content, history.LATEST_PER_CONTENT_SQL),
    (history.run_recent_events, history.RECENT_EVENTS_SQL),
    (history.run_replay_order, history.REPLAY_ORDER_SQL),
    (history.run_read_event_history, history.READ_EVENT_HISTORY_SQL),
    (history.run_in_time_range, history.IN_TIME_RANGE_SQL),
    (history.run_read_content, history.READ_CONTENT_SQL),
    (history.run_minute_bucket, history.MINUTE_BUCKET_SQL),
    (history.run_engagement_by_type, history.ENGAGEMENT_BY_TYPE_SQL),
    (history.run_device_breakdown, history.DEVICE_BREAKDOWN_SQL),
    (history.run_find_client_retries, history.CLIENT_RETRIES_SQL),
    (behaviour.run_user_engagement_sessions, behaviour.SESSIONS_SQL),
    (behaviour.run_next_content, behaviour.NEXT_CONTENT_SQL),
    (behaviour.run_user_retention, behaviour.RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_job_matches_sql(spark, data_root, job, sql, scale):
    tables = f"{data_root}/{scale}"
    assert_same_rows(job(spark, tables), duck(tables), sql)
