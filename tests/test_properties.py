"""Property tests on random small inputs built here, checked against plain Python."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import ranking
from tidemark.operators.dedup import accept_first_copies

T0 = dt.datetime(2026, 3, 2)
TTL = 3600
SCHEMA = "event_id bigint, content_id bigint, event_ts timestamp, topic string, partition int, offset bigint, timestamp timestamp"

# Copies of a few made-up event ids at random arrival minutes; several share a minute.
copies_strategy = st.lists(
    st.tuples(st.integers(1, 4), st.integers(0, 6 * 60), st.integers(0, 1)), min_size=0, max_size=30
)


def expected(rows, ttl, prior):
    last = dict(prior)
    out = set()
    for event_id, minute, partition, offset in sorted(rows, key=lambda r: (r[1], r[2], r[3])):
        at = T0 + dt.timedelta(minutes=minute)
        seen = last.get(event_id)
        if seen is None or (ttl is not None and at >= seen + dt.timedelta(seconds=ttl)):
            last[event_id] = at
            out.add((event_id, offset))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(copies=copies_strategy, ttl=st.sampled_from([TTL, None]), prior_minutes=st.dictionaries(st.integers(1, 4), st.integers(-120, 60), max_size=2))
def test_dedup_matches_sequential_rule(spark, copies, ttl, prior_minutes):
    rows = [(e, m, p, i) for i, (e, m, p) in enumerate(copies)]
    data = [(e, 7, T0, "t", p, o, T0 + dt.timedelta(minutes=m)) for e, m, p, o in rows]
    prior = {e: T0 + dt.timedelta(minutes=m) for e, m in prior_minutes.items()}
    prior_df = spark.createDataFrame(list(prior.items()), "event_id bigint, accepted_at timestamp") if prior else None
    got = accept_first_copies(spark.createDataFrame(data, SCHEMA), ttl, prior_df)
    assert {(r["event_id"], r["offset"]) for r in got.collect()} == expected(rows, ttl, prior)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(scores=st.dictionaries(st.integers(1, 120), st.integers(0, 4), max_size=25), k=st.integers(1, 12))
def test_top_content_matches_sorted_text_order(spark, scores, k):
    df = spark.createDataFrame(list(scores.items()) or [(1, 0)], "content_id bigint, score bigint")
    positive = [(c, s) for c, s in scores.items() if s > 0]
    ranked = sorted(positive, key=lambda cs: (-cs[1], [-ord(ch) for ch in str(cs[0])] + [1]))[:k]
    want = [(i + 1, c, s) for i, (c, s) in enumerate(ranked)]
    assert [tuple(r) for r in ranking.top_content(df, k).collect()] == want
