"""Change-stream jobs against the plain-Python model, on the odd tables
(nulls, repeated rows and keys) and on sf0.01."""

import datetime as dt
from collections import Counter

import pytest

from tests import rules_model as model
from tests.helpers import norm
from tidemark.plans import serving

SCALES = ["sf0.01", "odd"]


def rows_of(df, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def model_rows(rows, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


def assert_counter_equal(got, want):
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"


@pytest.fixture(scope="module", params=SCALES)
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, model.load(path, "change_messages"), model.load(path, "content_catalog")


DECODE_COLS = ["topic", "partition", "offset", "timestamp", "op", "has_after", "event_id", "content_id", "user_id",
               "event_type", "event_ts_text", "duration_ms", "device", "corrupt"]


DEDUP_COLS = ["event_id", "content_id", "user_id", "event_type", "event_ts", "duration_ms", "device", "partition",
              "offset", "timestamp", "accepted_at"]


def test_served_content_last(spark, tables):
    path, msgs, content = tables
    now = dt.datetime(2026, 3, 8, 21, 30, tzinfo=model.UTC)
    acc = model.enrich([r for r in model.accepted(msgs) if r["accepted_at"] <= now], content)
    best, renewed = {}, {}
    for r in acc:
        cid = r["content_id"]
        if cid not in best or (r["event_ts"], r["event_id"]) > (best[cid]["event_ts"], best[cid]["event_id"]):
            best[cid] = r
        renewed[cid] = max(renewed.get(cid, r["accepted_at"]), r["accepted_at"])
    want = []
    for cid, r in best.items():
        exp = renewed[cid] + dt.timedelta(seconds=3600)
        if exp > now:
            want.append(dict(r, expires_at=exp))
    cols = ["event_id", "content_id", "engagement_pct", "engagement_seconds", "content_type", "expires_at"]
    assert_counter_equal(rows_of(serving.run_served_content_last(spark, path), cols), model_rows(want, cols))


def test_expire_state(spark, tables):
    path, msgs, _ = tables
    now = dt.datetime(2026, 3, 5, 12, 10, tzinfo=model.UTC)
    acc = [r for r in model.accepted(msgs) if r["accepted_at"] <= now]
    score, last = Counter(), {}
    for r in acc:
        m = model.minute(r["event_ts"])
        score[(m, r["content_id"])] += 1
        last[m] = max(last.get(m, r["accepted_at"]), r["accepted_at"])
    want = Counter()
    for (m, cid), n in score.items():
        exp = last[m] + dt.timedelta(seconds=900)
        if exp > now:
            want[(norm(m), cid, n, norm(exp))] += 1
    got = rows_of(serving.run_expire_state(spark, path), ["minute", "content_id", "score", "expires_at"])
    assert_counter_equal(got, want)
