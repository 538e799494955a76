"""Serving, delivery, reconcile and backfill jobs against the plain-Python model."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

from tests import rules_model as model
from tests.helpers import norm
from tests.test_changes_model import assert_counter_equal, model_rows, rows_of
from tidemark.plans import backfill, delivery, serving, streams

UTC = model.UTC
AS_OF = dt.datetime(2026, 3, 5, 20, 0, 30, tzinfo=UTC)
NOW = dt.datetime(2026, 3, 8, 21, 30, tzinfo=UTC)
ENRICHED = ["event_id", "content_id", "user_id", "event_type", "event_ts", "duration_ms", "device", "content_type",
            "length_seconds", "engagement_seconds", "engagement_pct"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    return (path, model.load(path, "change_messages"), model.load(path, "content_catalog"),
            model.load(path, "engagement_events"), model.load(path, "delivery_log"))


def string_desc_key(cid, score):
    return (-score, [-ord(ch) for ch in str(cid)] + [1])


def live_scores(acc, as_of):
    m = as_of.replace(second=0, microsecond=0)
    lo, hi = m - dt.timedelta(minutes=9), m + dt.timedelta(minutes=1)
    acc = [r for r in acc if r["accepted_at"] <= as_of]
    last = {}
    for r in acc:
        b = model.minute(r["event_ts"])
        last[b] = max(last.get(b, r["accepted_at"]), r["accepted_at"])
    scores = Counter()
    for r in acc:
        b = model.minute(r["event_ts"])
        if lo <= r["event_ts"] < hi and as_of < last[b] + dt.timedelta(seconds=900):
            scores[r["content_id"]] += 1
    return scores


def test_refresh_and_publish_leaderboard(spark, tables):
    path, msgs, *_ = tables
    scores = live_scores(model.accepted(msgs), AS_OF)
    ranked = sorted(scores.items(), key=lambda kv: string_desc_key(*kv))[:11]
    want = [(i + 1, cid, n) for i, (cid, n) in enumerate(ranked)]
    got = [tuple(r) for r in serving.run_refresh_leaderboard(spark, path).orderBy("rank").collect()]
    assert got == want
    stored = {(r["key"], r["member"], r["score"], norm(r["expires_at"])) for r in serving.run_publish_leaderboard(spark, path).collect()}
    exp = norm(AS_OF + dt.timedelta(seconds=120))
    assert stored == {("top:content:10m", str(cid), n, exp) for cid, n in scores.items()}


def test_latest_in_write_order(spark, tables):
    path, msgs, content, *_ = tables
    best = {}
    for r in model.enrich(model.accepted(msgs), content):
        cid = r["content_id"]
        if cid not in best or (r["accepted_at"], r["event_id"]) > (best[cid]["accepted_at"], best[cid]["event_id"]):
            best[cid] = r
    cols = ENRICHED + ["accepted_at"]
    assert_counter_equal(rows_of(serving.run_latest_in_write_order(spark, path), cols), model_rows(best.values(), cols))


def test_state_records_and_publish_state(spark, tables):
    path, msgs, content, *_ = tables
    acc = model.enrich(model.accepted(msgs), content)
    counts = Counter(r["content_id"] for r in acc)
    buckets = Counter((r["event_ts"].strftime("%Y%m%d%H%M"), r["content_id"]) for r in acc)
    got = {(r["key"], r["member"]): (r["value"], r["ttl_seconds"]) for r in serving.run_state_records(spark, path).collect()}
    for cid, n in counts.items():
        assert got[(f"content:count:{cid}", None)] == (str(n), None)
    for (b, cid), n in buckets.items():
        assert got[(f"top:content:bucket:{b}", str(cid))] == (str(n), 900)
    assert len(got) == 2 * len(counts) + len(buckets)
    some = next(k for k in got if k[0].startswith("content:last:"))
    payload = json.loads(got[some][0])
    assert list(payload) == ENRICHED

    live = serving.run_publish_state(spark, path).collect()
    acc_now = [r for r in acc if r["accepted_at"] <= NOW]
    counts_now = Counter(r["content_id"] for r in acc_now)
    got_counts = {r["key"]: r["value"] for r in live if r["key"].startswith("content:count:")}
    assert got_counts == {f"content:count:{c}": str(n) for c, n in counts_now.items()}
    assert all(r["expires_at"] is None or norm(r["expires_at"]) > norm(NOW) for r in live)


def test_merge_counts(spark, tables):
    path, msgs, *_ = tables
    acc = model.accepted(msgs)
    score, last = Counter(), {}
    for r in acc:
        k = (model.minute(r["event_ts"]), r["content_id"])
        score[k] += 1
        sec = r["accepted_at"].replace(microsecond=0)
        last[k] = max(last.get(k, sec), sec)
    want = Counter((norm(m), c, n, norm(last[(m, c)])) for (m, c), n in score.items())
    got = rows_of(streams.run_merge_counts(spark, path), ["minute", "content_id", "score", "last_batch"])
    assert_counter_equal(got, want)


def attempt_ok(a):
    if a["http_status"] != 200 or a["response_body"] is None:
        return False
    try:
        body = json.loads(a["response_body"])
    except ValueError:
        return False
    return isinstance(body, dict) and isinstance(body.get("status"), str) and body["status"].strip().lower() == "ok"


def first_acceptances(msgs):
    first = {}
    for r in model.accepted(msgs):
        if r["event_id"] not in first or r["accepted_at"] < first[r["event_id"]]["accepted_at"]:
            first[r["event_id"]] = r
    return first


def test_delivery_backlog(spark, tables):
    path, msgs, _, _, log = tables
    attempts = {a["attempt_id"]: a for a in log}
    by_event = defaultdict(list)
    for a in attempts.values():
        by_event[a["event_id"]].append(a)
    want = []
    for eid, r in first_acceptances(msgs).items():
        tries = by_event.get(eid, [])
        if any(attempt_ok(a) for a in tries):
            continue
        last = max(tries, key=lambda a: (model.as_utc(a["sent_at"]), a["attempt_id"])) if tries else None
        want.append(dict(event_id=eid, content_id=r["content_id"], accepted_at=r["accepted_at"], attempts=len(tries),
                         last_status=last["http_status"] if last else None))
    cols = ["event_id", "content_id", "accepted_at", "attempts", "last_status"]
    assert_counter_equal(rows_of(delivery.run_delivery_backlog(spark, path), cols), model_rows(want, cols))


def test_delivery_latency(spark, tables):
    path, msgs, _, _, log = tables
    first_sent = {}
    for a in {a["attempt_id"]: a for a in log}.values():
        s = model.as_utc(a["sent_at"])
        first_sent[a["event_id"]] = min(first_sent.get(a["event_id"], s), s)
    hours = defaultdict(list)
    for eid, r in first_acceptances(msgs).items():
        if eid in first_sent:
            delay = (first_sent[eid] - r["accepted_at"]) / dt.timedelta(milliseconds=1)
            hours[first_sent[eid].replace(minute=0, second=0, microsecond=0)].append(delay)
    got = {norm(r["hour"]): r for r in delivery.run_delivery_latency(spark, path).collect()}
    assert set(got) == {norm(h) for h in hours}
    for h, delays in hours.items():
        row = got[norm(h)]
        delays.sort()
        assert row["events"] == len(delays)
        assert row["over_5s"] == sum(d > 5000 for d in delays)
        for q, value in ((0.5, row["p50_ms"]), (0.95, row["p95_ms"])):
            exact = math.ceil(q * len(delays))
            tol = 0.01 * len(delays)
            ranks = [i + 1 for i, d in enumerate(delays) if abs(d - value) < 1e-6]
            assert any(abs(rk - exact) <= tol + 1e-9 for rk in ranks), (h, q, value)


def test_backfill_and_report(spark, tables):
    path, msgs, content, events, _ = tables
    lo, hi = dt.datetime(2026, 3, 3, tzinfo=UTC), dt.datetime(2026, 3, 4, tzinfo=UTC)
    seen = {r["event_id"] for r in model.accepted(msgs)}
    rows = [dict(e, event_id=e["id"], event_ts=model.as_utc(e["event_ts"])) for e in events]
    want = model.enrich([r for r in rows if lo <= r["event_ts"] < hi and r["event_id"] not in seen], content)
    assert_counter_equal(rows_of(backfill.run_backfill(spark, path), ENRICHED), model_rows(want, ENRICHED))
    report = backfill.run_backfill_report(spark, path).collect()
    assert [(norm(r["start_ts"]), norm(r["end_ts"]), r["inserted"]) for r in report] == [(norm(lo), norm(hi), len(want))]


def test_stream_then_backfill_counts_each_event_once(spark, tables):
    path, msgs, _, events, _ = tables
    lo, hi = dt.datetime(2026, 3, 3, tzinfo=UTC), dt.datetime(2026, 3, 4, tzinfo=UTC)
    acc = model.accepted(msgs)
    seen = {r["event_id"] for r in acc}
    want = Counter(r["content_id"] for r in acc)
    want.update(e["content_id"] for e in events if lo <= model.as_utc(e["event_ts"]) < hi and e["id"] not in seen)
    got = {r["content_id"]: r["event_count"] for r in backfill.run_stream_then_backfill(spark, path).collect()}
    assert got == dict(want)


def test_event_payload_values(spark, tables):
    from tidemark.plans import history

    path, _, content, events, _ = tables
    rows = [dict(e, event_id=e["id"], event_ts=model.as_utc(e["event_ts"])) for e in events]
    want = {}
    for r in model.enrich(rows, content):
        want[r["event_id"]] = {
            **{k: r[k] for k in ENRICHED if k not in ("event_ts", "engagement_seconds", "engagement_pct")},
            "event_ts": r["event_ts"].strftime("%Y-%m-%d %H:%M:%S.%f"),
            "engagement_seconds": None if r["engagement_seconds"] is None else float(r["engagement_seconds"]),
            "engagement_pct": None if r["engagement_pct"] is None else float(r["engagement_pct"]),
        }
    got = {}
    for r in history.run_event_payload(spark, path).collect():
        payload = json.loads(r["payload"])
        assert list(payload) == ENRICHED
        got[r["event_id"]] = payload
    assert got == want
