"""Edge cases on small rows built here.  All ids, users and messages below are
made up for the tests."""

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import FolderTransport
from tidemark.functions.metrics import engagement_pct, engagement_seconds
from tidemark.functions.payload import event_payload
from tidemark.functions.timefmt import minute_bucket, parse_event_ts
from tidemark.operators import aggregates, ranking, state
from tidemark.operators.changes import check_required, decode_changes, flatten_events, keep_inserts, quarantine_rejects
from tidemark.operators.dedup import accept_first_copies
from tidemark.schemas import MESSAGE
from tidemark.sources.tables import in_time_range

T0 = dt.datetime(2026, 1, 8, 9, 0, 0)
TOPIC = "cdc.public.engagement_events"


def envelope(op="c", after=None, **extra):
    body = {"before": None, "after": after, "op": op}
    body.update(extra)
    return json.dumps(body)


def after(event_id=1, content_id=1, ts="2026-01-08T09:00:00.123456Z", duration=7000, **changes):
    image = {"id": event_id, "content_id": content_id, "user_id": 999, "event_type": "play", "event_ts": ts,
             "duration_ms": duration, "device": "web", "raw_payload": None}
    image.update(changes)
    return image


def messages(spark, values, start=T0, step=dt.timedelta(seconds=1), partition=0):
    rows = []
    for i, value in enumerate(values):
        data = None if value is None else value.encode("utf-8")
        rows.append((b'{"id":1}', data, TOPIC, partition, i, start + i * step, 0))
    return spark.createDataFrame(rows, MESSAGE)


@pytest.mark.parametrize(
    "duration,length,seconds,pct",
    [
        (7000, 300, "7.000000", "0.02"),
        (15000, 120, "15.000000", "0.13"),
        (4500, 300, "4.500000", "0.02"),
        (-15000, 120, "-15.000000", "-0.13"),
        (600000, 300, "600.000000", "2.00"),
        (0, 300, "0.000000", "0.00"),
        (None, 300, None, None),
        (7000, None, "7.000000", None),
        (7000, 0, "7.000000", None),
        (2147483647, 1, "2147483.647000", "2147483.65"),
        (-2147483648, 7, "-2147483.648000", "-306783.38"),
        (1, 7200, "0.001000", "0.00"),
        (3600, -60, "3.600000", "-0.06"),
    ],
)
def test_metrics(spark, duration, length, seconds, pct):
    df = spark.createDataFrame([(duration, length)], "d int, n int")
    row = df.select(
        engagement_seconds(F.col("d")).alias("s"), engagement_pct(F.col("d"), F.col("n")).alias("p")
    ).first()
    assert row["s"] == (None if seconds is None else Decimal(seconds))
    assert row["p"] == (None if pct is None else Decimal(pct))


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-03-08T12:00:00+03:00", dt.datetime(2026, 3, 8, 9, 0)),
        ("2026-03-08T12:00:00-05:30", dt.datetime(2026, 3, 8, 17, 30)),
        ("2026-03-08 12:00:00", dt.datetime(2026, 3, 8, 12, 0)),
        ("2026-03-08T12:00:00.1Z", dt.datetime(2026, 3, 8, 12, 0, 0, 100000)),
        ("2026-03-08T12:00:00.123456Z", dt.datetime(2026, 3, 8, 12, 0, 0, 123456)),
        ("2026-03-08T12:00:00.1234567Z", None),
        ("2026-03-08T12:00:00 UTC", None),
        ("2026-02-30T00:00:00Z", None),
        ("2026-03-08T24:00:00Z", None),
        ("2026-3-8T12:00:00Z", None),
        ("nope", None),
        ("", None),
    ],
)
def test_parse_event_ts(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_event_ts(F.col("t")).alias("ts")).first()
    assert row["ts"] == expected


def test_parse_event_ts_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([("2026-03-08 12:00:00",)], "t string").select(
            F.unix_micros(parse_event_ts(F.col("t"))).alias("u"),
            minute_bucket(parse_event_ts(F.col("t"))).alias("b"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["u"] == int(dt.datetime(2026, 3, 8, 12, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert row["b"] == "202603081200"


def test_envelope_cases(spark):
    values = [
        envelope("c", after(1)),                                   # kept
        envelope("c", after(2), extra_field={"x": 1}),             # kept, unknown field ignored
        envelope("u", after(3)),                                   # update: dropped
        envelope("d", None, before={"id": 4}),                     # delete: dropped
        envelope("r", after(5)),                                   # snapshot read: dropped by default
        envelope("c", None),                                       # no after image: dropped
        None,                                                      # null message: dropped
        json.dumps({"schema": {}, "payload": json.loads(envelope("c", after(7)))}),  # wrapped: dropped
        '{"before":null,"after":{"id":8',                          # broken JSON: corrupt
        envelope("c", after(9, ts="nope")),                        # missing_event_ts
        envelope("c", dict(after(10), id="x")),                    # missing_event_id
        envelope("c", after(11, duration=3000000000)),             # kept, null duration
        envelope("c", after(12, ts="2026-01-08T12:00:00+03:00")),  # kept, 09:00 UTC
        "",                                                        # empty value: corrupt
        "[1, 2]",                                                  # valid JSON, not an envelope
    ]
    msgs = messages(spark, values)
    decoded = {r["offset"]: r for r in decode_changes(msgs).collect()}
    assert [o for o, r in decoded.items() if r["corrupt"]] == [8, 13]
    assert decoded[14]["op"] is None and not decoded[14]["corrupt"]
    assert decoded[7]["op"] is None
    checked = {r["event_id"] if r["event_id"] is not None else -r["offset"]: r
               for r in check_required(flatten_events(keep_inserts(decode_changes(msgs)))).collect()}
    assert sorted(k for k, r in checked.items() if r["reject_reason"] is None) == [1, 2, 11, 12]
    assert checked[9]["reject_reason"] == "missing_event_ts"
    assert checked[-10]["reject_reason"] == "missing_event_id"
    assert checked[11]["duration_ms"] is None
    assert checked[12]["event_ts"] == dt.datetime(2026, 1, 8, 9, 0)
    rejects = {r["offset"]: r["reject_reason"] for r in quarantine_rejects(msgs.unionByName(msgs)).collect()}
    assert rejects == {8: "corrupt_json", 9: "missing_event_ts", 10: "missing_event_id", 13: "corrupt_json"}


def test_in_time_range_is_half_open(spark):
    ts = [dt.datetime(2026, 1, 8, 8, 59, 59, 999999), dt.datetime(2026, 1, 8, 9), dt.datetime(2026, 1, 8, 9, 59, 59, 999999),
          dt.datetime(2026, 1, 8, 10)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "event_id int, event_ts timestamp")
    assert sorted(r[0] for r in in_time_range(df, "2026-01-08T09:00:00", "2026-01-08T10:00:00Z").collect()) == [1, 2]
    assert in_time_range(df, "2026-01-08T10:00:00", "2026-01-08T09:00:00").count() == 0
    assert sorted(r[0] for r in in_time_range(df, "2026-01-08T10:00:00+01:00", "2026-01-08T10:00:00").collect()) == [1, 2]


def copies(spark, rows):
    schema = "event_id bigint, content_id bigint, event_ts timestamp, topic string, partition int, offset bigint, timestamp timestamp"
    return spark.createDataFrame(rows, schema)


def test_dedup_window_is_from_acceptance(spark):
    h = dt.timedelta(hours=1)
    rows = [
        (1, 5, T0, TOPIC, 0, 0, T0),
        (1, 5, T0, TOPIC, 0, 0, T0),                 # the same message landed twice
        (1, 5, T0, TOPIC, 0, 1, T0 + 20 * h),        # dropped: within 24 h of acceptance
        (1, 5, T0, TOPIC, 0, 2, T0 + 30 * h),        # accepted: 30 h after acceptance
        (1, 5, T0, TOPIC, 0, 3, T0 + 50 * h),        # dropped: 20 h after the second acceptance
        (2, 6, T0, TOPIC, 1, 0, T0 + h),
        (2, 6, T0, TOPIC, 1, 1, T0 + h),             # same instant, later offset: dropped
    ]
    got = sorted((r["event_id"], r["offset"]) for r in accept_first_copies(copies(spark, rows)).collect())
    assert got == [(1, 0), (1, 2), (2, 0)]
    once = sorted((r["event_id"], r["offset"]) for r in accept_first_copies(copies(spark, rows), None).collect())
    assert once == [(1, 0), (2, 0)]


def test_dedup_across_batches_uses_prior(spark):
    h = dt.timedelta(hours=1)
    prior = spark.createDataFrame([(1, T0)], "event_id bigint, accepted_at timestamp")
    rows = [(1, 5, T0, TOPIC, 0, 7, T0 + 20 * h), (1, 5, T0, TOPIC, 0, 8, T0 + 25 * h), (3, 5, T0, TOPIC, 0, 9, T0 + h)]
    got = sorted((r["event_id"], r["offset"]) for r in accept_first_copies(copies(spark, rows), prior=prior).collect())
    assert got == [(1, 8), (3, 9)]


def test_latest_per_content_orders(spark):
    rows = [(1, 1, dt.datetime(2026, 1, 8, 9, 5), T0), (2, 1, dt.datetime(2026, 1, 8, 9, 1), T0 + dt.timedelta(minutes=10)),
            (3, 2, T0, T0), (4, 2, T0, T0)]
    df = spark.createDataFrame(rows, "event_id bigint, content_id bigint, event_ts timestamp, accepted_at timestamp")
    by_time = {r["content_id"]: r["event_id"] for r in aggregates.latest_per_content(df).collect()}
    by_write = {r["content_id"]: r["event_id"] for r in aggregates.latest_per_content(df, ("accepted_at", "event_id")).collect()}
    assert by_time == {1: 1, 2: 4}
    assert by_write == {1: 2, 2: 4}


def test_trailing_window_bounds(spark):
    times = [dt.datetime(2026, 1, 8, 9, 0, 59), dt.datetime(2026, 1, 8, 9, 1), dt.datetime(2026, 1, 8, 9, 10, 59),
             dt.datetime(2026, 1, 8, 9, 11)]
    events = spark.createDataFrame([(7, t) for t in times], "content_id bigint, event_ts timestamp")
    scores = aggregates.trailing_scores(aggregates.minute_counts(events), "2026-01-08T09:10:30Z")
    assert [tuple(r) for r in scores.collect()] == [(7, 2)]


def test_top_content_tie_break_and_k(spark):
    scores = spark.createDataFrame([(2, 5), (9, 5), (10, 5), (3, 1)], "content_id bigint, score bigint")
    assert [tuple(r) for r in ranking.top_content(scores).collect()] == [(1, 9, 5), (2, 2, 5), (3, 10, 5), (4, 3, 1)]
    many = spark.createDataFrame([(i, i) for i in range(1, 16)], "content_id bigint, score bigint")
    assert ranking.top_content(many).count() == 11


def test_rolling_top_matches_top_at_each_minute(spark):
    rows = [(c, T0 + dt.timedelta(minutes=m, seconds=s)) for c, m, s in
            [(1, 0, 1), (1, 3, 0), (2, 9, 59), (3, 10, 0), (2, 12, 30), (4, 25, 0), (9, 25, 1), (10, 25, 2)]]
    events = spark.createDataFrame(rows, "content_id bigint, event_ts timestamp")
    buckets = aggregates.minute_counts(events)
    rolling = ranking.rolling_top_content(buckets, k=2).collect()
    minutes = sorted({r["minute"] for r in rolling})
    for m in minutes:
        want = [tuple(r) for r in ranking.top_content(aggregates.trailing_scores(buckets, m.replace(tzinfo=dt.timezone.utc)), 2).collect()]
        got = sorted((r["rank"], r["content_id"], r["score"]) for r in rolling if r["minute"] == m)
        assert got == want


def test_bucket_expiry_follows_last_write_of_any_member(spark):
    rows = [(1, T0, T0), (2, T0 + dt.timedelta(seconds=30), T0 + dt.timedelta(minutes=10))]
    acc = spark.createDataFrame(rows, "content_id bigint, event_ts timestamp, accepted_at timestamp")
    assert state.expire_state(acc, "2026-01-08T09:20:00Z").count() == 2
    assert state.expire_state(acc, "2026-01-08T09:26:00Z").count() == 0


def test_payload_is_eleven_members_with_nulls(spark):
    row = (1, 1, 999, "pla\"y\t", dt.datetime(2026, 1, 8, 9, 0, 0, 123000), None, None, None, None, None, None)
    schema = ("event_id bigint, content_id bigint, user_id bigint, event_type string, event_ts timestamp, "
              "duration_ms int, device string, content_type string, length_seconds int, "
              "engagement_seconds decimal(17,6), engagement_pct decimal(14,2)")
    text = spark.createDataFrame([row], schema).select(event_payload().alias("p")).first()["p"]
    payload = json.loads(text)
    assert list(payload) == ["event_id", "content_id", "user_id", "event_type", "event_ts", "duration_ms", "device",
                             "content_type", "length_seconds", "engagement_seconds", "engagement_pct"]
    assert payload["event_ts"] == "2026-01-08 09:00:00.123000"
    assert payload["event_type"] == "pla\"y\t"
    assert payload["duration_ms"] is None and payload["engagement_pct"] is None


def test_number_in_order_is_gapless(spark):
    df = spark.range(0, 5000, 3).select((F.col("id") * 7 % 15000).alias("k")).repartition(5)
    numbered = ranking.number_in_order(df, "k").collect()
    ordered = sorted(numbered, key=lambda r: r["k"])
    assert [r["seq"] for r in ordered] == list(range(1, len(ordered) + 1))


def test_empty_and_failed_batches(spark):
    from tidemark.streaming.pipeline import EngagementPipeline, PipelineLayout
    from tidemark.sinks.analytics import read_analytics

    root = tempfile.mkdtemp(prefix="tidemark-edge-")
    dim = spark.createDataFrame([(1, "video", 300)], "content_id bigint, content_type string, length_seconds int")

    def failing(body, timeout):
        raise TimeoutError("receiver did not answer")

    pipe = EngagementPipeline(spark, lambda s: dim, PipelineLayout(root), "w1", fan_out=True, transport=failing)
    pipe(messages(spark, []).limit(0), 0)
    assert pipe.batches_seen == 0 and read_analytics(spark, PipelineLayout(root).analytics) is None
    pipe(messages(spark, [envelope("c", after(1)), envelope("c", after(1))]), 1)
    outcomes = spark.read.parquet(PipelineLayout(root).deliveries).collect()
    assert len(outcomes) == 1 and outcomes[0]["error"].startswith("TimeoutError")
    assert read_analytics(spark, PipelineLayout(root).analytics).count() == 1


def test_dimension_is_read_per_batch(spark):
    from tidemark.streaming.pipeline import EngagementPipeline, PipelineLayout
    from tidemark.sinks.analytics import read_analytics

    root = tempfile.mkdtemp(prefix="tidemark-dim-")
    dims = [spark.createDataFrame([], "content_id bigint, content_type string, length_seconds int")]
    pipe = EngagementPipeline(spark, lambda s: dims[-1], PipelineLayout(root), "w1")
    pipe(messages(spark, [envelope("c", after(1, content_id=42))]), 0)
    dims.append(spark.createDataFrame([(42, "video", 100)], "content_id bigint, content_type string, length_seconds int"))
    pipe(messages(spark, [envelope("c", after(2, content_id=42))], partition=1), 1)
    got = {r["event_id"]: r["content_type"] for r in read_analytics(spark, PipelineLayout(root).analytics).collect()}
    assert got == {1: None, 2: "video"}


def test_backfill_skips_accepted_and_reruns_insert_nothing(spark):
    from tidemark.plans.backfill import backfill
    from tidemark.sinks.accepted import AcceptedSet
    from tidemark.streaming.pipeline import PipelineLayout

    layout = PipelineLayout(tempfile.mkdtemp(prefix="tidemark-backfill-"))
    ts = dt.datetime(2026, 1, 8, 9, 30)
    claimed = spark.createDataFrame([(i, ts, T0) for i in (1, 2, 3)], "event_id bigint, event_ts timestamp, accepted_at timestamp")
    AcceptedSet(spark, layout.accepted).record(claimed, "stream-x", 0)
    history = spark.createDataFrame(
        [(i, 1, 999, "play", ts, 1000, "web") for i in range(1, 6)],
        "event_id bigint, content_id bigint, user_id bigint, event_type string, event_ts timestamp, duration_ms int, device string",
    )
    dim = spark.createDataFrame([(1, "video", 300)], "content_id bigint, content_type string, length_seconds int")
    first = backfill(spark, history, dim, "2026-01-08T09:00:00", "2026-01-08T10:00:00", layout)
    assert sorted(r["event_id"] for r in first.collect()) == [4, 5]
    again = backfill(spark, history, dim, "2026-01-08T09:00:00", "2026-01-08T10:00:00", layout)
    assert again.count() == 0
    overlap = backfill(spark, history, dim, "2026-01-08T08:00:00", "2026-01-08T11:00:00", layout)
    assert overlap.count() == 0
    moved = history.withColumn("event_ts", F.expr("event_ts - INTERVAL 3 DAYS"))
    assert backfill(spark, moved, dim, "2026-01-05T00:00:00", "2026-01-06T00:00:00", layout).count() == 0


def test_a_crashed_backfill_is_finished_by_the_next(spark, monkeypatch):
    from tidemark.plans import backfill as plan
    from tidemark.sinks.analytics import read_analytics
    from tidemark.streaming.state import EngagementState
    from tidemark.streaming.pipeline import PipelineLayout

    layout = PipelineLayout(tempfile.mkdtemp(prefix="tidemark-crash-"))
    ts = dt.datetime(2026, 1, 8, 9, 30)

    def source(count):
        return spark.createDataFrame(
            [(i, 1, 999, "play", ts, 1000, "web") for i in range(count)],
            "event_id bigint, content_id bigint, user_id bigint, event_type string, event_ts timestamp, duration_ms int, device string",
        )

    dim = spark.createDataFrame([(1, "video", 300)], "content_id bigint, content_type string, length_seconds int")
    hours = "2026-01-08T09:00:00", "2026-01-08T10:00:00"

    def crash(*args):
        raise OSError("lost")

    for broken in ("AcceptedSet.record", "EngagementState.catch_up", "_log"):
        own = PipelineLayout(f"{layout.root}/{broken}")
        with monkeypatch.context() as patched:
            if broken == "_log":
                log = plan._log
                patched.setattr(plan, "_log", lambda *a: crash() if a[-1] == "finished" else log(*a))
            else:
                owner, name = broken.split(".")
                patched.setattr(getattr(plan, owner), name, crash)
            with pytest.raises(OSError):
                plan.backfill(spark, source(2), dim, *hours, own)
        again = plan.backfill(spark, source(3), dim, *hours, own)
        assert sorted(r["event_id"] for r in again.collect()) == [0, 1, 2]
        assert sorted(r["event_id"] for r in read_analytics(spark, own.analytics).collect()) == [0, 1, 2]
        assert [tuple(r) for r in EngagementState(spark, own.analytics, own.state).counts().collect()] == [(1, 3)]


def test_a_resend_with_another_event_date_is_refused_across_batches(spark):
    from tidemark.sinks.analytics import read_analytics
    from tidemark.streaming.pipeline import EngagementPipeline, PipelineLayout

    layout = PipelineLayout(tempfile.mkdtemp(prefix="tidemark-resend-"))
    dim = spark.createDataFrame([], "content_id bigint, content_type string, length_seconds int")
    pipe = EngagementPipeline(spark, lambda s: dim, layout, "w1")
    pipe(messages(spark, [envelope("c", after(1, event_ts="2026-01-08T00:10:00Z"))]), 0)
    pipe(messages(spark, [envelope("c", after(1, event_ts="2026-01-07T23:50:00Z"))], partition=1), 1)
    assert read_analytics(spark, layout.analytics).count() == 1


class FlakyTransport:
    """Answers an error body for the first request of each event it is told to fail."""

    def __init__(self, folder, fail_ids):
        self.folder = folder
        self.fail_ids = set(fail_ids)

    def __call__(self, body, timeout):
        import os

        payload = json.loads(body)
        marker = os.path.join(self.folder, f"seen-{payload['event_id']}")
        if payload["event_id"] in self.fail_ids and not os.path.exists(marker):
            open(marker, "w").close()
            return 200, '{"status":"error"}'
        return 200, ' {"status": "OK"}\n'


def test_deliver_once_fails_batch_and_replays_only_unacknowledged(spark):
    from tidemark.operators.delivery import acknowledged
    from tidemark.plans.delivery import deliver_once

    root = tempfile.mkdtemp(prefix="tidemark-deliver-")
    payloads = spark.createDataFrame([(i, json.dumps({"event_id": i})) for i in range(1, 5)], "event_id bigint, payload string")
    log = spark.createDataFrame(
        [(1, 1, 200, '{"status":"ok"}'), (2, 2, 500, None)],
        "attempt_id bigint, event_id bigint, http_status int, response_body string",
    )
    transport = FlakyTransport(root, fail_ids={3})
    with pytest.raises(RuntimeError):
        deliver_once(payloads, acknowledged(log), transport, root)
    acks = spark.read.parquet(f"{root}/acks").select("event_id")
    assert sorted(r[0] for r in acks.collect()) == [2, 4]
    sent = deliver_once(payloads, acknowledged(log).unionByName(acks), transport, root)
    assert [r["event_id"] for r in sent.collect()] == [3]


def test_recorded_acknowledgements_expire_after_a_day(spark):
    from tidemark.plans.delivery import deliver_once

    payloads = spark.createDataFrame([(1, json.dumps({"event_id": 1}))], "event_id bigint, payload string")
    nothing = spark.createDataFrame([], "event_id bigint")
    folder = tempfile.mkdtemp(prefix="tidemark-outbox-")
    transport, acks = FolderTransport(folder), tempfile.mkdtemp(prefix="tidemark-acks-")
    now = dt.datetime.now(dt.timezone.utc)
    for later, requests in ((0, 1), (86_000, 1), (86_500, 2)):
        deliver_once(payloads, nothing, transport, acks, now=now + dt.timedelta(seconds=later))
        assert len(transport.bodies()) == requests


def test_post_batches_posts_arrays_and_records_outcomes(spark):
    from tidemark.sinks.http import post_batches

    payloads = spark.range(5).selectExpr("id AS event_id", "to_json(struct(id)) AS payload").coalesce(1)
    transport = FolderTransport(tempfile.mkdtemp(prefix="tidemark-outbox-"), status=503, answer="busy")
    outcomes = post_batches(payloads, transport, max_rows=2).collect()
    assert sorted(len(json.loads(body)) for body in transport.bodies()) == [1, 2, 2]
    assert {(r["event_id"], r["request_no"], r["http_status"], r["response_body"]) for r in outcomes} == {
        (i, i // 2, 503, "busy") for i in range(5)
    }


class RecordingPipeline:
    """Stands in for a networked key-value client: records commands to a folder."""

    def __init__(self, folder):
        self.folder = folder
        self.commands = []

    def set(self, key, value):
        self.commands.append(("set", key, value))

    def zadd(self, key, mapping):
        self.commands.extend(("zadd", key, m, s) for m, s in mapping.items())

    def expire(self, key, ttl):
        self.commands.append(("expire", key, ttl))

    def rename(self, src, dst):
        self.commands.append(("rename", src, dst))

    def delete(self, key):
        self.commands.append(("delete", key))

    def execute(self):
        import os
        import uuid

        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as out:
            json.dump(self.commands, out)
        self.commands = []


class RecordingClient:
    def __init__(self, folder):
        self.folder = folder

    def pipeline(self, transaction=False):
        return RecordingPipeline(self.folder)


class RecordingFactory:
    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        return RecordingClient(self.folder)


def test_leaderboard_swaps_whole_set(spark):
    import glob

    from tidemark.sinks.keyvalue import TableKeyValueStore, publish_leaderboard

    folder = tempfile.mkdtemp(prefix="tidemark-kv-")
    store = TableKeyValueStore(spark, tempfile.mkdtemp(prefix="tidemark-store-"))
    first = spark.createDataFrame([(1, 5), (2, 3)], "content_id bigint, score bigint")
    publish_leaderboard(first, "2026-01-08T09:00:30Z", store=store)
    second = spark.createDataFrame([(3, 7)], "content_id bigint, score bigint")
    publish_leaderboard(second, "2026-01-08T09:01:30Z", store=store, client_factory=RecordingFactory(folder))
    assert [(r["member"], r["value"]) for r in store.entries().collect()] == [("3", "7")]
    commands = [c for f in glob.glob(folder + "/*") for c in json.load(open(f))]
    assert ["zadd", "top:content:10m:next:1767862890", "3", 7.0] in commands
    assert ["rename", "top:content:10m:next:1767862890", "top:content:10m"] in commands


def test_buckets_are_utc_whatever_the_session_zone(spark):
    from tidemark.functions.timefmt import minute_start, utc_trunc

    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = spark.createDataFrame([("2026-03-08T12:34:56.789Z",)], "t string").select(
            F.unix_micros(minute_start(parse_event_ts(F.col("t")))).alias("m"),
            F.unix_micros(utc_trunc("hour", parse_event_ts(F.col("t")))).alias("h"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)
    assert row["m"] == int((base + dt.timedelta(hours=12, minutes=34)).timestamp() * 1_000_000)
    assert row["h"] == int((base + dt.timedelta(hours=12)).timestamp() * 1_000_000)
