"""Streams over landed topic files: any split into batches gives the batch
result, a replayed batch changes nothing, and state matches the history."""

import tempfile
import time
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import rules_model as model
from tests.helpers import FolderTransport, norm
from tests.test_changes_model import assert_counter_equal, model_rows, rows_of
from tidemark.plans import streams
from tidemark.plans.common import messages
from tidemark.sources.tables import table_path
from tidemark.streaming import pipeline as pipeline_module

COLS = ["event_id", "content_id", "user_id", "event_type", "event_ts", "duration_ms", "device", "content_type",
        "length_seconds", "engagement_seconds", "engagement_pct", "accepted_at"]


def land(spark, tables, files):
    """Writes the topic as ``files`` time-ordered slices, one after another, as
    a broker sink would; the file source picks them up in that order."""
    folder = tempfile.mkdtemp(prefix="tidemark-landing-")
    # A global window is fine for a small test topic.
    order = Window.orderBy("timestamp", "partition", "offset")
    topic = messages(spark, tables).withColumn("_slice", F.ntile(files).over(order))
    topic = topic.checkpoint(eager=True)
    for i in range(1, files + 1):
        topic.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/{i:03d}")
        time.sleep(0.05)
    return folder


@pytest.fixture(scope="module")
def odd(data_root):
    path = f"{data_root}/odd"
    return path, model.load(path, "change_messages"), model.load(path, "content_catalog")


def test_stream_in_many_batches_equals_model(spark, odd):
    path, msgs, content = odd
    folder = land(spark, path, 6)
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    query, pipeline = streams.enrich_stream(
        spark, folder + "/*/*.parquet", table_path(path, "content_catalog"), root, root + "/_ck",
        fan_out=True, available_now=True, max_per_trigger=1,
    )
    query.awaitTermination()
    assert pipeline.batches_seen == 6
    pipeline.state.catch_up()
    from tidemark.streaming.pipeline import PipelineLayout

    got = streams.analytics_rows(spark, PipelineLayout(root))
    want = model.enrich(model.accepted(msgs), content)
    assert_counter_equal(rows_of(got, COLS), model_rows(want, COLS))

    counts = Counter(r["content_id"] for r in want)
    state = {r["content_id"]: r["event_count"] for r in pipeline.state.counts().collect()}
    assert state == dict(counts)
    buckets = Counter((norm(model.minute(r["event_ts"])), r["content_id"]) for r in want)
    got_b = Counter({(norm(r["minute"]), r["content_id"]): r["score"] for r in pipeline.state.minute_counts().collect()})
    assert got_b == buckets

    best = {}
    for r in want:
        if r["content_id"] not in best or (r["event_ts"], r["event_id"]) > (best[r["content_id"]]["event_ts"], best[r["content_id"]]["event_id"]):
            best[r["content_id"]] = r
    assert_counter_equal(rows_of(pipeline.state.latest(), COLS), model_rows(best.values(), COLS))

    # Replaying the last batch through the handler changes no table.
    before = rows_of(got, COLS)
    last = spark.read.parquet(f"{folder}/006")
    pipeline(last, 5)
    pipeline.state.catch_up()
    assert rows_of(streams.analytics_rows(spark, PipelineLayout(root)), COLS) == before
    assert {r["content_id"]: r["event_count"] for r in pipeline.state.counts().collect()} == dict(counts)


def test_snapshot_load_admits_reads(spark, odd):
    path, msgs, content = odd
    want = model.enrich(model.accepted(msgs, ops=("c", "r")), content)
    assert_counter_equal(rows_of(streams.run_snapshot_load(spark, path), COLS), model_rows(want, COLS))


def test_read_change_stream_offsets(spark, odd):
    path, msgs, _ = odd
    everything = streams.run_read_change_stream(spark, path)
    assert everything.count() == len(msgs)
    assert streams.run_read_change_stream(spark, path, "latest").count() == 0
    start = {"cdc.public.engagement_events": {str(p): 100 for p in range(8)}}
    want = sum(1 for m in msgs if m["offset"] >= 100)
    assert streams.run_read_change_stream(spark, path, start).count() == want


def test_join_content_stream(spark, odd):
    path, msgs, content = odd
    valid = [r for r in model.flat_inserts(msgs) if r["reject_reason"] is None]
    want = model.enrich(valid, content)
    cols = COLS[:9]
    assert_counter_equal(rows_of(streams.run_join_content_stream(spark, path), cols), model_rows(want, cols))


class Crash(RuntimeError):
    """Raised by the tests below to stop a batch midway."""


def crash_once(obj, name, state):
    """Makes ``obj.name`` raise the first time it runs for the second batch."""
    original = getattr(obj, name)

    def wrapped(*args, **kwargs):
        if state["batch"] == 1 and not state["crashed"]:
            state["crashed"] = True
            raise Crash(f"stopped before {name}")
        return original(*args, **kwargs)

    setattr(obj, name, wrapped)


@pytest.mark.parametrize("step", ["accepted.record", "post"])
def test_restart_after_a_crash_between_sinks_equals_clean_run(spark, odd, step):
    from pyspark.errors import StreamingQueryException

    from tidemark.streaming.pipeline import EngagementPipeline, PipelineLayout, writer_identity
    from tidemark.streaming.runner import run_checkpointed
    from tidemark.sources.topic import read_change_stream

    path, msgs, content = odd
    folder = land(spark, path, 3)
    root = tempfile.mkdtemp(prefix="tidemark-crash-")
    checkpoint = root + "/_ck"
    dim = spark.read.parquet(table_path(path, "content_catalog"))

    def make():
        return EngagementPipeline(
            spark, lambda s: dim, PipelineLayout(root), writer_identity(checkpoint), fan_out=True,
            transport=FolderTransport(tempfile.mkdtemp(prefix="tidemark-outbox-")),
        )

    state = {"batch": -1, "crashed": False}
    first = make()
    owner, _, name = step.rpartition(".")
    crash_once(getattr(first, owner) if owner else first, name, state)

    def handler(batch, batch_id):
        state["batch"] = batch_id
        first(batch, batch_id)

    def run(h):
        stream = read_change_stream(spark, folder + "/*/*.parquet", max_per_trigger=1, checkpoint=checkpoint)
        run_checkpointed(stream, h, checkpoint, available_now=True).awaitTermination()

    with pytest.raises(StreamingQueryException):
        run(handler)
    assert state["crashed"]
    second = make()
    run(second)
    second.state.catch_up()

    want = model.enrich(model.accepted(msgs), content)
    assert_counter_equal(rows_of(streams.analytics_rows(spark, PipelineLayout(root)), COLS), model_rows(want, COLS))
    assert {r["content_id"]: r["event_count"] for r in second.state.counts().collect()} == dict(
        Counter(r["content_id"] for r in want)
    )
    scores = Counter({(norm(r["minute"]), r["content_id"]): r["score"] for r in second.state.minute_counts().collect()})
    assert scores == Counter((norm(model.minute(r["event_ts"])), r["content_id"]) for r in want)
    assert sum(scores.values()) == sum(r["event_count"] for r in second.state.counts().collect())
    posted = Counter(r["event_id"] for r in spark.read.parquet(PipelineLayout(root).deliveries).collect())
    assert posted == Counter(r["event_id"] for r in want)


def test_state_after_a_crash_while_publishing_equals_a_clean_run(spark, odd):
    from pyspark.errors import StreamingQueryException

    path, msgs, content = odd
    folder = land(spark, path, 2)
    root = tempfile.mkdtemp(prefix="tidemark-state-")
    query, pipeline = streams.enrich_stream(
        spark, folder + "/*/*.parquet", table_path(path, "content_catalog"), root, root + "/_ck",
        fan_out=True, available_now=True, max_per_trigger=1,
    )
    query.awaitTermination()
    state = {"batch": 1, "crashed": False}
    crash_once(pipeline.state, "refresh_leaderboard", state)
    with pytest.raises(StreamingQueryException):
        pipeline.state.catch_up()
    pipeline.state.catch_up()
    want = Counter(r["content_id"] for r in model.enrich(model.accepted(msgs), content))
    assert {r["content_id"]: r["event_count"] for r in pipeline.state.counts().collect()} == dict(want)


def test_a_batch_writes_only_the_keys_it_changed(spark):
    root = tempfile.mkdtemp(prefix="tidemark-changes-")
    from tidemark.schemas import ENRICHED_ACCEPTED_DDL, ENRICHED_COLUMNS
    from tidemark.sinks.analytics import publish_batch
    from tidemark.streaming.state import EngagementState

    state = EngagementState(spark, f"{root}/events", f"{root}/state")
    running = state.start()  # before the table has any rows
    for batch, contents in enumerate([[1, 2, 3], [3]]):
        rows = spark.createDataFrame([(batch * 10 + c, c) for c in contents], "event_id bigint, content_id bigint")
        filled = rows.withColumns({"event_ts": F.lit("2026-03-05T10:00:30Z").cast("timestamp"), "accepted_at": F.current_timestamp()})
        empty = spark.createDataFrame([], ENRICHED_ACCEPTED_DDL)
        full = empty.unionByName(filled, allowMissingColumns=True)
        for _ in range(2):  # the second time the batch is in place already
            publish_batch(full, f"{root}/events", batch, "w", [*ENRICHED_COLUMNS, "accepted_at"])
        running.processAllAvailable()
    running.stop()
    written = spark.read.parquet(state.changes).where("_batch = 1").collect()
    assert [(r["content_id"], r["event_count"]) for r in written] == [(3, 2), (3, 2)]
    assert {r["content_id"]: r["score"] for r in state.minute_counts().collect()} == {1: 1, 2: 1, 3: 2}


def test_a_small_batch_writes_few_files_and_holds_no_needless_text(spark, odd, monkeypatch):
    path, root = odd[0], tempfile.mkdtemp(prefix="tidemark-files-")
    held = []
    rejects = pipeline_module.rejects_from_decoded
    monkeypatch.setattr(pipeline_module, "rejects_from_decoded", lambda d, ops: held.append(
        (d.where("raw_value is not null and not corrupt and event_id is not null").count(), d.count())) or rejects(d, ops))
    shuffled = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        handler = pipeline_module.EngagementPipeline(
            spark, streams.content_reader(table_path(path, "content_catalog")), pipeline_module.PipelineLayout(root), "w")
        handler(messages(spark, path), 0)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffled)
    files = spark.read.parquet(f"{root}/events_enriched").inputFiles()
    assert len(files) <= spark.sparkContext.defaultParallelism
    with_text, all_rows = held[0]
    assert with_text < all_rows / 10
