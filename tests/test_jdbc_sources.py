"""Readers over JDBC, against Spark's embedded in-memory Derby database (no server)."""

import uuid
from collections import Counter

import pytest

from tests.helpers import norm
from tidemark.sources.tables import read_content, read_event_history, table_path

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.fixture(scope="module")
def derby(spark, data_root):
    url = f"jdbc:derby:memory:tidemark_{uuid.uuid4().hex[:8]};create=true"
    tables = f"{data_root}/odd"
    content = spark.read.parquet(table_path(tables, "content_catalog"))
    content.write.jdbc(url, "content_catalog", properties=DRIVER)
    events = spark.read.parquet(table_path(tables, "engagement_events")).drop("raw_payload")
    events.write.jdbc(url, "engagement_events", properties=DRIVER)
    return url, tables


def rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_read_content_over_jdbc(spark, derby):
    url, tables = derby
    got = read_content(spark, {"url": url, "dbtable": "content_catalog", "properties": DRIVER})
    assert rows(got) == rows(read_content(spark, table_path(tables, "content_catalog")))


def test_read_event_history_over_jdbc_in_parallel_with_pushdown(spark, derby):
    url, tables = derby
    source = {"url": url, "dbtable": "engagement_events", "properties": DRIVER}
    got = read_event_history(spark, source, "2026-03-04T00:00:00", "2026-03-06T00:00:00", partitions=4)
    want = read_event_history(spark, table_path(tables, "engagement_events"), "2026-03-04T00:00:00", "2026-03-06T00:00:00")
    assert got.rdd.getNumPartitions() == 4
    assert "event_ts" in got._jdf.queryExecution().executedPlan().toString().split("PushedFilters")[1][:400]
    assert rows(got) == rows(want)


def test_append_enriched_to_jdbc(spark, derby):
    from tidemark.plans.common import enriched_history
    from tidemark.sinks.analytics import append_enriched

    url, tables = derby
    target = {"url": url, "dbtable": "events_enriched", "properties": DRIVER}
    rows_in = enriched_history(spark, tables)
    append_enriched(rows_in, target, batch_id=0, writer_id="backfill", jdbc_writers=3)
    back = spark.read.jdbc(url, "events_enriched", properties=DRIVER)
    assert rows(back) == rows(rows_in)
