"""The key-value store of latest events, counters, minute buckets and the leaderboard.

Two writers share one record layout, ``(key, member, value, expires_at)``:

* ``TableKeyValueStore`` keeps the records in a Parquet table. Publishing adds the keys that it
  touches, with absolute values, as one partition; a key holds the rows of its newest partition.
* ``publish_state`` sends the same records to a networked store from the
  executors (one pipelined client per partition), through a client factory
  with the ``pipeline()/set/zadd/expire/execute`` interface of common Redis
  clients.  Values are absolute, so a retried task writes the same state.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefmt import parse_instant
from tidemark.sinks.stored import read_if_written

# Code in this module runs inside tasks; it is shipped to executors by value,
# so they need pandas and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_SCHEMA = "key string, member string, value string, expires_at timestamp"


class TableKeyValueStore:
    """A table of published keys, partitioned by the instant of publishing."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def entries(self) -> DataFrame:
        """The rows that each key got when it was last published."""
        rows = read_if_written(self.spark, self.root)
        if rows is None:
            return self.spark.createDataFrame([], RECORD_SCHEMA)
        newest = rows.groupBy("key").agg(F.max("published").alias("published"))
        current = rows.join(newest, ["key", "published"]).where("value IS NOT NULL")
        return current.select("key", "member", "value", "expires_at")

    def live(self, now) -> DataFrame:
        """Entries not expired at ``now``."""
        at = F.lit(parse_instant(now))
        return self.entries().where(F.col("expires_at").isNull() | (F.col("expires_at") > at))

    def publish(self, records: DataFrame, now, keys: Sequence[str] = ()) -> None:
        """Replaces every key in ``records``, and every one of ``keys``, with exactly the given rows.

        The rows become visible together. Publishing again at the same instant replaces the
        rows of the first time, so a repeated batch changes nothing.
        """
        rows = records.select("key", "member", "value", "expires_at")
        if keys:  # a row without a value empties a key that gets no other rows
            emptied = self.spark.range(1).select(F.explode(F.array(*map(F.lit, keys))).alias("key"))
            rows = rows.unionByName(emptied, allowMissingColumns=True)
        micros = int(parse_instant(now).timestamp() * 1_000_000)
        writer = rows.withColumn("published", F.lit(micros)).write.mode("overwrite").partitionBy("published")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.root)


def _ttl(expires_at, now: dt.datetime) -> int | None:
    if expires_at is None:
        return None
    if expires_at.tzinfo is None:
        expires_at = expires_at.astimezone(dt.timezone.utc)  # rows carry times in the worker's own zone
    return max(1, int((expires_at - now).total_seconds()))


def publish_state(
    records: DataFrame,
    client_factory: Callable[[], object],
    now=None,
    pipeline_size: int = 1_000,
) -> None:
    """Writes records to a networked key-value store from the executors.

    A null member is a plain value (``set``); otherwise the member goes into
    the key's sorted set with the value as its score.  Each key's expiry is set
    in the same pipeline as its value.  The factory must be picklable; it runs
    once per partition.
    """
    at = parse_instant(now) if now is not None else dt.datetime.now(dt.timezone.utc)

    def send(rows) -> None:
        client = client_factory()
        pipe = client.pipeline(transaction=False)
        pending = 0
        for row in rows:
            ttl = _ttl(row["expires_at"], at)
            if row["member"] is None:
                pipe.set(row["key"], row["value"])
            else:
                pipe.zadd(row["key"], {row["member"]: float(row["value"])})
            if ttl is not None:
                pipe.expire(row["key"], ttl)
            pending += 1
            if pending >= pipeline_size:
                pipe.execute()
                pending = 0
        if pending:
            pipe.execute()

    records.select("key", "member", "value", "expires_at").foreachPartition(send)


def publish_leaderboard(
    scores: DataFrame,
    as_of,
    store: TableKeyValueStore | None = None,
    client_factory: Callable[[], object] | None = None,
    key: str = "top:content:10m",
    ttl_seconds: int = 120,
) -> None:
    """Replaces the stored leaderboard with the whole score set, not only the top.

    ``scores`` holds ``(content_id, score)``.  In the table store the key gets a
    new partition.  In a networked store the set is written under
    a fresh key from the executors and then renamed over the served key in one
    step, so readers see the old set or the new one, never a mix; an empty set
    deletes the key.  Either way the set expires ``ttl_seconds`` after ``as_of``.
    """
    at = parse_instant(as_of)
    expires = F.lit(at + dt.timedelta(seconds=ttl_seconds))
    records = scores.select(
        F.lit(key).alias("key"),
        F.col("content_id").cast("string").alias("member"),
        F.col("score").cast("string").alias("value"),
        expires.alias("expires_at"),
    )
    if store is not None:
        store.publish(records, at, [key])
    if client_factory is not None:
        staging = f"{key}:next:{int(at.timestamp())}"
        publish_state(records.withColumn("key", F.lit(staging)), client_factory, now=at)
        client = client_factory()
        pipe = client.pipeline(transaction=True)
        if records.isEmpty():
            pipe.delete(key)
        else:
            pipe.rename(staging, key)
            pipe.expire(key, ttl_seconds)
        pipe.execute()
