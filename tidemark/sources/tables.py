"""Batch readers.

Each reader takes either a Parquet path or a JDBC description
(``{"url": ..., "dbtable": ..., "properties": {...}}``) and returns only the
columns the jobs use, so Parquet scans prune columns and push filters down, and
JDBC reads push the projection and the time range into the database query.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefmt import parse_instant

Source = str | Mapping


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, source: Source, **jdbc_partitioning) -> DataFrame:
    if isinstance(source, Mapping):
        props = dict(source.get("properties", {}))
        return spark.read.jdbc(source["url"], source["dbtable"], properties=props, **jdbc_partitioning)
    return spark.read.parquet(source)


def read_content(spark: SparkSession, source: Source) -> DataFrame:
    """The content dimension: content_id as bigint, content_type, length_seconds as int.

    Values are not cleaned: types keep their case and white space, and zero or
    negative lengths stay.  A stream calls this once per batch, so each batch
    joins against the dimension as it stands when the batch runs.
    """
    return _read(spark, source).select(
        F.col("content_id").cast("bigint").alias("content_id"),
        F.col("content_type").cast("string").alias("content_type"),
        F.col("length_seconds").cast("int").alias("length_seconds"),
    )


def _id_bounds(spark: SparkSession, source: Mapping) -> tuple[int, int]:
    """Smallest and largest id of a JDBC table, for splitting its scan.

    The aggregate is pushed into the database (one row comes back), and the
    column name is quoted by Spark's dialect for that database.
    """
    props = dict(source.get("properties", {}))
    table = spark.read.option("pushDownAggregate", "true").jdbc(source["url"], source["dbtable"], properties=props)
    row = table.agg(F.min("id"), F.max("id")).first()
    return int(row[0] or 0), int(row[1] or 0)


def read_event_history(
    spark: SparkSession,
    source: Source,
    start: str | dt.datetime | None = None,
    end: str | dt.datetime | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Seven columns of the source events table, optionally in ``[start, end)``.

    ``id`` is renamed ``event_id``; ``raw_payload`` is never read.  Rows are not
    deduplicated.  A Parquet source is split by file blocks; a JDBC source is
    split into ``partitions`` id ranges read in parallel.  The time filter is on
    the bare ``event_ts`` column so it reaches the scan.
    """
    jdbc_args = {}
    if isinstance(source, Mapping):
        lo, hi = source.get("bounds") or _id_bounds(spark, source)
        jdbc_args = {
            "column": "id",
            "lowerBound": lo,
            "upperBound": hi + 1,
            "numPartitions": partitions or spark.sparkContext.defaultParallelism,
        }
    events = _read(spark, source, **jdbc_args).select(
        F.col("id").cast("bigint").alias("event_id"),
        F.col("content_id").cast("bigint").alias("content_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("event_type"),
        F.col("event_ts"),
        F.col("duration_ms").cast("int").alias("duration_ms"),
        F.col("device"),
    )
    return in_time_range(events, start, end)


def in_time_range(events: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with ``start <= event_ts < end``; a missing bound is open.

    Bounds are ISO text or datetimes; text without a zone is UTC.  The half-open
    range keeps an event exactly at ``start`` and drops one exactly at ``end``.
    """
    if start is not None:
        events = events.where(F.col("event_ts") >= F.lit(parse_instant(start)))
    if end is not None:
        events = events.where(F.col("event_ts") < F.lit(parse_instant(end)))
    return events


# Splits (of 128 MB by default) up to which a scan counts as small.
SMALL_SCAN = 64


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread round-robin over at least ``min_partitions`` tasks when its
    scan yields fewer splits (a few large row groups); otherwise unchanged.

    Used before JSON decoding, the costly per-row step, so that it runs on
    every core.  Only a small scan is spread, of fewer than ``SMALL_SCAN`` splits: a
    large one keeps enough tasks busy, and moving its rows would cost more than it saves.
    """
    target = min(min_partitions or df.sparkSession.sparkContext.defaultParallelism, SMALL_SCAN)
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def read_change_messages(spark: SparkSession, source: str) -> DataFrame:
    """The landed change topic as a batch table, in the broker source's columns,
    spread over the cluster's cores for decoding."""
    return spread(spark.read.parquet(source))
