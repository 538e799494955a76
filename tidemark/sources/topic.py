"""The change topic as a stream.

A Kafka description (``{"kafka.bootstrap.servers": ..., "subscribe": ...}``)
subscribes to the broker.  Any other source is a folder (or glob) of landed topic
files in the broker's column layout, read by the file stream source; this is how
recorded topics are replayed and how the jobs are exercised without a broker.
Both give the same columns, so everything downstream is the same code.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import MESSAGE
from tidemark.sinks.stored import NOT_WRITTEN


def stream_glob(path: str) -> str:
    """A file-stream path for a table stored as one file or a folder of files."""
    if path.endswith(".parquet"):
        head, _, name = path.rpartition("/")
        return f"{head}/{{{name}}}"
    return path


def _decode_text(col: Column) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(col.cast("string"))


def message_text(messages: DataFrame) -> DataFrame:
    """Each message's position, arrival time and key/value decoded as text."""
    return messages.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        _decode_text(F.col("key")).alias("key_text"),
        _decode_text(F.col("value")).alias("value_text"),
    )


def _offset_filter(offsets: Mapping[str, Mapping[str, int]]) -> Column:
    """Rows whose offset is at least the one given for their topic and partition."""
    cond = F.lit(False)
    for topic, parts in offsets.items():
        for partition, start in parts.items():
            start = int(start)
            part_cond = (F.col("topic") == topic) & (F.col("partition") == int(partition))
            if start >= 0:
                part_cond = part_cond & (F.col("offset") >= start)
            elif start == -1:  # Kafka's 'latest' marker: nothing already present
                part_cond = F.lit(False)
            cond = cond | part_cond
    return cond


def _latest_offsets(spark: SparkSession, path: str, record: str | None) -> dict:
    """Next offset per topic and partition of the files present now.

    The first start records them below the stream's checkpoint so that a
    restarted query keeps the same starting point; later starts read it back.
    """
    if record:
        try:
            rows = spark.read.json(record).collect()
            return _nest(rows)
        except AnalysisException as error:
            if error.getCondition() not in NOT_WRITTEN:
                raise
    present = spark.read.schema(MESSAGE).parquet(path)
    rows = present.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("start")).collect()
    if record:
        spark.createDataFrame(rows, "topic string, partition int, start bigint").coalesce(1).write.mode(
            "overwrite"
        ).json(record)
    return _nest(rows)


def _nest(rows) -> dict:
    offsets: dict[str, dict[str, int]] = {}
    for row in rows:
        offsets.setdefault(row["topic"], {})[str(row["partition"])] = int(row["start"])
    return offsets


def read_change_stream(
    spark: SparkSession,
    source: str | Mapping,
    starting_offsets: str | Mapping = "earliest",
    max_per_trigger: int | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Subscribe to the change topic from ``earliest``, ``latest`` or given offsets.

    For Kafka the options pass straight through (``startingOffsets``,
    ``maxOffsetsPerTrigger``).  For landed files ``latest`` means: skip every
    message present at the first start, and explicit offsets keep messages at or
    past the offset given for their partition.  After a restart the stream
    resumes from its checkpoint, not from ``starting_offsets``.
    """
    if isinstance(source, Mapping):
        reader = spark.readStream.format("kafka").options(**{k: str(v) for k, v in source.items()})
        start = starting_offsets if isinstance(starting_offsets, str) else json.dumps(starting_offsets)
        reader = reader.option("startingOffsets", start).option("failOnDataLoss", "true")
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load()

    reader = spark.readStream.schema(MESSAGE)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    stream = reader.parquet(stream_glob(source))
    if starting_offsets == "earliest":
        return stream
    if starting_offsets == "latest":
        record = f"{checkpoint.rstrip('/')}/starting_offsets" if checkpoint else None
        offsets = _latest_offsets(spark, stream_glob(source), record)
        cond = F.lit(True)
        for topic, parts in offsets.items():
            for partition, start in parts.items():
                cond = cond & ~((F.col("topic") == topic) & (F.col("partition") == int(partition)) & (F.col("offset") < start))
        return stream.where(cond)
    if isinstance(starting_offsets, str):
        starting_offsets = json.loads(starting_offsets)
    return stream.where(_offset_filter(starting_offsets))
