"""The accepted set shared by the stream and backfills.

Each accepted copy is recorded as ``(event_id, accepted_at)``, partitioned by
the date of acceptance, then writer and batch.  The accepted row itself is the
dedup marker, so a crash between claiming and writing loses nothing: a replayed
batch recomputes its claims against every *other* batch and overwrites its own
partitions.  An acceptance older than the lifetime can't refuse anything, so a
stream batch opens only the folders of dates from its earliest copy minus the
lifetime onward: its cost doesn't grow with the table's history, and what it
finds doesn't depend on event times, which a re-sent copy may carry changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_BROADCAST_MAX_ROWS
from tidemark.functions.timefmt import utc_date
from tidemark.sinks.stored import read_if_written

SCHEMA = "event_id bigint, accepted_at timestamp"
EPOCH = dt.datetime.fromtimestamp(0, dt.timezone.utc)


class AcceptedSet:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _since(self, first: dt.date, last: dt.date) -> DataFrame | None:
        """Acceptances of the given dates; only their folders are opened."""
        days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        names = ",".join(f"accepted_date={day.isoformat()}" for day in days)
        return read_if_written(self.spark, f"{self.root}/{{{names}}}", basePath=self.root)

    def read(self) -> DataFrame:
        """Every recorded acceptance, as ``(event_id, accepted_at)``."""
        table = read_if_written(self.spark, self.root)
        if table is None:
            return self.spark.createDataFrame([], SCHEMA)
        return table.select("event_id", "accepted_at")

    def prior_for(self, copies: DataFrame, writer_id: str, batch_id: int, ttl_seconds: int | None) -> DataFrame:
        """Earlier acceptances, from other batches, that may refuse a copy in ``copies``.

        Without a lifetime every date is read.  With one, ``copies`` carry their arrival
        as ``timestamp``.
        """
        arrival = F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))
        first, last, ids = copies.agg(
            *(arrival if ttl_seconds is not None else (F.lit(0), F.lit(0))), F.count_distinct("event_id")
        ).first()
        if not ids:
            return self.spark.createDataFrame([], SCHEMA)
        if ttl_seconds is None:
            table = read_if_written(self.spark, self.root)
        else:
            oldest = EPOCH + dt.timedelta(microseconds=first) - dt.timedelta(seconds=ttl_seconds)
            # A backfill accepts at the time it runs, which may be later than any arrival.
            newest = max(EPOCH + dt.timedelta(microseconds=last), dt.datetime.now(dt.timezone.utc))
            table = self._since(oldest.date(), newest.date() + dt.timedelta(days=1))
        if table is None:
            return self.spark.createDataFrame([], SCHEMA)
        own = (F.col("_writer") == str(writer_id)) & (F.col("_batch") == int(batch_id))
        wanted = copies.select("event_id").distinct()
        if ids <= DEFAULT_BROADCAST_MAX_ROWS:
            wanted = F.broadcast(wanted)
        return table.where(~own).join(wanted, "event_id", "left_semi").select("event_id", "accepted_at")

    def record(self, accepted: DataFrame, writer_id: str, batch_id: int) -> None:
        """Writes a batch's acceptances; a replay overwrites the same partitions."""
        rows = accepted.select(
            "event_id",
            "accepted_at",
            F.lit(str(writer_id)).alias("_writer"),
            F.lit(int(batch_id)).cast("bigint").alias("_batch"),
            utc_date(F.col("accepted_at")).alias("accepted_date"),
        )
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("accepted_date", "_writer", "_batch")
            .parquet(self.root)
        )
