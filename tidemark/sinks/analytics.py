"""The analytics table of enriched rows.

Stored as Parquet partitioned by writer and batch (``_writer``, ``_batch``).  A
batch is written with dynamic partition overwrite, so a batch replayed after a
crash replaces its own rows instead of adding copies.  The writer id names one
stream checkpoint (batch ids restart at 0 under a new checkpoint) or one
backfill run.  A JDBC target (``{"url", "dbtable", "properties"}``) is appended
to directly; that path is at-least-once, as plain JDBC offers no partition swap.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.enrich import sized_broadcast
from tidemark.schemas import ARRIVAL_ORDER, ENRICHED_COLUMNS
from tidemark.sinks.stored import read_if_written

PARTITION_COLUMNS = ["_writer", "_batch"]
DEFAULT_JDBC_WRITERS = 8


def _tag(rows: DataFrame, writer_id: str, batch_id: int) -> DataFrame:
    return rows.withColumn("_writer", F.lit(str(writer_id))).withColumn("_batch", F.lit(int(batch_id)).cast("bigint"))


def _write_partition(rows: DataFrame, target: str) -> None:
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(target)
    )


def read_analytics(spark: SparkSession, target: str, with_partitions: bool = False) -> DataFrame | None:
    """The table's rows, or None if nothing was written yet."""
    rows = read_if_written(spark, target)
    if rows is None:
        return None
    return rows if with_partitions else rows.drop(*PARTITION_COLUMNS)


def append_enriched(
    batch: DataFrame,
    target: str | Mapping,
    batch_id: int,
    writer_id: str,
    columns: list[str] | None = None,
    jdbc_writers: int = DEFAULT_JDBC_WRITERS,
) -> None:
    """Appends a batch's enriched rows; a replay of ``batch_id`` replaces them."""
    rows = batch.select(*(columns or ENRICHED_COLUMNS))
    if isinstance(target, Mapping):
        props = dict(target.get("properties", {}))
        rows.repartition(jdbc_writers).write.mode("append").jdbc(target["url"], target["dbtable"], properties=props)
        return
    _write_partition(_tag(rows, writer_id, batch_id), target)


def publish_batch(batch: DataFrame, target: str, batch_id: int, writer_id: str, columns: list[str]) -> None:
    """Adds a batch to the table in one step and never again, so that streams may read the table.

    A stream takes every new file once; a batch written again under new file names would count
    twice. So the rows are written aside and then renamed into place, and a batch that is
    already in place is left as it is. The rename is atomic on file systems such as HDFS.
    """
    spark = batch.sparkSession
    folder = f"{target}/_writer={writer_id}/_batch={int(batch_id)}"
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path(folder)):
        return
    aside = f"{target}/_aside/{uuid.uuid4().hex}"
    batch.select(*columns).write.parquet(aside)
    files.mkdirs(path(folder).getParent())
    if not files.rename(path(aside), path(folder)):
        raise OSError(f"could not move {aside} to {folder}")


def first_per_event(rows: DataFrame) -> DataFrame:
    """One row per event id: the copy first in arrival order."""
    rest = [c for c in rows.columns if c not in ARRIVAL_ORDER and c != "event_id"]
    order = [c for c in ARRIVAL_ORDER if c in rows.columns]
    first = F.min(F.struct(*order, *rest)).alias("_first")
    return rows.groupBy("event_id").agg(first).select("event_id", "_first.*").select(*rows.columns)


def merge_enriched(batch: DataFrame, target: str, batch_id: int, writer_id: str, columns: list[str] | None = None) -> None:
    """Upserts a batch keyed by ``event_id``: inserts absent ids, never updates.

    The batch keeps its first copy per id in arrival order; ids already in the
    table from other batches are skipped.  The batch's own partition is left
    out of that check and overwritten, so a replay changes nothing.
    """
    spark = batch.sparkSession
    cols = columns or ENRICHED_COLUMNS
    candidates = first_per_event(batch).select(*cols)
    existing = read_analytics(spark, target, with_partitions=True)
    if existing is not None:
        others = existing.where(~((F.col("_writer") == str(writer_id)) & (F.col("_batch") == int(batch_id))))
        candidates = candidates.join(others.select("event_id"), "event_id", "left_anti").select(*cols)
    _write_partition(_tag(candidates, writer_id, batch_id), target)


def compact_enriched(spark: SparkSession, target: str, order_columns: list[str] = ARRIVAL_ORDER) -> int:
    """Rewrites the table with one row per ``event_id``: the copy first by
    ``order_columns`` (arrival order when the table carries it).

    Repeated ids are found from the id column alone, and only their rows are compared. Only
    partitions that hold a dropped copy are rewritten, through dynamic partition overwrite: it
    puts the new files in place once all are written, so the rows are read from the table itself.
    A partition that held only later copies then gets a file without rows. After a crash at any
    point, another run finishes the work.  Returns the number of rows removed; a second run finds
    none and writes nothing.
    """
    table = read_analytics(spark, target, with_partitions=True)
    if table is None:
        return 0
    order = [c for c in order_columns if c in table.columns] + PARTITION_COLUMNS
    rest = [c for c in table.columns if c not in order and c != "event_id"]
    repeated = (
        table.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .checkpoint(eager=True)
    )
    removed = repeated.agg(F.sum(F.col("_copies") - 1)).first()[0] or 0
    if removed == 0:
        return 0
    ids = sized_broadcast(repeated.select("event_id"))
    copies = table.join(ids, "event_id", "left_semi")
    first = copies.groupBy("event_id").agg(F.min(F.struct(*order, *rest)).alias("_keep"))
    kept = first.select("event_id", "_keep.*").select(*table.columns).checkpoint(eager=True)
    folder = F.regexp_extract("_metadata.file_path", "^(.*)/", 1)
    touched = table.select("event_id", *PARTITION_COLUMNS, folder.alias("_folder")).join(ids, "event_id", "left_semi")
    touched = touched.groupBy(*PARTITION_COLUMNS).agg(F.min("_folder").alias("_folder")).checkpoint(eager=True)
    singles = table.join(ids, "event_id", "left_anti").join(F.broadcast(touched), PARTITION_COLUMNS, "left_semi")
    keeps = singles.select(*table.columns).unionByName(kept)
    emptied = touched.join(keeps.select(*PARTITION_COLUMNS).distinct(), PARTITION_COLUMNS, "left_anti").collect()
    _write_partition(keeps, target)
    for partition in emptied:
        table.drop(*PARTITION_COLUMNS).limit(0).write.mode("overwrite").parquet(unquote(partition["_folder"]))
    return int(removed)
