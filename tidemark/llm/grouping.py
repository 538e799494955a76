"""Places of rows within their groups, and groups as a task streams them, at any group size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tidemark.llm.common import durable

# The row's number within its partition takes the lower bits of a monotonically increasing id.
ROW_BITS = 33


def group_key(value: Column) -> Column:
    """``value`` as a text that is never null; null comes first, then values by their UTF-8 bytes."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def group_value(key: Column, type: DataType) -> Column:
    """The value whose ``group_key`` is ``key``."""
    return F.when(key != "", F.substr(key, F.lit(2)).cast(type))


def numbered(df: DataFrame, group: str, order: Sequence[str], ties: Sequence[str] = ()) -> DataFrame:
    """Add ``_at`` (the row's place in its group, from 0) and ``_size`` (the group's rows).

    The rows are sorted by ``group`` and ``order`` over all partitions and stored once, so a
    large group spreads over many tasks; a group adds one small row for each partition that it
    reaches. Rows equal in ``order`` stay in one partition, where ``ties`` sorts them. ``group``
    must not be null.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(partitions, group, *order).sortWithinPartitions(group, *order, *ties)
    stored = durable(ranged.withColumn("_row_id", F.monotonically_increasing_id()))
    stored = stored.withColumn("_part", F.shiftright("_row_id", ROW_BITS))
    parts = stored.groupBy(group, "_part").agg(F.count("*").alias("_rows"), F.min("_row_id").alias("_first"))
    whole = Window.partitionBy(group)
    before = F.sum("_rows").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(
        group,
        "_part",
        (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("_size"),
    )
    return stored.join(starts, [group, "_part"]).withColumn("_at", F.col("_row_id") + F.col("_shift")).drop(
        "_row_id", "_part", "_shift"
    )


def runs(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Cut sorted batches into tables of consecutive rows that are equal in ``keys`` (which hold no nulls)."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        rows = batch.num_rows
        if not rows:
            continue
        columns = [batch.column(k) for k in keys]
        change = np.zeros(rows, bool)
        for column in columns:
            change[1:] |= pc.not_equal(column.slice(1), column.slice(0, rows - 1)).to_numpy(zero_copy_only=False)
        first = [c[0].as_py() for c in columns]
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *np.flatnonzero(change).tolist(), rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
        last = [c[rows - 1].as_py() for c in columns]
    if held:
        yield pa.Table.from_batches(held)
