"""Positions, running totals and last values over a whole table in a given order, without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import durable


def _in_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows, stored once, with the number of the range of the order that they fall into as ``_range``."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return durable(df.repartitionByRange(partitions, *order).withColumn("_range", F.spark_partition_id()))


def with_running_totals(df: DataFrame, order: Sequence[str], amount: str) -> DataFrame:
    """Add ``position`` (from 0) and ``before`` (the sum of ``amount`` in earlier rows) in the order given.

    Rows are cut into ranges of the order, each range is summed, and each row adds what lies
    before its range to its place inside. ``order`` should tell all rows apart: then a key
    value that many rows share spreads over several ranges. The work rows are stored once, so
    that ranges can't change between steps; keep ``df`` narrow.
    """
    ranged = _in_ranges(df, order)
    sums = ranged.groupBy("_range").agg(F.count("*").alias("_rows"), F.sum(amount).alias("_amount"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = sums.select(
        "_range",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_amount").over(earlier), F.lit(0)).alias("_amount_before"),
    )
    inside = Window.partitionBy("_range").orderBy(*order)
    return (
        ranged.join(F.broadcast(starts), "_range")  # as many rows as shuffle partitions
        .withColumn("position", F.col("_rows_before") + F.row_number().over(inside) - 1)
        .withColumn(
            "before",
            F.col("_amount_before")
            + F.sum(amount).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
            - F.col(amount),
        )
        .drop("_range", "_rows_before", "_amount_before")
    )


def with_last_value(df: DataFrame, order: Sequence[str], value: Column) -> DataFrame:
    """Add ``last``: the ``value`` of the row itself or, where that is null, of the nearest earlier row that has one.

    Each range hands its last value on to the ranges after it, so no group of rows has to
    lie in one task. ``order`` should tell all rows apart.
    """
    ranged = _in_ranges(df, order)
    place = F.when(value.isNotNull(), F.struct(*order))
    ends = ranged.groupBy("_range").agg(F.max_by(value, place).alias("_end"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = ends.select("_range", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.join(F.broadcast(starts), "_range")  # as many rows as shuffle partitions
        .withColumn("last", F.coalesce(F.last(value, ignorenulls=True).over(inside), "_carried"))
        .drop("_range", "_carried")
    )
