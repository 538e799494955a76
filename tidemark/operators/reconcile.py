"""Comparing the source table with what the change stream delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_capture(source_ids: DataFrame, stream_ids: DataFrame) -> DataFrame:
    """Ids present on only one side, labelled ``source_only`` or ``stream_only``.

    Both sides are reduced to a side flag per id and combined in one
    aggregation (no full outer join), so repeated ids and hot keys are
    pre-combined before the shuffle.
    """
    flags = source_ids.select("event_id", F.lit(1).alias("_side")).unionByName(
        stream_ids.select("event_id", F.lit(2).alias("_side"))
    )
    sides = flags.groupBy("event_id").agg(F.bit_or("_side").alias("_sides"))
    return sides.where(F.col("_sides") != 3).select(
        "event_id",
        F.when(F.col("_sides") == 1, F.lit("source_only")).otherwise(F.lit("stream_only")).alias("side"),
    )
