"""Top-k, leaderboards and ordered exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_K = 11  # the inclusive rank range 0..10 of the served leaderboard


def leaderboard_order() -> list[Column]:
    """Highest score first; ties by content id as decimal text, descending
    (so 9 precedes 2 and 2 precedes 10)."""
    return [F.col("score").desc(), F.col("content_id").cast("string").desc()]


def top_content(scores: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` highest positive scores, ranked 1 to ``k``.

    Planned as a single top-k (``TakeOrderedAndProject``): each task keeps its own
    best ``k`` rows and only those meet in one place.
    """
    best = scores.where(F.col("score") > 0).orderBy(*leaderboard_order()).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*leaderboard_order())).cast("int"))
    return ranked.select("rank", "content_id", F.col("score").cast("bigint").alias("score"))


def rolling_top_content(
    buckets: DataFrame, minutes: int = 10, k: int = DEFAULT_K, partitions: int | None = None
) -> DataFrame:
    """The leaderboard at every minute: a ``minutes``-long window sliding by one.

    Each bucket is added to the ``minutes`` windows that cover it, the windows
    are summed per content, and the top ``k`` per window are kept.  The filter on
    ``row_number`` plans as a window group limit, so each task trims every window
    to ``k`` rows before the final ranking shuffle.

    Buckets are dealt out by content before they multiply, so the sums need no
    further shuffle; a content has one bucket a minute at most, so none is hot.  A
    task holds ``minutes`` times its buckets in memory: with large tables, give as
    many ``partitions`` as keep that small.
    """
    by_content = [partitions, "content_id"] if partitions else ["content_id"]
    buckets = buckets.repartition(*by_content)
    shifted = buckets.select(
        F.explode(F.sequence(F.lit(0), F.lit(minutes - 1))).alias("_shift"), "minute", "content_id", "score"
    ).select(
        F.timestamp_add("MINUTE", F.col("_shift"), F.col("minute")).alias("window_minute"),
        "content_id",
        "score",
    )
    sums = shifted.groupBy("window_minute", "content_id").agg(F.sum("score").cast("bigint").alias("score"))
    by_window = Window.partitionBy("window_minute").orderBy(*leaderboard_order())
    ranked = sums.where(F.col("score") > 0).withColumn("rank", F.row_number().over(by_window))
    return ranked.where(F.col("rank") <= k).select(
        F.col("window_minute").alias("minute"), F.col("rank").cast("int").alias("rank"), "content_id", "score"
    )


def recent_events(enriched: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the highest ``event_id``, ranked 1 (highest) to ``n``."""
    best = enriched.orderBy(F.col("event_id").desc()).limit(n)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("event_id").desc())).cast("int"))
    return ranked.select("rank", *enriched.columns)


def number_in_order(rows: DataFrame, key: str, name: str = "seq") -> DataFrame:
    """Numbers rows 1..N by ascending unique ``key``, with no gaps, in parallel.

    The rows are range-partitioned and sorted on ``key`` and checkpointed with
    their partition id and a per-partition position; then each partition's
    count gives the offset of its first row (one row per partition reaches the
    driver), and the offsets are broadcast back.  No step puts all rows in one
    task, unlike a window without a partition key.
    """
    spark = rows.sparkSession
    sorted_rows = (
        rows.repartitionByRange(key)
        .sortWithinPartitions(key)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("n"), F.min("_pos").alias("first")).collect()
    sizes.sort(key=lambda r: r["_pid"])
    offsets, running = [], 0
    for row in sizes:
        offsets.append((row["_pid"], running - row["first"]))
        running += row["n"]
    base = spark.createDataFrame(offsets, "_pid int, _base bigint")
    numbered = sorted_rows.join(F.broadcast(base), "_pid").withColumn(name, F.col("_pos") + F.col("_base") + F.lit(1))
    return numbered.select(name, *rows.columns)
