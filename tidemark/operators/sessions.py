"""What users do in one sitting: sessions, what they turn to next, and whether they come back.

Events of one user less than ``GAP_SECONDS`` apart belong together. All events in one slot of
that length are, so a user's events are first grouped by slot: a user with very many events
spreads over as many tasks as there are slots, and only one small row per slot meets others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.metrics import engagement_seconds
from tidemark.functions.timefmt import utc_date

GAP_SECONDS = 30 * 60
WATCH_TIME = "decimal(27,6)"


def _slot(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    return (micros - F.pmod(micros, F.lit(GAP_SECONDS * 1_000_000))) / (GAP_SECONDS * 1_000_000)


def _apart(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier) >= GAP_SECONDS * 1_000_000


def engagement_sessions(events: DataFrame) -> DataFrame:
    """Each user's sessions with their first and last event, number of events and watch time.

    An event half an hour or more after the one before it starts a new session. A null duration
    adds nothing, a negative one is added as it is.
    """
    slots = events.groupBy("user_id", _slot(F.col("event_ts")).cast("bigint").alias("slot")).agg(
        F.min("event_ts").alias("first"),
        F.max("event_ts").alias("last"),
        F.count("*").alias("events"),
        F.coalesce(F.sum(engagement_seconds(F.col("duration_ms"))), F.lit(0)).cast(WATCH_TIME).alias("seconds"),
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    starts = F.coalesce(_apart(F.col("first"), F.lag("last").over(in_order)), F.lit(True))
    numbered = slots.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("seconds").cast(WATCH_TIME).alias("watch_seconds"),
    ).drop("session")


def next_content(events: DataFrame) -> DataFrame:
    """How often, and by how many users, each content was followed by another one within a session.

    Events are taken by time, then id. The first event of a user's slot is also put at the end of
    the slot before it, where the last event of that slot finds it.
    """
    rows = events.select(
        "user_id", _slot(F.col("event_ts")).cast("bigint").alias("slot"), "event_ts", "event_id", "content_id"
    )
    first = F.min(F.struct("event_ts", "event_id", "content_id")).alias("first")
    echoes = rows.groupBy("user_id", "slot").agg(first).select("user_id", (F.col("slot") - 1).alias("slot"), "first.*")
    both = rows.withColumn("echo", F.lit(False)).unionByName(echoes.withColumn("echo", F.lit(True)))
    in_order = Window.partitionBy("user_id", "slot").orderBy("event_ts", "event_id")
    following = F.lead(F.struct("event_ts", "content_id")).over(in_order)
    pairs = both.withColumn("next", following).where(
        ~F.col("echo") & (F.col("next.content_id") != F.col("content_id")) & ~_apart(F.col("next.event_ts"), F.col("event_ts"))
    )
    by_user = pairs.groupBy("content_id", F.col("next.content_id").alias("next_content_id"), "user_id").agg(F.count("*").alias("n"))
    return by_user.groupBy("content_id", "next_content_id").agg(F.sum("n").alias("transitions"), F.count("*").alias("users"))


def user_retention(events: DataFrame) -> DataFrame:
    """Of the users who started on a day, how many were active on each day from then on.

    A user is reduced to the set of their active days before users are counted.
    """
    days = events.groupBy("user_id").agg(F.collect_set(utc_date(F.col("event_ts"))).alias("days"))
    active = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = active.groupBy("first_day", F.date_diff("day", "first_day").alias("day_number")).agg(F.count("*").alias("active_users"))
    cohort = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("first_day"))
    return counts.select("first_day", "day_number", cohort.alias("cohort_users"), "active_users")
