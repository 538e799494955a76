"""Accepting the first copy of each event, within and across batches.

Semantics: copies of an event are taken in arrival order (timestamp, partition,
offset).  A copy is accepted when its event id has no accepted copy yet, or when
it arrives ``ttl`` seconds or more after that id's last accepted copy; otherwise
it is dropped, and a dropped copy never extends the window.  ``ttl=None`` accepts
only the first copy ever.

Plan: every round is one aggregation per event id that picks the earliest
eligible copy (a partial, map-side-combined ``min`` over a struct led by the
arrival order), so an id with very many copies never lands in one task as a
group.  The same aggregation yields the id's latest arrival, which tells whether
any copy could be accepted again; only those ids (re-sent a whole ``ttl`` later,
normally none) go into another round, filtered with a size-checked broadcast.
Each round's accepted rows are checkpointed to the shared checkpoint folder,
which cuts the lineage and survives executor loss.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.config import checkpoint_root
from tidemark.functions.timefmt import parse_instant, plus_seconds
from tidemark.operators.enrich import sized_broadcast
from tidemark.schemas import ARRIVAL_ORDER

DEFAULT_TTL_SECONDS = 86_400


def _first_copies(pending: DataFrame, payload: list[str]) -> DataFrame:
    first = F.min(F.struct(*ARRIVAL_ORDER, *payload)).alias("_first")
    return pending.groupBy("event_id").agg(first, F.max("timestamp").alias("_latest"))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder, with its lineage cut."""
    return df.checkpoint(eager=True)


def accept_first_copies(
    copies: DataFrame,
    ttl_seconds: int | None = DEFAULT_TTL_SECONDS,
    prior: DataFrame | None = None,
    materialize: Callable[[DataFrame], DataFrame] = checkpointed,
) -> DataFrame:
    """Accepted copies of ``copies`` with ``accepted_at`` (the copy's timestamp).

    ``copies`` are valid inserts carrying ``event_id`` and the message columns
    ``topic``, ``partition``, ``offset`` and ``timestamp``; a message that was landed
    twice has one place in that order and so counts once.  ``prior`` holds earlier
    acceptances as ``(event_id, accepted_at)`` rows, from the shared accepted
    table; copies are judged against each id's latest one.  The result does not
    depend on how the copies were split into batches, as long as batches arrive
    in order.  Each round's result is materialized with ``materialize``: by
    default a checkpoint in the shared folder; a stream handler that releases
    its data at the end of the batch passes ``persist`` instead.
    """
    checkpoint_root(copies.sparkSession)
    columns = copies.columns
    payload = [c for c in columns if c not in ARRIVAL_ORDER and c != "event_id"]

    pending = copies
    if prior is not None:
        last = prior.groupBy("event_id").agg(F.max("accepted_at").alias("_last"))
        pending = copies.join(last, "event_id", "left")
        if ttl_seconds is None:
            keep = F.col("_last").isNull()
        else:
            keep = F.col("_last").isNull() | (F.col("timestamp") >= plus_seconds(F.col("_last"), ttl_seconds))
        pending = pending.where(keep).drop("_last")

    rounds: list[DataFrame] = []
    while True:
        agg = materialize(_first_copies(pending, payload))
        rounds.append(agg)
        if ttl_seconds is None:
            break
        renew = plus_seconds(F.col("_first.timestamp"), ttl_seconds)
        again = agg.where(F.col("_latest") >= renew).select("event_id", renew.alias("_floor"))
        if again.isEmpty():
            break
        pending = (
            copies.join(sized_broadcast(again), "event_id")
            .where(F.col("timestamp") >= F.col("_floor"))
            .drop("_floor")
        )

    accepted = reduce(DataFrame.unionByName, [r.select("event_id", "_first.*") for r in rounds])
    return accepted.select(*columns, F.col("timestamp").alias("accepted_at"))


def accept_copies_where(
    copies: DataFrame, condition: Column, ttl_seconds: int | None = DEFAULT_TTL_SECONDS
) -> DataFrame:
    """The accepted copies that meet ``condition``, without judging the copies of all other events.

    Whether a copy is accepted depends on every earlier copy of its event, also on those that
    don't meet the condition. So the events with a copy that does are found first, and only
    their copies are deduplicated. Where the condition selects a small part of the topic, the
    shuffle stays small however long the topic is.
    """
    checkpoint_root(copies.sparkSession)
    ids = checkpointed(copies.where(condition).select("event_id").distinct())
    chosen = copies.join(sized_broadcast(ids), "event_id", "left_semi")
    return accept_first_copies(chosen, ttl_seconds).where(condition)


def live_claims(accepted: DataFrame, now=None, ttl_seconds: int | None = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Event ids with an acceptance at or before ``now`` still within its lifetime.

    A claim is live when ``ttl_seconds`` is None or ``now < accepted_at + ttl``.
    """
    claims = accepted.select("event_id", "accepted_at")
    if now is not None:
        at = F.lit(parse_instant(now))
        claims = claims.where(F.col("accepted_at") <= at)
        if ttl_seconds is not None:
            claims = claims.where(at < plus_seconds(F.col("accepted_at"), ttl_seconds))
    return claims.select("event_id").distinct()


def exclude_seen(events: DataFrame, accepted: DataFrame, now=None, ttl_seconds: int | None = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Source events whose ids have no live claim: what a backfill may insert."""
    return events.join(live_claims(accepted, now, ttl_seconds), "event_id", "left_anti")
