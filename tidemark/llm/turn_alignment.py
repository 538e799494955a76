"""Conversations repaired into alternating turns, at the least cost, with an audit of every edit.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Each feasible length has one target string of roles. The turns are aligned
with these strings by edit distance (Wagner-Fischer); a plain repair gives a first cost, and
only table cells that could still beat it are filled (Ukkonen's band). All targets end alike,
so one table counted from the end serves every length. Where several alignments cost the
same, their audits are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import SPACES, durable
from tidemark.llm.grouping import group_key, group_value, numbered, runs

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
NEVER = 1 << 29
# Turns that are aligned at once. A longer conversation is cut into segments of this length.
SEGMENT = 256
# More than the turns that a repaired segment can have, so that places ascend over segments.
SEGMENT_PLACES = 1 << 16
# Faults of a turn, as the second letter of its code; blank and repeated turns must go.
FINE, BLANK, REPEATED, CUT_OFF = "-bdt"
# What the turns so far call for: nothing written yet, a first user turn after the system's, a user's, an assistant's.
STATES = "nsua"
ROLES = {"u": "user", "a": "assistant"}


def next_state(role: str) -> str:
    return {"s": "s", "u": "a", "a": "u"}[role]


def _table(codes: str, end: str, last: bool) -> np.ndarray:
    """``table[i, r]``: least cost to turn the segment's turns from ``i`` on into the last ``r`` roles of a target.

    After the target the role ``end`` is due. In a segment that others follow, nothing is
    inserted behind its last turn: the next segment does that.
    """
    n = len(codes) // 2
    faults = codes[1::2]
    live = np.array([f not in (BLANK, REPEATED) for f in faults], bool)
    left = np.append(np.cumsum(live[::-1])[::-1], 0)  # turns from i on that may stay
    budget, due = 9, "u"  # beyond the unavoidable, a repair that keeps every such turn; 9 for any first and last role
    for role, stays in zip(codes[::2], live, strict=True):
        if stays:
            budget += INSERT * (role != due)
            due = "a" if (role if role in ROLES else due) == "u" else "u"
    fewer = budget // (DELETE - TRUNCATED if CUT_OFF in faults else DELETE)
    width = int(left[0]) + budget // INSERT + 1
    table = np.full((n + 1, width + 1), NEVER, np.int64)
    lengths = np.arange(width + 1)
    table[n] = np.where(lengths <= budget // INSERT, INSERT * lengths, NEVER) if last else np.where(lengths, NEVER, 0)
    final = "a" if end == "u" else "u"
    odd = lengths % 2 == 1  # from the end, roles at odd places equal the last one
    for i in range(n - 1, -1, -1):
        low, high = max(0, int(left[i]) - fewer), min(width, int(left[i]) + budget // INSERT)
        best = table[i + 1] + DELETE
        if live[i]:
            match = np.where(odd == (codes[2 * i] == final), 0, REROLE) if codes[2 * i] in ROLES else REROLE
            match = match + TRUNCATED * (faults[i] == CUT_OFF)
            best[1:] = np.minimum(best[1:], table[i + 1][:-1] + (match[1:] if np.ndim(match) else match))
        row = np.minimum.accumulate(best[low : high + 1] - INSERT * lengths[low : high + 1]) + INSERT * lengths[low : high + 1]
        table[i, low : high + 1] = np.minimum(row, NEVER)
    return table


def _audit(table: np.ndarray, at: int, length: int, last: bool) -> str:
    """The first audit in ASCII order among the cheapest ways from a cell to the end."""
    letters, end = [], len(table) - 1
    while at < end or length:
        cost = table[at, length]
        if at < end and table[at + 1, length] + DELETE == cost:
            letters.append("D")
            at += 1
        elif length and (at < end or last) and table[at, length - 1] + INSERT == cost:
            letters.append("I")
            length -= 1
        else:  # the caller tells kept turns from those with another role
            letters.append("M")
            at, length = at + 1, length - 1
    return "".join(letters)


def _named(audit: str, codes: str, at: int, length: int, end: str) -> str:
    """Split matches into kept (K) and changed (R) roles."""
    final, other = ("a", "u") if end == "u" else ("u", "a")
    letters = []
    for letter in audit:
        if letter == "M":
            letter = "K" if codes[2 * at] == (final if length % 2 else other) else "R"
        letters.append(letter)
        at += letter != "I"
        length -= letter != "D"
    return "".join(letters)


@lru_cache(maxsize=1 << 14)
def segment_repairs(codes: str, first: bool, last: bool) -> tuple[tuple[str, str, int, str], ...]:
    """The cheapest repairs of a segment as ``(state before, state after, cost, audit)``, one for each two states.

    ``codes`` holds two letters for each turn: its role's initial and its fault.
    """
    n = len(codes) // 2
    found: dict[tuple[str, str], tuple[int, str]] = {}

    def offer(before: str, after: str, starts: list[tuple[int, int, int, str]], table: np.ndarray, end: str) -> None:
        """``starts``: cost so far, cell and audit so far; only the cheapest are traced."""
        costs = [spent + int(table[at, length]) for spent, at, length, _ in starts]
        least = min(costs, default=NEVER)
        if least >= NEVER or least > found.get((before, after), (NEVER,))[0]:
            return
        for cost, (_, at, length, done) in zip(costs, starts, strict=True):
            if cost == least:
                audit = done + _named(_audit(table, at, length, last), codes, at, length, end)
                found[before, after] = min(found.get((before, after), (NEVER, "")), (cost, audit))

    systems = [
        (DELETE * i + TRUNCATED * (codes[2 * i + 1] == CUT_OFF), i + 1, "D" * i + "K")
        for i in range(n)
        if codes[2 * i] == "s" and codes[2 * i + 1] in (FINE, CUT_OFF)
    ]
    for end in "u" if last else "ua":
        table = _table(codes, end, last)
        lengths = range(table.shape[1])
        from_user = [r for r in lengths if r and (r % 2 == 0) == (end == "u")]
        from_assistant = [r for r in lengths if r and (r % 2 == 1) == (end == "u")]
        for before in "n" if first else STATES:
            ways = from_assistant if before == "a" else from_user
            offer(before, end, [(0, 0, r, "") for r in ways], table, end)
            if end == "u":  # nothing of the segment stays
                offer(before, before, [(0, 0, 0, "")], table, end)
            if before == "n":
                offer("n", end, [(c, i, r, done) for c, i, done in systems for r in from_user], table, end)
                if not last and end == "u":
                    offer("n", "s", [(c, i, 0, done) for c, i, done in systems], table, end)
    return tuple((before, after, *way) for (before, after), way in found.items())


def cheapest_chain(segments: list[list[tuple[str, str, int, str]]]) -> tuple[int, list[tuple[str, str]]]:
    """The least total cost, and each segment's state before it and audit.

    Each segment's audits hold as many turns as the segment and end with one (but for the
    last segment's), so none starts another and the first differing segment decides.
    """
    due: dict[str, int] = {"n": 0, "u": 0}
    chosen: list[dict[str, tuple[int, str, str]]] = []
    for ways in reversed(segments):
        best: dict[str, tuple[int, str, str]] = {}
        for before, after, cost, audit in ways:
            if after in due:
                way = (cost + due[after], audit, after)
                best[before] = min(best.get(before, way), way)
        chosen.append(best)
        due = {before: way[0] for before, way in best.items()}
    state, steps = "n", []
    for best in reversed(chosen):
        _, audit, after = best[state]
        steps.append((state, audit))
        state = after
    return due["n"], steps


def edits(state: str, audit: str, codes: str, start: int) -> list[tuple[int | None, str | None]]:
    """The repaired turns of a segment: the place of the turn kept, if any, and its new role, if any."""
    turns, at = [], 0
    for letter in audit:
        if letter != "D":
            role = codes[2 * at] if letter == "K" else "a" if state == "a" else "u"
            turns.append((None if letter == "I" else start + at, None if letter == "K" else ROLES[role]))
            state = next_state(role)
        at += letter != "I"
    return turns


def _codes(placed: DataFrame) -> DataFrame:
    """Each turn's place and two-letter code; of equal turns only the first isn't ``REPEATED``."""
    space = "\\x20\\x09-\\x0D"
    firsts = placed.groupBy("_group", "_role", F.sha2("_text", 256)).agg(F.min("_at").alias("_at"))
    seen = placed.join(firsts.select("_group", "_at", F.lit(True).alias("_first")), ["_group", "_at"], "left")
    fault = (
        F.when(~F.col("_text").rlike(f"[^{space}]"), BLANK)
        .when(F.col("_first").isNull(), REPEATED)
        .when(~F.rtrim(F.col("_text"), F.lit(SPACES)).rlike("[.!?]\\z"), CUT_OFF)
        .otherwise(FINE)
    )
    initial = F.substring("_role", 1, 1)
    return seen.select(
        "_group", "_at", "_size", F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), fault).alias("code")
    )


def _plan(codes: DataFrame) -> DataFrame:
    """Per conversation its faults, cost and audit, and per segment the edits."""
    segments = (
        codes.groupBy("_group", "_size", F.floor(F.col("_at") / SEGMENT).alias("segment"))
        .agg(F.sort_array(F.collect_list(F.struct("_at", "code"))).alias("turns"))  # at most SEGMENT
        .select("_group", "segment", F.ceil(F.col("_size") / SEGMENT).alias("segments"), F.array_join("turns.code", "").alias("codes"))
    )

    @F.pandas_udf("array<struct<before: string, after: string, cost: long, audit: string>>")
    def repairs(codes: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        names = ("before", "after", "cost", "audit")
        ways = (segment_repairs(*row) for row in zip(codes, first, last, strict=True))
        return pd.Series([[dict(zip(names, way, strict=True)) for way in found] for found in ways])

    first, last = F.col("segment") == 0, F.col("segment") == F.col("segments") - 1
    return segments.select("_group", "segment", "codes", repairs("codes", first, last).alias("ways"))


REPORT = (
    "_group string, blank long, duplicate long, truncated long, illegal long, cost long, segment long, "
    "audit string, turns array<struct<at: long, role: string>>"
)


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per segment with its audit and repaired turns; counts and cost stand in a conversation's first row."""
    schema = pa.schema(
        [("_group", pa.string())]
        + [(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost", "segment")]
        + [("audit", pa.string()), ("turns", pa.list_(pa.struct([("at", pa.int64()), ("role", pa.string())])))]
    )
    rows: list[dict] = []
    for conversation in runs(batches, ["_group"]):
        segments = conversation.to_pylist()
        cost, steps = cheapest_chain([[tuple(w.values()) for w in s["ways"]] for s in segments])
        codes = "".join(s["codes"] for s in segments)
        roles = codes[::2]
        counts = [codes[1::2].count(f) for f in (BLANK, REPEATED, CUT_OFF)]
        counts.append(sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False)))
        for s, (state, audit) in zip(segments, steps, strict=True):
            head = [*counts, cost] if s["segment"] == 0 else [0] * 5
            turns = [{"at": at, "role": role} for at, role in edits(state, audit, s["codes"], s["segment"] * SEGMENT)]
            rows.append(dict(zip(schema.names, [s["_group"], *head, s["segment"], audit, turns], strict=True)))
        if len(rows) >= 1000:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def repair_conversations(
    turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """A report ``(id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` per conversation, and the repaired
    turns ``(id, place, turn, role, text)``.

    A conversation's turns are taken by ``turn``, null first, then role and text; a null role or
    text counts as one space, a null id as a conversation of its own. The first fault of a turn
    counts: blank, equal to an earlier one in role and text, or not ended by ``.``, ``!`` or
    ``?``. ``illegal`` counts neighbours whose roles may not follow each other, ``gaps`` the
    missing turn numbers. The audit has a letter for each edit: K keeps a turn, R gives it the
    role of user or assistant (3), D deletes it (4), which blank and repeated turns need, and I
    inserts an empty turn of user or assistant (3); a truncated turn that stays adds 3. Other
    columns are left out; an empty table gives no rows.
    """
    rows = turns.select(
        group_key(F.col(id)).alias("_group"),
        F.col(turn).alias("_turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("_role"),
        F.coalesce(F.col(text), F.lit(" ")).alias("_text"),
    ).withColumn("_head", F.substring("_text", 1, 64))  # enough to spread many turns of one number
    placed = numbered(rows, "_group", ["_turn", "_role", "_head"], ["_text"])
    plan = _plan(_codes(placed)).repartition("_group").sortWithinPartitions("_group", "segment")
    chosen = durable(plan.mapInArrow(_choose, REPORT))
    counts = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
    audit = F.array_join(F.sort_array(F.collect_list(F.struct("segment", "audit")))["audit"], "").alias("audit")
    span = placed.groupBy("_group").agg(
        F.coalesce(F.max("_turn") - F.min("_turn") + 1 - F.count_distinct("_turn"), F.lit(0)).alias("gaps")
    )
    own_id = group_value(F.col("_group"), turns.schema[id].dataType).alias(id)
    report = span.join(chosen.groupBy("_group").agg(*counts, audit), "_group").select(own_id, "*").drop("_group")
    edited = chosen.select("_group", "segment", F.posexplode("turns").alias("_place", "_edit")).select(
        "_group", "segment", "_place", F.col("_edit.at").alias("_at"), F.col("_edit.role").alias("_new")
    )
    repaired = edited.join(placed.select("_group", "_at", "_turn", "_role", "_text"), ["_group", "_at"], "left")
    return report, repaired.select(
        own_id,
        (F.col("segment") * SEGMENT_PLACES + F.col("_place")).alias("place"),
        F.col("_turn").alias("turn"),
        F.coalesce("_new", "_role").alias("role"),
        F.coalesce("_text", F.lit("")).alias("text"),
    )


def conversation_digests(repaired: DataFrame, id: str = "conv_id") -> DataFrame:
    """``(id, sha256)``: the digest of each conversation's ``role:text`` lines.

    A task reads the lines in order, one by one, so a conversation needs no memory for its texts.
    """
    schema = pa.schema([("_group", pa.string()), ("sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_group, running = None, None
        for batch in batches:
            done = []
            for group, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group == open_group:
                    running.update(b"\n" + line.encode())
                    continue
                if running:
                    done.append({"_group": open_group, "sha256": running.hexdigest()})
                open_group, running = group, hashlib.sha256(line.encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if running:
            yield pa.RecordBatch.from_pylist([{"_group": open_group, "sha256": running.hexdigest()}], schema)

    line = F.concat("role", F.lit(":"), "text").alias("line")
    lines = repaired.select(group_key(F.col(id)).alias("_group"), "place", line)
    ordered = lines.repartition("_group").sortWithinPartitions("_group", "place").select("_group", "line")
    found = ordered.mapInArrow(digest, "_group string, sha256 string")
    return found.select(group_value(F.col("_group"), repaired.schema[id].dataType).alias(id), "sha256")
