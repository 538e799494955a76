"""A plain-Python model of the change-stream rules, row by row, for checking
the Spark jobs on small tables.  Slow by design: it favours obviousness."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

UTC = dt.timezone.utc
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?$")
INT64 = (-(2**63), 2**63 - 1)
INT32 = (-(2**31), 2**31 - 1)
REQUIRED = ["event_id", "content_id", "user_id", "event_type", "event_ts"]


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def as_utc(value):
    if value is None:
        return None
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def parse_ts(text):
    if not isinstance(text, str):
        return None
    m = ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        micro = int((frac or "0").ljust(6, "0"))
        value = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micro, tzinfo=UTC)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


def _int(value, bounds):
    if isinstance(value, bool) or not isinstance(value, int):
        return None
    return value if bounds[0] <= value <= bounds[1] else None


def _text(value):
    return value if isinstance(value, str) else None


def decode(msg: dict) -> dict:
    raw = msg["value"]
    text = None if raw is None else raw.decode("utf-8", "replace")
    out = {k: msg[k] for k in ("topic", "partition", "offset")}
    out["timestamp"] = as_utc(msg["timestamp"])
    out["raw_value"] = text
    fields = dict(op=None, has_after=False, event_id=None, content_id=None, user_id=None, event_type=None,
                  event_ts_text=None, duration_ms=None, device=None, corrupt=False)
    out.update(fields)
    if text is None:
        return out
    try:
        env = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        out["corrupt"] = True
        return out
    if not isinstance(env, dict):
        return out
    out["op"] = _text(env.get("op"))
    after = env.get("after")
    if isinstance(after, dict):
        out["has_after"] = True
        out["event_id"] = _int(after.get("id"), INT64)
        out["content_id"] = _int(after.get("content_id"), INT64)
        out["user_id"] = _int(after.get("user_id"), INT64)
        out["event_type"] = _text(after.get("event_type"))
        out["event_ts_text"] = _text(after.get("event_ts"))
        out["duration_ms"] = _int(after.get("duration_ms"), INT32)
        out["device"] = _text(after.get("device"))
    return out


def flat_inserts(messages: list[dict], ops=("c",)) -> list[dict]:
    rows = []
    for msg in messages:
        d = decode(msg)
        if d["op"] in ops and d["has_after"]:
            d["event_ts"] = parse_ts(d["event_ts_text"])
            reason = None
            for name in REQUIRED:
                if d[name] is None:
                    reason = f"missing_{name}"
                    break
            d["reject_reason"] = reason
            rows.append(d)
    return rows


def accepted(messages: list[dict], ttl=86400, ops=("c",)) -> list[dict]:
    seen_msgs = set()
    by_id = defaultdict(list)
    for row in flat_inserts(messages, ops):
        if row["reject_reason"] is not None:
            continue
        ident = (row["topic"], row["partition"], row["offset"])
        if ident in seen_msgs:
            continue
        seen_msgs.add(ident)
        by_id[row["event_id"]].append(row)
    out = []
    for copies in by_id.values():
        copies.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"], r["topic"]))
        last = None
        for row in copies:
            if last is None or (ttl is not None and row["timestamp"] >= last + dt.timedelta(seconds=ttl)):
                last = row["timestamp"]
                out.append(dict(row, accepted_at=row["timestamp"]))
    return out


def pct(duration, length):
    if duration is None or length is None or length == 0:
        return None
    q = Decimal(duration) / Decimal(1000) / Decimal(length)
    return q.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def seconds(duration):
    return None if duration is None else (Decimal(duration) / Decimal(1000)).quantize(Decimal("0.000001"))


def enrich(rows: list[dict], content: list[dict]) -> list[dict]:
    dim = {c["content_id"]: c for c in content}
    out = []
    for r in rows:
        c = dim.get(r["content_id"], {})
        e = {k: r[k] for k in ("event_id", "content_id", "user_id", "event_type", "event_ts", "duration_ms", "device")}
        e["content_type"] = c.get("content_type")
        e["length_seconds"] = c.get("length_seconds")
        e["engagement_seconds"] = seconds(r["duration_ms"])
        e["engagement_pct"] = pct(r["duration_ms"], e["length_seconds"])
        if "accepted_at" in r:
            e["accepted_at"] = r["accepted_at"]
        out.append(e)
    return out


def minute(ts):
    return ts.replace(second=0, microsecond=0)
