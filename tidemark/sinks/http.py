"""Delivery of event payloads to an outside HTTP receiver.

Requests are made from the executors with ``mapInPandas``: each task posts its
own rows, so delivery scales with the cluster and no payload passes through the
Spark driver.  A transport is a picklable callable ``(body: bytes, timeout) ->
(status, response_text)`` that raises on a transport failure.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.request

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.delivery import is_success

# Code in this module runs inside tasks; it is shipped to executors by value,
# so they need pandas and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTCOME_SCHEMA = (
    "event_id bigint, request_no int, sent_at timestamp, http_status int, "
    "response_body string, error string, elapsed_ms int"
)
DELIVERY_SCHEMA = (
    "event_id bigint, payload string, sent_at timestamp, http_status int, "
    "response_body string, error string, elapsed_ms int"
)


class UrlTransport:
    """POSTs JSON bodies to ``url`` with the standard library."""

    def __init__(self, url: str):
        self.url = url

    def __call__(self, body: bytes, timeout: float) -> tuple[int, str]:
        request = urllib.request.Request(self.url, data=body, headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


def transport_to(receiver):
    """``receiver`` itself if it is a transport, else a transport to that URL."""
    return UrlTransport(receiver) if isinstance(receiver, str) else receiver


def _send(transport, body: bytes, timeout: float):
    start = dt.datetime.now(dt.timezone.utc)
    status, text, error = None, None, None
    try:
        status, text = transport(body, timeout)
    except Exception as exc:  # a failed request is an outcome to record, not a crash
        error = f"{type(exc).__name__}: {exc}"
    elapsed = int((dt.datetime.now(dt.timezone.utc) - start).total_seconds() * 1000)
    return start, status, text, error, elapsed


def post_batches(payloads: DataFrame, transport, max_rows: int = 500, timeout: float = 2.0) -> DataFrame:
    """Posts ``(event_id, payload)`` rows as JSON arrays of at most ``max_rows``.

    Best effort: a failed request does not fail the batch.  Returns one outcome
    row per event with the status, response or error of its request.  Empty
    partitions send nothing.  The caller persists the outcome once (writing it
    is the action), so a second action cannot post again.
    """

    def run(frames):
        for frame in frames:
            for start in range(0, len(frame), max_rows):
                chunk = frame.iloc[start : start + max_rows]
                body = ("[" + ",".join(chunk["payload"].tolist()) + "]").encode("utf-8")
                sent_at, status, text, error, elapsed = _send(transport, body, timeout)
                yield pd.DataFrame(
                    {
                        "event_id": chunk["event_id"].astype("int64").values,
                        "request_no": start // max_rows,
                        "sent_at": sent_at,
                        "http_status": status,
                        "response_body": text,
                        "error": error,
                        "elapsed_ms": elapsed,
                    }
                ).astype({"http_status": "Int32", "request_no": "int32", "elapsed_ms": "int32"})

    return payloads.select("event_id", "payload").mapInPandas(run, OUTCOME_SCHEMA)


def send_each(payloads: DataFrame, transport, timeout: float = 3.0) -> DataFrame:
    """Posts every ``(event_id, payload)`` row as one JSON object, recording the
    outcome of each request and whether it counts as acknowledged."""

    def run(frames):
        for frame in frames:
            rows = []
            for event_id, payload in zip(frame["event_id"], frame["payload"]):
                sent_at, status, text, error, elapsed = _send(transport, payload.encode("utf-8"), timeout)
                rows.append((int(event_id), payload, sent_at, status, text, error, elapsed))
            if rows:
                out = pd.DataFrame(
                    rows,
                    columns=["event_id", "payload", "sent_at", "http_status", "response_body", "error", "elapsed_ms"],
                )
                yield out.astype({"http_status": "Int32", "elapsed_ms": "int32"})

    sent = payloads.select("event_id", "payload").mapInPandas(run, DELIVERY_SCHEMA)
    return sent.withColumn("acknowledged", is_success(F.col("http_status"), F.col("response_body")))
