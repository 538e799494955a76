"""Comparing Spark results with DuckDB SQL and with plain Python."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["content_catalog", "engagement_events", "change_messages", "delivery_log"]


class FolderTransport:
    """A stand-in for an HTTP receiver: keeps each body as a file and gives a fixed answer."""

    def __init__(self, folder: str, status: int = 200, answer: str = '{"status":"ok"}'):
        self.folder, self.status, self.answer = folder, status, answer

    def __call__(self, body: bytes, timeout: float) -> tuple[int, str]:
        with open(os.path.join(self.folder, uuid.uuid4().hex), "wb") as out:
            out.write(body)
        return self.status, self.answer

    def bodies(self) -> list[bytes]:
        return [open(os.path.join(self.folder, name), "rb").read() for name in os.listdir(self.folder)]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(con, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
