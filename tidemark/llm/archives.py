"""Web archives: read legacy ARC files, convert them to WARC, and read WARC files.

Archives are read and written with Spark's text source, line by line, so any file system and
compression that Spark knows will do, and no file is ever in memory as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of records that a task passes on at once.
BATCH_BYTES = 8 << 20

ARC_COLUMNS = {
    "file": pa.int64(), "ordinal": pa.int64(), "version": pa.int32(), "url": pa.string(), "ip": pa.string(),
    "archive_date": pa.string(), "content_type": pa.string(), "status": pa.string(), "length": pa.int64(),
    "intact": pa.bool_(), "http_headers": pa.string(), "payload": pa.binary(),
}
ARC_SCHEMA = (
    "file long, ordinal long, version int, url string, ip string, archive_date string, content_type string, "
    "status string, length long, intact boolean, http_headers string, payload binary"
)
WARC_COLUMNS = {
    "record_id": pa.string(), "record_type": pa.string(), "date": pa.string(), "target_uri": pa.string(),
    "payload_digest": pa.string(), "refers_to": pa.string(), "length": pa.int64(), "intact": pa.bool_(),
    "http_headers": pa.string(), "payload": pa.binary(),
}
WARC_SCHEMA = (
    "record_id string, record_type string, date string, target_uri string, payload_digest string, refers_to string, "
    "length long, intact boolean, http_headers string, payload binary"
)


class Lines:
    """The lines of one partition; blocks of a declared length are cut from them."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self.rows = (
            row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True)
        )
        self.held: tuple[int, bytes] | None = None

    def next(self, file: int | None = None) -> tuple[int, bytes] | None:
        """The next line with its file; None at the end of the partition, or of ``file`` if that is given."""
        row = self.held or next(self.rows, None)
        self.held = None
        if row and file is not None and row[0] != file:
            self.held, row = row, None
        return row

    def block(self, file: int, length: int) -> tuple[bytes, bool]:
        """So many bytes, and whether they end where a line ends."""
        parts, size = [], 0
        while size < length + 1 and (row := self.next(file)):
            parts.append(row[1])
            size += len(row[1]) + 1
        return b"\n".join(parts)[:length], size == length + 1


def _http(block: bytes) -> tuple[str | None, bytes]:
    """A stored HTTP answer as headers and payload; other blocks are all payload."""
    head, border, payload = block.partition(b"\r\n\r\n")
    return (head.decode("utf-8", "replace"), payload) if border and block.startswith(b"HTTP/") else (None, block)


def _batched(records: Iterator[tuple], columns: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0

    def batch() -> pa.RecordBatch:
        values = zip(*rows, strict=True) if rows else [[] for _ in columns]
        arrays = [pa.array(list(v), kind) for v, kind in zip(values, columns.values(), strict=True)]
        return pa.RecordBatch.from_arrays(arrays, list(columns))

    for record in records:
        rows.append(record)
        size += len(record[-1] or b"") + 500
        if size > BATCH_BYTES:
            yield batch()
            rows, size = [], 0
    yield batch()


def _lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary"))


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzipped ARC files of version 1 or 2, in the columns of ``ARC_SCHEMA``.

    Each file starts with a ``filedesc`` record that names its version and the fields of its
    header lines. A header's last field is the length of what follows. ``intact`` is false
    where the data don't end there, as in a truncated file. A URL may hold spaces.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple]:
            lines, file, ordinal = Lines(batches), None, 0
            version, fields = 1, []
            while row := lines.next():
                if row[0] != file:
                    file, ordinal = row[0], 0
                    version, fields = 1, ["url", "ip-address", "archive-date", "content-type", "archive-length"]
                if not row[1].strip():
                    continue
                described = row[1].startswith(b"filedesc://")
                size = row[1].rsplit(b" ", 1)[-1].strip()
                block, intact = lines.block(file, int(size)) if size.isdigit() else (b"", False)
                if described:  # this record's own header already follows the fields that it names
                    first, _, rest = block.partition(b"\n")
                    version = int(first.split(b" ")[0]) if first[:1].isdigit() else 1
                    fields = rest.partition(b"\n")[0].decode().lower().split() or fields
                values = row[1].decode("utf-8", "replace").strip().rsplit(" ", len(fields) - 1)
                named = dict(zip(fields, values, strict=False)) if len(values) == len(fields) else {"url": values[0]}
                headers, payload = _http(block)
                yield (
                    file, ordinal, version, named["url"], named.get("ip-address"), named.get("archive-date"),
                    named.get("content-type"), named.get("result-code"), int(size) if size.isdigit() else None,
                    intact and len(values) == len(fields), headers, payload,
                )
                ordinal += 1

        yield from _batched(records(), ARC_COLUMNS)

    return _lines(spark, path).mapInArrow(parse, ARC_SCHEMA)


def _uuid(*parts: Column) -> Column:
    """A record id that depends only on what it names, so that a repeated task writes the same."""
    digest = F.sha2(F.concat_ws("\n", *parts), 256)
    cut = [F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(
        F.lit("<urn:uuid:"), cut[0], F.lit("-"), cut[1], F.lit("-5"), cut[2], F.lit("-a"), cut[3], F.lit("-"), cut[4],
        F.lit(">"),
    )


def arc_to_warc(records: DataFrame, order: Sequence[Column], min_revisit_bytes: int = 100) -> DataFrame:
    """What the WARC record of each ARC record holds: ids, dates, types and digests are made up from the ARC's data.

    * ``filedesc`` becomes ``warcinfo``, an HTTP answer ``response``, anything else ``resource``.
    * Of answers with equal payloads of at least ``min_revisit_bytes`` bytes the first by
      ``order`` (nulls last) stays a response. The others become ``revisit`` records that refer
      to it and hold no payload.
    """
    file_record = F.col("url").startswith("filedesc://")
    kind = F.when(file_record, "warcinfo").when(F.col("http_headers").isNotNull(), "response").otherwise("resource")
    prepared = records.select(
        "*",
        _uuid(F.col("file").cast("string"), F.col("ordinal").cast("string"), F.col("url")).alias("record_id"),
        F.date_format(F.try_to_timestamp(F.rpad("archive_date", 14, "0"), F.lit("yyyyMMddHHmmss")), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        kind.alias("record_type"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    rank = F.struct(*[x for c in order for x in (c.isNull(), c)], F.col("file"), F.col("ordinal"), F.col("record_id"))
    can_repeat = (F.col("record_type") == "response") & (F.length("payload") >= min_revisit_bytes)
    firsts = (
        prepared.where(can_repeat)
        .groupBy("payload_digest")
        .agg(F.min(rank).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select(F.col("payload_digest").alias("_digest"), F.col("first.record_id").alias("_first"))
    )
    linked = prepared.join(firsts, can_repeat & (F.col("payload_digest") == F.col("_digest")), "left")
    again = F.col("_first").isNotNull() & (F.col("_first") != F.col("record_id"))
    return linked.withColumns(
        {
            "record_type": F.when(again, "revisit").otherwise(F.col("record_type")),
            "refers_to": F.when(again, F.col("_first")),
            "payload": F.when(~again, F.col("payload")),
        }
    ).drop("_digest", "_first")


def write_warc(records: DataFrame, path: str) -> None:
    """Write converted records as gzipped WARC 1.1 files, one for each partition."""

    def field(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")

    headers = F.when(F.col("http_headers").isNull(), "").otherwise(F.concat("http_headers", F.lit("\r\n\r\n")))
    block = F.concat(F.encode(headers, "UTF-8"), F.coalesce("payload", F.lit(b"")))
    media = (
        F.when(F.col("record_type") == "warcinfo", "application/warc-fields")
        .when(F.col("http_headers").isNotNull(), "application/http; msgtype=response")
        .otherwise(F.coalesce("content_type", F.lit("application/octet-stream")))
    )
    profile = F.when(
        F.col("record_type") == "revisit", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    )
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.col("record_type")),
        field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.when(F.col("record_type") != "warcinfo", F.col("url"))),
        field("WARC-IP-Address", F.when(F.col("record_type") != "warcinfo", F.col("ip"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        field("WARC-Refers-To", F.col("refers_to")),
        field("WARC-Profile", profile),
        field("Content-Type", media),
        field("Content-Length", F.length("_block").cast("string")),
        F.lit("\r\n"),
    )
    # The writer ends each row with the last line feed of a record's border.
    record = F.concat(F.encode(head, "UTF-8"), F.col("_block"), F.lit(b"\r\n\r"))
    rows = records.withColumn("_block", block).select(record.cast("string").alias("value"))
    rows.write.option("lineSep", "\n").option("compression", "gzip").text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzipped WARC files, in the columns of ``WARC_SCHEMA``; digests are bare, as the file states them."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple]:
            lines = Lines(batches)
            while row := lines.next():
                if not row[1].startswith(b"WARC/"):
                    continue
                file, named = row[0], {}
                while (row := lines.next(file)) and row[1].strip():
                    name, _, value = row[1].decode("utf-8", "replace").partition(":")
                    named[name.lower()] = value.strip()
                size = int(named.get("content-length", 0))
                block, intact = lines.block(file, size + 1)  # and the carriage return after it
                headers, payload = _http(block[:size])
                yield (
                    named.get("warc-record-id"), named.get("warc-type"), named.get("warc-date"),
                    named.get("warc-target-uri"), named.get("warc-payload-digest", "").rpartition(":")[2] or None,
                    named.get("warc-refers-to"), size, intact, headers, payload,
                )

        yield from _batched(records(), WARC_COLUMNS)

    return _lines(spark, path).mapInArrow(parse, WARC_SCHEMA)
