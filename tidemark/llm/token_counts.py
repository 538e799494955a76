"""Exact token counts without encoding any document: each distinct pre-token is encoded once."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.common import durable

# Pre-tokens whose counts every task has at hand; all others are joined.
FREQUENT = 1 << 18
# Distinct pre-tokens that a task gathers before it passes their frequencies on.
GATHERED = 500_000
ENCODED_AT_ONCE = 10_000


def pre_token_counts(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """``(pre_token, frequency, pieces)``: each distinct pre-token of all texts with its number of tokens.

    A pre-token is a run of characters other than ASCII white space. It is cut before any
    normalisation, so the tokenizer must treat white space as a border and give no token
    for it.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            words = pa.array(list(found.keys()), pa.binary()).cast(pa.string())
            batch = pa.RecordBatch.from_arrays([words, pa.array(list(found.values()), pa.int64())], ["pre_token", "n"])
            found.clear()
            return batch

        for batch in batches:
            for value in batch.column(0):
                found.update((value.as_py() or "").encode().split())
                if len(found) > GATHERED:
                    yield passed_on()
        yield passed_on()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            words, pieces = batch.column(0).to_pylist(), []
            for at in range(0, len(words), ENCODED_AT_ONCE):
                found = tokenizer.encode_batch_fast(words[at : at + ENCODED_AT_ONCE], add_special_tokens=False)
                pieces += [len(x) for x in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(pieces, pa.int64())], ["pre_token", "frequency", "pieces"]
            )

    words = docs.select(F.col(text).cast("string")).mapInArrow(gather, "pre_token string, n long")
    distinct = words.groupBy("pre_token").agg(F.sum("n").alias("frequency"))
    return distinct.mapInArrow(encode, "pre_token string, frequency long, pieces long")


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id: str = "doc_id",
    text: str = "text",
    limit: int = 2048,
    frequent: int = FREQUENT,
) -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit)`` per document: UTF-8 bytes, tokens, and whether these exceed ``limit``.

    The count is what the tokenizer file's library gives for the whole text without begin
    or end tokens. The ``frequent`` commonest pre-tokens, a list of fixed size, go to every
    task. Only occurrences of rarer ones are shuffled, so no join key is hot. Null and
    empty texts have no tokens. Every row is counted by itself, also with a repeated or null
    id. Other columns are not used.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    vocabulary = durable(pre_token_counts(docs, tokenizer_json, text))
    top = vocabulary.orderBy(F.desc("frequency"), "pre_token").limit(frequent).select("pre_token", "pieces").toArrow()
    known = dict(zip(top.column(0).cast(pa.binary()).to_pylist(), top.column(1).to_pylist(), strict=True))
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with what is known of each document, then a row for each rarer pre-token."""
        pieces = shared.value
        for batch in batches:
            rows, keys, times, sums, sizes, places = [], [], [], [], [], []
            for place, (row, value) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2), strict=True)):
                encoded = (value.as_py() or "").encode()
                at, total = len(rows), 0
                rows.append(row)
                keys.append(b" %d" % row)  # no pre-token holds a space, so this key is the row's own
                times.append(0)
                sums.append(0)
                sizes.append(len(encoded))
                places.append(place)
                for word, n in Counter(encoded.split()).items():
                    if (count := pieces.get(word)) is not None:
                        total += count * n
                    else:
                        rows.append(row)
                        keys.append(word)
                        times.append(n)
                        sums.append(0)
                        sizes.append(0)
                        places.append(None)
                sums[at] = total
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(rows, pa.int64()),
                    batch.column(1).take(pa.array(places, pa.int64())),
                    pa.array(keys, pa.binary()).cast(pa.string()),
                    pa.array(times, pa.int64()),
                    pa.array(sums, pa.int64()),
                    pa.array(sizes, pa.int64()),
                ],
                ["row", "id", "key", "times", "known", "bytes"],
            )

    numbered = docs.select(F.monotonically_increasing_id(), F.col(id), F.col(text).cast("string"))
    parts = numbered.mapInArrow(
        split,
        f"row long, id {docs.schema[id].dataType.simpleString()}, key string, times long, known long, bytes long",
    )
    tokens = F.col("known") + F.col("times") * F.coalesce("pieces", F.lit(0))
    return (
        parts.join(vocabulary.select("pre_token", "pieces"), F.col("key") == F.col("pre_token"), "left")
        .groupBy("row")
        .agg(F.max("id").alias(id), F.sum("bytes").alias("n_bytes"), F.sum(tokens).alias("n_tokens"))
        .drop("row")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
