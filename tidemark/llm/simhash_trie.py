"""SimHash near-duplicates: fingerprints joined with themselves through binary tries."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import durable, without
from tidemark.llm.components import connected_components

HASH_SEED = 42
BITS = 64
# Shingles whose bits are counted at once, so that a very long text needs little memory.
SHINGLE_BLOCK = 1 << 16
# Fingerprints of one key that one task compares with each other; larger groups are cut into blocks.
TRIE_BLOCK = 2048
# Upper bound of the node pairs that one traversal holds at a time.
PAIR_BUDGET = 1 << 22


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text, as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), SHINGLE_BLOCK):
        block = hashes[at : at + SHINGLE_BLOCK].view(np.uint8)
        counts += np.unpackbits(block, bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    majority = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(majority.view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``: bit k is 1 if it is set in over half of the shingles' 64-bit hashes.

    ASCII capitals count as small letters; words are runs of characters other than ASCII
    white space. A text shorter than a shingle is one shingle; a text without words gets 0.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return without(docs, ["fingerprint"]).withColumn("fingerprint", fingerprints(F.col(text).cast("string")))


def trie_pairs(values: np.ndarray, groups: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of values of one group that differ in at most ``max_bits`` bits.

    ``values`` (unsigned, distinct within a group) are sorted within each group, and groups
    lie together, so a trie node is a range of indexes that share their leading bits. Pairs
    of nodes go down together, level by level; a pair is dropped as soon as the bits in
    which it differs exceed the budget. Two single values are compared at once.
    """
    bounds = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1 if len(groups) else 0))
    a0, a1 = bounds, np.append(bounds[1:], len(values))
    b0, b1, spent = a0, a1, np.zeros(len(a0), np.int8)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for bit in range(BITS - 1, -1, -1):
        ones = np.concatenate(([0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        a_mid, b_mid = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        own = a0 == b0
        parts = [
            (a0, a_mid, b0, b_mid, spent, None),
            (a_mid, a1, b_mid, b1, spent, None),
            (a0, a_mid, b_mid, b1, spent + 1, None),
            (a_mid, a1, b0, b_mid, spent + 1, ~own),  # for a node with itself, the same pair again
        ]
        nodes = []
        for x0, x1, y0, y1, bits, also in parts:
            keep = (x1 > x0) & (y1 > y0) & (bits <= max_bits) & ~((x0 == y0) & (x1 - x0 == 1))
            keep = keep if also is None else keep & also
            nodes.append([v[keep] for v in (x0, x1, y0, y1, bits)])
        a0, a1, b0, b1, spent = (np.concatenate(v) for v in zip(*nodes, strict=True))
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            left, right = a0[single], b0[single]
            near = np.bitwise_count(values[left] ^ values[right]) <= max_bits
            found.append((left[near], right[near]))
            a0, a1, b0, b1, spent = (v[~single] for v in (a0, a1, b0, b1, spent))
        if not len(a0):
            break
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def smallest_linked(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each index below ``size``, the smallest index that the pairs connect it with."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[left], label[right])
        after = label.copy()
        np.minimum.at(after, label[left], least)
        np.minimum.at(after, label[right], least)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def near_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Edges ``(a, b)`` that connect the distinct fingerprints which differ in at most ``max_bits`` bits.

    The 64 bits are cut into ``max_bits + 2`` fields. Two near fingerprints agree in at least
    two whole fields, so they meet under the key of those two, and a task joins the tries of
    the fingerprints under each of its keys. A key with more than ``TRIE_BLOCK`` fingerprints
    is cut into blocks, and each pair of blocks is a group of its own. Each group sends one
    edge per linked fingerprint, not one per pair: the components are the same.
    """
    fields = max_bits + 2
    cuts = [BITS * i // fields for i in range(fields + 1)]
    masks = [sum(((1 << cuts[i + 1]) - (1 << cuts[i])) for i in chosen) for chosen in combinations(range(fields), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed]))
    ).withColumnsRenamed({"pos": "fields", "col": "key"})
    sizes = keyed.groupBy("fields", "key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / TRIE_BLOCK).cast("int")
    block = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda i: (blocks == 1) | (i != block))
    dealt = keyed.join(sizes, ["fields", "key"]).select(
        "fields", "key", "fingerprint", block.alias("block"), F.explode(others).alias("other")
    )
    groups = dealt.groupBy("fields", "key", F.least("block", "other"), F.greatest("block", "other")).agg(
        F.collect_list("fingerprint").alias("fingerprints")
    )

    def join_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            lengths = np.diff(lists.offsets.to_numpy())
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            ends, work, at = np.cumsum(lengths), np.cumsum(lengths.astype(np.int64) ** 2), 0
            while at < len(lengths):  # as many groups at once as the budget of pairs allows
                upto = max(at + 1, int(np.searchsorted(work, (work[at - 1] if at else 0) + PAIR_BUDGET, "right")))
                own = np.repeat(np.arange(at, upto), lengths[at:upto])
                part = values[ends[at] - lengths[at] : ends[upto - 1]]
                order = np.lexsort((part, own))
                part, own, at = part[order], own[order], upto
                left, right = trie_pairs(part, own, max_bits)
                label = smallest_linked(len(part), left, right)
                linked = np.flatnonzero(label != np.arange(len(part)))
                ends_of = [pa.array(part[i].view(np.int64)) for i in (linked, label[linked])]
                yield pa.RecordBatch.from_arrays(ends_of, ["a", "b"])

    return groups.select("fingerprints").mapInArrow(join_tries, "a long, b long")


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``(id, fingerprint, component_id)`` per document; the component is the smallest id reachable over links.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits. Equal
    fingerprints count once in the join, so copies cost no more than their own rows. Null and
    empty texts have fingerprint 0 and are linked like others. Every input row gets a row,
    repeated ones too; a null id never names a component unless it has no other.
    """
    rows = durable(with_fingerprint(docs.select(id, text), text, shingle_words).select(id, "fingerprint"))
    first = durable(rows.groupBy("fingerprint").agg(F.min(id).alias("first_id")))
    members = connected_components(near_links(first.select("fingerprint"), max_bits))
    named = first.join(members, first["fingerprint"] == members["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(named.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        id, "fingerprint", "component_id"
    )
