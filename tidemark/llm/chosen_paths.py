"""Near-duplicates by the similarity of word sets, found along randomly chosen paths.

Trees branch the documents: at each level a document goes down the branches of the few of its
shingles whose hashes under the level's function are the least, so similar documents keep
meeting and others soon part. The documents of a small node are compared with each other.
Each tree is drawn anew, and with every further tree fewer similar pairs remain unmet.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import durable
from tidemark.llm.components import connected_components
from tidemark.llm.grouping import runs
from tidemark.llm.simhash_trie import smallest_linked
from tidemark.operators.enrich import sized_broadcast

# Trees of each wave. The second wave leaves out documents that the first has already linked.
# At a similarity of 0.85, one pair in a million stays unmet where nodes are small. In large
# groups of near copies paths are longer and single pairs are missed, but not the group.
WAVES = (3, 5)
TREES = sum(WAVES)
LEVELS = 3
# Branches that a document takes on average, at the first level and below. With fewer than
# 1 / similarity paths would die out; with more, each level multiplies the documents.
BRANCHES, DEEPER = 2.0, 1.25
# Documents compared with each other in one task.
NODE = 2048
SHINGLE_BLOCK = 1 << 14
BINS = 512
# Standard deviations by which a sketch may fall short before a pair is ruled out.
SLACK = 5.0
_random = np.random.default_rng(11)
FUNCTIONS = _random.integers(0, 1 << 63, TREES, np.uint64) * np.uint64(2) + np.uint64(1)
SKETCH_FUNCTION = _random.integers(0, 1 << 63, 1, np.uint64)[0] * np.uint64(2) + np.uint64(1)
STEPS = "array<struct<function: int, branch: long>>"
SCHEMA = f"n long, digest binary, sketch binary, branches {STEPS}"
# Odd multiplier that orders the words of a shingle, and the most words whose hashes a task remembers.
ORDER = np.uint64(0x9E3779B97F4A7C15)
REMEMBERED = 1 << 20


class WordHashes(dict):
    """Hashes of words, each computed once; forgotten when there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct runs of ``words`` words; of the whole text if it has fewer."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    width = min(words, len(found))
    if not width:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    runs = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        runs = (runs ^ (runs >> np.uint64(29))) * ORDER + each[i : len(runs) + i]
    return np.unique(runs)


def chosen_branches(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The functions under which a shingle's hash is among the least, and these hashes: the branches the set takes."""
    limit = np.uint64(min(BRANCHES / max(1, len(shingles)) * 2.0**64, 2.0**64 - 2048))
    functions, branches = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for at in range(0, len(shingles), SHINGLE_BLOCK):
        hashed = shingles[at : at + SHINGLE_BLOCK] * FUNCTIONS[:, None]
        function, column = np.nonzero(hashed <= limit)
        functions.append(function)
        branches.append(hashed[function, column])
    return np.concatenate(functions), np.concatenate(branches)


def sketch(shingles: np.ndarray) -> bytes:
    """Which of ``BINS`` bins hold a shingle, and one bit of the least hash in each."""
    hashed = np.sort(shingles * SKETCH_FUNCTION)
    bins = (hashed >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    bits = np.zeros((2, BINS), np.uint8)
    bits[0, bins[first]] = 1
    bits[1, bins[first]] = (hashed[first] >> np.uint64(20)) & np.uint64(1)
    return np.packbits(bits, axis=1).tobytes()


def maybe_similar(sketches: np.ndarray, least: float) -> np.ndarray:
    """A matrix of the pairs whose sketches don't rule out a similarity of ``least``."""
    filled, bits = np.split(sketches, 2, axis=1)
    near = np.empty((len(filled), len(filled)), bool)
    for i in range(len(filled)):
        both = np.bitwise_count(filled[i] & filled & ~(bits[i] ^ bits)).sum(axis=1, dtype=np.int64)
        either = np.bitwise_count(filled[i] | filled).sum(axis=1, dtype=np.int64)
        near[i] = both >= least * either - SLACK * np.sqrt(least * (1 - least) * either)
    return near


def common_shingles(sets: Sequence[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share, counted on bitmaps over ``SHINGLE_BLOCK`` shared shingles at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders[shingle] > 1
    column = (np.cumsum(holders > 1) - 1)[shingle[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[shared][order], column[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, SHINGLE_BLOCK):
        low, high = np.searchsorted(column, [start, start + SHINGLE_BLOCK])
        width = min(SHINGLE_BLOCK, -(-(int(column[high - 1]) - start + 1) // 64) * 64)
        held = np.zeros((len(sets), width), bool)
        held[owner[low:high], column[low:high] - start] = True
        bits = np.packbits(held, axis=1).view(np.uint64)
        for i in range(len(sets)):
            common[i, :i] += np.bitwise_count(bits[i] & bits[:i]).sum(axis=1, dtype=np.int64)
    return common


def links(sets: Sequence[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Each set with the first one that similar sets connect it to, itself left out."""
    sizes = np.array([len(s) for s in sets], np.int64)
    common = common_shingles(sets)
    similar = np.tril(100 * common >= percent * (sizes[:, None] + sizes - common), -1)
    first = smallest_linked(len(sets), *np.nonzero(similar))
    return [(i, int(first[i])) for i in np.flatnonzero(first != np.arange(len(sets))).tolist()]


def with_sets(docs: DataFrame, id: str, text: str, words: int) -> DataFrame:
    """``(id, n, digest, sketch, branches)`` of each document's set of shingles."""
    schema = T.StructType([docs.schema[id], *T.StructType.fromDDL(SCHEMA).fields])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(t, words, hashes) for t in batch.column(1).to_pylist()]
            taken = [chosen_branches(s) for s in sets]
            ends = np.cumsum([0, *(len(functions) for functions, _ in taken)])
            functions, branches = (np.concatenate([own[k] for own in taken] or [np.empty(0)]) for k in (0, 1))
            steps = pa.StructArray.from_arrays(
                [pa.array(functions.astype(np.int32)), pa.array(branches.astype(np.uint64).view(np.int64))], ["function", "branch"]
            )
            columns = [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([sketch(s) for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), steps),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select(id, F.col(text).cast("string")).mapInArrow(build, schema)


def _nodes(sets: DataFrame, trees: range) -> DataFrame:
    """``(node, id)`` of all nodes that hold documents not linked yet; larger ones branch again.

    Below the first level a tree goes on with the functions of the trees after it, and takes only
    the least of their hashes. What is still too large after ``LEVELS`` levels shares much of its
    text, so it would never part: it is cut into blocks, and each two blocks are compared, which
    loses no pair.
    """
    at = sets.select("id", "label", F.inline("branches")).where(F.col("function").between(trees[0], trees[-1]))
    at = at.select("id", "label", F.col("function").alias("tree"), F.xxhash64("function", "branch").alias("node"))
    done = []
    for level in range(1, LEVELS + 1):
        apart = F.min("label") < F.max("label")
        sizes = at.groupBy("node").agg(F.count("*").alias("size"), apart.alias("apart")).where("apart")
        sizes = durable(sizes.select("node", "size"))
        sized = at.join(sizes, "node")
        done.append(sized.where(F.col("size") <= NODE).select("node", "id"))
        if sizes.where(F.col("size") > NODE).isEmpty():
            break
        if level == LEVELS:
            blocks = F.ceil(2 * F.col("size") / NODE)
            block = F.pmod(F.xxhash64("id"), blocks)
            other = F.explode(F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda i: i != block))
            rest = sized.where(F.col("size") > NODE).select("node", "id", block.alias("block"), other.alias("other"))
            done.append(rest.select(F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")).alias("node"), "id"))
            break
        function = (F.col("tree") + level) % TREES
        limit = F.lit(DEEPER * 2.0**64) / F.col("n")
        large = sized.where(F.col("size") > NODE).join(sets.select("id", "n", "branches"), "id")
        deeper = large.select("id", "label", "tree", "node", function.alias("next"), limit.alias("limit"), F.inline("branches"))
        deeper = deeper.where("function = next AND branch <= limit")
        at = durable(deeper.select("id", "label", "tree", F.xxhash64("node", "branch").alias("node")))
    return reduce(DataFrame.union, done)


def _candidates(nodes: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """``(cluster, id)``: documents of a node that may be similar and aren't linked yet; equal clusters count once."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in runs(batches, ["node"]):
            label = node["label"].to_numpy()
            if (label == label[0]).all():
                continue
            sketches = np.frombuffer(b"".join(node["sketch"].to_pylist()), np.uint64).reshape(len(label), -1)
            near = maybe_similar(sketches, least) & (label[:, None] != label)
            member = np.flatnonzero(near.any(axis=1))
            cluster = smallest_linked(len(label), *np.nonzero(near))[member]
            ids = node["id"].to_numpy()[member]
            keys = np.empty(len(ids), np.int64)
            for c in np.unique(cluster):
                own = cluster == c
                keys[own] = np.uint64(xxhash.xxh64_intdigest(np.sort(ids[own]).tobytes())).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids)], ["cluster", "id"])

    known = nodes.join(sets.select("id", "sketch", "label"), "id").select("node", "id", "label", "sketch")
    ordered = known.repartition("node").sortWithinPartitions("node")
    return ordered.mapInArrow(compare, "cluster long, id long").distinct()


def _confirmed(clusters: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` within the clusters, confirmed on the full sets."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for cluster in runs(batches, ["cluster"]):
            ids = cluster["id"].to_pylist()
            found = links([shingle_set(t, words, hashes) for t in cluster["text"].to_pylist()], percent)
            ends = [pa.array([ids[pair[k]] for pair in found], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    wanted = docs.join(sized_broadcast(clusters.select("id").distinct()), "id", "left_semi")
    texts = clusters.join(wanted, "id").select("cluster", "id", "text")
    return texts.repartition("cluster").sortWithinPartitions("cluster").mapInArrow(confirm, "a long, b long")


def similar_documents(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 85
) -> DataFrame:
    """``(id, n_shingles, component_id)`` per document; the component is the smallest id reachable over links.

    Documents are linked if their sets of distinct shingles have ``percent`` or more of their
    union in common. ASCII capitals count as small letters; a text of fewer words is one
    shingle. Null, empty and blank texts have no shingles and are linked with nothing. Equal
    sets count once in the search. Every input row gives a row; rows that share an id count as
    one document, and rows without an id belong to no component. ``id`` must be a whole number.
    """
    named = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    rows = durable(with_sets(named, "id", "text", shingle_words))
    distinct = rows.where("n > 0 AND id IS NOT NULL").groupBy("digest")
    own = distinct.agg(F.min("id").alias("id"), F.first(F.struct("n", "sketch", "branches")).alias("_own"))
    sets = durable(own.select("digest", "id", "_own.*"))
    fewest = -(-percent // max(1, 100 - percent))  # smaller sets are equal or not similar
    edges, members, seen, start = None, None, None, 0
    for trees in WAVES:
        labelled = sets.withColumn("label", F.col("id"))
        if members is not None:
            labelled = sets.join(members, sets["id"] == members["node"], "left").select(
                sets["*"], F.coalesce("component", "id").alias("label")
            )
        labelled = labelled.where(F.col("n") >= fewest).drop("digest")
        clusters = _candidates(_nodes(labelled, range(start, start + trees)), labelled, percent / 100)
        if seen is not None:  # compared before, and not all linked
            clusters = clusters.join(seen.select("cluster").distinct(), "cluster", "left_anti")
        clusters = seen = durable(clusters)
        found = durable(_confirmed(clusters, named, shingle_words, percent))
        edges = found if edges is None else edges.union(found)
        members = durable(connected_components(edges))
        start += trees
    # Copies of one set may be many: they take their component from one row for each part of the table.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slim = rows.select("id", "n", "digest", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
    own = sets.join(members, sets["id"] == members["node"], "left").select("digest", F.coalesce("component", "id").alias("component"))
    dealt = slim.where("n > 0 AND id IS NOT NULL").select("digest", "part").distinct().join(own, "digest")
    return slim.join(dealt, ["digest", "part"], "left").select(
        F.col("id").alias(id),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )
