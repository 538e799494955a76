"""A Merkle tree over a dataset: one root for all records and a proof for each.

Blocks of consecutive records build their own subtrees. Then the blocks exchange roots in
rounds, as in a butterfly: in each round a block meets the blocks that stand at its own place
in the neighbouring subtrees, and all of them compute the common ancestor. After the last
round every block knows the root and all that its proofs need from outside, so nothing has
to be sent down the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import durable, without
from tidemark.llm.grouping import group_key, numbered, runs
from tidemark.operators.enrich import sized_broadcast

FANOUT = 3
# Levels that a block computes by itself: with a fanout of 3, blocks of 2,187 records.
BLOCK_LEVELS = 7
PROOF = "array<struct<before: string, after: string>>"
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def record_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 in hex of a record: each field as its UTF-8 length, a colon and the value; null as ``-``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


def proof_digest(proof: Column) -> Column:
    """SHA-256 in hex of a proof's digests, from the record up to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that a record's digest leads to; it differs from the tree's if the record was changed."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def joined_digest(digests: Sequence[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def subtree(leaves: list[str], size: int, fanout: int, levels: int) -> list[list[str]]:
    """The lowest levels above a block's leaves; ``size`` counts the leaves of the whole group.

    A level is built as long as the group, not only the block, has several nodes.
    """
    built = [leaves]
    while size > 1 and len(built) <= levels:
        below = built[-1]
        built.append([joined_digest(below[i : i + fanout]) for i in range(0, len(below), fanout)])
        size = -(-size // fanout)
    return built


def _blocks(rows: DataFrame, fanout: int) -> DataFrame:
    """Rows of ``(_group, _order, _leaf, _row)`` with their place and their aligned block."""
    width = fanout**BLOCK_LEVELS
    return numbered(rows, "_group", ["_order", "_leaf"]).withColumn("_block", F.floor(F.col("_at") / width))


def _block_roots(placed: DataFrame, fanout: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, ["_group", "_block"]):
            size = block["_size"][0].as_py()
            root = subtree(block["_leaf"].to_pylist(), size, fanout, BLOCK_LEVELS)[-1][0]
            yield pa.RecordBatch.from_pylist(
                [{"_group": block["_group"][0].as_py(), "_block": block["_block"][0].as_py(), "_size": size, "top": root}]
            )

    leaves = placed.select("_group", "_block", "_at", "_size", "_leaf").repartition("_group", "_block")
    ordered = leaves.sortWithinPartitions("_group", "_block", "_at")
    return ordered.mapInArrow(build, "_group string, _block long, _size long, top string")


def _exchange(nodes: DataFrame, stride: int, fanout: int) -> DataFrame:
    """One round: blocks at the same place of up to ``fanout`` neighbouring subtrees of ``stride`` blocks meet.

    The last subtree may hold fewer blocks than its neighbours. Then each of its blocks also
    stands in for the places that are missing, at equal steps.
    """
    node, place = F.floor(F.col("_block") / stride), F.col("_block") % stride
    run = F.floor(node / fanout)
    own = F.least(F.lit(stride), F.col("_blocks") - node * stride)
    widest = F.least(F.lit(stride), F.col("_blocks") - run * fanout * stride)
    sent = nodes.select(
        "_group", "_blocks", run.alias("_run"), (node % fanout).alias("node"), "top", "_block", "path",
        place.alias("_own"), F.explode(F.sequence(place, widest - 1, own)).alias("_place"),
    )
    own_place = F.col("_own") == F.col("_place")
    block, path = (F.when(own_place, F.col(c)).alias(c) for c in ("_block", "path"))
    met = sent.groupBy("_group", "_blocks", "_run", "_place").agg(
        F.sort_array(F.collect_list(F.struct("node", "top", block, path))).alias("met")  # at most ``fanout``
    )
    grows = F.col("_blocks") > stride

    def digests(keep) -> Column:
        return F.array_join(F.transform(F.filter("met", keep), lambda m: m["top"]), "")

    def stepped(m: Column) -> Column:
        step = F.struct(
            digests(lambda o: o["node"] < m["node"]).alias("before"), digests(lambda o: o["node"] > m["node"]).alias("after")
        )
        path = F.when(grows, F.concat(m["path"], F.array(step))).otherwise(m["path"])
        return F.struct(m["_block"].alias("_block"), path.alias("path"))

    here = F.filter("met", lambda m: m["_block"].isNotNull())
    top = F.when(grows, F.sha2(digests(lambda m: F.lit(True)), 256)).otherwise(F.col("met")[0]["top"])
    return met.select("_group", "_blocks", top.alias("top"), F.inline(F.transform(here, stepped)))


def _paths(placed: DataFrame, fanout: int) -> DataFrame:
    """For each block its group's root as ``top`` and the steps from the block's own root to it as ``path``."""
    roots = durable(_block_roots(placed, fanout))
    blocks = F.ceil(F.col("_size") / fanout**BLOCK_LEVELS)
    nodes = roots.select("_group", "_block", blocks.alias("_blocks"), "top", F.array().cast(PROOF).alias("path"))
    most = nodes.agg(F.max("_blocks")).first()[0] or 0
    stride = 1
    while stride < most:
        nodes = _exchange(nodes, stride, fanout)
        stride *= fanout
    return durable(nodes.select("_group", "_block", "top", "path"))


def _prove(placed: DataFrame, paths: DataFrame, fanout: int) -> DataFrame:
    """``(_row, proof, top, root)`` for each row; a block's path travels to the block's rows as one more row."""
    kept = placed.schema["_row"].dataType

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, ["_group", "_block"]):
            head, rows = block.slice(0, 1).to_pylist()[0], block.slice(1).combine_chunks()
            levels = subtree(rows["_leaf"].to_pylist(), rows["_size"][0].as_py(), fanout, BLOCK_LEVELS)[:-1]
            above = [(s["before"], s["after"]) for s in head["path"]]
            steps = []
            for i in range(rows.num_rows):
                at = i
                for level in levels:
                    start = at - at % fanout
                    steps.append(("".join(level[start:at]), "".join(level[at + 1 : start + fanout])))
                    at //= fanout
                steps += above
            each = len(levels) + len(above)
            sides = [pa.array([s[k] for s in steps], pa.string()) for k in (0, 1)]
            proof = pa.ListArray.from_arrays(
                pa.array(range(0, each * rows.num_rows + 1, each) if each else [0] * (rows.num_rows + 1), pa.int32()),
                pa.StructArray.from_arrays(sides, fields=list(STEP)),
            )
            tops = [pa.array([head[k]] * rows.num_rows, pa.string()) for k in ("top", "root")]
            row = rows["_row"].combine_chunks()
            yield pa.RecordBatch.from_arrays([row, proof, *tops], ["_row", "proof", "top", "root"])

    nothing = {"path": F.lit(None).cast(PROOF), "top": F.lit(None).cast("string"), "root": F.lit(None).cast("string")}
    rows = placed.select("_group", "_block", "_at", "_size", "_leaf", "_row").withColumns(nothing)
    heads = paths.withColumns(
        {
            "_at": F.lit(-1).cast("long"),
            "_size": F.lit(None).cast("long"),
            "_leaf": F.lit(None).cast("string"),
            "_row": F.lit(None).cast(kept),
        }
    )
    both = rows.unionByName(heads).repartition("_group", "_block").sortWithinPartitions("_group", "_block", "_at")
    schema = T.StructType.fromDDL(f"proof {PROOF}, top string, root string").fields
    return both.mapInArrow(prove, T.StructType([T.StructField("_row", kept), *schema]))


def with_proofs(
    records: DataFrame, digest: str = "leaf", order: str = "doc_id", group: str = "source", fanout: int = FANOUT
) -> DataFrame:
    """Add ``proof``, ``subroot`` (of the record's group) and ``root`` (of all records).

    ``digest`` holds each record's own digest. The records of a group stand in the order of
    ``order``; each ``fanout`` neighbours become the digest of their digests, the last ones too
    if they are fewer, until one is left. The groups' roots, null first and then by UTF-8 bytes,
    become the root in the same way. ``proof`` lists, from the record upward, the digests
    before and after it in each run.

    Records equal in ``order`` stand in the order of their digests, so repeated rows and null
    ids have a fixed place; an empty table gives no rows. Input columns named ``proof``,
    ``subroot`` or ``root`` are replaced, all others are kept: pass narrow rows.
    """
    records = without(records, ["proof", "subroot", "root"])
    rows = records.select(
        group_key(F.col(group)).alias("_group"),
        F.col(order).alias("_order"),
        F.col(digest).alias("_leaf"),
        F.struct("*").alias("_row"),
    )
    placed = _blocks(rows, fanout)
    paths = _paths(placed, fanout)
    tops = paths.where("_block = 0").select(
        F.lit("").alias("_group"), F.col("_group").alias("_order"), F.col("top").alias("_leaf"),
        F.struct(F.col("_group").alias("name")).alias("_row"),
    )
    groups = _blocks(tops, fanout)
    proved = durable(_prove(groups, _paths(groups, fanout).withColumn("root", F.col("top")), fanout))
    named = proved.select(F.col("_row.name").alias("_group"), F.col("proof").alias("_more"), "root")
    whole = paths.join(sized_broadcast(named, 100_000), "_group").select(
        "_group", "_block", "top", F.concat("path", "_more").alias("path"), "root"
    )
    return _prove(placed, whole, fanout).select("_row.*", "proof", F.col("top").alias("subroot"), "root")
