import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import empty, odd_documents
from tidemark.llm import merkle
from tidemark.llm.merkle import fold_proof, proof_digest, record_digest, with_proofs

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    values = [None if row[f] is None else str(row[f]) for f in FIELDS]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def plain_tree(leaves, fanout=3):
    """The root and, for each leaf, its siblings from bottom to top."""
    siblings, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, node in enumerate(at):
            start = node - node % fanout
            siblings[i] += [d for k, d in enumerate(leaves[start : start + fanout], start) if k != node]
            at[i] = node // fanout
        leaves = [sha("".join(leaves[i : i + fanout])) for i in range(0, len(leaves), fanout)]
    return leaves[0], siblings


def plain_proofs(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row["source"], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        members = sorted(groups[name], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, plain_leaf(r)))
        trees[name] = (members, *plain_tree([plain_leaf(r) for r in members]))
    root, above = plain_tree([trees[n][1] for n in names])
    return sorted(
        (str(row["doc_id"]), plain_leaf(row), subroot, root, sha("".join(own + more)))
        for name, more in zip(names, above, strict=True)
        for members, subroot, siblings in [trees[name]]
        for row, own in zip(members, siblings, strict=True)
    )


def proved(df):
    records = df.select("doc_id", "source", record_digest([F.col(f) for f in FIELDS]).alias("leaf"))
    return with_proofs(records)


def spark_proofs(df):
    found = proved(df).select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof"))).collect()
    return sorted((str(r[0]), *r[1:]) for r in found)


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)  # small blocks, so that they exchange in several rounds
    rng = random.Random(levels)
    sizes = {None: 1, "": 2, "a": 3, "b": 4, "é": 28, "z": 100, "hot": 260}
    rows = [(i, f"text {rng.random()}", "en", s, i) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert spark_proofs(df) == plain_proofs([r.asDict() for r in df.collect()])


def test_a_changed_record_does_not_lead_to_the_root(spark):
    df = odd_documents(spark)
    rows = proved(df).withColumn("other", F.sha2(F.lit("changed"), 256)).select(
        "root", fold_proof(F.col("leaf"), F.col("proof")).alias("same"), fold_proof(F.col("other"), F.col("proof")).alias("not")
    )
    assert all(r["same"] == r["root"] and r["not"] != r["root"] for r in rows.collect())


def test_odd_tables(spark):
    df = odd_documents(spark)
    assert spark_proofs(df) == plain_proofs([r.asDict() for r in df.collect()])
    one = df.where("doc_id = 5")
    assert spark_proofs(one) == plain_proofs([r.asDict() for r in one.collect()])
    assert proved(empty(spark)).count() == 0


def test_columns_with_working_names_are_kept(spark):
    df = spark.createDataFrame([(1, "a", "x", "y", "z")], "doc_id long, source string, _group string, root string, _at string")
    row = with_proofs(df.withColumn("leaf", F.sha2("source", 256))).first()
    assert (row["_group"], row["_at"], row["root"]) == ("x", "z", row["leaf"])
