"""Whole-table jobs: each applies one text operator to a table and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chosen_paths import similar_documents
from tidemark.llm.common import table
from tidemark.llm.edit_matching import match_items
from tidemark.llm.hilbert_shards import hilbert_shards
from tidemark.llm.line_cleaning import clean_lines
from tidemark.llm.merkle import fold_proof, proof_digest, record_digest, with_proofs
from tidemark.llm.piece_lattice import decode_pieces, encode_pieces
from tidemark.llm.simhash_trie import near_duplicates
from tidemark.llm.token_counts import count_tokens
from tidemark.llm.toxicity import fit_toxicity, language_threshold, toxicity_score
from tidemark.llm.turn_alignment import conversation_digests, repair_conversations
from tidemark.llm.url_filter import Rule, judge_urls

URL_RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, from which no classifier learns."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def toxicity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One toxicity label per id that may be learned from; of several labels the higher counts."""
    labels = table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    return labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, from a network that learned four fifths of the labels.

    ``toxic`` applies the language's calibrated threshold; ``predicted`` the plain one of 0.5.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_toxicity(docs.join(toxicity_labels(spark, tables_dir), "doc_id"))
    scored = docs.select("doc_id", "lang", toxicity_score(model, F.col("text")).alias("score"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        (F.col("score") >= language_threshold(model, F.col("lang"))).alias("toxic"),
    )


def run_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, for a context of 2,048 tokens.

    The tokenizer's file is sought in ``tokenizer_dir`` or else in ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, path)


def run_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL: by the longest rule that fits, else by trees that learned from the ruled URLs."""
    return judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "blocked_probability"
    )


def run_piece_encoding(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's best segmentation into pieces, the next two, and whether decoding gives the text back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, path)
    return encoded.select(
        "doc_id",
        F.size("pieces").cast("long").alias("n_pieces"),
        "score",
        "pieces",
        "token_ids",
        "alternatives",
        (decode_pieces(F.col("pieces"), path) == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


def run_sharding(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """All documents in shards of nearly equal bytes, near each other in language, source and size.

    A document counts its UTF-8 bytes and 16 more for its other fields.
    """
    text = F.coalesce("text", F.lit(""))
    keys = table(spark, tables_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return hilbert_shards(keys, ["lang", "source", "size"], "size", shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def run_benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with each benchmark item that it holds, the edits between them and the passage."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = match_items(docs, table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("matches"))


def run_line_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether line cleaning keeps it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_share",
    )


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of every document and the smallest id among its near-duplicates, direct or through others."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's distinct five-word shingles, its group of near-duplicates and whether it stands for the group."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return similar_documents(docs).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def conversation_repairs(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """What each conversation of ``ids`` lacks, the cheapest repair and the digest of the repaired text.

    A conversation without turns has no faults and an empty repair.
    """
    report, repaired = repair_conversations(turns)
    found = report.join(conversation_digests(repaired), "conv_id", "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return ids.select("conv_id").distinct().join(found, "conv_id", "left").select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def manifest_check(docs: DataFrame, received_text: Column) -> DataFrame:
    """A manifest of the documents, and whether each proof still holds for the text received."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    records = docs.select(
        "doc_id",
        "source",
        record_digest([*fields, F.col("text")]).alias("leaf"),
        record_digest([*fields, received_text]).alias("received"),
    )
    return with_proofs(records).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        fold_proof(F.col("received"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
