import os

from tokenizers import Tokenizer

from tests.llm.helpers import documents, empty, odd_documents, prose
from tidemark.llm.token_counts import count_tokens

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_counts_equal_the_library(spark):
    texts = [
        prose(1), "Don't  STOP<|endoftext|>now <|startoftext|>", "a b c\u0085d\x1ce", "1234 5a6 --- !?…", "é É ﬁ İ ß",
        "日本語 text​more", "a\x00b﻿",
    ]
    tokenizer = Tokenizer.from_file(PATH)
    for frequent in (3, 1 << 18):  # nearly all pre-tokens joined, and none
        rows = count_tokens(documents(spark, texts), PATH, frequent=frequent).collect()
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows}
        want = {
            i: (len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False))) for i, t in enumerate(texts)
        }
        assert got == want


def test_odd_rows(spark):
    docs = odd_documents(spark).withColumnRenamed("lang", "row").withColumnRenamed("source", "n_tokens")
    rows = count_tokens(docs, PATH).collect()
    assert len(rows) == 11
    assert sum(r.doc_id == 4 for r in rows) == 3 and sum(r.doc_id is None for r in rows) == 2
    assert {r.doc_id: r.n_tokens for r in rows if r.n_bytes == 0} == {None: 0, 1: 0, 2: 0}
    assert any(r.over_limit for r in rows if r.doc_id == 5)
    assert count_tokens(empty(spark), PATH).count() == 0
