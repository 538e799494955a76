import math
import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tests.llm.helpers import documents, empty, odd_documents, prose
from tidemark.llm.piece_lattice import SEGMENT, PieceTable, Segments, decode_pieces, encode_pieces, split_segments

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def table():
    return PieceTable.load(PATH)


def every_way(table, text):
    """All segmentations with their scores, by plain recursion."""
    if not text:
        return [(0.0, [])]
    ways = []
    for end in range(1, len(text) + 1):
        if found := table.scores.get(text[:end]):
            ways += [(found[1] + score, [found[0], *ids]) for score, ids in every_way(table, text[end:])]
    if text[0] not in table.scores:
        own = [table.byte_ids[b] for b in text[0].encode()]
        ways += [(table.unknown + score, own + ids) for score, ids in every_way(table, text[1:])]
    return ways


def test_n_best_equals_all_ways_sorted(table):
    for text in (" lantern", " the", "  two", " x😀y", " antidotes", "\n", " aaaa"):
        ways = sorted((score for score, _ in every_way(table, text)), reverse=True)
        found = table.n_best(text, 20)
        assert [s for s, _ in found] == pytest.approx(ways[:20])
        assert len({tuple(ids) for _, ids in found}) == len(found)
        score, ids, gap = table.best(text)
        assert score == pytest.approx(ways[0]) and (score, ids) in [(pytest.approx(s), i) for s, i in found]
        assert gap == pytest.approx(ways[0] - ways[1] if len(ways) > 1 else math.inf)


def test_alternatives_are_the_next_best_whole_texts(spark, table):
    texts = ["to be or not", "ab ab ab", "I", "a  b\nc"]
    rows = encode_pieces(documents(spark, texts), PATH, n_best=4).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        ways = sorted((score for score, _ in every_way(table, f" {text}")), reverse=True)
        assert [row.score, *(a.score for a in row.alternatives)] == pytest.approx(ways[:4])


def test_decoding_gives_the_text_back(spark):
    docs = odd_documents(spark).withColumnRenamed("source", "Pieces").withColumnRenamed("lang", "score")
    out = encode_pieces(docs, PATH).withColumn("back", decode_pieces(F.col("pieces"), PATH))
    rows = out.collect()
    assert len(rows) == 11
    assert all(r.back == (r.text or "") for r in rows)
    assert all(r.pieces == [] and r.score == 0 and r.alternatives == [] for r in rows if not r.text)
    assert encode_pieces(empty(spark), PATH).count() == 0


def test_one_best_needs_no_alternatives(spark):
    assert encode_pieces(documents(spark, [prose(1)]), PATH, n_best=1).first().alternatives == []


def test_token_ids_are_the_librarys(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=PATH)
    for row in encode_pieces(odd_documents(spark), PATH).collect():
        assert row.token_ids == library.encode(row.text or "")


def test_many_segments_at_once_equal_one_by_one(table):
    rng = random.Random(5)
    letters = "etaoinshr\u00e9\u65e5\U0001f600"
    texts = {" " + "".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(600)} | {"\n", "  "}
    segments = Segments(table)
    segments.learn(texts)
    at = own_at = 0
    for i, text in enumerate(segments.texts):
        ids = segments.ids[at : (at := at + segments.counts[i])].tolist()
        assert (segments.scores[i], ids, segments.gaps[i]) == table.best(text)
        own = segments.own_ids[own_at : (own_at := own_at + segments.own_counts[i])].tolist()
        # The library puts a space before a text.
        assert own == (table.library_ids(text[1:]).tolist() if text[1:] else table.library_ids(text).tolist()[1:])
    assert set(segments) == texts


def test_splitting_finds_the_segments():
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choices("ab \n\0\t", weights=[5, 5, 3, 2, 0.2, 1], k=rng.randint(1, 12)))
        assert split_segments(text) == SEGMENT.findall(f" {text}")


def test_decoding_needs_no_second_python_process(spark):
    encoded = encode_pieces(documents(spark, ["a b"]), PATH)
    plan = encoded.select(decode_pieces(F.col("pieces"), PATH))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
