import random

from tests.llm.helpers import documents, empty, odd_documents, prose, sentence
from tidemark.llm import edit_matching
from tidemark.llm.edit_matching import closest, match_items, pieces_of

ITEMS = "item_id long, text string"


def plain_closest(item, window):
    """The edit table of substring matching, row by row."""
    row = [0] * (len(window) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(window, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b)))
    return min(row)


def edited(text, edits, rng):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at : at + 1] = rng.choice([[], ["q"], [chars[at], "q"]])
    return "".join(chars)


def test_bit_vectors_equal_the_edit_table():
    rng = random.Random(1)
    for _ in range(200):
        item = "".join(rng.choice("abc") for _ in range(rng.randint(1, 90)))
        window = "".join(rng.choice("abc") for _ in range(rng.randint(0, 30))) + edited(item, 5, rng)
        assert closest(item, window)[0] == plain_closest(item, window)


def test_pieces_make_up_the_item():
    assert [p for _, p in pieces_of("abcdefgh", 2)] == ["ab", "cde", "fgh"]


def test_finds_items_within_the_budget_and_no_others(spark, monkeypatch):
    monkeypatch.setattr(edit_matching, "ITEM_BLOCK", 3)  # several blocks
    rng = random.Random(1002)  # prose() uses the small seeds; one of its own would repeat an item
    items = [sentence(rng, 20) for _ in range(8)]
    budget = [len(edit_matching.normalised(t)) // 20 for t in items]
    texts = [f"{prose(i)} {edited(t, n, rng)} {prose(i + 50)}" for i, (t, n) in enumerate(zip(items, budget, strict=True))]
    texts += [f"{prose(99)}\n{items[0].upper().replace(' ', ' , ')}\n{items[1]}", prose(100), edited(items[2], 60, rng)]
    found = match_items(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), ITEMS))
    got = {r.doc_id: [m.item_id for m in r.matches] for r in found.collect()}
    want = {i: [i] for i in range(8)} | {8: [0, 1], 9: [], 10: []}
    assert {d: sorted(i) for d, i in got.items()} == want


def test_short_items_match_verbatim_as_whole_words(spark):
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "What is the capital of France?"), (3, "?!")], ITEMS)
    texts = ["who wrote  HAMLET", "Quiz: who wrote Hamlets? Who wrote Hamlet?", "Who wrote Hamlets?", "Show who wrote ham.",
             "What is the capitol of France?", "So what is the capital of France? Who wrote Hamlet?!"]
    found = match_items(documents(spark, texts), items).collect()
    assert {r.doc_id: [(m.item_id, m.errors) for m in r.matches] for r in found} == {
        0: [(1, 0)], 1: [(1, 0)], 2: [], 3: [], 4: [], 5: [(1, 0), (2, 0)]
    }


def test_odd_rows(spark):
    items = spark.createDataFrame([(None, prose(1, 2)), (1, None), (2, ""), (3, "short one"), (4, prose(1, 2))], ITEMS)
    docs = odd_documents(spark).withColumnRenamed("source", "Matches")
    rows = match_items(docs, items).collect()
    assert len(rows) == 11
    assert [sorted(str(m.item_id) for m in r.matches) for r in rows if r.text == prose(1)] == [["4", "None"]] * 2
    assert all(r.matches == [] for r in rows if not r.text)
    assert match_items(docs, empty(spark, ITEMS)).where("size(matches) > 0").count() == 0
    assert match_items(empty(spark), items).count() == 0
