import random

import numpy as np
import pytest

from tests.llm.helpers import WORDS, documents, empty, odd_documents
from tidemark.llm import chosen_paths
from tidemark.llm.chosen_paths import WordHashes, maybe_similar, shingle_set, similar_documents, sketch


def plain_set(text, n=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain_components(rows):
    sets = [(i, plain_set(t)) for i, t in rows]
    least = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for x, (a, s) in enumerate(sets):
            for b, t in sets[:x]:
                if s and t and least[a] != least[b] and 100 * len(s & t) >= 85 * len(s | t):
                    least[a] = least[b] = min(least[a], least[b])
                    changed = True
    return least


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS) + str(rng.randrange(99))
    return " ".join(words)


def corpus(seed, groups=25):
    """Made-up texts of many lengths with copies, near copies and texts just below the limit."""
    rng = random.Random(seed)
    passage = [rng.choice(WORDS) for _ in range(60)]
    texts = ["", None, "  ", "One", "one", "one two", "One TWO"]
    for _ in range(groups):
        base = [rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(rng.choice([4, 8, 30, 120, 600]))] + passage * (rng.random() < 0.3)
        texts += [edited(rng, base, e * len(base) // 200) for e in (0, 0, 1, 2, 3, 4, 6)]
    rng.shuffle(texts)
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    texts = corpus(1)
    got = {r["doc_id"]: r for r in similar_documents(documents(spark, texts)).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == plain_components(list(enumerate(texts)))
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(plain_set(t)) for i, t in enumerate(texts)}


def test_large_nodes_branch_again(spark, monkeypatch):
    monkeypatch.setattr(chosen_paths, "NODE", 4)
    rng = random.Random(2)
    base = [rng.choice(WORDS) for _ in range(200)]
    texts = [edited(rng, base, 3) for _ in range(60)] + corpus(3, 5)
    got = {r["doc_id"]: r["component_id"] for r in similar_documents(documents(spark, texts)).collect()}
    assert got == plain_components(list(enumerate(texts)))


@pytest.mark.parametrize("size", [3, 40, 400, 5000])
def test_sketches_rule_out_no_similar_pair(size):
    rng = np.random.default_rng(size)
    for _ in range(200):
        union = rng.integers(0, 1 << 63, size, np.uint64)
        apart = int(size * 0.15)
        a, b = union[apart // 2 :], np.concatenate((union[: apart // 2], union[apart:]))
        pair = np.frombuffer(sketch(a) + sketch(b), np.uint64).reshape(2, -1)
        assert maybe_similar(pair, 0.85).all()


def test_odd_rows(spark):
    df = odd_documents(spark)
    rows = similar_documents(df).collect()
    assert len(rows) == df.count()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i for i in (None, 1, 2, 3, 4, 5, 6, 7)}
    assert similar_documents(empty(spark)).count() == 0


def test_long_texts_have_all_their_shingles():
    found = shingle_set(" ".join(str(i) for i in range(100_000)), 5, WordHashes())
    assert len(found) == 99_996
    assert 4 < len(chosen_paths.chosen_branches(found)[0]) < 40  # two for each of eight functions, on average
