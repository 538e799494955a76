import random

import numpy as np
import xxhash

from tests.llm.helpers import documents, empty, odd_documents, prose
from tidemark.llm import simhash_trie
from tidemark.llm.components import connected_components
from tidemark.llm.simhash_trie import near_duplicates, near_links, simhash, trie_pairs


def plain_simhash(text, n=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components(edges, nodes):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def near_values(seed, centers=40, around=12):
    """Random fingerprints with others a few bits away, and some of those again."""
    rng = random.Random(seed)
    values = set()
    for _ in range(centers):
        value = rng.getrandbits(64)
        for _ in range(around):
            values.add(value)
            for _ in range(rng.randint(1, 4)):
                value ^= 1 << rng.randrange(64)
    return sorted(values)


def test_fingerprints_equal_plain_ones():
    for text in (None, "", "One", "one TWO", prose(1), prose(2, 300), "É é É é ß"):
        assert simhash(text, 3) % (1 << 64) == plain_simhash(text)


def test_tries_find_every_near_pair():
    values = np.array(near_values(1), np.uint64)
    left, right = trie_pairs(values, np.zeros(len(values), np.int64), 3)
    found = {tuple(sorted(p)) for p in zip(left.tolist(), right.tolist(), strict=True)}
    assert len(found) == len(left)
    assert found == {
        (i, j)
        for i in range(len(values))
        for j in range(i + 1, len(values))
        if (int(values[i]) ^ int(values[j])).bit_count() <= 3
    }


def test_links_join_the_same_components_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash_trie, "TRIE_BLOCK", 16)  # groups of more than one block
    values = near_values(2) + [v ^ 1 << k for v in [12345] for k in range(60)]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = near_links(df)
    got = {r.node: r.component for r in connected_components(links).collect()}
    pairs = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) % (1 << 64)).bit_count() <= 3]
    want = components(pairs, signed)
    assert got == {n: c for n, c in want.items() if any(n in p for p in pairs)}


def test_long_chains_are_one_component(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1000), (5, 5), (None, 3)]
    random.Random(0).shuffle(edges)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}


def test_copies_share_the_smallest_id(spark):
    text = prose(5, 200)
    near = text.replace("winter", "Winter").replace(".\n", ".\n\n", 3)
    out = near_duplicates(documents(spark, [prose(6, 200), text, near, text, prose(7, 200)]))
    assert {r.doc_id: r.component_id for r in out.collect()} == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4}


def test_odd_rows(spark):
    out = near_duplicates(odd_documents(spark)).collect()
    assert len(out) == 11
    assert {r.component_id for r in out if r.fingerprint == 0} == {1}
    assert near_duplicates(empty(spark)).count() == 0
