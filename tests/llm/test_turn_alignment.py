import hashlib
import random
import re
from functools import lru_cache

import pytest

from tests.llm.helpers import empty
from tidemark.llm import turn_alignment
from tidemark.llm.turn_alignment import cheapest_chain, conversation_digests, repair_conversations, segment_repairs

TURNS = "conv_id long, turn long, role string, text string"


def plain_audit(codes):
    """The cheapest and first audit over all targets, by trying every edit."""
    rows = [codes[i : i + 2] for i in range(0, len(codes), 2)]

    def align(target):
        @lru_cache(None)
        def best(i, j):
            ways = [(0, "")] if i == len(rows) and j == len(target) else []

            def after(cost, letter, *cell):
                rest = best(*cell)
                if rest:
                    ways.append((cost + rest[0], letter + rest[1]))

            if i < len(rows):
                after(4, "D", i + 1, j)
            if j < len(target) and target[j] != "s":
                after(3, "I", i, j + 1)
            if i < len(rows) and j < len(target) and rows[i][1] not in "bd":
                cut = 3 * (rows[i][1] == "t")
                if rows[i][0] == target[j]:
                    after(cut, "K", i + 1, j + 1)
                if target[j] != "s":
                    after(cut + 3, "R", i + 1, j + 1)
            return min(ways, default=None)

        return best(0, 0)

    targets = ["", *(s + "ua" * n for s in ("", "s") for n in range(1, len(rows) + 2))]
    return min(filter(None, map(align, targets)))


def random_codes(rng, turns):
    return "".join(rng.choice("uauauasx") + rng.choice("-----btd") for _ in range(turns))


@pytest.mark.parametrize("length", [1, 3, 256])
def test_audits_equal_those_of_trying_all(length):
    """Also where the conversation is cut into segments of ``length`` turns."""
    rng = random.Random(length)
    for _ in range(300):
        codes = random_codes(rng, rng.randint(1, 9))
        parts = [codes[i : i + 2 * length] for i in range(0, len(codes), 2 * length)]
        ways = [segment_repairs(p, i == 0, i == len(parts) - 1) for i, p in enumerate(parts)]
        cost, steps = cheapest_chain(ways)
        assert (cost, "".join(audit for _, audit in steps)) == plain_audit(codes), codes


def plain_report(turns):
    """Report and digest of one conversation's ``(turn, role, text)`` rows."""
    filled = [(t, *(" " if v is None else v for v in row)) for t, *row in turns]
    rows = sorted(filled, key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    codes, seen = "", set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "-"
        seen.add((role, text))
        codes += (role[0] if role and role[0] in "sua" else "x") + fault
    cost, audit = plain_audit(codes)
    roles, kept, at = codes[::2], [], 0
    length = sum(letter != "D" for letter in audit)
    target = "s" * (length % 2) + "ua" * (length // 2)
    for letter in audit:
        if letter != "D":
            name = {"u": "user", "a": "assistant"}.get(target[len(kept)])
            kept.append(f"{name}:" if letter == "I" else f"{rows[at][1] if letter == 'K' else name}:{rows[at][2]}")
        at += letter != "I"
    numbers = [t for t, *_ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
    counts = [codes[1::2].count(f) for f in "bdt"]
    digest = hashlib.sha256("\n".join(kept).encode()).hexdigest() if kept else None
    return (gaps, *counts, illegal, cost, audit, digest)


@pytest.mark.parametrize("segment", [2, 256])
def test_reports_equal_plain_ones(spark, monkeypatch, segment):
    """Made-up turns with nulls, repeats, blanks and equal turn numbers."""
    monkeypatch.setattr(turn_alignment, "SEGMENT", segment)
    rng = random.Random(segment)
    texts = ["Yes.", "No!", "Why?", "so it", "", " \t", None, "Grüße 日本.", "x" * 5000 + "."]
    rows = [
        (c if c else None, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", None, "tool", ""]), rng.choice(texts))
        for c in range(30)
        for _ in range(rng.randint(1, 7))
    ]
    df = spark.createDataFrame(rows, TURNS)
    report, repaired = repair_conversations(df)
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired).collect()}
    got = {r["conv_id"]: (*r[1:], digests.get(r["conv_id"])) for r in report.collect()}
    convs = {}
    for conv, *row in rows:
        convs.setdefault(conv, []).append(row)
    assert got == {c: plain_report(t) for c, t in convs.items()}


def test_long_conversation_alternates(spark):
    rng = random.Random(5)
    rows = [(1, i, rng.choice(["user", "assistant"]), f"Turn {i}.") for i in range(3000)]
    report, repaired = repair_conversations(spark.createDataFrame(rows, TURNS))
    roles = "".join(r["role"][0] for r in repaired.orderBy("place").collect())
    assert re.fullmatch("(ua)+", roles)
    audit = report.first()["audit"]
    assert len(audit) - audit.count("I") == 3000 and len(audit) - audit.count("D") == len(roles)


def test_empty_table(spark):
    report, repaired = repair_conversations(empty(spark, TURNS))
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0
