"""Benchmark decontamination: find test items in documents even after a few edits."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import without

BETWEEN_WORDS = re.compile(r"[\W_]+")
MATCHES = "array<struct<item_id: bigint, errors: int, passage: string>>"
# Items whose pieces go to the tasks at once; a larger benchmark takes several passes.
ITEM_BLOCK = 20_000


def normalised(text: str | None) -> str:
    """Small letters, with one space for whatever parts the words."""
    return BETWEEN_WORDS.sub(" ", (text or "").lower()).strip()


def pieces_of(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces of nearly equal length with their offsets; so many edits leave one of them intact."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def closest(item: str, window: str) -> tuple[int, int]:
    """The fewest edits that turn the item into any part of the window, and where the first such part ends.

    Myers' algorithm: a column of the edit table is two bit vectors, of the rows that go up
    and of those that go down, and a character of the window costs a few operations on them.
    """
    last, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    places: dict[str, int] = {}
    for i, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << i
    up, down, errors = full, 0, len(item)
    best = (errors, 0)
    for end, char in enumerate(window, 1):
        same = places.get(char, 0)
        across = (((same & up) + up) ^ up) | same
        more, fewer = down | (full & ~(across | up)), up & across
        errors += bool(more & last) - bool(fewer & last)
        more, fewer, same = (more << 1) & full, (fewer << 1) & full, same | down
        up, down = fewer | (full & ~(same | more)), more & same
        if errors < best[0]:
            best = (errors, end)
    return best


class ItemFinder:
    """The pieces of a block of items in one automaton, and the check of what it hits."""

    def __init__(self, items: list[tuple[int, str]], error_share: float, min_chars: int):
        self.min_chars = min_chars
        self.items = [
            (item_id, text, int(len(text) * error_share) if len(text) >= min_chars else 0) for item_id, text in items
        ]
        places: dict[str, list[tuple[int, int]]] = {}
        for at, (_, text, errors) in enumerate(self.items):
            for offset, piece in pieces_of(text, errors):
                places.setdefault(piece, []).append((at, offset + len(piece)))
        self.automaton = ahocorasick.Automaton()
        for piece, value in places.items():
            self.automaton.add_word(piece, value)
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[dict]:
        """Each item that the whole text holds within its error budget, at its closest place; short ones as whole words."""
        text, found = normalised(text), {}
        checked: dict[int, list[int]] = {}
        for end, places in self.automaton.iter(text):
            for at, offset in places:
                item_id, item, errors = self.items[at]
                start = end + 1 - offset
                # Pieces of one occurrence point to starts at most 2 * errors apart.
                if (best := found.get(at)) and best["errors"] == 0 or start in (seen := checked.setdefault(at, [])):
                    continue
                if len(item) < self.min_chars:
                    if text[max(0, start - 1) : start] in ("", " ") and text[end + 1 : end + 2] in ("", " "):
                        found[at] = {"item_id": item_id, "errors": 0, "passage": item}
                    continue
                seen.append(start)
                low = max(0, start - errors)
                distance, stop = closest(item, text[low : start + len(item) + errors])
                if distance <= errors and (best is None or distance < best["errors"]):
                    passage = text[max(0, low + stop - len(item)) : low + stop]
                    found[at] = {"item_id": item_id, "errors": distance, "passage": passage}
        return [found[at] for at in sorted(found)]


def match_items(
    docs: DataFrame, items: DataFrame, text: str = "text", error_share: float = 0.05, min_chars: int = 40
) -> DataFrame:
    """Add ``matches``: the test items that occur in each whole text with at most ``error_share`` edits per character.

    Letter case, punctuation and white space don't count. ``items`` has ``item_id`` and
    ``text``. Items go to the tasks in blocks of a fixed size, and every document is searched
    for each block in place, so nothing is shuffled. Equal items are all reported. Items
    shorter than ``min_chars`` after normalisation must occur without edits and as whole words,
    as a few edits can turn them into something else. Items that are null or have no letter or
    digit are left out. A null or empty text has no matches. An input column named ``matches``
    is replaced.
    """
    docs = without(docs, ["matches"])
    usable = items.where("text IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text"))
    blocks = -(-usable.count() // ITEM_BLOCK)
    block = F.pmod(F.xxhash64("text"), F.lit(max(blocks, 1)))
    found = []
    for number in range(blocks):
        rows = sorted({(r.item_id, normalised(r.text)) for r in usable.where(block == number).collect()}, key=str)
        finder_items = [(item_id, t) for item_id, t in rows if t]
        if finder_items:
            found.append(_matches_of(finder_items, error_share, min_chars)(F.col(text).cast("string")))
    none = F.array().cast(MATCHES)
    return docs.withColumn("matches", F.concat(*found) if found else none)


def _matches_of(items: list[tuple[int, str]], error_share: float, min_chars: int):
    @F.pandas_udf(MATCHES)
    def matches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ItemFinder(items, error_share, min_chars)
        for texts in batches:
            yield pd.Series([finder.find(t) for t in texts], dtype=object)

    return matches
