"""Line-first cleaning: drop bad lines, then reject documents that lose too much text.

Everything is a Spark SQL expression over one document at a time, so there is no
shuffle, and a hot source or a large group of copies is spread like any other rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import SPACES, pinned, without

# A separator between the entries of a menu or table line.
SEPARATORS = ("|", "»", "›", "•", "·")
# Phrases of page furniture, matched in any case.
BOILERPLATE = (
    "lorem ipsum", "enable javascript", "accept cookies", "cookie policy", "all rights reserved",
    "terms of use", "terms of service", "privacy policy", "click here", "subscribe to our", "log in to",
)
BOILERPLATE_MAX_CHARS = 120
SYMBOLS = "#*$%&|<>"
# A sentence in most scripts holds one of these.
PUNCTUATION = ".,!?;:…。،؟！？"

RESULTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_text",
    "lost_share",
]


def _count(text: Column, part: str) -> Column:
    """How often a one-character part occurs in the text."""
    return F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))


def _has_any(line: Column, parts: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [line.contains(part) for part in parts])


def line_fails(line: Column) -> Column:
    """Whether a line is navigation, boilerplate, symbol noise, shouting or has no punctuation at all.

    A line without words never fails: it only parts paragraphs. A long line may mention a
    boilerplate phrase. Counting is left to lines that hold a suspicious sign at all, since
    most hold none.
    """
    words = _count(line, " ") + 1
    separators = reduce(lambda a, b: a + b, [_count(line, sign) for sign in SEPARATORS])
    symbols = reduce(lambda a, b: a + b, [_count(line, sign) for sign in SYMBOLS])
    navigation = (separators >= 2) & (separators * 4 >= words)
    noise = symbols * 10 > F.length(line)
    shouting = (words >= 3) & (_count(line, "!") >= words)
    suspicious = line.rlike(f"[!{SYMBOLS}{''.join(SEPARATORS)}]")
    boilerplate = (F.length(line) <= BOILERPLATE_MAX_CHARS) & _has_any(F.lower(line), BOILERPLATE)
    unpunctuated = ~_has_any(line, PUNCTUATION) & line.rlike(r"[^ \t-\r]")
    return (suspicious & (navigation | noise | shouting)) | boilerplate | unpunctuated


def clean_lines(
    docs: DataFrame,
    text: str = "text",
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    max_lost_share: float = 0.5,
) -> DataFrame:
    """Measure each document, drop its failing lines and decide whether to keep it.

    Words are runs of characters other than ASCII white space. Added columns:

    * ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, characters of
      ``#*$%&|<>``; ``n_dup_lines``, lines holding a word and equal to an earlier line;
      ``n_repeat_words``, words inside a three-word window found at least twice.
    * ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_share`` of
      them repeated.
    * ``clean_text``: the text without failing lines; ``lost_share``: the share of
      characters that went with them; ``kept``: not ``base_failed`` and at most
      ``max_lost_share`` lost.

    A null or empty text has no words: it fails, and its clean text is as it was. Repeated
    rows are judged each by themselves. Input columns named like a result are replaced.
    """
    docs = without(docs, [*RESULTS, "_words", "_lines", "_hashes", "_windows", "_repeated", "_good"])
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACES))
    split = pinned(
        docs,
        _words=F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+")),
        _lines=F.split(body, "\n"),
    )
    hashed = pinned(
        split,
        _hashes=F.expr(
            """slice(transform(_words, (x, i) -> xxhash64(x, get(_words, i + 1), get(_words, i + 2))),
                     1, greatest(size(_words) - 2, 0))"""
        ),
    )
    # Where three-word windows repeat: (hash, position) pairs, sorted so that equal windows are neighbours.
    sorted_windows = pinned(
        hashed,
        _windows=F.expr(
            """CASE WHEN size(array_distinct(_hashes)) < size(_hashes)
                    THEN sort_array(transform(_hashes, (h, i) -> struct(h AS h, i AS i)))
                    ELSE CAST(array() AS array<struct<h: bigint, i: int>>) END"""
        ),
    ).drop("_hashes")
    repeated = F.expr(
        """filter(_windows, (x, k) -> coalesce(x.h = get(_windows, k - 1).h, false)
                                   OR coalesce(x.h = get(_windows, k + 1).h, false))"""
    )
    found = pinned(
        sorted_windows,
        _repeated=repeated,
        _good=F.filter("_lines", lambda line: ~line_fails(line)),
    ).drop("_windows")
    with_word = F.filter("_lines", lambda line: line.rlike(r"[^ \t-\r]"))
    measured = pinned(
        found,
        n_words=F.size("_words").cast("long"),
        word_chars=F.length(F.array_join("_words", "")).cast("long"),
        n_symbols=F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long"),
        n_dup_lines=(F.size(with_word) - F.size(F.array_distinct(with_word))).cast("long"),
        n_repeat_words=F.size(
            F.array_distinct(F.flatten(F.transform("_repeated", lambda x: F.array(x.i, x.i + 1, x.i + 2))))
        ).cast("long"),
        clean_text=F.when(F.size("_good") == F.size("_lines"), F.col(text)).otherwise(F.array_join("_good", "\n")),
    ).drop("_words", "_lines", "_repeated", "_good")
    judged = measured.withColumns(
        {
            "base_failed": (F.col("n_words") < min_words)
            | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words")),
            "lost_share": F.coalesce(1 - F.length("clean_text") / F.nullif(F.length(text), F.lit(0)), F.lit(0.0)),
        }
    )
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost_share))
