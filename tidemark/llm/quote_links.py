"""Conversations from quoted replies: who answers whom, told by the passages that messages quote."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import durable, pinned, without
from tidemark.llm.ordering import with_last_value, with_running_totals

RESULTS = ["own_text", "quoted_levels", "reply_to", "root", "depth", "position"]
# Followed chains double in length with each round, so this is far more than any need.
MAX_ROUNDS = 40


def with_passages(messages: DataFrame, text: str) -> DataFrame:
    """Add ``_passages``, an array of (level, text): runs of lines with equally many ``>`` signs before them."""
    lined = pinned(
        messages,
        _lines=F.transform(
            F.split(F.coalesce(F.col(text), F.lit("")), "\r?\n"),
            lambda line: F.struct(
                F.length(F.regexp_replace(F.regexp_extract(line, r"^((?:[ \t]*>)*)", 1), "[^>]", "")).alias("level"),
                F.regexp_replace(line, r"^(?:[ \t]*>)+ ?", "").alias("line"),
            ),
        ),
    )
    # Where runs start; each ends before the next.
    cut = pinned(
        lined,
        _starts=F.expr(
            "filter(sequence(0, size(_lines) - 1), i -> i = 0 OR _lines[i].level <> get(_lines, i - 1).level)"
        ),
    )
    return pinned(
        cut,
        _passages=F.expr(
            """transform(_starts, (s, k) -> named_struct('level', _lines[s].level, 'text', array_join(transform(
                 slice(_lines, s + 1, coalesce(get(_starts, k + 1), size(_lines)) - s), x -> x.line), '\n')))"""
        ),
    ).drop("_lines", "_starts")


def passage_keys(messages: DataFrame, min_chars: int) -> DataFrame:
    """``(_conv, _turn, level, key, weight)``: hashes of what a message wrote (level 0) or quotes, and of its longer lines.

    Letter case, punctuation and line breaks don't count, so a rewrapped quote still matches
    as a whole, and a shortened one by its lines. In a passage of signs only, the signs count.
    """
    plain = pinned(
        messages.where("_conv IS NOT NULL AND _turn IS NOT NULL"),
        _plain=F.transform(
            "_passages",
            lambda p: F.struct(
                p.level.alias("level"),
                F.filter(
                    F.transform(
                        F.split(p.text, "\n"),
                        lambda line: F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " ")),
                    ),
                    lambda line: line != "",
                ).alias("lines"),
                p.text.alias("text"),
            ),
        ),
    )
    parts = F.expr(
        f"""flatten(transform(array_distinct(_plain.level), level -> transform(
              array_distinct(flatten(transform(filter(_plain, p -> p.level = level), p -> array_append(
                filter(p.lines, x -> length(x) >= {int(min_chars)}),
                if(size(p.lines) > 0, array_join(p.lines, ' '), regexp_replace(p.text, '[ \t\n]+', '')))))),
              x -> named_struct('level', level, 'key', xxhash64(x), 'weight', length(x)))))"""
    )
    return plain.select("_conv", "_turn", F.inline(parts)).where("weight > 0")


def quoted_origins(keys: DataFrame) -> DataFrame:
    """The quoted ones of ``passage_keys`` with ``origin``: the last turn before theirs that wrote the same passage.

    Writers and quotes are sorted together, so a passage that many messages write and quote
    makes no pairs and spreads over several tasks.
    """
    marked = keys.withColumns({"_wrote": F.col("level") == 0, "_row": F.monotonically_increasing_id()})
    writer = F.when(F.col("_wrote"), F.struct("_conv", "key", "_turn"))
    # Within a turn quotes come first: no message quotes itself.
    found = with_last_value(marked, ["_conv", "key", "_turn", "_wrote", "_row"], writer)
    same = (F.col("last._conv") == F.col("_conv")) & (F.col("last.key") == F.col("key"))
    return found.where(~F.col("_wrote") & same).select(
        "_conv", "_turn", "level", "weight", F.col("last._turn").alias("origin")
    )


def _threads(replies: DataFrame) -> DataFrame:
    """``(_conv, _turn, root, depth)`` for every message that replies to another, by following twice as far each round.

    Messages that have reached their root rest, so a few long chains don't have all others joined again.
    """
    following = durable(replies.select("_conv", "_turn", F.col("reply_to").alias("root"), F.lit(1).alias("depth")))
    arrived: list[DataFrame] = []
    for _ in range(MAX_ROUNDS):
        further = reduce(DataFrame.unionByName, arrived, following).select(
            "_conv", F.col("_turn").alias("root"), F.col("root").alias("_up"), F.col("depth").alias("_more")
        )
        moved = following.join(further, ["_conv", "root"], "left")
        after = durable(
            moved.select(
                "_conv",
                "_turn",
                F.coalesce("_up", "root").alias("root"),
                (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth"),
                F.col("_up").isNotNull().alias("_moved"),
            )
        )
        arrived.append(after.where("NOT _moved").drop("_moved"))
        following = after.where("_moved").drop("_moved")
        if following.isEmpty():
            return reduce(DataFrame.unionByName, arrived)
    raise RuntimeError("replies form a circle")


def link_quotations(
    messages: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    text: str = "text",
    min_chars: int = 8,
) -> DataFrame:
    """Find for every message the one it answers, and put each conversation in reply order without quotes.

    Added columns:

    * ``own_text``: the message without quoted lines; ``quoted_levels``: how deep its quotes nest.
    * ``reply_to``: the turn of the earlier message of the conversation that the outermost
      quotes come from; deeper quotes decide if no earlier message wrote any of the outer ones.
      A passage comes from the last message before the quote that wrote it itself; if quotes
      come from several messages, the most quoted text decides, then the later turn. Null
      without a quote that is found.
    * ``root`` and ``depth``: the first message of the chain of replies, and the steps to it.
    * ``position``: the place in the conversation (from 0), by root, depth and turn, so that a
      message always follows the one it answers.

    Only hashes of passages are compared, and each quote finds one writer, so a common line
    makes no pairs. Passages of any length link as a whole, and single lines of them from
    ``min_chars`` characters. Null texts are empty; messages with a null conversation or turn
    aren't linked, and those with a null conversation are numbered as one conversation.
    Repeated rows are kept. Input columns named like a result are replaced.
    """
    messages = without(messages, [*RESULTS, "before", "_row", "_conv", "_turn", "_one", "_start", "_passages"])
    parsed = with_passages(
        messages.withColumns({"_conv": F.col(conversation), "_turn": F.col(turn)}), text
    )
    keys = durable(passage_keys(parsed, min_chars))  # stored, as sorting reads them twice
    replies = (
        quoted_origins(keys)
        .groupBy("_conv", "_turn", "level", "origin")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("_conv", "_turn")
        .agg(F.max_by("origin", F.struct(-F.col("level"), "weight", "origin")).alias("reply_to"))
    )
    replies = durable(replies)
    linked = replies.join(_threads(replies), ["_conv", "_turn"])
    own = F.array_join(F.transform(F.filter("_passages", lambda p: p.level == 0), lambda p: p.text), "\n")
    rows = parsed.select(
        "*",
        F.trim(own).alias("own_text"),
        F.array_max(F.transform("_passages", lambda p: p.level)).alias("quoted_levels"),
    ).drop("_passages")
    threaded = rows.join(linked, ["_conv", "_turn"], "left").withColumns(
        {
            "root": F.coalesce("root", "_turn"),
            "depth": F.coalesce("depth", F.lit(0)),
            "_row": F.monotonically_increasing_id(),
            "_one": F.lit(1),
        }
    )
    ordered = with_running_totals(threaded, ["_conv", "root", "depth", "_turn", "_row"], "_one")
    starts = ordered.groupBy(F.col("_conv").alias("_of")).agg(F.min("position").alias("_start"))
    return (
        ordered.join(starts, F.col("_conv").eqNullSafe(F.col("_of")))
        .withColumn("position", F.col("position") - F.col("_start"))
        .select(*messages.columns, *RESULTS)
    )
