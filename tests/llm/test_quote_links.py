from tests.llm.helpers import empty, sentence
from tidemark.llm.quote_links import link_quotations

MESSAGES = "conv_id long, turn long, role string, text string"


def link(spark, rows, schema=MESSAGES):
    return {(r.conv_id, r.turn): r for r in link_quotations(spark.createDataFrame(rows, schema)).collect()}


def test_replies_are_ordered_by_what_they_quote(spark):
    # A made-up mail thread with two branches.
    rows = [
        (1, 0, "a", "Shall we meet on Monday?\nOr rather on Tuesday?"),
        (1, 1, "b", "> Shall we meet on Monday?\n\nMonday suits me well."),
        (1, 2, "c", "> Or  rather on\n> TUESDAY?\nTuesday is better for me."),
        (1, 3, "a", "Good, see you then.\n> > Shall we meet on Monday?\n>\n> Monday suits me well."),
        (1, 4, "d", "> Nobody wrote this line here.\nA new subject."),
        (2, 0, "a", "Shall we meet on Monday?"),
        (2, 1, "b", "Without any quote."),
    ]
    found = link(spark, rows)
    assert {k: r.reply_to for k, r in found.items() if r.reply_to is not None} == {(1, 1): 0, (1, 2): 0, (1, 3): 1}
    assert {k: r.depth for k, r in found.items() if r.depth} == {(1, 1): 1, (1, 2): 1, (1, 3): 2}
    assert [k[1] for k, r in sorted(found.items(), key=lambda x: x[1].position) if k[0] == 1] == [0, 1, 2, 3, 4]
    assert found[1, 3].own_text == "Good, see you then." and found[1, 3].quoted_levels == 2
    assert found[1, 4].own_text == "A new subject." and found[2, 1].root == 1


def test_deeper_quotes_and_short_answers_link(spark):
    # Made-up chats: a message without text is answered, and short answers are quoted.
    rows = [
        (1, 0, "a", "Shall we meet on Monday?"),
        (1, 1, "b", None),
        (1, 2, "a", ">> Shall we meet on Monday?\nStill no answer?"),
        (1, 3, "b", "> Still no answer?\n>>> Shall we meet on Monday?\nYes."),
        (1, 4, "a", "> Yes.\n\U0001f44d"),
        (1, 5, "b", "> \U0001f44d\n好的。"),
        (1, 6, "a", "> 好的。\nYes.\nAnd bring the tickets."),
        (1, 7, "b", ">\n> And bring the tickets.\nI will."),
    ]
    found = link(spark, rows)
    assert [found[1, i].reply_to for i in range(8)] == [None, None, 0, 2, 3, 4, 5, 6]


def test_a_repeated_answer_links_to_its_last_writer(spark):
    # A made-up chat in which every other message gives the same answer, and the next one quotes it.
    rows = [(1, i, "a", "That is fine with me." if i % 2 else f"> That is fine with me.\nQuestion {i}?") for i in range(400)]
    rows += [(2, 0, "a", "That is fine with me."), (2, 1, "b", "> That is fine with me.\nThat is fine with me.")]
    found = link(spark, rows)
    assert all(found[1, i].reply_to == (i - 1 if i and i % 2 == 0 else None) for i in range(400))
    assert found[2, 1].reply_to == 0


def test_long_chains(spark):
    import random

    own = [sentence(random.Random(i), 9) + f" Number {i}." for i in range(40)]
    rows = [(7, i, "a", own[i] if i == 0 else f"> {own[i - 1]}\n{own[i]}") for i in range(40)]
    found = link(spark, rows)
    assert all(found[7, i].depth == found[7, i].position == i and found[7, i].root == 0 for i in range(40))


def test_odd_rows(spark):
    rows = [(None, None, None, None), (None, 1, "a", "> x"), (1, None, "a", "Some longer line."), (1, 0, "a", ""), (1, 0, "a", "")]
    rows += [(1, 1, "b", "Some longer line.\n" * 20_000), (1, 2, "b", "> Some longer line.\nYes."), (1, 2, "b", "> Some longer line.\nYes.")]
    df = spark.createDataFrame(rows, MESSAGES).withColumnRenamed("role", "Depth")
    out = link_quotations(df).collect()
    assert len(out) == len(rows)
    assert [r.reply_to for r in out if r.turn == 2] == [1, 1]
    assert sorted(r.position for r in out if r.conv_id == 1) == list(range(6))
    assert link_quotations(empty(spark, MESSAGES)).count() == 0
