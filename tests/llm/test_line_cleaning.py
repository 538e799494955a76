import re
from collections import Counter

from tests.llm.helpers import documents, empty, odd_documents, prose
from tidemark.llm.line_cleaning import RESULTS, clean_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    repeats = len(lines) - len(set(lines))
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, repeats, len(covered), failed


def check(df):
    for row in clean_lines(df).collect():
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)
        assert got == counts(row.text)


def test_counts_equal_plain_ones(spark):
    texts = [prose(1), prose(2) + "\n" + prose(2), "a b c a b c a b", "a\tb\x0bc # | d\n\na\tb\x0bc # | d\n", "one two"]
    check(documents(spark, texts))
    check(odd_documents(spark))


def test_lines_go_first_and_then_documents_that_lost_too_much(spark):
    menu = "Home | News | Sport | Contact | About"
    plain = [line.rstrip(".") for line in prose(4, 9).split("\n")]
    noise = [line + "$" * 20 + "." for line in prose(5, 3).split("\n")] + plain  # symbols; no punctuation
    texts = [prose(1), f"{menu}\n{prose(2)}\nAll rights reserved.\n", "\n".join([prose(3, 5), *noise, ""])]
    rows = clean_lines(documents(spark, texts)).collect()
    assert [r.kept for r in rows] == [True, True, False]
    assert rows[0].clean_text == prose(1) and rows[0].lost_share == 0
    assert rows[1].clean_text == f"{prose(2)}\n"
    assert rows[2].clean_text == f"{prose(3, 5)}\n" and not rows[2].base_failed


def test_null_and_empty_texts_fail_and_names_may_clash(spark):
    docs = odd_documents(spark).withColumnRenamed("source", "N_Words").withColumnRenamed("lang", "_lines")
    out = clean_lines(docs)
    assert [c for c in out.columns if c.lower() == "n_words"] == ["n_words"]
    assert out.count() == docs.count()
    assert not any(r.kept for r in out.where("text IS NULL OR text = ''").collect())
    assert clean_lines(empty(spark)).select(RESULTS).count() == 0
